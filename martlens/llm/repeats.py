"""Removal of long byte strings that repeat anywhere in a corpus, by a distributed sort of suffixes.

Of each suffix only the first 100 bytes matter, and most suffixes need no place in the sort:

1. Every 100-byte window is named by the smallest hash of the k-byte grams in it. Neighbouring windows
   mostly have that gram in common and form one span. Equal windows have equal names, so a span whose name occurs
   once in the corpus holds no repeat and is dropped before any text is moved.
2. The other spans are sorted by name and text. Each task sorts its own into runs and sends them
   front-coded: a string is written without the bytes it shares with the string before it. Runs are
   merged by a loser tree that carries common prefix lengths and never reads a known prefix again.
   Equal strings meet, and all but the earliest are repeats.
3. Different spans of one name may still share some windows. They lie side by side in the merged order,
   where their windows are compared. A very frequent name's spans are too many for that: they are dealt
   out by content, and those that differ are sorted again window by window.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from martlens.llm.text import byte_texts, documents, mix64, slices, stored

LENGTH = 100
GRAM = 32
FREQUENT = 2000
RUN_BYTES = 16 << 20
STRINGS_PER_PART = 50_000
NAME_BYTES = 8

_BYTES = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64)

Place = tuple[int, int, int]  # identifier, row and start; a smaller one is earlier


def spans(texts: list[bytes], k: int) -> tuple[np.ndarray, ...]:
    """(text, start, number of windows, name) of the spans of some texts. Texts shorter than a window have none."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    limits = np.cumsum([0] + [len(t) for t in texts])
    if len(data) < LENGTH:
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.uint64))
    names, width = _BYTES[data], 1
    while width < k:  # the hash of a gram from those of two shorter ones, which may overlap
        step = min(width, k - width)
        mixed = names[:-step] * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
        mixed += names[step:]
        names, width = mixed, width + step
    names *= np.uint64(0xBF58476D1CE4E5B9)
    names ^= names >> np.uint64(31)
    grams, width, count = names, 1, LENGTH - k + 1
    while width < count:
        step = min(width, count - width)
        names, width = np.minimum(names[:-step], names[step:]), width + step
    inside = np.zeros(len(names) + 1, np.int8)
    long = np.diff(limits) >= LENGTH
    np.add.at(inside, limits[:-1][long], 1)
    np.add.at(inside, limits[1:][long] - LENGTH + 1, -1)
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    passed = grams[: len(names) - 1] == names[:-1]  # the next window no longer holds that gram
    change = np.flatnonzero(np.concatenate([[True], passed | (names[1:] != names[:-1]) | (inside[1:] != inside[:-1]), [True]]))
    start, count = change[:-1], np.diff(change)
    start, count = start[inside[start]], count[inside[start]]
    owner = np.searchsorted(limits, start, "right") - 1
    return owner, start - limits[owner], count, mix64(names[start])  # smallest hashes are small: spread them again


def common_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two strings that share their first `known` bytes."""
    end = min(len(a), len(b))
    differ = int.from_bytes(a[known:end]) ^ int.from_bytes(b[known:end])
    return end - (differ.bit_length() + 7) // 8


@dataclass
class Run:
    """Sorted, distinct strings, each with the length of the prefix it shares with the one before it."""

    strings: list[bytes] = field(default_factory=list)
    shared: list[int] = field(default_factory=list)
    places: list[Place] = field(default_factory=list)

    def add(self, string: bytes, place: Place) -> None:
        self.shared.append(common_prefix(self.strings[-1], string, 0) if self.strings else 0)
        self.strings.append(string)
        self.places.append(place)

    def packed(self) -> bytes:
        """The run front-coded: only the bytes of each string after its shared prefix."""
        rest = b"".join(s[n:] for s, n in zip(self.strings, self.shared, strict=True))
        sizes = np.array([len(s) for s in self.strings], np.uint16), np.array(self.shared, np.uint16)
        coded = pickle.dumps((*sizes, np.array(self.places, np.int64).T.copy(), rest), pickle.HIGHEST_PROTOCOL)
        return len(coded).to_bytes(4) + pa.compress(coded, "zstd", asbytes=True)

    @classmethod
    def unpacked(cls, block: bytes) -> Run:
        sizes, shared, places, rest = pickle.loads(pa.decompress(block[4:], int.from_bytes(block[:4]), "zstd", asbytes=True))
        run, at, last = cls([], shared.tolist(), list(zip(*places.tolist(), strict=True))), 0, b""
        for size, n in zip(sizes.tolist(), run.shared, strict=True):
            last = last[:n] + rest[at : at + size - n]
            at += size - n
            run.strings.append(last)
        return run


def merged(runs: list[Run]) -> Iterator[tuple[bytes, int, Place]]:
    """All strings of the runs in order, each with the length of the prefix it shares with the one before.

    The nodes of a loser tree keep the loser of each match and its prefix shared with the winner. Of two
    strings the one that shares more with the last winner is smaller; bytes are read only on a tie, and
    only those after the shared prefix.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    at = [0] * size
    heads = [run.strings[0] if run.strings else None for run in runs] + [None] * (size - len(runs))

    def match(a: int, n: int, b: int, m: int) -> tuple[int, int, int, int]:
        """Winner and loser of runs a and b, whose heads share n and m bytes with the last winner."""
        if n != m:
            return (a, n, b, m) if n > m else (b, m, a, n)
        if n < 0:
            return a, n, b, m
        x, y = heads[a], heads[b]
        both = common_prefix(x, y, n)
        if both == len(x) or (both < len(y) and x[both] < y[both]):
            return a, n, b, both
        return b, n, a, both

    losers = [(0, -1)] * size
    level = [(i, 0 if heads[i] is not None else -1) for i in range(size)]
    node = size
    while node > 1:
        node //= 2
        winners = []
        for i in range(node):
            a, n, b, m = match(*level[2 * i], *level[2 * i + 1])
            losers[node + i] = b, m
            winners.append((a, n))
        level = winners
    best, shared = level[0]
    while shared >= 0:
        run = runs[best]
        yield heads[best], shared, run.places[at[best]]
        at[best] += 1
        if at[best] < len(run.strings):
            heads[best], shared = run.strings[at[best]], run.shared[at[best]]
        else:
            heads[best], shared = None, -1
        node = (size + best) // 2
        while node:
            other, n = losers[node]
            if n > shared:
                losers[node] = best, shared
                best, shared = other, n
            elif n == shared >= 0:
                best, shared, other, n = match(best, shared, other, n)
                losers[node] = other, n
            node //= 2


_SENT = "part long, hot boolean, block binary, row long, first long, end long"
_FOUND = "id long, row long, first long, end long, text binary"
_KINDS = {"long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}

Named = tuple[bytes, Place, bool]  # a span's name and text, its place, and whether the name is very frequent
Stretch = tuple[int, int, int]  # row, first and end


def _batch(schema: str, rows: list[tuple]) -> pa.RecordBatch:
    fields = [column.split() for column in schema.split(", ")]
    columns = zip(*rows, strict=True) if rows else [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, _KINDS[k]) for c, (_, k) in zip(columns, fields, strict=True)], [n for n, _ in fields])


def united(stretches: list[Stretch]) -> Iterator[Stretch]:
    """The same places in as few stretches as possible."""
    stretches.sort()
    at = first = end = -1
    for row, a, b in stretches:
        if row == at and a <= end:
            end = max(end, b)
            continue
        if at >= 0:
            yield at, first, end
        at, first, end = row, a, b
    if at >= 0:
        yield at, first, end


def sent_runs(strings: Iterator[Named], parts: int, run_bytes: int) -> Iterator[pa.RecordBatch]:
    """Sort strings into a run for each part, in pieces of bounded size; repeats within a piece are found at once.

    A part is a range of names. Strings of a very frequent name are dealt out by their whole content.
    """

    def sent(piece: list[Named]) -> pa.RecordBatch:
        piece.sort()
        runs: dict[tuple[int, bool], Run] = {}
        repeated, last = [], None
        for string, place, hot in piece:
            if string == last:  # of equal strings the earliest comes first
                repeated.append((place[1], place[2], place[2] + len(string) - NAME_BYTES))
                continue
            last = string
            part = zlib.crc32(string) % parts if hot else int.from_bytes(string[:NAME_BYTES]) * parts >> 64
            runs.setdefault((part, hot), Run()).add(string, place)
        rows = [(row % parts, False, None, row, first, end) for row, first, end in united(repeated)]
        return _batch(_SENT, rows + [(*key, run.packed(), None, None, None) for key, run in runs.items()])

    piece, size = [], 0
    for string in strings:
        piece.append(string)
        size += len(string[0]) + 200
        if size > run_bytes:
            yield sent(piece)
            piece, size = [], 0
    yield sent(piece)


def shared_windows(strings: list[tuple[Place, bytes]]) -> Iterator[Stretch]:
    """Stretches of different strings of one name whose windows also stand in an earlier one."""
    seen: set[bytes] = set()
    for (_, row, first), string in sorted(strings):
        for at in range(NAME_BYTES, len(string) - LENGTH + 1):
            window = string[at : at + LENGTH]
            if window in seen:
                yield row, first + at - NAME_BYTES, first + at - NAME_BYTES + LENGTH
            else:
                seen.add(window)


def met(blocks: list[bytes], hot: bool) -> Iterator[tuple]:
    """Merge the runs of a part into repeats, and for very frequent names the earliest of each different string."""
    repeated: list[Stretch] = []
    group: list[tuple[Place, bytes]] = []  # different strings of one name, each at its earliest place
    for string, shared, place in merged([Run.unpacked(block) for block in blocks]):
        if group and string == group[-1][1]:
            first, later = sorted((group[-1][0], place))
            group[-1] = first, string
            repeated.append((later[1], later[2], later[2] + len(string) - NAME_BYTES))
            continue
        if group and (hot or shared < NAME_BYTES):
            if hot:
                yield *group[0][0], None, group[0][1][NAME_BYTES:]
            elif len(group) > 1:
                repeated += shared_windows(group)
            group = []
        group.append((place, string))
    if hot and group:
        yield *group[0][0], None, group[0][1][NAME_BYTES:]
    repeated += shared_windows(group) if len(group) > 1 else ()
    for row, first, end in united(repeated):
        yield None, row, first, end, None


def sorted_strings(sent: DataFrame) -> DataFrame:
    """Bring the runs of each part together and merge them. Repeats have an `end`, open strings a `text`."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, blocks = None, []
        for batch in batches:
            rows = []
            for part, hot, block, row, first, end in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if block is None:
                    rows.append((None, row, first, end, None))
                    continue
                if (part, hot) != at and blocks:
                    rows += met(blocks, at[1])
                    blocks = []
                at = part, hot
                blocks.append(block)
            yield _batch(_FOUND, rows)
        if blocks:
            yield _batch(_FOUND, list(met(blocks, at[1])))

    return stored(sent.repartition("part").sortWithinPartitions("part", "hot").mapInArrow(merge, _FOUND), "repeats")


def repeated_spans(texts: DataFrame, k: int, run_bytes: int) -> DataFrame:
    """(name, row, span, total) of the spans of (row, text) whose name occurs more than once.

    `span` is start * 256 + windows. Of equal names in a piece of a task only the first is counted with
    others, and stands for all of them, so that a frequent name's spans need not meet in one task.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, texts = batch.column(0).to_numpy(), byte_texts(batch.column(1))
            for a, b in slices(texts, run_bytes):
                found = [(x + a + owner, *rest) for x, y in slices(texts[a:b], 1 << 18) for owner, *rest in [spans(texts[a + x : a + y], k)]]
                owner, start, windows, names = (np.concatenate(c) for c in zip(*found, strict=True))
                _, first, total = np.unique(names, return_index=True, return_counts=True)
                stands_for = np.zeros(len(names), np.int64)
                stands_for[first] = total
                columns = names.view(np.int64), rows[owner], start << 8 | windows, stands_for
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["name", "row", "span", "n"])

    found = texts.mapInArrow(read, "name long, row long, span long, n long")
    met_at = F.when(F.col("n") > 0, F.col("name")).otherwise(F.xxhash64("row", "span"))
    total = F.sum("n").over(Window.partitionBy(met_at))
    return found.withColumn("total", total).where("n = 0 or total > 1").select("name", "row", "span", "total")


def repeats(docs: DataFrame, run_bytes: int = RUN_BYTES) -> DataFrame:
    """(row, first, end) of stretches of (id, row, text) made of 100-byte strings that also start earlier.

    Earlier is a smaller id, then a smaller row, then a smaller start. Stretches may overlap.
    """
    names = stored(repeated_spans(docs.select("row", "text"), GRAM, run_bytes), "repeats")
    parts = names.count() // STRINGS_PER_PART + 1
    frequent = stored(names.where(F.col("total") > FREQUENT).select("name", F.lit(1).alias("hot")).distinct(), "repeats")

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[Named]:
        for batch in batches:
            for i, row, text, own in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for name, span, hot in zip(own[::3], own[1::3], own[2::3], strict=True):
                    first = span >> 8
                    content = text[first : first + (span & 255) + LENGTH - 1]
                    yield name.to_bytes(NAME_BYTES, signed=True) + content, (i, row, first), hot == 1

    spans_of = F.flatten(F.collect_list(F.array("name", "span", F.coalesce("hot", F.lit(0)).cast("long"))))
    own = names.join(frequent, "name", "left").groupBy("row").agg(spans_of.alias("own"))
    found = sorted_strings(docs.join(own, "row").select("id", "row", "text", "own").mapInArrow(lambda b: sent_runs(strings(b), parts, run_bytes), _SENT))
    single = sorted_strings(windows(found.where("text is not null"), run_bytes))
    return found.union(single).where("end is not null").select("row", "first", "end")


def windows(found: DataFrame, run_bytes: int) -> DataFrame:
    """Every window of the open strings, as sorted runs that are dealt out by content."""
    parts = found.count() * GRAM // STRINGS_PER_PART + 1

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[Named]:
        for batch in batches:
            for i, row, first, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for at in range(len(text) - LENGTH + 1):
                    yield bytes(NAME_BYTES) + text[at : at + LENGTH], (i, row, first + at), True

    return found.select("id", "row", "first", "text").mapInArrow(lambda b: sent_runs(strings(b), parts, run_bytes), _SENT)


def with_row_numbers(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, row, text) of a Parquet table. `row` is made of the file's number and the place in the file."""
    place = docs.metadataColumn("_metadata")
    slim = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"), place["file_path"].alias("path"), place["row_index"].alias("at"))
    paths = sorted(r.path for r in slim.select("path").distinct().collect())
    files = docs.sparkSession.createDataFrame([(p, i << 36) for i, p in enumerate(paths)], "path string, start long")
    return slim.join(F.broadcast(files), "path").select("id", (F.col("start") + F.col("at")).alias("row"), "text")  # files has one row for each file


def kept_bytes(text: Column, stretches: Column) -> Column:
    """Column function: the bytes of `text` outside all `stretches` (first, end, first, ...), and what was removed."""
    struct = pa.struct([("kept", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())])

    def read(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, stretches in batches:
            rows = []
            for content, own in zip(byte_texts(texts), stretches.to_pylist(), strict=True):
                parts, reached, n_spans = [], 0, 0
                for first, end in sorted(zip(own[::2], own[1::2], strict=True)) if own else ():
                    if first > reached or not n_spans:
                        parts.append(content[reached:first])
                        n_spans += 1
                    reached = max(reached, end)
                kept = b"".join([*parts, content[reached:]])
                rows.append((kept, len(content) - len(kept), n_spans))
            columns = zip(*rows, strict=True) if rows else [()] * 3
            yield pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, struct, strict=True)], fields=list(struct))

    read.__annotations__ = {"batches": Iterator[tuple[pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    return F.arrow_udf(read, "kept binary, n_removed long, n_spans long").asNondeterministic()(text, stretches)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", run_bytes: int = RUN_BYTES) -> DataFrame:
    """Remove from a Parquet table's texts every byte of a 100-byte string that also starts earlier.

    Texts are UTF-8 bytes; a null text is empty. Earlier is a smaller identifier (an integer, null last),
    then an earlier row, then an earlier start in the text. Strings are compared as they stand in the
    input and never cross texts. Returns id_col, n_bytes, n_removed, n_spans (stretches removed) and
    `kept`, the bytes left over, which may cut a character. A task sorts about `run_bytes` at once.
    """
    numbered = with_row_numbers(docs, id_col, text_col)
    ordered = numbered.where(F.octet_length("text") >= LENGTH).withColumn("id", F.coalesce("id", F.lit((1 << 63) - 1)))
    own = repeats(ordered, run_bytes).groupBy("row").agg(F.flatten(F.collect_list(F.array("first", "end"))).alias("own"))
    found = numbered.join(own, "row", "left").select("id", "text", kept_bytes(F.col("text"), F.col("own")).alias("r"))
    return found.select(F.col("id").alias(id_col), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "r.n_removed", "r.n_spans", "r.kept")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages that stand in an earlier one, or earlier in it, are removed."""
    found = without_repeats(documents(spark, folder))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
