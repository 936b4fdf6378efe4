"""Benchmark decontamination by winnowing.

Words become numbers, k consecutive numbers one hash, and of every w consecutive hashes the smallest
is kept as a fingerprint. Two texts that share k + w - 1 = 10 words keep the same fingerprint inside
the shared span, so joining the fingerprints of documents and benchmark misses no span of that length.
Each joined pair is then extended word by word, which also rejects chance hits.

Most documents share nothing with the benchmark. A bitmap of fixed size tells tasks which fingerprints can
occur there at all, and only those of a document are joined.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.llm.text import byte_texts, documents, mix64, row_id, slices, split_words, stored, without_rows

SPAN_WORDS = 10
GRAM_WORDS = 6
BITMAP_BITS = 27  # a bitmap of 16 MB, however large the benchmark is

_NONE = np.uint64((1 << 64) - 1)
_SPAN = pa.struct([("first", pa.int32()), ("end", pa.int32())])
_MARK = pa.struct([("span", pa.int32()), ("hash", pa.int64())])
_MARKS = "n_words long, marks array<struct<span: int, hash: long>>"


def gram_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """A hash of every k consecutive word numbers; those with a number 0 get the largest value."""
    n = len(words) - k + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    hashes, valid = np.zeros(n, np.uint64), np.ones(n, bool)
    for i in range(k):
        part = words[i : i + n]
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + part.astype(np.uint64)
        valid &= part > 0
    return np.where(valid, np.minimum(mix64(hashes), _NONE - np.uint64(1)), _NONE)


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Places whose hash is the smallest of some `window` consecutive ones; all of equal ones."""
    if window == 1 or len(hashes) < window:
        return np.flatnonzero(hashes != _NONE) if window == 1 else np.empty(0, np.int64)
    n = len(hashes) - window + 1
    lowest = hashes[:n].copy()
    for i in range(1, window):
        np.minimum(lowest, hashes[i : i + n], out=lowest)
    highest = np.zeros(len(hashes), np.uint64)  # of the minima of all windows that hold a place
    for i in range(window):
        np.maximum(highest[i : i + n], lowest, out=highest[i : i + n])
    return np.flatnonzero((highest == hashes) & (hashes != _NONE))


@dataclass
class Fingerprints:
    """Fingerprints of benchmark texts. `scales`: (k, shortest span) to sorted hashes and places."""

    numbers: dict[bytes, int] = field(default_factory=dict)
    words: np.ndarray = field(default_factory=lambda: np.empty(0, np.int32))
    owner: np.ndarray = field(default_factory=lambda: np.empty(0, np.int32))
    items: list[str] = field(default_factory=list)
    scales: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)


def fingerprints(items: list[tuple[str | None, str | None]], span: int = SPAN_WORDS, k: int = GRAM_WORDS) -> Fingerprints:
    """Index (item, text) pairs. An item of fewer than `span` words is one span of its own length."""
    index = Fingerprints()
    words, owner, by_length = [], [], {}
    for name, text in items:
        own = [index.numbers.setdefault(w, len(index.numbers) + 1) for w in split_words((text or "").encode())]
        if own:
            by_length.setdefault(min(len(own), span), []).append((len(words), len(own)))
            words += [*own, -1]
            owner += [len(index.items)] * (len(own) + 1)
            index.items.append(name or "")
    index.words, index.owner = np.array(words, np.int32), np.array(owner, np.int32)
    for length, places in by_length.items():
        size = k if length == span else length
        found = [
            (hashes[at], at + start)
            for start, n in places
            for hashes in [gram_hashes(index.words[start : start + n], size)]
            for at in [winnow(hashes, length - size + 1)]
        ]
        hashes, at = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.argsort(hashes, kind="stable")
        index.scales[size, length] = hashes[order], at[order]
    return index


def occurrences(words: np.ndarray, index: Fingerprints) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(first, end, item) of stretches of `words` that stand in an item and cover every shared span."""
    for (k, span), (keys, places) in index.scales.items():
        hashes = gram_hashes(words, k)
        at = winnow(hashes, span - k + 1)
        low = np.searchsorted(keys, hashes[at])
        found = low < len(keys)
        found[found] = keys[low[found]] == hashes[at[found]]
        at, low = at[found], low[found]
        counts = np.searchsorted(keys, hashes[at], "right") - low
        total = np.cumsum(counts)
        first = 0
        while first < len(at):  # pairs of a document place and a benchmark place, about a million at once
            end = max(first + 1, int(np.searchsorted(total, (total[first - 1] if first else 0) + 1_000_000, "right")))
            n = counts[first:end]
            here = np.repeat(at[first:end], n)
            there = places[np.repeat(low[first:end] - np.cumsum(n) + n, n) + np.arange(n.sum())]
            same = np.ones(len(here), bool)
            for i in range(k):
                same &= words[here + i] == index.words[there + i]
            here, there = here[same], there[same]
            left, right = np.zeros(len(here), np.int64), np.zeros(len(here), np.int64)
            for side, step, start in ((left, -1, -1), (right, 1, k)):
                alive = np.ones(len(here), bool)
                for i in range(span - k):
                    a, b = here + start + step * i, there + start + step * i
                    alive &= (a >= 0) & (a < len(words)) & (b >= 0) & (b < len(index.words))
                    alive[alive] = words[a[alive]] == index.words[b[alive]]
                    side += alive
            whole = left + k + right >= span
            yield (here - left)[whole], (here + k + right)[whole], index.owner[there[whole]]
            first = end


def _search(texts: list[bytes], index: Fingerprints) -> Iterator[tuple[int, list[tuple[int, int]], list[str]]]:
    """Per text: its number of words, the matched (first, end) stretches, and the items found."""
    number = index.numbers.get
    for first, end in slices(texts):
        counts, words = [], []
        for text in texts[first:end]:
            own = split_words(text)
            counts.append(len(own))
            words += [number(w, 0) for w in own]
            words.append(0)
        starts = np.cumsum([0] + [n + 1 for n in counts])
        found = [np.concatenate(x) for x in zip(*occurrences(np.array(words, np.int32), index), strict=True)]
        spans: dict[int, list[tuple[int, int]]] = {}
        items: dict[int, set[str]] = {}
        if found:
            a, b, owner = found
            doc = np.searchsorted(starts, a, "right") - 1
            rows = np.unique(np.stack([doc, a - starts[doc], b - starts[doc]], 1), axis=0)
            for d, x, y in rows.tolist():
                spans.setdefault(d, []).append((x, y))
            for d, item in np.unique(np.stack([doc, owner], 1), axis=0).tolist():
                items.setdefault(d, set()).add(index.items[item])
        for d, n in enumerate(counts):
            yield n, spans.get(d, []), sorted(items.get(d, ()))


def _marks(texts: list[bytes], spans: list[int] | None, bitmap: np.ndarray | None) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Per text: its number of words, and its distinct (span length, fingerprint) pairs.

    Without `spans` each text is a benchmark item, with fingerprints for its own span only. With a
    `bitmap`, fingerprints that are not in it are left out.
    """
    for first, end in slices(texts):
        split = [split_words(text) for text in texts[first:end]]
        sizes = np.array([len(words) for words in split])
        words = np.fromiter((crc32(w) + 1 if w is not None else 0 for own in split for w in (*own, None)), np.int64, sizes.sum() + len(sizes))
        starts = np.cumsum(np.append(0, sizes + 1))
        found: list[np.ndarray] = []
        for span in spans if spans is not None else np.unique(np.minimum(sizes[sizes > 0], SPAN_WORDS)).tolist():
            size = GRAM_WORDS if span == SPAN_WORDS else span
            hashes = gram_hashes(words, size)
            at = winnow(hashes, span - size + 1)
            if bitmap is not None:
                bits = hashes[at] >> np.uint64(65 - (8 * len(bitmap)).bit_length())
                at = at[(bitmap[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8)) & 1 > 0]
            owner = np.searchsorted(starts, at, "right") - 1
            if spans is None:
                own = np.minimum(sizes[owner], SPAN_WORDS) == span
                at, owner = at[own], owner[own]
            found.append(np.stack([owner, np.full(len(at), span), hashes[at].view(np.int64)], 1))
        marks: list[list[tuple[int, int]]] = [[] for _ in split]
        for owner, span, value in np.unique(np.concatenate(found), axis=0).tolist() if found else ():
            marks[owner].append((span, value))
        yield from zip(sizes.tolist(), marks, strict=True)


def text_marks(text: Column, spans: list[int] | None = None, bitmap: bytes | None = None, spark: SparkSession | None = None) -> Column:
    """Column function: struct of `n_words` and `marks`, the fingerprints to join; see `_marks`."""
    shared = spark.sparkContext.broadcast(bitmap) if spark else None

    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bits = np.frombuffer(shared.value, np.uint8) if shared else None
        for batch in batches:
            n, marks = zip(*_marks(byte_texts(batch), spans, bits), strict=True) if len(batch) else ((), ())
            yield pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(marks, pa.list_(_MARK))], ["n_words", "marks"])

    read.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(read, _MARKS).asNondeterministic()(text)


def shared_spans(text: Column, item: Column) -> Column:
    """Column function: the (first, end) stretches of a text's words that stand in one benchmark item."""

    def read(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        index = functools.lru_cache(maxsize=256)(lambda content: fingerprints([("", content)]))
        for texts, items in batches:
            pairs = zip(byte_texts(texts), items.to_pylist(), strict=True)
            yield pa.array([next(_search([t], index(i)))[1] for t, i in pairs], pa.list_(_SPAN))

    read.__annotations__ = {"batches": Iterator[tuple[pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    return F.arrow_udf(read, "array<struct<first: int, end: int>>").asNondeterministic()(text, item)


def fingerprint_bitmap(marks: DataFrame) -> bytes:
    """Which leading bits the fingerprints of `marks` have; `BITMAP_BITS` bound its size."""
    place = F.shiftrightunsigned("hash", 64 - BITMAP_BITS) + 1
    parts = marks.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    out = np.zeros(1 << BITMAP_BITS - 3, np.uint8)
    for row in parts.collect():
        own = np.frombuffer(bytes(row.bits), np.uint8)
        out[(row.part - 1) * len(own) :][: len(own)] = own
    return out.tobytes()


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """The words of each row of a Parquet table, and the rows that share spans with benchmark items.

    First (row_id, n_words) of all rows, then (row_id, item_id, spans) of each row and item that share any.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").alias("item")).distinct()
    items = stored(items.withColumn("marks", text_marks(F.col("item").cast("binary"))["marks"]).where(F.size("marks") > 0), "benchmark")
    keyed = items.withColumn("item_row", row_id(items))
    marks = keyed.select("item_row", F.inline("marks"))
    spans = [r.span for r in marks.select("span").distinct().collect()]  # 10 at most
    rows = docs.select(row_id(docs).alias("row_id"), F.col(text_col).alias("text"))
    read = text_marks(F.col("text").cast("binary"), spans, fingerprint_bitmap(marks), spark)
    words = stored(rows.select("row_id", read.alias("r")).select("row_id", "r.*"), "benchmark")
    pairs = stored(words.select("row_id", F.inline("marks")).join(marks, ["span", "hash"]).select("row_id", "item_row").distinct(), "benchmark")
    both = pairs.join(rows, "row_id").join(keyed.select("item_row", "item_id", "item"), "item_row")
    hits = both.select("row_id", "item_id", shared_spans(F.col("text").cast("binary"), F.col("item")).alias("spans"))
    return words.drop("marks"), hits.where(F.size("spans") > 0)


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How much of each text of a Parquet table stands in benchmark items.

    Any 10 consecutive words of an item, or a shorter item as a whole, count wherever they occur. Returns
    id_col, n_words, n_hit (words inside an occurrence), n_items and items_sha256 (of the sorted,
    comma-joined item_ids). Null texts and items have no words; a null item_id is written as empty.
    """
    words, hits = benchmark_hits(docs, benchmark, text_col)
    covered = F.aggregate(
        F.array_sort("spans"),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("reached")),
        lambda done, span: F.struct(
            (done["n"] + F.greatest(F.lit(0), span["end"] - F.greatest(span["first"], done["reached"]))).alias("n"),
            F.greatest(done["reached"], span["end"]).alias("reached"),
        ),
        lambda done: done["n"].cast("long"),
    )
    found = hits.groupBy("row_id").agg(
        F.flatten(F.collect_set("spans")).alias("spans"), F.array_sort(F.collect_set(F.coalesce("item_id", F.lit("")))).alias("items")
    )
    found = found.select("row_id", covered.alias("n_hit"), F.size("items").cast("long").alias("n_items"), F.array_join("items", ",").alias("items"))
    ids = docs.select(row_id(docs).alias("row_id"), F.col(id_col).alias("id"))
    none = F.lit(0).cast("long")
    return ids.join(words, "row_id").join(found, "row_id", "left").select(
        F.col("id").alias(id_col),
        "n_words",
        F.coalesce("n_hit", none).alias("n_hit"),
        F.coalesce("n_items", none).alias("n_items"),
        F.sha2(F.coalesce("items", F.lit("")).cast("binary"), 256).alias("items_sha256"),
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of a Parquet table whose text shares no span with any benchmark item, with all their columns."""
    return without_rows(docs, benchmark_hits(docs, benchmark, text_col)[1].select("row_id").distinct())


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in benchmark items, to keep test material out of training."""
    found = contamination(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.withColumn("contaminated", F.col("n_hit") > 0)
