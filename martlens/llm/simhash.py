"""Near-duplicate documents by SimHash and a binary trie self-join.

A text's fingerprint has 64 bits, each the majority of that bit over the hashes of its word shingles.
Two fingerprints within d bits agree on at least one of d + 1 bit fields, so every distinct
fingerprint goes once to each group of equal fields. Inside a group a binary trie is walked against
itself: pairs of nodes go down together, carry the number of bits in which they differ, and are left
as soon as that exceeds d.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.llm.components import connected_components
from martlens.llm.text import LOWER_ASCII, byte_texts, documents, row_id, stored, without_rows

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
FRONTIER = 1 << 19


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of the lower-cased text's word shingles, repeats included; 0 if it has no word."""
    words = text.translate(LOWER_ASCII).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    pairs = zip(starts[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist(), strict=True)
    hashes = np.array([digest(line[a:b], SEED) for a, b in pairs], np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        part = hashes[at : at + (1 << 14)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    majority = np.packbits(counts * 2 > len(hashes), bitorder="little")
    return int(majority.view(np.uint64)[0])


def fingerprint_of(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Column function: the text's fingerprint as a signed long."""

    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = np.array([simhash(t, shingle_words) for t in byte_texts(batch)], np.uint64)
            yield pa.array(found.view(np.int64), pa.int64())

    read.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(read, "long").asNondeterministic()(text)


def _bits(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values).astype(np.int16)


def _union(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the label classes of places a[i] and b[i]; a label is the smallest place of its class."""
    while True:
        x, y = labels[a], labels[b]
        open_ = x != y
        if not open_.any():
            return labels
        a, b, x, y = a[open_], b[open_], x[open_], y[open_]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while True:
            up = labels[labels]
            if np.array_equal(up, labels):
                break
            labels = up


def trie_classes(keys: np.ndarray, group: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Per place, the smallest place linked to it by steps of at most `max_bits` bits within its group.

    `keys` are distinct and sorted within each run of equal `group`. A trie node is a range of places
    that share their first bits. Pairs of nodes that lie wholly in one class already are skipped, so a
    dense cluster is not compared pair by pair.
    """
    n = len(keys)
    labels = np.arange(n)
    if n < 2:
        return labels
    near = np.flatnonzero((group[1:] == group[:-1]) & (_bits(keys[1:] ^ keys[:-1]) <= max_bits))
    labels = _union(labels, near, near + 1)
    edges = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1], [True]]))
    low, high = edges[:-1][np.diff(edges) > 1], edges[1:][np.diff(edges) > 1]
    stack = [(63, low, high, low, high, np.zeros(len(low), np.int16))]
    ones: dict[int, np.ndarray] = {}
    while stack:
        bit, a, a_end, b, b_end, far = stack.pop()
        if len(a) > FRONTIER:
            half = len(a) // 2
            stack += [(bit, *(x[half:] for x in (a, a_end, b, b_end, far))), (bit, *(x[:half] for x in (a, a_end, b, b_end, far)))]
            continue
        changes = np.concatenate([[0], np.cumsum(labels[1:] != labels[:-1])])
        one_class = (changes[a] == changes[a_end - 1]) & (changes[b] == changes[b_end - 1]) & (labels[a] == labels[b])
        leaves = (a_end - a == 1) & (b_end - b == 1)
        x, y = a[leaves & ~one_class], b[leaves & ~one_class]
        linked = _bits(keys[x] ^ keys[y]) <= max_bits
        labels = _union(labels, x[linked], y[linked])
        on = ~(leaves | one_class)
        if bit < 0 or not on.any():
            continue
        a, a_end, b, b_end, far = (v[on] for v in (a, a_end, b, b_end, far))
        if bit not in ones:
            ones[bit] = np.concatenate([[0], np.cumsum((keys >> np.uint64(bit)) & np.uint64(1))]).astype(np.int64)
        sums = ones[bit]
        a_mid, b_mid = a_end - (sums[a_end] - sums[a]), b_end - (sums[b_end] - sums[b])
        own = a == b  # a node against itself: one of its two mixed pairs is enough
        parts = [
            (a, a_mid, b, b_mid, far, None),
            (a_mid, a_end, b_mid, b_end, far, None),
            (a, a_mid, b_mid, b_end, far + 1, None),
            (a_mid, a_end, b, b_mid, far + 1, ~own),
        ]
        kept = []
        for p, p_end, q, q_end, d, also in parts:
            keep = (p_end > p) & (q_end > q) & (d <= max_bits)
            if also is not None:
                keep &= also
            kept.append([v[keep] for v in (p, p_end, q, q_end, d)])
        stack.append((bit - 1, *(np.concatenate(v) for v in zip(*kept, strict=True))))
    return labels


def near_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between distinct `fp` values that connect all those within `max_bits` bits.

    Not every close pair is returned, but every close pair is connected through returned links.
    """
    edges = [64 * i // (max_bits + 1) for i in range(max_bits + 2)]
    fields = [
        F.shiftleft(F.shiftrightunsigned("fp", 64 - high).bitwiseAND(F.lit((1 << (high - low)) - 1)), 3).bitwiseOR(F.lit(i))
        for i, (low, high) in enumerate(zip(edges, edges[1:], strict=False))
    ]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(group: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
            keys = keys.view(np.uint64)
            order = np.lexsort((keys, group))
            group, keys = group[order], keys[order]
            labels = trie_classes(keys, group, max_bits)
            at = np.flatnonzero(labels != np.arange(len(labels)))
            pairs = [pa.array(keys[i].view(np.int64)) for i in (at, labels[at])]
            return pa.RecordBatch.from_arrays(pairs, ["a", "b"])

        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            held.append((batch.column(0).to_numpy(zero_copy_only=False), batch.column(1).to_numpy(zero_copy_only=False)))
            if sum(len(g) for g, _ in held) >= FRONTIER and held[0][0][0] != held[-1][0][-1]:
                group, keys = (np.concatenate(x) for x in zip(*held, strict=True))
                whole = int(np.searchsorted(group, group[-1]))  # the last group may go on
                yield linked(group[:whole], keys[:whole])
                held = [(group[whole:], keys[whole:])]
        if held:
            yield linked(*(np.concatenate(x) for x in zip(*held, strict=True)))

    spread = fingerprints.select(F.explode(F.array(*fields)).alias("field"), "fp").repartition("field")
    return spread.sortWithinPartitions("field").mapInArrow(link, "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """Group the rows of a Parquet table whose fingerprints are linked, directly or through others.

    Returns (row_id, id_col, fingerprint, component_id, kept) for every row. component_id is the
    smallest identifier of the group (null only if all are null); `kept` marks one row of each group,
    that with the smallest identifier, then the first stored one. Texts without words share
    fingerprint 0, which is linked like any other.
    """
    fingerprint = fingerprint_of(F.col(text_col).cast("binary"), shingle_words)
    prints = stored(docs.select(row_id(docs).alias("row_id"), F.col(id_col).alias("id"), fingerprint.alias("fp")), "simhash")
    classes = connected_components(near_links(prints.select("fp").distinct(), max_bits))
    classes = classes.select(F.col("node").alias("fp"), "component")
    first = F.min(F.struct(F.col("id").isNull().alias("n"), "id", "row_id"))
    own = prints.groupBy("fp").agg(first.alias("first")).join(classes, "fp", "left")
    own = stored(own.select("fp", F.coalesce("component", "fp").alias("component"), "first"), "simhash")
    groups = own.groupBy("component").agg(F.min("first").alias("first"))
    chosen = own.drop("first").join(groups, "component").select("fp", "first")
    return prints.join(chosen, "fp").select(
        "row_id",
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("first.id").alias("component_id"),
        (F.col("row_id") == F.col("first.row_id")).alias("kept"),
    )


def without_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each near-duplicate group of a Parquet table, with all its columns."""
    return without_rows(docs, near_duplicates(docs, id_col, text_col).where("not kept"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(documents(spark, folder)).drop("row_id")
