"""Exact deduplication through content-defined chunk recipes.

Each text, without white space, is cut into chunks where a rolling hash of the last 32 bytes says
so. A chunk's identifier is a digest, accepted only once all chunks that share it are proven equal.
A text is then the ordered list of its chunk identifiers, its recipe, and equal texts have equal
recipes. Chunk contents move once, each distinct chunk of a task once; from there on only recipes do.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.llm.text import WHITE_SPACE, byte_texts, documents, row_id, slices, stored, without_rows

WINDOW = 32
CUT_MASK = np.uint32(0xFFF00000)  # a cut every 4096 bytes on average
LONGEST_CHUNK = 1 << 16

_GEAR = np.random.default_rng(20).integers(0, 1 << 32, 256, dtype=np.uint32)


def chunk_ends(texts: list[bytes]) -> list[list[int]]:
    """Where the chunks of each text end. The last end is the text's length; an empty text has none.

    Whether a place is a cut depends on the 32 bytes before it alone, so an insertion moves only the
    cuts next to it. A stretch without cuts is divided every `LONGEST_CHUNK` bytes.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    rolled = _GEAR[data]
    for step in (1, 2, 4, 8, 16):
        shifted = rolled[:-step] << np.uint32(step)
        rolled[step:] += shifted
    cuts = np.flatnonzero((rolled & CUT_MASK) == 0) + 1
    starts = np.cumsum([0] + [len(t) for t in texts])
    firsts = np.searchsorted(cuts, starts[:-1] + WINDOW)
    lasts = np.searchsorted(cuts, starts[1:])
    ends = []
    for text, start, first, last in zip(texts, starts.tolist(), firsts.tolist(), lasts.tolist(), strict=False):
        own, at = [], 0
        for end in [*(cuts[first:last] - start).tolist(), len(text)]:
            own.extend(range(at + LONGEST_CHUNK, end, LONGEST_CHUNK))
            if end > at:
                own.append(end)
            at = end
        ends.append(own)
    return ends


def _chunks(column: pa.Array, digest_bytes: int) -> Iterator[tuple[bytes, list[tuple[bytes, bytes]]]]:
    """Per text: the text without white space and its (identifier, content) chunks."""
    texts = [text.translate(None, WHITE_SPACE) for text in byte_texts(column)]
    for first, end in slices(texts):
        part = texts[first:end]
        for text, ends in zip(part, chunk_ends(part), strict=True):
            contents = [text[a:b] for a, b in zip([0, *ends], ends, strict=False)]
            yield text, [(hashlib.blake2b(c, digest_size=digest_bytes).digest(), c) for c in contents]


def recipe_of(text, digest_bytes: int = 16):
    """Column function: the text's `recipe` and the `sha256` of its UTF-8 bytes without white space."""

    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sums, recipes = [], []
            for whole, chunks in _chunks(batch, digest_bytes):
                sums.append(hashlib.sha256(whole).hexdigest())
                recipes.append([identifier for identifier, _ in chunks])
            yield pa.StructArray.from_arrays(
                [pa.array(sums, pa.string()), pa.array(recipes, pa.list_(pa.binary()))], ["sha256", "recipe"]
            )

    read.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(read, "sha256 string, recipe array<binary>").asNondeterministic()(text)


def chunk_store(docs: DataFrame, text_col: str = "text", digest_bytes: int = 16) -> DataFrame:
    """The corpus' distinct chunks: (chunk_id, content)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {chunk for _, chunks in _chunks(batch.column(0), digest_bytes) for chunk in chunks}
            ids, contents = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.binary()), pa.array(contents, pa.binary())], ["chunk_id", "content"]
            )

    return docs.select(F.col(text_col).cast("binary")).mapInArrow(read, "chunk_id binary, content binary").distinct()


def verified_digest_size(docs: DataFrame, text_col: str = "text", digest_bytes: int = 16) -> int:
    """The first digest size, doubled from `digest_bytes`, at which no two different chunks share an identifier."""
    while True:
        clashes = chunk_store(docs, text_col, digest_bytes).groupBy("chunk_id").count().where("count > 1")
        if clashes.limit(1).count() == 0:
            return digest_bytes
        if digest_bytes >= 64:
            raise ValueError("different chunks share a 64-byte digest")
        digest_bytes = min(64, digest_bytes * 2)


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest_bytes: int = 16
) -> DataFrame:
    """Group the rows of a Parquet table whose texts are equal but for white space.

    Returns (row_id, id_col, keep_id, group_size, kept, text_sha256) for every row. Of each group the
    text with the most code points in its original form stays; ties go to the smallest identifier
    (null last), then to the first stored row, so exactly one row of a group is kept. Null and empty
    texts, and texts of white space alone, form one group.
    """
    digest_bytes = verified_digest_size(docs, text_col, digest_bytes)
    slim = docs.select(row_id(docs).alias("row_id"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    read = slim.select(
        "row_id", "id", F.coalesce(F.length("text"), F.lit(0)).alias("n_points"), recipe_of(F.col("text").cast("binary"), digest_bytes).alias("r")
    )
    recipes = stored(read.select("row_id", "id", "n_points", "r.sha256", "r.recipe"), "exact-dedup")
    rank = F.struct((-F.col("n_points")).alias("p"), F.col("id").isNull().alias("n"), "id", "row_id")
    groups = stored(recipes.groupBy("recipe").agg(F.min(rank).alias("best"), F.count("*").alias("group_size")), "exact-dedup")
    return recipes.join(groups, "recipe").select(
        "row_id",
        F.col("id").alias(id_col),
        F.col("best.id").alias("keep_id"),
        "group_size",
        (F.col("row_id") == F.col("best.row_id")).alias("kept"),
        F.col("sha256").alias("text_sha256"),
    )


def without_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of a Parquet table that `exact_duplicates` keeps, with all their columns."""
    return without_rows(docs, exact_duplicates(docs, id_col, text_col).where("not kept"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all documents: which row stays for each, and the size of its group."""
    return exact_duplicates(documents(spark, folder)).drop("row_id")
