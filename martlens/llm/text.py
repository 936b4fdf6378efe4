"""Shared pieces of the text operators: byte-level word splitting and intermediate tables.

The operators see a text as UTF-8 bytes. A null text is an empty text. Functions that take a text
column send only that column to Python, in Arrow batches, so other columns of the table, whatever
their names, stay in the JVM.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.session import run_dir

_UPPER, _LOWER = bytes(range(65, 91)), bytes(range(97, 123))
LOWER_ASCII = bytes.maketrans(_UPPER, _LOWER)
WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"

# Lower-cases A-Z and turns every ASCII byte that is neither a letter nor a digit into a space.
_WORD_BYTES = bytearray(LOWER_ASCII)
for _byte in range(128):
    if not chr(_byte).isalnum():
        _WORD_BYTES[_byte] = 32
WORD_BYTES = bytes(_WORD_BYTES)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The `documents` table of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def byte_texts(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as bytes; null becomes empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    if not (pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type)):
        column = column.cast(kind)
    return [text or b"" for text in column.to_pylist()]


def slices(texts: list[bytes], limit: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Consecutive (first, end) ranges of texts with about `limit` bytes each, one text at least."""
    first = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield first, i
            first, size = i, 0
        size += len(text)
    if first < len(texts):
        yield first, len(texts)


def few_texts(column: pa.Array, rows: int = 256) -> Iterator[list[bytes]]:
    """The texts of an Arrow column as bytes, some rows at a time: Python objects take far more room than the column."""
    for first in range(0, len(column), rows):
        yield byte_texts(column.slice(first, rows))


def split_words(text: bytes) -> list[bytes]:
    """Lower-case words of letters and digits; every byte from 0x80 on belongs to a word."""
    return text.translate(WORD_BYTES).split()


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (splitmix finaliser), so that their order is like random."""
    v = values.astype(np.uint64)
    v = (v ^ (v >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    v = (v ^ (v >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return v ^ (v >> np.uint64(31))


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write an intermediate table to the cluster's shared folder and read it back.

    Later steps then start from files that survive the loss of an executor.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_id(df: DataFrame) -> Column:
    """What tells a row of a Parquet table apart, even if its identifier is null or repeated: file and place.

    It is the same in every scan, whatever executors take part and however the files are split.
    """
    place = df.metadataColumn("_metadata")
    return F.struct(F.xxhash64(place["file_path"]).alias("file"), place["row_index"].alias("row"))


def unused_name(df: DataFrame) -> str:
    """A column name that no column of `df` has, without dots."""
    return "_" * (1 + max((len(name) for name in df.columns), default=0))


def without_rows(df: DataFrame, dropped: DataFrame) -> DataFrame:
    """A Parquet table without the rows whose `row_id` is in `dropped`, with all its columns."""
    name = "_".join(["row", *df.columns])
    gone = dropped.select(F.col("row_id").alias(name))
    return df.withColumn(name, row_id(df)).join(gone, name, "left_anti").drop(name)
