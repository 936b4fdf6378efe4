"""Prepares a text corpus for training: five stages, each kept as a Parquet table.

Texts without a language go, then exact copies, near copies and texts that hold benchmark passages;
what is left is turned into piece ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlens.llm.decontamination import without_benchmark
from martlens.llm.exact_dedup import without_exact_copies
from martlens.llm.language import in_a_language
from martlens.llm.pieces import with_pieces
from martlens.llm.simhash import without_near_copies
from martlens.llm.text import documents, stored


LOWEST_LANGUAGE_SCORE = 0.3  # mean probability of the likeliest language; real prose of ten words has 0.5 and more


def keep_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in a language that can be told."""
    return in_a_language(docs, lowest_score=LOWEST_LANGUAGE_SCORE)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of texts that are equal but for white space."""
    return without_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return without_near_copies(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no passage with a benchmark item."""
    return without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def to_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as piece ids, with a check that the text can be restored."""
    return with_pieces(docs)


STAGES = [
    ("language", keep_language),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_texts),
    ("pieces", to_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage is written before the next one reads it."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline/{name.replace(' ', '-')}")
    return docs
