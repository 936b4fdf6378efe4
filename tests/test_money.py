"""Exact rounding of quotients: the Spark expression against Python's decimal module."""

from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from martlens.functions.money import fraction4, mean2, money, ratio2


def expected_ratio2(n, d):
    if n is None or d is None or Decimal(d) == 0:
        return None
    return (Decimal(n) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


CASES = [
    ("1.00", "3.00"), ("2.00", "3.00"), ("-2.00", "3.00"), ("2.00", "-3.00"), ("-2.00", "-3.00"),
    ("0.05", "10.00"), ("-0.05", "10.00"), ("0.15", "10.00"), ("100.00", "20001.00"), ("0.00", "5.00"),
    ("5.00", "0.00"), (None, "1.00"), ("1.00", None), ("12345678.91", "0.07"), ("-0.01", "2.00"), ("0.01", "2.00"),
]


def test_ratio2_matches_decimal_rounding(spark):
    df = spark.createDataFrame(CASES, "n string, d string").select(
        F.col("n").cast("decimal(12,2)").alias("n"), F.col("d").cast("decimal(12,2)").alias("d")
    )
    got = [r["q"] for r in df.select(ratio2(F.col("n"), F.col("d")).alias("q")).collect()]
    assert got == [expected_ratio2(n, d) for n, d in CASES]


def test_ratio2_on_integers_and_finer_scales(spark):
    df = spark.createDataFrame([(7, 2), (-7, 2), (1, 8), (5, 0)], "n bigint, d bigint")
    got = [r["q"] for r in df.select(ratio2(F.col("n"), F.col("d")).alias("q")).collect()]
    assert got == [Decimal("3.50"), Decimal("-3.50"), Decimal("0.13"), None]
    fine = spark.createDataFrame([("0.0049995", "1")], "n string, d string").select(
        ratio2(F.col("n").cast("decimal(14,7)"), F.col("d").cast("decimal(14,7)")).alias("q")
    )
    assert fine.first()["q"] == Decimal("0.00")


def test_mean_rounds_from_exact_value(spark):
    # 100 / 20001 = 0.0049997..., rounds to 0.00; a 6-place intermediate would give 0.01
    df = spark.createDataFrame([("100.00", 20001)], "s string, c bigint")
    got = df.select(mean2(F.col("s").cast("decimal(12,2)"), F.col("c")).alias("m")).first()["m"]
    assert got == Decimal("0.00")


def test_money_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([("1.005",), ("-1.005",), ("2.004",)], "x string")
    got = [r["m"] for r in df.select(money(F.col("x").cast("decimal(14,4)")).alias("m")).collect()]
    assert got == [Decimal("1.01"), Decimal("-1.01"), Decimal("2.00")]


@pytest.mark.parametrize("n,d,want", [(0, 0, 0.0), (1, 3, 0.3333), (2, 3, 0.6667), (1, 1, 1.0), (5, 10, 0.5)])
def test_fraction4(spark, n, d, want):
    df = spark.createDataFrame([(n, d)], "n bigint, d bigint")
    assert df.select(fraction4(F.col("n"), F.col("d")).alias("f")).first()["f"] == want
