"""Range-partitioned ranks and neighbours equal Spark's window functions, ties and NULLs included."""

import random
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from martlens.operators.ranking import ntile_of, percent_rank_of, ranks, row_numbers


def _frame(spark, n=1500, groups=7, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # one dominant group and one dominant value, plus NULL values
        g = 0 if rnd.random() < 0.4 else rnd.randint(1, groups)
        v = None if rnd.random() < 0.05 else (Decimal("5.00") if rnd.random() < 0.3 else Decimal(rnd.randint(0, 300)) / 4)
        rows.append((i, g, v))
    return spark.createDataFrame(rows, "id bigint, g bigint, v decimal(12,2)")


def test_global_rank_and_tiles_match_windows(spark):
    df = _frame(spark)
    mine = ranks(df, "v", tiebreak=[F.col("id").asc()], row_number="rn", rank="rk", total="n", num_partitions=5)
    mine = mine.select("id", "rn", "rk", percent_rank_of(F.col("rk"), F.col("n")).alias("pr"), ntile_of(F.col("rn"), F.col("n"), 4).alias("q"))
    w = Window.orderBy(F.col("v").desc_nulls_last(), F.col("id"))
    wr = Window.orderBy(F.col("v").desc_nulls_last())
    ref = df.select(
        "id", F.row_number().over(w).alias("rn"), F.rank().over(wr).alias("rk"),
        F.percent_rank().over(wr).alias("pr"), F.ntile(4).over(w).alias("q"),
    )
    assert sorted(map(tuple, mine.collect())) == sorted(map(tuple, ref.collect()))


def test_grouped_rank_matches_partitioned_window(spark):
    df = _frame(spark, seed=11)
    mine = ranks(df, "v", partition_by=["g"], tiebreak=[F.col("id").asc()], row_number="rn", rank="rk", num_partitions=6)
    w = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last(), F.col("id"))
    wr = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())
    ref = df.select("id", "g", "v", F.row_number().over(w).alias("rn"), F.rank().over(wr).alias("rk"))
    assert sorted(map(tuple, mine.select("id", "g", "v", "rn", "rk").collect())) == sorted(map(tuple, ref.collect()))


def test_row_numbers_are_dense_and_total(spark):
    df = spark.range(0, 1000).withColumn("k", F.col("id") % 10)
    out = row_numbers(df, [F.col("k").asc(), F.col("id").desc()], "rn", total="n", num_partitions=7)
    got = sorted(r["rn"] for r in out.collect())
    assert got == list(range(1, 1001))
    assert {r["n"] for r in out.select("n").distinct().collect()} == {1000}


def test_single_row_and_empty_input(spark):
    one = spark.createDataFrame([(1, Decimal("3.00"))], "id bigint, v decimal(12,2)")
    r = ranks(one, "v", rank="rk", total="n").select(percent_rank_of(F.col("rk"), F.col("n")).alias("pr")).first()
    assert r["pr"] == 0.0
    empty = one.limit(0)
    assert ranks(empty, "v", rank="rk", total="n").count() == 0


def test_ranks_without_tiebreak_on_a_hot_value(spark):
    rnd = random.Random(5)
    # most rows share one value, and one group holds most rows; some rows repeat exactly
    rows = [(i % 997, 0 if rnd.random() < 0.7 else rnd.randint(1, 4), Decimal("9.99") if rnd.random() < 0.6 else Decimal(rnd.randint(0, 50)))
            for i in range(2000)]
    df = spark.createDataFrame(rows, "id bigint, g bigint, v decimal(12,2)")
    mine = ranks(df, "v", partition_by=["g"], rank="rk", total="n", num_partitions=6)
    wr = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())
    ref = df.select("id", "g", "v", F.rank().over(wr).alias("rk"), F.count(F.lit(1)).over(Window.partitionBy("g")).alias("n"))
    assert sorted(map(tuple, mine.select("id", "g", "v", "rk", "n").collect())) == sorted(map(tuple, ref.collect()))
    glob = ranks(df, "v", rank="rk", num_partitions=6)
    ref = df.select("id", "g", "v", F.rank().over(Window.orderBy(F.col("v").desc_nulls_last())).alias("rk"))
    assert sorted(map(tuple, glob.select("id", "g", "v", "rk").collect())) == sorted(map(tuple, ref.collect()))
