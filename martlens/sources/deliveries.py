"""What changed between two deliveries of the star."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlens.sources.star import SCHEMAS, TABLES, Star


def table_diff(earlier: DataFrame, later: DataFrame, key: str) -> DataFrame:
    """Keys whose rows differ between two versions of a table, with the number of rows removed and added.

    Rows are equal if all columns are, NULL equal to NULL, and equal rows cancel out one for one. `change` is
    'added' if the earlier version lacks the key, 'removed' if the later one does, else 'changed'. Both
    versions need the same columns.
    """
    count = lambda name: F.sum(name).alias(name)
    sides = [
        table.select("*", F.lit(n).cast("bigint").alias("_earlier"), F.lit(1 - n).cast("bigint").alias("_later"))
        for table, n in ((earlier, 1), (later, 0))
    ]
    rows = sides[0].unionByName(sides[1]).groupBy(*earlier.columns).agg(count("_earlier"), count("_later"))
    left = F.col("_earlier") - F.col("_later")
    keys = rows.groupBy(F.col(key).cast("string").alias("key_value")).agg(
        count("_earlier"),
        count("_later"),
        F.sum(F.greatest(left, F.lit(0))).alias("removed_rows"),
        F.sum(F.greatest(-left, F.lit(0))).alias("added_rows"),
    )
    change = F.when(F.col("_earlier") == 0, "added").when(F.col("_later") == 0, "removed").otherwise("changed")
    return keys.where("removed_rows + added_rows > 0").select("key_value", change.alias("change"), "removed_rows", "added_rows")


def star_diff(earlier: Star, later: Star) -> DataFrame:
    """`table_diff` of all five tables by their first column, with the table's name."""
    parts = [
        table_diff(earlier.table(name), later.table(name), SCHEMAS[name].fieldNames()[0]).select(F.lit(name).alias("table_name"), "*")
        for name in TABLES
    ]
    return reduce(DataFrame.unionByName, parts)
