"""Ranks, positions, tiles and top-k without sending a whole ranking to one task.

An unpartitioned window (`rank() OVER (ORDER BY ...)`) runs in a single task,
and a window partitioned by customer runs a hot customer in a single task. The
operators here get the same numbers from a range-partitioned sort instead:

1. `repartitionByRange` on the full ordering (ties broken by the caller) spreads
   rows, including one dominant value, over many sorted partitions;
2. each row's index within its partition is read from
   `monotonically_increasing_id` (record number in the low 33 bits);
3. the tagged rows are checkpointed once, then partition sizes (one row per
   partition, a proven size bound) are turned into offsets and broadcast,
   giving a global row number;
4. ranks with ties are the smallest row number of each value, found with an
   aggregation and a many-to-one join; per-group positions subtract the group's
   first row number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

PART, PLACE = "_rk_part", "_rk_place"
_OFF, _TOTAL = "_rk_offset", "_rk_total"


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def sorted_parts(df: DataFrame, order: Sequence[Column], num_partitions: int | None = None) -> DataFrame:
    """Rows sorted over range partitions, with the partition's number and a row id that rises within it.

    Range bounds are sampled from the input, whose order after a shuffle is not fixed; the tagged rows
    are materialised once (a reliable checkpoint in the shared folder), so that every later use sees the
    same partitions and ids, also after a lost executor.
    """
    tagged = (
        df.repartitionByRange(_partitions(df, num_partitions), *order)
        .sortWithinPartitions(*order)
        .withColumn(PART, F.spark_partition_id())
        .withColumn(PLACE, F.monotonically_increasing_id())
    )
    return tagged.checkpoint(eager=True)


def row_numbers(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "row_number",
    total: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a global 1-based row number by `order` (a total order), and optionally the row count.

    `order` holds sort expressions such as `F.col("x").desc_nulls_last()`.
    """
    tagged = sorted_parts(df, order, num_partitions)
    sizes = tagged.groupBy(PART).agg(F.count(F.lit(1)).alias("_n"))
    everything = Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = sizes.select(
        PART,
        (F.sum("_n").over(Window.orderBy(PART)) - F.col("_n")).alias(_OFF),
        F.sum("_n").over(everything).alias(_TOTAL),
    )
    local = F.col(PLACE) - F.shiftleft(F.col(PART).cast("bigint"), 33)
    out = tagged.join(F.broadcast(offsets), PART).withColumn(name, F.col(_OFF) + local + 1)
    if total:
        out = out.withColumn(total, F.col(_TOTAL))
    return out.drop(PART, PLACE, _OFF, _TOTAL)


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = None
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_rk_r_{k}")
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_rk_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, "inner").drop(*[f"_rk_r_{k}" for k in keys])


def ranks(
    df: DataFrame,
    value: str,
    descending: bool = True,
    tiebreak: Sequence[Column] = (),
    partition_by: Sequence[str] = (),
    row_number: str | None = None,
    rank: str | None = "rank",
    total: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Positions by `value` (NULLs last), optionally within groups of `partition_by`.

    Adds `rank` (equal values share the smallest position, gaps after ties) and,
    if named, `row_number` ordered by value and then `tiebreak`, and `total`, the
    number of rows in the group. Equal to the window functions of the same name.
    """
    v = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    # The remaining columns end the sort, so a run of equal values (a hot value,
    # or one group with many equal values) is split over range partitions
    # instead of landing on one; ranks do not depend on the order within a run.
    used = {*partition_by, value}
    rest = [
        F.col(f.name).asc_nulls_first()
        for f in df.schema.fields
        if f.name not in used and not isinstance(f.dataType, T.MapType)
    ]
    order = [F.col(p).asc_nulls_first() for p in partition_by] + [v] + list(tiebreak) + rest
    rn = "_rk_rn"
    out = row_numbers(df, order, rn, total="_rk_all", num_partitions=num_partitions)
    if partition_by:
        starts = out.groupBy(*partition_by).agg(
            F.min(rn).alias("_rk_start"), F.count(F.lit(1)).alias("_rk_size")
        )
        out = _null_safe_join(out, starts, partition_by)
    else:
        out = out.withColumn("_rk_start", F.lit(1)).withColumn("_rk_size", F.col("_rk_all"))
    if rank:
        keys = list(partition_by) + [value]
        firsts = out.groupBy(*keys).agg(F.min(rn).alias("_rk_first"))
        out = _null_safe_join(out, firsts, keys).withColumn(rank, F.col("_rk_first") - F.col("_rk_start") + 1)
    if row_number:
        out = out.withColumn(row_number, F.col(rn) - F.col("_rk_start") + 1)
    if total:
        out = out.withColumn(total, F.col("_rk_size"))
    return out.drop(rn, "_rk_all", "_rk_start", "_rk_size", "_rk_first")


def percent_rank_of(rank: Column, total: Column) -> Column:
    """(rank − 1) / (N − 1) as a double; 0 when N = 1."""
    return F.when(total > 1, (rank - 1) / (total - 1)).otherwise(F.lit(0.0))


def ntile_of(row_number: Column, total: Column, k: int) -> Column:
    """Equal-count bucket of a 1-based row number among `total` rows, larger buckets first."""
    q = F.call_function("div", total, F.lit(k))
    r = total - q * k
    big = r * (q + 1)
    first = F.call_function("div", row_number - 1, q + 1) + 1
    rest = r + F.call_function("div", row_number - 1 - big, F.nullif(q, F.lit(0))) + 1
    return F.when(row_number <= big, first).otherwise(rest).cast("bigint")


def top_k(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first n rows by `order`; planned as a distributed partial top-k."""
    return df.orderBy(*order).limit(n)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int, name: str) -> DataFrame:
    """At most n rows per group numbered 1.. by `order`.

    The filter on a literal lets Spark cut each group to n rows before the
    shuffle (a partial window group limit), so a hot group stays small.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("bigint")).where(F.col(name) <= n)


def rank_small(df: DataFrame, order: Sequence[Column], name: str, dense: bool = False, partition_by: Sequence[str] = ()) -> DataFrame:
    """Rank rows of a small, bounded frame (calendar periods, sub-categories, a top-n cut)."""
    w = Window.partitionBy(*partition_by).orderBy(*order) if partition_by else Window.orderBy(*order)
    fn = F.dense_rank() if dense else F.rank()
    return df.withColumn(name, fn.over(w).cast("bigint"))


def percentile_tiers(
    df: DataFrame,
    value: str,
    cuts: Sequence[float],
    labels: Sequence[str],
    name: str,
    percent_rank: str | None = None,
) -> DataFrame:
    """Label rows by their descending percent rank of `value` (NULLs last).

    A row gets labels[i] for the first cut it is strictly below, else the last
    label; tied values share a rank and so a label. The rank and row count stay
    as `_pt_rank` and `_pt_n` for callers that format the rank; optionally the
    unrounded percent rank is kept as `percent_rank`.
    """
    if len(labels) != len(cuts) + 1:
        raise ValueError("need one label more than cuts")
    ranked = ranks(df, value, descending=True, rank="_pt_rank", total="_pt_n")
    pr = percent_rank_of(F.col("_pt_rank"), F.col("_pt_n"))
    label = F.lit(labels[-1])
    for cut, lab in reversed(list(zip(cuts, labels))):
        label = F.when(pr < cut, lab).otherwise(label)
    out = ranked.withColumn(name, label)
    if percent_rank:
        out = out.withColumn(percent_rank, pr)
    return out


def quantile_buckets(df: DataFrame, order: Sequence[Column], k: int, name: str) -> DataFrame:
    """Equal-count buckets 1..k by `order` (a total order); earlier buckets take the extra rows."""
    numbered = row_numbers(df, order, "_qb_rn", total="_qb_n")
    return numbered.withColumn(name, ntile_of(F.col("_qb_rn"), F.col("_qb_n"), k)).drop("_qb_rn", "_qb_n")
