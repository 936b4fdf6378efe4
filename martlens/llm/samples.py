"""Bounded samples of labelled rows, to train classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PARTS = 1 << 30


def balanced_sample(rows: DataFrame, id_col: str, label_col: str, per_label: int, spare: str | None = None) -> DataFrame:
    """About `per_label` rows of each non-null label, chosen by a hash of the identifier, or of `spare` where that is null.

    The chance of a row depends on its label's count over all rows, so the sample has the same size
    and make-up however large the table is.
    """
    counts = rows.where(F.col(label_col).isNotNull()).groupBy(label_col).count().collect()
    share = F.lit(0)
    for row in counts:
        share = F.when(F.col(label_col) == F.lit(row[0]), min(_PARTS, int(_PARTS * per_label / row["count"]))).otherwise(share)
    chance = F.xxhash64(F.col(id_col), F.lit("sample"))
    if spare:
        chance = F.when(F.col(id_col).isNull(), F.xxhash64(F.col(spare), F.lit("sample"))).otherwise(chance)
    return rows.where(F.pmod(chance, F.lit(_PARTS)) < share)


def fold(id_col: str, folds: int):
    """Column function: the row's fold, from the CRC-32 of its identifier as text."""
    return F.pmod(F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")), F.lit(folds))
