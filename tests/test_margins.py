"""Margin drivers by hand, and the wide line table without lines. All rows are made up for the tests."""

from decimal import Decimal

from edge_star import edge_star
from martlens.sources import quality
from martlens.sources.star import FACT, TABLES


def _line(number, order, product, sales, profit):
    return (f"m{number}", order, product, 1, 1, sales, None, 1, profit, None, None)


def test_the_wide_table_without_joined_lines(spark, scratch):
    star = edge_star(spark)
    for name in TABLES:
        table = star.table(name).where("cust_id = 99") if name == FACT else star.table(name)
        table.write.parquet(f"{scratch}/in/{name}.parquet")
    found = quality.enriched_line_table(spark, f"{scratch}/in", f"{scratch}/out")
    assert found.count() == 0 and found.columns == list(quality.ENRICHED_COLUMNS)
