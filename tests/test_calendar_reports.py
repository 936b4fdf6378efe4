"""Reports by date with results worked out by hand. All rows are made up for the tests."""

import datetime
from decimal import Decimal

import pytest
from edge_star import edge_star
from pyspark.sql import functions as F
from martlens.sources.deliveries import star_diff, table_diff
from martlens.sources.star import SHIPMENTS

DAY = datetime.date.fromisoformat


@pytest.fixture(scope="module")
def star(spark):
    return edge_star(spark)


def _with_ship_dates(star, dates):
    ship_date = F.element_at(F.create_map(*[F.lit(x) for pair in dates.items() for x in pair]), F.col("ship_id"))
    return star.with_table(SHIPMENTS, star.shipments.withColumn("ship_date", F.to_date(ship_date)))


def test_difference_of_deliveries(spark, star):
    kind = "k int, v string, n double"
    a = spark.createDataFrame([(1, "x", 1.0), (1, "x", 1.0), (2, None, None), (3, "y", 1.0), (None, "z", 1.0)], kind)
    b = spark.createDataFrame([(1, "x", 1.0), (2, None, None), (3, "Y", 1.0), (4, "", None), (4, "", None)], kind)
    found = {tuple(r) for r in table_diff(a, b, "k").collect()}
    assert found == {("1", "changed", 1, 0), ("3", "changed", 1, 1), ("4", "added", 0, 2), (None, "removed", 1, 0)}
    swapped = {tuple(r) for r in table_diff(b, a, "k").collect()}
    turn = {"added": "removed", "removed": "added", "changed": "changed"}
    assert swapped == {(k, turn[c], added, removed) for k, c, removed, added in found}
    assert star_diff(star, star).count() == 0
