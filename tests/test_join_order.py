"""Wide line tables join the long texts of customers late, so that few joins move them."""

import os
import re

from helpers import rows_of

from martlens.sources import conformed, quality


def _joined_keys(df, capsys):
    """Keys of the joins, the first join first."""
    capsys.readouterr()
    df.explain("extended")
    plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    return re.findall(r"Join \w+, \((\w+)#", plan)[::-1]


def test_customer_texts_are_joined_after_orders_and_shipments(spark, data_dir, capsys):
    tables = quality.read_raw(spark, os.path.join(data_dir, "sf0.001"))
    order = ["ship_id", "ord_id", "cust_id", "prod_id"]
    assert _joined_keys(quality.enriched_lines(tables), capsys) == order
    assert _joined_keys(conformed._joined(tables), capsys) == order


def test_texts_of_a_small_catalogue_are_joined_after_the_lines_moved_to_their_month(spark, data_dir, capsys):
    tables = quality.read_raw(spark, os.path.join(data_dir, "sf0.001"))
    small, large = quality.enriched_lines(tables), quality.enriched_lines(tables, broadcast_limit=0)
    assert rows_of(small) == rows_of(large)
    for lines, joined_later in ((small, ["prod_id"]), (large, [])):
        capsys.readouterr()
        lines.explain("extended")
        above_the_move = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("RebalancePartitions")[0]
        assert re.findall(r"Join \w+, \((\w+)#", above_the_move) == joined_later
