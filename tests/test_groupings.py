"""Each grouping of lines by order holds a task's orders in memory, so reports group by order no more than needed."""

import os
import re
from martlens.plans.customers import segment_category_mix
from martlens.sources.star import load_star


def _groupings_by_order(df, capsys):
    """Groupings in the plan that have the order among their keys."""
    capsys.readouterr()
    df.explain("extended")
    plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    return len(re.findall(r"Aggregate \[[^\]]*\bord_id#", plan))


def test_category_mix_counts_orders_without_grouping_lines_first(spark, data_dir, capsys):
    assert _groupings_by_order(segment_category_mix(load_star(spark, os.path.join(data_dir, "sf0.001"))), capsys) == 0
