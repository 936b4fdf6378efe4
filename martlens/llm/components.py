"""Connected components of a large graph by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlens.llm.text import stored


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(node, component) for every node of `edges` (a, b); the component is its smallest node.

    Alternates two steps until nothing changes: each node links its larger neighbours, then its
    smaller ones, to the smallest node it knows. Both keep the components, and the graph turns into
    stars after about log(n) rounds. Minima are combined before the shuffle and stored before they are
    joined, so that Spark can split the partition of a node with very many neighbours.
    """
    links = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    for _ in range(max_rounds):
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = stored(both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")), "components")
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = stored(large, "components")
        smallest = stored(large.groupBy("a").agg(F.min("b").alias("m")), "components")
        small = large.join(smallest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        after = stored(small.where("a != b").distinct(), "components")
        changed = after.join(links, ["a", "b"], "left_anti").limit(1).count() or after.count() != links.count()
        links = after
        if not changed:
            roots = links.select(F.col("b").alias("node")).distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                roots.select("node", F.col("node").alias("component"))
            )
    raise RuntimeError(f"no stable components after {max_rounds} rounds")
