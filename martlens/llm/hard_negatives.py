"""Hard negatives for contrastive training: texts of another label that are nearly as close as a positive.

Vectors are compared by the inner product of their components in steps of 1/256, in whole numbers, so
equal scores are equal on every machine. All vectors are sorted by label and first component and cut into
tiles of `TILE_ROWS`. In each tile they are packed into an R-tree by sort-tile-recurse: sorted by one
component, cut into slabs, and each slab again by the next component. The box around each node gives an
interval for every component and so for the inner product with an anchor. A queue opens the box with the
highest possible score first; a box is passed over if it lies outside the wanted scores, or strictly below
the k-th best row found so far.

Anchors meet tiles in blocks. Groups of anchors search a tree together, each box being opened only for
those that need it. The best rows of each tile are then merged. Nothing is approximate.
"""

from __future__ import annotations

import heapq
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlens.llm.text import stored
from martlens.operators.ranking import row_numbers, top_k_per_group

STEPS = 256  # steps between 0 and 1 in which components are compared
TILE_ROWS = 32_768  # vectors in one task at a time: 16 MB at 64 components
BLOCK_ANCHORS = 16_384  # about that many anchors in one task at a time
LEAF_ROWS, FANOUT = 512, 8
GROUP_ANCHORS = 256
_NONE = -(2**62)  # below every score


def filled(lists: pa.ChunkedArray, width: int, free: float) -> np.ndarray:
    """Lists of numbers as rows of `width` numbers; the places that a list lacks hold `free`."""
    values = pc.list_flatten(lists).to_numpy()
    out = np.full((len(lists), width), free, values.dtype)
    out[np.arange(width) < pc.list_value_length(lists).to_numpy()[:, None]] = values
    return out


def packed_order(rows: np.ndarray, places: np.ndarray, coordinates: np.ndarray, leaf: int) -> list[np.ndarray]:
    """Sort-tile-recurse: the places of each leaf's rows."""
    leaves = -(-len(places) // leaf)
    if leaves <= 1 or not len(coordinates):
        return [places[i : i + leaf] for i in range(0, len(places), leaf)]
    places = places[np.argsort(rows[places, coordinates[0]], kind="stable")]
    slabs = int(np.ceil(leaves ** (1 / len(coordinates))))
    size = -(-leaves // slabs) * leaf
    return [part for i in range(0, len(places), size) for part in packed_order(rows, places[i : i + size], coordinates[1:], leaf)]


class Tree:
    """A packed R-tree; level 0 holds the boxes of the leaves, the last level the root."""

    def __init__(self, rows: np.ndarray, leaf: int = LEAF_ROWS):
        spread = np.argsort(-np.ptp(rows, axis=0), kind="stable")
        self.leaves = packed_order(rows, np.arange(len(rows)), spread, leaf)
        self.rows = [rows[places] for places in self.leaves]
        self.levels = [(np.stack([r.min(0) for r in self.rows]), np.stack([r.max(0) for r in self.rows]))]
        while len(self.levels[-1][0]) > 1:
            low, high = self.levels[-1]
            starts = np.arange(0, len(low), FANOUT)
            self.levels.append((np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)))

    def score_bounds(self, level: int, first: int, last: int, positive: np.ndarray, negative: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest possible score of each node from `first` to `last` with each anchor."""
        low, high = (side[first:last].T for side in self.levels[level])
        return positive @ low + negative @ high, positive @ high + negative @ low


def best_rows(tree: Tree, ties: np.ndarray, anchors: np.ndarray, allowed, lowest: np.ndarray, highest: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best rows for each anchor and each of its score windows, as (scores, ties), best first.

    `lowest` and `highest` hold a column for each window. `allowed(anchors, places)` tells which rows
    may be taken. Of equal scores the smaller of `ties` goes first. Free places hold `_NONE`.
    """
    windows = lowest.shape[1]
    scores = np.full((len(anchors) * windows, k), _NONE, anchors.dtype)
    order = np.full(scores.shape, np.iinfo(np.int64).max)
    positive, negative = np.maximum(anchors, 0), np.minimum(anchors, 0)
    top = len(tree.levels) - 1
    low, high = tree.score_bounds(top, 0, 1, positive, negative)
    queue, count = [(0, 0, top, 0, low[:, 0], high[:, 0])], 0
    while queue:
        _, _, level, node, low, high = heapq.heappop(queue)
        needed = np.maximum(lowest, scores[:, -1].reshape(-1, windows))
        open_windows = (high[:, None] >= needed) & (low[:, None] <= highest) & (needed <= highest)
        wanted = np.flatnonzero(open_windows.any(1))
        if not len(wanted):
            continue
        if level:
            first, last = node * FANOUT, min((node + 1) * FANOUT, len(tree.levels[level - 1][0]))
            lows, highs = tree.score_bounds(level - 1, first, last, positive, negative)
            for child in range(first, last):
                count += 1
                possible = -highs[wanted, child - first].max()
                heapq.heappush(queue, (possible, count, level - 1, child, lows[:, child - first], highs[:, child - first]))
            continue
        places = tree.leaves[node]
        found = anchors[wanted] @ tree.rows[node].T
        fits = allowed(wanted, places)
        hits = []
        for w in range(windows):
            at, column = np.nonzero(fits & (found >= needed[wanted, w, None]) & (found <= highest[wanted, w, None]))
            hits.append((wanted[at] * windows + w, found[at, column], ties[places[column]]))
        query, score, tie = (np.concatenate(part) for part in zip(*hits, strict=True))
        if len(query):
            changed = np.unique(query)
            query = np.concatenate([query, np.repeat(changed, k)])
            score = np.concatenate([score, scores[changed].ravel()])
            tie = np.concatenate([tie, order[changed].ravel()])
            sort = np.lexsort((tie, -score, query))
            firsts = np.searchsorted(query[sort], changed)
            kept = sort[firsts[:, None] + np.arange(k)]
            scores[changed], order[changed] = score[kept], tie[kept]
    return scores, order


def _search(anchors: pa.Table, tile: pa.Table, k: int, same_label: bool) -> pa.Table:
    """The best rows of one tile for one block of anchors; see `_best_in_tiles`."""
    vectors = [t.column("vector") for t in (anchors, tile)]
    width = max([1, *(pc.max(pc.list_value_length(v)).as_py() or 0 for v in vectors)])
    asked, rows = (np.floor(STEPS * filled(v, width, 0).astype(np.float64)) for v in vectors)
    if width * float(np.abs(asked).max(initial=0)) * float(np.abs(rows).max(initial=0)) >= 2**53:
        asked, rows = asked.astype(np.int64), rows.astype(np.int64)
    ids, numbers = (tile.column(c).to_numpy() for c in ("vec_id", "row"))
    by_tie = np.lexsort((numbers, ids))
    ties = np.empty(len(ids), np.int64)
    ties[by_tie] = np.arange(len(ids))
    tree = Tree(rows)
    labels, own = pc.cast(tile.column("label"), pa.int64()).to_numpy(), pc.cast(anchors.column("label"), pa.int64()).to_numpy()
    names = anchors.column("row").to_numpy()
    count = pc.max(pc.list_value_length(anchors.column("lowest"))).as_py()
    lows, highs = (filled(anchors.column(c), count, free).astype(asked.dtype) for c, free in (("lowest", 1), ("highest", 0)))
    parts = []
    for first in range(0, len(asked), GROUP_ANCHORS):
        group = slice(first, first + GROUP_ANCHORS)

        def allowed(wanted: np.ndarray, places: np.ndarray, group=group) -> np.ndarray:
            same = own[group][wanted, None] == labels[places]
            return same & (names[group][wanted, None] != numbers[places]) if same_label else ~same

        scores, order = best_rows(tree, ties, asked[group], allowed, lows[group], highs[group], k)
        query, place = np.nonzero(scores > _NONE)
        taken = by_tie[order[query, place]]
        columns = [names[group][query // count], query % count, scores[query, place].astype(np.int64), ids[taken], numbers[taken]]
        parts.append(pa.table([pa.array(c, pa.int64()) for c in columns], ["anchor", "window", "score", "vec_id", "row"]))
    return pa.concat_tables(parts)


def _best_in_tiles(anchors: DataFrame, rows: DataFrame, blocks: int, k: int, same_label: bool) -> DataFrame:
    """(anchor, window, score, vec_id, row): the k best rows of all tiles for each window of each anchor.

    `anchors` has one row per anchor and `tile` to search, with arrays `lowest` and `highest`.
    """
    spread = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    asked = anchors.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks))).repartition(spread, "tile", "block")
    searched = rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>"))).repartition(spread, "tile", "block")

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return pa.table([pa.array([], pa.int64())] * 5, ["anchor", "window", "score", "vec_id", "row"])
        return _search(left, right, k, same_label)

    found = asked.groupBy("tile", "block").cogroup(searched.groupBy("tile", "block")).applyInArrow(search, "anchor long, window long, score long, vec_id long, row long")
    return top_k_per_group(found, ["anchor", "window"], [F.col("score").desc(), F.col("vec_id"), F.col("row")], k, "rank")


def hard_negatives(
    embeddings: DataFrame,
    anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """For each anchor and each of its closest positives, the closest rows of another label in a score window.

    `anchor` tells which rows are anchors. An anchor's positives are the `positives` best other rows of its
    label. A negative's score lies within the two percentages `window` of the positive's; `rank` counts
    them from 1, best first, and equal scores go by identifier. An anchor without such rows has none in
    the result. Columns: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Rows with a null identifier, label, vector or component, or a component that is not finite, take no
    part. Rows with a repeated identifier each count. Components that a shorter vector lacks are 0.
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    columns = [F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("vector")]
    known = embeddings.select(*columns, F.coalesce(anchor, F.lit(False)).alias("anchor")).where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable
    )
    order = [F.col("label"), F.get("vector", F.lit(0)), F.col("vec_id")]
    tile = F.call_function("div", F.col("row") - 1, F.lit(TILE_ROWS))
    rows = row_numbers(known, order, "row").withColumn("tile", tile)
    size = rows.agg(F.max("tile").alias("tiles"), F.count_if("anchor").alias("anchors")).first()
    blocks = max(1, -(-size.anchors // BLOCK_ANCHORS))
    # New column names of the anchors' own, since both sides come from one table.
    anchors = rows.where("anchor").select(*[F.col(c).alias(c) for c in ("row", "vec_id", "label", "vector")])
    searched = rows.select("row", "vec_id", "label", "vector", "tile")

    everything = [F.array(F.lit(v).cast("long")).alias(n) for n, v in (("lowest", _NONE + 1), ("highest", 2**62))]
    tiles_of_label = rows.groupBy("label").agg(F.sequence(F.min("tile"), F.max("tile")).alias("tiles"))
    near = anchors.join(tiles_of_label, "label").select("row", "label", "vector", *everything, F.explode("tiles").alias("tile"))
    closest = _best_in_tiles(near, searched, blocks, positives, same_label=True)

    closest = stored(closest.withColumn("window", F.col("rank") - 1), "hard-negatives").select("anchor", "window", "vec_id", "score")
    least, most = (F.col("score").cast("decimal(20,0)") * F.lit(Decimal(percent) / 100) for percent in window)
    limits = F.struct("window", F.ceil(least).cast("long").alias("lowest"), F.floor(most).cast("long").alias("highest"))
    wanted = closest.groupBy(F.col("anchor").alias("row")).agg(F.sort_array(F.collect_list(limits)).alias("limits"))
    every_tile = F.explode(F.sequence(F.lit(0), F.lit(size.tiles or 0)).cast("array<long>")).alias("tile")
    far = anchors.join(wanted, "row").select("row", "label", "vector", "limits.lowest", "limits.highest", every_tile)
    found = _best_in_tiles(far, searched, blocks, negatives, same_label=False)

    pairs = closest.join(anchors.select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id")), "anchor")
    pairs = pairs.withColumnsRenamed({"vec_id": "positive_id", "score": "positive_score"})
    negative = [F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")]
    return found.join(pairs, ["anchor", "window"]).select("anchor_id", "positive_id", *negative)

