import numpy as np
import pytest
from pyspark.sql import functions as F

from martlens.llm import hard_negatives as h


def _by_definition(rows, positives=5, negatives=10):
    """All pairs compared in plain Python; rows are (vec_id, label, vector), every third identifier is an anchor."""
    usable = [
        (i, label, [int(np.floor(256 * float(np.float32(x)))) for x in vector])
        for i, label, vector in rows
        if None not in (i, label, vector) and all(x is not None and np.isfinite(x) for x in vector)
    ]
    found = []
    for a, (anchor, own, vector) in enumerate(usable):
        if anchor % 3:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v, strict=False)), i, label, b) for b, (i, label, v) in enumerate(usable))
        for positive, i, *_ in [s for s in scored if s[2] == own and s[3] != a][:positives]:
            fits = [(j, -s) for s, j, label, _ in scored if label != own and 30 * -positive <= 100 * -s <= 90 * -positive]
            found += [(anchor, i, r + 1, j, -positive, s) for r, (j, s) in enumerate(fits[:negatives])]
    return sorted(found)


def _rows(width, count=160, seed=2):
    """Vectors around a few centres, a third of them equal, with nulls, infinities and repeated rows."""
    pick = np.random.default_rng(seed)
    centres = pick.normal(size=(4, width))
    rows = [(i, int(pick.integers(3)), (centres[i % 4] + pick.normal(size=width) / 4).tolist()) for i in range(count)]
    rows += [(1000 + i, i % 3, [0.5] * width) for i in range(count // 2)]
    odd = [(None, 1, [0.1] * width), (3000, None, [0.1] * width), (3003, 1, None), (3006, 1, [None] * width), (3009, 1, [float("inf")] * width)]
    return [*rows, *odd, (3012, 1, [float("nan")] * width), (3015, 2, []), (3018, 0, [0.7]), rows[1], rows[3], rows[3]]


@pytest.mark.parametrize(("width", "tile"), [(2, 64), (24, 100_000)])
def test_negatives_match_a_comparison_of_all_pairs(spark, monkeypatch, width, tile):
    monkeypatch.setattr(h, "TILE_ROWS", tile)
    monkeypatch.setattr(h, "BLOCK_ANCHORS", 40)
    rows = _rows(width)
    table = spark.createDataFrame([(*row, 1) for row in rows], "vec_id long, label int, embedding array<float>, row int")
    found = h.hard_negatives(table, F.col("vec_id") % 3 == 0).collect()
    assert sorted(map(tuple, found)) == _by_definition(rows)


def test_no_anchors_and_an_empty_table(spark):
    table = spark.createDataFrame([(1, 1, [0.5]), (2, 2, [0.4])], "vec_id long, label int, embedding array<float>")
    assert h.hard_negatives(table, F.lit(False)).count() == 0
    assert h.hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_boxes_that_cannot_hold_a_wanted_row_stay_closed():
    rows = np.random.default_rng(1).integers(0, 1000, (4096, 2)).astype(float)
    tree, opened = h.Tree(rows, leaf=32), []

    def allowed(wanted, places):
        opened.append(len(places))
        return np.ones((len(wanted), len(places)), bool)

    anchors = np.array([[3.0, 4.0]])
    lowest, highest = np.array([[2000.0, h._NONE]]), np.array([[2500.0, 2.0**62]])
    scores, order = h.best_rows(tree, np.arange(4096), anchors, allowed, lowest, highest, 3)
    exact = rows @ anchors[0]
    ranked = sorted((-s, i) for i, s in enumerate(exact))
    assert [(-s, i) for s, i in zip(scores[1], order[1], strict=True)] == ranked[:3]
    assert [(-s, i) for s, i in zip(scores[0], order[0], strict=True)] == [r for r in ranked if 2000 <= -r[0] <= 2500][:3]
    assert sum(opened) < len(rows) / 4


def test_scores_beyond_the_exact_range_of_floats(spark):
    rows = [(0, 1, [4e6, 1.0]), (1, 1, [4e6, 1.0]), (2, 2, [2e6, 1.0]), (4, 2, [2e6, 1.25])]
    found = h.hard_negatives(spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>"), F.col("vec_id") == 0)
    big = 4 * 10**6 * 256
    assert [(r.negative_id, r.negative_score) for r in found.orderBy("rank").collect()] == [(4, big * big // 2 + 256 * 320), (2, big * big // 2 + 256 * 256)]
