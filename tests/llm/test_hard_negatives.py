"""Hard negatives against brute force on small made-up vectors."""

import numpy as np
import pytest

from dosewise.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, vector array<long>, tree string"


def _direct(rows, anchors, percent=80, k=5):
    best = lambda some: sorted(some, key=lambda x: (-x[0], x[1]))[:k]
    out = []
    for anchor, label, vector in (r for r in rows if r[0] in anchors):
        scores = [(sum(a * b for a, b in zip(vector, v)), i, other) for i, other, v in rows if i != anchor]
        for top, positive, _ in best([s for s in scores if s[2] == label]):
            inside = [s for s in scores if s[2] != label and percent * top <= 100 * s[0] <= 100 * top]
            out += [(anchor, positive, rank, i, top, score) for rank, (score, i, _) in enumerate(best(inside), 1)]
    return sorted(out)


@pytest.mark.parametrize("scale", [1, 100_000_000])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, scale):
    monkeypatch.setattr(hn, "_ANCHORS", 7)
    monkeypatch.setattr(hn, "_CHUNK", 90)
    rng = np.random.default_rng(13)
    centres = rng.integers(-9, 10, (5, 6))
    labels = rng.integers(0, 5, 400)
    points = (centres[labels] + rng.integers(-3, 4, (400, 6))) * scale
    labels[::11] = 0
    rows = [(i, int(label), v.tolist()) for i, (label, v) in enumerate(zip(labels, points))]
    odd = [(None, 1, [1] * 6), (400, None, [1] * 6), (500, 1, None)]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], SCHEMA).repartition(4)
    found = sorted(map(tuple, hn.hard_negatives(table, table.vec_id % 20 == 0).collect()))
    assert found == _direct(rows, range(0, 400, 20)) and found


def test_hard_negatives_of_an_empty_table(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert hn.hard_negatives(table, table.vec_id == 0).isEmpty()


def test_bounds_leave_most_rows_unscored():
    rng = np.random.default_rng(14)
    anchors, rows = rng.integers(-5, 6, (50, 8)) + 1000, rng.integers(-1000, 1000, (3000, 8))
    seen = 0
    for anchor, found, scores in hn.walk_tree(anchors, rows, lambda a, low, high: (high >= 5_000_000) & (low <= 6_000_000)):
        true = rows @ anchors[anchor]
        assert (scores == true[found]).all()
        assert set(np.flatnonzero((true >= 5_000_000) & (true <= 6_000_000))) <= set(found)
        seen += len(found)
    assert seen < 0.2 * 50 * 3000 + 3000
