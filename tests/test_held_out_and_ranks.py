"""Held-out errors, constants per place, rank correlations and running totals against direct versions."""

from __future__ import annotations

import numpy as np
import pytest

from dosewise.operators.models import fit_with_constants, held_out_errors, rank_correlations
from dosewise.operators.ranking import running_totals
from dosewise.plans import buyers


def test_held_out_errors_equal_separate_fits(spark):
    rng = np.random.default_rng(20)
    rows = [(int(m), float(a), float(a * 3 + m + rng.normal()), float(2 * a + rng.normal() * 5 + 100))
            for m, a in zip(rng.integers(1, 6, 200), rng.normal(40, 9, 200))]
    table = spark.createDataFrame(rows, "month int, a double, b double, y double").repartition(3)
    data = np.array(rows)
    found = held_out_errors(table, ["a", "b"], "y", "month")
    assert [f[0] for f in found] == [1, 2, 3, 4, 5]
    for month, n, rmse, fitted in found:
        out = data[:, 0] == month
        x = np.column_stack([np.ones(len(data)), data[:, 1:3]])
        b = np.linalg.lstsq(x[~out], data[~out, 3], rcond=None)[0]
        off = (data[:, 3] - x @ b) ** 2
        assert n == out.sum() and (rmse, fitted) == pytest.approx((off[out].mean() ** 0.5, off[~out].mean() ** 0.5))
    assert held_out_errors(table.where("month = 2"), ["a", "b"], "y", "month")[0][2:] == (None, None)
    assert held_out_errors(table.limit(0), ["a", "b"], "y", "month") == []


def test_constants_per_place_equal_a_dense_fit(spark):
    rng = np.random.default_rng(21)
    rows = [(f"z{rng.integers(0, 12)}", "ABC"[rng.integers(0, 3)], int(rng.integers(1, 13)), float(rng.normal(500, 90)))
            for _ in range(150)] + [("alone", "D", 3, 7.0)]
    table = spark.createDataFrame(rows, "place string, kind string, month int, y double").repartition(3)
    fitted, rmse = fit_with_constants(table, "place", "kind", "month", "y")
    x = np.array([[float(r[0] == p) for p in sorted({r[0] for r in rows})]
                  + [float(r[1] == k) for k in "ABCD"] + [r[2]] for r in rows])
    y = np.array([r[3] for r in rows])
    line = x @ np.linalg.lstsq(x, y, rcond=None)[0]
    assert rmse == pytest.approx(np.sqrt(np.mean((y - line) ** 2)))
    got = fitted.collect()
    assert len(got) == len({r[:2] for r in rows})
    for r in got:
        own = [i for i, row in enumerate(rows) if row[:2] == (r.place, r.kind)]
        assert (r.n_rows, r.mean_label, r.mean_fitted) == pytest.approx((len(own), y[own].mean(), line[own].mean()))
    fitted, rmse = fit_with_constants(table.limit(0), "place", "kind", "month", "y")
    assert fitted.isEmpty() and rmse is None


def test_rank_correlations_share_ranks_among_ties(spark):
    import pandas as pd
    rng = np.random.default_rng(22)
    frame = pd.DataFrame({"a": rng.integers(0, 4, 90), "b": rng.integers(0, 9, 90), "c": 1}).astype(float)
    frame["b"] += frame["a"]
    table = spark.createDataFrame(frame).repartition(4)
    rows = [tuple(r) for r in rank_correlations(table, ["b", "a", "c"]).collect()]
    expected = frame.a.rank().corr(frame.b.rank())
    assert rows == [("a", "b", 90, pytest.approx(expected)), ("a", "c", 90, None), ("b", "c", 90, None)]
    assert [r.correlation for r in rank_correlations(table.limit(0), ["a", "b"]).collect()] == [None]


def test_running_totals_across_ranges(spark):
    rows = [(g, v, v % 5) for g in "ab" for v in range(500)]
    found = running_totals(spark.createDataFrame(rows, "g string, v int, n int").repartition(5), "g", "v", ["n"])
    assert found.count() == 1000
    assert all(r.n_before == sum(v % 5 for v in range(r.v)) for r in found.collect())
