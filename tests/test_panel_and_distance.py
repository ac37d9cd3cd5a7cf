"""Within-unit regression, distance join and scatter cells against direct versions."""

from __future__ import annotations

import math

import numpy as np
import pytest

from dosewise.operators import nearby
from dosewise.operators.panel import within_effect


def _dense(rows):
    """Least squares with a column for every unit and period."""
    units, periods = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    dummies = np.array([[float(r[0] == u) for u in units] + [float(r[1] == p) for p in periods] for r in rows])
    x, y = np.array([r[2] for r in rows]), np.array([r[3] for r in rows])
    left = lambda v: v - dummies @ np.linalg.lstsq(dummies, v, rcond=None)[0]
    r, slope = left(x), left(x) @ left(y) / (left(x) @ left(x))
    e = left(y) - slope * r
    by_unit = sum(sum(a * b for a, b, row in zip(r, e, rows) if row[0] == u) ** 2 for u in units)
    return slope, math.sqrt(by_unit) / (r @ r)


@pytest.mark.parametrize("shift", [0.0, 1000.0])
def test_within_effect_equals_a_dense_fit(spark, shift):
    rng = np.random.default_rng(15)
    rows = [(f"u{u}", p, float(rng.normal() + u + p / 3) + shift * (u == 2), float(rng.normal() + u * p / 9))
            for u in range(7) for p in range(9) if rng.random() < 0.6 or p == u]
    table = spark.createDataFrame(rows, "unit string, p int, x double, y double").repartition(3)
    got = within_effect(table, "x", "y", ["unit"], "p").collect()
    assert len(got) == 1 and got[0][:3] == (len(rows), 7, 9)
    assert got[0][3:] == pytest.approx(_dense([(u, p, x - shift * (u == "u2"), y) for u, p, x, y in rows]), rel=1e-7)


def test_within_effect_without_changes_or_rows(spark):
    table = spark.createDataFrame([("a", 1, 5.1, 1.0), ("a", 2, 6.2, 2.0), ("b", 1, 8.3, 5.0), ("b", 2, 9.4, 1.0)],
                                  "unit string, p int, x double, y double")
    assert within_effect(table, "x", "y", ["unit"], "p").collect() == [(4, 2, 2, None, None)]
    assert within_effect(table.limit(0), "x", "y", ["unit"], "p").collect() == [(0, 0, 0, None, None)]


def test_pairs_within_a_radius_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(nearby, "CROWDED", 5)
    rng = np.random.default_rng(16)
    places = [(89.95, 10.0), (89.96, -170.0), (-90.0, 0.0), (-89.99, 33.0), (10.0, 180.0), (10.0, -179.95), (10.05, 179.99)]
    places += [(lat + rng.normal() / 12, (lon + rng.normal() / 12 + 180) % 360 - 180)
               for lat, lon in [(0, 0), (45, 7), (64.5, -180), (-33, 151)] for _ in range(40)]
    rows = [(i, float(a), float(b)) for i, (a, b) in enumerate(places)]
    points = spark.createDataFrame(rows, "i int, lat double, lon double")
    found = nearby.pairs_within(points, points.withColumnRenamed("i", "j"), 10.0)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan

    def distance(a, b):
        unit = lambda p: np.array([math.cos(math.radians(p[1])) * math.cos(math.radians(p[2])),
                                   math.cos(math.radians(p[1])) * math.sin(math.radians(p[2])), math.sin(math.radians(p[1]))])
        return 2 * 6371 * math.asin(min(1.0, float(np.linalg.norm(unit(a) - unit(b))) / 2))

    expected = sorted((a[0], b[0]) for a in rows for b in rows if distance(a, b) <= 10)
    assert sorted((r.i, r.j) for r in found.collect()) == expected
