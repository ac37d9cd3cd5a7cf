"""Regression, scaling and clustering against closed forms."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from dosewise.operators.models import (describe_columns, drop_incomplete, fit_least_squares,
                                       fit_summary, kmeans_clusters, scale_columns)


def test_least_squares_recovers_an_exact_plane(spark):
    df = spark.createDataFrame([(0.0, 0.0, 5.0), (1.0, 0.0, 7.0), (0.0, 1.0, 2.0),
                                (1.0, 1.0, 4.0)], "lat double, lon double, y double")
    fit = fit_least_squares(df, ["lat", "lon"], "y")
    assert fit.coefficients == pytest.approx([2.0, -3.0])
    assert fit.intercept == pytest.approx(5.0)
    assert fit_summary(df, fit, "y").first()["rmse"] == pytest.approx(0.0, abs=1e-9)


def test_rmse_is_root_mean_square_not_mean_absolute(spark):
    df = spark.createDataFrame([(0.0, 3.0), (1.0, -4.0)], "x double, r double")
    rmse = df.agg(F.sqrt(F.avg(F.pow("r", 2)))).first()[0]
    assert rmse == pytest.approx(3.535534, rel=1e-6)


def test_ridge_matches_the_standardised_normal_equations(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(200, 3)) * [1.0, 10.0, 0.1]
    y = x @ [1.5, -0.2, 4.0] + rng.normal(size=200)
    df = spark.createDataFrame([tuple(map(float, r)) + (float(v),) for r, v in zip(x, y)],
                               "a double, b double, c double, y double")
    fit = fit_least_squares(df, ["a", "b", "c"], "y", reg_param=0.5)
    C = np.cov(x, rowvar=False, bias=True)
    c = np.array([np.cov(x[:, i], y, bias=True)[0, 1] for i in range(3)])
    b = np.linalg.solve(C + 0.5 / y.std() * np.diag(np.diag(C)), c)
    assert fit.coefficients == pytest.approx(list(b), rel=1e-9)
    assert fit.intercept == pytest.approx(y.mean() - b @ x.mean(axis=0), rel=1e-9)


def test_scaling_divides_by_sample_deviation_without_centring(spark):
    df = spark.createDataFrame([(2.0, 5.0), (4.0, 5.0), (6.0, 5.0)], "a double, k double")
    out = scale_columns(df, ["a", "k"]).orderBy("a").collect()
    assert [r.scaled_a for r in out] == pytest.approx([1.0, 2.0, 3.0])
    assert [r.scaled_k for r in out] == [0.0, 0.0, 0.0]


def test_drop_incomplete_drops_null_and_nan(spark):
    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),)], "v double")
    assert drop_incomplete(df, ["v"]).count() == 1


def test_describe_is_typed_and_ordered(spark):
    df = spark.createDataFrame([(1.0, 10), (3.0, 30)], "a double, b int")
    rows = describe_columns(df, ["b", "a"]).collect()
    assert [r.feature for r in rows] == ["b", "a"]
    assert rows[1].mean == 2.0 and rows[1].stddev == pytest.approx(np.sqrt(2.0))


def test_kmeans_recovers_planted_clusters_in_sorted_order(spark):
    df = spark.createDataFrame([(float(v),) for v in [200, 0, 101, 1, 100, 201]], "x double")
    res = kmeans_clusters(df, ["x"], k=3, seed=1)
    centres = [r.centre[0] for r in res.centres.orderBy("cluster").collect()]
    assert centres == pytest.approx([0.5, 100.5, 200.5])
    assert res.cost == pytest.approx(1.5)
    got = {r.x: r.cluster for r in res.assignments.collect()}
    assert got == {0.0: 0, 1.0: 0, 100.0: 1, 101.0: 1, 200.0: 2, 201.0: 2}
