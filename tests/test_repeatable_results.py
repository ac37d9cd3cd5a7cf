"""Results that must not depend on partitioning, small scales or odd number text."""

import pytest

from dosewise.functions.columns import text_to_double
from dosewise.operators import models
from dosewise.plans import locations


def test_only_number_text_is_read_as_a_number(spark):
    rows = [("12",), (" 3.5 ",), ("-1e3",), (".5",), ("12d",), ("1f",), ("NaN",), ("NA",), ("-",), ("",), (None,)]
    found = spark.createDataFrame(rows, "v string").select(text_to_double("v")).collect()
    assert [r[0] for r in found] == [12.0, 3.5, -1000.0, 0.5] + [None] * 7


def test_sample_is_the_same_for_any_partitioning(spark, sf001):
    before, samples = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for parts in (3, 23):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            samples.append(sorted(locations.sampled_location_points(spark, sf001, fraction=0.1).collect(), key=str))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert samples[0] and samples[0] == samples[1]


def test_sample_does_not_depend_on_the_pills(spark, monkeypatch):
    def points(extra):
        return lambda *_: spark.range(2000).selectExpr(
            "concat('B', id) AS buyer_dea_no", "1 AS month", "id / 100 AS lon", "id / 90 AS lat", f"id + {extra} AS dosage_units")

    samples = []
    for extra in (0.1, 0.1000001):
        monkeypatch.setattr(locations, "pharmacy_location_points", points(extra))
        samples.append(sorted(r.buyer_dea_no for r in locations.sampled_location_points(spark, "", fraction=0.1).collect()))
    assert samples[0] and samples[0] == samples[1]


def test_unconverged_clusters_are_an_error(spark):
    points = spark.createDataFrame([(float(i * i % 101),) for i in range(101)], "x double")
    with pytest.raises(RuntimeError, match="converge"):
        models.kmeans_clusters(points, ["x"], k=3, max_iter=1)


def test_small_scales_still_get_a_slope(spark):
    line = spark.createDataFrame([(i / 1e5, float(i)) for i in range(10)], "x double, y double")
    assert models.fit_least_squares(line, ["x"], "y").coefficients[0] == pytest.approx(1e5)
