"""Pharmacy locations: map tables, coverage and the location regression."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosewise.functions import norm_text
from dosewise.operators import enrich
from dosewise.operators.models import fit_least_squares
from dosewise.operators.nearby import pairs_within
from dosewise.operators.rollups import sum_or_zero
from dosewise.plans import common
from dosewise.session import materialize

# Marker size of a map point: a floor of 1 plus a slope per pill.
MARKER_SLOPE = 0.000053
MARKER_FLOOR = 1.0


def marker_size(units: str = "dosage_units") -> F.Column:
    return F.col(units) * F.lit(MARKER_SLOPE) + F.lit(MARKER_FLOOR)


def pharmacy_month_locations(spark: SparkSession, data_dir: str, year: int = 2012) -> DataFrame:
    """One year's buyer-months with coordinates; null coordinates kept."""
    joined = enrich.join_locations(common.buyer_months(spark, data_dir, year),
                                   common.locations(spark, data_dir))
    return joined.select("buyer_dea_no", "year", "month", "dosage_units", "lat", "lon")


def pharmacy_location_points(spark: SparkSession, data_dir: str, year: int = 2012) -> DataFrame:
    """One map point per pharmacy-month, sized by pills (no aggregation)."""
    pts = common.pharmacy_points(spark, data_dir, year)
    return pts.select("buyer_dea_no", "month", "lon", "lat", "dosage_units",
                      marker_size().alias("marker_size"))


def pharmacy_location_totals(spark: SparkSession, data_dir: str, year: int = 2012) -> DataFrame:
    """One map point per pharmacy location with its year total of pills."""
    totals = (common.sales(spark, data_dir).where(F.col("year") == year)
              .groupBy("buyer_dea_no").agg(F.sum("dosage_unit").alias("dosage_units")))
    locs = common.locations(spark, data_dir).where(
        F.col("lat").isNotNull() & F.col("lon").isNotNull())
    joined = enrich.join_locations(totals, locs)
    return joined.select("buyer_dea_no", "lat", "lon", "dosage_units",
                         marker_size().alias("marker_size"))


def pharmacy_neighbourhood_pills(spark: SparkSession, data_dir: str, year: int = 2012,
                                 radius_km: float = 10.0) -> DataFrame:
    """A year's pills of each pharmacy and of all other buyers within ``radius_km`` of it.

    One row per map point; a neighbour with several points near it counts once.
    """
    units = (common.sales(spark, data_dir).where(F.col("year") == year).groupBy("buyer_dea_no")
             .agg(sum_or_zero("dosage_unit").alias("units")))
    points = materialize(enrich.join_locations(units, common.locations(spark, data_dir)).where(
        "lat IS NOT NULL AND lon IS NOT NULL").select("buyer_dea_no", "lat", "lon", "units").distinct())
    places = points.select(F.col("buyer_dea_no").alias("neighbour"), "lat", "lon", F.col("units").alias("pills"))
    keys = ["buyer_dea_no", "lat", "lon", "units"]
    near = pairs_within(points, places, radius_km).where("neighbour != buyer_dea_no")
    around = near.groupBy(*keys, "neighbour").agg(F.any_value("pills").alias("pills")).groupBy(*keys).agg(
        F.count("*").alias("n"), F.sum("pills").alias("pills"))
    return points.join(around, keys, "left").select(
        *keys, F.coalesce("n", F.lit(0)).alias("n_neighbours"),
        (F.col("units") + F.coalesce("pills", F.lit(0.0))).alias("area_units"))


def pharmacy_location_grid(spark: SparkSession, data_dir: str, year: int = 2012,
                           cell: float = 0.5) -> DataFrame:
    """Pills per fixed-size map cell: a map whose size is bounded by area."""
    pts = common.pharmacy_points(spark, data_dir, year)
    cells = pts.select("buyer_dea_no", "dosage_units",
                       F.floor(F.col("lat") / cell).cast("int").alias("lat_cell"),
                       F.floor(F.col("lon") / cell).cast("int").alias("lon_cell"))
    return (cells.groupBy("lat_cell", "lon_cell")
            .agg(F.count(F.lit(1)).alias("n_points"),
                 F.count_distinct("buyer_dea_no").alias("n_buyers"),
                 F.sum("dosage_units").alias("dosage_units"))
            .withColumn("marker_size", marker_size()))


def sampled_location_points(spark: SparkSession, data_dir: str, year: int = 2012,
                            fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Sample of the pharmacy-month map points, for drawing a map at any data size.

    A point is kept if a hash of its buyer, month, place and the seed falls below
    ``fraction``. Its pills are no part of the hash, as the last digits of a sum
    depend on the order of adding."""
    pts = pharmacy_location_points(spark, data_dir, year)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "buyer_dea_no", "month", "lat", "lon"), 11) / float(1 << 53)
    return pts.where(draw < fraction)


def pharmacy_location_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each business type's buyers and pills that have a location."""
    sales_rows = (common.records(spark, data_dir)
                  .where(norm_text("transaction_code") == "S")
                  .select(norm_text("buyer_bus_act").alias("bus_act"), "buyer_dea_no",
                          "dosage_unit"))
    located = (common.locations(spark, data_dir)
               .where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
               .select("buyer_dea_no").distinct()
               .withColumn("located", F.lit(True)))
    # Reduce to one row per (type, buyer) before the location join, so the
    # join never sees raw shipment rows.
    per_buyer = (sales_rows.groupBy("bus_act", "buyer_dea_no")
                 .agg(F.sum("dosage_unit").alias("units")))
    joined = per_buyer.join(located, "buyer_dea_no", "left")
    is_located = F.coalesce(F.col("located"), F.lit(False))
    return (joined.groupBy("bus_act")
            .agg(F.count(F.lit(1)).alias("n_buyers"),
                 F.count_if(is_located).alias("n_located"),
                 F.sum("units").alias("dosage_units"),
                 F.coalesce(F.sum(F.when(is_located, F.col("units"))), F.lit(0.0))
                 .alias("located_units")))


def _location_fit(spark: SparkSession, data_dir: str, year: int):
    rows = materialize(common.pharmacy_points(spark, data_dir, year))
    fit = fit_least_squares(rows, ["lat", "lon"], "dosage_units")
    return rows, fit


def location_regression(spark: SparkSession, data_dir: str, year: int = 2012) -> DataFrame:
    """Least squares of pharmacy-month pills on latitude and longitude."""
    rows, fit = _location_fit(spark, data_dir, year)
    pred = fit.prediction()
    return rows.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(fit.intercept).cast("double").alias("intercept"),
        F.lit(fit.coefficients[0]).cast("double").alias("coef_lat"),
        F.lit(fit.coefficients[1]).cast("double").alias("coef_lon"),
        F.sqrt(F.avg(F.pow(F.col("dosage_units") - pred, 2))).alias("rmse"))


def actual_vs_predicted_by_account(spark: SparkSession, data_dir: str,
                                   year: int = 2012) -> DataFrame:
    """Actual and fitted pills per pharmacy-month from one projection."""
    rows, fit = _location_fit(spark, data_dir, year)
    pred = fit.prediction()
    return rows.select("buyer_dea_no", "month", "lat", "lon",
                       F.col("dosage_units").alias("actual"),
                       pred.alias("predicted"),
                       (F.col("dosage_units") - pred).alias("residual"))


# Check SQL (DuckDB) stating what the queries above return; the tests compare.
_POINTS_SQL = common.EFFECTIVE_SALES_SQL + """,
buyer_months AS (
    SELECT buyer_dea_no, year, month, sum(dosage_unit) AS dosage_units
    FROM sales WHERE year = 2012 GROUP BY ALL
), located AS (
    SELECT b.buyer_dea_no, b.year, b.month, b.dosage_units, l.lat, l.lon
    FROM buyer_months b JOIN pharmacy_locations l ON l.buyer_dea_no = b.buyer_dea_no
), points AS (
    SELECT * FROM located
    WHERE dosage_units IS NOT NULL AND NOT isnan(dosage_units) AND lat IS NOT NULL
      AND NOT isnan(lat) AND lon IS NOT NULL AND NOT isnan(lon)
), fit AS (
    SELECT (covar_pop(lat, dosage_units) * var_pop(lon) - covar_pop(lon, dosage_units)
                * covar_pop(lat, lon)) / (var_pop(lat) * var_pop(lon) - covar_pop(lat, lon) ^ 2)
               AS coef_lat,
           (var_pop(lat) * covar_pop(lon, dosage_units) - covar_pop(lat, lon)
                * covar_pop(lat, dosage_units)) / (var_pop(lat) * var_pop(lon)
                - covar_pop(lat, lon) ^ 2) AS coef_lon,
           avg(dosage_units) AS my, avg(lat) AS mlat, avg(lon) AS mlon
    FROM points
), model AS (
    SELECT coef_lat, coef_lon, my - coef_lat * mlat - coef_lon * mlon AS intercept FROM fit
)
"""

PHARMACY_MONTH_LOCATIONS_SQL = _POINTS_SQL + "SELECT * FROM located"

PHARMACY_LOCATION_POINTS_SQL = _POINTS_SQL + """
SELECT buyer_dea_no, month, lon, lat, dosage_units, dosage_units * 0.000053 + 1 AS marker_size
FROM points
"""

PHARMACY_LOCATION_TOTALS_SQL = common.EFFECTIVE_SALES_SQL + """,
totals AS (SELECT buyer_dea_no, sum(dosage_unit) AS dosage_units FROM sales WHERE year = 2012
           GROUP BY buyer_dea_no)
SELECT t.buyer_dea_no, l.lat, l.lon, t.dosage_units, t.dosage_units * 0.000053 + 1 AS marker_size
FROM totals t JOIN pharmacy_locations l ON l.buyer_dea_no = t.buyer_dea_no
WHERE l.lat IS NOT NULL AND l.lon IS NOT NULL
"""

PHARMACY_LOCATION_GRID_SQL = _POINTS_SQL + """
SELECT CAST(floor(lat / 0.5) AS INTEGER) AS lat_cell, CAST(floor(lon / 0.5) AS INTEGER) AS lon_cell,
       count(*) AS n_points, count(DISTINCT buyer_dea_no) AS n_buyers,
       sum(dosage_units) AS dosage_units, sum(dosage_units) * 0.000053 + 1 AS marker_size
FROM points GROUP BY ALL
"""

PHARMACY_LOCATION_COVERAGE_SQL = """
WITH rows AS (
    SELECT upper(trim(buyer_bus_act)) AS bus_act, buyer_dea_no, dosage_unit
    FROM shipment_records WHERE upper(trim(transaction_code)) = 'S'
), located AS (
    SELECT DISTINCT buyer_dea_no FROM pharmacy_locations WHERE lat IS NOT NULL AND lon IS NOT NULL
)
SELECT r.bus_act, count(DISTINCT r.buyer_dea_no) AS n_buyers,
       count(DISTINCT r.buyer_dea_no) FILTER (WHERE l.buyer_dea_no IS NOT NULL) AS n_located,
       sum(r.dosage_unit) AS dosage_units,
       coalesce(sum(r.dosage_unit) FILTER (WHERE l.buyer_dea_no IS NOT NULL), 0.0) AS located_units
FROM rows r LEFT JOIN located l ON l.buyer_dea_no = r.buyer_dea_no GROUP BY r.bus_act
"""

LOCATION_REGRESSION_SQL = _POINTS_SQL + """
SELECT count(*) AS n_rows, any_value(m.intercept) AS intercept, any_value(m.coef_lat) AS coef_lat,
       any_value(m.coef_lon) AS coef_lon,
       sqrt(avg((p.dosage_units - (m.intercept + m.coef_lat * p.lat + m.coef_lon * p.lon)) ^ 2))
           AS rmse
FROM points p, model m
"""

ACTUAL_VS_PREDICTED_BY_ACCOUNT_SQL = _POINTS_SQL + """
SELECT p.buyer_dea_no, p.month, p.lat, p.lon, p.dosage_units AS actual,
       m.intercept + m.coef_lat * p.lat + m.coef_lon * p.lon AS predicted,
       p.dosage_units - (m.intercept + m.coef_lat * p.lat + m.coef_lon * p.lon) AS residual
FROM points p, model m
"""

# Every pharmacy against every other one.
PHARMACY_NEIGHBOURHOOD_PILLS_SQL = common.EFFECTIVE_SALES_SQL + """,
units AS (SELECT buyer_dea_no, coalesce(sum(dosage_unit), 0) AS units FROM sales WHERE year = 2012 GROUP BY 1),
points AS (SELECT DISTINCT u.buyer_dea_no, lat, lon, units FROM units u JOIN pharmacy_locations USING (buyer_dea_no)
           WHERE lat IS NOT NULL AND lon IS NOT NULL),
near AS (
    SELECT DISTINCT p.buyer_dea_no, p.lat, p.lon, q.buyer_dea_no AS neighbour, q.units AS pills
    FROM points p JOIN points q ON p.buyer_dea_no <> q.buyer_dea_no
    WHERE 2 * 6371 * asin(sqrt(sin(radians(p.lat - q.lat) / 2) ^ 2 + cos(radians(p.lat)) * cos(radians(q.lat))
                               * sin(radians(p.lon - q.lon) / 2) ^ 2)) <= 10
)
SELECT p.buyer_dea_no, p.lat, p.lon, p.units, count(n.neighbour) AS n_neighbours,
       p.units + coalesce(sum(n.pills), 0) AS area_units
FROM points p LEFT JOIN near n ON n.buyer_dea_no = p.buyer_dea_no AND n.lat = p.lat AND n.lon = p.lon
GROUP BY p.buyer_dea_no, p.lat, p.lon, p.units
"""
