"""Labour-force tables and their link to shipments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosewise.operators import enrich, labour
from dosewise.operators.models import drop_incomplete, fit_least_squares, pearson, rank_correlations
from dosewise.operators.panel import within_effect
from dosewise.plans import common
from dosewise.session import materialize


def labour_series_parsed(spark: SparkSession, data_dir: str,
                         lo: int = 2005, hi: int = 2012) -> DataFrame:
    """Typed series rows with years strictly between ``lo`` and ``hi``."""
    parsed = labour.parse_series(common.labour_series(spark, data_dir))
    return labour.filter_year_range(parsed, lo, hi, inclusive=False)


def county_labour_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas of type F (the county areas) with an upper-cased name."""
    areas = common.labour_areas(spark, data_dir)
    return areas.where(F.col("area_type") == "F").select(
        "area_code", "area_name", F.upper("area_name").alias("upper_name"))


def county_unemployment_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per county area and year: mean monthly rate and published annual rate."""
    return labour.annual_unemployment(common.labour_series(spark, data_dir),
                                      common.labour_areas(spark, data_dir)).select(
        "area_code", "year", "area_name", "monthly_mean", "n_months", "annual_value")


def county_month_unemployment(spark: SparkSession, data_dir: str,
                              first_year: int = 2006, last_year: int = 2012) -> DataFrame:
    """County-months of sales with the county's monthly unemployment rate."""
    months = labour.filter_year_range(common.county_months(spark, data_dir),
                                      first_year, last_year, inclusive=True)
    out = labour.attach_unemployment(months, common.labour_series(spark, data_dir),
                                     common.labour_areas(spark, data_dir))
    return out.select("state", "county", "year", "month", "n_shipments",
                      "dosage_units", "area_code", "unemployment_rate")


UNEMPLOYMENT_LAGS = (0, 1, 3, 6)


def county_unemployment_lagged(spark: SparkSession, data_dir: str,
                               lags: tuple[int, ...] = UNEMPLOYMENT_LAGS) -> DataFrame:
    """County-month pills beside the county's unemployment rate 0, 1, 3 and 6
    months earlier, to see whether shipments follow labour-market changes.

    Each county-month is paired with its lagged calendar months in one
    equi-join on (area, month index) against the monthly rates, then folded
    back to one row per county-month.
    """
    months = labour.filter_year_range(common.county_months(spark, data_dir), 2006, 2012,
                                      inclusive=True)
    walk = enrich.areas_by_name(common.labour_areas(spark, data_dir)).select(
        "state", "county", "area_code")
    with_area = months.join(walk, ["state", "county"], "left").withColumn(
        "_m", F.col("year") * 12 + F.col("month") - 1)
    rates = (labour.county_rate_series(common.labour_series(spark, data_dir),
                                       common.labour_areas(spark, data_dir))
             .where(F.col("month").isNotNull())
             .select("area_code", (F.col("year") * 12 + F.col("month") - 1).alias("_rm"),
                     F.col("value").alias("_rate")))
    paired = (with_area.withColumn("_lag", F.explode(F.array(*[F.lit(k) for k in lags])))
              .withColumn("_rm", F.col("_m") - F.col("_lag")))
    joined = paired.join(rates, ["area_code", "_rm"], "left")
    keys = ["state", "county", "year", "month", "dosage_units", "area_code"]
    return (joined.groupBy(*keys)
            .agg(*[F.max(F.when(F.col("_lag") == k, F.col("_rate"))).alias(f"rate_lag{k}")
                   for k in lags]))


def _unemployment_with_population(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = county_month_unemployment(spark, data_dir)
    joined = enrich.join_county_population(
        rows, common.county_population(spark, data_dir), keyed=True)
    return joined.withColumn("pills_per_capita",
                             F.try_divide(F.col("dosage_units"), F.col("population")))


def shipment_unemployment_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of unemployment with pills, pills per resident and
    shipment count, across county-months."""
    rows = _unemployment_with_population(spark, data_dir)
    return pearson(rows, "unemployment_rate",
                   ["dosage_units", "pills_per_capita", "n_shipments"])


def county_rank_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank correlations between unemployment, population and shipments across county-months.

    Ranks keep a few huge buyers from deciding the result, as they do in the plain correlation.
    """
    return rank_correlations(_unemployment_with_population(spark, data_dir), [
        "dosage_units", "n_shipments", "pills_per_capita", "population", "unemployment_rate"])


def unemployment_rate_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of pills per resident on the unemployment rate."""
    rows = materialize(drop_incomplete(_unemployment_with_population(spark, data_dir),
                                       ["pills_per_capita", "unemployment_rate"]))
    fit = fit_least_squares(rows, ["unemployment_rate"], "pills_per_capita")
    slope = fit.coefficients[0]
    pred = fit.prediction()
    return rows.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(fit.intercept).cast("double").alias("intercept"),
        F.lit(slope).cast("double").alias("slope"),
        F.pow(F.corr("unemployment_rate", "pills_per_capita"), 2).alias("r2"),
        F.sqrt(F.avg(F.pow(F.col("pills_per_capita") - pred, 2))).alias("rmse"))


def unemployment_within_county_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """How pills per resident move with unemployment inside the same county.

    One constant per county takes out what sets counties apart, one per calendar month
    what changed in all of them at once.
    """
    rows = materialize(drop_incomplete(_unemployment_with_population(spark, data_dir),
                                       ["pills_per_capita", "unemployment_rate"]).select(
        "state", "county", (F.col("year") * 12 + F.col("month")).alias("month"), "unemployment_rate",
        "pills_per_capita"))
    return within_effect(rows, "unemployment_rate", "pills_per_capita", ["state", "county"], "month").select(
        "n_rows", F.col("n_units").alias("n_counties"), F.col("n_periods").alias("n_months"), "slope", "std_error")


# Check SQL (DuckDB) stating what the queries above return; the tests compare.
LABOUR_SERIES_PARSED_SQL = """
SELECT trim(series_id) AS series_id, substr(trim(series_id), 4, 15) AS area_code,
       substr(trim(series_id), 19, 2) AS measure, year, period,
       CASE WHEN regexp_full_match(period, 'M(0[1-9]|1[0-2])')
            THEN CAST(substr(period, 2, 2) AS INTEGER) END AS month,
       TRY_CAST(trim(value) AS DOUBLE) AS value, footnote_codes
FROM labour_series WHERE year > 2005 AND year < 2012
"""

COUNTY_LABOUR_AREAS_SQL = """
SELECT area_code, area_name, upper(area_name) AS upper_name
FROM labour_areas WHERE area_type = 'F'
"""

COUNTY_UNEMPLOYMENT_ANNUAL_SQL = common.EFFECTIVE_SALES_SQL + """,
rows AS (
    SELECT a.area_code, s.year, s.period, a.area_name, TRY_CAST(trim(s.value) AS DOUBLE) AS value
    FROM labour_series s JOIN f_areas a ON trim(s.series_id) = 'LAU' || a.area_code || '03'
)
SELECT area_code, year, any_value(area_name) AS area_name,
       avg(CASE WHEN regexp_full_match(period, 'M(0[1-9]|1[0-2])') THEN value END) AS monthly_mean,
       CAST(count(CASE WHEN regexp_full_match(period, 'M(0[1-9]|1[0-2])') THEN value END) AS INTEGER)
           AS n_months,
       max(CASE WHEN period = 'M13' THEN value END) AS annual_value
FROM rows GROUP BY area_code, year
"""

COUNTY_MONTH_UNEMPLOYMENT_SQL = common.EFFECTIVE_SALES_SQL + """,
walk AS (
    SELECT c.state, c.county, min(a.area_code) AS area_code
    FROM (SELECT DISTINCT state, county FROM county_months) c
    LEFT JOIN f_areas a ON a.area_state = c.state AND a.key_name = c.county
    GROUP BY c.state, c.county
), rates AS (
    SELECT trim(series_id) AS series_id, year, period,
           TRY_CAST(trim(value) AS DOUBLE) AS unemployment_rate
    FROM labour_series
)
SELECT c.state, c.county, c.year, c.month, c.n_shipments, c.dosage_units, w.area_code,
       r.unemployment_rate
FROM county_months c
LEFT JOIN walk w ON w.state IS NOT DISTINCT FROM c.state AND w.county IS NOT DISTINCT FROM c.county
LEFT JOIN rates r ON r.series_id = 'LAU' || w.area_code || '03' AND r.year = c.year
     AND r.period = 'M' || lpad(CAST(c.month AS VARCHAR), 2, '0')
WHERE c.year BETWEEN 2006 AND 2012
"""

_UNEMPLOYMENT_POP_SQL = COUNTY_MONTH_UNEMPLOYMENT_SQL.replace(
    "SELECT c.state, c.county, c.year, c.month, c.n_shipments, c.dosage_units, w.area_code,\n"
    "       r.unemployment_rate\nFROM county_months c",
    ", cmu AS (SELECT c.state, c.county, c.year, c.month, c.n_shipments, c.dosage_units,"
    " w.area_code, r.unemployment_rate\nFROM county_months c", 1).rstrip() + """)
, rows AS (
    SELECT u.*, p.population,
           CASE WHEN p.population <> 0 THEN u.dosage_units / p.population END AS pills_per_capita
    FROM cmu u JOIN typed_county_pop p
      ON p.state = u.state AND p.county_name = u.county AND p.year = u.year
)
"""

SHIPMENT_UNEMPLOYMENT_CORRELATION_SQL = _UNEMPLOYMENT_POP_SQL + "\nUNION ALL\n".join(
    f"""SELECT '{v}' AS variable, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0
            THEN covar_pop(x, y) / sqrt(var_pop(x) * var_pop(y)) END AS correlation
FROM (SELECT CAST({v} AS DOUBLE) AS x, unemployment_rate AS y FROM rows
      WHERE {v} IS NOT NULL AND NOT isnan({v}) AND unemployment_rate IS NOT NULL
        AND NOT isnan(unemployment_rate))"""
    for v in ("dosage_units", "pills_per_capita", "n_shipments"))

UNEMPLOYMENT_RATE_REGRESSION_SQL = _UNEMPLOYMENT_POP_SQL + """
, xy AS (
    SELECT unemployment_rate AS x, pills_per_capita AS y FROM rows
    WHERE pills_per_capita IS NOT NULL AND NOT isnan(pills_per_capita)
      AND unemployment_rate IS NOT NULL AND NOT isnan(unemployment_rate)
), line AS (SELECT regr_intercept(y, x) AS a, regr_slope(y, x) AS b, corr(x, y) ^ 2 AS r2 FROM xy)
SELECT count(*) AS n_rows, any_value(a) AS intercept, any_value(b) AS slope, any_value(r2) AS r2,
       sqrt(avg((y - (a + b * x)) ^ 2)) AS rmse
FROM xy, line
"""

COUNTY_UNEMPLOYMENT_LAGGED_SQL = common.EFFECTIVE_SALES_SQL + """,
walk AS (SELECT area_state AS state, key_name AS county, min(area_code) AS area_code
         FROM f_areas GROUP BY 1, 2),
cm AS (
    SELECT c.state, c.county, c.year, c.month, c.dosage_units, w.area_code,
           c.year * 12 + c.month - 1 AS m
    FROM county_months c
    LEFT JOIN walk w ON w.state = c.state AND w.county = c.county
    WHERE c.year BETWEEN 2006 AND 2012
), rates AS (
    SELECT substr(trim(series_id), 4, 15) AS area_code,
           year * 12 + CAST(substr(period, 2, 2) AS INTEGER) - 1 AS rm,
           TRY_CAST(trim(value) AS DOUBLE) AS rate
    FROM labour_series
    WHERE regexp_full_match(period, 'M(0[1-9]|1[0-2])') AND length(trim(series_id)) = 20
      AND starts_with(trim(series_id), 'LAU') AND substr(trim(series_id), 19, 2) = '03'
)
SELECT cm.state, cm.county, cm.year, cm.month, cm.dosage_units, cm.area_code,
       (SELECT rate FROM rates r WHERE r.area_code = cm.area_code AND r.rm = cm.m) AS rate_lag0,
       (SELECT rate FROM rates r WHERE r.area_code = cm.area_code AND r.rm = cm.m - 1) AS rate_lag1,
       (SELECT rate FROM rates r WHERE r.area_code = cm.area_code AND r.rm = cm.m - 3) AS rate_lag3,
       (SELECT rate FROM rates r WHERE r.area_code = cm.area_code AND r.rm = cm.m - 6) AS rate_lag6
FROM cm
"""
