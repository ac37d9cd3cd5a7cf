"""County rollups, county-to-area matching and county-level rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dosewise.functions import norm_county, norm_text
from dosewise.operators import enrich
from dosewise.plans import common


_MATCH_COLUMNS = ["state", "county", "year", "month", "n_shipments", "dosage_units",
                  "area_code", "area_name"]


def county_area_substring_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """County-months times every county area whose name contains the county."""
    facts = common.county_months(spark, data_dir)
    return enrich.match_areas_by_substring(
        facts, common.labour_areas(spark, data_dir)).select(_MATCH_COLUMNS)


def county_area_match_within_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The substring match limited to areas of the county's own state."""
    facts = common.county_months(spark, data_dir)
    return enrich.match_areas_by_substring(
        facts, common.labour_areas(spark, data_dir), within_state=True).select(_MATCH_COLUMNS)


def county_population_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """County population with its text population read as a number."""
    return enrich.typed_county_population(common.county_population(spark, data_dir))


def _record_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = common.records(spark, data_dir)
    return recs.select(norm_text("buyer_state").alias("state"),
                       norm_county("buyer_county").alias("county"), "dosage_unit")


def county_area_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each shipment county's labour area by normalised name within the state."""
    return enrich.area_crosswalk(_record_counties(spark, data_dir),
                                 common.labour_areas(spark, data_dir))


def unmatched_county_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipment counties with no same-state area of equal normalised name."""
    rows = (_record_counties(spark, data_dir)
            .where(F.col("state").isNotNull() & F.col("county").isNotNull()))
    per_county = (rows.groupBy("state", "county")
                  .agg(F.count(F.lit(1)).alias("n_rows"),
                       F.sum("dosage_unit").alias("dosage_units")))
    named = enrich.areas_by_name(common.labour_areas(spark, data_dir))
    return per_county.join(named.where(F.col("area_code").isNotNull()), ["state", "county"], "left_anti")


def faithful_county_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Substring-matched county-months joined to population on name and year
    only, so same-named counties of other states multiply rows."""
    matched = enrich.match_areas_by_substring(
        common.county_months(spark, data_dir), common.labour_areas(spark, data_dir))
    joined = enrich.join_county_population(
        matched, common.county_population(spark, data_dir), keyed=False)
    return joined.select("state", "county", "year", "month", "n_shipments",
                         "dosage_units", "area_code", "pop_state", "population")


def county_month_population_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """County-months with the county's population, joined on state, county, year."""
    return common.county_month_population(spark, data_dir).select(
        "state", "county", "year", "month", "n_shipments", "dosage_units", "population")


def county_per_capita_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pills per resident for each county and year."""
    per_year = (common.sales(spark, data_dir)
                .groupBy("state", "county", "year")
                .agg(F.sum("dosage_unit").alias("dosage_units")))
    joined = enrich.join_county_population(
        per_year, common.county_population(spark, data_dir), keyed=True)
    return joined.select("state", "county", "year", "dosage_units", "population",
                         F.try_divide(F.col("dosage_units"), F.col("population"))
                         .alias("pills_per_capita"))


def county_rate_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counties ranked by pills per resident over all years, within their
    state and overall: total pills over the plain mean population of the
    county's years that have both sales and a population."""
    per_year = county_per_capita_by_year(spark, data_dir)
    per_county = (per_year.groupBy("state", "county")
                  .agg(F.sum("dosage_units").alias("dosage_units"),
                       F.avg("population").alias("mean_population"))
                  .withColumn("pills_per_capita",
                              F.try_divide(F.col("dosage_units"), F.col("mean_population"))))
    rate = F.col("pills_per_capita")
    in_state = Window.partitionBy("state").orderBy(rate.desc())
    # One row per county: the overall order is bounded by the number of counties.
    overall = Window.orderBy(rate.desc())
    return per_county.select(
        "state", "county", "dosage_units", "mean_population", "pills_per_capita",
        F.when(rate.isNotNull(), F.rank().over(in_state)).cast("int").alias("rank_in_state"),
        F.when(rate.isNotNull(), F.rank().over(overall)).cast("int").alias("rank_overall"))


def county_buyer_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers per 10,000 residents and pills per buyer for each county and
    year, to tell counties with many outlets from counties with heavy ones."""
    per_year = (common.sales(spark, data_dir)
                .groupBy("state", "county", "year")
                .agg(F.count_distinct("buyer_dea_no").alias("n_buyers"),
                     F.sum("dosage_unit").alias("dosage_units")))
    joined = enrich.join_county_population(
        per_year, common.county_population(spark, data_dir), keyed=True)
    return joined.select(
        "state", "county", "year", "n_buyers", "dosage_units", "population",
        (F.try_divide(F.col("n_buyers").cast("double"), F.col("population")) * 10000.0)
        .alias("buyers_per_10k"),
        F.try_divide(F.col("dosage_units"), F.col("n_buyers").cast("double"))
        .alias("units_per_buyer"))


def county_outlier_months(spark: SparkSession, data_dir: str,
                          threshold: float = 3.0, min_months: int = 12) -> DataFrame:
    """County-months more than ``threshold`` standard deviations above the
    county's monthly mean (population deviation, counties with at least
    ``min_months`` months)."""
    months = (common.sales(spark, data_dir)
              .where(F.col("state").isNotNull() & F.col("county").isNotNull())
              .groupBy("state", "county", "year", "month")
              .agg(F.coalesce(F.sum("dosage_unit"), F.lit(0.0)).alias("units")))
    w = Window.partitionBy("state", "county")
    stats = (months.withColumn("mean", F.avg("units").over(w))
             .withColumn("_sd", F.stddev_pop("units").over(w))
             .withColumn("_n", F.count(F.lit(1)).over(w)))
    scored = stats.withColumn("z", F.try_divide(F.col("units") - F.col("mean"), F.col("_sd")))
    return (scored.where((F.col("_n") >= min_months) & (F.col("_sd") > 0)
                         & (F.col("z") > threshold))
            .select("state", "county", "year", "month", "units", "mean", "z"))


def approx_distinct_buyers_by_county(spark: SparkSession, data_dir: str,
                                     rsd: float = 0.02) -> DataFrame:
    """Exact rows and HyperLogLog++ distinct buyers per county, all sales rows."""
    recs = common.records(spark, data_dir)
    rows = recs.where(norm_text("transaction_code") == "S").select(
        norm_text("buyer_state").alias("state"),
        norm_county("buyer_county").alias("county"), "buyer_dea_no")
    return (rows.groupBy("state", "county")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.approx_count_distinct("buyer_dea_no", rsd).alias("approx_buyers")))


# Check SQL (DuckDB) stating what the queries above return; the tests compare.
_NORM_COUNTY_SQL = r"regexp_replace(upper(trim(buyer_county)), '^ST\.? ', 'SAINT ')"

COUNTY_POPULATION_TYPED_SQL = common.EFFECTIVE_SALES_SQL + """
SELECT county_name, state, state_fips, county_fips, year, population FROM typed_county_pop
"""

COUNTY_AREA_SUBSTRING_MATCH_SQL = common.EFFECTIVE_SALES_SQL + """
SELECT c.state, c.county, c.year, c.month, c.n_shipments, c.dosage_units, a.area_code, a.area_name
FROM county_months c JOIN f_areas a ON contains(a.upper_name, c.county)
"""

COUNTY_AREA_MATCH_WITHIN_STATE_SQL = common.EFFECTIVE_SALES_SQL + """
SELECT c.state, c.county, c.year, c.month, c.n_shipments, c.dosage_units, a.area_code, a.area_name
FROM county_months c JOIN f_areas a ON contains(a.upper_name, c.county) AND a.area_state = c.state
"""

COUNTY_AREA_CROSSWALK_SQL = common.EFFECTIVE_SALES_SQL + f""",
names AS (
    SELECT DISTINCT upper(trim(buyer_state)) AS state, {_NORM_COUNTY_SQL} AS county
    FROM shipment_records
)
SELECT n.state, n.county, min(a.area_code) AS area_code,
       CAST(count(a.area_code) AS INTEGER) AS n_candidates
FROM names n LEFT JOIN f_areas a ON a.area_state = n.state AND a.key_name = n.county
WHERE n.state IS NOT NULL AND n.county IS NOT NULL
GROUP BY n.state, n.county
"""

UNMATCHED_COUNTY_NAMES_SQL = common.EFFECTIVE_SALES_SQL + f""",
per_county AS (
    SELECT upper(trim(buyer_state)) AS state, {_NORM_COUNTY_SQL} AS county,
           count(*) AS n_rows, sum(dosage_unit) AS dosage_units
    FROM shipment_records GROUP BY ALL
)
SELECT state, county, n_rows, dosage_units FROM per_county p
WHERE state IS NOT NULL AND county IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM f_areas a WHERE a.area_state = p.state AND a.key_name = p.county)
"""

FAITHFUL_COUNTY_FEATURE_ROWS_SQL = common.EFFECTIVE_SALES_SQL + """
SELECT c.state, c.county, c.year, c.month, c.n_shipments, c.dosage_units, a.area_code,
       p.state AS pop_state, p.population
FROM county_months c JOIN f_areas a ON contains(a.upper_name, c.county)
JOIN typed_county_pop p ON p.county_name = c.county AND p.year = c.year
"""

COUNTY_MONTH_POPULATION_KEYED_SQL = common.EFFECTIVE_SALES_SQL + """
SELECT c.state, c.county, c.year, c.month, c.n_shipments, c.dosage_units, p.population
FROM county_months c JOIN typed_county_pop p
  ON p.state = c.state AND p.county_name = c.county AND p.year = c.year
"""

COUNTY_PER_CAPITA_BY_YEAR_SQL = common.EFFECTIVE_SALES_SQL + """,
per_year AS (SELECT state, county, year, sum(dosage_unit) AS dosage_units FROM sales GROUP BY ALL)
SELECT c.state, c.county, c.year, c.dosage_units, p.population,
       CASE WHEN p.population <> 0 THEN c.dosage_units / p.population END AS pills_per_capita
FROM per_year c JOIN typed_county_pop p
  ON p.state = c.state AND p.county_name = c.county AND p.year = c.year
"""

COUNTY_OUTLIER_MONTHS_SQL = common.EFFECTIVE_SALES_SQL + """,
months AS (
    SELECT state, county, year, month, coalesce(sum(dosage_unit), 0.0) AS units
    FROM sales WHERE state IS NOT NULL AND county IS NOT NULL GROUP BY ALL
), scored AS (
    SELECT *, avg(units) OVER w AS mean, stddev_pop(units) OVER w AS sd, count(*) OVER w AS n
    FROM months WINDOW w AS (PARTITION BY state, county)
)
SELECT state, county, year, month, units, mean, (units - mean) / sd AS z
FROM scored WHERE n >= 12 AND sd > 0 AND (units - mean) / sd > 3
"""

COUNTY_RATE_RANKING_SQL = ("WITH py AS (" + COUNTY_PER_CAPITA_BY_YEAR_SQL.strip() + """
), pc AS (
    SELECT state, county, sum(dosage_units) AS dosage_units, avg(population) AS mean_population,
           CASE WHEN avg(population) <> 0 THEN sum(dosage_units) / avg(population) END
               AS pills_per_capita
    FROM py GROUP BY state, county
)
SELECT state, county, dosage_units, mean_population, pills_per_capita,
       CASE WHEN pills_per_capita IS NOT NULL THEN CAST(rank() OVER (
           PARTITION BY state ORDER BY pills_per_capita DESC NULLS LAST) AS INTEGER) END
           AS rank_in_state,
       CASE WHEN pills_per_capita IS NOT NULL THEN CAST(rank() OVER (
           ORDER BY pills_per_capita DESC NULLS LAST) AS INTEGER) END AS rank_overall
FROM pc
""")

COUNTY_BUYER_DENSITY_SQL = common.EFFECTIVE_SALES_SQL + """,
py AS (SELECT state, county, year, count(DISTINCT buyer_dea_no) AS n_buyers,
              sum(dosage_unit) AS dosage_units FROM sales GROUP BY ALL)
SELECT c.state, c.county, c.year, c.n_buyers, c.dosage_units, p.population,
       CASE WHEN p.population <> 0 THEN c.n_buyers / p.population * 10000.0 END
           AS buyers_per_10k,
       c.dosage_units / c.n_buyers AS units_per_buyer
FROM py c JOIN typed_county_pop p
  ON p.state = c.state AND p.county_name = c.county AND p.year = c.year
"""
