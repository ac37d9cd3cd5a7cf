"""Pipelines shared by several analyses, over a folder of tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosewise.operators import enrich, rollups
from dosewise.operators.models import drop_incomplete
from dosewise.sources import (AREAS, BUYERS, COUNTY_POP, LOCATIONS, REPORTERS,
                              SERIES, SHIPMENTS, STATE_POP, read_table)

COUNTY_FEATURES = ["year", "population", "dosage_units", "n_shipments"]


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SHIPMENTS)


def buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, BUYERS)


def locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LOCATIONS)


def reporters(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REPORTERS)


def county_population(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, COUNTY_POP)


def state_population(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STATE_POP)


def labour_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, AREAS)


def labour_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SERIES)


class ResolvedFolder(str):
    """A data folder together with its sales table, as ``build_sales_table`` wrote it.

    Any analysis takes it in place of the folder's path and then starts from that
    table instead of resolving record versions again. The caller keeps it current.
    """

    sales_table: str

    def __new__(cls, data_dir: str, sales_table: str) -> ResolvedFolder:
        folder = super().__new__(cls, data_dir)
        folder.sales_table = sales_table
        return folder


def sales(spark: SparkSession, data_dir: str, columns: Iterable[str] = (),
          dated: bool = True) -> DataFrame:
    """Effective sales of the folder's shipment records."""
    if isinstance(data_dir, ResolvedFolder):
        df = spark.read.parquet(data_dir.sales_table)
        return df.where(F.col("txn_date").isNotNull()) if dated else df
    return rollups.sales(records(spark, data_dir), columns, dated)


def county_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """County-month totals: n_shipments and dosage_units (nulls skipped)."""
    return rollups.county_monthly(sales(spark, data_dir), units_name="dosage_units")


def county_month_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """County-months joined to that county's population on (state, county, year)."""
    return enrich.join_county_population(
        county_months(spark, data_dir), county_population(spark, data_dir), keyed=True)


def county_feature_rows(spark: SparkSession, data_dir: str,
                        features: list[str] | None = None) -> DataFrame:
    """Keyed county-month rows with complete model features."""
    cols = features or COUNTY_FEATURES
    return drop_incomplete(county_month_population(spark, data_dir), cols)


def buyer_years_with_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyer-year pill sums joined to state population on (state, year)."""
    annual = rollups.buyer_annual(sales(spark, data_dir))
    return enrich.join_state_population(annual, state_population(spark, data_dir))


def state_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state: pills over all years divided by the mean population, see :func:`rates_of_states`."""
    return rates_of_states(rollups.buyer_annual(sales(spark, data_dir)), state_population(spark, data_dir))


def rates_of_states(buyer_years: DataFrame, population: DataFrame) -> DataFrame:
    """Per state: pills of all ``buyer_years`` divided by the mean population of the
    joined rows (years with more buyers weigh more).

    Buyer-years are first reduced to (state, year) with their number, so the
    population join and the final aggregate run on at most states x years
    rows: the mean over buyer-year rows equals ``sum(n * population) / sum(n)``.
    """
    per_year = (buyer_years.groupBy("state", "year")
                .agg(F.sum("dosage_unit").alias("units"),
                     F.count(F.lit(1)).alias("n_buyer_years")))
    joined = enrich.join_state_population(per_year, population)
    weighted = F.col("n_buyer_years") * F.col("population").cast("double")
    counted = F.when(F.col("population").isNotNull(), F.col("n_buyer_years"))
    return (joined.groupBy("state")
            .agg(F.sum("units").alias("dosage_units"),
                 F.try_divide(F.sum(weighted), F.sum(counted)).alias("avg_population"))
            .withColumn("pills_per_capita",
                        F.try_divide(F.col("dosage_units"), F.col("avg_population"))))


def buyer_months(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    """Buyer-month pill sums (``dosage_units``), optionally for one year."""
    df = sales(spark, data_dir)
    if year is not None:
        df = df.where(F.col("year") == year)
    return (df.groupBy("buyer_dea_no", "year", "month")
            .agg(F.sum("dosage_unit").alias("dosage_units")))


def pharmacy_points(spark: SparkSession, data_dir: str, year: int = 2012) -> DataFrame:
    """One year's buyer-months at their pharmacy locations, complete rows only."""
    joined = enrich.join_locations(buyer_months(spark, data_dir, year),
                                   locations(spark, data_dir))
    return drop_incomplete(joined, ["dosage_units", "lat", "lon"])


# Check SQL (DuckDB, over the tables registered as views under their
# names) of the shared inputs, used to check the Spark jobs: effective
# records, then sales with normalised geography and parsed dates.
# ``all_sales`` keeps undated sales; ``sales`` only those whose date parses.
VERSION_ORDER_SQL = """corr DESC, received_at DESC, dosage_unit DESC NULLS LAST,
                 transaction_code IS NULL, transaction_date IS NULL, buyer_state IS NULL,
                 buyer_county IS NULL, action_indicator IS NULL,
                 transaction_code DESC NULLS LAST, transaction_date DESC NULLS LAST,
                 buyer_dea_no DESC NULLS LAST, buyer_state DESC NULLS LAST,
                 buyer_county DESC NULLS LAST, action_indicator DESC NULLS LAST"""
EFFECTIVE_SALES_SQL = r"""
WITH versions AS (
    SELECT *,
           coalesce(CASE WHEN regexp_full_match(correction_no, '[0-9]+')
                         THEN TRY_CAST(correction_no AS INTEGER) END, 0) AS corr
    FROM shipment_records
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY reporter_dea_no, transaction_id
        ORDER BY """ + VERSION_ORDER_SQL + r""") AS rn
    FROM versions
), effective AS (
    SELECT * EXCLUDE (rn) FROM ranked
    WHERE rn = 1 AND NOT coalesce(upper(trim(action_indicator)) = 'D', false)
), all_sales AS (
    SELECT * EXCLUDE (padded), upper(trim(buyer_state)) AS state,
           regexp_replace(upper(trim(buyer_county)), '^ST\.? ', 'SAINT ') AS county,
           CASE WHEN regexp_full_match(padded, '[0-9]{8}')
                THEN CAST(try_strptime(padded, '%m%d%Y') AS DATE) END AS txn_date
    FROM (SELECT *, CASE WHEN length(transaction_date) < 8
                         THEN lpad(transaction_date, 8, '0') ELSE transaction_date END AS padded
          FROM effective)
    WHERE upper(trim(transaction_code)) = 'S'
), sales AS (
    SELECT *, CAST(year(txn_date) AS INTEGER) AS year, CAST(month(txn_date) AS INTEGER) AS month
    FROM all_sales WHERE txn_date IS NOT NULL
), county_months AS (
    SELECT state, county, year, month, count(*) AS n_shipments, sum(dosage_unit) AS dosage_units
    FROM sales GROUP BY state, county, year, month
), typed_county_pop AS (
    SELECT county_name, state, state_fips, county_fips, year,
           TRY_CAST(trim(population) AS DOUBLE) AS population
    FROM county_population
), f_areas AS (
    SELECT area_code, area_name, upper(area_name) AS upper_name,
           CASE WHEN contains(area_name, ', ')
                THEN regexp_extract(area_name, '^(.*), (.*)$', 2) END AS area_state,
           regexp_replace(upper(regexp_replace(trim(
               CASE WHEN contains(area_name, ', ')
                    THEN regexp_extract(area_name, '^(.*), (.*)$', 1) END),
               ' (county|parish|borough)$', '', 'i')), '^ST\.? ', 'SAINT ') AS key_name
    FROM labour_areas WHERE area_type = 'F'
)
"""

# State rates: buyer-year sums joined to state population; the mean
# population runs over joined buyer-year rows.
STATE_RATES_SQL = EFFECTIVE_SALES_SQL.rstrip() + r""",
buyer_years AS (
    SELECT buyer_dea_no, state, year, sum(dosage_unit) AS dosage_unit
    FROM sales GROUP BY buyer_dea_no, state, year
), state_rates AS (
    SELECT b.state, sum(b.dosage_unit) AS dosage_units,
           avg(CAST(p.population AS DOUBLE)) AS avg_population,
           CASE WHEN avg(CAST(p.population AS DOUBLE)) <> 0
                THEN sum(b.dosage_unit) / avg(CAST(p.population AS DOUBLE)) END AS pills_per_capita
    FROM buyer_years b JOIN state_population p ON b.state = p.state AND b.year = p.year
    GROUP BY b.state
)
"""
