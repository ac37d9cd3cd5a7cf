"""The buyer and county rollup tables the analyses read, built from records.

The annual and monthly tables are written partitioned by year so later jobs
prune to the years they need; the written table is read back, which also
cuts the lineage back to the raw records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dosewise.operators import rollups
from dosewise.plans import common
from dosewise.session import scratch_path


def _written(spark: SparkSession, table: DataFrame, path: str, columns: list[str]) -> DataFrame:
    rollups.write_by_year(table, path)
    return spark.read.parquet(path).select(columns)


def build_sales_table(spark: SparkSession, data_dir: str, output_path: str) -> DataFrame:
    """Resolve record versions once and write the effective sales, with
    normalised geography and parsed dates, partitioned by year.

    Give analyses ``ResolvedFolder(data_dir, output_path)`` as their data folder
    and they read this table instead of resolving versions from the raw records
    again: at scale, one shuffle of the records per day instead of one per
    analysis.
    """
    table = rollups.sales_table(common.records(spark, data_dir))
    (table.sortWithinPartitions("year").write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("year").parquet(output_path))
    return spark.read.parquet(output_path)


def build_buyer_annual(spark: SparkSession, data_dir: str,
                       output_path: str | None = None) -> DataFrame:
    """Pills and shipments per buyer, state and year (written by year)."""
    table = rollups.buyer_annual(common.sales(spark, data_dir))
    return _written(spark, table, output_path or scratch_path(spark, "buyer_annual"),
                    ["buyer_dea_no", "state", "year", "dosage_unit", "n_records"])


def build_buyer_monthly(spark: SparkSession, data_dir: str,
                        output_path: str | None = None) -> DataFrame:
    """Pills and shipments per buyer and calendar month (written by year)."""
    table = rollups.buyer_monthly(common.sales(spark, data_dir))
    return _written(spark, table, output_path or scratch_path(spark, "buyer_monthly"),
                    ["buyer_dea_no", "year", "month", "dosage_unit", "n_records"])


def build_county_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipments and pills per buyer county and year."""
    return rollups.county_annual(common.sales(spark, data_dir)).select(
        "state", "county", "year", "n_shipments", "dosage_unit")


def build_county_monthly(spark: SparkSession, data_dir: str,
                         output_path: str | None = None) -> DataFrame:
    """Shipments and pills per buyer county and calendar month (written by year)."""
    table = rollups.county_monthly(common.sales(spark, data_dir))
    return _written(spark, table, output_path or scratch_path(spark, "county_monthly"),
                    ["state", "county", "year", "month", "n_shipments", "dosage_unit"])


# Check SQL (DuckDB) stating what the rollup tables hold; the tests compare.
BUILD_BUYER_ANNUAL_SQL = common.EFFECTIVE_SALES_SQL + """
SELECT buyer_dea_no, state, year, sum(dosage_unit) AS dosage_unit, count(*) AS n_records
FROM sales GROUP BY buyer_dea_no, state, year
"""

BUILD_BUYER_MONTHLY_SQL = common.EFFECTIVE_SALES_SQL + """
SELECT buyer_dea_no, year, month, sum(dosage_unit) AS dosage_unit, count(*) AS n_records
FROM sales GROUP BY buyer_dea_no, year, month
"""

BUILD_COUNTY_ANNUAL_SQL = common.EFFECTIVE_SALES_SQL + """
SELECT state, county, year, count(*) AS n_shipments, sum(dosage_unit) AS dosage_unit
FROM sales GROUP BY state, county, year
"""

BUILD_COUNTY_MONTHLY_SQL = common.EFFECTIVE_SALES_SQL + """
SELECT state, county, year, month, n_shipments, dosage_units AS dosage_unit FROM county_months
"""
