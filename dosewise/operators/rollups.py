"""Sales shipments and their buyer and county rollups.

``sales`` is the effective shipment table restricted to sales (code ``S``)
with normalised geography and parsed dates; every rollup and rate starts from
it. Rollups aggregate with partial (map-side) aggregation, so a buyer with a
tenth of all rows costs one partial row per task, not a hot reducer.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosewise.functions import norm_county, norm_text, parse_mmddyyyy
from dosewise.operators.corrections import effective_records

SALE_CODE = "S"

# Raw columns a resolved sales table keeps: everything the sales analyses read.
SALES_TABLE_COLUMNS = ["transaction_id", "reporter_dea_no", "buyer_dea_no", "buyer_state",
                       "buyer_county", "buyer_bus_act", "transaction_code", "transaction_date",
                       "dosage_unit", "quantity", "unit", "ndc_no", "drug_code", "drug_name",
                       "ingredient_name", "calc_base_wt_in_g", "dos_str",
                       "mme_conversion_factor", "reporter_family", "received_at"]


def with_geography(df: DataFrame) -> DataFrame:
    """Adds ``state`` and ``county`` normalised from the buyer address."""
    return (df.withColumn("state", norm_text("buyer_state"))
            .withColumn("county", norm_county("buyer_county")))


def with_dates(df: DataFrame) -> DataFrame:
    """Adds ``txn_date``, ``year`` and ``month`` parsed from MMddyyyy text."""
    return (df.withColumn("txn_date", parse_mmddyyyy("transaction_date"))
            .withColumn("year", F.year("txn_date"))
            .withColumn("month", F.month("txn_date")))


def sales(records: DataFrame, columns: Iterable[str] = (),
          dated: bool = True) -> DataFrame:
    """Effective sales with ``state``, ``county``, ``year`` and ``month``.

    ``columns`` names further raw columns to carry. With ``dated`` the rows
    whose date does not parse are dropped.
    """
    needed = ["buyer_dea_no", "buyer_state", "buyer_county", "transaction_code",
              "transaction_date", "dosage_unit", *columns]
    df = effective_records(records, needed)
    df = df.where(norm_text("transaction_code") == SALE_CODE)
    df = with_dates(with_geography(df))
    if dated:
        df = df.where(F.col("txn_date").isNotNull())
    return df


def sales_table(records: DataFrame) -> DataFrame:
    """All effective sales, dated or not, with the columns analyses read and
    the derived ``state``, ``county``, ``txn_date``, ``year`` and ``month``."""
    return sales(records, SALES_TABLE_COLUMNS, dated=False)


def sum_or_null(c: str | Column) -> Column:
    """Sum skipping nulls; null when every value is null."""
    return F.sum(c)


def sum_or_zero(c: str | Column) -> Column:
    """Sum skipping nulls; 0 when every value is null."""
    return F.coalesce(F.sum(c), F.lit(0.0))


def buyer_annual(sales_df: DataFrame) -> DataFrame:
    """One row per (buyer, state, year): pills and shipment count."""
    return (sales_df.groupBy("buyer_dea_no", "state", "year")
            .agg(sum_or_null("dosage_unit").alias("dosage_unit"),
                 F.count(F.lit(1)).alias("n_records")))


def buyer_monthly(sales_df: DataFrame) -> DataFrame:
    """One row per (buyer, year, month): pills and shipment count."""
    return (sales_df.groupBy("buyer_dea_no", "year", "month")
            .agg(sum_or_null("dosage_unit").alias("dosage_unit"),
                 F.count(F.lit(1)).alias("n_records")))


def county_annual(sales_df: DataFrame) -> DataFrame:
    """One row per (state, county, year): shipment count and pills."""
    return (sales_df.groupBy("state", "county", "year")
            .agg(F.count(F.lit(1)).alias("n_shipments"),
                 sum_or_null("dosage_unit").alias("dosage_unit")))


def county_monthly(sales_df: DataFrame, units_name: str = "dosage_unit") -> DataFrame:
    """One row per (state, county, year, month): shipment count and pills."""
    return (sales_df.groupBy("state", "county", "year", "month")
            .agg(F.count(F.lit(1)).alias("n_shipments"),
                 sum_or_null("dosage_unit").alias(units_name)))


def write_by_year(df: DataFrame, path: str) -> None:
    """Write a rollup as Parquet partitioned by year (replacing the folder).

    Each task sorts its own rows by year and writes one file per year it
    holds; no shuffle is added, so a large year is never funnelled into one
    task.
    """
    (df.sortWithinPartitions("year").write.mode("overwrite")
     .option("partitionOverwriteMode", "static")
     .partitionBy("year").parquet(path))
