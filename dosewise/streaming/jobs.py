"""Streaming jobs over a folder of arriving shipment-record files.

Each job reads Parquet files as a stream (oldest first), merges every
micro-batch into tables under ``root`` and returns the current table once the
available files are consumed. The result does not depend on how records are
cut into batches, nor on restarts (see :mod:`dosewise.streaming.upsert`). Choose
``buckets`` for the table's final size: it is stored with the table and can't change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dosewise.streaming.upsert import (BUYER_MONTH, COUNTY_MONTH, DEFAULT_BUCKETS, read_effective,
                                       read_rollup, run_stream)


def incremental_effective_records(spark: SparkSession, source_path: str, root: str,
                                  max_files_per_trigger: int = 1,
                                  buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Effective records kept current by upsert as record files arrive."""
    run_stream(spark, source_path, root, [], max_files_per_trigger=max_files_per_trigger, buckets=buckets)
    return read_effective(spark, root)


def streaming_county_month_totals(spark: SparkSession, source_path: str, root: str,
                                  max_files_per_trigger: int = 1,
                                  buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """County-month sales totals kept current as records and corrections arrive."""
    run_stream(spark, source_path, root, [COUNTY_MONTH],
               max_files_per_trigger=max_files_per_trigger, buckets=buckets)
    return read_rollup(spark, root, COUNTY_MONTH)


def upsert_buyer_monthly_rollup(spark: SparkSession, source_path: str, root: str,
                                max_files_per_trigger: int = 1,
                                buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Buyer-month rollup kept current, rewriting only touched (year, buyer part) partitions."""
    run_stream(spark, source_path, root, [BUYER_MONTH],
               max_files_per_trigger=max_files_per_trigger, buckets=buckets)
    return read_rollup(spark, root, BUYER_MONTH, units_name="dosage_unit",
                       count_name="n_records").select(
        "buyer_dea_no", "year", "month", "dosage_unit", "n_records")
