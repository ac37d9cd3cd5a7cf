"""Parquet tables of a data folder, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SHIPMENTS = "shipment_records"
BUYERS = "buyer_registry"
LOCATIONS = "pharmacy_locations"
REPORTERS = "reporter_registry"
COUNTY_POP = "county_population"
STATE_POP = "state_population"
AREAS = "labour_areas"
SERIES = "labour_series"

TABLES = [SHIPMENTS, BUYERS, LOCATIONS, REPORTERS, COUNTY_POP, STATE_POP,
          AREAS, SERIES]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table. Columns are pruned and filters pushed by Catalyst."""
    return spark.read.parquet(table_path(data_dir, name))
