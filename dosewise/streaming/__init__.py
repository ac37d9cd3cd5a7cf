"""Incremental ingest and rollups kept current from arriving record files."""

from dosewise.streaming.jobs import (incremental_effective_records,
                                     streaming_county_month_totals,
                                     upsert_buyer_monthly_rollup)
from dosewise.streaming.upsert import (BUYER_MONTH, COUNTY_MONTH, Rollup, StreamUpserter,
                                       read_effective, read_rollup, run_stream)

__all__ = [
    "incremental_effective_records", "streaming_county_month_totals",
    "upsert_buyer_monthly_rollup", "BUYER_MONTH", "COUNTY_MONTH", "Rollup",
    "StreamUpserter", "read_effective", "read_rollup", "run_stream",
]
