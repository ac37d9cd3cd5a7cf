"""Keep effective records and their rollups current from a record stream.

Each micro-batch (``foreachBatch``) is merged into tables stored as Parquet:

- The **effective table** holds one row per transaction (key
  ``reporter_dea_no, transaction_id``), partitioned by a hash bucket of the
  key. Deleted transactions stay as tombstones, so an older version arriving
  after a delete can never bring the transaction back; readers filter them.
  A batch rewrites only the buckets its keys fall in. Rows that it changed
  also carry the version they replaced. The rows are merged in as many parts as
  there are buckets, or a multiple, dealt by the same hash, so the parts can be
  written as they are.
- Each **rollup table** (county-month totals, buyer-month totals) is
  partitioned by year and by a hash part of the county or buyer. A batch
  turns each changed transaction into a delta (minus the old effective
  version, plus the new one) and adds the deltas into the touched
  (year, part) partitions only, so months years back are updated when a late
  record or correction arrives and other partitions are left alone.

Restarts neither lose nor repeat records. Each try at a batch writes its
partitions once, into new folders, and then names them all in the log
``_versions``. Readers take each partition from the last batch in the log, so
a try that was cut short is never seen. The stream's checkpoint re-runs an
unfinished batch, and a batch that is in the log is skipped.

The merge never expires state, so records arriving any number of years late
(three years in the data) are applied like any other.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosewise.functions import correction_number, norm_text
from dosewise.operators.corrections import TRANSACTION_KEY, is_delete, version
from dosewise.operators.rollups import SALE_CODE, with_dates, with_geography

DEFAULT_BUCKETS = 64

# Raw columns kept per transaction in the effective table.
STATE_COLUMNS = ["transaction_id", "reporter_dea_no", "buyer_dea_no", "transaction_code",
                 "transaction_date", "quantity", "dosage_unit", "correction_no",
                 "received_at", "action_indicator", "buyer_state", "buyer_county"]


@dataclass(frozen=True)
class Rollup:
    """A sum-and-count rollup of effective sales kept by delta merge.

    ``groups`` adds the group columns to effective rows and returns the
    rows that count towards the rollup (for example dated sales). The table
    is partitioned by ``year`` and by a hash ``part`` of ``entity_columns``,
    so a batch rewrites only the (year, part) partitions holding the groups
    it changes.
    """

    name: str
    group_columns: list[str]
    groups: Callable[[DataFrame], DataFrame]
    entity_columns: list[str]
    parts: int = 16


def dated_sales(df: DataFrame) -> DataFrame:
    """Non-deleted effective sales whose date parses, with geography and dates."""
    rows = df.where(~is_delete("action_indicator")
                    & (norm_text("transaction_code") == SALE_CODE))
    rows = with_dates(with_geography(rows))
    return rows.where(F.col("txn_date").isNotNull())


COUNTY_MONTH = Rollup("county_month_totals", ["state", "county", "year", "month"], dated_sales,
                      ["state", "county"])
BUYER_MONTH = Rollup("buyer_month_rollup", ["buyer_dea_no", "year", "month"], dated_sales,
                     ["buyer_dea_no"])


def _bucket(n: int) -> F.Column:
    # The hash by which Spark deals rows for a grouping: each part of a merge then holds few buckets.
    return F.pmod(F.hash(*TRANSACTION_KEY), F.lit(n)).cast("int")


@contextmanager
def _shuffle_partitions(spark: SparkSession, multiple_of: int) -> Iterator[None]:
    """Within the block, shuffles have the session's number of partitions, raised to a multiple."""
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, -(-int(before) // multiple_of) * multiple_of)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if no data was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


class StreamUpserter:
    """``foreachBatch`` handler that merges batches into the tables under ``root``."""

    def __init__(self, root: str, rollups: list[Rollup] = (),
                 buckets: int = DEFAULT_BUCKETS):
        self.root = root.rstrip("/")
        self.rollups = list(rollups)
        self.buckets = buckets

    def _check_buckets(self, spark: SparkSession) -> None:
        """Store the bucket count with a new table; with an old one it must agree."""
        if any(_read_or_none(spark, f"{self.root}/{old}") is not None for old in ("_commits", "_buckets")):
            raise ValueError(f"{self.root} has an earlier layout; build its tables anew in another folder")
        path = f"{self.root}/_hash_buckets"
        stored = _read_or_none(spark, path)
        if stored is None:
            spark.createDataFrame([(self.buckets,)], "buckets int").coalesce(1).write.parquet(path)
        elif (count := stored.first()["buckets"]) != self.buckets:
            raise ValueError(f"{self.root} has {count} buckets, not {self.buckets}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        self._check_buckets(spark)
        log = _read_or_none(spark, f"{self.root}/_versions")
        if log is not None and not log.where(F.col("batch_id") == batch_id).isEmpty():
            return
        attempt = f"version={batch_id}-{uuid.uuid4().hex[:8]}"
        written = [("effective", folder) for folder in self._merge(batch, attempt)]
        for rollup in self.rollups:
            written += [(rollup.name, folder) for folder in self._merge_rollup(spark, rollup, attempt)]
        # A batch without records is logged too; its row names no table.
        rows = [(batch_id, name, attempt, folder) for name, folder in written] or [(batch_id, None, attempt, None)]
        (spark.createDataFrame(rows, "batch_id long, name string, version string, folder string")
         .coalesce(1).write.mode("append").parquet(f"{self.root}/_versions"))

    def _merge(self, batch: DataFrame, attempt: str) -> list[str]:
        """Write the touched buckets with the batch merged in; returns their folders."""
        spark = batch.sparkSession
        batch = batch.select(*STATE_COLUMNS)
        touched = [f"bucket={r[0]}" for r in batch.select(_bucket(self.buckets)).distinct().collect()]
        if not touched:
            return []
        rows = batch.withColumn("stored", F.lit(False))
        current = _current(spark, self.root, "effective", touched)
        if current is not None:
            rows = rows.unionByName(current.select(*STATE_COLUMNS).withColumn("stored", F.lit(True)))
        carried = [c for c in STATE_COLUMNS if c not in TRANSACTION_KEY]
        best, stored = version(*carried), F.col("stored")
        merged = (rows.groupBy(*TRANSACTION_KEY)
                  .agg(F.max(F.when(~stored, best)).alias("new"), F.max(F.when(stored, best)).alias("old"))
                  .withColumn("changed", F.col("new").isNotNull() & (F.col("old").isNull() | (F.col("new") > F.col("old"))))
                  .withColumn("last", F.when(F.col("changed"), F.col("new")).otherwise(F.col("old")))
                  .select(*TRANSACTION_KEY, *[F.col(f"last.{c}").alias(c) for c in carried], "changed",
                          F.when(F.col("changed") & F.col("old").isNotNull(),
                                 F.struct(*[F.col(f"old.{c}").alias(c) for c in carried])).alias("replaced"),
                          _bucket(self.buckets).alias("bucket")))
        with _shuffle_partitions(spark, self.buckets):
            merged.write.partitionBy("bucket").option("compression", "zstd").parquet(
                f"{self.root}/effective/{attempt}")
        return touched

    def _merge_rollup(self, spark: SparkSession, rollup: Rollup, attempt: str) -> list[str]:
        """Write the touched partitions of a rollup with the batch's changes; returns their folders."""
        keys = rollup.group_columns
        merged = _read_or_none(spark, f"{self.root}/effective/{attempt}")
        if merged is None:
            return []
        changed = merged.where("changed")

        def contrib(rows: DataFrame, sign: int) -> DataFrame:
            r = rollup.groups(rows)
            return r.groupBy(*keys).agg(
                (F.lit(sign) * F.count(F.lit(1))).alias("n_shipments"),
                (F.lit(sign) * F.count("dosage_unit")).alias("n_units"),
                (F.lit(sign) * F.coalesce(F.sum("dosage_unit"), F.lit(0.0))).alias("units_sum"))

        part = F.pmod(F.xxhash64(*rollup.entity_columns), F.lit(rollup.parts)).cast("int")
        replaced = changed.where(F.col("replaced").isNotNull()).select(*TRANSACTION_KEY, "replaced.*")
        delta = (contrib(changed.select(*STATE_COLUMNS), 1).unionByName(contrib(replaced, -1))
                 .withColumn("part", part).cache())
        try:
            # At most years x parts pairs, so the list is small.
            touched = [f"year={r[0]}/part={r[1]}" for r in delta.select("year", "part").distinct().collect()]
            if not touched:
                return []
            current, rows = _current(spark, self.root, rollup.name, touched), delta
            if current is not None:
                rows = current.select(*keys, "part", "n_shipments", "n_units", "units_sum").unionByName(delta)
            totals = rows.groupBy(*keys, "part").agg(
                F.sum("n_shipments").alias("n_shipments"),
                F.sum("n_units").alias("n_units"),
                F.sum("units_sum").alias("units_sum"))
            totals.hint("rebalance", "year", "part").write.partitionBy("year", "part").parquet(
                f"{self.root}/{rollup.name}/{attempt}")
            return touched
        finally:
            delta.unpersist()


def _current(spark: SparkSession, root: str, name: str, folders: list[str] | None = None) -> DataFrame | None:
    """The last logged version of a table's partitions, or of those in ``folders``; None if there is none."""
    log = _read_or_none(spark, f"{root}/_versions")
    if log is None:
        return None
    last = (log.where(F.col("name") == name).groupBy("folder")
            .agg(F.max_by("version", "batch_id").alias("version")).collect())
    paths = [f"{root}/{name}/{r.version}/{r.folder}" for r in last if folders is None or r.folder in folders]
    return spark.read.option("basePath", f"{root}/{name}").parquet(*paths) if paths else None


def read_effective(spark: SparkSession, root: str) -> DataFrame:
    """Current effective records (tombstones removed) in the published layout."""
    df = _current(spark, root.rstrip("/"), "effective")
    if df is None:
        raise ValueError(f"{root} has no records yet")
    return df.where(~is_delete("action_indicator")).select(
        "transaction_id", "reporter_dea_no", "buyer_dea_no", "transaction_code",
        "transaction_date", "quantity", "dosage_unit",
        correction_number("correction_no").alias("correction_no"), "received_at")


def read_rollup(spark: SparkSession, root: str, rollup: Rollup,
                units_name: str = "dosage_units", count_name: str = "n_shipments") -> DataFrame:
    """Current rollup rows; groups left without shipments are dropped."""
    df = _current(spark, root.rstrip("/"), rollup.name)
    if df is None:
        raise ValueError(f"{root} has no {rollup.name} yet")
    units = F.when(F.col("n_units") > 0, F.col("units_sum"))
    return (df.where(F.col("n_shipments") > 0)
            .select(*rollup.group_columns, F.col("n_shipments").alias(count_name),
                    units.alias(units_name)))


def run_stream(spark: SparkSession, source_path: str, root: str,
               rollups: list[Rollup] = (), schema=None,
               max_files_per_trigger: int = 1, buckets: int = DEFAULT_BUCKETS) -> StreamUpserter:
    """Read Parquet record files as a stream and merge every batch under ``root``.

    Runs until all available files are processed (``availableNow``), then
    returns. Re-running with the same ``root`` resumes from the checkpoint.
    """
    if schema is None:
        schema = spark.read.parquet(source_path).schema
    stream = (spark.readStream.schema(schema)
              .option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(source_path))
    upserter = StreamUpserter(root, rollups, buckets)
    query = (stream.select(*STATE_COLUMNS).writeStream
             .foreachBatch(upserter)
             .option("checkpointLocation", f"{root.rstrip('/')}/_checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return upserter
