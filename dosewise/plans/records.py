"""Raw-record quality, previews, corrections and validated ingest."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dosewise.functions import (VALID_TRANSACTION_CODES, digits_or_null, norm_county,
                                norm_text, parse_mmddyyyy, utc_date)
from dosewise.operators import corrections
from dosewise.operators.corrections import row_fingerprint
from dosewise.plans import common
from dosewise.session import scratch_path
from dosewise.sources import SHIPMENT_FIELDS

DEFAULT_COMPLETE_COLUMNS = ["buyer_dea_no", "buyer_state", "buyer_county",
                            "transaction_date", "dosage_unit"]
LATE_AFTER_DAYS = 120


def _missing(df: DataFrame, name: str) -> F.Column:
    """Null, or NaN for floating-point columns."""
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls (and NaNs in double columns) per shipment-record column, one pass."""
    recs = common.records(spark, data_dir)
    stats = [F.struct(F.lit(name).alias("column_name"),
                      F.count_if(_missing(recs, name)).alias("n_null"))
             for name in recs.columns]
    out = recs.agg(F.count(F.lit(1)).alias("n_rows"), F.array(*stats).alias("s"))
    return out.select("n_rows", F.inline("s")).select(
        "column_name", "n_rows", "n_null",
        F.try_divide(F.col("n_null").cast("double"), F.col("n_rows")).alias("null_share"))


def complete_row_count(spark: SparkSession, data_dir: str,
                       columns: list[str] | None = None) -> DataFrame:
    """Rows that would survive dropping nulls (or NaN) in ``columns``."""
    recs = common.records(spark, data_dir)
    cols = columns or DEFAULT_COMPLETE_COLUMNS
    complete = F.lit(True)
    for c in cols:
        complete = complete & ~_missing(recs, c)
    return recs.agg(F.count(F.lit(1)).alias("n_rows"),
                    F.count_if(complete).alias("n_complete")).withColumn(
        "complete_share", F.try_divide(F.col("n_complete").cast("double"), F.col("n_rows")))


def transaction_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` raw records in a fixed order (a top-n, not a full sort)."""
    order = [F.col("transaction_id").asc_nulls_first(),
             F.col("reporter_dea_no").asc_nulls_first(),
             F.col("received_at").asc_nulls_first(),
             F.col("correction_no").asc_nulls_first()]
    cols = ["transaction_id", "reporter_dea_no", "buyer_dea_no", "transaction_code",
            "transaction_date", "dosage_unit", "received_at", "correction_no"]
    head = common.records(spark, data_dir).select(cols).orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return head.select(F.row_number().over(w).cast("int").alias("position"), *cols[:-1])


def duplicate_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reporter: rows, distinct rows that repeat, and surplus copies."""
    recs = common.records(spark, data_dir)
    copies = (recs.select("reporter_dea_no", *row_fingerprint(recs))
              .groupBy("reporter_dea_no", "_h1", "_h2").agg(F.count(F.lit(1)).alias("c")))
    return (copies.groupBy("reporter_dea_no")
            .agg(F.sum("c").alias("n_rows"),
                 F.count_if(F.col("c") > 1).alias("n_duplicate_groups"),
                 F.sum(F.col("c") - 1).alias("n_extra_rows"))
            .where(F.col("n_duplicate_groups") > 0))


def write_keyed_effective(df: DataFrame, path: str, buckets: int | None = None) -> str:
    """Write effective records bucketed and sorted by (reporter, transaction).

    Registered as a catalog table, later joins, lookups and version merges on
    the key reuse the bucketing instead of shuffling. By default there are as
    many buckets as shuffle partitions: the rows arrive hash-partitioned on
    the same key by the same hash, so each task writes about one file rather
    than one per bucket. Returns the table name.
    """
    if buckets is None:
        buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    name = f"effective_records_{uuid.uuid4().hex[:10]}"
    (df.write.mode("overwrite").format("parquet")
     .bucketBy(buckets, *corrections.TRANSACTION_KEY)
     .sortBy(*corrections.TRANSACTION_KEY)
     .option("path", path).saveAsTable(name))
    return name


def apply_record_corrections(spark: SparkSession, data_dir: str,
                             output_path: str | None = None) -> DataFrame:
    """Effective records, written as a table keyed by reporter and transaction."""
    table = corrections.effective_table(common.records(spark, data_dir))
    path = output_path or scratch_path(spark, "effective_records")
    name = write_keyed_effective(table, path)
    return spark.table(name)


def correction_impact_by_reporter(spark: SparkSession, data_dir: str) -> DataFrame:
    """How corrections and deletions change each reporter's reported pills."""
    return corrections.correction_impact(common.records(spark, data_dir))


def validation_reason(df: DataFrame) -> F.Column:
    """The first rule a record breaks, or null for a valid record."""
    code = norm_text("transaction_code")
    return (F.when(parse_mmddyyyy("transaction_date").isNull(), "bad_date")
            .when(F.col("dosage_unit").isNull(), "null_dosage_unit")
            .when(~F.coalesce(code.isin(VALID_TRANSACTION_CODES), F.lit(False)),
                  "bad_transaction_code"))


def clean_records(df: DataFrame) -> DataFrame:
    """Typed, normalised columns of records that passed validation."""
    return df.select(
        "transaction_id", "reporter_dea_no", "buyer_dea_no",
        norm_text("buyer_state").alias("buyer_state"),
        norm_county("buyer_county").alias("buyer_county"),
        norm_text("transaction_code").alias("transaction_code"),
        parse_mmddyyyy("transaction_date").alias("transaction_date"),
        norm_text("action_indicator").alias("action_indicator"),
        digits_or_null("correction_no").alias("correction_no"),
        "quantity", "dosage_unit", "received_at")


def ingest_records(raw: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Validate raw records; write the clean table partitioned by transaction
    year and the failing rows, unchanged, with their reason.

    The two outputs are two scans of the source: the clean write reads only
    the twelve columns it keeps, and the quarantine write keeps only the
    failing rows, so nothing as large as the input is staged in between.
    """
    tagged = raw.withColumn("reason", validation_reason(raw))
    clean = clean_records(tagged.where(F.col("reason").isNull()))
    (clean.withColumn("txn_year", F.year("transaction_date"))
     .sortWithinPartitions("txn_year")
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("txn_year").parquet(clean_path))
    tagged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_path)


CLEAN_COLUMNS = ["transaction_id", "reporter_dea_no", "buyer_dea_no", "buyer_state",
                 "buyer_county", "transaction_code", "transaction_date", "action_indicator",
                 "correction_no", "quantity", "dosage_unit", "received_at"]


def ingest_shipment_records(spark: SparkSession, data_dir: str,
                            output_dir: str | None = None) -> DataFrame:
    """Validated, typed shipment records (the clean table, read back)."""
    base = output_dir or scratch_path(spark, "ingest")
    clean_path, quarantine_path = f"{base}/clean", f"{base}/quarantine"
    ingest_records(common.records(spark, data_dir), clean_path, quarantine_path)
    return spark.read.parquet(clean_path).select(CLEAN_COLUMNS)


def shipment_quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing records per first broken rule, with distinct buyers."""
    recs = common.records(spark, data_dir)
    tagged = recs.select("buyer_dea_no", validation_reason(recs).alias("reason"))
    return (tagged.where(F.col("reason").isNotNull()).groupBy("reason")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("buyer_dea_no").alias("n_buyers")))


def late_record_report(spark: SparkSession, data_dir: str,
                       late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per month of arrival: records, undated records, late records, max lag."""
    tz = spark.conf.get("spark.sql.session.timeZone")
    recs = common.records(spark, data_dir)
    arrived = utc_date("received_at", tz)
    lag = F.datediff(arrived, parse_mmddyyyy("transaction_date"))
    rows = recs.select(F.trunc(arrived, "month").alias("received_month"), lag.alias("lag"))
    return (rows.groupBy("received_month")
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.count_if(F.col("lag").isNull()).alias("n_undated"),
                 F.count_if(F.col("lag") > late_after_days).alias("n_late"),
                 F.max("lag").cast("int").alias("max_lag_days")))


# Check SQL (DuckDB) stating what the queries above return; the tests compare.
_DATE_SQL = ("CASE WHEN regexp_full_match(CASE WHEN length(transaction_date) < 8 "
             "THEN lpad(transaction_date, 8, '0') ELSE transaction_date END, '[0-9]{8}') "
             "THEN CAST(try_strptime(CASE WHEN length(transaction_date) < 8 "
             "THEN lpad(transaction_date, 8, '0') ELSE transaction_date END, '%m%d%Y') AS DATE) END")

_REASON_SQL = f"""CASE WHEN ({_DATE_SQL}) IS NULL THEN 'bad_date'
     WHEN dosage_unit IS NULL THEN 'null_dosage_unit'
     WHEN coalesce(upper(trim(transaction_code)) IN ({", ".join(f"'{c}'" for c in VALID_TRANSACTION_CODES)}), false) = false
     THEN 'bad_transaction_code' END"""

COMPLETE_ROW_COUNT_SQL = """
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE buyer_dea_no IS NOT NULL AND buyer_state IS NOT NULL
                        AND buyer_county IS NOT NULL AND transaction_date IS NOT NULL
                        AND dosage_unit IS NOT NULL AND NOT isnan(dosage_unit)) AS n_complete,
       CASE WHEN count(*) > 0 THEN n_complete / count(*) END AS complete_share
FROM shipment_records
"""

TRANSACTION_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY transaction_id NULLS FIRST, reporter_dea_no NULLS FIRST,
                               received_at NULLS FIRST, correction_no NULLS FIRST) AS INTEGER)
           AS position,
       transaction_id, reporter_dea_no, buyer_dea_no, transaction_code, transaction_date,
       dosage_unit, received_at
FROM shipment_records
ORDER BY position LIMIT 5
"""

DUPLICATE_RECORD_REPORT_SQL = """
WITH copies AS (SELECT *, count(*) AS c FROM shipment_records GROUP BY ALL)
SELECT reporter_dea_no, sum(c) AS n_rows, count(*) FILTER (WHERE c > 1) AS n_duplicate_groups,
       sum(c - 1) AS n_extra_rows
FROM copies GROUP BY reporter_dea_no HAVING count(*) FILTER (WHERE c > 1) > 0
"""

APPLY_RECORD_CORRECTIONS_SQL = common.EFFECTIVE_SALES_SQL + """
SELECT transaction_id, reporter_dea_no, buyer_dea_no, transaction_code, transaction_date,
       quantity, dosage_unit, corr AS correction_no, received_at
FROM effective
"""

CORRECTION_IMPACT_BY_REPORTER_SQL = common.EFFECTIVE_SALES_SQL + """,
distinct_versions AS (SELECT DISTINCT * FROM versions),
ends AS (
    SELECT *,
           row_number() OVER (PARTITION BY reporter_dea_no, transaction_id
               ORDER BY corr ASC, received_at ASC, dosage_unit DESC NULLS LAST,
                        transaction_code DESC NULLS LAST, transaction_date DESC NULLS LAST,
                        buyer_dea_no DESC NULLS LAST, buyer_state DESC NULLS LAST,
                        buyer_county DESC NULLS LAST, action_indicator DESC NULLS LAST) AS first_rn,
           count(*) OVER (PARTITION BY reporter_dea_no, transaction_id) AS n_versions
    FROM distinct_versions
), per_txn AS (
    SELECT e.reporter_dea_no, e.transaction_id, any_value(e.n_versions) AS n_versions,
           any_value(e.dosage_unit) FILTER (WHERE e.first_rn = 1) AS first_units,
           any_value(r.dosage_unit) AS last_units,
           any_value(coalesce(upper(trim(r.action_indicator)) = 'D', false)) AS deleted
    FROM ends e JOIN ranked r ON r.reporter_dea_no = e.reporter_dea_no
                              AND r.transaction_id = e.transaction_id AND r.rn = 1
    GROUP BY e.reporter_dea_no, e.transaction_id
)
SELECT reporter_dea_no, count(*) AS n_transactions,
       count(*) FILTER (WHERE n_versions > 1) AS n_corrected,
       count(*) FILTER (WHERE deleted) AS n_deleted,
       coalesce(sum(first_units), 0.0) AS first_units,
       coalesce(sum(last_units) FILTER (WHERE NOT deleted), 0.0) AS effective_units
FROM per_txn GROUP BY reporter_dea_no
"""

INGEST_SHIPMENT_RECORDS_SQL = f"""
SELECT transaction_id, reporter_dea_no, buyer_dea_no, upper(trim(buyer_state)) AS buyer_state,
       regexp_replace(upper(trim(buyer_county)), '^ST\\.? ', 'SAINT ') AS buyer_county,
       upper(trim(transaction_code)) AS transaction_code, {_DATE_SQL} AS transaction_date,
       upper(trim(action_indicator)) AS action_indicator,
       CASE WHEN regexp_full_match(correction_no, '[0-9]+')
            THEN TRY_CAST(correction_no AS INTEGER) END AS correction_no,
       quantity, dosage_unit, received_at
FROM shipment_records WHERE ({_REASON_SQL}) IS NULL
"""

SHIPMENT_QUARANTINE_SUMMARY_SQL = f"""
SELECT reason, count(*) AS n_rows, count(DISTINCT buyer_dea_no) AS n_buyers
FROM (SELECT buyer_dea_no, {_REASON_SQL} AS reason FROM shipment_records)
WHERE reason IS NOT NULL GROUP BY reason
"""

LATE_RECORD_REPORT_SQL = f"""
WITH lags AS (
    SELECT CAST(date_trunc('month', CAST(timezone('UTC', received_at) AS DATE)) AS DATE)
               AS received_month,
           datediff('day', {_DATE_SQL}, CAST(timezone('UTC', received_at) AS DATE)) AS lag
    FROM shipment_records
)
SELECT received_month, count(*) AS n_records, count(*) FILTER (WHERE lag IS NULL) AS n_undated,
       count(*) FILTER (WHERE lag > 120) AS n_late, CAST(max(lag) AS INTEGER) AS max_lag_days
FROM lags GROUP BY received_month
"""

# Generated from the record layout: one SELECT per column.
NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS column_name, count(*) AS n_rows, "
    f"count(*) FILTER (WHERE {name} IS NULL"
    + (f" OR isnan({name})" if kind == "double" else "") + ") AS n_null, "
    f"CASE WHEN count(*) > 0 THEN n_null / count(*) END AS null_share FROM shipment_records"
    for name, kind in SHIPMENT_FIELDS)
