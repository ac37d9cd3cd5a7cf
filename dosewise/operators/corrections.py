"""Resolve record versions into the effective shipment table.

A transaction is identified by ``(reporter_dea_no, transaction_id)``. Reporters
send a first version and later adjustments (``A``) or deletions (``D``) under
increasing correction numbers; the same line is also sometimes sent twice.

The effective version of a transaction is its row with the greatest correction
number (null or non-digit text counts as 0), then the latest ``received_at``,
then the greatest ``dosage_unit`` (nulls lowest); remaining ties between
different rows go to the one with a code, a date, a state, a county and an action,
in that order, then to larger values, so results are repeatable. A transaction whose effective version is
a delete yields no row.

The winner is picked by one aggregation per transaction key: the maximum of
a struct that leads with the ordering fields (correction number, arrival,
pills, then the tie-break columns) and carries the wanted columns behind
them. Identical repeated rows need no separate ``dropDuplicates``, since
copies cannot change the maximum. The aggregation is partial before the
shuffle, so copies of a record, however many, and every version of a hot
transaction collapse to one row per map task; the shuffle then carries at
most a handful of rows per transaction and spreads evenly.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosewise.functions import correction_number, norm_text

TRANSACTION_KEY = ["reporter_dea_no", "transaction_id"]

# Columns the version order itself reads.
_ORDER_COLUMNS = ["correction_no", "received_at", "dosage_unit", "transaction_code",
                  "transaction_date", "buyer_dea_no", "buyer_state", "buyer_county",
                  "action_indicator"]

# Final tie-break between different rows that agree on correction number,
# arrival and pills: prefer a value to none in the first list, column after column, then
# larger values in the second. Only columns that nearly every analysis reads anyway are
# used, so the rule does not widen the scan of the records.
PRESENT_FIRST = ["transaction_code", "transaction_date", "buyer_state", "buyer_county", "action_indicator"]
TIE_BREAK_COLUMNS = ["transaction_code", "transaction_date", "buyer_dea_no", "buyer_state",
                     "buyer_county", "action_indicator"]

# The columns of the effective-record table.
EFFECTIVE_COLUMNS = ["transaction_id", "reporter_dea_no", "buyer_dea_no",
                     "transaction_code", "transaction_date", "quantity",
                     "dosage_unit", "correction_no", "received_at"]


def is_delete(action_indicator: str | Column = "action_indicator") -> Column:
    """True when the action indicator, trimmed and upper-cased, is ``D``."""
    col = F.col(action_indicator) if isinstance(action_indicator, str) else action_indicator
    return F.coalesce(norm_text(col) == "D", F.lit(False))


def _unique(names: Iterable[str]) -> list[str]:
    seen: list[str] = []
    for n in names:
        if n not in seen:
            seen.append(n)
    return seen


def version(*columns: str) -> Column:
    """A struct whose maximum is the winning version of a transaction, carrying ``columns``.

    ``max`` over a struct compares field by field with nulls lowest, which is
    exactly the version order.
    """
    present = sum((F.col(c).isNotNull().cast("int") * (1 << i) for i, c in enumerate(reversed(PRESENT_FIRST))),
                  F.lit(0))
    order = ["received_at", "dosage_unit"]
    rest = [c for c in columns if c not in order + TIE_BREAK_COLUMNS]
    return F.struct(correction_number("correction_no").alias("_corr"), *order, present.alias("_present"),
                    *TIE_BREAK_COLUMNS, *rest)


def latest_versions(records: DataFrame, columns: Iterable[str] = ()) -> DataFrame:
    """One row per transaction: the winning version, deletes included.

    Only ``columns`` plus the key and order columns are read; Catalyst prunes the
    scan to them.
    """
    keep = _unique(TRANSACTION_KEY + _ORDER_COLUMNS + list(columns))
    best = version(*[c for c in keep if c not in TRANSACTION_KEY])
    return (records.groupBy(*TRANSACTION_KEY).agg(F.max(best).alias("_v"))
            .select(*[F.col(c) if c in TRANSACTION_KEY else F.col(f"_v.{c}").alias(c)
                      for c in keep]))


def effective_records(records: DataFrame, columns: Iterable[str] = ()) -> DataFrame:
    """The effective version of every transaction that was not deleted."""
    return (latest_versions(records, columns)
            .where(~is_delete("action_indicator")))


def effective_table(records: DataFrame) -> DataFrame:
    """Effective records in the published layout (correction number as int)."""
    return (effective_records(records, EFFECTIVE_COLUMNS)
            .select("transaction_id", "reporter_dea_no", "buyer_dea_no",
                    "transaction_code", "transaction_date", "quantity",
                    "dosage_unit",
                    correction_number("correction_no").alias("correction_no"),
                    "received_at"))


def row_fingerprint(df: DataFrame) -> list[F.Column]:
    """Two independent hashes of a whole row plus its null pattern.

    Grouping by these instead of every column shuffles 12 bytes per row;
    the null mask stops rows that differ only in where a null sits from
    sharing a hash. Two distinct rows collide with probability about 2^-96.
    """
    cols = [F.col(c) for c in df.columns]
    nulls = F.concat_ws("", *[F.when(c.isNull(), "1").otherwise("0") for c in cols])
    return [F.xxhash64(*cols, nulls).alias("_h1"), F.hash(nulls, *cols).alias("_h2")]


def correction_impact(records: DataFrame) -> DataFrame:
    """Per reporter: how corrections and deletions change reported pills.

    One aggregation per transaction, partial before the shuffle: a
    transaction has several versions if its least and greatest whole-row
    fingerprints differ (only hashes travel), the
    effective version is the same struct maximum as in
    :func:`latest_versions`, and the first version is the minimum of
    (correction number, arrival, pills descending with nulls last).
    """
    corr = correction_number("correction_no")
    pills_desc = F.when(F.col("dosage_unit").isNull(), F.lit(float("inf"))).otherwise(
        -F.col("dosage_unit"))
    first = F.struct(corr.alias("_corr"), F.col("received_at"), pills_desc.alias("_pills"),
                     F.col("dosage_unit"))
    per_txn = (records.select(*TRANSACTION_KEY, version().alias("_last"), first.alias("_first"),
                              F.struct(*row_fingerprint(records)).alias("_row"))
               .groupBy(*TRANSACTION_KEY)
               .agg((F.min("_row") != F.max("_row")).alias("corrected"),
                    F.max("_last").alias("_last"), F.min("_first").alias("_first"))
               .select("reporter_dea_no", "corrected",
                       F.col("_first.dosage_unit").alias("first_units"),
                       F.col("_last.dosage_unit").alias("last_units"),
                       is_delete(F.col("_last.action_indicator")).alias("deleted")))
    return (per_txn.groupBy("reporter_dea_no")
            .agg(F.count(F.lit(1)).alias("n_transactions"),
                 F.count_if("corrected").alias("n_corrected"),
                 F.count_if(F.col("deleted")).alias("n_deleted"),
                 F.coalesce(F.sum("first_units"), F.lit(0.0)).alias("first_units"),
                 F.coalesce(F.sum(F.when(~F.col("deleted"), F.col("last_units"))),
                            F.lit(0.0)).alias("effective_units")))
