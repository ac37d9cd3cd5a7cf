"""Running totals over rows in order, without one task for all of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dosewise.session import materialize


def running_totals(df: DataFrame, group: str, order: str, sums: list[str]) -> DataFrame:
    """Add ``<name>_before`` for each of ``sums``: its total over the group's rows before this one.

    Rows are dealt out by ranges of ``group`` and ``order``, each range is summed, and only
    the sums of the ranges are put in line; so a group may be of any size. ``order`` must
    not repeat within a group.
    """
    dealt = materialize(df.repartitionByRange(group, order).withColumn("_range", F.spark_partition_id()))
    inside = Window.partitionBy(group, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = dealt.groupBy(group, "_range").agg(*[F.sum(c).alias(f"_{c}") for c in sums]).select(
        group, "_range", *[F.coalesce(F.sum(f"_{c}").over(earlier), F.lit(0)).alias(f"_{c}") for c in sums])
    rows = dealt.select("*", *[F.coalesce(F.sum(c).over(inside), F.lit(0)).alias(f"{c}_before") for c in sums])
    return rows.join(ranges, [group, "_range"]).select(
        *df.columns, *[(F.col(f"{c}_before") + F.col(f"_{c}")).alias(f"{c}_before") for c in sums])
