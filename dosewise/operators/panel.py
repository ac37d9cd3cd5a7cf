"""Effects within units of a panel, such as counties observed month after month."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewise.session import materialize


def _period_effects(units: DataFrame, periods: DataFrame) -> DataFrame:
    """``period, x_effect, y_effect``: constants per period when each unit has its own, too.

    Taking each unit's mean out of the normal equations leaves one equation per
    period. Their matrix is summed over the units on the executors; it has as many rows as
    there are periods, however many units and rows the panel has.
    """
    member = units.select("n", "x_mean", "y_mean", F.explode("periods").alias("a"), "periods")
    means = member.groupBy(F.col("a.period").alias("period")).agg(
        F.sum(F.col("a.n") * F.col("x_mean")).alias("x"), F.sum(F.col("a.n") * F.col("y_mean")).alias("y"))
    sums = periods.join(means.withColumnsRenamed({"x": "x_of_units", "y": "y_of_units"}), "period").orderBy(
        "period").collect()
    pairs = (member.select("n", "a", F.explode("periods").alias("b"))
             .groupBy(F.col("a.period").alias("a"), F.col("b.period").alias("b"))
             .agg(F.sum(F.col("a.n") * F.col("b.n") / F.col("n")).alias("shared")).collect())
    place = {r.period: i for i, r in enumerate(sums)}
    matrix = np.diag([float(r.n) for r in sums])
    for pair in pairs:
        matrix[place[pair.a], place[pair.b]] -= pair.shared
    right = np.array([[r.x - r.x_of_units, r.y - r.y_of_units] for r in sums])
    # One constant is free in every connected part of the panel; the shortest solution will do.
    found = np.linalg.lstsq(matrix, right, rcond=1e-10)[0].tolist()
    return units.sparkSession.createDataFrame(
        [(r.period, *effect) for r, effect in zip(sums, found)], "period long, x_effect double, y_effect double")


def within_effect(rows: DataFrame, feature: str, label: str, unit: list[str], period: str) -> DataFrame:
    """How ``label`` moves with ``feature`` inside a unit, changes common to all units removed.

    The least-squares slope of ``label`` on ``feature`` with one constant per unit and one per
    period (a whole number). Returns exactly one row: ``n_rows, n_units, n_periods, slope,
    std_error``. The error lets a unit's rows depend on each other. Both are null if the
    constants alone reproduce the feature. Rows must be complete; units may lack
    periods, and a period may repeat.
    """
    cells = materialize(rows.groupBy(*unit, F.col(period).cast("long").alias("period")).agg(
        F.count("*").alias("n"), F.sum(F.col(feature).cast("double")).alias("x"),
        F.sum(F.col(label).cast("double")).alias("y")))
    # A unit has one cell for each of its periods, so the lists are short.
    units = cells.groupBy(*unit).agg(
        F.sum("n").alias("n"), (F.sum("x") / F.sum("n")).alias("x_mean"), (F.sum("y") / F.sum("n")).alias("y_mean"),
        F.collect_list(F.struct("period", "n")).alias("periods"))
    periods = cells.groupBy("period").agg(F.sum("n").alias("n"), F.sum("x").alias("x"), F.sum("y").alias("y"))
    effects = _period_effects(units, periods)
    x, y = F.col(feature) - F.col("x_effect"), F.col(label) - F.col("y_effect")
    per_unit = materialize(
        rows.withColumn("period", F.col(period).cast("long")).join(effects, "period").groupBy(*unit).agg(
            F.count("*").alias("n"), (F.var_pop(x) * F.count("*")).alias("xx"),
            (F.covar_pop(x, y) * F.count("*")).alias("xy"), F.sum(F.pow(F.col(feature), 2)).alias("size")))
    total = per_unit.agg(F.sum("n").alias("n"), F.count("*").alias("units"), F.sum("xx").alias("xx"),
                         F.sum("xy").alias("xy"), F.sum("size").alias("size")).first()
    # What rounding leaves of a feature without changes of its own is no effect.
    slope = total.xy / total.xx if total.n and total.xx > 1e-18 * total.size else None
    error = F.sqrt(F.sum(F.pow(F.col("xy") - F.lit(slope) * F.col("xx"), 2))) / F.sum("xx")
    return per_unit.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"), F.count("*").alias("n_units"),
        F.lit(effects.count()).cast("long").alias("n_periods"), F.lit(slope).cast("double").alias("slope"),
        (error if slope is not None else F.lit(None)).cast("double").alias("std_error"))
