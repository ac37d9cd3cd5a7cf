"""Mixing of sources to target weights by capped water-filling.

Sources share a budget of words by weight. No source may be read more than
``max_epochs`` times: what it can't take is shared again among the others by
weight, until none is above its cap. Each document is then repeated as many whole
times as its source's rate says, and a seeded choice of documents once more for
the fraction. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from dosewise.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
_SLICES = 4096  # ranges in which the draws of a source and size are counted
_SENT = 200_000  # sizes of sources that are sent to every task at most, about 20 MB


def word_count(text: Column) -> Column:
    """Number of words between blanks and ASCII control spaces; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, cycle: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Add ``weight``: the values of ``cycle`` in turn, sources by code point, null last."""
    place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn(
        "weight", F.element_at(F.array(*map(F.lit, cycle)), (place % len(cycle) + 1).cast("int")))


def fill_targets(sources: DataFrame, max_epochs: float = 3.0) -> DataFrame:
    """Add ``target`` to one row per source with ``source, source_size, weight``.

    The budget is the sum of all sizes. With the sources in order of cap by
    weight, the level at which a source's turn comes is what is left of the budget
    over the weight that is left; it rises while sources reach their caps and falls
    afterwards, so its maximum is the final level.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    turn = W.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    taken = F.coalesce(F.sum(cap).over(turn.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(turn.rowsBetween(0, W.unboundedFollowing))
    budget = F.sum("source_size").over(W.partitionBy())
    levels = sources.withColumn("level", (budget - taken) / left)
    return levels.withColumn(
        "target", F.least(cap, F.col("weight") * F.max("level").over(W.partitionBy()))).drop("level")


def _fraction(*parts: Column) -> Column:
    """A repeatable number from 0 up to 1."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def _repetitions(sizes: DataFrame, seed: int) -> DataFrame:
    """Add to the counts by source and size how often their documents are read.

    ``whole`` times each, and ``chosen`` of the ``n`` once more. A long
    document can miss the fraction that it should be read by thousands of words, so
    the long ones are settled first and the shorter ones make up for them: the
    sizes that hold the upper half of a source's words, then those down to the last
    tenth, then the rest.
    """
    source = W.partitionBy("source")
    # A source without words has rate 0.
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    words = F.col("size") * F.col("n")
    shorter = F.try_divide(F.sum(words).over(source.orderBy("size")), "source_size")
    sizes = sizes.select(
        "*", F.floor(rate).alias("whole"), ((rate - F.floor(rate)) * F.col("source_size")).alias("need"),
        F.when(shorter > 0.5, 0).when(shorter > 0.1, 1).otherwise(2).alias("turn"),
        F.lit(0).cast("long").alias("chosen"))
    for turn in range(3):
        now = F.col("turn") == turn
        # Of any run of documents in size order, the right share is chosen.
        share = F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.coalesce(F.try_divide("need", F.sum(
            F.when(F.col("turn") >= turn, words)).over(source)), F.lit(0.0))))
        end = F.sum(F.when(now, F.col("n")).otherwise(0)).over(source.orderBy("size"))
        start = _fraction(F.lit(seed), F.lit(turn), F.col("source"))
        sizes = (sizes.select("*", share.alias("share"), end.alias("end"))
                 .withColumn("chosen", F.when(now, F.floor(F.col("share") * F.col("end") + start) - F.floor(
                     F.col("share") * (F.col("end") - F.col("n")) + start)).otherwise(F.col("chosen")))
                 .withColumn("need", F.col("need") - F.sum(
                     F.when(now, F.col("chosen") * F.col("size")).otherwise(0)).over(source))
                 .drop("share", "end"))
    return sizes.select("source", "size", "source_size", "target", "whole",
                        "chosen", "n")


def _cuts(plan: DataFrame, draws: DataFrame) -> DataFrame:
    """Add to ``plan`` the draw up to which documents of a source and size are read once more.

    Of those that drew ``cut`` itself (more than one only among repeated rows) the share
    ``again`` is read. A group's draws are first counted in ``_SLICES`` ranges, and only
    the range in which its last chosen document lies is put in order.
    """
    group = W.partitionBy("source", "size")
    part = F.floor(F.col("draw") * _SLICES)
    some = plan.where("chosen > 0").select(F.col("source").alias("of"), F.col("size").alias("long"), "chosen")
    same = F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("long"))

    def last(rows: DataFrame, order: str) -> DataFrame:
        """The row of each group with which the chosen number is reached, and what it still has to give."""
        reached = F.sum("n").over(group.orderBy(order))
        return rows.withColumn("left", F.col("chosen") - reached + F.col("n")).where("left BETWEEN 1 AND n")

    parts = draws.groupBy("source", "size", part.alias("part")).agg(F.sum("n").alias("n"))
    edge = last(parts.join(some, same), "part").select("of", "long", F.col("part").alias("edge"), F.col("left").alias("chosen"))
    cuts = last(draws.join(edge, same & (part == F.col("edge"))), "draw").select(
        "of", "long", F.col("draw").alias("cut"), (F.col("left") / F.col("n")).alias("again"))
    return plan.join(cuts, same, "left").drop("of", "long")


def plan_mix(docs: DataFrame, max_epochs: float = 3.0, seed: int = 0) -> DataFrame:
    """Each document with its source's target and the times that the mix reads it.

    Returns ``row`` (a struct of all columns of ``docs``), ``size``,
    ``source_size``, ``target`` and ``copies``. A null source is a source like any
    other, null texts have no words, and repeated rows are dealt with one by one.

    The repetitions are settled on the counts by source and size, so no source's
    documents meet in one task. Which of several equal rows are read once more is left
    to chance; other documents are always the same for a ``seed``.
    """
    rows = docs.select(F.struct("*").alias("row"), word_count(F.col("text")).alias("size"),
                       F.col("source").alias("source"),
                       _fraction(F.lit(seed), F.col("doc_id"), F.col("text")).alias("draw"))
    draws = materialize(rows.groupBy("source", "size", "draw").agg(F.count("*").alias("n")))
    sizes = materialize(draws.groupBy("source", "size").agg(F.sum("n").alias("n")))
    sources = fill_targets(cyclic_weights(sizes.groupBy("source").agg(
        F.sum(F.col("size") * F.col("n")).alias("source_size"))), max_epochs)
    plan = materialize(_repetitions(sizes.alias("s").join(
        sources.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))).select(
        "s.source", "size", "n", "source_size", "target"), seed))
    plan = materialize(_cuts(plan, draws))
    if plan.count() <= _SENT:
        plan = F.broadcast(plan)  # so that texts stay where they are read
    lucky = F.coalesce((F.col("draw") < F.col("cut")) | (F.col("draw") == F.col("cut")) & (
        (F.col("again") == 1) | (F.rand(seed) < F.col("again"))), F.lit(False))
    return (rows.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source"))
                                 & (F.col("d.size") == F.col("p.size")))
            .select("row", "d.size", "source_size", "target",
                    (F.col("whole") + lucky.cast("long")).alias("copies")))


def mix_documents(docs: DataFrame, max_epochs: float = 3.0, seed: int = 0) -> DataFrame:
    """The mixed corpus: rows of ``docs``, each as often as :func:`plan_mix` says."""
    return (plan_mix(docs, max_epochs, seed).where("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select("row.*"))
