"""Hard negatives: rows of another label that score nearly as high as a positive.

Each anchor has a few positives, its best rows of the same label, and every positive
opens a window of scores just below its own. Anchors that lie near each other have
similar scores, so they are tied into a spanning tree: a row's score at a child differs
from that at its parent by at most their distance times the row's length. Only rows
whose bounds reach into the child's windows are scored again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from dosewise.session import materialize

_ANCHORS = 1024  # anchors of a tree
_CHUNK = 32_768  # rows that a tree is held against at a time
_DEPTH = 16  # levels of a tree; the bounds of one row of anchors each are held


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows of whole numbers, shorter ones padded with zeros."""
    vectors = vectors.combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(sizes), int(sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def _widen(points: np.ndarray, width: int) -> np.ndarray:
    return np.pad(points, ((0, 0), (0, width - points.shape[1])))


def spanning_tree(points: np.ndarray) -> list[tuple[int, int, float]]:
    """``(point, parent, distance)`` with short edges, parents before their children.

    Grown from the first point, whose parent is -1, by the nearest point each time.
    """
    exact = points.astype(float)
    square = (exact ** 2).sum(1)
    near, parent = np.full(len(points), np.inf), np.full(len(points), -1)
    depth, left = np.zeros(len(points), int), np.ones(len(points), bool)
    out, at = [], 0
    for _ in range(len(points)):
        left[at] = False
        up = parent[at]
        out.append((at, int(up), float(np.sqrt(((exact[at] - exact[up]) ** 2).sum())) if up >= 0 else 0.0))
        if depth[at] < _DEPTH:
            distance = square + square[at] - 2 * exact @ exact[at]
            closer = left & (distance < near)
            near[closer], parent[closer], depth[closer] = distance[closer], at, depth[at] + 1
        at = int(np.where(left, near, np.inf).argmin())
    return out


def walk_tree(anchors: np.ndarray, rows: np.ndarray,
              window: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor the rows that ``window`` asks for and their exact scores.

    ``window`` gets an anchor's place and the least and greatest score that each row can
    have with it, and says which rows are needed.
    """
    width = max(anchors.shape[1], rows.shape[1])
    anchors, rows = _widen(anchors, width), _widen(rows, width)
    largest = float(np.abs(anchors).max(initial=0)) * float(np.abs(rows).max(initial=0)) * width
    if largest < 2.0 ** 53:  # every sum is exact in floating point, which is faster
        anchors, rows = anchors.astype(float), rows.astype(float)
    length = np.sqrt((rows.astype(float) ** 2).sum(1))
    children, edge = {}, {}
    for point, parent, distance in spanning_tree(anchors):
        children.setdefault(parent, []).append(point)
        edge[point] = distance
    # Depth first, so that only the bounds along one branch are held.
    open_ = [(point, None) for point in children.get(-1, [])]
    while open_:
        point, above = open_.pop()
        if above is None:
            low, high = np.full(len(rows), -np.inf), np.full(len(rows), np.inf)
        else:
            # The second term covers rounding.
            reach = length * (edge[point] * (1 + 1e-9) + 1e-12 * np.sqrt((anchors[point].astype(float) ** 2).sum()))
            low, high = above[0] - reach, above[1] + reach
        needed = np.flatnonzero(window(point, low, high))
        if above is None or 2 * len(needed) > len(rows):
            scores = rows @ anchors[point]
            low = high = scores.astype(float)
            scores = scores[needed]
        else:
            scores = rows[needed] @ anchors[point]
            low[needed] = high[needed] = scores
        yield point, needed, scores.astype(np.int64)
        open_ += [(child, (low, high)) for child in children.get(point, [])]


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to the smaller id."""
    some = np.arange(len(scores))
    if len(scores) > k:
        some = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return some[np.lexsort((ids[some], -scores[some]))[:k]]


def _table(columns: dict[str, list[np.ndarray]]) -> pa.Table:
    return pa.table({name: pa.array(np.concatenate([np.empty(0, np.int64), *parts]).astype(np.int64))
                     for name, parts in columns.items()})


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   percent: int = 80) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id`` (long), ``label`` (int) and ``vector`` (array of long); anchors are
    its rows where ``is_anchor`` holds. Scores are inner products. An anchor's positives are
    its best other rows of the same label; a positive's negatives are the best rows of
    other labels that score no more than it and at least ``percent`` of it. Ties go to
    the smaller ``vec_id``. Rows with a null id, label or vector take no part, a row with
    the anchor's own id is never matched, and a repeated anchor is asked once (the least
    of its rows); other repeated rows each keep a place. Empty tables give no rows.
    Scores must fit 64 bits.

    Anchors are dealt into trees by label, and each tree meets all rows in chunks, so no
    task grows with the table.
    """
    rows = materialize(vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL").select(
        "vec_id", F.col("label").cast("long").alias("label"), "vector", F.coalesce(is_anchor, F.lit(False)).alias("asked")))
    anchors = rows.where("asked").groupBy(F.col("vec_id").alias("anchor_id")).agg(
        F.min(F.struct("label", "vector")).alias("row")).select("anchor_id", "row.*")
    chunks = F.lit(-(-max(rows.count(), 1) // _CHUNK))
    # Label after label fills trees; one with many anchors spreads over several.
    end = F.sum("n").over(W.orderBy("label"))
    trees = materialize(anchors.groupBy("label").agg(F.count("*").alias("n")).select(
        "label", F.floor((end - F.col("n")) / _ANCHORS).alias("first"), F.floor((end - 1) / _ANCHORS).alias("last")))
    anchors = anchors.join(trees, "label").select(
        "anchor_id", "label", "vector",
        (F.col("first") + F.pmod(F.xxhash64("anchor_id"), F.col("last") - F.col("first") + 1)).alias("tree"))
    upto = lambda last: F.explode(F.sequence(F.lit(0).cast("long"), last.cast("long")))
    every = lambda df: df.withColumn("chunk", upto(chunks - 1))
    rows = rows.select("vec_id", "label", "vector", F.pmod(F.xxhash64("vec_id"), chunks).cast("long").alias("chunk"))

    def find_positives(asked: pa.Table, data: pa.Table) -> pa.Table:
        out = {"anchor_id": [], "positive_id": [], "positive_score": []}
        if len(asked) and len(data):
            anchor_ids, ids = asked["anchor_id"].to_numpy(), data["vec_id"].to_numpy()
            anchor_labels, labels = asked["label"].to_numpy(), data["label"].to_numpy()

            def window(anchor, low, high):
                mine = (labels == anchor_labels[anchor]) & (ids != anchor_ids[anchor])
                if mine.sum() <= positives:
                    return mine
                # So many rows score at least this much.
                return mine & (high >= np.partition(low[mine], -positives)[-positives])

            for anchor, found, scores in walk_tree(_matrix(asked["vector"]), _matrix(data["vector"]), window):
                best = _best(scores, ids[found], positives)
                out["anchor_id"].append(np.full(len(best), anchor_ids[anchor]))
                out["positive_id"].append(ids[found[best]])
                out["positive_score"].append(scores[best])
        return _table(out)

    near = rows.join(trees, "label").withColumn("tree", F.explode(F.sequence("first", "last")))
    found = every(anchors).groupBy("tree", "chunk").cogroup(near.groupBy("tree", "chunk")).applyInArrow(
        find_positives, "anchor_id long, positive_id long, positive_score long")
    order = W.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    found = found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives)
    # A window needs a positive score of 0 or more.
    windows = materialize(anchors.join(found.where("positive_score >= 0").groupBy("anchor_id").agg(
        F.sort_array(F.collect_list(F.struct("place", "positive_id", "positive_score"))).alias("p")), "anchor_id").select(
        "anchor_id", "label", "vector", "tree", "p.place", "p.positive_id", "p.positive_score"))

    def find_negatives(asked: pa.Table, data: pa.Table) -> pa.Table:
        out = {"anchor_id": [], "place": [], "positive_id": [], "positive_score": [], "negative_id": [], "negative_score": []}
        if len(asked) and len(data):
            anchor_ids, ids = asked["anchor_id"].to_numpy(), data["vec_id"].to_numpy()
            anchor_labels, labels = asked["label"].to_numpy(), data["label"].to_numpy()
            places, positive_ids, tops = (asked[c].to_pylist() for c in ("place", "positive_id", "positive_score"))
            least = [[-(-percent * top // 100) for top in own] for own in tops]

            def window(anchor, low, high):
                others = (labels != anchor_labels[anchor]) & (ids != anchor_ids[anchor])
                return others & (high >= min(least[anchor])) & (low <= max(tops[anchor]))

            for anchor, found, scores in walk_tree(_matrix(asked["vector"]), _matrix(data["vector"]), window):
                for place, positive, bottom, top in zip(places[anchor], positive_ids[anchor], least[anchor], tops[anchor]):
                    inside = np.flatnonzero((scores >= bottom) & (scores <= top))
                    best = inside[_best(scores[inside], ids[found[inside]], negatives)]
                    for name, value in (("anchor_id", anchor_ids[anchor]), ("place", place),
                                        ("positive_id", positive), ("positive_score", top)):
                        out[name].append(np.full(len(best), value))
                    out["negative_id"].append(ids[found[best]])
                    out["negative_score"].append(scores[best])
        return _table(out)

    last = trees.agg(F.coalesce(F.max("last"), F.lit(0))).first()[0]
    data = rows.withColumn("tree", upto(F.lit(last)))
    hard = every(windows).groupBy("tree", "chunk").cogroup(data.groupBy("tree", "chunk")).applyInArrow(
        find_negatives, "anchor_id long, place long, positive_id long, positive_score long, negative_id long, "
                        "negative_score long")
    order = W.partitionBy("anchor_id", "place").orderBy(F.desc("negative_score"), "negative_id")
    return hard.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")

