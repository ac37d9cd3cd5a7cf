"""Exact top-k inner products by a Voronoi join.

Vectors are grouped by the nearest of a few pivots and by their distance to it. A
summary of each group (its farthest member, its longest vector) bounds the score
that any member can reach with a query. Queries are gathered into blocks of
neighbours, and only the groups that may hold one of a query's best ``k`` go to its
block, where the scores are computed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

PIVOTS = 64
_SAMPLE = 2048  # vectors that give pivots and first scores; a bounded read
_BLOCK = 1024  # queries solved together
_CHUNK = 16_384  # vectors solved together


def quantise(vector: Column, scale: int = 1024) -> Column:
    """Each component as floor(scale * x); null for a vector with a missing or non-finite one."""
    parts = F.transform(vector, lambda x: x.cast("double"))
    odd = F.exists(parts, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~odd, F.transform(parts, lambda x: F.floor(x * scale).cast("long")))


def _matrix(vectors, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for row, v in enumerate(vectors):
        out[row, :len(v)] = v
    return out


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products; by floating point where every sum is exact in it."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 2.0 ** 53:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T


class _Pivots:
    """Pivots, and a floor under each query's ``k``-th best score."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.sample, self.k = ids, vectors, k
        distinct = np.unique(vectors, axis=0)
        self.points = distinct[::max(1, len(distinct) // PIVOTS)][:PIVOTS].astype(float)
        self.unit = max(1.0, float(np.sqrt((vectors.astype(float) ** 2).sum(1)).max(initial=0)) / 16)

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        v = vectors.astype(float)
        square = (v ** 2).sum(1)[:, None] + (self.points ** 2).sum(1) - 2 * v @ self.points.T
        return np.sqrt(np.maximum(square, 0))

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Nearest pivot, ring around it and distance of each vector."""
        distances = self.distances(vectors)
        cell = distances.argmin(1)
        distance = distances[np.arange(len(vectors)), cell]
        return cell, np.minimum(distance // self.unit, 63).astype(np.int64), distance

    def needed(self, ids: np.ndarray, queries: np.ndarray, groups: pd.DataFrame) -> np.ndarray:
        """Which groups may hold one of each query's best ``k`` (queries by groups)."""
        known = _scores(queries, self.sample).astype(float)
        known[ids[:, None] == self.ids] = -np.inf
        least = (np.partition(known, -self.k, axis=1)[:, -self.k] if len(self.ids) > self.k
                 else np.full(len(ids), -np.inf))
        cell, reach, longest = (groups[c].to_numpy() for c in ("cell", "reach", "longest"))
        to_pivot = self.distances(queries)[:, cell]
        length = np.sqrt((queries.astype(float) ** 2).sum(1))[:, None]
        # q.x = q.p + q.(x - p), and 2 q.x = |q|^2 + |x|^2 - |q - x|^2.
        by_angle = queries.astype(float) @ self.points[cell].T + length * reach
        by_distance = (length ** 2 + longest ** 2 - np.maximum(to_pivot - reach, 0) ** 2) / 2
        # Distances are exact to about 1e-8 of the vectors' lengths.
        margin = 1 + 1e-7 * (length + longest + reach) ** 2
        return np.minimum(by_angle, by_distance) + margin >= least[:, None]


def top_matches(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best of all other vectors for each query.

    ``vectors`` has ``vec_id`` (long) and ``vector`` (array of long, or null); queries
    are its rows where ``is_query`` holds. Ties go to the smaller ``vec_id``. Null
    vectors and ids take no part; a shorter vector counts as padded with zeros. A row
    with the query's own id is never a match, a repeated query is asked once, and
    other repeated rows each keep a place. Empty tables give no rows. Scores must fit
    in 64 bits.
    """
    spark = vectors.sparkSession
    rows = vectors.where("vec_id IS NOT NULL AND vector IS NOT NULL").select(
        "vec_id", "vector", is_query.alias("asked"))
    total, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    schema = "query_id long, rank int, vec_id long, score long"
    if not total:
        return spark.createDataFrame([], schema)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(_SAMPLE).collect()
    pivots = _Pivots(np.array([r.vec_id for r in sample]), _matrix([r.vector for r in sample], width), k)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = _matrix(batch["vector"], width)
            batch["cell"], batch["ring"], batch["reach"] = pivots.place(points)
            batch["longest"] = np.sqrt((points.astype(float) ** 2).sum(1))
            yield batch

    placed = rows.mapInPandas(place, "vec_id long, vector array<long>, asked boolean, cell long, "
                                     "ring long, reach double, longest double")
    # At most 64 rings around 64 pivots.
    groups = placed.groupBy("cell", "ring").agg(
        F.max("reach").alias("reach"), F.max("longest").alias("longest"),
        F.count_if(F.col("asked")).alias("asked")).orderBy("cell", "ring").toPandas()

    # Pivot after pivot fills blocks of queries; a crowded one spreads over several.
    ends = groups.groupby("cell")["asked"].sum().cumsum()
    first_block = {c: int(e) // _BLOCK for c, e in ends.shift(fill_value=0).items()}
    last_block = {c: max(int(e) - 1, 0) // _BLOCK for c, e in ends.items()}
    chunks = -(-total // _CHUNK)

    def block_of(batch: pd.DataFrame) -> np.ndarray:
        first, last = batch["cell"].map(first_block), batch["cell"].map(last_block)
        spread = pd.util.hash_array(batch["vec_id"].to_numpy()) >> np.uint64(1)
        return (first + spread.astype(np.int64) % (last - first + 1).clip(lower=1)).to_numpy()

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["block"] = block_of(batch)
            yield batch[["block", "vec_id", "vector"]]

    def want(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            needed = pivots.needed(batch["vec_id"].to_numpy(), _matrix(batch["vector"], width), groups)
            for block, part in pd.Series(range(len(batch))).groupby(batch["block"].to_numpy()):
                found = groups[needed[part].any(axis=0)]
                yield pd.DataFrame({"block": block, "cell": found["cell"], "ring": found["ring"]})

    queries = placed.where("asked").dropDuplicates(["vec_id"]).mapInPandas(
        ask, "block long, vec_id long, vector array<long>")
    wanted = queries.mapInPandas(want, "block long, cell long, ring long").distinct()
    data = placed.join(wanted, ["cell", "ring"]).select(
        "block", F.pmod(F.xxhash64("vec_id"), F.lit(chunks)).alias("chunk"), "vec_id", "vector")
    asked = queries.select("*", F.explode(
        F.sequence(F.lit(0).cast("long"), F.lit(chunks - 1).cast("long"))).alias("chunk"))

    def solve(queries: pd.DataFrame, data: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(data):
            ids = data["vec_id"].to_numpy()
            scores = _scores(_matrix(queries["vector"], width), _matrix(data["vector"], width))
            for query, row in zip(queries["vec_id"].to_numpy(), scores):
                others = np.flatnonzero(ids != query)
                row = row[others]
                if len(row) > k:
                    keep = row >= np.partition(row, -k)[-k]
                    others, row = others[keep], row[keep]
                best = np.lexsort((ids[others], -row))[:k]
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids[others[best]],
                                           "score": row[best]}))
        return pd.concat(found) if found else pd.DataFrame(
            {"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    near = asked.groupBy("block", "chunk").cogroup(data.groupBy("block", "chunk")).applyInPandas(
        solve, "query_id long, vec_id long, score long")
    best = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.select("query_id", F.row_number().over(best).alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k)
