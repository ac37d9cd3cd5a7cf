"""Shards by a weighted hash tree: region, then rack, then shard.

At each level a document draws a number for every child from its id and the
child's name, scaled by the child's weight, and descends into the best draw. A
child's draw depends on nothing else, so when a subtree gains weight, documents
move only into it, and when it loses weight, only out of it.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

_SLICES = 1024  # parts of a shard that are numbered apart


@dataclass(frozen=True)
class Shard:
    region: str
    rack: str
    number: int
    weight: float = 1.0


def even_tree(shards: int, per_rack: int = 2, per_region: int = 4) -> list[Shard]:
    """Shards 0, 1, ... of equal weight; racks and regions are filled in turn.

    One shard more moves documents only into that shard if it opens a region,
    as the shard after any full region does.
    """
    return [Shard(f"region {n // per_region}", f"rack {n // per_rack}", n) for n in range(shards)]


def _descend(key: Column, children: dict[str, tuple[float, Column]]) -> Column:
    """The value of the child with the best draw, an exponential time over its weight."""
    if len(children) == 1:
        return next(iter(children.values()))[1]
    draws = []
    for name, (weight, value) in children.items():
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + F.lit(0.5)) / float(1 << 53)
        draws.append(F.struct((-F.log(uniform) / F.lit(weight)).alias("time"),
                              F.lit(name).alias("name"), value.alias("value")))
    return F.least(*draws)["value"]


def _total(shards: list[Shard]) -> float:
    return float(sum(s.weight for s in shards))


def shard_of(key: Column, tree: list[Shard]) -> Column:
    """The number of the shard that ``key`` belongs to; null keys all go to one shard."""
    regions: dict[str, dict[str, list[Shard]]] = defaultdict(lambda: defaultdict(list))
    for shard in tree:
        if shard.weight > 0:
            regions[shard.region][shard.rack].append(shard)
    region_values = {}
    for region, racks in regions.items():
        rack_values = {
            f"{region}/{rack}": (_total(shards), _descend(key, {
                f"{region}/{rack}/{s.number}": (s.weight, F.lit(s.number)) for s in shards}))
            for rack, shards in racks.items()}
        region_values[region] = (_total([s for r in racks.values() for s in r]),
                                 _descend(key, rack_values))
    return _descend(key, region_values)


def assign_shards(docs: DataFrame, tree: list[Shard]) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``docs``.

    ``size`` is the UTF-8 length of the text plus one and ``text_crc32`` its
    unsigned checksum, both with a null text as an empty one. ``slot`` numbers the
    rows of a shard from 0 without gaps: each shard is cut by a hash into slices
    that are counted first, then numbered on their own from where the slices before
    end, so no task sorts a whole shard. Repeated rows go to one shard and get a
    slot each. Other columns are not read.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), shard_of(F.col("doc_id"), tree).alias("shard"),
        F.pmod(F.xxhash64(F.lit("slice"), F.col("doc_id")), F.lit(_SLICES)).alias("slice"))
    place = W.partitionBy("shard").orderBy("slice").rowsBetween(W.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "slice").agg(F.count("*").alias("n")).select(
        "shard", "slice", F.coalesce(F.sum("n").over(place), F.lit(0)).alias("first"))
    within = W.partitionBy("shard", "slice").orderBy("doc_id", "text_crc32", "size")
    return (rows.withColumn("place", F.row_number().over(within) - 1)
            # At most one row per shard and slice.
            .join(F.broadcast(starts), ["shard", "slice"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("place")).alias("slot")))


def write_shards(docs: DataFrame, tree: list[Shard], path: str) -> None:
    """Write ``docs`` into one folder per shard, each row whole in the column ``document``."""
    (docs.select(F.struct("*").alias("document"), shard_of(F.col("doc_id"), tree).alias("shard"))
     .write.partitionBy("shard").parquet(path))
