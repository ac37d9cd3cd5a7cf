"""Token ids of documents in files of word-aligned Simple-8b codes.

A 64-bit word holds a 4-bit selector and up to 60 bits of ids of one width: the
selector says how many ids and how wide. Ids too wide for the widest lane leave
an all-ones lane and stand whole in the block's list of escapes. A file is
Parquet with one row per block of documents; a block lists each document's number
of ids and words, so a reader finds any document without decoding those before.
Both directions work on whole arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from dosewise.llm.word_ids import slabs, word_encoder

# Ids in a word by selector, the most first; each gets 60 // count bits.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 7, 6, 5, 4, 3])
WIDTHS = 60 // COUNTS
ESCAPE = (1 << int(WIDTHS[-1])) - 1
_BLOCK = 64  # documents
_TOGETHER = 1 << 17  # ids packed in one pass


def pack_ids(documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, number of words of each document, and escapes of arrays of unsigned 32-bit ids."""
    # After each document stand zeros, which fit anywhere; the id counts cut them off.
    gap = np.zeros(int(COUNTS[0]), np.uint32)
    ids = np.concatenate([part for document in documents for part in (document, gap)])
    ends = np.cumsum([len(document) + len(gap) for document in documents]) - len(gap)
    escapes = ids[ids >= ESCAPE].astype("<u4")
    lanes = np.minimum(ids, ESCAPE).astype(np.uint64)
    # For each place the selector with the most ids that all fit from there on.
    n = len(lanes) - len(gap)
    best = np.full(n, len(COUNTS) - 1, np.int64)
    for selector in reversed(range(len(COUNTS) - 1)):
        count, width = int(COUNTS[selector]), int(WIDTHS[selector])
        wide = np.concatenate(([0], np.cumsum(lanes >> np.uint64(width) != 0)))
        best[wide[count:count + n] == wide[:n]] = selector
    steps, starts, word_counts = COUNTS[best].tolist(), [], []
    for document, end in zip(documents, ends.tolist()):
        at, before = end - len(document), len(starts)
        while at < end:
            starts.append(at)
            at += steps[at]
        word_counts.append(len(starts) - before)
    starts = np.array(starts, np.int64)
    chosen = best[starts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for selector in np.unique(chosen):
        mine = np.flatnonzero(chosen == selector)
        for lane in range(int(COUNTS[selector])):
            words[mine] |= lanes[starts[mine] + lane] << np.uint64(lane * int(WIDTHS[selector]))
    return words.astype("<u8"), np.array(word_counts, np.int64), escapes


def _runs(documents: list[np.ndarray]) -> Iterator[list[np.ndarray]]:
    """Documents in turn, cut where a run has ``_TOGETHER`` ids, so long ones stand alone."""
    run, size = [], 0
    for document in documents:
        if run and size + len(document) > _TOGETHER:
            yield run
            run, size = [], 0
        run.append(document)
        size += len(document)
    yield run


def unpack_ids(words: np.ndarray, escapes: np.ndarray, counts: np.ndarray,
               word_counts: np.ndarray) -> np.ndarray:
    """The ids of all documents of a block in a row."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    held = COUNTS[selectors]
    # A document's last word may have spare lanes.
    ends = np.cumsum(word_counts)
    full = np.concatenate(([0], np.cumsum(held)))
    spare = full[ends] - full[ends - word_counts] - counts
    filled = word_counts > 0
    used = held.copy()
    used[ends[filled] - 1] -= spare[filled]
    firsts = np.cumsum(used) - used
    ids = np.empty(int(used.sum()), np.uint32)
    for selector in np.unique(selectors):
        mine = np.flatnonzero(selectors == selector)
        mask = np.uint64((1 << int(WIDTHS[selector])) - 1)
        for lane in range(int(COUNTS[selector])):
            has = mine[used[mine] > lane]
            ids[firsts[has] + lane] = words[has] >> np.uint64(lane * int(WIDTHS[selector])) & mask
    ids[ids == ESCAPE] = escapes
    return ids


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every text of ``docs`` and write the ids in ascending ``doc_id`` order.

    ``tokenizer`` is the path of a ``tokenizers`` file on every machine, ``path``
    a new folder on shared storage; ``end_id`` closes each document. Texts are
    dealt out by ranges of ``doc_id``, so file follows file in order. Null texts
    count as empty, null ids come first, repeated rows are written each for itself,
    and other columns are not read.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    end = end_id.to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, block = word_encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            for slab in slabs(batch, 1):
                found = encoder.encode([t or "" for t in slab.column(1).to_pylist()])
                for at in range(0, slab.num_rows, _BLOCK):
                    ids = [np.frombuffer(x + end, "<u4") for x in found[at:at + _BLOCK]]
                    words, word_counts, escapes = zip(*map(pack_ids, _runs(ids)))
                    row = {"part": part, "block": block, "doc_ids": slab.column(0)[at:at + _BLOCK].to_pylist(),
                           "counts": list(map(len, ids)), "word_counts": np.concatenate(word_counts),
                           "words": np.concatenate(words).tobytes(),
                           "escapes": np.concatenate(escapes).tobytes()}
                    yield pa.RecordBatch.from_pylist([row], schema=schema)
                    block += 1

    schema = pa.schema([("part", pa.int64()), ("block", pa.int64()),
                        ("doc_ids", pa.list_(_ARROW[id_type])), ("counts", pa.list_(pa.int64())),
                        ("word_counts", pa.list_(pa.int64())), ("words", pa.binary()),
                        ("escapes", pa.binary())])
    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, f"part long, block long, doc_ids array<{id_type}>, counts array<long>, "
                         "word_counts array<long>, words binary, escapes binary")
     .write.parquet(path))


_ARROW = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document written to ``path``.

    ``start`` is the number of ids of all documents before it; ``ids`` holds
    little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.parquet(path)
    id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    # One row per block, with its place among the blocks of its part; then the parts.
    sizes = blocks.select("part", "block", F.aggregate("counts", F.lit(0).cast("long"),
                                                       lambda a, b: a + b).alias("size"))
    parts = sizes.groupBy("part").agg(F.sum("size").alias("size"))
    earlier = lambda w: F.coalesce(F.sum("size").over(w.rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    part_starts = parts.select("part", earlier(W.orderBy("part")).alias("part_start"))
    starts = (sizes.withColumn("block_start", earlier(W.partitionBy("part").orderBy("block")))
              .join(part_starts, "part")
              .select("part", "block", (F.col("part_start") + F.col("block_start")).alias("first")))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = {k: batch.column(k)[row] for k in batch.schema.names}
                counts = one["counts"].values.to_numpy()
                ids = unpack_ids(np.frombuffer(one["words"].as_buffer(), "<u8"),
                                 np.frombuffer(one["escapes"].as_buffer(), "<u4"), counts,
                                 one["word_counts"].values.to_numpy())
                ends = np.cumsum(counts)
                yield pa.RecordBatch.from_arrays(
                    [one["doc_ids"].values, pa.array(one["first"].as_py() + ends - counts),
                     pa.array(counts),
                     pa.array([ids[a:b].tobytes() for a, b in zip(ends - counts, ends)], pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])

    return blocks.join(starts, ["part", "block"]).mapInArrow(
        decode, f"doc_id {id_type}, start long, n_tokens long, ids binary")
