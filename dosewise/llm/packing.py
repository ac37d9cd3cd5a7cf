"""Training sequences by power-of-two decomposition of documents.

Each document's ids are cut into pieces whose lengths are powers of two: as
many of the longest length as fit, then the binary digits of what is left. A
piece is a sequence of its own, so no sequence crosses documents and none needs
padding. Batches are made from pieces of one length (``length`` is the bucket).
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewise.llm.word_ids import slabs, word_encoder


def piece_lengths(n: int, longest: int) -> list[int]:
    """``n`` as a sum of powers of two, none above ``longest``, falling."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in reversed(range(rest.bit_length()))
                                         if rest >> b & 1]


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, longest: int = 1024) -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.

    ``tokenizer`` is the path of a ``tokenizers`` file on every machine;
    ``end_id`` closes each document; ``longest`` is a power of two. ``ids`` holds
    little-endian unsigned 32-bit integers. A null or empty text is one piece
    with the end id alone. Repeated rows are packed each for itself. Other columns
    of ``docs`` are not read. The rows are cut in the tasks that read them; nothing
    is shuffled.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"longest must be a power of two, not {longest}")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            for slab in slabs(batch, 1):
                texts = [t or "" for t in slab.column(1).to_pylist()]
                source, starts, lengths, ids, totals = [], [], [], [], []
                for row, found in enumerate(encoder.encode(texts)):
                    found += end
                    start = 0
                    for length in piece_lengths(len(found) // 4, longest):
                        source.append(row)
                        starts.append(start)
                        lengths.append(length)
                        ids.append(found[4 * start:4 * (start + length)])
                        totals.append(len(found) // 4)
                        start += length
                yield pa.RecordBatch.from_arrays(
                    [slab.column(0).take(pa.array(source, pa.int64())), pa.array(starts, pa.int64()),
                     pa.array(lengths, pa.int64()), pa.array(ids, pa.binary()),
                     pa.array(totals, pa.int64())],
                    names=["doc_id", "start", "length", "ids", "doc_tokens"])

    pieces = docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long")
    return pieces.select("*", F.monotonically_increasing_id().alias("sequence_id"),
                         F.lit(0).cast("long").alias("offset"))


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Write pieces into one folder per length, from which batches of one shape are read."""
    pieces.write.partitionBy("length").parquet(path)
