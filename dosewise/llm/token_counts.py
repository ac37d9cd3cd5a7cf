"""Token counts kept in a cache, so that each text is encoded once.

A count depends only on the text and the tokenizer. The cache is a Parquet table
of (tokenizer digest, content digest, count). Documents are joined to it by
digest; only distinct texts that it lacks are encoded, and their counts appended.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CACHE_SCHEMA = "tokenizer string, content string, n_tokens long"
_SLAB = 64  # texts encoded together


def _open_cache(spark, path: str) -> DataFrame:
    """The stored counts; an empty append makes the table where there is none."""
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(path)
    return spark.read.schema(CACHE_SCHEMA).parquet(path)


def count_tokens(docs: DataFrame, tokenizer: str, cache: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every row of ``docs``.

    ``tokenizer`` is the path of a sentencepiece model on every machine,
    ``cache`` the path of the count table on shared storage. No begin or end
    token is counted. Content is normalised only so far as it cannot change a
    count: a null text counts as an empty one. Repeated rows are kept; other
    columns are not read. A job that fails leaves the cache with whole batches
    only, and the next run encodes what is missing.
    """
    spark = docs.sparkSession
    version = hashlib.sha256(Path(tokenizer).read_bytes()).hexdigest()
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"),
                        F.sha2(text, 256).alias("content"))
    known = _open_cache(spark, cache).where(F.col("tokenizer") == version)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, _SLAB):
                slab = batch.slice(at, _SLAB)
                ids = model.encode(slab.column(1).to_pylist(), num_threads=1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([version] * len(ids)), slab.column(0).cast(pa.string()),
                     pa.array(map(len, ids), pa.int64())],
                    names=["tokenizer", "content", "n_tokens"])

    # Copies collapse within each task before the shuffle, however many there are.
    distinct = keyed.groupBy("content").agg(F.any_value("text").alias("text"))
    (distinct.join(known, "content", "left_anti").select("content", "text")
     .mapInArrow(encode, CACHE_SCHEMA).write.mode("append").parquet(cache))

    # Two jobs may have appended the same content; both counts are equal.
    counts = (spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
              .groupBy("content").agg(F.max("n_tokens").alias("n_tokens")))
    return keyed.join(counts, "content").select("doc_id", "n_bytes", "n_tokens")
