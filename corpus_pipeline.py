"""Training sequences from raw documents, in four stages.

Toxic documents go, near duplicates are reduced to one document each, sources are
mixed to their target weights, and what is left is packed into sequences. Each
stage is written as Parquet and read again by the next, so a failure repeats one
stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosewise.llm import mixing, near_duplicates, packing, toxicity
from dosewise.session import scratch_path
from dosewise.sources import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a model fitted on the folder's ``labels`` takes for clean."""
    model = toxicity.fit_toxicity(toxicity.labelled_sample(docs, read_table(spark, data_dir, "labels")))
    return docs.where(model.score(F.col("text")) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources come near their targets."""
    return mixing.mix_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sequences of at most 1,024 tokens, none across documents."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(docs, tokenizer, end_id=0)


STAGES = [("toxicity", drop_toxic), ("near duplicates", drop_near_duplicates),
          ("source mix", mix_sources), ("packing", pack)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
