"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosewise.llm import (boundary_bpe, fingerprints, hard_negatives, licenses, mixing, near_duplicates, packing,
                          phrases, sharding, token_counts, token_files, toxicity, vector_search)
from dosewise.session import scratch_path
from dosewise.sources import read_table

TOKEN_LIMIT = 4096


def _tokenizer(name: str) -> str:
    """The path of a tokenizer file; ``TOKENIZER_DIR`` names their folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources by weights 1, 2, 3 takes from each document."""
    return mixing.plan_mix(read_table(spark, data_dir, "documents")).select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def vector_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best inner products with all other vectors, for every hundredth id."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", vector_search.quantise(F.col("embedding")).alias("vector"))
    return vector_search.top_matches(vectors, F.col("vec_id") % 100 == 0)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document, and whether it exceeds a context of 4,096."""
    counts = token_counts.count_tokens(read_table(spark, data_dir, "documents"),
                                       _tokenizer("piece_bpe_32k.model"),
                                       scratch_path(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates that each document belongs to."""
    return near_duplicates.near_duplicate_classes(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document; a fifth of the labels, by hash, is held out of the fit."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    model = toxicity.fit_toxicity(toxicity.labelled_sample(docs, labels))
    return docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       model.score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of each document's ids, as read back from token files."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), path,
                                  _tokenizer("byte_bpe_50k.json"), end_id=2)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in all documents, with their places and wording differences."""
    return licenses.find_licenses(read_table(spark, data_dir, "documents"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited copy and with the next document."""
    return fingerprints.compare_with_next(read_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of all documents, and the shard each would have among nine."""
    return sharding.assign_shards(read_table(spark, data_dir, "documents"), sharding.even_tree(8)).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
        sharding.shard_of(F.col("doc_id"), sharding.even_tree(9)).alias("grown_shard"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of at most 1,024 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"),
                                  _tokenizer("byte_bpe_50k.json"), end_id=0).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
        "offset")


def encoded_and_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksums of each document's ids and of the text decoded from them."""
    tokenizer = _tokenizer("word_bpe_49k.json")
    encoded = boundary_bpe.encode_documents(read_table(spark, data_dir, "documents"), tokenizer)
    return boundary_bpe.decode_documents(encoded, tokenizer).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words keep company most."""
    return phrases.collocations(read_table(spark, data_dir, "documents"))


def mined_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector; the label of every seventh is moved on by one."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", moved.alias("label"), vector_search.quantise(F.col("embedding"), 256).alias("vector"))
    return hard_negatives.hard_negatives(vectors, F.col("vec_id") % 100 == 0)
