"""Corpus operators on small made-up tables: brute force, round trips and odd rows."""

import os
import random
import tracemalloc
from pathlib import Path
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from dosewise.llm import (boundary_bpe, fingerprints, mixing, packing, sharding, token_counts, token_files,
                          toxicity, vector_search)
from dosewise.llm.word_ids import WordEncoder

BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = ["The cat sat.", None, "", "a  b \n c\t d  ", "naïve 東京 <|endoftext|> x", "word " * 3000, "The cat sat."]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "s" if i % 2 else None, "x") for i, t in enumerate(TEXTS)] + [(0, TEXTS[0], None, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def _whole(text):
    from tokenizers import Tokenizer
    return Tokenizer.from_file(BPE).encode(text or "", add_special_tokens=False).ids


def test_word_encoder_equals_whole_text_encoding():
    rng = random.Random(3)
    texts = ["".join(rng.choice(" \n\t\0\x85 ab'sé.1-") for _ in range(40)) for _ in range(300)]
    texts += [t for t in TEXTS if t]
    for kept in (10, 100_000):
        found = WordEncoder(BPE, kept).encode(texts)
        assert [np.frombuffer(x, "<u4").tolist() for x in found] == [_whole(t) for t in texts]


def test_word_encoder_holds_no_words_between_calls():
    encoder = WordEncoder(BPE)
    texts = [" ".join(f"w{i}x{j}" for j in range(1000)) for i in range(60)]  # 60,000 different words
    tracemalloc.start()
    try:
        encoder.encode(texts)
        held, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert held < 1 << 20


def test_packing_round_trip(spark, docs, empty):
    assert packing.piece_lengths(2 * 8 + 5, 8) == [8, 8, 4, 1]
    pieces = sorted(packing.pack_documents(docs, BPE, end_id=0).collect(), key=lambda r: r.sequence_id)
    assert len({r.sequence_id for r in pieces}) == len(pieces)
    for doc_id in range(1, len(TEXTS)):
        own = [r for r in pieces if r.doc_id == doc_id]
        assert b"".join(r.ids for r in own) == np.array(_whole(TEXTS[doc_id]) + [0], "<u4").tobytes()
        assert all(r.length & (r.length - 1) == 0 and r.length <= 1024 for r in own)
    assert packing.pack_documents(empty, BPE, end_id=0).isEmpty()


def test_simple8b_round_trip():
    rng = np.random.default_rng(4)
    for top in (1, 2, 300, 60_000, 2 ** 32):
        ids = rng.integers(0, top, 777).astype(np.uint32)
        words, word_counts, escapes = token_files.pack_ids([ids[:500], ids[500:501], ids[501:]])
        back = token_files.unpack_ids(words, escapes, np.array([500, 1, 276]), word_counts)
        assert (back == ids).all()


def test_token_files_round_trip(spark, docs, empty, tmp_dir):
    token_files.write_token_files(docs, f"{tmp_dir}/a", BPE, end_id=2)
    rows = sorted(token_files.read_token_files(spark, f"{tmp_dir}/a").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [0, *range(len(TEXTS))]
    start = 0
    for r in rows:
        assert (r.start, r.ids) == (start, np.array(_whole(TEXTS[r.doc_id]) + [2], "<u4").tobytes())
        start += r.n_tokens
    token_files.write_token_files(empty, f"{tmp_dir}/b", BPE, end_id=2)
    assert token_files.read_token_files(spark, f"{tmp_dir}/b").isEmpty()


def test_token_counts_use_the_cache(spark, docs, tmp_dir):
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=PIECES)
    for _ in range(2):  # the second run finds all counts stored
        found = token_counts.count_tokens(docs, PIECES, f"{tmp_dir}/cache").collect()
        assert len(found) == len(TEXTS) + 1
        assert all(r.n_tokens == len(model.encode(TEXTS[r.doc_id] or "")) for r in found)
        assert spark.read.parquet(f"{tmp_dir}/cache").count() == len({t or "" for t in TEXTS})


def test_targets_are_capped_and_the_mix_comes_near(spark, empty):
    rng = random.Random(5)
    rows = [(i, "w " * rng.randint(0, 90), f"s{i % 4}" if i % 9 else None, "x") for i in range(900)]
    rows += [(1000, "w " * 20, "tiny", "x"), (1001, None, "void", "x")]
    mix = mixing.plan_mix(spark.createDataFrame(rows, empty.schema)).select(
        "row.source", "size", "source_size", "target", "copies").collect()
    total = sum(r.size for r in mix)
    targets = {r.source: (r.target, r.source_size) for r in mix}
    assert sum(t for t, _ in targets.values()) == pytest.approx(total)
    assert all(t <= 3 * s + 1e-6 for t, s in targets.values())
    assert targets["tiny"] == (60.0, 20) and targets["void"] == (0.0, 0)
    for source, (target, _) in targets.items():
        own = [r for r in mix if r.source == source]
        assert abs(sum(r.size * r.copies for r in own) - target) <= 90, source  # the longest document
    assert mixing.mix_documents(empty).isEmpty()


def test_mix_of_equal_rows_and_of_many_equal_sizes(spark, empty):
    rows = [(1, "w w w w w", "copies", "x")] * 400 + [(i, "w w", "even", "x") for i in range(2000)]
    rows += [(5000 + i, "w w w", None, "x") for i in range(999)]
    mix = mixing.plan_mix(spark.createDataFrame(rows, empty.schema)).select(
        "row.*", F.col("size").alias("n"), "target", "copies").collect()
    assert len(mix) == len(rows)
    for source, miss in (("copies", 250), ("even", 2), (None, 3)):  # equal rows are left to chance
        own = [r for r in mix if r.source == source]
        assert abs(sum(len((r.text or "").split()) * r.copies for r in own) - own[0].target) <= miss, source


def test_shards_are_gapless_and_grow_into_the_new_one_only(spark, docs, empty):
    rows = [(i, "t" * (i % 5), None, "x") for i in range(3000)] + [(None, None, None, "x")] * 2
    table = spark.createDataFrame(rows, empty.schema)
    grown = sharding.shard_of(table.doc_id, sharding.even_tree(9))
    moved = table.select(sharding.shard_of(table.doc_id, sharding.even_tree(8)).alias("a"), grown.alias("b")).collect()
    assert all(r.b in (r.a, 8) for r in moved) and 200 < sum(r.b == 8 for r in moved) < 480
    slots = {}
    for r in sharding.assign_shards(table, sharding.even_tree(8)).collect():
        slots.setdefault(r.shard, []).append(r.slot)
        assert r.doc_id is None or (r.size, r.text_crc32) == (r.doc_id % 5 + 1, crc32(b"t" * (r.doc_id % 5)))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(slots) == 8
    assert sharding.assign_shards(empty, sharding.even_tree(8)).isEmpty()


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(6)
    points = rng.integers(-3, 4, (300, 3)).tolist()  # many ties
    rows = list(enumerate(points)) + [(300, None), (None, [1, 1, 1])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = vector_search.top_matches(table, table.vec_id % 50 == 0, k=4).collect()
    expected = []
    for q in range(0, 300, 50):
        scores = sorted((-int(np.dot(points[q], p)), i) for i, p in enumerate(points) if i != q)[:4]
        expected += [(q, k, i, -s) for k, (s, i) in enumerate(scores, 1)]
    assert sorted(map(tuple, found)) == expected
    assert vector_search.top_matches(table.limit(0), table.vec_id == 0).isEmpty()


def test_vector_search_among_very_large_components(spark):
    rng = np.random.default_rng(12)
    points = (800_000_000 + rng.integers(-9, 10, (3000, 4))).tolist()
    table = spark.createDataFrame(list(enumerate(points)), "vec_id long, vector array<long>")
    found = vector_search.top_matches(table, table.vec_id % 1000 == 0, k=10).collect()
    expected = []
    for q in (0, 1000, 2000):
        scores = sorted((-sum(a * b for a, b in zip(points[q], p)), i) for i, p in enumerate(points) if i != q)[:10]
        expected += [(q, k, i, -s) for k, (s, i) in enumerate(scores, 1)]
    assert sorted(map(tuple, found)) == expected


def test_fingerprints_follow_the_text(docs, empty):
    rows = {r.doc_id: r for r in fingerprints.compare_with_next(docs).collect()}
    assert rows[0].fingerprint == rows[6].fingerprint and rows[1].n_chars == 0
    assert rows[2].near_next == 1.0  # followed by another text without words
    assert fingerprints.likeness(frozenset({1, 2, 3}), frozenset({2, 3, 4})) == 0.5
    assert fingerprints.compare_with_next(empty).isEmpty()


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(7)  # made-up words stand for insults
    text = lambda bad: " ".join([f"w{chr(97 + rng.randint(0, 25))}x"] * 20 + (rng.sample(
        ["grumf", "blorkig", "snazzle"], 2) if bad else []))
    rows = [(text(i % 5 == 0), int(i % 5 == 0)) for i in range(300)] + [(None, 0), ("x", None)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    tests = spark.createDataFrame([(text(True),), (text(False),), (None,), ("",)], "text string")
    scores = [r[0] for r in tests.select(model.score(tests.text)).collect()]
    assert scores[0] > 0.5 > max(scores[1:])


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_fragments_encode_and_decode_as_whole_texts_do(docs, empty, name):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    library, encoder = Tokenizer.from_file(path), boundary_bpe.BoundaryEncoder(path, kept=500)
    rng = random.Random(10)
    texts = ["".join(rng.choice(" \n\t\0\x85 ab'SsÉé́.1-ΣİK東</w>|<>　̈Å") for _ in range(60))
             for _ in range(500)] + ["a<|endoftext|>B <|startoftext|>", "", "x" * 5000, "Ġhello Ġ"]
    expected = [library.encode(t, add_special_tokens=False).ids for t in texts]
    for _ in range(2):  # the second time from memory
        found = encoder.encode(texts)
        assert [x.tolist() for x in found] == expected
    assert boundary_bpe.Decoder(path).decode(found) == [library.decode(x, skip_special_tokens=False) for x in expected]
    rows = boundary_bpe.decode_documents(boundary_bpe.encode_documents(docs, path), path).collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        ids = library.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids
        assert (r.ids, r.text) == (ids, library.decode(ids, skip_special_tokens=False))
    assert boundary_bpe.encode_documents(empty, path).isEmpty()
