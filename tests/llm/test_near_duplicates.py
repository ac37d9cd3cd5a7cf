"""Near-duplicate classes against brute force on small made-up texts."""

import random
import tracemalloc

import numpy as np

from dosewise.llm import near_duplicates as nd

SCHEMA = "doc_id long, text string, source string"


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_edit_bound_equals_full_alignment():
    rng = random.Random(1)
    for _ in range(400):
        a = [rng.randint(1, 20) for _ in range(rng.randint(1, 30))]
        b = [x for x in a if rng.random() > 0.1] + [rng.randint(1, 20) for _ in range(rng.randint(0, 4))]
        most = rng.randint(0, 10)
        assert nd.within_edits(np.array(a), np.array(b, int), most) == (_edits(a, b) <= most)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i + 1, i) for i in range(40)] + [(100, 100 + i) for i in range(1, 9)] + [(100, 101)]
    found = dict(nd.connected(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 109)}


def test_copies_share_a_class_and_others_do_not(spark):
    rng = random.Random(2)
    base = [[f"w{rng.randint(0, 999)}" for _ in range(120)] for _ in range(6)]
    edited = list(base[0])
    edited[10], edited[60] = "new", "other"
    rows = [(i, " ".join(w), "s") for i, w in enumerate(base)]
    rows += [(10, " ".join(edited), None), (11, " ".join(base[1]), "s"), (11, " ".join(base[1]), "s"),
             (20, None, None), (21, "", "s"), (22, "one", "s"), (None, " ".join(base[2]), "s")]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS class_id", "'x' AS content")
    found = sorted(nd.near_duplicate_classes(docs).collect(), key=str)
    expected = [(i, i) for i in range(6)] + [(10, 0), (11, 1), (11, 1), (20, 20), (21, 20), (22, 22), (None, 2)]
    assert [tuple(r) for r in found] == sorted(expected, key=lambda r: str(nd_row(*r)))
    kept = nd.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 3, 4, 5, 20, 22]


def nd_row(doc_id, class_id):
    return f"Row(doc_id={doc_id}, class_id={class_id})"


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert nd.near_duplicate_classes(docs).isEmpty()
    assert nd.drop_near_duplicates(docs).isEmpty()


def _changed(rng, words, share):
    places = set(rng.sample(range(len(words)), round(share * len(words))))
    return [f"n{rng.randrange(10 ** 9)}" if i in places else w for i, w in enumerate(words)]


def test_classes_of_many_edited_copies_join_all_similar_texts_that_meet(spark):
    rng = random.Random(8)  # made-up words
    base = [f"w{i}" for i in range(100)]
    texts = [" ".join(base)] + [" ".join(_changed(rng, base, 0.13)) for _ in range(300)]
    hashes = [np.array([hash(w) for w in t.split()]) for t in texts]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], SCHEMA)
    found = dict(nd.near_duplicate_classes(docs).collect())
    sketches = [r.s for r in docs.orderBy("doc_id").select(nd._sketched().alias("s")).collect()]
    apart = [(i, j) for i in found for j in range(i) if found[i] != found[j]
             and set(sketches[i]) & set(sketches[j]) and nd.within_edits(hashes[i], hashes[j], 20)]
    assert not apart


def test_texts_at_the_similarity_limit_share_a_sketch():
    rng = random.Random(9)  # made-up words
    for share in (0.1, 0.15, 0.2):
        base = [[f"w{rng.randrange(10 ** 6)}" for _ in range(200)] for _ in range(400)]
        pairs = [[np.array([hash(w) for w in t]) for t in (b, _changed(rng, b, share))] for b in base]
        assert all(nd.within_edits(a, b, 40) for a, b in pairs)
        first, second = (nd.order_sketches([p[side] for p in pairs]) for side in (0, 1))
        assert (first == second).any(1).mean() >= 0.97, share


def test_a_byte_a_word_tells_texts_apart_and_loses_no_similar_pair():
    rng = random.Random(10)  # made-up words
    passage = [rng.randrange(10 ** 9) for _ in range(12)]
    texts = [passage + [rng.randrange(10 ** 9) for _ in range(150)] for _ in range(500)]
    texts += [_changed_numbers(rng, t, 0.15) for t in texts[:20]]
    texts = [np.array(t) for t in texts]
    rest = np.arange(len(texts)), np.zeros(len(texts), int), [np.array([3, 7])] * len(texts)
    tracemalloc.start()
    a, b, _ = nd.possible_pairs([t % 128 for t in texts], *rest, 3)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert {(i, 500 + i) for i in range(20)} <= set(zip(a.tolist(), b.tolist()))
    assert len(np.union1d(a, b)) < 60
    assert peak < 40 * len(texts) ** 2
    assert not len(nd.possible_pairs(texts, *rest, 7)[0])  # they met in the lesser group
    assert sorted(nd.join_labels(texts, *rest, 3)) == [(i, 500 + i) for i in range(20)]


def _changed_numbers(rng, words, share):
    places = set(rng.sample(range(len(words)), round(share * len(words))))
    return [rng.randrange(10 ** 9) if i in places else w for i, w in enumerate(words)]
