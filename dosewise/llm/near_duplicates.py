"""Near-duplicate documents by order MinHash and alignment.

A text's shingles of three words are labelled with their occurrence, so repeats
count. Each sketch keeps the shingles with the smallest hashes in the order in which
they stand in the text, so texts share sketches in line with their edit similarity,
not only their vocabulary. Texts that share a sketch are candidates; aligning their
words decides.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosewise.session import materialize

SHINGLE = 3
KEPT = 2  # shingles of a sketch
SKETCHES = 40
SIMILARITY = 0.8
BLOCK = 500  # texts of a group that are compared with as many others at a time
SENT = 1_000_000  # digests of 16 bytes that are sent to every task at most
_LAST = np.uint64(2 ** 64 - 1)


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _content() -> Column:
    """The digest of a text; a null one counts as empty."""
    return F.unhex(F.md5(F.coalesce("text", F.lit(""))))


def _mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a multiply and shift hash)."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _tell_apart(values: np.ndarray, text: np.ndarray) -> np.ndarray:
    """New hashes for ``values``, in which repeats of a value within a text differ."""
    order = np.lexsort((values, text))
    new = np.r_[True, (np.diff(values[order]) != 0) | (np.diff(text[order]) != 0)]
    place = np.arange(len(order))
    label = np.empty(len(order), np.uint64)
    label[order] = place - np.maximum.accumulate(np.where(new, place, 0))
    return _mix(values + _mix(label))


def order_sketches(texts: list[np.ndarray]) -> np.ndarray:
    """``SKETCHES`` hashes for each text, given as hashes of its words (one at least)."""
    counts = np.array([len(t) for t in texts])
    gap = np.zeros(SHINGLE - 1, np.uint64)
    flat = np.concatenate([x for t in texts for x in (np.asarray(t, np.int64).view(np.uint64), gap)])
    shingles = flat[:len(flat) - len(gap)].copy()
    for i in range(1, SHINGLE):
        shingles = _mix(shingles) + flat[i:len(flat) - len(gap) + i]
    text = np.repeat(np.arange(len(texts)), counts)
    starts = np.cumsum(counts) - counts
    shingles = shingles[np.arange(len(text)) + text * len(gap)]

    shingles = _tell_apart(shingles, text)

    out = np.empty((len(texts), SKETCHES), np.uint64)
    for sketch in range(SKETCHES):
        drawn = _mix(shingles ^ _mix(np.array([sketch + 1], np.uint64)))
        values, places = [], []
        for _ in range(KEPT):
            least = np.minimum.reduceat(drawn, starts)
            at = np.flatnonzero(drawn == np.repeat(least, counts))
            at = at[np.searchsorted(at, starts)]
            values.append(least)
            places.append(np.where(least == _LAST, len(text), at))
            drawn[at] = _LAST
        values, places = np.array(values), np.array(places)
        values = np.take_along_axis(values, places.argsort(0, kind="stable"), 0)
        key = np.full(len(texts), sketch, np.uint64)
        for v in values:
            key = _mix(key) + v
        out[:, sketch] = key
    return out.view(np.int64)


def within_edits(a: np.ndarray, b: np.ndarray, most: int) -> bool:
    """Whether ``most`` insertions, deletions and replacements can turn ``a`` into ``b``.

    A column of the alignment table is kept as two whole numbers, whose bits tell where
    the distance rises and falls by one along ``a``, so a word of ``b`` takes a few
    operations (Myers' bit-parallel method).
    """
    a, b = a.tolist(), b.tolist()
    if (Counter(a) & Counter(b)).total() < max(len(a), len(b)) - most:
        return False  # too few words in common, wherever they stand
    places = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    full, last, edits = (1 << len(a)) - 1, len(a) - 1, len(a)
    rises, falls = full, 0
    for left, word in zip(range(len(b) - 1, -1, -1), b):
        same = places.get(word, 0) | falls
        level = (((same & rises) + rises) ^ rises) | same
        up, down = falls | (full & ~(level | rises)), level & rises
        edits += (up >> last & 1) - (down >> last & 1)
        if edits - left > most:
            return False
        up, down = up << 1 | 1, down << 1
        rises, falls = full & (down | ~(level | up)), full & up & level
    return edits <= most


def _sketches(words: pd.Series) -> pd.Series:
    out = pd.Series([[]] * len(words), dtype=object)
    for at in range(0, len(words), 500):
        some = [i for i in range(at, min(at + 500, len(words))) if len(words[i])]
        if some:
            for i, keys in zip(some, order_sketches([words[i] for i in some])):
                out[i] = keys
    return out


def _most_edits(longer: np.ndarray) -> np.ndarray:
    """Edits that leave texts similar if the longer one has so many words."""
    return ((1 - SIMILARITY) * longer + 1e-9).astype(int)


def _similar(a: pd.Series, b: pd.Series) -> pd.Series:
    most = _most_edits(np.maximum(a.map(len), b.map(len)).to_numpy(int))
    return pd.Series([within_edits(x, y, m) for x, y, m in zip(a, b, most)], dtype=bool)


def common_words(texts: list[np.ndarray]) -> np.ndarray:
    """How many words each two texts have in common, repeats counted."""
    text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    words = _tell_apart(np.concatenate(texts).view(np.uint64), text)
    _, number, seen = np.unique(words, return_inverse=True, return_counts=True)
    shared = seen[number] > 1
    text, number = text[shared], (np.cumsum(seen > 1) - 1)[number[shared]]
    order = number.argsort(kind="stable")
    text, number = text[order], number[order]
    common = np.diag(np.array([len(t) for t in texts], np.float32))
    width = 1024
    for first in range(0, int(number[-1]) + 1 if len(number) else 0, width):
        part = slice(*np.searchsorted(number, (first, first + width)))
        has = np.zeros((len(texts), min(width, int(number[-1]) + 1 - first)), np.float32)
        has[text[part], number[part] - first] = 1
        both = has @ has.T
        np.fill_diagonal(both, 0)
        common += both
    return common


def possible_pairs(texts: list[np.ndarray], labels: np.ndarray, sides: np.ndarray, groups: list[np.ndarray],
                   key: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places ``a, b`` of texts with enough words in common to be similar, and the share of those words.

    Only texts with different labels are paired, and those of one side only if there is no other.
    Texts that meet in several ``groups`` are paired in the least one, ``key``, alone.
    """
    length = np.array([len(t) for t in texts], np.int32)
    # Both grow with the length, so the longer text of a pair decides.
    needed = np.maximum.outer(*[(length - _most_edits(length)).astype(np.int32)] * 2)
    open_ = np.triu(labels[:, None] != labels) & (np.minimum.outer(length, length) >= needed)
    if len(np.unique(sides)) > 1:
        open_ &= sides[:, None] != sides
    used = np.flatnonzero(open_.any(0) | open_.any(1))
    if not len(used):
        return used, used, used
    some = np.ix_(used, used)
    open_[some] &= common_words([groups[i][groups[i] < key] for i in used]) == 0
    common = common_words([texts[i] for i in used])
    a, b = np.nonzero(open_[some] & (common >= needed[some]))
    share = common[a, b] / np.maximum(length[used[a]], length[used[b]])
    return used[a], used[b], share


def join_labels(texts: list[np.ndarray], labels: np.ndarray, sides: np.ndarray, groups: list[np.ndarray],
                key: int) -> list[tuple[int, int]]:
    """Pairs of ``labels`` that similar texts join, each text given as hashes of its words.

    Texts are compared if their labels differ and are not joined yet, those with the most
    words in common first.
    """
    a, b, share = possible_pairs(texts, labels, sides, groups, key)
    order = np.argsort(-share, kind="stable")
    names, label = np.unique(labels, return_inverse=True)
    out = []
    for i, j in zip(a[order], b[order]):
        if label[i] != label[j] and within_edits(
                texts[i], texts[j], _most_edits(np.array(max(len(texts[i]), len(texts[j]))))):
            out.append((names[label[i]], names[label[j]]))
            label[label == label[j]] = label[i]
    return out


def connected(links: DataFrame) -> DataFrame:
    """``node, label`` for the ends of ``links`` (``a, b``); a component's label is its least node.

    A smaller label found next to a node goes to the node and to the one that gave its old
    label, and then all jump to their own label's label. Whole parts of a component join
    at a time, so few rounds are needed whatever its shape.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = materialize(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("label"))
                         .withColumnRenamed("a", "node"))
    while True:
        near = (both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("label").alias("near")))
        found = labels.join(near, labels.node == near.a).select(
            "node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        hooked = found.union(found.select("old", F.lit(None), "label")).groupBy("node").agg(
            F.max("old").alias("old"), F.min("label").alias("label"))
        jump = hooked.select(F.col("node").alias("label"), F.col("label").alias("next"))
        new = materialize(hooked.join(jump, "label", "left").select(
            "node", "old", F.least("label", "next").alias("label")))
        labels = new.select("node", "label")
        if new.where("old != label").isEmpty():
            return labels


def _hashed_words() -> Column:
    return F.transform(_words(F.coalesce("text", F.lit(""))), lambda w: F.xxhash64(w))


def _sketched() -> Column:
    """The sketches of ``text``; short word hashes will do for them and halve what Python workers hold."""
    short = F.transform(_words(F.coalesce("text", F.lit(""))), lambda w: F.hash(w))
    return F.pandas_udf(_sketches, "array<long>")(short)


def _only(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """``rows`` without texts that are not ``wanted``, if the digests of those are few enough to
    send to every task; otherwise all rows, which the caller's join reduces."""
    if wanted.count() > SENT:
        return rows
    return rows.join(F.broadcast(wanted.select("content")), "content", "left_semi")


def _distinct_texts(docs: DataFrame) -> DataFrame:
    """``node, content, first_id, sketches`` for each distinct text: a number, its digest and least ``doc_id``.

    Texts are sketched where they are read, so only digests and sketches are shuffled.
    """
    sketched = docs.select("doc_id", _content().alias("content"),
                           _sketched().alias("sketches"))
    return materialize(sketched.groupBy("content").agg(
        F.min("doc_id").alias("first_id"), F.any_value("sketches").alias("sketches")).select(
        F.monotonically_increasing_id().alias("node"), "*"))


def _labels(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """``node, label`` for the similar ones of ``texts``, the distinct texts of ``docs``.

    Texts that share a sketch form a group. All are aligned with the first of their group,
    which links most of them at the cost of one alignment each. Then the texts of a
    group that no chain of links joins are compared with each other, so that every
    two texts with a sketch in common are joined or found to differ.
    """
    members = _around(texts.select("node", F.explode("sketches").alias("key")))
    pairs = members.select("a", F.col("node").alias("b")).distinct()
    ends = materialize(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct())
    wanted = materialize(texts.join(ends, "node").select("node", "content"))
    # Copies collapse within each task before the shuffle, however many there are.
    text = _only(docs.select("text", _content().alias("content")), wanted).groupBy("content").agg(
        F.any_value("text").alias("text"))
    words = materialize(text.join(wanted, "content").select(
        "node", _hashed_words().alias("words")))
    labels = connected(_tied(_judge(pairs, words).where("same")))
    placed = materialize(ends.join(labels, "node", "left").select("node", F.coalesce("label", "node").alias("label")))
    wider = connected(_across(members.join(placed, "node"), words))
    return placed.join(wider.select(F.col("node").alias("label"), F.col("label").alias("wider")), "label", "left").select(
        "node", F.coalesce("wider", "label").alias("label"))


def _across(members: DataFrame, words: DataFrame) -> DataFrame:
    """Pairs of labels ``a, b`` joined by similar texts, from ``key, node, label``.

    Large groups are cut into blocks, and each task compares two of them, so neither a
    task nor the rows sent to it grow with the square of the group's size. A byte for each
    word tells most texts apart, such as those that share one passage only; whole words
    are sent for the texts that are left.
    """
    text = F.xxhash64("node")
    same = F.struct(F.count("*").alias("n"), F.bit_xor(text).alias("x"), F.bit_xor(F.xxhash64(text)).alias("y"))
    mixed = members.groupBy("key").agg(same.alias("same"), F.min("label").alias("least"),
                                       F.max("label").alias("largest")).where("least < largest")
    # Groups of the same texts are compared once.
    mixed = mixed.groupBy("same").agg(F.min("key").alias("key")).select(
        "key", F.ceil(F.col("same.n") / BLOCK).cast("int").alias("blocks"))
    held = materialize(members.join(mixed, "key"))
    groups = held.groupBy("node").agg(F.collect_set("key").alias("groups"))
    dealt = held.join(groups, "node").withColumn("side", F.pmod(text, "blocks").cast("int")).select(
        "key", "node", "label", "groups", "side", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    dealt = dealt.select("key", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"),
                         "node", "label", "groups", "side")

    def parts(block: pa.Table, words: str) -> tuple:
        return ([np.asarray(w.values, np.int64) for w in block[words]], block["label"].to_numpy(),
                block["side"].to_numpy(), [np.asarray(g.values) for g in block["groups"]], block["key"][0].as_py())

    def alike(block: pa.Table) -> pa.Table:
        a, b, _ = possible_pairs(*parts(block, "brief"))
        return block.select(columns).take(np.union1d(a, b))

    def compare(block: pa.Table) -> pa.Table:
        found = join_labels(*parts(block, "words"))
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()),
                         "b": pa.array([b for _, b in found], pa.int64())})

    columns = dealt.columns
    brief = words.select("node", F.transform("words", lambda w: (w % 128).cast("byte")).alias("brief"))
    left = materialize(dealt.join(brief, "node").groupBy("key", "low", "high").applyInArrow(alike, dealt.schema))
    return materialize(left.join(words, "node").groupBy("key", "low", "high").applyInArrow(compare, "a long, b long"))


def _tied(links: DataFrame) -> DataFrame:
    """Fewer links ``a, b`` that join the same texts.

    The members of a large class are each linked to the firsts of many groups. Every
    ``b`` keeps one of its firsts, and that one is linked to its others; as members
    have their firsts in common, few different links remain. A text has at most
    one first for each of its sketches, so the sets are small.
    """
    firsts = links.groupBy("b").agg(F.min("a").alias("a"), F.collect_set("a").alias("all"))
    return firsts.select("a", F.explode(F.array_union("all", F.array("b"))).alias("b")).where(
        "a != b").distinct()


def _around(groups: DataFrame) -> DataFrame:
    """The texts of each group beside its first as ``a``."""
    firsts = groups.groupBy("key").agg(F.min("node").alias("a"), F.count("*").alias("n")).where("n > 1")
    return materialize(groups.join(firsts.select("key", "a"), "key").where("node != a"))


def _judge(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """``a, b, same`` by aligning the words of each pair."""
    side = lambda end, name: words.select(F.col("node").alias(end), F.col("words").alias(name))
    return materialize(pairs.join(side("a", "left"), "a").join(side("b", "right"), "b").select(
        "a", "b", F.pandas_udf(_similar, "boolean")("left", "right").alias("same")))


def _classes(docs: DataFrame) -> DataFrame:
    """``content, first_id, class_id, kept`` for each distinct text of ``docs``.

    ``content`` is the text's digest, ``first_id`` its least ``doc_id`` and
    ``class_id`` the least of all texts in its class; ``kept`` marks that text.
    """
    texts = _distinct_texts(docs)
    placed = materialize(texts.join(_labels(docs, texts), "node", "left").select(
        "content", "first_id", F.coalesce("label", "node").alias("label")))
    first = F.min(F.struct(F.col("first_id").isNull(), "first_id", "content"))
    ids = placed.groupBy("label").agg(first.alias("first"))
    return placed.join(ids, "label").select("content", "first_id", F.col("first.first_id").alias("class_id"),
                                            (F.col("content") == F.col("first.content")).alias("kept"))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id, class_id`` for every row of ``docs``; similar texts share the least ``doc_id``.

    Texts are similar if their words, in lower case and without punctuation, can be
    aligned with edits to at most a fifth of the longer one; a class joins whatever
    a chain of such pairs links. Equal texts are always in one class, and a null text
    counts as empty. Repeated rows are kept; other columns are not read.
    ``class_id`` is null only if all ids of a class are.
    """
    return docs.select("doc_id", _content().alias("content")).join(
        _classes(docs), "content").select("doc_id", "class_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each class of :func:`near_duplicate_classes`, one with the least ``doc_id``."""
    kept = materialize(_classes(docs).where("kept").select("content"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id")
    rows = _only(docs.select(F.struct(*docs.columns).alias("row"), order.alias("order"), _content().alias("content")), kept)
    first = rows.groupBy("content").agg(F.min_by("row", "order").alias("row"))
    return first.join(kept, "content").select("row.*")
