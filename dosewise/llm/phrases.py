"""Phrases whose words keep company, from exact counts of all frequent phrases.

Nearly all phrases of a corpus are rare, and too many to count one by one. A first pass
counts hashes of phrases in Misra-Gries summaries, one per range of hashes. A summary
with more counters than its range's occurrences divided by the threshold loses no
frequent phrase, and summaries of many tasks can be merged. Phrases of three words and
more follow in a second pass, which leaves out those with a rare pair of words in them.
The last pass counts the words themselves of what has survived, so hashes that meet by
chance cost time and never change a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from dosewise.llm.word_ids import slabs
from dosewise.session import materialize

_SET_BITS = 28  # a set of surviving hashes has one bit for each value of their first 28 bits
_RANGES = 64  # ranges of hashes at least
_COUNTERS = 1 << 20  # counters of a range at most
_HELD = 1 << 22  # hashes a task holds before it summarises them

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_KIND = np.zeros(256, np.uint8)  # 0 within words, 1 between them, 2 between pieces
_KIND[list(b" \t")] = 1
_KIND[list(b".,;:!?\n\v\f\r")] = 2


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class _Text:
    """The words of many texts in a row, as numbers, with the piece each stands in."""

    def __init__(self, languages: pa.Array, texts: pa.Array):
        texts = [t or b"" for t in texts.cast(pa.binary()).to_pylist()]
        data = b"\n".join(texts).translate(_LOWER)
        kind = _KIND[np.frombuffer(data, np.uint8)]
        edges = np.flatnonzero(np.diff(kind == 0, prepend=False, append=False)).astype(np.int32)
        starts = edges[::2]
        self.piece = np.searchsorted(np.flatnonzero(kind == 2), starts)
        # Words and the gaps between them are the strings between the edges.
        spans = pa.Array.from_buffers(pa.binary(), max(len(edges) - 1, 0),
                                      [None, pa.py_buffer(edges), pa.py_buffer(data)]).dictionary_encode()
        self.words = spans.dictionary
        self.word = spans.indices.to_numpy()[::2]
        coded = languages.dictionary_encode()
        self.languages = coded.dictionary
        ends = np.cumsum([len(t) + 1 for t in texts])
        self.language = coded.indices.to_numpy()[np.searchsorted(ends, starts, "right")]

    def hashes(self, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each number of words, where the phrases of so many start, and their hashes."""
        word, language = (pd.util.hash_array(x.to_numpy(zero_copy_only=False).astype(object), categorize=False)
                          for x in (self.words, self.languages))
        one = _mix(word[self.word] + _mix(language)[self.language]) if len(self.word) else np.empty(0, np.uint64)
        start, phrase = np.arange(len(one)), one
        yield 1, start, phrase
        for n in range(2, longest + 1):
            inside = start + n - 1 < len(one)
            start, phrase = start[inside], phrase[inside]
            inside = self.piece[start] == self.piece[start + n - 1]
            start, phrase = start[inside], phrase[inside]
            phrase = _mix(phrase * np.uint64(0x9E3779B97F4A7C15) + one[start + n - 1])
            yield n, start, phrase

    def candidates(self, longest: int, known: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """As :meth:`hashes`, without phrases that hold a word or a pair not ``known``."""
        pairs = np.zeros(len(self.word) + 1, np.int64)
        for n, start, phrase in self.hashes(longest):
            if n <= 2:
                has = _contains(known, phrase)
                if n == 2:
                    good = np.zeros(len(self.word), bool)
                    good[start[has]] = True
                    pairs = np.concatenate(([0], np.cumsum(good)))
            else:
                has = pairs[start + n - 1] - pairs[start] == n - 1
            yield n, start[has], phrase[has]


def _contains(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes >> np.uint64(64 - _SET_BITS)
    return (known[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def summarise(keys: np.ndarray, counts: np.ndarray, error: int, capacity: int,
              least: int) -> tuple[np.ndarray, np.ndarray, int]:
    """A Misra-Gries summary of counts, where a key may occur several times.

    At most ``capacity`` keys stay, and the largest count that went is taken from all.
    True counts exceed those left by at most ``error``; should it reach ``least``, more keys
    stay instead.
    """
    order = keys.argsort()
    keys, counts = keys[order], counts[order]
    new = np.flatnonzero(np.diff(keys, prepend=keys[:1] + 1))
    keys, counts = keys[new], np.add.reduceat(counts, new) if len(new) else counts
    if len(keys) > capacity:
        cut = int(np.partition(counts, -capacity - 1)[-capacity - 1])
        if error + cut < least:
            keep = counts > cut
            keys, counts, error = keys[keep], counts[keep] - cut, error + cut
    return keys, counts, error


def _surviving(docs: DataFrame, sizes: range, known: np.ndarray | None, least: int) -> np.ndarray:
    """A bit set with the hashes of all phrases that occur ``least`` times or more."""
    letters = docs.agg(F.coalesce(F.sum(F.octet_length("text") + 1), F.lit(0))).first()[0]
    most = letters // 2 * len(sizes)  # a word takes two bytes at least
    bits = max(_RANGES - 1, most // (least * _COUNTERS)).bit_length()
    bits = min(bits, _SET_BITS - 3)
    capacity = 2 * most // (least << bits) + 1  # twice over, as ranges differ a little

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def summaries() -> pa.RecordBatch:
            keys, counts = np.unique(np.concatenate(held), return_counts=True)
            # The first bits name the range, the next 32 are the key.
            ends = np.searchsorted(keys >> np.uint64(64 - bits), np.arange(1 << bits), "right").tolist()
            keys = (keys >> np.uint64(32 - bits)).astype(np.uint32)
            rows = {"range": [], "keys": [], "counts": [], "error": []}
            for i, (a, b) in enumerate(zip([0, *ends], ends)):
                if a < b:
                    k, c, error = summarise(keys[a:b], counts[a:b], 0, capacity, 1)
                    for name, value in zip(rows, (i, k.tobytes(), c.astype(np.uint32).tobytes(), error)):
                        rows[name].append(value)
            return pa.RecordBatch.from_pydict(rows, schema=schema)

        for batch in batches:
            for slab in slabs(batch, 1):
                text = _Text(slab.column(0), slab.column(1))
                found = text.hashes(sizes[-1]) if known is None else text.candidates(sizes[-1], known.value)
                held += [phrases for n, _, phrases in found if n in sizes]
                size = sum(map(len, held))
                if size > _HELD:
                    yield summaries()
                    held.clear()
        if held:
            yield summaries()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, keys, counts, error, size = None, [], [], 0, 0

        def bit_set() -> pa.RecordBatch:
            k, c, e = summarise(np.concatenate(keys), np.concatenate(counts), error, capacity, least)
            bit = np.zeros(1 << (_SET_BITS - bits), bool)
            bit[k[c + e >= least] >> np.uint32(32 - _SET_BITS + bits)] = True
            return pa.RecordBatch.from_pydict(
                {"range": [at], "bits": [np.packbits(bit, bitorder="little").tobytes()]}, schema=sets)

        for batch in batches:
            for row in range(batch.num_rows):
                part = batch.column(0)[row].as_py()
                if part != at:
                    if keys:
                        yield bit_set()
                    at, keys, counts, error, size = part, [], [], 0, 0
                keys.append(np.frombuffer(batch.column(1)[row].as_buffer(), np.uint32))
                counts.append(np.frombuffer(batch.column(2)[row].as_buffer(), np.uint32).astype(np.int64))
                error += batch.column(3)[row].as_py()
                size += len(keys[-1])
                if size > 4 * capacity:
                    k, c, error = summarise(np.concatenate(keys), np.concatenate(counts), error, capacity, least)
                    keys, counts, size = [k], [c], len(k)
        if keys:
            yield bit_set()

    schema = pa.schema([("range", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary()), ("error", pa.int64())])
    sets = pa.schema([("range", pa.int32()), ("bits", pa.binary())])
    found = (docs.mapInArrow(count, "range int, keys binary, counts binary, error long")
             .repartition("range").sortWithinPartitions("range").mapInArrow(merge, "range int, bits binary"))
    # The set has the same size, 32 MB, whatever the number of phrases.
    out = np.zeros(1 << (_SET_BITS - 3), np.uint8)
    width = len(out) >> bits
    for row in found.toLocalIterator():
        out[row.range * width:(row.range + 1) * width] = np.frombuffer(row.bits, np.uint8)
    return out


def frequent_phrases(docs: DataFrame, longest: int = 4, least: int = 30) -> DataFrame:
    """``lang, phrase, words, n`` of all phrases of up to ``longest`` words found ``least`` times.

    A-Z are lower-cased; ``. , ; : ! ?`` and line breaks end a piece of text, and blanks
    and tabs part its words. Every place of a phrase within a piece counts, overlapping ones
    too. ``lang`` keeps counts apart (null: ``und``). The phrase without words stands for
    all words of a language, however few. Null texts count as empty, repeated rows
    count again, and other columns are not read.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    spread = docs.sparkSession.sparkContext.broadcast
    known = _surviving(docs, range(1, 3), None, least)
    if longest > 2:
        pairs = spread(known)
        known |= _surviving(docs, range(3, longest + 1), pairs, least)
        pairs.unpersist()
    known = spread(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slab in slabs(batch, 1):
                text = _Text(slab.column(0), slab.column(1))
                number = np.bincount(text.language, minlength=len(text.languages))
                yield pa.RecordBatch.from_arrays(
                    [text.languages, pa.array([""] * len(number)), pa.array([0] * len(number), pa.int32()),
                     pa.array(number)], names=names)
                for n, start, phrase in text.candidates(longest, known.value):
                    has = _contains(known.value, phrase)
                    start, phrase = start[has], phrase[has]
                    _, first, same, number = np.unique(phrase, return_index=True, return_inverse=True,
                                                       return_counts=True)
                    # Different phrases with one hash are told apart by their words.
                    model = start[first][same]
                    odd = text.language[start] != text.language[model]
                    for i in range(n):
                        odd |= text.word[start + i] != text.word[model + i]
                    number = np.concatenate((number - np.bincount(same[odd], minlength=len(number)),
                                             np.ones(odd.sum(), np.int64)))
                    first = np.concatenate((start[first], start[odd]))
                    words = [text.words.take(pa.array(text.word[first + i])) for i in range(n)]
                    joined = pc.binary_join_element_wise(*words, b" ") if n > 1 else words[0]
                    yield pa.RecordBatch.from_arrays(
                        [text.languages.take(pa.array(text.language[first])), joined.cast(pa.string()),
                         pa.array(np.full(len(first), n, np.int32)), pa.array(number)], names=names)

    names = ["lang", "phrase", "words", "n"]
    return (docs.mapInArrow(count, "lang string, phrase string, words int, n long")
            .groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
            .where((F.col("n") >= least) | (F.col("words") == 0)))


def collocations(docs: DataFrame, longest: int = 4, least: int = 30, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much their parts keep company.

    Returns ``lang, rank, phrase, a, l, r, n, score``: ``a`` counts the phrase, ``l`` and ``r``
    the two parts of its weakest cut, ``n`` all words, and ``score`` is
    ``2000000 * a / (l + r)`` rounded down. A phrase that mostly (80 in 100) occurs inside
    one longer phrase is left out. Ties go to the more frequent phrase, then by code
    point. See :func:`frequent_phrases` for words, nulls and repeated rows.
    """
    counts = materialize(frequent_phrases(docs, longest, least))
    whole = lambda c: F.col(c).cast("decimal(20,0)")  # products may exceed 64 bits
    parts = F.split("phrase", " ")
    phrases = counts.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), parts.alias("parts"))

    cuts = phrases.select("lang", "phrase", "a", "parts", "words",
                          F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice("parts", 1, F.col("k")), " ").alias("left"),
        F.array_join(F.slice("parts", F.col("k") + 1, F.col("words") - F.col("k")), " ").alias("right"))
    part = lambda name, count: counts.where("words > 0").select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    scored = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).select(
        "lang", "phrase", "a", "k", "l", "r",
        F.floor(whole("a") * 2_000_000 / (whole("l") + whole("r"))).cast("long").alias("rounded"))
    # Decimal division rounds its last digit, which may lift a quotient just below a whole number.
    over = whole("rounded") * (whole("l") + whole("r")) > whole("a") * 2_000_000
    scored = scored.withColumn("score", F.col("rounded") - over.cast("long"))
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    # All shorter phrases within each phrase, with the count of the most frequent one around them.
    inner = phrases.where("words > 2").select(
        "lang", "a", "parts", "words", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size")).select(
        "lang", "a", "parts", "size", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)).alias("at"))
    around = inner.groupBy("lang", F.array_join(F.slice("parts", F.col("at"), F.col("size")), " ").alias("phrase")).agg(
        F.max("a").alias("longer"))
    best = W.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (weakest.join(around, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (whole("longer") * 100 < whole("a") * 80))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .join(counts.where("words = 0").select("lang", "n"), "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
