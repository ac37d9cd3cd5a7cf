"""Fingerprints of documents from their spots: common words and what follows them.

Each common word is an anchor. With the content words that follow it, it forms a
signature; a document's fingerprint is the set of its signatures. Running text is
full of anchors, while menus and lists have few, so the fingerprint follows the
text proper. Two fingerprints are compared by the Jaccard likeness of the sets.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Frequent words of English, German, French and Spanish.
ANCHORS = frozenset("""
a an and are as at be by for from has he in is it of on or that the this to was were which with
aber als am auf aus bei das dem den der des die ein eine er es für im ist mit nicht sich sie und von war wie zu
au aux avec ce ces dans de des du elle en est et il la le les mais ne ou par pas pour que qui se son sur un une
al como con del el ella los las lo más no para pero por su sus una uno y
""".split())

_WORD = re.compile(r"\w+")


def signatures(text: str, chain: int = 2) -> frozenset[int]:
    """Checksums of each anchor with the ``chain`` content words after it.

    Near the end of a text a chain may be shorter. In a text without anchors every
    word is one, so only a text without words has no signatures.
    """
    words = _WORD.findall(text.lower())
    found, after = set(), ()
    for word in reversed(words):
        if word in ANCHORS:
            found.add(" ".join((word, *after)))
        else:
            after = (word, *after[:chain - 1])
    if not found:
        found = {" ".join(words[i:i + chain + 1]) for i in range(len(words))}
    return frozenset(crc32(s.encode()) for s in found)


def fingerprint(found: frozenset[int]) -> str:
    """Eight hexadecimal digits for each signature, in rising order."""
    return "".join(f"{s:08x}" for s in sorted(found))


def likeness(a: frozenset[int], b: frozenset[int], least: float = 0.0) -> float:
    """Jaccard likeness, 1 for two empty sets.

    Sets whose lengths alone keep it below ``least`` are not compared; they get 0.
    """
    short, long = sorted((len(a), len(b)))
    if not long:
        return 1.0
    if short < least * long:
        return 0.0
    shared = len(a & b)
    return shared / (short + long - shared)


def _blocks(keys: DataFrame) -> tuple[np.ndarray, dict[int, int]]:
    """Cuts of ``key`` into even blocks, and for each block's largest key the block above.

    About a thousand rows make a block, and there are 10,000 blocks at most. The
    block above the last is the first.
    """
    parts = min(max(keys.count() // 1000, 1), 10_000)
    cuts = np.array([], np.int64)
    if parts > 1:
        shares = [i / parts for i in range(1, parts)]
        cuts = np.unique(keys.agg(F.percentile_approx("key", shares, 100_000)).first()[0]).astype(np.int64)

    @F.pandas_udf("int")
    def block(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, key, side="right"))

    tops = keys.groupBy(block("key").alias("block")).agg(F.max("key").alias("key")).collect()
    tops = sorted((r.block, r.key) for r in tops)
    return cuts, {key: tops[(i + 1) % len(tops)][0] for i, (_, key) in enumerate(tops)}


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text, of an edited text, and how near they and the next are.

    The next document is that with the next smaller ``doc_id``, after the last the
    first; null ids come last and repeated ids follow by text. The edited text has
    its last ``n_chars // 2`` code points replaced by the first as many of the next
    document. Returns ``doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next`` for every row of ``docs``; null
    texts count as empty and other columns are not read.

    Texts are dealt out once, in blocks of neighbouring ids; the first document of
    each block also goes to the block before it.
    """
    smallest = -(1 << 63)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce(F.col("doc_id").cast("long"), F.lit(smallest)).alias("key"))
    cuts, above = _blocks(rows.select("key"))

    @F.pandas_udf("array<int>")
    def places(key: pd.Series) -> pd.Series:
        own = np.searchsorted(cuts, key, side="right")
        return pd.Series([[b, above[k]] if k in above else [b] for b, k in zip(own.tolist(), key)])

    # borrowed: 1 for a copy that only stands after the last of another block.
    dealt = (rows.select("doc_id", "text", "key", F.posexplode(places("key")).alias("borrowed", "block"))
             .repartition("block").sortWithinPartitions("block", "borrowed", F.desc("key"), "text"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                slab = batch.slice(at, 256).to_pylist()
                out = []
                for row in slab:
                    text, mine = row["text"], signatures(row["text"])
                    if last and last["block"] == row["block"] and not last["borrowed"]:
                        half = len(last["text"]) // 2
                        edited = last["text"][:len(last["text"]) - half] + text[:half]
                        changed = signatures(edited)
                        out.append({
                            "doc_id": last["doc_id"], "n_chars": len(last["text"]),
                            "edited_sha256": hashlib.sha256(edited.encode()).hexdigest(),
                            "fingerprint": fingerprint(last["signatures"]),
                            "edited_fingerprint": fingerprint(changed),
                            "near_edited": likeness(last["signatures"], changed),
                            "near_next": likeness(last["signatures"], mine)})
                    last = row | {"signatures": mine}
                yield pa.RecordBatch.from_pylist(out, schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                        ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                        ("near_edited", pa.float64()), ("near_next", pa.float64())])
    return dealt.select("doc_id", "text", "borrowed", "block").mapInArrow(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                 "edited_fingerprint string, near_edited double, near_next double")
