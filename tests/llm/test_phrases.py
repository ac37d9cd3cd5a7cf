"""Collocations against a direct count on small made-up texts."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from dosewise.llm import phrases

SCHEMA = "doc_id long, text string, lang string, phrase string"


def _direct(rows, longest, least, top):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = [w for w in re.split("[ \t]+", piece) if w]
            totals[lang] += len(words)
            counts.update((lang, *words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    found = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    out = {}
    for (lang, *words), a in found.items():
        n = len(words)
        if any(len(q) - 1 > n and q[0] == lang and 100 * b >= 80 * a and
               any(list(q[i:i + n]) == words for i in range(1, len(q) - n + 1)) for q, b in found.items()):
            continue
        cuts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, n)]
        score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
        out.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return sorted((lang, rank, p.decode(), -a, l, r, totals[lang], -score) for lang, rows in out.items()
                  for rank, (score, a, p, l, r) in enumerate(sorted(rows)[:top], 1))


@pytest.mark.parametrize("top", [10, 2000])
def test_collocations_equal_a_direct_count(spark, top):
    rng = random.Random(11)
    words = ["a", "B", "c", "é", "É", "dd", "e\x0b", "f.", "x;y", "\t", "", "new york city", "pp qq rr ss"]
    rows = [(" ".join(rng.choices(words, k=rng.randint(0, 60))), rng.choice(["en", "fr", None])) for _ in range(120)]
    rows += [(None, "en"), ("", "xx"), ("same words here " * 40, "en")] * 2
    docs = spark.createDataFrame([(i, *r, "x") for i, r in enumerate(rows)], SCHEMA).repartition(5)
    found = sorted(map(tuple, phrases.collocations(docs, least=6, top=top).collect()))
    assert found == _direct(rows, 4, 6, top)


def test_collocations_of_an_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_merged_summaries_keep_every_frequent_key():
    rng = np.random.default_rng(12)
    keys = np.concatenate([rng.integers(0, 5000, 20_000), np.repeat([7, 8, 9], 60)]).astype(np.uint32)
    rng.shuffle(keys)
    least, merged, error = 50, (np.empty(0, np.uint32), np.empty(0, np.int64)), 0
    capacity = 2 * len(keys) // least
    for part in np.array_split(keys, 40):
        k, c, error = phrases.summarise(np.concatenate((merged[0], part)),
                                        np.concatenate((merged[1], np.ones(len(part), np.int64))), error, capacity, least)
        merged = k, c
        assert len(k) <= capacity and error < least
    true = dict(zip(*np.unique(keys, return_counts=True)))
    left = dict(zip(*merged))
    assert all(left.get(k, 0) <= n <= left.get(k, 0) + error for k, n in true.items())
