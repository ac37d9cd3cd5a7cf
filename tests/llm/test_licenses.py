"""License texts and notices: wording, places, odd rows and long lines."""

import random
import time

import numpy as np
import pytest

from dosewise.llm.license_texts import TEXTS
from dosewise.llm.licenses import Scanner, Template, find_licenses

SCHEMA = "doc_id long, text string, license string"


@pytest.fixture(scope="module")
def scanner():
    return Scanner(TEXTS, 0.25)


@pytest.mark.parametrize("text, license", [
    ("This project is licensed under the MIT License.", "MIT"),
    ("This software is released under the MIT License.", "MIT"),
    ("All rights reserved.", "All rights reserved"),
    ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0"),
    ("It is licensed under the GNU General Public License v3.0 by its authors.", "GPL-3.0"),
    ("It is licensed under the GNU General Public License, version 1.", None),
    ("Licensed under the Apache License, Version 2.0.", "Apache-2.0"),
    ("Licensed under the Apache License, Version 1.1.", None),
    ("Licensed under CC BY 4.0.", "CC-BY-4.0"),
    ("Licensed under CC BY-ND 4.0.", "CC-BY-ND-4.0"),
    ("A driving license is needed.", None),
    ("The public domain has no license.", None),
])
def test_notices_within_sentences(scanner, text, license):
    assert [f["license"] for f in scanner.find(f"Before.\n{text}\nAfter.")] == ([license] if license else [])


def test_every_wording_is_found_in_its_place_with_its_changes(scanner):
    for license, wordings in TEXTS.items():
        for text in (Template(license, w).text for w in wordings):
            found = scanner.find(f"Some words before. {text} And some after.")
            assert [f["license"] for f in found] == [license], text
            assert found[0]["start"] == 19 and abs(found[0]["end"] - 19 - len(text)) <= 2
            assert found[0]["differences"] == []
    text = Template("MIT", TEXTS["MIT"][0]).text.replace("sublicense, and/or", "and gladly").replace("COPYRIGHT ", "")
    assert scanner.find(text)[0]["differences"] == ["-sublicense", "-or", "+gladly", "-copyright"]


def test_best_place_equals_brute_force():
    template = Template("x", "a b [c d] e f a g")
    rng = random.Random(11)

    def cost(words):
        row = [0] + list(np.cumsum(template.change))
        for word in words:
            new = [row[0] + 1]
            for i, own in enumerate(template.words, 1):
                new.append(min(row[i - 1] + template.change[i - 1] * (word != own), new[-1] + template.change[i - 1],
                               row[i] + template.insert[i - 1]))
            row = new
        return row[-1]

    hits = 0
    for _ in range(400):
        words = [w for w in "a b c d e f a g".split() if rng.random() > 0.1]
        words = rng.choices("abcdefg", k=3) + words + rng.choices("abcdefg", k=3)
        best = min(cost(words[i:j]) for i in range(len(words)) for j in range(i, len(words) + 1))
        found = template.places(words, 0.25)
        assert bool(found) == (best <= 2)
        for start, end, differences in found:
            assert cost(words[start:end]) <= 2
        hits += bool(found)
    assert 50 < hits < 400


def test_work_grows_with_the_text_only(scanner):
    begun = time.monotonic()
    assert scanner.find("x" * 1_000_000 + " license") == []
    assert scanner.find("word license " * 80_000) == []
    assert len(scanner.find("under the MIT License. " * 20_000)) == 20_000
    assert time.monotonic() - begun < 60


def test_odd_rows(spark):
    rows = [(1, "é東 All rights reserved.", "x"), (1, "é東 All rights reserved.", "x"), (2, None, "x"), (3, "", None),
            (None, "Licensed under CC0 1.0", "x")]
    table = spark.createDataFrame(rows, SCHEMA)
    found = [(r.doc_id, r.license, r.start, r.end) for r in find_licenses(table).collect()]
    assert sorted(found, key=str) == [(1, "All rights reserved", 3, 22)] * 2 + [(None, "CC0-1.0", 0, 22)]
    assert find_licenses(table.limit(0)).isEmpty()
