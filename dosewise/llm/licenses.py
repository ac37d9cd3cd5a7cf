"""License texts and notices in documents by conditional compression.

A passage that repeats a license text compresses far better with that text as a
dictionary. Stretches of a document around words on licensing are compressed with each
template whose naming words they hold; in order of the bytes saved, each template is
then aligned word by word with its best places there, and the differences decide.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewise.llm.license_texts import TEXTS

CUE = (r"(?i)licen[cs]|public domain|all\s+rights\s+reserved|creative commons"
       r"|permission\s+(is\s+hereby|to\s+use)|redistribution\s+and\s+use")
_CUE = re.compile(CUE)
_WORD = re.compile(r"\w+(?:[.-]\w+)*")
_VERSION = re.compile(r"v?(\d+)(?:\.0)?")
_BOUND = 1 << 20  # the cost of changing a word that names the license


def _word(word: str) -> str:
    """``word`` for comparison; ``v2``, ``2.0`` and ``2`` are one version."""
    version = _VERSION.fullmatch(word.lower())
    return version[1] if version else word.lower()


class Template:
    """A license's wording, with the costs of departing from each of its words."""

    def __init__(self, license: str, marked: str):
        self.license = license
        self.text = " ".join(marked.replace("[", "").replace("]", "").split())
        self.words, change, insert = [], [], []
        for i, part in enumerate(re.split(r"[\[\]]", marked)):
            words = [_word(w) for w in _WORD.findall(part)]
            named = i % 2 == 1
            self.words += words
            change += [_BOUND if named else 1] * len(words)
            # Nothing may stand between two naming words.
            insert += ([_BOUND] * (len(words) - 1) + [1]) if named else [1] * len(words)
        self.change, self.insert = np.array(change), np.array(insert)
        self.naming = {w for w, c in zip(self.words, change) if c > 1}

    def places(self, words: list[str], share: float) -> list[tuple[int, int, list[str]]]:
        """``start, end, differences`` wherever ``words`` hold the template.

        At most ``share`` of the template's words may be changed, missing or added.
        Words around the passage count for nothing.
        """
        numbers = {w: i for i, w in enumerate(dict.fromkeys(words))}
        own = np.array([numbers[w] for w in words])
        at = np.arange(len(words) + 1)
        costs = [np.zeros(len(words) + 1, np.int64)]
        for word, change, insert in zip(self.words, self.change, self.insert):
            row = costs[-1] + change
            row[1:] = np.minimum(row[1:], costs[-1][:-1] + change * (own != numbers.get(word, -1)))
            costs.append(np.minimum.accumulate(row - insert * at) + insert * at)
        near = np.flatnonzero(costs[-1] <= share * len(self.words))
        found = []
        for run in np.split(near, np.flatnonzero(np.diff(near) > 1) + 1):
            if len(run):
                end = int(run[costs[-1][run].argmin()])
                found.append(self._back(words, costs, end))
        return found

    def _back(self, words: list[str], costs: list[np.ndarray], end: int) -> tuple[int, int, list[str]]:
        i, j, differences = len(self.words), end, []
        while i:
            here, change = costs[i][j], self.change[i - 1]
            if j and words[j - 1] == self.words[i - 1] and here == costs[i - 1][j - 1]:
                i, j = i - 1, j - 1
            elif here == costs[i - 1][j] + change:  # rather missing than replaced, so nothing before is taken in
                differences.append(f"-{self.words[i - 1]}")
                i -= 1
            elif j and here == costs[i - 1][j - 1] + change:
                differences += [f"+{words[j - 1]}", f"-{self.words[i - 1]}"]
                i, j = i - 1, j - 1
            else:
                differences.append(f"+{words[j - 1]}")
                j -= 1
        return j, end, differences[::-1]


class Scanner:
    """Finds the ``texts`` (lists of wordings by license) in documents."""

    def __init__(self, texts: dict[str, list[str]], share: float):
        import zstandard as zstd

        self.share = share
        self.plain = zstd.ZstdCompressor(level=3)
        templates = [Template(name, text) for name, wordings in texts.items() for text in wordings]
        primed = [(t, zstd.ZstdCompressor(level=3, dict_data=zstd.ZstdCompressionDict(
            t.text.encode(), dict_type=zstd.DICT_TYPE_RAWCONTENT))) for t in templates]
        # Long texts and short notices are each sought in stretches of their own size.
        self.groups = [[p for p in primed if len(p[0].text) > 200], [p for p in primed if len(p[0].text) <= 200]]

    def find(self, text: str) -> list[dict]:
        """The places of licenses in ``text``, none overlapping another.

        Each stretch is read with its surroundings, and a passage belongs to the one that
        holds its middle, so the work grows with the length of the text.
        """
        cues = np.array([m.start() for m in _CUE.finditer(text)])
        taken, found = np.zeros(len(text) if len(cues) else 0, bool), []
        for group in self.groups:
            if not group or not len(cues):
                continue
            reach = 2 * max(len(t.text) for t, _ in group)
            near = np.unique(np.concatenate([cues // reach + i for i in (-1, 0, 1)]))
            for stretch in near[(near >= 0) & (near * reach < len(text))].tolist():
                low, high = stretch * reach, (stretch + 1) * reach
                for license, saved, start, end, differences in self._confirmed(
                        text, max(low - reach, 0), high + reach, group):
                    if low <= (start + end) // 2 < high and not taken[start:end].any():
                        taken[start:end] = True
                        found.append({"license": license, "start": start, "end": end, "saved_bytes": saved,
                                      "differences": differences})
        return sorted(found, key=lambda f: f["start"])

    def _confirmed(self, text: str, low: int, high: int, group: list) -> Iterator[tuple]:
        marks = list(_WORD.finditer(text, low, high))
        words = [_word(m[0]) for m in marks]
        known = set(words)
        able = [(t, c) for t, c in group if t.naming <= known]
        if not able:
            return
        data = text[low:high].encode()
        size = len(self.plain.compress(data))
        saved = [(size - len(c.compress(data)), t) for t, c in able]
        for bytes_, template in sorted(saved, key=lambda s: (-s[0], s[1].license)):
            for start, end, differences in template.places(words, self.share):
                if start < end:
                    yield template.license, bytes_, marks[start].start(), marks[end - 1].end(), differences


def find_licenses(docs: DataFrame, texts: dict[str, list[str]] = TEXTS, most: float = 0.25) -> DataFrame:
    """``doc_id, license, start, end, saved_bytes, differences`` of each license text or notice in ``docs``.

    ``start`` and ``end`` are the passage's place in the text in code points. It may
    depart from the wording in at most the share ``most`` of its words, listed in
    ``differences`` (``-word`` is missing, ``+word`` added), but never in those that name
    the license. Texts without a cue, null ones included, give no rows; repeated rows are
    scanned each for itself and other columns are not read.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(texts, most)
        for batch in batches:
            rows, found = [], []
            for row, text in enumerate(batch.column(1)):
                own = scanner.find(text.as_py())
                rows += [row] * len(own)
                found += own
            part = pa.RecordBatch.from_pylist(found, schema=schema)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), *part.columns],
                                             names=["doc_id", *schema.names])

    schema = pa.schema([("license", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                        ("saved_bytes", pa.int64()), ("differences", pa.list_(pa.string()))])
    return docs.where(F.col("text").rlike(CUE)).select("doc_id", "text").mapInArrow(
        scan, f"doc_id {id_type}, license string, start long, end long, saved_bytes long, "
              "differences array<string>")
