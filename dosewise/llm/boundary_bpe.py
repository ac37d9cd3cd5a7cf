"""BPE encoding in fragments between certain cuts, and decoding.

No merge can join two bytes that stand side by side in no token of the vocabulary.
Between such bytes a text is cut for certain: the fragments are encoded each for
itself, and their ids in a row are those of the whole text. Texts repeat most of
their fragments, so those seen before are only looked up.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from dosewise.llm.word_ids import LATIN, PieceMemory, bare_model, encode_all, slabs

_TEXT, _IDS = 1 << 21, 1 << 19  # bytes encoded and ids decoded together
_ALPHABET = 512  # byte-level BPE writes each byte as one character below this


# Latin letters beyond ASCII as that alphabet writes their bytes.
_AS_BYTES = {c: "".join(chr(b + 0xa2 if b < 0xa1 else b) if b != 0xad else "\u0143" for b in chr(c).encode())
             for c in range(0xa1, 0x180)}


def _parts(step: dict | None, name: str) -> list[dict]:
    """The steps of a normalizer or pre-tokenizer, which may be a sequence of them."""
    return [] if step is None else step[name] if step["type"] == "Sequence" else [step]


class BoundaryEncoder:
    """Encodes as a ``tokenizers`` file of byte-level BPE does.

    No special tokens are added; the strings of special tokens within a text give those
    tokens, as is the library's default. Truncation and padding are not applied.
    ``kept`` bounds the number of words whose ids are remembered, once with the
    punctuation around them and once without.
    """

    def __init__(self, path: str, kept: int = 300_000):
        # Spark runs one task per core; threads of the library would compete with them.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        layout = json.loads(self._tokenizer.to_str())
        model, added = layout["model"], layout["added_tokens"]
        splits = _parts(layout["pre_tokenizer"], "pretokenizers")
        normal = _parts(layout["normalizer"], "normalizers")
        levels = [s for s in splits if s["type"] == "ByteLevel"]
        if (model["type"] != "BPE" or model["dropout"] or model["unk_token"] or model["continuing_subword_prefix"]
                or model["ignore_merges"] or len(levels) != 1 or levels[0]["add_prefix_space"]
                or any(s["type"] not in ("NFC", "Lowercase", "Replace") for s in normal)
                or any(t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"] for t in added)):
            raise ValueError(f"{path} is not a plain byte-level BPE")

        self._suffix = model["end_of_word_suffix"] or ""
        self._inside = np.zeros((_ALPHABET, _ALPHABET), bool)
        for token in model["vocab"]:
            symbols = [ord(c) for c in token.removesuffix(self._suffix)]
            self._inside[symbols[:-1], symbols[1:]] = True
        # Where no token goes on after a blank, texts can be cut there before anything else.
        self._blanks_cut = not self._inside[ord("Ġ")].any() and not self._inside[:, ord("Ġ")].any()

        # The bare model, for fragments at the end of a word and for those before it.
        self._at_end = bare_model(layout)
        self._before_end = bare_model(layout, end_of_word_suffix=None)
        self._special = [t["content"] for t in added]
        # Latin words are parted by the file's own pattern, without the library's record of
        # places.
        self._pattern, self._lower = None, any(s["type"] == "Lowercase" for s in normal)
        if ([s["type"] for s in splits] == ["Split", "ByteLevel"] and splits[0]["invert"]
                and splits[0]["behavior"] == "Removed" and not splits[1]["use_regex"]
                and all(s["pattern"] == {"Regex": r"\s+"} for s in normal if s["type"] == "Replace")):
            self._pattern = regex.compile(splits[0]["pattern"]["Regex"])
        self._stretches = PieceMemory(self._encode_stretches, kept)
        self._words = PieceMemory(self._encode_words, kept)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        cut = [t.replace("\n", " ").split(" ") for t in texts] if self._blanks_cut else [[t] for t in texts]
        return [np.frombuffer(ids, np.uint32) for ids in self._stretches.join(cut)]

    def _encode_stretches(self, stretches: list[str]) -> list[bytes]:
        """The ids of each stretch of text by its words."""
        special = {s for s in stretches if any(t in s for t in self._special)}
        found = dict(zip(special, encode_all(self._tokenizer, list(special))))
        plain = [s for s in stretches if s not in special]
        found.update(zip(plain, self._words.join(list(map(self._cut, plain)))))
        return [found[s] for s in stretches]

    def _cut(self, stretch: str) -> list[str]:
        """The words of a stretch in the alphabet of the vocabulary."""
        if self._pattern and LATIN.fullmatch(stretch):
            found = self._pattern.findall(stretch.lower() if self._lower else stretch)
            return found if stretch.isascii() else [w.translate(_AS_BYTES) for w in found]
        normal = self._tokenizer.normalizer
        return [word for word, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(
            normal.normalize_str(stretch) if normal else stretch)]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word, cut into fragments wherever a cut is certain."""
        if not words:
            return []
        line = " ".join(words) + " "  # no token has a plain blank, so cuts surround it
        symbols = np.frombuffer(line.encode("utf-16-le"), np.uint16)
        cuts = np.flatnonzero(~self._inside[symbols[:-1], symbols[1:]]) + 1
        fragments = [line[a:b] for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(line)])]
        ends = [after == " " for after in fragments[1:]] + [False]
        last = list({f for f, end in zip(fragments, ends) if end})
        inner = list({f for f, end in zip(fragments, ends) if not end and f != " "})
        at_end = dict(zip(last, encode_all(self._at_end, last)))
        before_end = dict(zip(inner, encode_all(self._before_end, inner)))
        out, word = [], b""
        for fragment, end in zip(fragments, ends):
            if fragment == " ":
                out.append(word)
                word = b""
            else:
                word += (at_end if end else before_end)[fragment]
        return out


class Decoder:
    """Decodes as a ``tokenizers`` file does, special tokens included."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer, self._tokens = Tokenizer.from_file(path), None
        if self._tokenizer.decoder is None:
            ids = self._tokenizer.get_vocab(with_added_tokens=True)
            self._tokens = dict(zip(ids.values(), ids))

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        """The text of each array of ids."""
        if self._tokens:  # a file without a decoder joins its tokens by blanks
            return [" ".join(map(self._tokens.__getitem__, x.tolist())) for x in ids]
        return self._tokenizer.decode_batch([x.tolist() for x in ids], skip_special_tokens=False)


@lru_cache(maxsize=1)
def _encoder(path: str) -> BoundaryEncoder:
    """The encoder of this Python worker, which later tasks go on using."""
    return BoundaryEncoder(path)


@lru_cache(maxsize=1)
def _decoder(path: str) -> Decoder:
    return Decoder(path)


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, ids`` for every row of ``docs``; ``ids`` is an array of int.

    ``tokenizer`` is the path of a ``tokenizers`` file on every machine. A null text
    counts as empty and has no ids. Repeated rows are encoded each for itself; other
    columns are not read. Whole texts are encoded in the tasks that read them.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        for batch in batches:
            for slab in slabs(batch, 1, _TEXT):
                found = encoder.encode([t or "" for t in slab.column(1).to_pylist()])
                offsets = np.cumsum([0, *map(len, found)])
                ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                               pa.array(np.concatenate(found).view(np.int32)))
                yield pa.RecordBatch.from_arrays([slab.column(0), ids], names=["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {id_type}, ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``text``, the decoded ids, to rows with ``doc_id, ids``; null ids count as none."""
    id_type = encoded.schema["doc_id"].dataType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _decoder(tokenizer)
        for batch in batches:
            for slab in slabs(batch, 1, _IDS):
                ids = [np.empty(0, np.int32) if x.values is None else x.values.to_numpy() for x in slab.column(1)]
                yield pa.RecordBatch.from_arrays([*slab.columns, pa.array(decoder.decode(ids), pa.string())],
                                                 names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {id_type}, ids array<int>, text string")
