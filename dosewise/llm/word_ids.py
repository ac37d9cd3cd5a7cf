"""Token ids of whole texts by their words.

A byte-level BPE never merges across the start of a word, so the ids of a text
are the ids of its words in a row. Texts repeat most of their words, and copying
a word's ids is far cheaper than encoding it again.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The characters with the Unicode property White_Space, as a character class.
_SPACE = "\t-\r \x85\xa0  -     　"
_WORD = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
# A blank inside a longer run of white space does not start a word; a null character marks cuts.
_UNEVEN = f"\\x00|[{_SPACE}] (?:[{_SPACE}]|\\z)"
# Words that can be encoded in a row: a blank, then no white space.
_PLAIN = f"^ [^{_SPACE}]+\\z"


def _words(texts: pa.StringArray) -> pa.ListArray:
    """Each text cut before its runs of white space; joined, the words are the text."""
    uneven = pc.match_substring_regex(texts, _UNEVEN)
    even = pc.split_pattern(pc.replace_substring(texts.filter(pc.invert(uneven)), " ", "\0 "), "\0")
    others = pa.array(map(_WORD.findall, texts.filter(uneven).to_pylist()), even.type)
    return pa.concat_arrays([even, others]).take(_places(uneven))


def _places(last: pa.BooleanArray) -> pa.Array:
    """Where each item stands once those marked ``last`` are moved behind the others."""
    order = np.argsort(last.to_numpy(zero_copy_only=False), kind="stable")
    places = np.empty(len(order), np.int64)
    places[order] = np.arange(len(order))
    return pa.array(places)


class PieceMemory:
    """Ids of pieces of text, remembered between calls.

    ``encode`` gives the ids of new pieces as bytes. Two generations of at most
    ``kept / 2`` pieces each are held (about 250 bytes a piece): when the younger one
    is full, the older one goes, so pieces in steady use stay.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], kept: int):
        self._encode, self._kept = encode, kept
        self._older: dict[str, bytes] = {}
        self._recent: dict[str, bytes] = {}

    def join(self, cut: list[list[str]]) -> list[bytes]:
        """The ids of each text, given as its pieces."""
        # Each different piece is looked up once; its ids are then copied to its places.
        pieces = pa.array(chain.from_iterable(cut), pa.string()).dictionary_encode()
        ids = self._look_up(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int64) // 4
        joined = pa.LargeListArray.from_arrays(
            pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.uint32))).take(pieces.indices)
        starts = joined.offsets.to_numpy()[np.cumsum([0, *map(len, cut)])].tolist()
        values = joined.values.to_numpy()
        return [values[a:b].tobytes() for a, b in zip(starts, starts[1:])]

    def _look_up(self, pieces: list[str]) -> list[bytes]:
        new = [w for w in pieces if w not in self._recent]
        if len(self._recent) + len(new) > self._kept // 2:
            self._older, self._recent, new = self._recent, {}, pieces
        older, recent = self._older, self._recent
        unseen = [w for w in new if w not in older]
        recent.update((w, older[w]) for w in new if w in older)
        recent.update(zip(unseen, self._encode(unseen)))
        return list(map(recent.__getitem__, pieces))


def slabs(batch: pa.RecordBatch, column: int, limit: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows with at most ``limit`` bytes of text, or ids, each, or one row."""
    values = batch.column(column)
    lengths = pc.list_value_length(values) if pa.types.is_list(values.type) else pc.binary_length(values)
    ends = np.cumsum(pc.fill_null(lengths, 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < batch.num_rows:
        done = int(ends[at - 1]) if at else 0
        end = max(at + 1, int(np.searchsorted(ends, done + limit, "right")))
        yield batch.slice(at, end - at)
        at = end


# Latin letters, digits and marks, which are the same classes in all versions of Unicode.
LATIN = re.compile("[ \n!-~\xa1-\u012f\u0131-\u017f]+")


def bare_model(layout: dict, **changes):
    """A tokenizer of the BPE model in ``layout`` alone: each input is one word of its alphabet."""
    from tokenizers import Tokenizer

    return Tokenizer.from_str(json.dumps(layout | {
        "normalizer": None, "pre_tokenizer": None, "post_processor": None, "added_tokens": [],
        "model": layout["model"] | changes}))


def encode_all(tokenizer, texts: list[str]) -> list[bytes]:
    """The ids of each text as little-endian unsigned 32-bit integers."""
    return [array("I", x.ids).tobytes() for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


class WordEncoder:
    """Encodes texts as a ``tokenizers`` file does, without added special tokens.

    Of the texts given together, each different word is encoded once, ``row`` words at a
    time. Tokenizers that are not plain byte-level BPE encode whole texts.
    """

    def __init__(self, path: str, row: int = 256):
        # Spark runs one task per core; threads of the library would compete with them.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer, self._row = Tokenizer.from_file(path), row
        layout = json.loads(self._tokenizer.to_str())
        split, added = layout["pre_tokenizer"] or {}, layout["added_tokens"]
        self._by_word = (
            layout["normalizer"] is None and split.get("type") == "ByteLevel"
            and split.get("use_regex", True) and not split.get("add_prefix_space", True)
            and not layout["truncation"] and not layout["padding"]
            and not any(re.search(rf"[{_SPACE}]", t["content"]) or t["lstrip"] or t["rstrip"]
                        or t["single_word"] for t in added))
        if self._by_word:
            # Bytes of text behind each id; the vocabulary writes a byte as one character.
            vocabulary = self._tokenizer.get_vocab(with_added_tokens=True)
            self._widths = np.zeros(max(vocabulary.values()) + 1, np.int64)
            self._widths[list(vocabulary.values())] = list(map(len, vocabulary))
            for token in added:
                self._widths[token["id"]] = len(token["content"].encode())

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if not self._by_word or not texts:
            return encode_all(self._tokenizer, texts)
        cut = _words(pa.array(texts, pa.string()))
        words = cut.flatten().dictionary_encode()
        joined = self._encode_words(words.dictionary).take(words.indices)
        starts = joined.offsets.to_numpy()[np.cumsum([0, *pc.list_value_length(cut).to_numpy()])].tolist()
        values = joined.values.to_numpy()
        return [values[a:b].tobytes() for a, b in zip(starts, starts[1:])]

    def _encode_words(self, words: pa.StringArray) -> pa.LargeListArray:
        """The ids of each word."""
        special = pc.invert(pc.match_substring_regex(words, _PLAIN))
        plain, others = words.filter(pc.invert(special)), words.filter(special)
        ids, ends = self._encode_row(plain)
        found = encode_all(self._tokenizer, others.to_pylist())
        ends = np.concatenate(([0], ends, len(ids) + np.cumsum([len(x) // 4 for x in found], dtype=np.int64)))
        ids = np.concatenate((ids, np.frombuffer(b"".join(found), np.uint32)))
        return pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), pa.array(ids)).take(_places(special))

    def _encode_row(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of plain words, encoded as running text, and where those of each word end."""
        rows = pa.ListArray.from_arrays(pa.array([*range(0, len(words), self._row), len(words)], pa.int32()), words)
        # One row at a time, as the library holds far more than the ids of what it encodes together.
        ids = np.frombuffer(b"".join(encode_all(self._tokenizer, [row.as_py()])[0]
                                     for row in pc.binary_join(rows, "")), np.uint32)
        # No id spans two words, so the bytes behind the ids tell where each word ends.
        bytes_behind = np.concatenate(([0], np.cumsum(self._widths[ids])))
        word_ends = np.cumsum(pc.binary_length(words).to_numpy(), dtype=np.int64)
        ends = np.searchsorted(bytes_behind, word_ends)
        if bytes_behind[-1] != (word_ends[-1] if len(words) else 0) or (bytes_behind[ends] != word_ends).any():
            # Some bytes have no id in this vocabulary.
            found = encode_all(self._tokenizer, words.to_pylist())
            return np.frombuffer(b"".join(found), np.uint32), np.cumsum([len(x) // 4 for x in found], dtype=np.int64)
        return ids, ends


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this Python worker, which later tasks go on using."""
    return WordEncoder(path)
