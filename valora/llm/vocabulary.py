"""Splitting texts for a word-level BPE vocabulary, and remembering the ids of frequent pieces.

The vocabulary file (a ``tokenizers`` JSON file) normalises a text to composed
lower case and never joins characters across white space.  A text can therefore
be cut at white space first, and each piece encoded on its own and remembered.
The file must lie at the same path on every node.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Collection, Iterable, Iterator
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TOKENIZER_FILE = "word_bpe_49k.json"
# Pieces remembered by one Python worker; beyond it the memory starts afresh.
REMEMBERED = 300_000
# Characters of text whose new pieces are encoded together.
TOGETHER = 1_000_000
# Bytes of a column's texts that are encoded together.
COLUMN_BYTES = 4_000_000
LONGEST_REMEMBERED = 64

# str.split() also cuts at these four, which the vocabulary takes for signs.
_SEPARATORS = re.compile("[\x1c-\x1f]")
# Latin letters without combining marks; those after \xff include capitals.
LATIN_WORD = "^[a-z\xdf-\xf6\xf8-\u024f]+$"
_SPACE = re.compile("[\t-\r \x85\xa0  -     　]+")


def tokenizer_path(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """Path of a vocabulary file; the folder defaults to the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pieces(text: str) -> list[str]:
    if _SEPARATORS.search(text):
        return [p for p in _SPACE.split(text) if p]
    return text.split()


def column_pieces(texts: pa.Array) -> pa.ListArray:
    """``pieces`` of every text of a column, with some empty pieces between; none for null."""
    if pc.any(pc.match_substring_regex(texts, "[\x1c-\x1f]")).as_py():
        return pa.array([pieces(text or "") for text in texts.to_pylist()], pa.list_(pa.string()))
    return pc.utf8_split_whitespace(texts)


def word_and_signs(distinct: pa.Array) -> pa.Array:
    """Two parts of each piece: a word in lower-case Latin letters and the signs after it, else the piece itself and nothing.

    The vocabulary always splits between the two, and many pieces share their parts.
    """
    lower = pc.utf8_lower(distinct)
    word = pc.utf8_rtrim(lower, punctuation)
    # The lower case of the dotted capital I is two characters, of which Arrow gives one.
    plain = pc.and_not(pc.match_substring_regex(word, LATIN_WORD), pc.match_substring(distinct, "\u0130"))
    parts = pc.if_else(plain, lower, distinct)
    _, offsets, letters = parts.buffers()
    starts = np.frombuffer(offsets, "i4")[parts.offset :][: len(parts) + 1]
    bounds = np.repeat(starts, 2)[:-1]
    bounds[1::2] = np.where(plain.to_numpy(zero_copy_only=False), starts[:-1] + pc.binary_length(word).to_numpy(), starts[1:])
    return pa.StringArray.from_buffers(2 * len(parts), pa.py_buffer(bounds), letters)


def chosen_runs(stream: np.ndarray, sizes: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``stream`` is made of runs of these ``sizes``; the ``chosen`` ones, one after the other, and their sizes."""
    counts = sizes[chosen]
    ends = np.cumsum(counts)
    shift = (np.cumsum(sizes) - sizes)[chosen] - ends + counts
    return stream[np.repeat(shift, counts) + np.arange(counts.sum())], counts


class PieceIds:
    """Encodes texts piece by piece, computing those not seen lately with ``encode_all``."""

    def __init__(self, encode_all: Callable[[list], Iterable[bytes]], cut: Callable[[str], list] = pieces,
                 remembered: int = REMEMBERED):
        self.encode_all = encode_all
        self.cut = cut
        self.remembered = remembered
        self.known: dict = {}

    def of_texts(self, texts: Iterable[str | None], join: Callable[[Iterable[bytes]], bytes]) -> list[bytes]:
        """``join`` applied to the encoded pieces of each text, in order."""
        out, cut, size = [], [], 0
        for text in texts:
            cut.append(self.cut(text) if text else [])
            size += len(text or "")
            if size >= TOGETHER:
                out += self._joined(cut, join)
                cut, size = [], 0
        return out + self._joined(cut, join)

    def of_column(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """32-bit ids of each text of a column, whose pieces are told apart by Arrow instead of one by one."""
        before = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64) // COLUMN_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(before)) + 1).tolist(), len(texts)]
        for first, last in zip(cuts, cuts[1:]):
            cut = column_pieces(texts[first:last])
            coded = cut.flatten().dictionary_encode()
            parts = word_and_signs(coded.dictionary).dictionary_encode()
            needed = parts.dictionary.to_numpy(zero_copy_only=False).tolist()
            new = self._learn(needed)
            encoded = list(map(self.known.__getitem__, needed))
            self._forget_long(new)
            sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
            # Ids of the distinct parts make up those of the distinct pieces, and these make up the texts.
            ids, sizes = chosen_runs(np.frombuffer(b"".join(encoded), "<u4"), sizes, parts.indices.to_numpy())
            ids, sizes = chosen_runs(ids, sizes.reshape(-1, 2).sum(axis=1), coded.indices.to_numpy())
            ends = np.append(0, np.cumsum(sizes))
            upto = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(cut), 0).to_numpy(zero_copy_only=False), dtype=np.int64))
            yield from (ids[a:b] for a, b in zip(ends[upto[:-1]].tolist(), ends[upto[1:]].tolist()))

    def _joined(self, cut: list[list[str]], join: Callable[[Iterable[bytes]], bytes]) -> list[bytes]:
        new = self._learn(set().union(*cut))
        out = [join(map(self.known.__getitem__, one)) for one in cut]
        self._forget_long(new)
        return out

    def _learn(self, needed: Collection[str]) -> list[str]:
        missing = [piece for piece in needed if piece not in self.known]
        if len(self.known) + len(missing) > self.remembered:
            self.known = {p: self.known[p] for p in needed if p in self.known}
        self.known.update(zip(missing, self.encode_all(missing)))
        return missing

    def _forget_long(self, new: list[str]) -> None:
        for piece in new:
            if len(piece) > LONGEST_REMEMBERED:
                del self.known[piece]
