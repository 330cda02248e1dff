"""Byte-pair encoding and decoding with a given vocabulary.

Merges are found with a segment tree over the ranks of adjacent pairs: the root
holds the lowest rank, the way down from it leads to its leftmost place, and a
merge changes three leaves.  A word of n symbols takes n log n steps, however
long it is; short words are merged many at a time.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valora.llm.common import text_or_empty
from valora.llm.vocabulary import PieceIds, tokenizer_path
from valora.sources.tables import read_table

NO_RANK = 1 << 60
# Pieces of text whose ids one Python worker remembers.
REMEMBERED = 300_000


def byte_letters() -> list[str]:
    """The printable character that stands for each byte: itself, or the next free one from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


def merge_pairs(symbols: list[int], ranks: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Merge adjacent symbols, lowest rank first and leftmost among equals, until no pair has a rank.

    ``ranks`` maps a pair of ids to (rank, id of the merged symbol).
    """
    n = len(symbols)
    if n < 2:
        return symbols
    ids = [*symbols, -1]
    after, before = list(range(1, n + 2)), list(range(-1, n))
    width = 1 << (n - 2).bit_length() if n > 2 else 1
    none = (NO_RANK, -1)
    tree = [NO_RANK] * (2 * width)
    tree[width : width + n - 1] = [ranks.get(pair, none)[0] for pair in zip(symbols, symbols[1:])]
    for node in range(width - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    def put(place: int, rank: int) -> None:
        node = place + width
        tree[node] = rank
        while node > 1:
            other = tree[node ^ 1]
            node >>= 1
            low = rank if rank < other else other
            if tree[node] == low:
                return
            tree[node] = rank = low

    while (lowest := tree[1]) < NO_RANK:
        node = 1
        while node < width:
            node *= 2
            if tree[node] != lowest:
                node += 1
        left = node - width
        right = after[left]
        ids[left] = ranks[ids[left], ids[right]][1]
        following = after[left] = after[right]
        before[following] = left
        if right < n - 1:
            put(right, NO_RANK)
        put(left, ranks.get((ids[left], ids[following]), none)[0] if following < n else NO_RANK)
        if (previous := before[left]) >= 0:
            put(previous, ranks.get((ids[previous], ids[left]), none)[0])
    out, at = [], 0
    while at < n:
        out.append(ids[at])
        at = after[at]
    return out


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<i4").tobytes()


class PairRanks:
    """Ranks of pairs of ids, for whole arrays of pairs."""

    def __init__(self, ranks: dict[tuple[int, int], tuple[int, int]]):
        pairs = np.array([(a << 32 | b, rank, merged) for (a, b), (rank, merged) in ranks.items()], np.int64).reshape(-1, 3)
        pairs = pairs[np.argsort(pairs[:, 0])]
        self.keys, self.rank = np.append(pairs[:, 0], np.int64(1 << 62)), np.append(pairs[:, 1], NO_RANK)
        self.merged = np.zeros(len(pairs) and pairs[:, 1].max() + 1, np.int64)
        self.merged[pairs[:, 1]] = pairs[:, 2]

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left << 32 | right
        found = np.searchsorted(self.keys, wanted)
        return np.where(self.keys[found] == wanted, self.rank[found], NO_RANK)


def merge_words(symbols: np.ndarray, ranks: PairRanks) -> tuple[np.ndarray, np.ndarray]:
    """``merge_pairs`` for many short words at once, one segment tree per row.

    Rows of ``symbols`` begin with -1, hold a word each and end with at least one
    -1; their length is a power of two.  Returns the merged rows and which places
    still hold a symbol.
    """
    n, width = symbols.shape
    ids, held = symbols.copy(), symbols >= 0
    after = np.tile(np.arange(1, width + 1), (n, 1))
    before = np.tile(np.arange(-1, width - 1), (n, 1))
    tree = np.full((n, 2 * width), NO_RANK)
    tree[:, width:-1] = ranks(ids[:, :-1], ids[:, 1:])
    for node in range(width - 1, 0, -1):
        tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])
    while len(rows := np.flatnonzero(tree[:, 1] < NO_RANK)):
        lowest = tree[rows, 1]
        node = np.ones(len(rows), np.int64)
        while node[0] < width:
            node = 2 * node + (tree[rows, 2 * node] != lowest)
        left = node - width
        right = after[rows, left]
        following, previous = after[rows, right], before[rows, left]
        ids[rows, left] = ranks.merged[lowest]
        after[rows, left], before[rows, following] = following, left
        held[rows, right] = False
        nodes = np.stack([right, left, previous]) + width
        tree[rows, nodes[0]] = NO_RANK
        tree[rows, nodes[1]] = ranks(ids[rows, left], ids[rows, following])
        tree[rows, nodes[2]] = ranks(ids[rows, previous], ids[rows, left])
        while nodes[0, 0] > 1:
            nodes >>= 1
            tree[rows, nodes] = np.minimum(tree[rows, 2 * nodes], tree[rows, 2 * nodes + 1])
    return ids, held


class WordVocabulary:
    """The parts of a word-level BPE vocabulary file that encoding and decoding need."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        model = stored["model"]
        vocabulary, self.end = model["vocab"], model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.strings = {i: s for s, i in [*vocabulary.items(), *self.special.items()]}
        self.ranks = {
            (vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b]) for rank, (a, b) in enumerate(model["merges"])
        }
        letters = byte_letters()
        self.inner = np.array([vocabulary[c] for c in letters])
        self.last = np.array([vocabulary[c + self.end] for c in letters])
        self.pair_ranks = PairRanks(self.ranks)
        split = next(p for p in stored["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.word = regex.compile(split["pattern"]["Regex"])
        self.reserved = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.pieces = PieceIds(self.encode_pieces, remembered=REMEMBERED)

    def encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Ids of each word as 32-bit integers, words of similar length together."""
        raw = [word.encode() for word in words]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        ends = np.cumsum(sizes)
        stream = np.frombuffer(b"".join(raw), np.uint8)
        symbols = self.inner[stream]
        symbols[ends - 1] = self.last[stream[ends - 1]]
        out: dict[str, bytes] = {}
        least = 0
        for width in (8, 16, 32, 64):
            chosen = np.flatnonzero((sizes > least) & (sizes <= width - 2))
            least = width - 2
            for part in np.array_split(chosen, len(chosen) // 20_000 + 1):
                rows = np.full((len(part), width), -1)
                inside = np.arange(width - 1) < sizes[part, None]
                rows[:, 1:][inside] = symbols[((ends - sizes)[part, None] + np.arange(width - 1))[inside]]
                ids, held = merge_words(rows, self.pair_ranks)
                merged, upto = ids[held].astype("<i4").tobytes(), (4 * np.cumsum(held.sum(axis=1))).tolist()
                out.update((words[w], merged[a:b]) for w, a, b in zip(part.tolist(), [0, *upto], upto))
        for w in np.flatnonzero(sizes > least).tolist():
            out[words[w]] = packed(merge_pairs(symbols[ends[w] - sizes[w] : ends[w]].tolist(), self.ranks))
        return out

    def split_piece(self, piece: str) -> list[str | bytes]:
        """Words of a text without white space; names of reserved tokens give their packed ids."""
        out: list[str | bytes] = []
        for part in self.reserved.split(piece) if "<|" in piece else [piece]:
            if part in self.special:
                out.append(packed([self.special[part]]))
                continue
            # Lower case letter by letter: the last sigma of a word is like any other.
            plain = part.lower() if part.isascii() else unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            out += self.word.findall(plain)
        return out

    def encode_pieces(self, missing: list[str]) -> Iterator[bytes]:
        cut = [self.split_piece(piece) for piece in missing]
        known = self.encode_words(list({word for words in cut for word in words if isinstance(word, str)}))
        for words in cut:
            yield b"".join([known[word] if isinstance(word, str) else word for word in words])

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Ids of each whole text as 32-bit integers."""
        return self.pieces.of_texts(texts, b"".join)

    def decode(self, ids: list[int]) -> str:
        """Token strings joined by spaces, as the vocabulary names no decoder."""
        return " ".join(map(self.strings.__getitem__, ids))


@lru_cache(2)
def vocabulary(path: str) -> WordVocabulary:
    return WordVocabulary(path)


def encoded_texts(texts: pa.Array, path: str) -> pa.ListArray:
    encoded = vocabulary(path).encode(text.as_py() for text in texts)
    offsets = np.cumsum([0, *map(len, encoded)]) // 4
    return pa.ListArray.from_arrays(offsets.astype("i4"), np.frombuffer(b"".join(encoded), "<i4"))


def decoded_ids(arrays: pa.ListArray, path: str) -> pa.Array:
    ids, offsets, own = arrays.values.to_numpy(), arrays.offsets.to_pylist(), vocabulary(path)
    return pa.array((own.decode(ids[a:b].tolist()) for a, b in zip(offsets, offsets[1:])), pa.string(), size=len(arrays))


def encode(text: Column, path: str) -> Column:
    """Token ids of the whole text, ``array<int>``; empty for a null or empty text."""

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        return encoded_texts(texts, path)

    return ids(text)


def decode(ids: Column, path: str) -> Column:
    """The text that an array of token ids stands for; empty for null."""

    @F.arrow_udf("string")
    def text(arrays: pa.Array) -> pa.Array:
        return decoded_ids(arrays, path)

    return text(F.coalesce(ids, F.array().cast("array<int>")))


def encode_documents(docs: DataFrame, path: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep``, token ids, and the text decoded from them, one row per row of ``docs``.

    Both directions share a Python worker, so that a task holds the vocabulary once.
    """

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def there_and_back(texts: pa.Array) -> pa.Array:
        ids = encoded_texts(texts, path)
        return pa.StructArray.from_arrays([ids, decoded_ids(ids, path)], ["ids", "decoded"])

    return docs.select(*keep, there_and_back(text_or_empty()).alias("_both")).select(*keep, "_both.ids", "_both.decoded")


def token_digests(encoded: DataFrame) -> DataFrame:
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document.

    Repeated rows come back repeated; a null text counts as empty.
    """
    return token_digests(encode_documents(read_table(spark, folder, "documents"), tokenizer_path(tokenizers)))
