"""Token ids on disk: one compressed frame per document, sharing a trained dictionary.

A store is a folder of three Parquet tables that any Spark-readable file system
can hold.  ``blocks`` has rows of consecutive documents: their frames one after
the other, an index of offsets, and the hash of the dictionary they need.
``dictionary`` has that dictionary.  ``shards`` says how many ids lie before
each shard.  A short document is read by decompressing its own frame only.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from string import punctuation
from struct import pack

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from valora.llm.common import text_or_empty
from valora.llm.vocabulary import LATIN_WORD, PieceIds, tokenizer_path
from valora.session import new_work_dir
from valora.sources.tables import read_table

END_ID = 1
# The dictionary is trained on this many documents, those with the lowest hashes,
# and on at most this many ids of each.
SAMPLE_DOCUMENTS = 1000
SAMPLE_IDS = 4096
DICTIONARY_BYTES = 64 << 10
BLOCK_BYTES = 4 << 20
BLOCK_DOCUMENTS = 4096
LEVEL = 3

BLOCK = pa.schema([
    ("shard", pa.int32()), ("first_doc", pa.int64()), ("last_doc", pa.int64()), ("start", pa.int64()),
    ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int64())),
    ("counts", pa.list_(pa.int64())), ("dictionary_hash", pa.string()), ("frames", pa.binary()),
])
BLOCK_DDL = ("shard INT, first_doc BIGINT, last_doc BIGINT, start BIGINT, n_tokens BIGINT, doc_ids ARRAY<BIGINT>, "
             "offsets ARRAY<BIGINT>, counts ARRAY<BIGINT>, dictionary_hash STRING, frames BINARY")


# What the vocabulary never splits, if it is in lower case: a word of Latin letters, or signs.
_UNSPLIT = re.compile(f"{LATIN_WORD}|^[{re.escape(punctuation)}]+$")


@lru_cache(2)
def id_bytes(path: str) -> PieceIds:
    """Encodes texts with the ``tokenizers`` library into little-endian 32-bit ids.

    New pieces that the vocabulary leaves whole skip its normalising and splitting.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer, normalizers, pre_tokenizers

    whole, ready = Tokenizer.from_file(path), Tokenizer.from_file(path)
    ready.normalizer = normalizers.Sequence([])
    ready.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    for library in (whole, ready):
        library.no_truncation()
        library.no_padding()

    suffix, names = ready.model.end_of_word_suffix, whole.get_vocab()
    final = np.zeros(max(names.values()) + 1, bool)
    final[[i for name, i in names.items() if name.endswith(suffix)]] = True

    def encode_words(new: list[str]) -> Iterator[bytes]:
        # Words are encoded as one text and told apart by the ids that end a word.
        for at in range(0, len(new), 100):
            ids = np.array(ready.encode_batch_fast([" ".join(new[at : at + 100])], add_special_tokens=False)[0].ids, "<u4")
            stops, raw = [0, *(4 * np.flatnonzero(final[ids]) + 4).tolist()], ids.tobytes()
            yield from (raw[a:b] for a, b in zip(stops, stops[1:]))

    def encode_others(missing: list[str]) -> Iterator[bytes]:
        for one in whole.encode_batch_fast(missing, add_special_tokens=False):
            ids = one.ids
            yield pack(f"<{len(ids)}I", *ids)

    def encode_pieces(missing: list[str]) -> Iterator[bytes]:
        unsplit = [piece == piece.lower() and _UNSPLIT.match(piece) for piece in missing]
        words = encode_words([piece for piece, alone in zip(missing, unsplit) if alone])
        others = encode_others([piece for piece, alone in zip(missing, unsplit) if not alone])
        return (next(words if alone else others) for alone in unsplit)

    return PieceIds(encode_pieces)


def each_serialised(texts: pa.Array, path: str, end_id: int = END_ID) -> Iterator[bytes]:
    end = np.array([end_id], "<u4").tobytes()
    return (ids.tobytes() + end for ids in id_bytes(path).of_column(texts))


def serialise(texts: list[str | None], path: str, end_id: int = END_ID) -> list[bytes]:
    return list(each_serialised(pa.array(texts, pa.string()), path, end_id))


def train_dictionary(samples: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """A shared dictionary; the samples themselves where there are too few to train on."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def _shared(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


def write_store(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode ``text`` of all ``docs`` and write a new store at ``path``, in ascending doc_id order."""
    spark = docs.sparkSession
    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    # Ids are chosen first, so that no more than the sample's texts, cut to what is used, leave their executors.
    chosen = slim.filter("text != ''").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS)
    sample = slim.select("doc_id", F.substring("text", 1, 16 * SAMPLE_IDS).alias("text")).join(F.broadcast(chosen.distinct()), "doc_id", "left_semi")
    texts = [row["text"] for row in sample.orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(SAMPLE_DOCUMENTS).toLocalIterator()]
    dictionary = train_dictionary([ids[: 4 * SAMPLE_IDS] for ids in serialise(texts, tokenizer, end_id)])
    known_as = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(known_as, bytearray(dictionary))], "dictionary_hash STRING, content BINARY") \
        .coalesce(1).write.parquet(os.path.join(path, "dictionary"))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=_shared(dictionary))
        start = 0
        ids, offsets, counts, frames, size = [], [0], [], [], 0

        def block() -> pa.RecordBatch:
            row = [shard, ids[0], ids[-1], start, sum(counts), ids, offsets, counts, known_as, b"".join(frames)]
            return pa.RecordBatch.from_arrays([pa.array([v], t.type) for v, t in zip(row, BLOCK)], schema=BLOCK)

        for batch in batches:
            for doc_id, raw in zip(batch.column(0).to_pylist(), each_serialised(batch.column(1), tokenizer, end_id)):
                frame = compressor.compress(raw)
                ids.append(doc_id)
                counts.append(len(raw) // 4)
                frames.append(frame)
                size += len(frame)
                offsets.append(size)
                if size >= BLOCK_BYTES or len(ids) >= BLOCK_DOCUMENTS:
                    yield block()
                    start += sum(counts)
                    ids, offsets, counts, frames, size = [], [0], [], [], 0
        if ids:
            yield block()

    ordered = slim.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(blocks, BLOCK_DDL).write.parquet(os.path.join(path, "blocks"))
    stored = spark.read.parquet(os.path.join(path, "blocks"))
    # One row per shard; each shard is the output of one task.
    shards = stored.groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens"))
    upto = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards.withColumn("before", F.coalesce(F.sum("n_tokens").over(upto), F.lit(0))) \
        .coalesce(1).write.parquet(os.path.join(path, "shards"))


def read_store(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before), ``n_tokens`` and ``ids`` (little-endian 32-bit).

    With ``doc_ids``, only the blocks that may hold them are read and only their frames decompressed.
    """
    stored = spark.read.parquet(os.path.join(path, "dictionary")).first()
    dictionary, known_as = bytes(stored["content"]), stored["dictionary_hash"]
    if hashlib.sha256(dictionary).hexdigest() != known_as:
        raise ValueError(f"the dictionary of {path} is damaged")
    wanted = None if doc_ids is None else set(doc_ids)
    shards = spark.read.parquet(os.path.join(path, "shards")).select("shard", "before")
    blocks = spark.read.parquet(os.path.join(path, "blocks"))
    if wanted is not None:
        blocks = blocks.filter(F.exists(F.array(*map(F.lit, sorted(wanted))),
                                        lambda i: i.between(F.col("first_doc"), F.col("last_doc"))))
    placed = blocks.join(F.broadcast(shards), "shard").withColumn("start", F.col("start") + F.col("before"))
    columns = ["start", "doc_ids", "offsets", "counts", "dictionary_hash", "frames"]
    out = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = zstandard.ZstdDecompressor(dict_data=_shared(dictionary))
        for batch in batches:
            for block in range(batch.num_rows):
                start, ids, offsets, counts, needs, frames = (batch.column(c)[block].as_py() for c in range(6))
                if needs != known_as:
                    raise ValueError(f"a block needs dictionary {needs}, the store has {known_as}")
                starts = start + np.cumsum([0, *counts])
                chosen = [i for i, doc in enumerate(ids) if wanted is None or doc in wanted]
                for at in range(0, len(chosen), 1024):
                    rows = [(ids[i], int(starts[i]), counts[i], reader.decompress(frames[offsets[i] : offsets[i + 1]]))
                            for i in chosen[at : at + 1024]]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows), out)], schema=out)

    return placed.select(*columns).mapInArrow(documents, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY")


def stored_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents to a new token store and report each as read back from it.

    A null text is a document with only the end id.  Repeated doc_ids are all
    stored, ordered by text.
    """
    path = new_work_dir(spark, "token-store")
    write_store(read_table(spark, folder, "documents"), path, tokenizer_path(tokenizers))
    return read_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
