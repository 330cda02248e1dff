"""Drawing documents whose words resemble those of a target collection.

Features are single words and pairs of neighbouring words, hashed into buckets.
A bucket that is more frequent in the target than in the corpus gains, a
document weighs as much as its features gain on average, and documents are drawn
without replacement in proportion to the exponential of their weights: each
weight gets a random addition that its doc_id fixes, and the highest sums win.

For the corpus counts, texts are cut into lines.  A line that occurs a million
times is split into words once and its counts are multiplied; only the pairs
that span two lines are counted document by document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from valora.llm.common import checkpoint, text_or_empty
from valora.sources.tables import read_table

BUCKETS = 10_000
MIN_WORDS = 20
SHARE = 25
SEED = 7

# Words are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z count as a-z.
_CLEANED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
_CLEANED_LINES = _CLEANED[:10] + b"\n" + _CLEANED[11:]

BUCKET_DDL = "bucket INT, n BIGINT"


def feature_hashes(text: bytes) -> list[int]:
    """Checksums of all words of a UTF-8 text, then of all pairs of neighbours, joined by a space."""
    words = text.translate(_CLEANED).split()
    single = list(map(crc32, words))
    # A checksum can be continued: the pair's goes on from that of its first word and a space.
    return single + list(map(crc32, words[1:], map(crc32, repeat(b" "), single)))


def border_hashes(text: bytes) -> list[int]:
    """Checksums of the pairs whose two words stand in different lines."""
    lines = [line for line in text.translate(_CLEANED_LINES).split(b"\n") if not line.isspace() and line]
    ends = [line.rsplit(None, 1)[-1] for line in lines[:-1]]
    return [crc32(line.split(None, 1)[0], crc32(end + b" ")) for end, line in zip(ends, lines[1:])]


def buckets_of(hashes: list[int]) -> np.ndarray:
    return np.array(hashes, np.int64) % BUCKETS


def _sent(counts: np.ndarray) -> pa.RecordBatch:
    used = np.flatnonzero(counts)
    return pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(counts[used])], ["bucket", "n"])


def _count_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bucket counts of a task's lines (line, n), each taken ``n`` times."""
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        # Hashes are packed line by line: as Python numbers those of a batch would take ten times the memory.
        found = [buckets_of(feature_hashes(line.as_py())) for line in batch.column(0)]
        times = np.repeat(batch.column(1).to_numpy(), list(map(len, found)))
        total += np.bincount(np.concatenate([[], *found]).astype(np.int64), times, BUCKETS).astype(np.int64)
    yield _sent(total)


def _count_borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for text in batch.column(0):
            np.add.at(total, buckets_of(border_hashes(text.as_py())), 1)
    yield _sent(total)


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of the column ``text`` fall into each bucket; null texts have none.

    Every task sends at most one row per bucket, and BUCKETS numbers reach the driver.
    """
    raw = texts.select(text_or_empty().alias("text"))
    lines = raw.select(F.explode(F.split("text", "\n")).alias("line")).filter("line != ''").groupBy("line").agg(F.count("*").alias("n"))
    within = lines.select(F.col("line").cast("binary"), "n").mapInArrow(_count_lines, BUCKET_DDL)
    between = raw.filter(F.contains("text", F.lit("\n"))).select(F.col("text").cast("binary")).mapInArrow(_count_borders, BUCKET_DDL)
    counts = np.zeros(BUCKETS, np.int64)
    for row in within.union(between).groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's smoothed shares in the target and in the corpus, rounded down."""
    in_corpus, in_target = int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log(float(t + 1) * (in_corpus + BUCKETS) / (float(s + 1) * (in_target + BUCKETS))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gain: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the floored mean gain of the features (none: 0)."""

    @F.arrow_udf("struct<n_words: bigint, n_features: bigint, weight: bigint>")
    def weight(texts: pa.Array) -> pa.Array:
        found = [(len(hashes), gain[buckets_of(hashes)].sum()) for hashes in (feature_hashes(text.as_py()) for text in texts)]
        sizes, sums = np.array(found, np.int64).reshape(-1, 2).T
        means = sums // np.maximum(sizes, 1)
        return pa.StructArray.from_arrays([pa.array((sizes + 1) // 2), pa.array(sizes), pa.array(means)], ["n_words", "n_features", "weight"])

    return docs.select("doc_id", weight(text_or_empty().cast("binary")).alias("_weight")).select("doc_id", "_weight.*")


def draw(weighed: DataFrame, share: int = SHARE, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """Add ``score`` and ``rank``: 1 for the highest score, null for documents that are not drawn.

    ``share`` percent of the documents with at least ``min_words`` words are
    drawn; equal scores go by doc_id.  Scores are whole numbers within a few ten
    thousand, and their random part spreads any group of documents over thousands
    of them, so they number the documents without sorting all of them in one task.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") + F.lit(0.5)) / F.lit(4294967296.0)
    scored = checkpoint(weighed.withColumn("score", F.col("weight") + F.floor(F.lit(-1000.0) * F.log(-F.log(chance)))))
    able = F.col("n_words") >= min_words
    per_score = scored.filter(able).groupBy("score").agg(F.count("*").alias("_n"))
    upto = F.sum("_n").over(Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, 0))
    drawn = F.floor(F.lit(share) * F.sum("_n").over(Window.partitionBy()) / 100)
    places = checkpoint(per_score.select("score", (upto - F.col("_n")).alias("_before"), drawn.alias("_drawn")).filter("_before < _drawn"))
    placed = scored.join(F.broadcast(places), "score", "left")
    chosen = able & F.col("_before").isNotNull()
    rank = F.col("_before") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    ranked = placed.filter(chosen).withColumn("rank", F.when(rank <= F.col("_drawn"), rank))
    rest = placed.filter(~chosen).withColumn("rank", F.lit(None).cast("bigint"))
    return ranked.unionByName(rest).select(*scored.columns, "rank")


def resample(docs: DataFrame, target: DataFrame, share: int = SHARE) -> DataFrame:
    """Weight, score and rank of every row of ``docs`` (``doc_id``, ``text``) for a ``target`` (``text``).

    Null and empty texts weigh 0 and are never drawn.  Repeated rows count and
    are drawn each on their own.  An empty target favours rare words; an empty
    corpus gives no rows.
    """
    return draw(weigh(docs, gains(bucket_counts(docs), bucket_counts(target))), share)


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a quarter of the documents by their likeness to the benchmark texts."""
    drawn = resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank", "n_words")
