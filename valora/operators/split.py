"""Reproducible train/test assignment by listing.

A listing's sample depends only on its id and a seed: the first 8 hex digits
of ``md5('<seed>:<listing_id>')`` modulo 10000 against the train fraction.
Every version of a listing lands in the same sample, reruns agree, and the
assignment is independent of partitioning or cluster size.  No sort or
shuffle is needed, unlike ``randomSplit``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 10000


def hashed(key: Column, seed: int = 42) -> Column:
    """A whole number from 0 to 2^32 - 1 that key and seed alone decide."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def bucket(key: Column, seed: int = 42) -> Column:
    return hashed(key, seed) % BUCKETS


def is_train(key: Column, fraction: float = 0.7, seed: int = 42) -> Column:
    return bucket(key, seed) < int(round(fraction * BUCKETS))


def sample_label(key: Column, fraction: float = 0.7, seed: int = 42) -> Column:
    return F.when(is_train(key, fraction, seed), "train").otherwise("test")


def with_sample(df: DataFrame, key: str = "listing_id", fraction: float = 0.7, seed: int = 42) -> DataFrame:
    return df.withColumn("sample", sample_label(F.col(key), fraction, seed))


def with_row_key(df: DataFrame, key: str = "listing_id") -> DataFrame:
    """``df`` with null keys replaced by a hash of the whole row, so that rows without one can be split.

    Equal rows get equal keys and share a sample.
    """
    return df.withColumn(key, F.coalesce(F.col(key), F.xxhash64(*[F.col(c) for c in df.columns])))


def keep_fraction(key: Column, fraction: float, seed: int) -> Column:
    """Bernoulli choice with probability ``fraction`` decided by key and seed alone.

    It is independent of the train/test split, so a sample holds both.
    """
    return bucket(F.concat(F.lit("keep:"), key.cast("string")), seed) < int(round(fraction * BUCKETS))
