"""Helpers shared by the corpus operators: word patterns, null-safe keys, size-checked lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valora.session import checkpoint, salted_join

# A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"

# Largest serialised size a table may have to be sent whole to every executor.
BROADCAST_BYTES = 8 << 20


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def null_safe_key(column: str) -> Column:
    """A string that is equal for equal values and has a value of its own for null."""
    value = F.col(column).cast("string")
    return F.when(value.isNull(), F.lit("-")).otherwise(F.concat(F.lit("+"), value))


def serialised_bytes(df: DataFrame) -> int:
    """Size of ``df`` as JSON, counted by the executors."""
    size = F.sum(F.octet_length(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))
    return df.agg(size.alias("n")).first()["n"] or 0


def lookup(big: DataFrame, small: DataFrame, keys: list[str], limit: int = BROADCAST_BYTES) -> DataFrame:
    """Left-join ``small`` (one row per key, never-null keys) to ``big``.

    ``small`` is broadcast when its measured size is within ``limit`` bytes.
    Above it the join shuffles, and keys with very many rows are salted.
    """
    if serialised_bytes(small) <= limit:
        return big.join(F.broadcast(small), keys, "left")
    return salted_join(big, small, keys, "left")


__all__ = ["WORD", "SPACE", "BROADCAST_BYTES", "text_or_empty", "null_safe_key", "lookup", "checkpoint"]
