"""Exact group quantiles that never gather a whole group into one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, which a hot group (a region holding a third of all rows)
cannot afford.  Here each group's target ranks are located by histogram
refinement instead:

1. one aggregation gives every group's count, minimum and maximum: a bracket
   that holds all its target ranks;
2. while a bracket holds more than ``max_bracket_rows`` rows, one pass counts
   its rows in ``buckets`` equal-width buckets (a partial aggregation; only the
   small histogram is shuffled), and the buckets that hold target ranks become
   the new brackets;
3. the final brackets, each at most ``max_bracket_rows`` rows or a single
   repeated value, are ranked exactly with a window.

All percentiles of a group share these passes, and ranks in one bracket share
its rows.  The result equals the exact percentile with linear interpolation
between the two neighbouring order statistics.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valora.session import bounded_count, checkpoint

MAX_BRACKET_ROWS = 50_000
BUCKETS = 1024


def _key_match(keys, left: str, right: str) -> Column:
    if not keys:
        return F.lit(True)
    return reduce(lambda a, b: a & b, [F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}")) for k in keys])


# A percentile from 0 to 1, or a function from a group's number of values to a position among them, counted from 0.
Place = float | Callable[[Column], Column]


def _position(p: Place) -> Column:
    return p(F.col("_n")).cast("double") if callable(p) else F.lit(float(p)) * (F.col("_n") - 1)


def _ranks_within(before: Column, count: Column) -> Column:
    """Target ranks among ``count`` rows after the first ``before`` ones, counted from there."""
    inside = F.filter("_ranks", lambda r: (before <= r["at"]) & (r["at"] < before + count))
    return F.transform(inside, lambda r: F.struct(r["rank"].alias("rank"), (r["at"] - before).alias("at")))


def group_percentiles(
    df: DataFrame,
    keys: list[str],
    value: str,
    wanted: dict[str, Place],
    max_bracket_rows: int = MAX_BRACKET_ROWS,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Exact percentiles of ``value`` per group of ``keys`` (null keys form their own group).

    ``wanted`` maps result columns to percentiles or positions (see ``Place``).  Nulls and NaNs of
    ``value`` are ignored, and groups without other values are left out; the
    other values must be finite (bucket widths are computed from each group's
    range).  Returns ``keys`` and the columns of ``wanted``.
    """
    base = (
        # A generator keeps the filter from computing the value again.
        df.select(*keys, F.explode(F.array(F.col(value).cast("double"))).alias("_v"))
        .filter(F.col("_v").isNotNull() & ~F.isnan("_v"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    stats = base.groupBy(*keys).agg(F.count("*").alias("_n"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    ranks = F.array_distinct(F.array(*[end(_position(p)).cast("long") for p in wanted.values() for end in (F.floor, F.ceil)]))
    brackets = checkpoint(stats.filter("_n > 0").select(
        *keys, "_n", F.transform(ranks, lambda r: F.struct(r.alias("rank"), r.alias("at"))).alias("_ranks"), "_lo", "_hi",
        F.col("_n").alias("_cnt")))

    def rows_of(some: DataFrame) -> DataFrame:
        """Every value inside a bracket, with that bracket."""
        inside = F.col("b._v").between(F.col("t._lo"), F.col("t._hi"))
        return base.alias("b").join(some.alias("t"), _key_match(keys, "b", "t")).filter(inside).select(
            *[F.col(f"t.{k}").alias(k) for k in keys], "t._n", "t._ranks", "t._lo", "t._hi", "b._v")

    # The ends of a bracket always fall into different buckets, so every round narrows it.
    while True:
        open_ = (F.col("_cnt") > max_bracket_rows) & (F.col("_lo") < F.col("_hi"))
        big = brackets.filter(open_)
        if bounded_count(big, 0) is not None:
            break
        # Halved, so that the width of a range over all doubles stays finite.
        place = (F.col("_v") / 2 - F.col("_lo") / 2) / (F.col("_hi") / 2 - F.col("_lo") / 2)
        bucket = F.least(F.lit(buckets - 1), F.floor(place * buckets)).cast("int")
        counts = rows_of(big).groupBy(*keys, "_n", "_ranks", "_lo", "_hi", bucket.alias("_bucket")).agg(
            F.count("*").alias("_cnt"), F.min("_v").alias("_least"), F.max("_v").alias("_most"))
        earlier = Window.partitionBy(*keys, "_lo", "_hi").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
        before = F.coalesce(F.sum("_cnt").over(earlier), F.lit(0))
        chosen = counts.withColumn("_before", before).withColumn("_ranks", _ranks_within(F.col("_before"), F.col("_cnt"))) \
            .filter(F.size("_ranks") > 0).select(*keys, "_n", "_ranks", F.col("_least").alias("_lo"), F.col("_most").alias("_hi"), "_cnt")
        brackets = checkpoint(brackets.filter(~open_).unionByName(chosen))

    settled = brackets.filter("_lo = _hi").select(*keys, "_n", F.explode("_ranks.rank").alias("_rank"), F.col("_lo").alias("_x"))
    place = F.row_number().over(Window.partitionBy(*keys, "_lo", "_hi").orderBy("_v")) - 1
    ranked = rows_of(brackets.filter("_lo < _hi")).withColumn("_ranks", _ranks_within(place.cast("long"), F.lit(1))) \
        .select(*keys, "_n", F.explode("_ranks.rank").alias("_rank"), F.col("_v").alias("_x"))

    def percentile(p: Place) -> Column:
        at = _position(p)
        low = F.max(F.when(F.col("_rank") == F.floor(at), F.col("_x")))
        high = F.max(F.when(F.col("_rank") == F.ceil(at), F.col("_x")))
        return low + F.max(at - F.floor(at)) * (high - low)

    found = settled.unionByName(ranked).groupBy(*keys).agg(*[percentile(p).alias(name) for name, p in wanted.items()])
    result = checkpoint(found)
    base.unpersist()
    return result


def with_group_percentiles(df: DataFrame, summary: DataFrame, keys: list[str], value: str, wanted: dict[str, Place]) -> DataFrame:
    """Join exact percentiles of ``value`` onto a per-group summary (null-safe on keys)."""
    found = group_percentiles(df, keys, value, wanted)
    return summary.alias("s").join(found.alias("q"), _key_match(keys, "s", "q"), "left").select("s.*", *[F.col(f"q.{name}") for name in wanted])
