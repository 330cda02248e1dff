"""Time arithmetic on wall-clock timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_SECONDS = 86400
_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def micros_between(later: Column, earlier: Column) -> Column:
    """Exact microseconds from ``earlier`` to ``later``."""
    # Differences of unzoned timestamps know no clock changes, unlike timestamp_diff.
    gap = later - earlier
    days, hours, minutes, seconds = (F.extract(F.lit(part), gap) for part in ("DAY", "HOUR", "MINUTE", "SECOND"))
    whole = ((days.cast("bigint") * 24 + hours) * 60 + minutes) * 60_000_000
    return whole + (seconds * 1_000_000).cast("bigint")


def seconds_between(later: Column, earlier: Column) -> Column:
    return micros_between(later, earlier) / 1_000_000


def whole_days_between(later: Column, earlier: Column) -> Column:
    """Whole days from ``earlier`` to ``later``, rounded down."""
    return F.floor(micros_between(later, earlier) / (DAY_SECONDS * 1_000_000)).cast("int")


def epoch_micros(ts: Column) -> Column:
    return micros_between(ts, F.expr(_EPOCH))


def epoch_seconds(ts: Column) -> Column:
    return micros_between(ts, F.expr(_EPOCH)) / 1_000_000
