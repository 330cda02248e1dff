"""Predicates of the listing rules, shared by cleaning and request validation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from valora import spec

_INF = float("inf")


def is_finite(c: Column) -> Column:
    """True for a non-null number that is neither NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(_INF))


def area_ok(area: Column) -> Column:
    return area > spec.MIN_AREA


def kitchen_ok(kitchen_area: Column, area: Column) -> Column:
    return (kitchen_area >= 0) & (kitchen_area < area)


def floor_ok(level: Column, levels: Column) -> Column:
    return level <= levels


def consistent_filter(area: Column, kitchen_area: Column, level: Column, levels: Column) -> Column:
    """The four consistency rules as a plain conjunction, for filters.

    A filter drops rows whose predicate is null, so no null guard is needed,
    and the simple comparisons (``area > 10``, ``kitchen_area >= 0``, not-null
    checks) reach the Parquet scan as pushed filters.
    """
    return (
        is_finite(area) & is_finite(kitchen_area) & is_finite(level) & is_finite(levels)
        & area_ok(area) & (kitchen_area >= 0) & (kitchen_area < area) & floor_ok(level, levels)
    )


def priced_filter(price: Column, area: Column, band=spec.PRICE_M2_BAND) -> Column:
    """Price rules as a plain conjunction, for filters."""
    return (price > 0) & in_price_band(unit_price(price, area), band)


def consistent(area: Column, kitchen_area: Column, level: Column, levels: Column) -> Column:
    """The four consistency rules; false (never null) when a value is missing or not finite."""
    present = is_finite(area) & is_finite(kitchen_area) & is_finite(level) & is_finite(levels)
    return F.coalesce(
        present & area_ok(area) & kitchen_ok(kitchen_area, area) & floor_ok(level, levels),
        F.lit(False),
    )


def unit_price(price: Column, area: Column) -> Column:
    return F.try_divide(price.cast("double"), area)


def in_price_band(price_m2: Column, band=spec.PRICE_M2_BAND) -> Column:
    return price_m2.between(band[0], band[1])


def priced(price: Column, area: Column, band=spec.PRICE_M2_BAND) -> Column:
    """Price rules of the training table: a positive price inside the unit-price band."""
    return F.coalesce((price > 0) & in_price_band(unit_price(price, area), band), F.lit(False))


def rule_failures(
    area: Column,
    kitchen_area: Column,
    level: Column,
    levels: Column,
    price: Column,
    band=spec.PRICE_M2_BAND,
) -> dict[str, Column]:
    """One boolean per cleaning rule, true when the row breaks it.

    Apart from ``missing_value`` and ``positive_price``, a rule whose inputs are
    null or not finite is not counted as broken.
    """
    fa, fk, fl, fls = is_finite(area), is_finite(kitchen_area), is_finite(level), is_finite(levels)
    ratio = unit_price(price, area)
    return {
        "missing_value": ~(fa & fk & fl & fls),
        "min_area": fa & (area <= spec.MIN_AREA),
        "kitchen_fits": fa & fk & (kitchen_area >= area),
        "floor_in_building": fl & fls & (level > levels),
        "kitchen_non_negative": fk & (kitchen_area < 0),
        "positive_price": price.isNull() | (price <= 0),
        "unit_price_band": F.coalesce(
            (price > 0) & fa & (area > 0) & ((ratio < band[0]) | (ratio > band[1])), F.lit(False)
        ),
    }
