"""Label expressions for the six categorical features.

All builders accept integer or double columns.  Whole-valued doubles act as
integers, so a floor sent as ``5.0`` gets the same label as ``5``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from valora import spec


def _whole(c: Column) -> Column:
    return c == F.floor(c)


def number_text(c: Column) -> Column:
    """Render a number the way a label shows it: ``5`` for 5.0, ``7.5`` for 7.5."""
    whole = F.when(_whole(c) & (F.abs(c) < F.lit(1e15)), c.cast("bigint").cast("string"))
    return F.coalesce(whole, c.cast("string"))


def rooms_label(rooms: Column) -> Column:
    """Room-count label; fractional or unknown counts (null included) are unknown."""
    expr = F.when(_whole(rooms) & (rooms == -1), spec.ROOM_LABELS[-1])
    expr = expr.when(_whole(rooms) & (rooms > spec.ROOMS_MANY_FROM), spec.ROOMS_MANY_LABEL)
    for code, label in spec.ROOM_LABELS.items():
        if code != -1:
            expr = expr.when(rooms == code, label)
    return expr.otherwise(spec.UNKNOWN_LABEL)


def floor_group(floor: Column) -> Column:
    """Bin a floor number (or a building height) into its floor group label."""
    expr = F.when(floor == 0, spec.GROUND_FLOOR_LABEL).when(
        floor > spec.SKYSCRAPER_FROM, spec.SKYSCRAPER_LABEL
    )
    for low, high, label in spec.FLOOR_BINS:
        expr = expr.when(floor.between(low, high), label)
    return expr.otherwise(F.concat(F.lit(spec.FLOOR_FALLBACK_PREFIX), number_text(floor)))


def market_label(code: Column) -> Column:
    expr = None
    for value, label in spec.MARKET_LABELS.items():
        expr = F.when(code == value, label) if expr is None else expr.when(code == value, label)
    return expr.otherwise(spec.MARKET_DEFAULT)


def material_label(code: Column, default: str = spec.MATERIAL_DEFAULT) -> Column:
    expr = None
    for value, label in spec.MATERIAL_LABELS.items():
        expr = F.when(code == value, label) if expr is None else expr.when(code == value, label)
    return expr.otherwise(default)


def open_kitchen(kitchen_area: Column) -> Column:
    return F.when(kitchen_area == 0, spec.OPEN_KITCHEN_YES).otherwise(spec.OPEN_KITCHEN_NO)


def code_labels(building_type: Column, object_type: Column, profile: spec.Profile = spec.CONSISTENT):
    """Labels of the two code columns under a profile, as (building_type, object_type)."""

    def recode(kind: str, c: Column) -> Column:
        return market_label(c) if kind == "market" else material_label(c, profile.material_default)

    return recode(profile.building_type, building_type), recode(profile.object_type, object_type)


def feature_columns(
    *,
    building_type: Column,
    object_type: Column,
    rooms: Column,
    level: Column,
    levels: Column,
    kitchen_area: Column,
    profile: spec.Profile = spec.CONSISTENT,
) -> dict[str, Column]:
    """The six categorical labels, named as the model expects them."""
    bt, ot = code_labels(building_type, object_type, profile)
    return {
        "building_type": bt,
        "object_type": ot,
        "rooms_label": rooms_label(rooms),
        "level_group": floor_group(level),
        "levels_group": floor_group(levels),
        "open_kitchen": open_kitchen(kitchen_area),
    }
