"""Cleaning and labelling of listing tables.

Preparation is row-local: one filter and one projection, with no shuffle.
Comparisons with literals (``area > 10`` and the like) reach the Parquet scan
as pushed filters; the cross-column rules are evaluated right above it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valora import spec
from valora.functions import labels, rules

PREPARED_COLUMNS = [
    "kitchen_area",
    "building_type",
    "object_type",
    "area",
    "price",
    "rooms_label",
    "level_group",
    "levels_group",
    "open_kitchen",
    "price_m2",
    "target",
]
UNLABELLED_COLUMNS = [
    "kitchen_area",
    "building_type",
    "object_type",
    "area",
    "rooms_label",
    "level_group",
    "levels_group",
    "open_kitchen",
]


def label_columns(df: DataFrame, profile: spec.Profile = spec.CONSISTENT) -> dict:
    """The six label expressions of listing columns under ``profile``."""
    return dict(_listing_labels(profile.name))


@lru_cache(maxsize=None)
def _listing_labels(profile_name: str) -> tuple:
    # built once per process: the expressions name columns and are reused by every plan
    profile = spec.PROFILES[profile_name]
    return tuple(labels.feature_columns(
        building_type=F.col("building_type"),
        object_type=F.col("object_type"),
        rooms=F.col("rooms"),
        level=F.col("level"),
        levels=F.col("levels"),
        kitchen_area=F.col("kitchen_area"),
        profile=profile,
    ).items())


def consistent_rows(df: DataFrame) -> DataFrame:
    """Rows passing the four consistency rules (no price used)."""
    return df.filter(
        rules.consistent_filter(F.col("area"), F.col("kitchen_area"), F.col("level"), F.col("levels"))
    )


def priced_rows(df: DataFrame, band=spec.PRICE_M2_BAND) -> DataFrame:
    """Rows passing every rule of the training table, price rules included."""
    return consistent_rows(df).filter(rules.priced_filter(F.col("price"), F.col("area"), band))


def prepare_labelled(
    df: DataFrame,
    profile: spec.Profile = spec.CONSISTENT,
    keep: Sequence[str] = ("listing_id", "ingested_at"),
    band=spec.PRICE_M2_BAND,
) -> DataFrame:
    """The training table: clean, priced rows with labels, price per m² and log target.

    ``keep`` names pass-through columns placed first (row keys, region, times).
    """
    feats = label_columns(df, profile)
    price_m2 = rules.unit_price(F.col("price"), F.col("area"))
    out = {
        "kitchen_area": F.col("kitchen_area"),
        "building_type": feats["building_type"],
        "object_type": feats["object_type"],
        "area": F.col("area"),
        "price": F.col("price"),
        "rooms_label": feats["rooms_label"],
        "level_group": feats["level_group"],
        "levels_group": feats["levels_group"],
        "open_kitchen": feats["open_kitchen"],
        "price_m2": price_m2,
        "target": F.log(price_m2),
    }
    return priced_rows(df, band).select(
        *[F.col(c) for c in keep], *[e.alias(n) for n, e in out.items()]
    )


def prepare_unlabelled(
    df: DataFrame,
    profile: spec.Profile = spec.CONSISTENT,
    keep: Sequence[str] = ("listing_id", "ingested_at", "region_code"),
) -> DataFrame:
    """Consistent rows with the model's labels, for flats whose price is unknown."""
    feats = label_columns(df, profile)
    out = {
        "kitchen_area": F.col("kitchen_area"),
        "building_type": feats["building_type"],
        "object_type": feats["object_type"],
        "area": F.col("area"),
        "rooms_label": feats["rooms_label"],
        "level_group": feats["level_group"],
        "levels_group": feats["levels_group"],
        "open_kitchen": feats["open_kitchen"],
    }
    return consistent_rows(df).select(
        *[F.col(c) for c in keep], *[e.alias(n) for n, e in out.items()]
    )


def rule_flags(df: DataFrame) -> dict:
    return rules.rule_failures(
        F.col("area"), F.col("kitchen_area"), F.col("level"), F.col("levels"), F.col("price")
    )


def rule_failure_counts(df: DataFrame) -> DataFrame:
    """How many rows break each cleaning rule, plus ``all_passed``; one pass, no shuffle of rows."""
    flags = rule_flags(df)
    any_failed = None
    for c in flags.values():
        any_failed = c if any_failed is None else (any_failed | c)
    aggs = [F.count_if(c).alias(name) for name, c in flags.items()]
    aggs.append(F.count_if(~any_failed).alias("all_passed"))
    names = list(flags) + ["all_passed"]
    stack = "stack({n}, {pairs}) as (rule, failing_rows)".format(
        n=len(names), pairs=", ".join(f"'{r}', `{r}`" for r in names)
    )
    return df.agg(*aggs).selectExpr(stack)


def quarantine(df: DataFrame, keep: Sequence[str] = ("listing_id", "ingested_at")) -> DataFrame:
    """Rows the training table drops, with the rules each one breaks, in rule order."""
    flags = rule_flags(df)
    reasons = F.filter(
        F.array(*[F.when(c, F.lit(name)) for name, c in flags.items()]), lambda x: x.isNotNull()
    )
    return df.select(*[F.col(c) for c in keep], reasons.alias("reasons")).filter(
        F.size("reasons") > 0
    )
