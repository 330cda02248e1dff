"""Validation, feature building and scoring of JSON valuation requests.

Every request gets exactly one answer: a price, or the first check it fails.
The checks run in order - malformed, missing keys, non-numeric values, then
the three value rules shared with listing preparation - as one chain of
conditional expressions.  The whole path is a narrow projection: no shuffle,
no join and no Python per row.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valora import spec
from valora.functions import labels, rules
from valora.functions import requests as jr
from valora.operators.score import LinearModel


def parse_requests(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Add the parsed request fields (``_rq_*`` columns) next to the input columns.

    The payload is parsed once per row.  The derived fields are produced by a
    one-element generator over that parse, which the optimizer does not push
    filters through, so later filters on them never inline (and repeat) the
    JSON parsing.
    """
    v = F.col("_rq_v")
    fields = F.struct(
        jr.is_object(v).alias("_rq_well_formed"),
        *[jr.has_key(v, k).alias(f"_rq_has_{k}") for k in spec.REQUIRED_KEYS],
        *[jr.is_number(v, k).alias(f"_rq_isnum_{k}") for k in spec.REQUIRED_KEYS],
        *[jr.number(v, k).alias(f"_rq_{k}") for k in spec.REQUIRED_KEYS],
    )
    parsed = df.withColumn("_rq_v", jr.parse(F.col(payload)))
    return parsed.select(*df.columns, F.inline(F.array(fields)))


def missing_keys() -> Column:
    """Absent required keys in message order; null for malformed requests."""
    absent = F.array(*[F.when(~F.col(f"_rq_has_{k}"), F.lit(k)) for k in spec.REQUIRED_KEYS])
    return F.when(F.col("_rq_well_formed"), F.filter(absent, lambda x: x.isNotNull()))


def missing_message(missing: Column) -> Column:
    return F.when(
        F.size(missing) > 0, F.concat(F.lit(spec.MISSING_KEYS_PREFIX), F.array_join(missing, ", "))
    )


def _all_numbers() -> Column:
    c = F.lit(True)
    for k in spec.NUMERIC_KEYS:
        c = c & F.col(f"_rq_isnum_{k}")
    return c


def _complete() -> Column:
    c = F.col("_rq_well_formed")
    for k in spec.REQUIRED_KEYS:
        c = c & F.col(f"_rq_has_{k}")
    return c


def value_error() -> Column:
    """The first value rule a numeric request breaks, as (kind, message); nulls when all hold."""
    area, kitchen = F.col("_rq_area"), F.col("_rq_kitchen_area")
    level, levels = F.col("_rq_level"), F.col("_rq_levels")
    kind = (
        F.when(~F.coalesce(rules.area_ok(area) & rules.is_finite(area), F.lit(False)), "area")
        .when(~F.coalesce(rules.kitchen_ok(kitchen, area) & rules.is_finite(kitchen), F.lit(False)), "kitchen")
        .when(
            ~F.coalesce(rules.floor_ok(level, levels) & rules.is_finite(level) & rules.is_finite(levels), F.lit(False)),
            "floor",
        )
    )
    return kind


_MESSAGES = {"area": spec.MSG_AREA, "kitchen": spec.MSG_KITCHEN, "floor": spec.MSG_FLOOR}


def _message_of(kind: Column) -> Column:
    expr = None
    for k, msg in _MESSAGES.items():
        expr = F.when(kind == k, msg) if expr is None else expr.when(kind == k, msg)
    return expr


def error_kind() -> Column:
    """First failing check: malformed, missing_keys, bad_type, area, kitchen, floor; null when valid."""
    return (
        F.when(~F.col("_rq_well_formed"), "malformed")
        .when(~_complete(), "missing_keys")
        .when(~_all_numbers(), "bad_type")
        .otherwise(value_error())
    )


def error_message(kind: Column) -> Column:
    return (
        F.when(kind == "malformed", spec.MSG_MALFORMED)
        .when(kind == "missing_keys", missing_message(missing_keys()))
        .when(kind == "bad_type", spec.MSG_BAD_TYPE)
        .otherwise(_message_of(kind))
    )


def request_features(profile: spec.Profile = spec.CONSISTENT) -> dict:
    """The six labels and kitchen area of a parsed request, with the listing definitions."""
    return dict(_request_features(profile.name))


@lru_cache(maxsize=None)
def _request_features(profile_name: str) -> tuple:
    # built once per process: the expressions name columns and are reused by every plan
    profile = spec.PROFILES[profile_name]
    feats = labels.feature_columns(
        building_type=F.col("_rq_building_type"),
        object_type=F.col("_rq_object_type"),
        rooms=F.col("_rq_rooms"),
        level=F.col("_rq_level"),
        levels=F.col("_rq_levels"),
        kitchen_area=F.col("_rq_kitchen_area"),
        profile=profile,
    )
    feats[spec.NUMERIC_FEATURE] = F.col("_rq_kitchen_area")
    return tuple(feats.items())


def check_keys(df: DataFrame, keep=("request_id", "received_at")) -> DataFrame:
    parsed = parse_requests(df)
    missing = missing_keys()
    return parsed.select(
        *keep,
        F.col("_rq_well_formed").alias("well_formed"),
        missing.alias("missing_keys"),
        missing_message(missing).alias("message"),
    )


def validate_values(df: DataFrame, keep=("request_id", "received_at")) -> DataFrame:
    parsed = parse_requests(df).filter(_complete() & _all_numbers())
    kind = value_error()
    return parsed.select(*keep, kind.isNull().alias("valid"), _message_of(kind).alias("error_msg"))


def model_inputs(df: DataFrame, keep=("request_id", "received_at"), profile=spec.CONSISTENT) -> DataFrame:
    parsed = parse_requests(df).filter(error_kind().isNull())
    feats = request_features(profile)
    return parsed.select(*keep, *[feats[f].alias(f) for f in spec.CATEGORICAL_FEATURES + [spec.NUMERIC_FEATURE]])


def score_requests(df: DataFrame, model: LinearModel, keep=("request_id", "received_at")) -> DataFrame:
    """One response per request: prices on success, the first failed check otherwise."""
    parsed = parse_requests(df).withColumn("_rq_kind", error_kind())
    kind = F.col("_rq_kind")
    unit = F.exp(model.log_score(request_features()))
    ok = kind.isNull()
    return parsed.select(
        *keep,
        F.when(ok, unit).alias("model_prediccion"),
        F.when(ok, unit * F.col("_rq_area")).alias("price"),
        (~ok).alias("error"),
        kind.alias("error_kind"),
        error_message(kind).alias("error_msg"),
    )


def envelope(responses: DataFrame, keep=("request_id", "received_at")) -> DataFrame:
    """The four-field JSON document of each response, null fields written as JSON null."""
    doc = F.to_json(
        F.struct("model_prediccion", "price", "error", "error_msg"), {"ignoreNullFields": "false"}
    )
    return responses.select(*keep, doc.alias("response"))
