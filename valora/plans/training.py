"""Training jobs: split, vocabulary, feature vectors, elastic-net fit, stored model and drift."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valora import spec
from valora.functions import labels as L
from valora.functions import rules
from valora.operators import encode, fit, prepare, score, split
from valora.operators import requests as rq
from valora.plans.listing_sql import PRICED_LISTINGS_CTE, SAMPLED_TRAINING_ROWS_CTE
from valora.plans.requests import REQUEST_INPUTS_CTE
from valora.session import checkpoint
from valora.sources import listing_csv, tables

PARAMS = spec.ModelParams()


def _prepared(spark, folder, profile="consistent", keep=("listing_id", "ingested_at")):
    return prepare.prepare_labelled(tables.listings(spark, folder), spec.PROFILES[profile], keep=keep)


def _with_sample(df, params=PARAMS):
    return split.with_sample(df, "listing_id", params.train_fraction, params.split_seed)


def train_test_split(spark: SparkSession, folder: str, fraction: float = 0.7, seed: int = 42) -> DataFrame:
    """Every training row with its sample; all versions of a listing share one sample."""
    rows = _prepared(spark, folder)
    return rows.select("listing_id", "ingested_at", split.sample_label(F.col("listing_id"), fraction, seed).alias("sample"))


def _train_rows(spark, folder, profile="consistent"):
    return _with_sample(_prepared(spark, folder, profile)).filter(F.col("sample") == "train")


def category_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Label vocabulary and index of each categorical feature, learned on the training sample."""
    return encode.vocabulary(_train_rows(spark, folder)).select("feature", "label", "label_count", "idx")


def one_hot_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Non-zero entries of every training-table row's feature vector."""
    enc = encode.Encoding.from_vocabulary(encode.vocabulary(_train_rows(spark, folder)))
    return encode.one_hot_entries(_prepared(spark, folder), enc)


def fit_model(train: DataFrame, params: spec.ModelParams = PARAMS):
    """Fit on ``train``, cached for the indexer and regression passes and released after."""
    cached = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return fit.fit(cached, params)
    finally:
        cached.unpersist()


def elastic_net_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Fitted weight of every vector slot, and the intercept at position -1."""
    model = fit_model(_train_rows(spark, folder))
    b, w = fit.weights(model)
    rows = [(-1, b)] + [(i, x) for i, x in enumerate(w)]
    return spark.createDataFrame(rows, "position INT, coefficient DOUBLE")


def _train_and_evaluate(spark, rows: DataFrame, params=PARAMS, model_name="flat_value_fit"):
    """Fit on the train sample of prepared ``rows``; return (pipeline, coefficient model, metrics).

    The prepared rows are computed once and cached for the fit and the
    evaluation; the small metrics table is checkpointed before the cache is
    released.
    """
    sampled = _with_sample(rows, params).persist(StorageLevel.MEMORY_AND_DISK)
    model = fit.fit(sampled.filter(F.col("sample") == "train"), params)
    linear = score.LinearModel.from_rows(model_name, fit.coefficient_rows(model, model_name))
    scored = sampled.withColumn("prediction", linear.log_score(score.feature_cols(sampled)))
    metrics = checkpoint(fit.rmse_by_sample(scored))
    sampled.unpersist()
    return model, linear, metrics


def train_valuation_model(spark: SparkSession, folder: str, profile: str = "consistent") -> DataFrame:
    """Train on listings and report (sample, rows, rmse) on the log scale for train and test."""
    _, _, metrics = _train_and_evaluate(spark, _prepared(spark, folder, profile))
    return metrics


def train_model_as_trained(spark: SparkSession, folder: str) -> DataFrame:
    """Training on the as_trained profile (swapped recodes), for comparison with the consistent profile."""
    return train_valuation_model(spark, folder, profile="as_trained")


def save_model_coefficients(spark: SparkSession, folder: str, model_name: str = "flat_value_fit") -> DataFrame:
    """The model fitted on the train sample, as a portable coefficient table."""
    model = fit_model(_train_rows(spark, folder))
    return fit.coefficient_table(spark, model, model_name)


def training_job(
    spark: SparkSession,
    listings_path: str,
    metrics_path: str,
    model_path: str,
    input_format: str = "parquet",
    model_name: str = "flat_value_fit",
    params: spec.ModelParams = PARAMS,
) -> DataFrame:
    """The whole training job: read, prepare once, split, fit, evaluate, write metrics and model.

    Listings are read with the declared schema; with ``input_format="csv"``
    a ``;``-separated file is bound by header name and bad cells become null;
    with ``"listing_files"`` every file may order its columns in its own way.
    Rows without a listing id are split by a hash of the whole row.
    Returns the metrics rows (sample, rows, rmse).
    """
    from valora.plans.valuation import save_metrics

    readers = {
        "csv": listing_csv.read_listings_csv,
        "listing_files": listing_csv.read_listing_files,
        "parquet": tables.read_listings_tolerant,
    }
    raw = readers[input_format](spark, listings_path)
    prepared = prepare.prepare_labelled(split.with_row_key(raw))
    model, _, metrics = _train_and_evaluate(spark, prepared, params, model_name)
    rmse_map = F.map_from_entries(F.collect_list(F.struct("sample", "rmse")))
    save_metrics(metrics.groupBy().agg(rmse_map.alias("value")).select(F.lit("rmse").alias("metric"), "value"), metrics_path)
    fit.save_model(spark, model, model_path, model_name)
    return metrics


def train_then_score_requests(spark: SparkSession, folder: str, model_name: str = "flat_value_fit") -> DataFrame:
    """Train on listings, then answer every stored request with the freshly trained model."""
    _, linear, _ = _train_and_evaluate(spark, _prepared(spark, folder), PARAMS, model_name)
    return rq.score_requests(tables.requests(spark, folder), linear)


def train_then_score_job(
    spark: SparkSession, listings_path: str, requests_path: str, out_dir: str, model_name: str = "flat_value_fit"
) -> None:
    """End-to-end job: train (writing metrics and model under ``out_dir``), then write the responses."""
    training_job(spark, listings_path, os.path.join(out_dir, "metrics"), os.path.join(out_dir, "model"), model_name=model_name)
    model = score.load_model(spark.read.parquet(os.path.join(out_dir, "model", "coefficients")), model_name)
    reqs = spark.read.schema(tables.REQUESTS_DDL).parquet(requests_path)
    rq.score_requests(reqs, model).write.mode("overwrite").parquet(os.path.join(out_dir, "responses"))


def _request_label_pairs(spark, folder):
    inputs = rq.model_inputs(tables.requests(spark, folder), keep=("received_at",))
    return inputs


def request_category_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per month and feature, the share of valid requests with a label outside the training vocabulary."""
    enc = encode.Encoding.from_vocabulary(encode.vocabulary(_train_rows(spark, folder)))
    inputs = _request_label_pairs(spark, folder).withColumn("month", F.date_format("received_at", "yyyy-MM"))
    unseen = {
        f: ~F.coalesce(F.col(f).isin(enc.labels[f]) if enc.labels[f] else F.lit(False), F.lit(False))
        for f in spec.CATEGORICAL_FEATURES
    }
    pairs = ", ".join(f"'{f}', `_u_{f}`" for f in spec.CATEGORICAL_FEATURES)
    return (
        inputs.select("month", *[unseen[f].alias(f"_u_{f}") for f in spec.CATEGORICAL_FEATURES])
        .selectExpr("month", f"stack({len(spec.CATEGORICAL_FEATURES)}, {pairs}) AS (feature, unseen)")
        .groupBy("month", "feature")
        .agg(F.count("*").alias("requests"), F.count_if("unseen").alias("unseen"))
        .withColumn("unseen_share", F.col("unseen") / F.col("requests"))
    )


def population_stability_index(spark: SparkSession, folder: str, floor: float = 0.000001) -> DataFrame:
    """PSI of each feature's label mix: valid requests against the training sample."""
    expected = encode.label_pairs(_train_rows(spark, folder)).withColumn("side", F.lit("e"))
    actual = encode.label_pairs(_request_label_pairs(spark, folder)).withColumn("side", F.lit("a"))
    counts = expected.unionByName(actual).groupBy("feature", "label").agg(
        F.count_if(F.col("side") == "e").alias("e_n"), F.count_if(F.col("side") == "a").alias("a_n")
    )
    from pyspark.sql import Window

    w = Window.partitionBy("feature")
    shares = counts.select(
        "feature",
        "label",
        F.try_divide("e_n", F.sum("e_n").over(w)).alias("e"),
        F.try_divide("a_n", F.sum("a_n").over(w)).alias("a"),
    ).select(
        "feature",
        F.when(F.coalesce(F.col("e"), F.lit(0.0)) == 0, F.lit(floor)).otherwise(F.col("e")).alias("e"),
        F.when(F.coalesce(F.col("a"), F.lit(0.0)) == 0, F.lit(floor)).otherwise(F.col("a")).alias("a"),
    )
    return shares.groupBy("feature").agg(
        F.count("*").cast("int").alias("labels"),
        F.sum((F.col("a") - F.col("e")) * F.log(F.col("a") / F.col("e"))).alias("psi"),
    )


def _scoring_labels_of_listing(profile=spec.CONSISTENT):
    """Labels the request path gives a listing's raw values (numbers as doubles)."""
    return L.feature_columns(
        building_type=F.col("building_type").cast("double"),
        object_type=F.col("object_type").cast("double"),
        rooms=F.col("rooms").cast("double"),
        level=F.col("level").cast("double"),
        levels=F.col("levels").cast("double"),
        kitchen_area=F.col("kitchen_area"),
        profile=profile,
    )


def feature_parity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per profile and feature: training rows whose training label differs from the scoring label."""
    raw = prepare.priced_rows(tables.listings(spark, folder))
    scoring = _scoring_labels_of_listing()
    aggs = []
    for pname in ("consistent", "as_trained"):
        train_labels = prepare.label_columns(raw, spec.PROFILES[pname])
        for f in spec.CATEGORICAL_FEATURES:
            aggs.append(F.count_if(~train_labels[f].eqNullSafe(scoring[f])).alias(f"{pname}|{f}"))
    summary = raw.agg(F.count("*").alias("rows"), *aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(p).alias("profile"), F.lit(f).alias("feature"), F.col("rows"), F.col(f"`{p}|{f}`").alias("mismatches")
            )
            for p in ("consistent", "as_trained")
            for f in spec.CATEGORICAL_FEATURES
        ]
    )
    return summary.select(F.inline(entries))


def validation_parity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-tabulation of 'preparation keeps the row' against 'request validation accepts its values'."""
    df = tables.listings(spark, folder).filter(
        F.col("area").isNotNull() & F.col("kitchen_area").isNotNull() & F.col("level").isNotNull() & F.col("levels").isNotNull()
    )
    kept = rules.consistent(F.col("area"), F.col("kitchen_area"), F.col("level"), F.col("levels"))
    area, kitchen = F.col("area"), F.col("kitchen_area")
    level, levels = F.col("level").cast("double"), F.col("levels").cast("double")
    accepted = F.coalesce(
        rules.area_ok(area) & rules.is_finite(area) & rules.kitchen_ok(kitchen, area) & rules.is_finite(kitchen)
        & rules.floor_ok(level, levels),
        F.lit(False),
    )
    return df.groupBy(kept.alias("kept"), accepted.alias("accepted")).agg(F.count("*").alias("rows"))


# --- SQL statements of the results -------------------------------------------------

TRAIN_TEST_SPLIT_SQL = f"""
WITH {SAMPLED_TRAINING_ROWS_CTE}
SELECT listing_id, ingested_at, sample FROM sampled_rows
"""

_VOCAB_CTE = f"""{SAMPLED_TRAINING_ROWS_CTE},
train_labels AS (
  SELECT 'building_type' AS feature, building_type AS label FROM sampled_rows WHERE sample = 'train'
  UNION ALL SELECT 'object_type', object_type FROM sampled_rows WHERE sample = 'train'
  UNION ALL SELECT 'rooms_label', rooms_label FROM sampled_rows WHERE sample = 'train'
  UNION ALL SELECT 'level_group', level_group FROM sampled_rows WHERE sample = 'train'
  UNION ALL SELECT 'levels_group', levels_group FROM sampled_rows WHERE sample = 'train'
  UNION ALL SELECT 'open_kitchen', open_kitchen FROM sampled_rows WHERE sample = 'train'
),
vocab AS (
  SELECT feature, label, count(*) AS label_count,
         CAST(row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, label) - 1 AS INTEGER) AS idx
  FROM train_labels WHERE label IS NOT NULL GROUP BY feature, label
)"""

CATEGORY_VOCABULARY_SQL = f"""
WITH {_VOCAB_CTE}
SELECT feature, label, label_count, idx FROM vocab
"""

ONE_HOT_FEATURE_VECTORS_SQL = f"""
WITH {_VOCAB_CTE},
feature_order(feature, ord) AS (VALUES ('building_type', 0), ('object_type', 1), ('rooms_label', 2),
  ('level_group', 3), ('levels_group', 4), ('open_kitchen', 5)),
blocks AS (
  SELECT o.feature, o.ord, count(v.label) AS k FROM feature_order o
  LEFT JOIN vocab v ON v.feature = o.feature GROUP BY o.feature, o.ord
),
offsets AS (
  SELECT feature, k, sum(k + 1) OVER (ORDER BY ord) - (k + 1) AS off,
         sum(k + 1) OVER () + 1 AS size
  FROM blocks
),
row_labels AS (
  SELECT listing_id, ingested_at, 'building_type' AS feature, building_type AS label FROM training_rows
  UNION ALL SELECT listing_id, ingested_at, 'object_type', object_type FROM training_rows
  UNION ALL SELECT listing_id, ingested_at, 'rooms_label', rooms_label FROM training_rows
  UNION ALL SELECT listing_id, ingested_at, 'level_group', level_group FROM training_rows
  UNION ALL SELECT listing_id, ingested_at, 'levels_group', levels_group FROM training_rows
  UNION ALL SELECT listing_id, ingested_at, 'open_kitchen', open_kitchen FROM training_rows
)
SELECT r.listing_id, r.ingested_at, CAST(o.off + coalesce(v.idx, o.k) AS INTEGER) AS position,
       1.0::DOUBLE AS value, CAST(o.size AS INTEGER) AS size
FROM row_labels r JOIN offsets o ON o.feature = r.feature
LEFT JOIN vocab v ON v.feature = r.feature AND v.label = r.label
UNION ALL
SELECT t.listing_id, t.ingested_at, CAST((SELECT max(size) FROM offsets) - 1 AS INTEGER),
       t.kitchen_area, CAST((SELECT max(size) FROM offsets) AS INTEGER)
FROM training_rows t WHERE t.kitchen_area <> 0
"""

REQUEST_CATEGORY_DRIFT_SQL = f"""
WITH {_VOCAB_CTE}, {REQUEST_INPUTS_CTE},
req_labels AS (
  SELECT strftime(received_at, '%Y-%m') AS month, 'building_type' AS feature, building_type AS label FROM inputs WHERE error_kind IS NULL
  UNION ALL SELECT strftime(received_at, '%Y-%m'), 'object_type', object_type FROM inputs WHERE error_kind IS NULL
  UNION ALL SELECT strftime(received_at, '%Y-%m'), 'rooms_label', rooms_label FROM inputs WHERE error_kind IS NULL
  UNION ALL SELECT strftime(received_at, '%Y-%m'), 'level_group', level_group FROM inputs WHERE error_kind IS NULL
  UNION ALL SELECT strftime(received_at, '%Y-%m'), 'levels_group', levels_group FROM inputs WHERE error_kind IS NULL
  UNION ALL SELECT strftime(received_at, '%Y-%m'), 'open_kitchen', open_kitchen FROM inputs WHERE error_kind IS NULL
)
SELECT r.month, r.feature, count(*) AS requests, count(*) FILTER (WHERE v.label IS NULL) AS unseen,
       (count(*) FILTER (WHERE v.label IS NULL)) / count(*) AS unseen_share
FROM req_labels r LEFT JOIN vocab v ON v.feature = r.feature AND v.label = r.label
GROUP BY r.month, r.feature
"""

POPULATION_STABILITY_INDEX_SQL = f"""
WITH {_VOCAB_CTE}, {REQUEST_INPUTS_CTE},
req_labels AS (
  SELECT 'building_type' AS feature, building_type AS label FROM inputs WHERE error_kind IS NULL
  UNION ALL SELECT 'object_type', object_type FROM inputs WHERE error_kind IS NULL
  UNION ALL SELECT 'rooms_label', rooms_label FROM inputs WHERE error_kind IS NULL
  UNION ALL SELECT 'level_group', level_group FROM inputs WHERE error_kind IS NULL
  UNION ALL SELECT 'levels_group', levels_group FROM inputs WHERE error_kind IS NULL
  UNION ALL SELECT 'open_kitchen', open_kitchen FROM inputs WHERE error_kind IS NULL
),
e AS (SELECT feature, label, count(*) AS n FROM train_labels GROUP BY ALL),
a AS (SELECT feature, label, count(*) AS n FROM req_labels GROUP BY ALL),
u AS (
  SELECT coalesce(e.feature, a.feature) AS feature, coalesce(e.label, a.label) AS label,
         coalesce(e.n, 0) AS e_n, coalesce(a.n, 0) AS a_n
  FROM e FULL OUTER JOIN a ON e.feature = a.feature AND e.label IS NOT DISTINCT FROM a.label
),
s AS (
  SELECT feature, e_n / sum(e_n) OVER (PARTITION BY feature) AS e, a_n / sum(a_n) OVER (PARTITION BY feature) AS a
  FROM u
),
f AS (
  SELECT feature, CASE WHEN coalesce(e, 0) = 0 THEN 0.000001 ELSE e END AS e,
         CASE WHEN coalesce(a, 0) = 0 THEN 0.000001 ELSE a END AS a FROM s
)
SELECT feature, CAST(count(*) AS INTEGER) AS labels, sum((a - e) * ln(a / e)) AS psi FROM f GROUP BY feature
"""

VALIDATION_PARITY_CHECK_SQL = """
SELECT coalesce(isfinite(area) AND isfinite(kitchen_area) AND area > 10 AND kitchen_area >= 0
                AND kitchen_area < area AND level <= levels, false) AS kept,
       coalesce(isfinite(area) AND area > 10 AND isfinite(kitchen_area) AND kitchen_area >= 0
                AND kitchen_area < area AND level <= levels, false) AS accepted,
       count(*) AS rows
FROM flat_listings
WHERE area IS NOT NULL AND kitchen_area IS NOT NULL AND level IS NOT NULL AND levels IS NOT NULL
GROUP BY 1, 2
"""

FEATURE_PARITY_CHECK_SQL = f"""
WITH {PRICED_LISTINGS_CTE},
scoring AS (
  SELECT material AS s_building_type, market AS s_object_type, rooms_label AS s_rooms_label,
         level_group AS s_level_group, levels_group AS s_levels_group, open_kitchen AS s_open_kitchen,
         material, market, bt_market, ot_material, rooms_label, level_group, levels_group, open_kitchen
  FROM priced_listings
),
per_profile AS (
  SELECT 'consistent' AS profile, material AS building_type, market AS object_type, * EXCLUDE (material, market, bt_market, ot_material)
  FROM scoring
  UNION ALL
  SELECT 'as_trained', bt_market, ot_material, * EXCLUDE (material, market, bt_market, ot_material)
  FROM scoring
)
SELECT profile, feature, count(*) AS rows, count(*) FILTER (WHERE mismatch) AS mismatches FROM (
  SELECT profile, 'building_type' AS feature, building_type IS DISTINCT FROM s_building_type AS mismatch FROM per_profile
  UNION ALL SELECT profile, 'object_type', object_type IS DISTINCT FROM s_object_type FROM per_profile
  UNION ALL SELECT profile, 'rooms_label', rooms_label IS DISTINCT FROM s_rooms_label FROM per_profile
  UNION ALL SELECT profile, 'level_group', level_group IS DISTINCT FROM s_level_group FROM per_profile
  UNION ALL SELECT profile, 'levels_group', levels_group IS DISTINCT FROM s_levels_group FROM per_profile
  UNION ALL SELECT profile, 'open_kitchen', open_kitchen IS DISTINCT FROM s_open_kitchen FROM per_profile
) GROUP BY profile, feature
"""
