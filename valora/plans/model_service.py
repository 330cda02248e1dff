"""The valuation model in service: storing it, and replacing it when a better one is found.

A model store is a folder.  Every model lies in a folder of its own that is never
written again, and the table ``serving`` gets one row per switch, written last.
The model in service is that of the highest number, so readers see either the old
model or the new one, and a run that fails leaves the old one in service.
"""

from __future__ import annotations

import os
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valora import spec
from valora.operators import fit, prepare, score, split
from valora.plans.valuation import save_metrics
from valora.session import checkpoint, new_work_dir
from valora.sources import feed as feed_source
from valora.sources import tables

PARAMS = spec.ModelParams()
SERVING_DDL = "number BIGINT, version STRING, model_name STRING"
SCORES_DDL = "role STRING, rows BIGINT, rmse DOUBLE, serving BOOLEAN"


def _version_path(store: str, version: str) -> str:
    return os.path.join(store, "versions", version)


def put_in_service(spark: SparkSession, store: str, version: str, model_name: str, number: int = 1) -> None:
    """Make a stored version the model in service; ``number`` must exceed those of earlier switches."""
    row = spark.createDataFrame([(number, version, model_name)], SERVING_DDL)
    row.coalesce(1).write.mode("append").parquet(os.path.join(store, "serving"))


def model_in_service(spark: SparkSession, store: str) -> tuple[int, score.LinearModel]:
    """Number of the last switch, and the model it put in service."""
    last = spark.read.schema(SERVING_DDL).parquet(os.path.join(store, "serving")).orderBy(F.desc("number"), F.desc("version")).first()
    coefficients = spark.read.parquet(os.path.join(_version_path(store, last["version"]), "coefficients"))
    return last["number"], score.load_model(coefficients, last["model_name"])


def start_store(spark: SparkSession, store: str, coefficients: DataFrame, model_name: str) -> None:
    """A new store with one model, taken from a coefficient table, in service."""
    version = uuid.uuid4().hex
    coefficients.filter(F.col("model_name") == model_name).write.parquet(os.path.join(_version_path(store, version), "coefficients"))
    put_in_service(spark, store, version, model_name)


def refresh_job(
    spark: SparkSession, listings: DataFrame, feed: DataFrame, store: str, model_name: str = "flat_value_fit", params: spec.ModelParams = PARAMS
) -> DataFrame:
    """Retrain on ``listings`` and the lines of ``feed``, and serve the new model if its test error is lower.

    Under the store, a folder of the run's own gets the rejected lines, the new
    model with its coefficients and signature, and both errors.  Returns a row
    for challenger and champion; none if there is nothing to train or test on.
    """
    number, champion = model_in_service(spark, store)
    version = uuid.uuid4().hex
    path = _version_path(store, version)
    parsed = feed_source.parse_feed(feed)
    parsed.quarantine.write.parquet(os.path.join(path, "quarantine"))
    rows = prepare.prepare_labelled(listings, keep=("listing_id",)).unionByName(prepare.prepare_labelled(parsed.rows, keep=("listing_id",)))
    sampled = split.with_sample(rows, "listing_id", params.train_fraction, params.split_seed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if {row["sample"] for row in sampled.select("sample").distinct().collect()} != {"train", "test"}:
            return spark.createDataFrame([], SCORES_DDL)
        model = fit.fit(sampled.filter("sample = 'train'"), params)
        challenger = score.LinearModel.from_rows(model_name, fit.coefficient_rows(model, model_name))
        test = sampled.filter("sample = 'test'")
        errors = [F.sqrt(F.avg(F.pow(F.col("target") - m.log_score(score.feature_cols(test)), 2))) for m in (challenger, champion)]
        tested, new, old = test.agg(F.count("*"), *errors).first()
    finally:
        sampled.unpersist()
    fit.save_model(spark, model, path, model_name)
    scores = spark.createDataFrame([("challenger", tested, new, new < old), ("champion", tested, old, not new < old)], SCORES_DDL)
    by_role = F.map_from_entries(F.collect_list(F.struct("role", "rmse"))).alias("value")
    save_metrics(scores.agg(by_role).select(F.lit("rmse").alias("metric"), "value"), os.path.join(path, "metrics"))
    if new < old:
        put_in_service(spark, store, version, model_name, number + 1)
    return scores


def refresh_valuation_model(spark: SparkSession, folder: str, champion: str = "flat_value_a") -> DataFrame:
    """Challenge the stored model ``champion`` with one trained on all listings and feed lines of ``folder``."""
    store = new_work_dir(spark, "models")
    start_store(spark, store, tables.coefficients(spark, folder), champion)
    return refresh_job(spark, tables.listings(spark, folder), tables.listing_feed(spark, folder), store)


def model_store_round_trip(spark: SparkSession, folder: str, model_name: str = "flat_value_fit") -> DataFrame:
    """Per sample, how far predictions of the stored and reloaded model and coefficient table are from the fitted model's.

    The reloaded two get their inputs by the names and types of the reloaded signature.
    """
    rows = prepare.prepare_labelled(tables.listings(spark, folder), keep=("listing_id",))
    sampled = split.with_sample(rows, "listing_id", PARAMS.train_fraction, PARAMS.split_seed).persist(StorageLevel.MEMORY_AND_DISK)
    model = fit.fit(sampled.filter("sample = 'train'"), PARAMS)
    path = new_work_dir(spark, "model")
    fit.save_model(spark, model, path, model_name)
    stored = fit.load_pipeline(path)
    table = score.load_model(spark.read.parquet(os.path.join(path, "coefficients")), model_name)
    fitted = model.transform(sampled).select("sample", *spec.CATEGORICAL_FEATURES, spec.NUMERIC_FEATURE, F.col("prediction").alias("fitted"))
    inputs = fit.conform(fitted, fit.load_signature(spark, path))
    both = stored.transform(inputs).withColumn("from_table", table.log_score(score.feature_cols(inputs)))
    differences = checkpoint(both.groupBy("sample").agg(
        F.count("*").alias("rows"), F.max(F.abs(F.col("prediction") - F.col("fitted"))).alias("model_difference"),
        F.max(F.abs(F.col("from_table") - F.col("fitted"))).alias("table_difference")))
    sampled.unpersist()
    return differences
