"""Answering stored requests: those the service missed, and all of them with a price range."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valora.operators import prepare, score
from valora.operators import requests as rq
from valora.operators.stats import with_group_percentiles
from valora.plans.requests import DEFAULT_MODEL
from valora.session import BROADCAST_ROW_LIMIT, bounded_count, checkpoint, new_work_dir, salted_join
from valora.sources import tables

RESPONSE = ["model_prediccion", "price", "error", "error_kind", "error_msg"]
LOGGED = [column.split()[0] for column in tables.RESPONSES_DDL.split(", ")]
ANSWERS_DDL = f"{tables.RESPONSES_DDL}, model_prediccion DOUBLE, price DOUBLE, error BOOLEAN, error_kind STRING, error_msg STRING"


def _small(df: DataFrame) -> DataFrame:
    """``df`` with a hint to copy it to every task, if it has few rows."""
    return df if bounded_count(df, BROADCAST_ROW_LIMIT) is None else F.broadcast(df)


def _not_in(rows: DataFrame, log: DataFrame) -> DataFrame:
    """Rows whose request_id no row of ``log`` has; null is an id like any other."""
    logged = log.select(F.col("request_id").alias("_logged"))
    return rows.join(logged, F.col("request_id").eqNullSafe(F.col("_logged")), "left_anti")


def start_answers(spark: SparkSession, store: str) -> None:
    """An empty table of answers and an empty log under ``store``."""
    spark.createDataFrame([], ANSWERS_DDL).write.parquet(os.path.join(store, "answers"))
    spark.createDataFrame([], tables.RESPONSES_DDL).write.parquet(os.path.join(store, "response_log"))


def answer_missed_job(spark: SparkSession, requests: DataFrame, log: DataFrame, store: str, model: score.LinearModel) -> DataFrame:
    """Answer every request that has no row in ``log`` or in the log under ``store``; returns this run's answers.

    Of several rows with one request_id the earliest is answered (without a time:
    last), then the one with the smallest payload.  Answers are written first and
    logged from what was written.  If a run fails in between, the next one logs
    its answers before it looks for missed requests, so none is answered twice.
    Runs on one store must follow one another.
    """
    answers_path, log_path = os.path.join(store, "answers"), os.path.join(store, "response_log")

    def whole_log() -> DataFrame:
        return log.select(*LOGGED).unionByName(spark.read.schema(tables.RESPONSES_DDL).parquet(log_path))

    def answers() -> DataFrame:
        return spark.read.schema(ANSWERS_DDL).parquet(answers_path)

    unlogged = checkpoint(_not_in(answers().select(*LOGGED), whole_log()))
    unlogged.write.mode("append").parquet(log_path)
    # Only ids are compared; payloads are read again for the few that are missing.
    missed = _small(checkpoint(_not_in(requests.select("request_id").distinct(), whole_log())).withColumnRenamed("request_id", "_missed"))
    rows = requests.join(missed, F.col("request_id").eqNullSafe(F.col("_missed")), "left_semi")
    first = F.min(F.struct(F.col("received_at").isNull().alias("undated"), "received_at", "payload", "channel")).alias("_first")
    chosen = rows.groupBy("request_id").agg(first).select("request_id", "_first.*")
    last = whole_log().agg(F.max("response_id")).first()[0] or 0
    scored = rq.score_requests(chosen, model, keep=("request_id", "channel", "received_at"))
    scored.select(
        (F.monotonically_increasing_id() + (last + 1)).alias("response_id"), "request_id", "channel", "received_at",
        F.localtimestamp().alias("answered_at"), F.lit("batch").alias("answered_by"), *RESPONSE,
    ).write.mode("append").parquet(answers_path)
    new = answers().filter(F.col("response_id") > last)
    new.select(*LOGGED).write.mode("append").parquet(log_path)
    return new.select("request_id", "received_at", *RESPONSE)


def answer_missed_requests(spark: SparkSession, folder: str, model_name: str = DEFAULT_MODEL) -> DataFrame:
    """Answers to the requests of ``folder`` that its log lacks; answers and log rows go to a new store."""
    store = new_work_dir(spark, "answers")
    start_answers(spark, store)
    model = score.load_model(tables.coefficients(spark, folder), model_name)
    return answer_missed_job(spark, tables.requests(spark, folder), tables.response_log(spark, folder), store, model)


# One in so many prices may lie below the range, and as many above it.
TAIL = 20


def residual_ranges(listings: DataFrame, model: score.LinearModel, by: list[str]) -> DataFrame:
    """Per group, ``low`` and ``high``: how far log prices stray from the model, the TAILth part left out on either side.

    Groups too small to leave out a price have no row.
    """
    rows = prepare.prepare_labelled(listings, keep=by)
    residuals = rows.select(*by, (F.col("target") - model.log_score(score.feature_cols(rows))).alias("residual"))
    groups = residuals.groupBy(*by).agg(F.count("*").alias("priced")).filter(F.col("priced") >= TAIL - 1)
    return with_group_percentiles(residuals, groups, by, "residual", {
        "low": lambda n: F.greatest(F.floor((n + 1) / TAIL), F.lit(1)) - 1,
        "high": lambda n: n - F.greatest(F.floor((n + 1) / TAIL), F.lit(1)),
    }).drop("priced")


def answer_with_range(requests: DataFrame, listings: DataFrame, model: score.LinearModel) -> DataFrame:
    """Every request's price, and the range that would hold nine in ten asking prices of its region.

    The region is that of the latest version of the listing a request names.
    Without one, or with few prices there, the range comes from all listings.
    """
    latest = F.max(F.struct("ingested_at", "region_code"))["region_code"].alias("region_code")
    regions = listings.filter("listing_id is not null").groupBy("listing_id").agg(latest)
    named = requests.filter("listing_id is not null")
    placed = salted_join(named, regions, ["listing_id"], "left", key_source=named.select("listing_id")) \
        .unionByName(requests.filter("listing_id is null").withColumn("region_code", F.lit(None).cast("int")))
    anywhere = residual_ranges(listings, model, []).first()
    own = _small(residual_ranges(listings, model, ["region_code"]).filter("region_code is not null"))
    answered = rq.score_requests(placed, model, keep=("request_id", "received_at", "region_code")).join(own, "region_code", "left")

    def end(name: str) -> Column:
        stray = F.coalesce(F.col(name), F.lit(anywhere[name] if anywhere else None).cast("double"))
        return (F.col("price") * F.exp(stray)).alias(f"price_{name}")

    return answered.select("request_id", "received_at", "model_prediccion", "price", end("low"), end("high"), "error")


def answer_requests_with_range(spark: SparkSession, folder: str, model_name: str = DEFAULT_MODEL) -> DataFrame:
    """Every request of ``folder`` answered with a price and its range, written as a table and read back."""
    model = score.load_model(tables.coefficients(spark, folder), model_name)
    path = new_work_dir(spark, "price-ranges")
    answer_with_range(tables.requests(spark, folder), tables.listings(spark, folder), model).write.parquet(path)
    return spark.read.parquet(path)
