"""Entry points that write: responses, end-to-end training and scoring, feed ingestion."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.conftest import table_dir
from valora.operators import fit
from valora.plans import feed, requests, training
from valora.sources import tables


def test_score_request_files(spark, scratch_dir):
    folder = table_dir("sf0.001")
    out = os.path.join(scratch_dir, "responses")
    requests.score_request_files(
        spark, os.path.join(folder, "price_requests.parquet"), os.path.join(folder, "model_coefficients.parquet"), out
    )
    written = spark.read.parquet(out)
    assert written.count() == tables.requests(spark, folder).count()
    assert written.columns == ["request_id", "received_at", "model_prediccion", "price", "error", "error_kind", "error_msg"]


def test_train_then_score_job(spark, scratch_dir):
    folder = table_dir("sf0.001")
    training.train_then_score_job(
        spark, os.path.join(folder, "flat_listings.parquet"), os.path.join(folder, "price_requests.parquet"), scratch_dir
    )
    responses = spark.read.parquet(os.path.join(scratch_dir, "responses"))
    assert responses.count() == tables.requests(spark, folder).count()
    priced = responses.filter(~F.col("error"))
    assert priced.filter((F.col("price") <= 0) | F.isnan("price")).count() == 0
    assert os.path.isdir(os.path.join(scratch_dir, "metrics")) and os.path.isdir(os.path.join(scratch_dir, "model", "pipeline"))


def test_ingest_job_writes_rows_and_quarantine(spark, scratch_dir):
    folder = table_dir("sf0.001")
    feed.ingest_job(spark, os.path.join(folder, "listing_feed.parquet"), scratch_dir)
    rows = spark.read.parquet(os.path.join(scratch_dir, "listings")).count()
    quarantined = spark.read.parquet(os.path.join(scratch_dir, "quarantine")).count()
    assert rows == feed.ingest_listing_feed(spark, folder).count()
    assert quarantined == feed.feed_line_quarantine(spark, folder).count()


def test_conform_casts_by_signature(spark):
    # made-up model inputs with the kitchen area sent as text
    df = spark.createDataFrame(
        [("ladrillo", "mercado_secundario", "tres habitaciones", "planta 5", "de 10 a 15 plantas", "no", "6.5", 7)],
        "building_type string, object_type string, rooms_label string, level_group string, levels_group string, "
        "open_kitchen string, kitchen_area string, request_id int",
    )
    out = fit.conform(df, fit.DEFAULT_SIGNATURE)
    assert dict(out.dtypes)["kitchen_area"] == "double" and out.first()["kitchen_area"] == 6.5
    assert out.columns[-1] == "request_id"
