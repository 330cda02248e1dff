"""Streaming jobs: final output equals the batch job, and a restart neither loses nor repeats rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, table_dir
from valora.operators import score
from valora.plans import feed as FJ
from valora.plans import listings as LJ
from valora.plans import requests as RJ
from valora.sources import feed as feed_source
from valora.sources import tables
from valora.streaming import io
from valora.streaming import jobs as SJ

FOLDER = "sf0.01"


def _same(a, b):
    assert_same_rows(a.toPandas(), b.toPandas())


def test_request_stream_equals_batch(spark):
    f = table_dir(FOLDER)
    _same(SJ.score_request_stream(spark, f), RJ.score_request_table(spark, f))


def test_request_dedupe_one_per_id(spark):
    f = table_dir(FOLDER)
    out = SJ.stream_request_dedupe(spark, f)
    ids = tables.requests(spark, f).select("request_id").distinct().count()
    assert out.count() == ids == out.select("request_id").distinct().count()


def test_hourly_outcomes(spark):
    f = table_dir(FOLDER)
    got = SJ.stream_hourly_request_outcomes(spark, f)
    expected = (
        RJ.score_request_table(spark, f)
        .groupBy(F.date_trunc("HOUR", "received_at").alias("window_start"), F.coalesce("error_kind", F.lit("ok")).alias("outcome"))
        .agg(F.count("*").alias("responses"))
    )
    _same(got, expected)


def test_listing_state_equals_latest_versions(spark):
    f = table_dir(FOLDER)
    got = SJ.stream_latest_listing_state(spark, f)
    expected = LJ.latest_listing_versions(spark, f).drop("versions", "total_rows")
    _same(got, expected)


def test_arrivals(spark):
    f = table_dir(FOLDER)
    got = SJ.stream_listing_arrivals_by_region(spark, f)
    expected = tables.listings(spark, f).groupBy("region_code", F.to_date("ingested_at").alias("day")).agg(
        F.count("*").alias("rows"), F.count_distinct("listing_id").alias("listings")
    )
    _same(got, expected)


def test_feed_streams_equal_batch(spark):
    f = table_dir(FOLDER)
    _same(SJ.stream_listing_feed_ingest(spark, f), FJ.ingest_listing_feed(spark, f))
    training = SJ.incremental_prepare_from_feed(spark, f)
    rows = FJ.ingest_listing_feed(spark, f).withColumn("ingested_at", F.col("received_at"))
    from valora.operators import prepare
    _same(training, prepare.prepare_labelled(rows))
    est = SJ.score_listing_feed_stream(spark, f)
    model = score.load_model(tables.coefficients(spark, f), "flat_value_a")
    keep = ("file_name", "line_no", "listing_id")
    _same(est, score.value_listings(prepare.prepare_unlabelled(rows, keep=keep), model, keep=keep))


def _split_table(spark, src, dest, parts, key):
    """Write a table as several files, one per part, to feed a stream file by file."""
    df = spark.read.parquet(src)
    for i in range(parts):
        df.filter(F.pmod(F.xxhash64(key), F.lit(parts)) == i).coalesce(1).write.parquet(os.path.join(dest, f"part{i}"))


def test_restart_neither_loses_nor_repeats(spark, scratch_dir):
    f = table_dir(FOLDER)
    staged = os.path.join(scratch_dir, "staged")
    _split_table(spark, os.path.join(f, "price_requests.parquet"), staged, 4, "request_id")
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    model = score.load_model(tables.coefficients(spark, f), "flat_value_a")
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    dd_out, dd_ck = os.path.join(scratch_dir, "dd_out"), os.path.join(scratch_dir, "dd_ck")
    for i in range(4):
        # a new file lands, then the stream is started again from its saved progress
        for name in os.listdir(os.path.join(staged, f"part{i}")):
            if name.endswith(".parquet"):
                os.link(os.path.join(staged, f"part{i}", name), os.path.join(landing, f"{i}-{name}"))
        io.run_to_end(SJ.start_request_scoring(spark, landing, model, out, ck))
        io.run_to_end(SJ.start_request_dedupe(spark, landing, dd_out, dd_ck))
    got = spark.read.schema(SJ.RESPONSES_DDL).parquet(out)
    _same(got, RJ.score_request_table(spark, f))
    ids = tables.requests(spark, f).select("request_id").distinct().count()
    assert spark.read.parquet(dd_out).count() == ids


def test_listing_state_restart(spark, scratch_dir):
    f = table_dir(FOLDER)
    staged = os.path.join(scratch_dir, "staged")
    _split_table(spark, os.path.join(f, "flat_listings.parquet"), staged, 3, "ingested_at")
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    for i in (2, 0, 1):  # later versions may land before earlier ones
        for name in os.listdir(os.path.join(staged, f"part{i}")):
            if name.endswith(".parquet"):
                os.link(os.path.join(staged, f"part{i}", name), os.path.join(landing, f"{i}-{name}"))
        io.run_to_end(SJ.start_listing_state(spark, landing, out, ck))
    _same(SJ.read_listing_state(spark, out), LJ.latest_listing_versions(spark, f).drop("versions", "total_rows"))


SQL_CASES = [
    ("score_request_stream", SJ.score_request_stream, SJ.SCORE_REQUEST_STREAM_SQL),
    ("stream_hourly_request_outcomes", SJ.stream_hourly_request_outcomes, SJ.STREAM_HOURLY_REQUEST_OUTCOMES_SQL),
    ("stream_latest_listing_state", SJ.stream_latest_listing_state, SJ.STREAM_LATEST_LISTING_STATE_SQL),
    ("stream_listing_arrivals_by_region", SJ.stream_listing_arrivals_by_region, SJ.STREAM_LISTING_ARRIVALS_BY_REGION_SQL),
    ("stream_listing_feed_ingest", SJ.stream_listing_feed_ingest, SJ.STREAM_LISTING_FEED_INGEST_SQL),
    ("incremental_prepare_from_feed", SJ.incremental_prepare_from_feed, SJ.INCREMENTAL_PREPARE_FROM_FEED_SQL),
    ("score_listing_feed_stream", SJ.score_listing_feed_stream, SJ.SCORE_LISTING_FEED_STREAM_SQL),
]


@pytest.mark.parametrize("name,job,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_sql(spark, duck_sf001, name, job, sql):
    from tests.conftest import compare_with_sql
    compare_with_sql(job(spark, table_dir(FOLDER)), duck_sf001, sql)


def test_compacted_state_equals_log_view(spark, scratch_dir):
    f = table_dir("sf0.001")
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    io.run_to_end(SJ.start_listing_state(spark, io.table_glob(f, "flat_listings"), out, ck))
    compacted = io.compact(spark, out, tables.LISTINGS_DDL, ["listing_id"], os.path.join(scratch_dir, "compacted"))
    _same(compacted.select(*tables.LISTING_COLUMNS), SJ.read_listing_state(spark, out))


@pytest.mark.parametrize("order", [("headers", "lines"), ("lines", "headers")], ids="-".join)
def test_feed_headers_and_lines_land_apart(spark, scratch_dir, order):
    """Either part of a file may land first, with a restart in between; a file may lack its header for good."""
    f = table_dir("sf0.001")
    feed = tables.listing_feed(spark, f)
    headless = feed.agg(F.min("file_name")).first()[0]
    feed = feed.filter((F.col("line_no") > 1) | (F.col("file_name") != headless))
    staged = os.path.join(scratch_dir, "staged")
    feed.filter(F.col("line_no") == 1).coalesce(1).write.parquet(os.path.join(staged, "headers"))
    feed.filter(F.col("line_no") > 1).coalesce(1).write.parquet(os.path.join(staged, "lines"))
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    for part in order:
        for name in os.listdir(os.path.join(staged, part)):
            if name.endswith(".parquet"):
                os.link(os.path.join(staged, part, name), os.path.join(landing, f"{part}-{name}"))
        io.run_to_end(SJ.start_feed_ingest(spark, landing, out, ck))
    expected = feed_source.parse_feed(feed)
    assert expected.rows.count() > 0
    _same(io.read_batches(spark, os.path.join(out, "rows"), SJ.FEED_ROWS_DDL).drop("batch_id"), expected.rows)
    _same(SJ.read_feed_quarantine(spark, out), expected.quarantine)


def test_lines_meet_their_headers_in_one_join(spark, monkeypatch):
    plans = []

    def watched(*args):
        classified = classify(*args)
        plans.append(classified._jdf.queryExecution().analyzed().toString())
        return classified

    classify = feed_source.classify
    monkeypatch.setattr(feed_source, "classify", watched)
    assert SJ.score_listing_feed_stream(spark, table_dir("sf0.001")).count() > 0
    assert plans and all(plan.count("Join ") == 1 for plan in plans)
