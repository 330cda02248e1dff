"""Streaming jobs: each ``start_*`` builds and starts a query; each job of the same name
as a batch report runs its stream over a folder of tables to the end and returns the result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from valora.operators import prepare, score
from valora.plans import feed as feed_plans
from valora.plans import listings as listing_plans
from valora.plans import requests as request_plans
from valora.plans.listing_sql import LABELLED_LISTINGS_CTE, PRICED_LISTINGS_CTE, coefficient_ctes, scored_sql
from valora.operators import requests as rq
from valora.sources import feed as feed_source
from valora.sources import tables
from valora.streaming import io

RESPONSES_DDL = (
    "request_id BIGINT, received_at TIMESTAMP_NTZ, model_prediccion DOUBLE, price DOUBLE, error BOOLEAN, "
    "error_kind STRING, error_msg STRING"
)
FEED_ROWS_DDL = (
    "file_name STRING, line_no INT, received_at TIMESTAMP_NTZ, listing_id BIGINT, posted_at TIMESTAMP_NTZ, "
    "region_code INT, geo_lat DOUBLE, geo_lon DOUBLE, building_type INT, object_type INT, level INT, levels INT, "
    "rooms INT, area DOUBLE, kitchen_area DOUBLE, price BIGINT, bad_cells INT"
)
QUARANTINE_DDL = "file_name STRING, line_no INT, reason STRING, line STRING"
HEADERS_DDL = "file_name STRING, line_no INT, received_at TIMESTAMP_NTZ, line STRING"
TRAINING_DDL = (
    "listing_id BIGINT, ingested_at TIMESTAMP_NTZ, kitchen_area DOUBLE, building_type STRING, object_type STRING, "
    "area DOUBLE, price BIGINT, rooms_label STRING, level_group STRING, levels_group STRING, open_kitchen STRING, "
    "price_m2 DOUBLE, target DOUBLE"
)
FEED_ESTIMATES_DDL = (
    "file_name STRING, line_no INT, listing_id BIGINT, log_prediction DOUBLE, unit_price DOUBLE, estimated_price DOUBLE"
)


def _batch_sink(root: str):
    """A ``foreachBatch`` handler writing each micro-batch under ``root`` by batch id."""

    def write(df: DataFrame, batch_id: int) -> None:
        io.write_batch(df, root, batch_id)

    return write


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# --- requests ------------------------------------------------------------------------

def start_request_scoring(
    spark: SparkSession, requests_path: str, model: score.LinearModel, out: str, checkpoint: str,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Score requests as they land; the model is fixed when the query starts."""
    src = io.read_stream(spark, requests_path, tables.REQUESTS_DDL, max_files_per_trigger)
    responses = rq.score_requests(src, model)
    return _start(responses.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint, available_now)


def score_request_stream(spark: SparkSession, folder: str, model_name: str = "flat_value_a") -> DataFrame:
    """Requests scored as a stream to the end; equals the batch responses."""
    model = score.load_model(tables.coefficients(spark, folder), model_name)
    out, ck = io.run_dirs(spark, "request-responses")
    io.run_to_end(start_request_scoring(spark, io.table_glob(folder, "price_requests"), model, out, ck))
    return spark.read.schema(RESPONSES_DDL).parquet(out)


def start_request_dedupe(
    spark: SparkSession, requests_path: str, out: str, checkpoint: str,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Pass each request id on once; the seen ids live in the state store across restarts."""
    src = io.read_stream(spark, requests_path, tables.REQUESTS_DDL, max_files_per_trigger)
    first = src.dropDuplicates(["request_id"]).select("request_id", "received_at", "channel", "listing_id", "payload")
    return _start(first.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint, available_now)


def stream_request_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    out, ck = io.run_dirs(spark, "request-dedupe")
    io.run_to_end(start_request_dedupe(spark, io.table_glob(folder, "price_requests"), out, ck))
    return spark.read.schema("request_id BIGINT, received_at TIMESTAMP_NTZ, channel STRING, listing_id BIGINT, payload STRING").parquet(out)


HOURLY_DDL = "window_start TIMESTAMP_NTZ, outcome STRING, responses BIGINT"


def start_hourly_outcomes(
    spark: SparkSession, requests_path: str, model: score.LinearModel, out: str, checkpoint: str,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running response counts per clock hour and outcome; late rows update their hour."""
    src = io.read_stream(spark, requests_path, tables.REQUESTS_DDL, max_files_per_trigger)
    responses = rq.score_requests(src, model)
    counts = responses.groupBy(
        F.window("received_at", "1 hour").alias("_hour"),
        F.coalesce("error_kind", F.lit("ok")).alias("outcome"),
    ).agg(F.count("*").alias("responses")).select(F.col("_hour.start").alias("window_start"), "outcome", "responses")
    return _start(counts.writeStream.outputMode("update").foreachBatch(_batch_sink(out)), checkpoint, available_now)


def stream_hourly_request_outcomes(spark: SparkSession, folder: str, model_name: str = "flat_value_a") -> DataFrame:
    model = score.load_model(tables.coefficients(spark, folder), model_name)
    out, ck = io.run_dirs(spark, "hourly-outcomes")
    io.run_to_end(start_hourly_outcomes(spark, io.table_glob(folder, "price_requests"), model, out, ck))
    return io.read_latest_by_key(spark, out, HOURLY_DDL, ["window_start", "outcome"])


# --- listings ------------------------------------------------------------------------

def start_listing_state(
    spark: SparkSession, listings_path: str, out: str, checkpoint: str,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keyed upserts of the current version of every listing.

    The state store keeps each listing's newest row by ingestion time, so a
    late older version never wins; each micro-batch emits the listings whose
    current row changed.
    """
    src = io.read_stream(spark, listings_path, tables.LISTINGS_DDL, max_files_per_trigger)
    cols = [c for c in tables.LISTING_COLUMNS if c != "listing_id"]
    current = src.groupBy("listing_id").agg(F.max_by(F.struct(*cols), "ingested_at").alias("_row")).select(
        "listing_id", *[F.col(f"_row.{c}").alias(c) for c in cols]
    )
    return _start(current.writeStream.outputMode("update").foreachBatch(_batch_sink(out)), checkpoint, available_now)


def read_listing_state(spark: SparkSession, out: str) -> DataFrame:
    state = io.read_latest_by_key(spark, out, tables.LISTINGS_DDL, ["listing_id"])
    return state.select(*tables.LISTING_COLUMNS)


def stream_latest_listing_state(spark: SparkSession, folder: str) -> DataFrame:
    out, ck = io.run_dirs(spark, "listing-state")
    io.run_to_end(start_listing_state(spark, io.table_glob(folder, "flat_listings"), out, ck))
    return read_listing_state(spark, out)


ARRIVALS_DDL = "region_code INT, day DATE, listing_id BIGINT, rows BIGINT"


def start_listing_arrivals(
    spark: SparkSession, listings_path: str, out: str, checkpoint: str,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running row counts per (region, ingestion day, listing); distinct listings follow on read."""
    src = io.read_stream(spark, listings_path, tables.LISTINGS_DDL, max_files_per_trigger)
    counts = src.groupBy("region_code", F.to_date("ingested_at").alias("day"), "listing_id").agg(F.count("*").alias("rows"))
    return _start(counts.writeStream.outputMode("update").foreachBatch(_batch_sink(out)), checkpoint, available_now)


def read_listing_arrivals(spark: SparkSession, out: str) -> DataFrame:
    per_listing = io.read_latest_by_key(spark, out, ARRIVALS_DDL, ["region_code", "day", "listing_id"])
    return per_listing.groupBy("region_code", "day").agg(F.sum("rows").alias("rows"), F.count("*").alias("listings"))


def stream_listing_arrivals_by_region(spark: SparkSession, folder: str) -> DataFrame:
    out, ck = io.run_dirs(spark, "listing-arrivals")
    io.run_to_end(start_listing_arrivals(spark, io.table_glob(folder, "flat_listings"), out, ck))
    return read_listing_arrivals(spark, out)


# --- incoming listing files ----------------------------------------------------------

def _arrival_day(received_at: str = "received_at"):
    """Name of the header-store partition of a file; files without an arrival time share one."""
    return F.coalesce(F.to_date(received_at).cast("string"), F.lit("none"))


class FeedBatchWriter:
    """``foreachBatch`` handler parsing each micro-batch of feed lines.

    A file's header and lines may land in any order.  Headers are kept in a store
    partitioned by arrival day, which all lines of a file share, so a batch reads
    only the days of its own lines.  Lines without a header yet are handed on from
    batch to batch and parsed once it lands.  Each output is written per batch id,
    so a replayed batch replaces its own earlier output.
    """

    def __init__(self, spark: SparkSession, out_dir: str, model: score.LinearModel | None = None):
        self.spark = spark
        self.out_dir = out_dir
        self.model = model

    def path(self, name: str) -> str:
        return os.path.join(self.out_dir, name)

    def waiting(self, batch_id: int) -> str:
        return os.path.join(self.path("waiting"), f"batch_id={batch_id}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.select("file_name", "line_no", "received_at", "line")
        if batch_id > 0:
            batch = batch.unionByName(self.spark.read.schema(HEADERS_DDL).parquet(self.waiting(batch_id - 1)))
        batch = batch.persist()
        # headers first, so this batch's lines see them through the store
        arrived = batch.filter(F.col("line_no") == 1).withColumn("day", _arrival_day())
        io.write_batch(arrived, self.path("headers"), batch_id, ("day",))
        lines = batch.filter(F.col("line_no") > 1)
        days = [row["day"] for row in lines.select(_arrival_day().alias("day")).distinct().collect()]
        header_lines = (
            io.read_batches(self.spark, self.path("headers"), f"{HEADERS_DDL}, day STRING")
            .filter(F.col("day").isin(days) & (F.col("batch_id") <= batch_id))
            .drop("batch_id", "day")
            .dropDuplicates(["file_name"])
        )
        parsed = feed_source.classify(lines, header_lines).persist()
        # A folder of its own per batch: writing into one that cached lines were read from would drop them.
        waiting = parsed.filter(~F.col("has_header")).select("file_name", "line_no", "received_at", "line")
        waiting.write.mode("overwrite").parquet(self.waiting(batch_id))
        classified = parsed.filter("has_header")
        rows = feed_source.typed_rows(classified)
        io.write_batch(rows, self.path("rows"), batch_id)
        io.write_batch(feed_source.quarantined(classified), self.path("quarantine"), batch_id)
        training = prepare.prepare_labelled(rows.withColumn("ingested_at", F.col("received_at")))
        io.write_batch(training, self.path("training"), batch_id)
        if self.model is not None:
            keep = ("file_name", "line_no", "listing_id")
            kept = prepare.prepare_unlabelled(rows, keep=keep)
            io.write_batch(score.value_listings(kept, self.model, keep=keep), self.path("estimates"), batch_id)
        parsed.unpersist()
        batch.unpersist()


def read_feed_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Lines that gave no row so far, those still waiting for their file's header included."""
    stored = io.read_batches(spark, os.path.join(out_dir, "quarantine"), QUARANTINE_DDL).drop("batch_id")
    headers = io.read_batches(spark, os.path.join(out_dir, "headers"), f"{HEADERS_DDL}, day STRING")
    held = io.read_batches(spark, os.path.join(out_dir, "waiting"), HEADERS_DDL).join(headers, "file_name", "left_anti")
    # A line without a header is in every batch since it landed: the last one has them all.
    last = held.agg(F.max("batch_id").alias("batch_id"))
    waiting = held.join(last, "batch_id", "left_semi").drop("batch_id")
    return stored.unionByName(feed_source.quarantined(feed_source.classify(waiting, headers.limit(0))))


def start_feed_ingest(
    spark: SparkSession, feed_path: str, out_dir: str, checkpoint: str, model: score.LinearModel | None = None,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Parse incoming files as they land into typed rows, quarantine, training rows and (with a model) estimates."""
    src = io.read_stream(spark, feed_path, tables.FEED_DDL, max_files_per_trigger)
    return _start(src.writeStream.foreachBatch(FeedBatchWriter(spark, out_dir, model)), checkpoint, available_now)


def _run_feed(spark, folder, model=None):
    out, ck = io.run_dirs(spark, "feed-ingest")
    io.run_to_end(start_feed_ingest(spark, io.table_glob(folder, "listing_feed"), out, ck, model))
    return out


def stream_listing_feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    out = _run_feed(spark, folder)
    return io.read_batches(spark, os.path.join(out, "rows"), FEED_ROWS_DDL).drop("batch_id")


def incremental_prepare_from_feed(spark: SparkSession, folder: str) -> DataFrame:
    out = _run_feed(spark, folder)
    return io.read_batches(spark, os.path.join(out, "training"), TRAINING_DDL).drop("batch_id")


def score_listing_feed_stream(spark: SparkSession, folder: str, model_name: str = "flat_value_a") -> DataFrame:
    model = score.load_model(tables.coefficients(spark, folder), model_name)
    out = _run_feed(spark, folder, model)
    return io.read_batches(spark, os.path.join(out, "estimates"), FEED_ESTIMATES_DDL).drop("batch_id")


# --- SQL statements of the final results ----------------------------------------------
# A stream, once every input row is processed, ends where the batch job does.

SCORE_REQUEST_STREAM_SQL = request_plans.SCORE_REQUEST_TABLE_SQL

STREAM_LISTING_FEED_INGEST_SQL = feed_plans.INGEST_LISTING_FEED_SQL

STREAM_LATEST_LISTING_STATE_SQL = f"""
WITH v AS ({listing_plans.LATEST_LISTING_VERSIONS_SQL})
SELECT * EXCLUDE (versions, total_rows) FROM v
"""

STREAM_HOURLY_REQUEST_OUTCOMES_SQL = f"""
WITH {request_plans.RESPONSES_CTE}
SELECT date_trunc('hour', received_at) AS window_start, coalesce(error_kind, 'ok') AS outcome,
       count(*) AS responses
FROM responses GROUP BY 1, 2
"""

STREAM_LISTING_ARRIVALS_BY_REGION_SQL = """
SELECT region_code, CAST(ingested_at AS DATE) AS day, count(*) AS rows, count(DISTINCT listing_id) AS listings
FROM flat_listings GROUP BY 1, 2
"""

INCREMENTAL_PREPARE_FROM_FEED_SQL = f"""
WITH feed_rows AS ({feed_plans.INGEST_LISTING_FEED_SQL}),
flat_listings AS (SELECT *, received_at AS ingested_at FROM feed_rows),
{PRICED_LISTINGS_CTE}
SELECT listing_id, ingested_at, kitchen_area, material AS building_type, market AS object_type,
       area, price, rooms_label, level_group, levels_group, open_kitchen, price_m2, target
FROM priced_listings
"""

SCORE_LISTING_FEED_STREAM_SQL = f"""
WITH feed_rows AS ({feed_plans.INGEST_LISTING_FEED_SQL}),
flat_listings AS (SELECT * FROM feed_rows),
{LABELLED_LISTINGS_CTE},
rows AS (
  SELECT file_name, line_no, listing_id, kitchen_area, area, material AS building_type,
         market AS object_type, rooms_label, level_group, levels_group, open_kitchen
  FROM labelled_listings
),
{coefficient_ctes("flat_value_a")},
scored AS ({scored_sql("rows", "s.file_name, s.line_no, s.listing_id, s.area")})
SELECT file_name, line_no, listing_id, log_prediction, exp(log_prediction) AS unit_price,
       exp(log_prediction) * area AS estimated_price
FROM scored
"""
