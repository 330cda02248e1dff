"""Reading the input tables of a folder, with declared schemas.

A folder holds one Parquet table per name (``<folder>/<name>.parquet``).
Declared schemas keep the scan free of inference and make a missing or
mistyped column fail at planning time instead of deep inside a job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

LISTINGS_DDL = (
    "listing_id BIGINT, posted_at TIMESTAMP_NTZ, ingested_at TIMESTAMP_NTZ, region_code INT, "
    "house_id BIGINT, address STRING, geo_lat DOUBLE, geo_lon DOUBLE, building_type INT, "
    "object_type INT, level INT, levels INT, rooms INT, area DOUBLE, kitchen_area DOUBLE, "
    "price BIGINT"
)
LISTING_COLUMNS = [c.split()[0] for c in LISTINGS_DDL.split(", ")]

FEED_DDL = "file_name STRING, line_no INT, received_at TIMESTAMP_NTZ, line STRING"
REQUESTS_DDL = (
    "request_id BIGINT, received_at TIMESTAMP_NTZ, channel STRING, listing_id BIGINT, payload STRING"
)
RESPONSES_DDL = (
    "response_id BIGINT, request_id BIGINT, channel STRING, received_at TIMESTAMP_NTZ, "
    "answered_at TIMESTAMP_NTZ, answered_by STRING"
)
REGIONS_DDL = (
    "region_code INT, region_name STRING, district STRING, center_lat DOUBLE, center_lon DOUBLE, "
    "utc_offset_h INT, population BIGINT"
)
COEFFICIENTS_DDL = "model_name STRING, feature STRING, category STRING, coefficient DOUBLE"

SCHEMAS = {
    "flat_listings": LISTINGS_DDL,
    "listing_feed": FEED_DDL,
    "price_requests": REQUESTS_DDL,
    "response_log": RESPONSES_DDL,
    "region_catalog": REGIONS_DDL,
    "model_coefficients": COEFFICIENTS_DDL,
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` of ``folder`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def listings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "flat_listings")


def listing_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "listing_feed")


def requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "price_requests")


def response_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "response_log")


def regions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "region_catalog")


def coefficients(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_coefficients")


def read_listings_tolerant(spark: SparkSession, path: str) -> DataFrame:
    """Listings from Parquet files of any physical types, bound by column name.

    Each declared column is converted with ``try_cast``, so a value that does
    not fit its type (text in a number column, say) becomes null instead of
    failing the job; columns the files lack are null.
    """
    from pyspark.sql import functions as F

    raw = spark.read.parquet(path)
    present = {c.lower(): c for c in raw.columns}
    cols = []
    for item in LISTINGS_DDL.split(", "):
        name, dtype = item.split()
        src = present.get(name)
        cols.append((F.col(f"`{src}`").try_cast(dtype) if src else F.lit(None).cast(dtype)).alias(name))
    return raw.select(*cols)
