"""Jobs over incoming listing files: typed rows, quarantine, per-file audit and the upsert merge."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valora import spec
from valora.operators import versions
from valora.sources import feed as feed_source
from valora.sources import tables
from valora.sources.tables import LISTING_COLUMNS


def ingest_listing_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Typed listing rows of every accepted line of the incoming files."""
    return feed_source.parse_feed(tables.listing_feed(spark, folder)).rows


def feed_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every data line that cannot become a listing row, with the reason."""
    return feed_source.parse_feed(tables.listing_feed(spark, folder)).quarantine


def feed_file_header_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per incoming file: missing and unknown fields, standard order and line counts."""
    return feed_source.header_audit(tables.listing_feed(spark, folder))


def ingest_job(spark: SparkSession, feed_path: str, out_dir: str) -> None:
    """Write the typed rows and the quarantine of a feed table under ``out_dir``."""
    feed = spark.read.schema(tables.FEED_DDL).parquet(feed_path)
    classified = feed_source.classify(feed).persist()
    feed_source.typed_rows(classified).write.mode("overwrite").parquet(os.path.join(out_dir, "listings"))
    feed_source.quarantined(classified).write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    classified.unpersist()


MERGED_COLUMNS = [
    "listing_id",
    "ingested_at",
    "posted_at",
    "region_code",
    "house_id",
    "address",
    "geo_lat",
    "geo_lon",
    "building_type",
    "object_type",
    "level",
    "levels",
    "rooms",
    "area",
    "kitchen_area",
    "price",
    "source",
]
_VALUE_COLUMNS = [
    "posted_at", "region_code", "geo_lat", "geo_lon", "building_type", "object_type",
    "level", "levels", "rooms", "area", "kitchen_area", "price",
]


def merge_listings(current: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Upsert typed feed rows into current listings: per listing the latest record wins.

    On equal times a feed record beats a table record, and among feed records
    the greater file name, then line number.  Building id and address always
    come from the table row.  One aggregation by listing; no window.
    """
    table = current.select(
        "listing_id",
        F.col("ingested_at").alias("_time"),
        F.lit(0).alias("_prio"),
        F.lit(None).cast("string").alias("_file"),
        F.lit(None).cast("int").alias("_line"),
        "house_id",
        "address",
        *_VALUE_COLUMNS,
    )
    incoming = feed_rows.select(
        "listing_id",
        F.col("received_at").alias("_time"),
        F.lit(1).alias("_prio"),
        F.col("file_name").alias("_file"),
        F.col("line_no").alias("_line"),
        F.lit(None).cast("bigint").alias("house_id"),
        F.lit(None).cast("string").alias("address"),
        *_VALUE_COLUMNS,
    )
    order = F.struct("_time", "_prio", "_file", "_line")
    merged = (
        table.unionByName(incoming)
        .groupBy("listing_id")
        .agg(
            F.max_by(F.struct("_time", "_prio", *_VALUE_COLUMNS), order).alias("_w"),
            F.max_by(F.struct("house_id", "address"), F.col("_prio") == 0).alias("_t"),
        )
    )
    return merged.select(
        "listing_id",
        F.col("_w._time").alias("ingested_at"),
        F.col("_w.posted_at").alias("posted_at"),
        F.col("_w.region_code").alias("region_code"),
        F.col("_t.house_id").alias("house_id"),
        F.col("_t.address").alias("address"),
        *[F.col(f"_w.{c}").alias(c) for c in _VALUE_COLUMNS if c not in ("posted_at", "region_code")],
        F.when(F.col("_w._prio") == 0, "table").otherwise("feed").alias("source"),
    ).select(*MERGED_COLUMNS)


def merge_feed_into_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Current listings with the incoming files' rows upserted, newest record winning."""
    current = versions.latest_versions(tables.listings(spark, folder))
    return merge_listings(current, ingest_listing_feed(spark, folder))


def merge_job(spark: SparkSession, listings_path: str, feed_path: str, out_path: str) -> None:
    """Write the merged listing table to ``out_path``, a new version of the listing table.

    Rerunning on the merged table with the same files gives the same table.
    """
    listings = spark.read.schema(tables.LISTINGS_DDL).parquet(listings_path)
    if "source" in listings.columns:
        listings = listings.drop("source")
    feed = spark.read.schema(tables.FEED_DDL).parquet(feed_path)
    current = versions.latest_versions(listings.select(*LISTING_COLUMNS))
    merge_listings(current, feed_source.parse_feed(feed).rows).write.mode("overwrite").parquet(out_path)


# --- SQL statements of the results -------------------------------------------------

_SQL_TYPES = {
    "bigint": "BIGINT", "int": "INTEGER", "double": "DOUBLE",
}


def _field_sql(f: str) -> str:
    kind = feed_source.FIELD_TYPES[f]
    raw = f"raw_{f}"
    if kind in ("int", "bigint"):
        parsed = (
            f"CASE WHEN regexp_full_match({raw}, '[+-]?[0-9]+(\\.0*)?') "
            f"THEN TRY_CAST(regexp_extract({raw}, '^([+-]?[0-9]+)', 1) AS {_SQL_TYPES[kind]}) END"
        )
    elif kind == "double":
        parsed = (
            f"CASE WHEN regexp_full_match({raw}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({raw} AS DOUBLE) END"
        )
    elif kind == "date":
        parsed = f"CASE WHEN regexp_full_match({raw}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({raw} AS DATE) END"
    else:
        parsed = f"CASE WHEN regexp_full_match({raw}, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN {raw} END"
    return f"{parsed} AS p_{f}"


def _raw_sql(f: str) -> str:
    cell = f"regexp_replace(regexp_replace(cells[list_position(names, '{f}')], '^\\s+|\\s+$', '', 'g'), '^\"(.*)\"$', '\\1')"
    return (
        f"CASE WHEN list_position(names, '{f}') > 0 AND {cell} NOT IN ('', 'n/a', 'NULL', '-', '?') "
        f"THEN {cell} END AS raw_{f}"
    )


CLASSIFIED_FEED_CTE = f"""
h AS (
  SELECT file_name, list_transform(string_split(regexp_replace(line, '\\r$', ''), ';'),
           lambda x: lower(regexp_replace(regexp_replace(x, '^' || chr(65279), ''), '^\\s+|\\s+$', '', 'g'))) AS names
  FROM listing_feed WHERE line_no = 1
),
d AS (
  SELECT f.file_name, f.line_no, f.received_at, f.line, regexp_replace(f.line, '\\r$', '') AS text, h.names,
         string_split(regexp_replace(f.line, '\\r$', ''), ';') AS cells
  FROM listing_feed f LEFT JOIN h USING (file_name) WHERE f.line_no > 1
),
r AS (
  SELECT *, {", ".join(_raw_sql(f) for f in spec.FEED_FIELDS)} FROM d
),
p AS (
  SELECT *, {", ".join(_field_sql(f) for f in spec.FEED_FIELDS)} FROM r
),
classified AS (
  SELECT *,
    CASE WHEN regexp_replace(text, '^\\s+|\\s+$', '', 'g') = '' THEN 'blank'
         WHEN names IS NULL OR len(cells) <> len(names) THEN 'field_count'
         WHEN p_listing_id IS NULL THEN 'bad_listing_id'
         ELSE 'row' END AS kind,
    CAST({" + ".join(f"CASE WHEN raw_{f} IS NOT NULL AND p_{f} IS NULL THEN 1 ELSE 0 END" for f in spec.FEED_FIELDS)} AS INTEGER) AS bad_cells
  FROM p
)"""

INGEST_LISTING_FEED_SQL = f"""
WITH {CLASSIFIED_FEED_CTE}
SELECT file_name, line_no, received_at, p_listing_id AS listing_id,
       CASE WHEN p_date IS NOT NULL AND p_time IS NOT NULL
            THEN CAST(CAST(p_date AS VARCHAR) || ' ' || p_time AS TIMESTAMP) END AS posted_at,
       p_region AS region_code, p_geo_lat AS geo_lat, p_geo_lon AS geo_lon,
       p_building_type AS building_type, p_object_type AS object_type, p_level AS level,
       p_levels AS levels, p_rooms AS rooms, p_area AS area, p_kitchen_area AS kitchen_area,
       p_price AS price, bad_cells
FROM classified WHERE kind = 'row'
"""

FEED_LINE_QUARANTINE_SQL = f"""
WITH {CLASSIFIED_FEED_CTE}
SELECT file_name, line_no, kind AS reason, line FROM classified WHERE kind IN ('field_count', 'bad_listing_id')
"""

_EXPECTED = "[" + ", ".join(f"'{f}'" for f in spec.FEED_FIELDS) + "]"

FEED_FILE_HEADER_AUDIT_SQL = f"""
WITH {CLASSIFIED_FEED_CTE},
counts AS (
  SELECT file_name, count(*) AS data_lines, count(*) FILTER (WHERE kind = 'blank') AS blank_lines,
         count(*) FILTER (WHERE kind = 'row') AS output_lines,
         count(*) FILTER (WHERE kind IN ('field_count', 'bad_listing_id')) AS quarantined_lines
  FROM classified GROUP BY file_name
),
files AS (SELECT DISTINCT file_name FROM listing_feed)
SELECT f.file_name,
       list_filter({_EXPECTED}, lambda e: NOT list_contains(h.names, e)) AS missing,
       list_filter(h.names, lambda n: NOT list_contains({_EXPECTED}, n)) AS unknown,
       h.names = {_EXPECTED} AS standard_order,
       coalesce(c.data_lines, 0) AS data_lines, coalesce(c.blank_lines, 0) AS blank_lines,
       coalesce(c.output_lines, 0) AS output_lines, coalesce(c.quarantined_lines, 0) AS quarantined_lines
FROM files f LEFT JOIN h USING (file_name) LEFT JOIN counts c USING (file_name)
"""

MERGE_FEED_INTO_LISTINGS_SQL = f"""
WITH {CLASSIFIED_FEED_CTE},
feed_rows AS (
  SELECT p_listing_id AS listing_id, received_at AS t, 1 AS prio, file_name, line_no,
         CASE WHEN p_date IS NOT NULL AND p_time IS NOT NULL
              THEN CAST(CAST(p_date AS VARCHAR) || ' ' || p_time AS TIMESTAMP) END AS posted_at,
         p_region AS region_code, p_geo_lat AS geo_lat, p_geo_lon AS geo_lon,
         p_building_type AS building_type, p_object_type AS object_type, p_level AS level,
         p_levels AS levels, p_rooms AS rooms, p_area AS area, p_kitchen_area AS kitchen_area, p_price AS price
  FROM classified WHERE kind = 'row'
),
cur AS (
  SELECT * FROM flat_listings
  QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY ingested_at DESC) = 1
),
table_rows AS (
  SELECT listing_id, ingested_at AS t, 0 AS prio, NULL::VARCHAR AS file_name, NULL::INTEGER AS line_no,
         posted_at, region_code, geo_lat, geo_lon, building_type, object_type, level, levels, rooms,
         area, kitchen_area, price
  FROM cur
),
allr AS (SELECT * FROM table_rows UNION ALL SELECT * FROM feed_rows),
w AS (
  SELECT * FROM allr
  QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY t DESC, prio DESC,
                             file_name DESC NULLS LAST, line_no DESC NULLS LAST) = 1
)
SELECT w.listing_id, w.t AS ingested_at, w.posted_at, w.region_code, c.house_id, c.address, w.geo_lat,
       w.geo_lon, w.building_type, w.object_type, w.level, w.levels, w.rooms, w.area, w.kitchen_area,
       w.price, CASE WHEN w.prio = 0 THEN 'table' ELSE 'feed' END AS source
FROM w LEFT JOIN cur c USING (listing_id)
"""
