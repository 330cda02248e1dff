"""Listing-table quality jobs: current versions, repeats, histories, conflicts and anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valora.functions import rules
from valora.functions.times import epoch_seconds, seconds_between, whole_days_between
from valora.operators import versions
from valora.session import checkpoint, new_work_dir
from valora.sources import tables
from valora.sources.tables import LISTING_COLUMNS

DAY_SECONDS = 86400


def latest_listing_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The current (last ingested) row of every listing, with its distinct and total row counts."""
    return versions.latest_with_counts(tables.listings(spark, folder))


def exact_duplicate_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of identical listing rows with their number of copies."""
    return versions.exact_duplicates(tables.listings(spark, folder))


def listing_price_history(spark: SparkSession, folder: str, hot_rows: int = versions.HOT_LISTING_ROWS) -> DataFrame:
    """Each version of listings with at least two distinct rows, with the change from the previous version."""
    # the narrow table of distinct rows is materialised once: the history reads it three times
    distinct_rows = checkpoint(tables.listings(spark, folder).distinct().select("listing_id", "ingested_at", "price"))
    hist = versions.price_history(distinct_rows, hot_rows=hot_rows)
    return hist.select(
        "listing_id",
        "version_no",
        "ingested_at",
        "price",
        "prev_price",
        (F.col("price") - F.col("prev_price")).alias("price_change"),
        whole_days_between(F.col("ingested_at"), F.col("_prev_at")).alias("days_since_prev"),
    )


def house_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Buildings whose listings disagree on height or material."""
    df = tables.listings(spark, folder).filter(F.col("house_id").isNotNull())
    return (
        df.groupBy("house_id")
        .agg(
            F.count_distinct("listing_id").alias("listings"),
            F.count("*").alias("rows"),
            F.sort_array(F.collect_set("levels")).alias("levels_values"),
            F.sort_array(F.collect_set("building_type")).alias("building_types"),
        )
        .filter((F.size("levels_values") >= 2) | (F.size("building_types") >= 2))
    )


def late_arrival_report(spark: SparkSession, folder: str, late_days: int = 30) -> DataFrame:
    """Per ingestion month and region: rows, rows arriving over 30 days after posting, unknown posts, worst delay."""
    df = tables.listings(spark, folder)
    delay = seconds_between(F.col("ingested_at"), F.col("posted_at"))
    return (
        df.select(
            F.date_format("ingested_at", "yyyy-MM").alias("month"),
            "region_code",
            delay.alias("delay"),
            F.col("posted_at").isNull().alias("unknown"),
        )
        .groupBy("month", "region_code")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.col("delay") > late_days * DAY_SECONDS).alias("late_rows"),
            F.count_if("unknown").alias("unknown_post"),
            F.floor(F.max("delay") / DAY_SECONDS).cast("int").alias("max_delay_days"),
        )
    )


def geo_coordinate_anomalies(spark: SparkSession, folder: str, max_deg: float = 2.0) -> DataFrame:
    """Listings whose coordinates are zero, swapped or far from their region's centre."""
    df = tables.listings(spark, folder).filter(F.col("geo_lat").isNotNull() & F.col("geo_lon").isNotNull())
    centres = tables.regions(spark, folder).select("region_code", "center_lat", "center_lon")
    j = df.select("listing_id", "ingested_at", "region_code", "geo_lat", "geo_lon").join(centres, "region_code")

    def d(a, b):
        return F.greatest(F.abs(a - F.col("center_lat")), F.abs(b - F.col("center_lon")))

    straight, crossed = d(F.col("geo_lat"), F.col("geo_lon")), d(F.col("geo_lon"), F.col("geo_lat"))
    anomaly = (
        F.when((F.col("geo_lat") == 0) & (F.col("geo_lon") == 0), "zero")
        .when((straight > max_deg) & (crossed <= max_deg), "swapped")
        .when(straight > max_deg, "far")
    )
    return j.select("listing_id", "ingested_at", "region_code", anomaly.alias("anomaly"), straight.alias("distance_deg")).filter(
        F.col("anomaly").isNotNull()
    )


def duplicate_listing_candidates(
    spark: SparkSession, folder: str, max_area_diff: float = 1.0, max_days: int = 30
) -> DataFrame:
    """Pairs of current listings in the same building, floor and room count, with near areas and posting times.

    A band join: each listing is placed in an (area, time) cell as wide as the
    tolerances, and is compared only with listings of its own and the
    neighbouring cells of the same building, floor and room count.  Only
    pairs that can qualify are ever formed.
    """
    window = max_days * DAY_SECONDS
    needed = ["listing_id", "ingested_at", "house_id", "level", "rooms", "area", "posted_at"]
    cur = versions.latest_versions(tables.listings(spark, folder).select(*needed)).filter(
        F.col("house_id").isNotNull() & F.col("level").isNotNull() & F.col("rooms").isNotNull()
        & rules.is_finite(F.col("area")) & F.col("posted_at").isNotNull()
    ).select(
        "listing_id",
        "house_id",
        "level",
        "rooms",
        "area",
        epoch_seconds(F.col("posted_at")).alias("t"),
    ).withColumn("a_cell", F.floor(F.col("area") / max_area_diff)).withColumn("t_cell", F.floor(F.col("t") / window))
    left = cur.select(*[F.col(c).alias(f"a_{c}") for c in cur.columns])
    offsets = F.array(*[F.struct(F.lit(da).alias("da"), F.lit(dt).alias("dt")) for da in (-1, 0, 1) for dt in (-1, 0, 1)])
    right = cur.select("*", F.inline(offsets)).select(
        *[F.col(c).alias(f"b_{c}") for c in cur.columns],
        (F.col("a_cell") + F.col("da")).alias("b_probe_a"),
        (F.col("t_cell") + F.col("dt")).alias("b_probe_t"),
    )
    cond = (
        (F.col("a_house_id") == F.col("b_house_id"))
        & (F.col("a_level") == F.col("b_level"))
        & (F.col("a_rooms") == F.col("b_rooms"))
        & (F.col("a_a_cell") == F.col("b_probe_a"))
        & (F.col("a_t_cell") == F.col("b_probe_t"))
        & (F.col("a_listing_id") < F.col("b_listing_id"))
        & (F.abs(F.col("a_area") - F.col("b_area")) <= max_area_diff)
        & (F.abs(F.col("a_t") - F.col("b_t")) <= window)
    )
    pairs = left.join(right, cond)
    return pairs.select(
        F.col("a_listing_id").alias("listing_id_a"),
        F.col("b_listing_id").alias("listing_id_b"),
        F.col("a_house_id").alias("house_id"),
        F.abs(F.col("a_area") - F.col("b_area")).alias("area_diff"),
        F.floor(F.abs(F.col("a_t") - F.col("b_t")) / DAY_SECONDS).cast("int").alias("days_apart"),
    )


def unknown_region_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Listing rows whose region is missing or not in the region catalog, by code."""
    df = tables.listings(spark, folder).select("listing_id", "region_code")
    known = tables.regions(spark, folder).select("region_code")
    unknown = df.join(known, "region_code", "left_anti")
    return unknown.groupBy("region_code").agg(
        F.count("*").alias("rows"), F.count_distinct("listing_id").alias("listings")
    )


def normalised_address(address):
    """Trimmed, single-spaced, lower-case address text."""
    squeezed = F.regexp_replace(F.regexp_replace(address, r"^\s+|\s+$", ""), r"\s+", " ")
    return F.lower(squeezed)


def address_variant_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses that differ only in case or white space, grouped under one normal form."""
    df = tables.listings(spark, folder).filter(F.col("address").isNotNull())
    return (
        df.select(normalised_address(F.col("address")).alias("norm_address"), "address", "listing_id")
        .filter(F.col("norm_address") != "")
        .groupBy("norm_address")
        .agg(
            F.count_distinct("address").alias("variants"),
            F.count_distinct("listing_id").alias("listings"),
            F.count("*").alias("rows"),
        )
    )


def write_listing_store(spark: SparkSession, folder: str, out_path: str) -> None:
    """Rewrite the listing table partitioned by region and ingestion month, replacing any earlier store.

    Rows are first range-partitioned by (region, month, listing): each task
    then writes to a few neighbouring folders instead of every task writing a
    small file into every folder, and a very large (region, month) is still
    cut across several tasks.
    """
    df = tables.listings(spark, folder).withColumn("ingest_month", F.date_format("ingested_at", "yyyy-MM"))
    (
        df.repartitionByRange("region_code", "ingest_month", "listing_id")
        .write.mode("overwrite")
        .partitionBy("region_code", "ingest_month")
        .parquet(out_path)
    )


def read_listing_store(spark: SparkSession, path: str) -> DataFrame:
    store = spark.read.option("basePath", path).schema(
        tables.LISTINGS_DDL.replace("region_code INT, ", "") + ", region_code INT, ingest_month STRING"
    ).parquet(path)
    return store.select(*LISTING_COLUMNS, "ingest_month")


def write_partitioned_listing_store(spark: SparkSession, folder: str) -> DataFrame:
    """Write the partitioned store to a fresh folder in the work area and read it back."""
    path = new_work_dir(spark, "listing-store")
    write_listing_store(spark, folder, path)
    return read_listing_store(spark, path)


# --- SQL statements of the results -------------------------------------------------

LATEST_LISTING_VERSIONS_SQL = """
WITH d AS (SELECT *, count(*) AS copies FROM flat_listings GROUP BY ALL),
c AS (SELECT listing_id, count(*) AS versions, sum(copies) AS total_rows FROM d GROUP BY listing_id),
l AS (
  SELECT * EXCLUDE (copies) FROM d
  QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY ingested_at DESC) = 1
)
SELECT l.*, c.versions, CAST(c.total_rows AS BIGINT) AS total_rows FROM l JOIN c USING (listing_id)
"""

EXACT_DUPLICATE_LISTINGS_SQL = """
SELECT listing_id, ingested_at, copies FROM (
  SELECT *, count(*) AS copies FROM flat_listings GROUP BY ALL
) WHERE copies >= 2
"""

LISTING_PRICE_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT * FROM flat_listings),
m AS (SELECT listing_id FROM d GROUP BY listing_id HAVING count(*) >= 2),
h AS (
  SELECT d.listing_id, d.ingested_at, d.price,
    row_number() OVER w AS version_no,
    lag(d.price) OVER w AS prev_price,
    lag(d.ingested_at) OVER w AS prev_at
  FROM d JOIN m USING (listing_id)
  WINDOW w AS (PARTITION BY d.listing_id ORDER BY d.ingested_at, d.price ASC NULLS FIRST)
)
SELECT listing_id, CAST(version_no AS INTEGER) AS version_no, ingested_at, price, prev_price,
       price - prev_price AS price_change,
       CAST(floor((epoch(ingested_at) - epoch(prev_at)) / 86400) AS INTEGER) AS days_since_prev
FROM h
"""

HOUSE_ATTRIBUTE_CONFLICTS_SQL = """
SELECT house_id, count(DISTINCT listing_id) AS listings, count(*) AS rows,
       coalesce(list_sort(list_distinct(list(levels) FILTER (WHERE levels IS NOT NULL))), []) AS levels_values,
       coalesce(list_sort(list_distinct(list(building_type) FILTER (WHERE building_type IS NOT NULL))), []) AS building_types
FROM flat_listings WHERE house_id IS NOT NULL
GROUP BY house_id
HAVING len(levels_values) >= 2 OR len(building_types) >= 2
"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT strftime(ingested_at, '%Y-%m') AS month, region_code, count(*) AS rows,
       count(*) FILTER (WHERE posted_at IS NOT NULL
                        AND epoch(ingested_at) - epoch(posted_at) > 30 * 86400) AS late_rows,
       count(*) FILTER (WHERE posted_at IS NULL) AS unknown_post,
       CAST(floor(max(epoch(ingested_at) - epoch(posted_at)) / 86400) AS INTEGER) AS max_delay_days
FROM flat_listings GROUP BY 1, 2
"""

GEO_COORDINATE_ANOMALIES_SQL = """
WITH j AS (
  SELECT l.listing_id, l.ingested_at, l.region_code, l.geo_lat, l.geo_lon,
         greatest(abs(l.geo_lat - r.center_lat), abs(l.geo_lon - r.center_lon)) AS d1,
         greatest(abs(l.geo_lon - r.center_lat), abs(l.geo_lat - r.center_lon)) AS d2
  FROM flat_listings l JOIN region_catalog r ON r.region_code = l.region_code
  WHERE l.geo_lat IS NOT NULL AND l.geo_lon IS NOT NULL
)
SELECT listing_id, ingested_at, region_code, anomaly, d1 AS distance_deg FROM (
  SELECT *, CASE WHEN geo_lat = 0 AND geo_lon = 0 THEN 'zero'
                 WHEN d1 > 2 AND d2 <= 2 THEN 'swapped'
                 WHEN d1 > 2 THEN 'far' END AS anomaly
  FROM j
) WHERE anomaly IS NOT NULL
"""

DUPLICATE_LISTING_CANDIDATES_SQL = """
WITH cur AS (
  SELECT * FROM flat_listings
  QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY ingested_at DESC) = 1
),
c AS (SELECT * FROM cur WHERE house_id IS NOT NULL AND level IS NOT NULL AND rooms IS NOT NULL
      AND area IS NOT NULL AND NOT isnan(area) AND posted_at IS NOT NULL)
SELECT a.listing_id AS listing_id_a, b.listing_id AS listing_id_b, a.house_id,
       abs(a.area - b.area) AS area_diff,
       CAST(floor(abs(epoch(a.posted_at) - epoch(b.posted_at)) / 86400) AS INTEGER) AS days_apart
FROM c a JOIN c b ON a.house_id = b.house_id AND a.level = b.level AND a.rooms = b.rooms
  AND a.listing_id < b.listing_id
WHERE abs(a.area - b.area) <= 1.0 AND abs(epoch(a.posted_at) - epoch(b.posted_at)) <= 30 * 86400
"""

UNKNOWN_REGION_LISTINGS_SQL = """
SELECT region_code, count(*) AS rows, count(DISTINCT listing_id) AS listings
FROM flat_listings l
WHERE region_code IS NULL OR NOT EXISTS (SELECT 1 FROM region_catalog r WHERE r.region_code = l.region_code)
GROUP BY region_code
"""

ADDRESS_VARIANT_GROUPS_SQL = """
WITH n AS (
  SELECT lower(regexp_replace(regexp_replace(address, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS norm_address,
         address, listing_id
  FROM flat_listings WHERE address IS NOT NULL
)
SELECT norm_address, count(DISTINCT address) AS variants, count(DISTINCT listing_id) AS listings,
       count(*) AS rows
FROM n WHERE norm_address <> '' GROUP BY norm_address
"""

WRITE_PARTITIONED_LISTING_STORE_SQL = """
SELECT *, strftime(ingested_at, '%Y-%m') AS ingest_month FROM flat_listings
"""
