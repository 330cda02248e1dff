"""Market analytics over valid listings: regional prices, indices, ranks, maps and sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from valora import spec
from valora.operators import prepare, score, split, stats, versions
from valora.plans import listings as listing_jobs
from valora.plans.listing_sql import LABELLED_LISTINGS_CTE, PRICED_LISTINGS_CTE, coefficient_ctes, scored_sql
from valora.session import salted_join
from valora.sources import tables

KEEP = ("listing_id", "ingested_at", "posted_at", "region_code", "geo_lat", "geo_lon", "level", "levels")


def _valid(spark, folder, keep=KEEP) -> DataFrame:
    """Rows of the training table with the listing columns the reports need."""
    return prepare.prepare_labelled(tables.listings(spark, folder), keep=keep)


def _region_names(spark, folder):
    return tables.regions(spark, folder).select("region_code", "region_name")


def unit_price_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Per region: name, count, mean, exact median and range of price per m²."""
    rows = _valid(spark, folder, keep=("region_code",))
    summary = rows.groupBy("region_code").agg(
        F.count("*").alias("rows"),
        F.avg("price_m2").alias("mean_price_m2"),
        F.min("price_m2").alias("min_price_m2"),
        F.max("price_m2").alias("max_price_m2"),
    )
    summary = stats.with_group_percentiles(rows, summary, ["region_code"], "price_m2", {"median_price_m2": 0.5})
    named = summary.join(_region_names(spark, folder), "region_code", "left")
    return named.select("region_code", "region_name", "rows", "mean_price_m2", "median_price_m2", "min_price_m2", "max_price_m2")


def _monthly_rows(spark, folder):
    return (
        _valid(spark, folder, keep=("region_code", "posted_at"))
        .filter(F.col("posted_at").isNotNull())
        .withColumn("month", F.date_format("posted_at", "yyyy-MM"))
    )


def monthly_unit_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Per region and month of posting: rows, exact median price per m² and mean log price."""
    rows = _monthly_rows(spark, folder)
    keys = ["region_code", "month"]
    summary = rows.groupBy(*keys).agg(F.count("*").alias("rows"), F.avg("target").alias("mean_target"))
    return stats.with_group_percentiles(rows, summary, keys, "price_m2", {"median_price_m2": 0.5}).select(
        "region_code", "month", "rows", "median_price_m2", "mean_target"
    )


def rolling_unit_price_index(spark: SparkSession, folder: str, months: int = 3) -> DataFrame:
    """Per region and month: rows and mean price per m² over that month and the two before it."""
    monthly = (
        _monthly_rows(spark, folder)
        .groupBy("region_code", "month")
        .agg(F.count("*").alias("n"), F.sum("price_m2").alias("s"))
        .withColumn("_ord", F.year(F.to_date("month", "yyyy-MM")) * 12 + F.month(F.to_date("month", "yyyy-MM")))
    )
    w = Window.partitionBy("region_code").orderBy("_ord").rangeBetween(-(months - 1), 0)
    return monthly.select(
        "region_code",
        "month",
        F.sum("n").over(w).alias("window_rows"),
        (F.sum("s").over(w) / F.sum("n").over(w)).alias("rolling_mean_price_m2"),
    )


def region_price_ranking(spark: SparkSession, folder: str, min_rows: int = 20) -> DataFrame:
    """Dense rank of regions each month by median price per m², among regions with enough listings."""
    idx = monthly_unit_price_index(spark, folder).filter(F.col("region_code").isNotNull() & (F.col("rows") >= min_rows))
    w = Window.partitionBy("month").orderBy(F.col("median_price_m2").desc())
    return idx.select("month", "region_code", "median_price_m2", F.dense_rank().over(w).cast("int").alias("price_rank"))


# listing columns the training-table rules and labels need
PREP_COLUMNS = ["listing_id", "ingested_at", "region_code", "building_type", "object_type", "level", "levels", "rooms", "area", "kitchen_area", "price"]


def _current(spark, folder):
    """Current version of each listing, carrying only the columns preparation needs."""
    return versions.latest_versions(tables.listings(spark, folder).select(*PREP_COLUMNS))


def _current_valid(spark, folder, keep=("listing_id", "region_code")):
    cur = _current(spark, folder)
    return prepare.prepare_labelled(cur, keep=keep).filter(F.col("region_code").isNotNull())


def top_priced_listings_per_region(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Current valid listings ranked by price per m² within their region (competition rank <= k).

    A rank filter over a window lets Spark cut each group to its top rows on
    the map side before the shuffle, so a hot region does not travel whole.
    """
    rows = _current_valid(spark, folder)
    w = Window.partitionBy("region_code").orderBy(F.col("price_m2").desc())
    return (
        rows.withColumn("price_rank", F.rank().over(w))
        .filter(F.col("price_rank") <= k)
        .select("region_code", "listing_id", "price_m2", "price", "area", F.col("price_rank").cast("int"))
    )


def geo_grid_price_map(spark: SparkSession, folder: str, cell_deg: float = 0.1) -> DataFrame:
    """Valid listings in 0.1-degree cells: rows, distinct listings and exact median price per m²."""
    scale = round(1 / cell_deg)
    rows = (
        _valid(spark, folder, keep=("listing_id", "geo_lat", "geo_lon"))
        .filter(F.col("geo_lat").isNotNull() & F.col("geo_lon").isNotNull())
        .withColumn("cell_lat", F.floor(F.col("geo_lat") * scale).cast("int"))
        .withColumn("cell_lon", F.floor(F.col("geo_lon") * scale).cast("int"))
    )
    keys = ["cell_lat", "cell_lon"]
    summary = rows.groupBy(*keys).agg(F.count("*").alias("rows"), F.count_distinct("listing_id").alias("listings"))
    return stats.with_group_percentiles(rows, summary, keys, "price_m2", {"median_price_m2": 0.5})


def unit_price_histogram(spark: SparkSession, folder: str, buckets: int = 20) -> DataFrame:
    """Fixed-width histogram of the log target over the accepted price band; every bucket listed."""
    lo, hi = (math.log(x) for x in spec.PRICE_M2_BAND)
    width = (hi - lo) / buckets
    rows = _valid(spark, folder, keep=())
    b = F.least(F.lit(buckets - 1), F.floor((F.col("target") - F.lit(lo)) / F.lit(width))).cast("int")
    counts = rows.groupBy(b.alias("bucket")).agg(F.count("*").alias("rows"))
    axis = spark.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    full = axis.join(F.broadcast(counts), "bucket", "left").fillna(0, ["rows"])
    total = F.sum("rows").over(Window.partitionBy())
    return full.select(
        "bucket",
        (F.lit(lo) + F.col("bucket") * F.lit(width)).alias("lower"),
        (F.lit(lo) + (F.col("bucket") + 1) * F.lit(width)).alias("upper"),
        F.col("rows").cast("long").alias("rows"),
        F.when(total > 0, F.col("rows") / total).otherwise(F.lit(0.0)).alias("share"),
    )


def price_rollup_region_market(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and mean price per m² by region and market, with region subtotals and a grand total."""
    rows = _valid(spark, folder, keep=("region_code",)).withColumn("market", F.col("object_type"))
    agg = rows.rollup("region_code", "market").agg(
        F.grouping_id().alias("_gid"), F.count("*").alias("rows"), F.avg("price_m2").alias("mean_price_m2")
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2)
    return agg.select(level.alias("level"), "region_code", "market", "rows", "mean_price_m2")


def floor_position_premium(spark: SparkSession, folder: str) -> DataFrame:
    """Mean price per m² of ground, middle and top floors for each building-height group."""
    rows = _valid(spark, folder, keep=("level", "levels"))
    position = (
        F.when(F.col("level") <= 1, "ground")
        .when((F.col("level") == F.col("levels")) & (F.col("levels") > 1), "top")
        .otherwise("middle")
    )
    rows = rows.withColumn("position", position)
    return rows.groupBy("levels_group").agg(
        F.count("*").alias("rows"),
        *[F.avg(F.when(F.col("position") == p, F.col("price_m2"))).alias(f"{p}_mean") for p in ("ground", "middle", "top")],
    )


def listing_supply_daily(spark: SparkSession, folder: str) -> DataFrame:
    """New listings per region and day, each counted on the day it was first posted."""
    df = tables.listings(spark, folder).filter(F.col("posted_at").isNotNull())
    # earliest post first; among rows posted then, a known region before null, then the smallest code
    first = df.groupBy("listing_id").agg(
        F.min(F.struct("posted_at", F.col("region_code").isNull().alias("_unknown"), "region_code")).alias("_f")
    )
    return (
        first.select(F.col("_f.region_code").alias("region_code"), F.to_date("_f.posted_at").alias("day"))
        .groupBy("region_code", "day")
        .agg(F.count("*").alias("new_listings"))
    )


def _current_scored(spark, folder, model_name="flat_value_a"):
    model = score.load_model(tables.coefficients(spark, folder), model_name)
    rows = _current_valid(spark, folder)
    return rows.withColumn("log_prediction", model.log_score(score.feature_cols(rows)))


def most_underpriced_listings(spark: SparkSession, folder: str, k: int = 20, model_name: str = "flat_value_a") -> DataFrame:
    """Per region, the current listings asking least against the stored model (competition rank <= k)."""
    rows = _current_scored(spark, folder, model_name).withColumn("residual", F.col("target") - F.col("log_prediction"))
    w = Window.partitionBy("region_code").orderBy(F.col("residual").asc())
    return (
        rows.withColumn("gap_rank", F.rank().over(w))
        .filter(F.col("gap_rank") <= k)
        .select(
            "region_code",
            "listing_id",
            "price",
            (F.exp("log_prediction") * F.col("area")).alias("estimated_price"),
            "residual",
            F.col("gap_rank").cast("int"),
        )
    )


def valuation_gap_by_region(spark: SparkSession, folder: str, model_name: str = "flat_value_a") -> DataFrame:
    """Per region: current listings and the exact median ratio of asking price to the model's estimate."""
    model = score.load_model(tables.coefficients(spark, folder), model_name)
    cur = _current(spark, folder)
    rows = prepare.prepare_labelled(cur, keep=("listing_id", "region_code"))
    est = F.exp(model.log_score(score.feature_cols(rows))) * F.col("area")
    rows = rows.withColumn("ratio", F.col("price") / est)
    summary = rows.groupBy("region_code").agg(F.count("*").alias("listings"))
    summary = stats.with_group_percentiles(rows, summary, ["region_code"], "ratio", {"median_ratio": 0.5})
    named = summary.join(_region_names(spark, folder), "region_code", "left")
    return named.select("region_code", "region_name", "listings", "median_ratio")


def price_change_summary_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Asking-price revisions per region of the listing's current version: count, cuts, raises, mean change."""
    hist = listing_jobs.listing_price_history(spark, folder).filter(
        F.col("price_change").isNotNull() & (F.col("prev_price") > 0)
    )
    region = versions.latest_versions(tables.listings(spark, folder).select("listing_id", "ingested_at", "region_code")).select(
        "listing_id", "region_code"
    )
    j = salted_join(hist, region, ["listing_id"], key_source=tables.listings(spark, folder).select("listing_id"))
    return j.groupBy("region_code").agg(
        F.count("*").alias("revisions"),
        F.count_if(F.col("price_change") < 0).alias("cuts"),
        F.count_if(F.col("price_change") > 0).alias("raises"),
        F.avg(F.col("price_change") / F.col("prev_price")).alias("mean_change_share"),
    )


def rooms_area_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per room label of consistent listings: exact median area, mean kitchen share, open-kitchen share."""
    rows = prepare.prepare_unlabelled(tables.listings(spark, folder), keep=())
    summary = rows.groupBy("rooms_label").agg(
        F.count("*").alias("rows"),
        F.avg(F.col("kitchen_area") / F.col("area")).alias("mean_kitchen_share"),
        F.avg((F.col("open_kitchen") == spec.OPEN_KITCHEN_YES).cast("double")).alias("open_kitchen_share"),
    )
    summary = stats.with_group_percentiles(rows, summary, ["rooms_label"], "area", {"median_area": 0.5})
    return summary.select("rooms_label", "rows", "median_area", "mean_kitchen_share", "open_kitchen_share")


def approx_unit_price_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """10th, 50th and 90th percentile of price per m² per region from a bounded-memory quantile sketch."""
    rows = _valid(spark, folder, keep=("region_code",))
    q = F.percentile_approx("price_m2", [0.1, 0.5, 0.9], accuracy)
    return rows.groupBy("region_code").agg(F.count("*").alias("rows"), q.alias("_q")).select(
        "region_code", "rows", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90")
    )


def approx_distinct_houses_per_region(spark: SparkSession, folder: str, lg_config_k: int = 14) -> DataFrame:
    """Distinct buildings per region estimated with mergeable HLL sketches, and exact row counts."""
    df = tables.listings(spark, folder).filter(F.col("house_id").isNotNull())
    return df.groupBy("region_code").agg(
        F.count("*").alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("house_id", lg_config_k)).alias("approx_houses"),
    )


def stratified_listing_sample(spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of current listings: the choice depends on id and seed only."""
    cur = versions.latest_versions(tables.listings(spark, folder).select("listing_id", "region_code", "ingested_at", "price", "area"))
    return cur.filter(split.keep_fraction(F.col("listing_id"), fraction, seed)).select(
        "listing_id", "region_code", "ingested_at", "price", "area"
    )


def approx_most_requested_listings(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k listings named most often by requests, with their request counts.

    Counting is a map-side combined aggregation, so even a listing named in a
    third of all requests is summed in pieces; the top k are then chosen with
    a per-partition bounded top-k, never a full sort.  The counts are exact,
    which meets the error bound of an estimate.
    """
    reqs = tables.requests(spark, folder).filter(F.col("listing_id").isNotNull())
    counts = reqs.groupBy("listing_id").agg(F.count("*").alias("approx_requests"))
    return counts.orderBy(F.col("approx_requests").desc(), F.col("listing_id")).limit(k)


# --- SQL statements of the results -------------------------------------------------

_CURRENT_CTE = """
current_listings AS (
  SELECT * FROM flat_listings
  QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY ingested_at DESC) = 1
)"""

UNIT_PRICE_BY_REGION_SQL = f"""
WITH {PRICED_LISTINGS_CTE}
SELECT p.region_code, r.region_name, count(*) AS rows, avg(price_m2) AS mean_price_m2,
       quantile_cont(price_m2, 0.5) AS median_price_m2, min(price_m2) AS min_price_m2,
       max(price_m2) AS max_price_m2
FROM priced_listings p LEFT JOIN region_catalog r ON r.region_code = p.region_code
GROUP BY p.region_code, r.region_name
"""

_MONTHLY = f"""{PRICED_LISTINGS_CTE},
monthly AS (
  SELECT region_code, strftime(posted_at, '%Y-%m') AS month, count(*) AS rows,
         quantile_cont(price_m2, 0.5) AS median_price_m2, avg(target) AS mean_target,
         sum(price_m2) AS s
  FROM priced_listings WHERE posted_at IS NOT NULL GROUP BY 1, 2
)"""

MONTHLY_UNIT_PRICE_INDEX_SQL = f"""
WITH {_MONTHLY}
SELECT region_code, month, rows, median_price_m2, mean_target FROM monthly
"""

ROLLING_UNIT_PRICE_INDEX_SQL = f"""
WITH {_MONTHLY},
m AS (SELECT *, CAST(substr(month, 1, 4) AS INTEGER) * 12 + CAST(substr(month, 6, 2) AS INTEGER) AS ord FROM monthly)
SELECT a.region_code, a.month, sum(b.rows) AS window_rows, sum(b.s) / sum(b.rows) AS rolling_mean_price_m2
FROM m a JOIN m b ON a.region_code IS NOT DISTINCT FROM b.region_code AND b.ord BETWEEN a.ord - 2 AND a.ord
GROUP BY a.region_code, a.month
"""

REGION_PRICE_RANKING_SQL = f"""
WITH {_MONTHLY}
SELECT month, region_code, median_price_m2,
       CAST(dense_rank() OVER (PARTITION BY month ORDER BY median_price_m2 DESC) AS INTEGER) AS price_rank
FROM monthly WHERE region_code IS NOT NULL AND rows >= 20
"""

_CURRENT_PRICED = f"""{_CURRENT_CTE},
{PRICED_LISTINGS_CTE.replace("FROM flat_listings", "FROM current_listings")}"""

TOP_PRICED_LISTINGS_PER_REGION_SQL = f"""
WITH {_CURRENT_PRICED}
SELECT region_code, listing_id, price_m2, price, area, CAST(price_rank AS INTEGER) AS price_rank FROM (
  SELECT *, rank() OVER (PARTITION BY region_code ORDER BY price_m2 DESC) AS price_rank
  FROM priced_listings WHERE region_code IS NOT NULL
) WHERE price_rank <= 10
"""

GEO_GRID_PRICE_MAP_SQL = f"""
WITH {PRICED_LISTINGS_CTE}
SELECT CAST(floor(geo_lat * 10) AS INTEGER) AS cell_lat, CAST(floor(geo_lon * 10) AS INTEGER) AS cell_lon,
       count(*) AS rows, count(DISTINCT listing_id) AS listings, quantile_cont(price_m2, 0.5) AS median_price_m2
FROM priced_listings WHERE geo_lat IS NOT NULL AND geo_lon IS NOT NULL
GROUP BY 1, 2
"""

UNIT_PRICE_HISTOGRAM_SQL = f"""
WITH {PRICED_LISTINGS_CTE},
b AS (
  SELECT CAST(least(19, floor((target - ln(80000)) / ((ln(450000) - ln(80000)) / 20))) AS INTEGER) AS bucket
  FROM priced_listings
),
c AS (SELECT bucket, count(*) AS rows FROM b GROUP BY bucket),
axis AS (SELECT CAST(range AS INTEGER) AS bucket FROM range(20))
SELECT a.bucket, ln(80000) + a.bucket * ((ln(450000) - ln(80000)) / 20) AS lower,
       ln(80000) + (a.bucket + 1) * ((ln(450000) - ln(80000)) / 20) AS upper,
       coalesce(c.rows, 0) AS rows,
       CASE WHEN sum(coalesce(c.rows, 0)) OVER () > 0
            THEN coalesce(c.rows, 0) / sum(coalesce(c.rows, 0)) OVER () ELSE 0.0 END AS share
FROM axis a LEFT JOIN c ON c.bucket = a.bucket
"""

PRICE_ROLLUP_REGION_MARKET_SQL = f"""
WITH {PRICED_LISTINGS_CTE}
SELECT CASE grouping(region_code, market) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS level,
       region_code, market, count(*) AS rows, avg(price_m2) AS mean_price_m2
FROM priced_listings GROUP BY ROLLUP (region_code, market)
"""

FLOOR_POSITION_PREMIUM_SQL = f"""
WITH {PRICED_LISTINGS_CTE},
p AS (SELECT *, CASE WHEN level <= 1 THEN 'ground' WHEN level = levels AND levels > 1 THEN 'top'
                     ELSE 'middle' END AS position FROM priced_listings)
SELECT levels_group, count(*) AS rows,
       avg(price_m2) FILTER (WHERE position = 'ground') AS ground_mean,
       avg(price_m2) FILTER (WHERE position = 'middle') AS middle_mean,
       avg(price_m2) FILTER (WHERE position = 'top') AS top_mean
FROM p GROUP BY levels_group
"""

LISTING_SUPPLY_DAILY_SQL = """
WITH f AS (
  SELECT listing_id, min(posted_at) AS first_post FROM flat_listings
  WHERE posted_at IS NOT NULL GROUP BY listing_id
),
r AS (
  SELECT f.listing_id, f.first_post, min(l.region_code) AS region_code
  FROM f JOIN flat_listings l ON l.listing_id = f.listing_id AND l.posted_at = f.first_post
  GROUP BY f.listing_id, f.first_post
)
SELECT region_code, CAST(first_post AS DATE) AS day, count(*) AS new_listings FROM r GROUP BY 1, 2
"""

_CURRENT_SCORED = f"""{_CURRENT_PRICED},
rows AS (
  SELECT listing_id, region_code, price, area, target, kitchen_area, material AS building_type,
         market AS object_type, rooms_label, level_group, levels_group, open_kitchen
  FROM priced_listings
),
{coefficient_ctes("flat_value_a")},
scored AS ({scored_sql("rows", "s.*")})"""

MOST_UNDERPRICED_LISTINGS_SQL = f"""
WITH {_CURRENT_SCORED}
SELECT region_code, listing_id, price, estimated_price, residual, CAST(gap_rank AS INTEGER) AS gap_rank FROM (
  SELECT *, exp(log_prediction) * area AS estimated_price, target - log_prediction AS residual,
         rank() OVER (PARTITION BY region_code ORDER BY target - log_prediction) AS gap_rank
  FROM scored WHERE region_code IS NOT NULL
) WHERE gap_rank <= 20
"""

VALUATION_GAP_BY_REGION_SQL = f"""
WITH {_CURRENT_SCORED}
SELECT s.region_code, r.region_name, count(*) AS listings,
       quantile_cont(s.price / (exp(s.log_prediction) * s.area), 0.5) AS median_ratio
FROM scored s LEFT JOIN region_catalog r ON r.region_code = s.region_code
GROUP BY s.region_code, r.region_name
"""

PRICE_CHANGE_SUMMARY_BY_REGION_SQL = f"""
WITH {_CURRENT_CTE},
d AS (SELECT DISTINCT * FROM flat_listings),
m AS (SELECT listing_id FROM d GROUP BY listing_id HAVING count(*) >= 2),
h AS (
  SELECT d.listing_id, d.price, lag(d.price) OVER w AS prev_price
  FROM d JOIN m USING (listing_id)
  WINDOW w AS (PARTITION BY d.listing_id ORDER BY d.ingested_at, d.price ASC NULLS FIRST)
)
SELECT c.region_code, count(*) AS revisions, count(*) FILTER (WHERE h.price - h.prev_price < 0) AS cuts,
       count(*) FILTER (WHERE h.price - h.prev_price > 0) AS raises,
       avg((h.price - h.prev_price) / h.prev_price) AS mean_change_share
FROM h JOIN current_listings c USING (listing_id)
WHERE h.price - h.prev_price IS NOT NULL AND h.prev_price > 0
GROUP BY c.region_code
"""

ROOMS_AREA_PROFILE_SQL = f"""
WITH {LABELLED_LISTINGS_CTE}
SELECT rooms_label, count(*) AS rows, quantile_cont(area, 0.5) AS median_area,
       avg(kitchen_area / area) AS mean_kitchen_share,
       avg(CASE WHEN open_kitchen = 'yes' THEN 1.0 ELSE 0.0 END) AS open_kitchen_share
FROM labelled_listings GROUP BY rooms_label
"""

STRATIFIED_LISTING_SAMPLE_SQL = f"""
WITH {_CURRENT_CTE}
SELECT listing_id, region_code, ingested_at, price, area FROM current_listings
WHERE ('0x' || substr(md5('42:keep:' || CAST(listing_id AS VARCHAR)), 1, 8))::BIGINT % 10000 < 1000
"""
