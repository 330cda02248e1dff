"""Preparation jobs: the training table, unlabelled listings and rule reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valora import spec
from valora.operators import prepare
from valora.plans.listing_sql import LABELLED_LISTINGS_CTE, PRICED_LISTINGS_CTE
from valora.sources import tables


def prepare_training_table(spark: SparkSession, folder: str, profile: str = "consistent") -> DataFrame:
    """Clean, priced listings with the six labels, price per m² and the log target."""
    return prepare.prepare_labelled(tables.listings(spark, folder), spec.PROFILES[profile])


def prepare_training_table_as_trained(spark: SparkSession, folder: str) -> DataFrame:
    """The training table under the as_trained profile: market and material recodes swapped."""
    return prepare_training_table(spark, folder, profile="as_trained")


def prepare_unlabelled_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Consistent listings with the model's labels; price is never read."""
    return prepare.prepare_unlabelled(tables.listings(spark, folder))


def prepare_job(spark: SparkSession, listings_path: str, out_dir: str, profile: str = "consistent") -> None:
    """Write the training table and, next to it, the quarantine of the rows it drops."""
    import os

    listings = tables.read_listings_tolerant(spark, listings_path)
    prepare.prepare_labelled(listings, spec.PROFILES[profile]).write.mode("overwrite").parquet(
        os.path.join(out_dir, "prepared")
    )
    prepare.quarantine(listings).write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))


def listing_rule_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Rows breaking each cleaning rule, and rows passing all of them."""
    return prepare.rule_failure_counts(tables.listings(spark, folder))


def rule_failures_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Per region (null its own group): listing rows, rows breaking each cleaning rule, and rows passing all."""
    df = tables.listings(spark, folder)
    flags = prepare.rule_flags(df)
    any_failed = None
    for c in flags.values():
        any_failed = c if any_failed is None else (any_failed | c)
    return df.groupBy("region_code").agg(
        F.count("*").alias("rows"),
        *[F.count_if(c).alias(name) for name, c in flags.items()],
        F.count_if(~any_failed).alias("all_passed"),
    )


def quarantine_invalid_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Every listing row the training table drops, with the rules it breaks."""
    return prepare.quarantine(tables.listings(spark, folder))


def unit_price_by_rooms(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean price per m² and mean log target of valid listings per room label."""
    return (
        prepare_training_table(spark, folder)
        .groupBy("rooms_label")
        .agg(
            F.count("*").alias("rows"),
            F.avg("price_m2").alias("mean_price_m2"),
            F.avg("target").alias("mean_target"),
        )
    )


PREPARE_TRAINING_TABLE_SQL = f"""
WITH {PRICED_LISTINGS_CTE}
SELECT listing_id, ingested_at, kitchen_area, material AS building_type, market AS object_type,
       area, price, rooms_label, level_group, levels_group, open_kitchen, price_m2, target
FROM priced_listings
"""

PREPARE_TRAINING_TABLE_AS_TRAINED_SQL = f"""
WITH {PRICED_LISTINGS_CTE}
SELECT listing_id, ingested_at, kitchen_area, bt_market AS building_type,
       ot_material AS object_type, area, price, rooms_label, level_group, levels_group,
       open_kitchen, price_m2, target
FROM priced_listings
"""

PREPARE_UNLABELLED_LISTINGS_SQL = f"""
WITH {LABELLED_LISTINGS_CTE}
SELECT listing_id, ingested_at, region_code, kitchen_area, material AS building_type,
       market AS object_type, area, rooms_label, level_group, levels_group, open_kitchen
FROM labelled_listings
"""

_RULE_FLAGS_CTE = """
flags AS (
  SELECT listing_id, ingested_at,
    NOT (area IS NOT NULL AND isfinite(area) AND kitchen_area IS NOT NULL
         AND isfinite(kitchen_area) AND level IS NOT NULL AND levels IS NOT NULL) AS missing_value,
    coalesce(isfinite(area) AND area <= 10, false) AS min_area,
    coalesce(isfinite(area) AND isfinite(kitchen_area) AND kitchen_area >= area, false) AS kitchen_fits,
    coalesce(level > levels, false) AS floor_in_building,
    coalesce(isfinite(kitchen_area) AND kitchen_area < 0, false) AS kitchen_non_negative,
    (price IS NULL OR price <= 0) AS positive_price,
    coalesce(price > 0 AND isfinite(area) AND area > 0
             AND (price / area < 80000 OR price / area > 450000), false) AS unit_price_band
  FROM flat_listings
)"""

LISTING_RULE_FAILURES_SQL = f"""
WITH {_RULE_FLAGS_CTE}
SELECT rule, failing_rows FROM (
  SELECT 1 AS o, 'missing_value' AS rule, count(*) FILTER (WHERE missing_value) AS failing_rows FROM flags
  UNION ALL SELECT 2, 'min_area', count(*) FILTER (WHERE min_area) FROM flags
  UNION ALL SELECT 3, 'kitchen_fits', count(*) FILTER (WHERE kitchen_fits) FROM flags
  UNION ALL SELECT 4, 'floor_in_building', count(*) FILTER (WHERE floor_in_building) FROM flags
  UNION ALL SELECT 5, 'kitchen_non_negative', count(*) FILTER (WHERE kitchen_non_negative) FROM flags
  UNION ALL SELECT 6, 'positive_price', count(*) FILTER (WHERE positive_price) FROM flags
  UNION ALL SELECT 7, 'unit_price_band', count(*) FILTER (WHERE unit_price_band) FROM flags
  UNION ALL SELECT 8, 'all_passed', count(*) FILTER (WHERE NOT (missing_value OR min_area
      OR kitchen_fits OR floor_in_building OR kitchen_non_negative OR positive_price
      OR unit_price_band)) FROM flags
) ORDER BY o
"""

QUARANTINE_INVALID_LISTINGS_SQL = f"""
WITH {_RULE_FLAGS_CTE}
SELECT listing_id, ingested_at, reasons FROM (
  SELECT listing_id, ingested_at, list_filter([
    CASE WHEN missing_value THEN 'missing_value' END,
    CASE WHEN min_area THEN 'min_area' END,
    CASE WHEN kitchen_fits THEN 'kitchen_fits' END,
    CASE WHEN floor_in_building THEN 'floor_in_building' END,
    CASE WHEN kitchen_non_negative THEN 'kitchen_non_negative' END,
    CASE WHEN positive_price THEN 'positive_price' END,
    CASE WHEN unit_price_band THEN 'unit_price_band' END], lambda x: x IS NOT NULL) AS reasons
  FROM flags
) WHERE len(reasons) > 0
"""

UNIT_PRICE_BY_ROOMS_SQL = f"""
WITH {PRICED_LISTINGS_CTE}
SELECT rooms_label, count(*) AS rows, avg(price_m2) AS mean_price_m2, avg(target) AS mean_target
FROM priced_listings GROUP BY rooms_label
"""

RULE_FAILURES_BY_REGION_SQL = f"""
WITH {_RULE_FLAGS_CTE.replace("SELECT listing_id, ingested_at,", "SELECT listing_id, ingested_at, region_code,")}
SELECT region_code, count(*) AS rows,
  count(*) FILTER (WHERE missing_value) AS missing_value,
  count(*) FILTER (WHERE min_area) AS min_area,
  count(*) FILTER (WHERE kitchen_fits) AS kitchen_fits,
  count(*) FILTER (WHERE floor_in_building) AS floor_in_building,
  count(*) FILTER (WHERE kitchen_non_negative) AS kitchen_non_negative,
  count(*) FILTER (WHERE positive_price) AS positive_price,
  count(*) FILTER (WHERE unit_price_band) AS unit_price_band,
  count(*) FILTER (WHERE NOT (missing_value OR min_area OR kitchen_fits OR floor_in_building
                              OR kitchen_non_negative OR positive_price OR unit_price_band)) AS all_passed
FROM flags GROUP BY region_code
"""
