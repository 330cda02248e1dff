"""Listing-quality jobs against their SQL statements."""

from __future__ import annotations

import pytest

from tests.conftest import compare_with_sql, table_dir
from valora.plans import listings as Q

CASES = [
    ("latest_listing_versions", Q.latest_listing_versions, Q.LATEST_LISTING_VERSIONS_SQL),
    ("exact_duplicate_listings", Q.exact_duplicate_listings, Q.EXACT_DUPLICATE_LISTINGS_SQL),
    ("listing_price_history", Q.listing_price_history, Q.LISTING_PRICE_HISTORY_SQL),
    ("house_attribute_conflicts", Q.house_attribute_conflicts, Q.HOUSE_ATTRIBUTE_CONFLICTS_SQL),
    ("late_arrival_report", Q.late_arrival_report, Q.LATE_ARRIVAL_REPORT_SQL),
    ("geo_coordinate_anomalies", Q.geo_coordinate_anomalies, Q.GEO_COORDINATE_ANOMALIES_SQL),
    ("duplicate_listing_candidates", Q.duplicate_listing_candidates, Q.DUPLICATE_LISTING_CANDIDATES_SQL),
    ("unknown_region_listings", Q.unknown_region_listings, Q.UNKNOWN_REGION_LISTINGS_SQL),
    ("address_variant_groups", Q.address_variant_groups, Q.ADDRESS_VARIANT_GROUPS_SQL),
    ("write_partitioned_listing_store", Q.write_partitioned_listing_store, Q.WRITE_PARTITIONED_LISTING_STORE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, duck_sf001, name, job, sql):
    compare_with_sql(job(spark, table_dir("sf0.01")), duck_sf001, sql)


def test_store_rewrite_replaces(spark, scratch_dir):
    import os
    path = os.path.join(scratch_dir, "store")
    Q.write_listing_store(spark, table_dir("sf0.001"), path)
    Q.write_listing_store(spark, table_dir("sf0.001"), path)
    n = spark.read.parquet(table_dir("sf0.001") + "/flat_listings.parquet").count()
    assert Q.read_listing_store(spark, path).count() == n
    assert any(d.startswith("region_code=") for d in os.listdir(path))


def test_odd_tables_run(spark):
    """Tables with nulls, repeated rows and repeated keys go through every job."""
    folder = table_dir("odd")
    for _, job, _ in CASES[:-1]:
        job(spark, folder).count()


def test_price_history_splits_hot_listings(spark, duck_sf001):
    """Cutting every listing into time ranges gives the same history as ranking each whole listing."""
    compare_with_sql(Q.listing_price_history(spark, table_dir("sf0.01"), hot_rows=2), duck_sf001, Q.LISTING_PRICE_HISTORY_SQL)


def test_price_history_one_hot_listing(spark):
    import datetime
    from valora.operators import versions
    base = datetime.datetime(2020, 1, 1)
    # made-up history: one listing with many versions, some sharing a time, one without a price
    rows = [(1, base + datetime.timedelta(hours=i // 3), None if i == 7 else 1000 + (i * 37) % 101) for i in range(600)]
    rows += [(2, base, 5), (2, base + datetime.timedelta(days=3), 4)]
    df = spark.createDataFrame(rows, "listing_id long, ingested_at timestamp_ntz, price long")
    split = versions.price_history(df, hot_rows=50, splits=16).orderBy("listing_id", "version_no").collect()
    whole = versions.price_history(df, hot_rows=10**9).orderBy("listing_id", "version_no").collect()
    def key(r):
        return (r["listing_id"], r["version_no"], r["ingested_at"], r["price"], r["prev_price"], r["_prev_at"])

    assert [key(r) for r in split] == [key(r) for r in whole]
    assert [r["version_no"] for r in split if r["listing_id"] == 1] == list(range(1, 601))


def test_hot_listing_is_ranked_by_many_tasks(spark):
    import datetime
    from pyspark.sql import functions as F
    from valora.operators import versions
    base = datetime.datetime(2020, 1, 1)
    # made-up history of one listing with many versions
    df = spark.range(4000).select(
        (F.col("id") - F.col("id") + 1).alias("listing_id"),
        (F.lit(base) + F.make_interval(mins=F.col("id").cast("int"))).cast("timestamp_ntz").alias("ingested_at"),
        (F.col("id") % 97).alias("price"),
    )
    hist = versions.price_history(df, hot_rows=100, splits=8)
    hist.write.format("noop").mode("overwrite").save()
    plan = hist._jdf.queryExecution().executedPlan().toString()
    import re
    assert re.search(r"hashpartitioning\(listing_id#\d+L?, _b#\d+", plan)
    assert sorted(r[0] for r in hist.select("version_no").collect()) == list(range(1, 4001))
