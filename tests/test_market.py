"""Market analytics against their SQL statements; sketches against exact answers."""

from __future__ import annotations

import math

import pytest

from tests.conftest import compare_with_sql, table_dir
from valora.plans import market as M

CASES = [
    ("unit_price_by_region", M.unit_price_by_region, M.UNIT_PRICE_BY_REGION_SQL),
    ("monthly_unit_price_index", M.monthly_unit_price_index, M.MONTHLY_UNIT_PRICE_INDEX_SQL),
    ("rolling_unit_price_index", M.rolling_unit_price_index, M.ROLLING_UNIT_PRICE_INDEX_SQL),
    ("region_price_ranking", M.region_price_ranking, M.REGION_PRICE_RANKING_SQL),
    ("top_priced_listings_per_region", M.top_priced_listings_per_region, M.TOP_PRICED_LISTINGS_PER_REGION_SQL),
    ("geo_grid_price_map", M.geo_grid_price_map, M.GEO_GRID_PRICE_MAP_SQL),
    ("unit_price_histogram", M.unit_price_histogram, M.UNIT_PRICE_HISTOGRAM_SQL),
    ("price_rollup_region_market", M.price_rollup_region_market, M.PRICE_ROLLUP_REGION_MARKET_SQL),
    ("floor_position_premium", M.floor_position_premium, M.FLOOR_POSITION_PREMIUM_SQL),
    ("listing_supply_daily", M.listing_supply_daily, M.LISTING_SUPPLY_DAILY_SQL),
    ("most_underpriced_listings", M.most_underpriced_listings, M.MOST_UNDERPRICED_LISTINGS_SQL),
    ("valuation_gap_by_region", M.valuation_gap_by_region, M.VALUATION_GAP_BY_REGION_SQL),
    ("price_change_summary_by_region", M.price_change_summary_by_region, M.PRICE_CHANGE_SUMMARY_BY_REGION_SQL),
    ("rooms_area_profile", M.rooms_area_profile, M.ROOMS_AREA_PROFILE_SQL),
    ("stratified_listing_sample", M.stratified_listing_sample, M.STRATIFIED_LISTING_SAMPLE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, duck_sf001, name, job, sql):
    compare_with_sql(job(spark, table_dir("sf0.01")), duck_sf001, sql)


def test_approx_quantiles_within_rank_error(spark, duck_sf001):
    got = {r["region_code"]: r for r in M.approx_unit_price_quantiles(spark, table_dir("sf0.01")).collect()}
    from valora.plans.listing_sql import PRICED_LISTINGS_CTE
    vals = duck_sf001.sql(f"WITH {PRICED_LISTINGS_CTE} SELECT region_code, list(price_m2 ORDER BY price_m2) FROM priced_listings GROUP BY 1").fetchall()
    assert len(vals) == len(got)
    for region, xs in vals:
        n = len(xs)
        r = got[region]
        assert r["rows"] == n
        for p, name in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            v = r[name]
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks, (region, name, v)
            assert min(abs(k - p * n) for k in range(ranks[0], ranks[-1] + 1)) <= 0.01 * n + 1


def test_approx_distinct_houses(spark, duck_sf001):
    got = {r["region_code"]: r for r in M.approx_distinct_houses_per_region(spark, table_dir("sf0.01")).collect()}
    exact = duck_sf001.sql(
        "SELECT region_code, count(*), count(DISTINCT house_id) FROM flat_listings WHERE house_id IS NOT NULL GROUP BY 1"
    ).fetchall()
    assert len(exact) == len(got)
    for region, rows, houses in exact:
        assert got[region]["rows"] == rows
        a = got[region]["approx_houses"]
        if houses < 100:
            assert a == houses
        else:
            assert abs(a - houses) <= 0.05 * houses


def test_most_requested(spark, duck_sf001):
    got = M.approx_most_requested_listings(spark, table_dir("sf0.01")).collect()
    exact = dict(duck_sf001.sql("SELECT listing_id, count(*) FROM price_requests WHERE listing_id IS NOT NULL GROUP BY 1").fetchall())
    n = sum(exact.values())
    assert len(got) == 20
    counts = [r["approx_requests"] for r in got]
    assert counts == sorted(counts, reverse=True)
    for r in got:
        assert exact[r["listing_id"]] <= r["approx_requests"] <= exact[r["listing_id"]] + 0.001 * n
    kth = sorted(exact.values(), reverse=True)[19]
    must = {k for k, v in exact.items() if v > 0.001 * n + kth}
    assert must <= {r["listing_id"] for r in got}


def test_sample_share(spark):
    from pyspark.sql import functions as F
    from valora.operators import split
    ids = spark.range(200000).select(F.col("id").alias("listing_id"))
    kept = ids.filter(split.keep_fraction(F.col("listing_id"), 0.1, 7)).count()
    assert abs(kept - 20000) <= 4 * math.sqrt(0.09 * 200000)
