"""Grouping adverts by flat and finding comparables, against plain loops."""

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from tests.conftest import table_dir
from valora.operators.components import component_of
from valora.plans import flats, listings
from valora.sources import tables

START = dt.datetime(2020, 1, 1)


def expected_flats(rows):
    """Smallest listing_id reachable over close adverts."""
    top = {r[0]: r[0] for r in rows}

    def find(i):
        while top[i] != i:
            i = top[i]
        return i

    for at, (i, *key, area, posted) in enumerate(rows):
        for j, *other, area_j, posted_j in rows[:at]:
            if (None not in (*key, area, posted, area_j, posted_j) and key == other and abs(area - area_j) <= 1.0
                    and abs(posted - posted_j) <= dt.timedelta(days=30) and (a := find(i)) != (b := find(j))):
                top[max(a, b)] = min(a, b)
    return {i: find(i) for i in top}


def flats_of(spark, rows, monkeypatch):
    df = spark.createDataFrame(rows, "listing_id BIGINT, house_id BIGINT, level INT, rooms INT, area DOUBLE, posted_at TIMESTAMP_NTZ")
    monkeypatch.setattr(tables, "listings", lambda spark, folder: df.repartition(5))
    found = flats.group_listings_by_flat(spark, "").collect()
    sizes = {}
    for r in found:
        sizes[r.flat_id] = sizes.get(r.flat_id, 0) + 1
    assert all(r.listings == sizes[r.flat_id] for r in found)
    return {r.listing_id: r.flat_id for r in found}


def test_flats_equal_union_find(spark, monkeypatch):
    # Made up for the test: one large house, several versions a listing, missing values, gaps of exactly the limits.
    rng = random.Random(4)
    rows = []
    for _ in range(700):
        house = rng.choice([1, 1, 1, 2, 3, None])
        posted = START + dt.timedelta(days=rng.randrange(0, 1500, 5), seconds=rng.choice([0, 0, 1]))
        rows.append((rng.randrange(500), house, rng.choice([1, 2]), rng.choice([1, 2, None]), rng.choice([30 + rng.randrange(0, 400) / 4, None, 44.5]), posted))
    assert flats_of(spark, rows, monkeypatch) == expected_flats(rows)


def test_a_chain_of_a_thousand_adverts_is_one_flat(spark, monkeypatch):
    rows = [(i, 7, 3, 2, 50.0 + (i % 2) / 2, START + dt.timedelta(days=30 * i)) for i in range(1000)]
    assert set(flats_of(spark, rows, monkeypatch).values()) == {0}


def test_duplicate_candidates_share_a_flat(spark):
    folder = table_dir("sf0.001")
    flat = {r.listing_id: r.flat_id for r in flats.group_listings_by_flat(spark, folder).collect()}
    assert len(flat) == tables.listings(spark, folder).select("listing_id").distinct().count()
    pairs = listings.duplicate_listing_candidates(spark, folder).collect()
    assert pairs and all(flat[p[0]] == flat[p[1]] for p in pairs)


def test_components_of_no_edges(spark):
    assert component_of(spark.createDataFrame([], "a BIGINT, b BIGINT")).count() == 0


def test_components_read_their_edges_once(spark):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    edges = spark.createDataFrame([(1, 2), (2, 3), (7, 7), (9, 8)], "a BIGINT, b BIGINT").mapInArrow(count, "a BIGINT, b BIGINT")
    assert {tuple(r) for r in component_of(edges).collect()} == {(1, 1), (2, 1), (3, 1), (7, 7), (8, 8), (9, 8)}
    assert read.value == 4


@pytest.mark.parametrize("k", [2, 5, 40])
@pytest.mark.parametrize("merged", [True, False])
def test_nearest_in_area_equals_sorting(spark, k, merged):
    # Without merging, the areas of a kind lie in several ranges, some shorter than k.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", merged)
    try:
        check_nearest_in_area(spark, k)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def check_nearest_in_area(spark, k):
    # Made up for the test: many ties in area and time.
    rng = random.Random(k)
    rows = [(i, START + dt.timedelta(days=rng.randrange(5)), rng.choice("ab"), rng.choice([40.0, 40.0, 41.5, rng.randrange(300, 900) / 10]), float(i)) for i in range(150)]
    df = spark.createDataFrame([*rows, (997, START, None, 50.0, 1.0), (998, START, None, 50.0, 1.0), (999, START, "alone", 50.0, 1.0)], "listing_id BIGINT, ingested_at TIMESTAMP_NTZ, kind STRING, area DOUBLE, price_m2 DOUBLE")
    found = {(r.listing_id, r.comp_rank): (r.comparable_id, r.area_diff, r.comparable_price_m2) for r in flats.nearest_in_area(df, ["kind"], k).collect()}
    expected = {}
    for i, _, kind, area, _ in rows:
        others = sorted((abs(r[3] - area), START - r[1], r[0], r[4]) for r in rows if r[2] == kind and r[0] != i)
        expected |= {(i, rank): (j, gap, price) for rank, (gap, _, j, price) in enumerate(others[:k], 1)}
    assert found == expected


def test_lists_of_neighbours_stay_where_they_are_made(spark):
    df = spark.createDataFrame([(1, START, "a", 50.0, 1.0)], "listing_id BIGINT, ingested_at TIMESTAMP_NTZ, kind STRING, area DOUBLE, price_m2 DOUBLE")
    execution = flats.nearest_in_area(df, ["kind"], 5)._jdf.queryExecution()
    plan = execution.explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert moved and not [columns for columns in moved if "_near#" in columns]


def test_comparables_per_group(spark):
    folder = table_dir("sf0.001")
    per_listing = flats.comparable_listings(spark, folder).groupBy("listing_id").agg(F.count("*").alias("n"), F.max("comp_rank").alias("last"))
    assert per_listing.filter("n != last or n > 5").count() == 0 and per_listing.count() > 0
