"""Feed parsing against its SQL statements, plus lines built here for every dirty case."""

from __future__ import annotations

import datetime

import pytest

from tests.conftest import compare_with_sql, table_dir
from valora.operators import prepare
from valora.plans import feed as FJ
from valora.sources import feed as fs

CASES = [
    ("ingest_listing_feed", FJ.ingest_listing_feed, FJ.INGEST_LISTING_FEED_SQL),
    ("feed_line_quarantine", FJ.feed_line_quarantine, FJ.FEED_LINE_QUARANTINE_SQL),
    ("feed_file_header_audit", FJ.feed_file_header_audit, FJ.FEED_FILE_HEADER_AUDIT_SQL),
    ("merge_feed_into_listings", FJ.merge_feed_into_listings, FJ.MERGE_FEED_INTO_LISTINGS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, duck_sf001, name, job, sql):
    compare_with_sql(job(spark, table_dir("sf0.01")), duck_sf001, sql)


T0 = datetime.datetime(2020, 1, 1, 12, 0, 0)


def _feed(spark, files):
    rows = []
    for name, lines in files.items():
        for i, line in enumerate(lines, start=1):
            rows.append((name, i, T0, line))
    return spark.createDataFrame(rows, "file_name string, line_no int, received_at timestamp_ntz, line string")


def test_dirty_lines(spark):
    # a made-up incoming file with one line for each kind of dirt
    files = {
        "a.csv": [
            "﻿ Listing_ID ;price;AREA;date;time;level;postal_code",
            '7;"1000";42.5;2020-05-01;10:00:00;5.0;123',  # quoted price, whole-valued floor
            "8;n/a;42,5;01.05.2020;10:00:00;x;1",  # null token, decimal comma, other date form, word
            "",  # blank
            "  \r",  # blank with carriage return
            "9;1;2;3",  # too few fields
            "abc;1;2;2020-01-01;00:00:00;1;1",  # listing id not a number
            "10;2000;50;2020-02-30;25:00:00;-;?\r",  # bad date and time, null tokens, trailing CR
        ]
    }
    parsed = fs.parse_feed(_feed(spark, files))
    rows = {r["line_no"]: r for r in parsed.rows.collect()}
    q = {r["line_no"]: r["reason"] for r in parsed.quarantine.collect()}
    assert sorted(rows) == [2, 3, 8]
    assert q == {6: "field_count", 7: "bad_listing_id"}
    assert rows[2]["price"] == 1000 and rows[2]["level"] == 5 and rows[2]["area"] == 42.5
    assert rows[2]["posted_at"] == datetime.datetime(2020, 5, 1, 10, 0, 0) and rows[2]["bad_cells"] == 0
    assert rows[2]["geo_lat"] is None and rows[2]["region_code"] is None
    assert rows[3]["price"] is None and rows[3]["area"] is None and rows[3]["posted_at"] is None
    assert rows[3]["bad_cells"] == 3  # area, date, level
    assert rows[8]["posted_at"] is None and rows[8]["bad_cells"] == 2
    audit = fs.header_audit(_feed(spark, files)).first()
    assert audit["unknown"] == ["postal_code"] and audit["standard_order"] is False
    assert audit["missing"] == ["geo_lat", "geo_lon", "region", "building_type", "levels", "rooms",
                                "kitchen_area", "object_type"]
    assert (audit["data_lines"], audit["blank_lines"], audit["output_lines"], audit["quarantined_lines"]) == (7, 2, 3, 2)


def test_every_line_accounted_for(spark):
    folder = table_dir("sf0.01")
    from pyspark.sql import functions as F
    from valora.sources import tables
    feed = tables.listing_feed(spark, folder)
    c = fs.classify(feed)
    kinds = {r["kind"]: r["count"] for r in c.groupBy("kind").count().collect()}
    assert sum(kinds.values()) == feed.filter(F.col("line_no") > 1).count()
    assert kinds["row"] == FJ.ingest_listing_feed(spark, folder).count()


def test_merge_rerun_changes_nothing(spark, scratch_dir):
    import os
    folder = table_dir("sf0.001")
    first = os.path.join(scratch_dir, "merged1")
    second = os.path.join(scratch_dir, "merged2")
    FJ.merge_job(spark, os.path.join(folder, "flat_listings.parquet"), os.path.join(folder, "listing_feed.parquet"), first)
    FJ.merge_job(spark, first, os.path.join(folder, "listing_feed.parquet"), second)
    a = spark.read.parquet(first).drop("source")
    b = spark.read.parquet(second).drop("source")
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_cleaning_parses_each_cell_once(spark):
    feed = spark.createDataFrame([("a", 1, None, "listing_id")], "file_name STRING, line_no INT, received_at TIMESTAMP_NTZ, line STRING")
    rows = prepare.prepare_labelled(fs.parse_feed(feed).rows, keep=("listing_id",))
    assert 0 < rows._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") <= len(fs.FIELD_TYPES)


def test_quotes_of_a_cell_are_removed_once(spark):
    plan = fs.classify(_feed(spark, {"a.csv": ["listing_id;price", '1;"2"']}))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count('^"(.*)"$') == 1
