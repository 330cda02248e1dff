"""Sources: listing CSV files bound by header name, with bad cells read as null."""

from __future__ import annotations

import os

import pytest


def test_listing_csv_binds_by_name_and_nulls_bad_cells(spark, scratch_dir):
    from valora.sources import listing_csv

    path = os.path.join(scratch_dir, "listings.csv")
    # made-up rows: reordered, upper-cased header, an extra column, a bad number and an empty cell
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("PRICE; area ;listing_id;rooms;extra\n")
        fh.write("4250000;42.5;1;3;x\n")
        fh.write("n/a;big;2;;y\n")
    rows = {r["listing_id"]: r for r in listing_csv.read_listings_csv(spark, path).collect()}
    assert rows[1]["price"] == 4250000 and rows[1]["area"] == 42.5 and rows[1]["rooms"] == 3
    assert rows[2]["price"] is None and rows[2]["area"] is None and rows[2]["rooms"] is None
    assert rows[1]["level"] is None  # absent from the header


def test_listing_csv_whole_numbers_and_differing_headers(spark, scratch_dir):
    from valora.sources import listing_csv

    # made-up files: whole numbers with a decimal point, then a second file with other column order
    with open(os.path.join(scratch_dir, "a.csv"), "w", encoding="utf-8") as fh:
        fh.write("level;area;price\n5.0;50.5;100.0\n 6 ;40;5.5\n")
    rows = {r["area"]: r for r in listing_csv.read_listings_csv(spark, scratch_dir).collect()}
    assert (rows[50.5]["level"], rows[50.5]["price"]) == (5, 100)
    assert (rows[40.0]["level"], rows[40.0]["price"]) == (6, None)
    with open(os.path.join(scratch_dir, "b.csv"), "w", encoding="utf-8") as fh:
        fh.write("area;level;price\n60;7;200\n")
    with pytest.raises(Exception, match="header"):
        listing_csv.read_listings_csv(spark, scratch_dir).collect()


def test_training_on_files_without_a_key(spark, scratch_dir):
    from tests.conftest import table_dir
    from valora.plans import training

    columns = ["building_type", "object_type", "level", "levels", "rooms", "area", "kitchen_area", "price"]
    listings = spark.read.parquet(os.path.join(table_dir("sf0.01"), "flat_listings.parquet")).select(*columns)
    source = os.path.join(scratch_dir, "csv")
    listings.coalesce(2).write.option("header", True).option("sep", ";").csv(source)
    metrics = training.training_job(spark, source, os.path.join(scratch_dir, "metrics"), os.path.join(scratch_dir, "model"), input_format="csv")
    rows = {r["sample"]: r["rows"] for r in metrics.collect()}
    assert 0.65 < rows["train"] / (rows["train"] + rows["test"]) < 0.75


def test_tolerant_parquet_reader_nulls_mistyped_values(spark, scratch_dir):
    from valora.sources import tables

    path = os.path.join(scratch_dir, "listings")
    # made-up rows with area stored as text and no price column
    spark.createDataFrame([(1, "42.5"), (2, "big")], "listing_id long, AREA string").write.parquet(path)
    rows = {r["listing_id"]: r for r in tables.read_listings_tolerant(spark, path).collect()}
    assert rows[1]["area"] == 42.5 and rows[2]["area"] is None and rows[1]["price"] is None


def test_prepare_job_splits_rows(spark, scratch_dir):
    from tests.conftest import table_dir
    from valora.plans import preparation

    folder = table_dir("sf0.001")
    preparation.prepare_job(spark, os.path.join(folder, "flat_listings.parquet"), scratch_dir)
    prepared = spark.read.parquet(os.path.join(scratch_dir, "prepared")).count()
    quarantined = spark.read.parquet(os.path.join(scratch_dir, "quarantine")).count()
    assert prepared + quarantined == spark.read.parquet(os.path.join(folder, "flat_listings.parquet")).count()


def test_filters_do_not_repeat_the_parsing_of_listing_files(spark, scratch_dir):
    from valora.operators import prepare
    from valora.sources import listing_csv

    path = os.path.join(scratch_dir, "lines")
    spark.createDataFrame([("kitchen_area;area",)], "value STRING").write.text(path)
    rows = prepare.prepare_labelled(listing_csv.read_listing_files(spark, path), keep=("listing_id",))
    filters = [line for line in rows._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Filter " in line]
    assert filters and not any("array_position" in line for line in filters)
