"""The model in service: switches, failed runs, stored models and training files."""

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import table_dir
from valora.operators import fit
from valora.plans import feed, model_service, preparation, training
from valora.sources import listing_csv, tables

FOLDER = "sf0.001"


def test_a_better_model_is_served(spark, scratch_dir):
    folder = table_dir(FOLDER)
    model_service.start_store(spark, scratch_dir, tables.coefficients(spark, folder), "flat_value_a")

    def refresh():
        found = model_service.refresh_job(spark, tables.listings(spark, folder), tables.listing_feed(spark, folder), scratch_dir)
        return {r.role: r for r in found.collect()}

    found = refresh()
    assert found["challenger"].rmse < found["champion"].rmse and found["challenger"].serving and not found["champion"].serving
    number, serving = model_service.model_in_service(spark, scratch_dir)
    assert (number, serving.name) == (2, "flat_value_fit")
    version = spark.read.parquet(os.path.join(scratch_dir, "serving")).filter("number = 2").first()["version"]
    rejected = spark.read.parquet(os.path.join(scratch_dir, "versions", version, "quarantine"))
    assert rejected.count() == feed.feed_line_quarantine(spark, folder).count()
    # The same rows again: a tie keeps the champion.
    again = refresh()
    assert again["champion"].serving and not again["challenger"].serving
    assert model_service.model_in_service(spark, scratch_dir)[0] == 2


def test_a_failed_run_leaves_the_old_model_in_service(spark, scratch_dir, monkeypatch):
    folder = table_dir(FOLDER)
    model_service.start_store(spark, scratch_dir, tables.coefficients(spark, folder), "flat_value_a")

    def lose_power(spark, model, path, name):
        fit.coefficient_table(spark, model, name).write.parquet(os.path.join(path, "coefficients"))
        raise OSError("made up for the test")

    monkeypatch.setattr(fit, "save_model", lose_power)
    with pytest.raises(OSError):
        model_service.refresh_job(spark, tables.listings(spark, folder), tables.listing_feed(spark, folder), scratch_dir)
    assert model_service.model_in_service(spark, scratch_dir)[1].name == "flat_value_a"


def test_without_listings_the_champion_stays(spark, scratch_dir):
    folder = table_dir(FOLDER)
    model_service.start_store(spark, scratch_dir, tables.coefficients(spark, folder), "flat_value_a")
    empty = (tables.listings(spark, folder).filter("false"), tables.listing_feed(spark, folder).filter("false"))
    assert model_service.refresh_job(spark, *empty, scratch_dir).count() == 0
    assert model_service.model_in_service(spark, scratch_dir)[1].name == "flat_value_a"


def test_stored_models_predict_like_the_fitted_one(spark):
    found = {r["sample"]: r for r in model_service.model_store_round_trip(spark, table_dir(FOLDER)).collect()}
    assert set(found) == {"train", "test"}
    assert max(max(r.model_difference, r.table_difference) for r in found.values()) <= 1e-6
    assert sum(r["rows"] for r in found.values()) == preparation.prepare_training_table(spark, table_dir(FOLDER)).count()


def test_column_order_and_number_style_change_nothing(spark, scratch_dir):
    columns = ["level", "levels", "rooms", "kitchen_area", "building_type", "object_type", "area", "price"]
    listings = tables.listings(spark, table_dir(FOLDER)).select(*columns)
    plain, mixed = os.path.join(scratch_dir, "plain"), os.path.join(scratch_dir, "mixed")
    listings.write.option("header", True).option("sep", ";").csv(plain)
    low = listings.filter("level < 5 or level is null").withColumn("level", F.concat(F.col("level").cast("string"), F.lit(".0")))
    low.select(*reversed(columns)).write.option("header", True).option("sep", ";").csv(mixed)
    listings.filter("level >= 5").write.mode("append").option("header", True).option("sep", ";").csv(mixed)
    read = [listing_csv.read_listing_files(spark, path).select(*columns) for path in (plain, mixed)]
    assert read[0].exceptAll(listings).isEmpty() and read[1].exceptAll(listings).isEmpty() and read[1].count() == listings.count()
    results = [{r["sample"]: (r["rows"], pytest.approx(r["rmse"], abs=1e-6)) for r in training.training_job(
        spark, path, os.path.join(path, "_metrics"), os.path.join(path, "_model"), input_format="listing_files").collect()} for path in (plain, mixed)]
    assert results[0] == results[1]
