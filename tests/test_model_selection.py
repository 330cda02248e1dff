"""Fits from second moments, against fitting the rows themselves."""

import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import table_dir
from valora import spec
from valora.operators import fit, prepare, score, split
from valora.operators.moments import moments
from valora.plans import model_selection
from valora.sources import tables

FOLDER = "sf0.01"


def rmse_of_separate_fit(train, test, params):
    linear = score.LinearModel.from_rows("m", fit.coefficient_rows(fit.fit(train, params), "m"))
    scored = test.withColumn("prediction", linear.log_score(score.feature_cols(test)))
    return scored.agg(F.sqrt(F.avg(F.pow(F.col("target") - F.col("prediction"), 2)))).first()[0]


@pytest.fixture(scope="module")
def rows(spark):
    df = prepare.prepare_labelled(tables.listings(spark, table_dir(FOLDER)), keep=("listing_id", "posted_at"))
    return df.withColumn("fold", split.hashed(F.col("listing_id")) % 3).withColumn("year", F.year("posted_at")).cache()


def test_cross_validation_equals_separate_fits(spark, rows):
    found = {(r.reg_param, r.elastic_net_param): r for r in model_selection.tune_penalty_settings(spark, table_dir(FOLDER)).collect()}
    assert len(found) == 9 and sum(r.best for r in found.values()) == 1
    assert min(found.values(), key=lambda r: r.mean_rmse).best
    train = split.with_sample(rows).filter("sample = 'train'")
    for strength, mix in ((0.07, 0.25), (0.001, 0.0)):
        params = spec.ModelParams(reg_param=strength, elastic_net_param=mix)
        errors = [rmse_of_separate_fit(train.filter(f"fold != {k}"), train.filter(f"fold = {k}"), params) for k in range(3)]
        assert found[strength, mix].mean_rmse == pytest.approx(sum(errors) / 3, abs=1e-4)


def test_backtest_equals_separate_fits(spark, rows):
    found = {r.year: r for r in model_selection.backtest_valuation_model(spark, table_dir(FOLDER)).collect()}
    years = sorted(r.year for r in rows.filter("year is not null").select("year").distinct().collect())
    assert sorted(found) == years[1:]
    for year in years[1:]:
        train, test = rows.filter(f"year < {year}"), rows.filter(f"year = {year}")
        average = train.agg(F.avg("target")).first()[0]
        baseline = test.agg(F.sqrt(F.avg(F.pow(F.col("target") - average, 2)))).first()[0]
        assert (found[year].train_rows, found[year].test_rows) == (train.count(), test.count())
        assert found[year].baseline_rmse == pytest.approx(baseline, abs=1e-7)
        assert found[year].rmse == pytest.approx(rmse_of_separate_fit(train, test, spec.ModelParams()), abs=1e-4)


def test_equal_targets_are_predicted(rows):
    same = rows.withColumn("target", F.lit(12.5))
    parts = moments(same, "fold")
    assert parts[0].rmse(parts[1].fit(0.07, 0.25)) == pytest.approx(0, abs=1e-5)
    assert math.isclose(sum(m.rows for m in parts.values()), same.count())


def test_regional_models_equal_separate_fits(spark, scratch_dir):
    listings = tables.listings(spark, table_dir(FOLDER))
    path = f"{scratch_dir}/models"
    found = {r.region_code: r for r in model_selection.regional_training_job(spark, listings, path).collect()}
    rows = split.with_sample(prepare.prepare_labelled(listings, keep=("listing_id", "region_code"))).cache()
    train, test = rows.filter("sample = 'train'"), rows.filter("sample = 'test'")
    counts = {r.region_code: r["count"] for r in train.filter("region_code is not null").groupBy("region_code").count().collect()}
    assert {region: r.train_rows for region, r in found.items()} == counts
    stored = spark.read.parquet(f"{path}/coefficients")
    by_size = sorted(counts, key=lambda region: (counts[region], region))
    for region in (by_size[-1], by_size[len(by_size) // 2]):
        here = f"region_code = {region}"
        assert found[region].test_rows == test.filter(here).count()
        assert found[region].regional_rmse == pytest.approx(rmse_of_separate_fit(train.filter(here), test.filter(here), spec.ModelParams()), abs=1e-4)
        assert found[region].national_rmse == pytest.approx(rmse_of_separate_fit(train, test.filter(here), spec.ModelParams()), abs=1e-4)
        own = score.load_model(stored, f"flat_value_region_{region}")
        held = test.filter(here)
        error = held.agg(F.sqrt(F.avg(F.pow(F.col("target") - own.log_score(score.feature_cols(held)), 2)))).first()[0]
        assert error == pytest.approx(found[region].regional_rmse, abs=1e-7)
    assert model_selection.regional_training_job(spark, listings.filter("false"), f"{scratch_dir}/none").count() == 0
