"""Choosing and judging the valuation model: penalty settings, past years, and a model per region."""

from __future__ import annotations

import os
from itertools import accumulate
from statistics import mean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valora import spec
from valora.operators import prepare, split
from valora.operators.fit import COEFFICIENT_SCHEMA
from valora.operators.moments import ONE, TARGET, moments
from valora.session import new_work_dir
from valora.sources import tables

PARAMS = spec.ModelParams()
FOLDS = 3


def tune_penalty_settings(
    spark: SparkSession, folder: str, strengths: tuple[float, ...] = (0.001, 0.01, 0.07), mixes: tuple[float, ...] = (0.0, 0.25, 0.75)
) -> DataFrame:
    """Mean cross-validation error of every penalty strength and mix on the training sample; one row is the best.

    All versions of a listing lie in one fold.  The rows are read once for all
    settings and folds.  Without rows in at least two folds there is no result.
    """
    rows = split.with_sample(prepare.prepare_labelled(tables.listings(spark, folder), keep=("listing_id",)))
    # A fold is the same number as the sample's bucket, taken before it is cut to the number of buckets.
    folds = moments(rows.filter("sample = 'train'").withColumn("fold", split.hashed(F.col("listing_id"), PARAMS.split_seed) % FOLDS), "fold")
    results = []
    for strength in strengths if len(folds) > 1 else ():
        for mix in mixes:
            errors = []
            for left_out, held in folds.items():
                first, *others = (m for fold, m in folds.items() if fold != left_out)
                errors.append(held.rmse(sum(others, first).fit(strength, mix)))
            results.append((strength, mix, mean(errors)))
    best = min(results, key=lambda r: r[2], default=None)
    return spark.createDataFrame([(*r, r is best) for r in results],
                                 "reg_param DOUBLE, elastic_net_param DOUBLE, mean_rmse DOUBLE, best BOOLEAN")


def backtest_valuation_model(spark: SparkSession, folder: str) -> DataFrame:
    """For every year but the first, the error of a model fitted on all earlier years, next to that of their mean target."""
    rows = prepare.prepare_labelled(tables.listings(spark, folder), keep=("posted_at",)).filter("posted_at is not null")
    years = sorted(moments(rows.withColumn("year", F.year("posted_at")), "year").items())
    results = []
    for (year, own), earlier in zip(years[1:], accumulate(m for _, m in years[:-1])):
        weights = earlier.fit(PARAMS.reg_param, PARAMS.elastic_net_param)
        one, target = earlier.names.index(ONE), earlier.names.index(TARGET)
        flat = 0 * weights
        flat[one] = earlier.sums[one, target] / earlier.rows
        results.append((year, earlier.rows, own.rows, own.rmse(weights), own.rmse(flat)))
    return spark.createDataFrame(results, "year INT, train_rows BIGINT, test_rows BIGINT, rmse DOUBLE, baseline_rmse DOUBLE")


NATIONAL = "flat_value_national"
REGIONAL_DDL = "region_code INT, train_rows BIGINT, test_rows BIGINT, regional_rmse DOUBLE, national_rmse DOUBLE"


def regional_training_job(spark: SparkSession, listings: DataFrame, path: str, params: spec.ModelParams = PARAMS) -> DataFrame:
    """Fit a model on all training rows and one on those of each region; compare both on the region's test rows.

    ``<path>/coefficients`` gets all models in one coefficient table, named
    ``flat_value_national`` and ``flat_value_region_<code>``.  Listings without a
    region only serve the national model.  The rows are read once for all models;
    what reaches the driver grows with the number of regions alone.
    """
    rows = split.with_sample(prepare.prepare_labelled(listings, keep=("listing_id", "region_code")), "listing_id",
                             params.train_fraction, params.split_seed)
    parts = {tuple(part): m for part, m in moments(rows.withColumn("part", F.struct("region_code", "sample")), "part").items()}
    train = {region: m for (region, sample), m in parts.items() if sample == "train"}
    coefficients, results = [], []
    if train:
        first, *others = train.values()
        everywhere = sum(others, first)
        national = everywhere.fit(params.reg_param, params.elastic_net_param)
        coefficients += everywhere.coefficient_rows(national, NATIONAL)
    for region in sorted(train.keys() - {None}):
        own, test = train[region], parts.get((region, "test"))
        weights = own.fit(params.reg_param, params.elastic_net_param)
        coefficients += own.coefficient_rows(weights, f"flat_value_region_{region}")
        errors = (test.rows, test.rmse(weights), test.rmse(national)) if test else (0, None, None)
        results.append((region, own.rows, *errors))
    spark.createDataFrame(coefficients, COEFFICIENT_SCHEMA).coalesce(1).write.parquet(os.path.join(path, "coefficients"))
    return spark.createDataFrame(results, REGIONAL_DDL)


def train_regional_models(spark: SparkSession, folder: str) -> DataFrame:
    """Per region, the test error of its own model next to that of the national one."""
    return regional_training_job(spark, tables.listings(spark, folder), new_work_dir(spark, "regional-models"))
