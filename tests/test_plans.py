"""Plan shape: filters reach the scan, columns are pruned, scoring has no shuffle or Python,
ranked reports cut top-k per partition before the shuffle, and nothing forms all pairs."""

from __future__ import annotations

import re

import pytest

from tests.conftest import table_dir
from valora.plans import listings, market, preparation, requests


def _executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


def test_preparation_pushes_filters_and_prunes_columns(spark):
    plan = _formatted(preparation.prepare_training_table(spark, table_dir("sf0.01")))
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", plan).group(1)
    for f in ("IsNotNull(area)", "GreaterThan(area,10.0)", "GreaterThanOrEqual(kitchen_area,0.0)", "GreaterThan(price,0)"):
        assert f in pushed
    schema = re.search(r"ReadSchema: (struct<[^\n]*>)", plan).group(1)
    assert "address" not in schema and "geo_lat" not in schema and "house_id" not in schema


def test_ranked_reports_limit_before_shuffle(spark):
    for job in (market.top_priced_listings_per_region, market.most_underpriced_listings):
        plan = _executed_plan(job(spark, table_dir("sf0.01")))
        assert re.search(r"WindowGroupLimit .*Partial", plan)


@pytest.mark.parametrize("job", [listings.duplicate_listing_candidates, requests.asking_vs_estimate,
                                 market.price_change_summary_by_region])
def test_no_all_pairs(spark, job):
    plan = _executed_plan(job(spark, table_dir("sf0.01")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_salted_join_spreads_a_hot_key(spark):
    from pyspark.sql import functions as F
    from valora.session import salted_join
    # made-up rows: key 1 holds most rows of the big side
    big = spark.range(5000).select(F.when(F.col("id") < 4000, 1).otherwise(F.col("id")).alias("k"), F.col("id").alias("v"))
    dim = spark.range(5000).select(F.col("id").alias("k"), (F.col("id") * 10).alias("w"))
    salted = salted_join(big, dim, ["k"], hot_rows=100, salts=8)
    plain = big.join(dim, ["k"])
    assert salted.exceptAll(plain).count() == 0 and plain.exceptAll(salted).count() == 0
    left = salted_join(big.union(spark.createDataFrame([(99999, 1)], "k long, v long")), dim, ["k"], how="left", hot_rows=100)
    assert left.count() == 5001
    plan = _executed_plan(salted)
    assert "_salt" in plan
