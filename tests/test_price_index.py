"""The adjusted price index against least squares over the rows themselves."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from tests.conftest import table_dir
from valora import spec
from valora.operators import moments, prepare
from valora.plans import price_index
from valora.sources import tables


def test_index_equals_least_squares(spark):
    folder = table_dir("sf0.01")
    rows = prepare.prepare_labelled(tables.listings(spark, folder), keep=("posted_at", "region_code")).dropna(subset=["posted_at", "region_code"]).toPandas()
    rows["month"] = rows.posted_at.dt.strftime("%Y-%m")
    inputs = pd.get_dummies(rows[["month", "region_code", *spec.CATEGORICAL_FEATURES]].astype(str), dtype=float)
    inputs["kitchen"] = rows.kitchen_area - rows.kitchen_area.mean()
    effects = dict(zip(inputs.columns, np.linalg.lstsq(inputs.to_numpy(), rows.target.to_numpy(), rcond=None)[0]))
    found = {r.month: r for r in price_index.quality_adjusted_price_index(spark, folder).collect()}
    assert {m: r.rows for m, r in found.items()} == rows.month.value_counts().to_dict()
    first = min(found)
    assert found[first]["index"] == 100
    for month, row in found.items():
        assert row["index"] == pytest.approx(100 * np.exp(effects[f"month_{month}"] - effects[f"month_{first}"]), rel=1e-6)


def test_months_without_common_regions_have_no_index(spark, monkeypatch):
    # Made up for the test: prices double from January to February; March has a region of its own.
    flats = [(1, 1, 100_000), (1, 2, 200_000), (2, 1, 200_000), (3, 9, 150_000), (3, 9, 170_000)]
    rows = [(i, dt.datetime(2021, month, 5), dt.datetime(2021, 6, 1), region, None, None, None, None, 2, 0, 3, 9, 2, 50.0, 8.0, 50 * price)
            for i, (month, region, price) in enumerate(flats)]
    monkeypatch.setattr(tables, "listings", lambda spark, folder: spark.createDataFrame(rows, tables.LISTINGS_DDL))
    found = {r.month: tuple(r)[1:] for r in price_index.quality_adjusted_price_index(spark, "").collect()}
    assert found == {"2021-01": (2, 100.0), "2021-02": (1, pytest.approx(200.0, rel=1e-9)), "2021-03": (2, None)}
    monkeypatch.setattr(tables, "listings", lambda spark, folder: spark.createDataFrame([], tables.LISTINGS_DDL))
    assert price_index.quality_adjusted_price_index(spark, "").count() == 0


def test_months_and_regions_are_added_up_in_pairs(spark):
    # Made up for the test: no two rows share month, region and labels.
    features = ("month", "region_code", *spec.CATEGORICAL_FEATURES)
    rows = [(1, f"m{i % 20}", i // 20 % 15, *(str(i // 300 >> bit & 1) for bit in range(6)), 8.0, float(i)) for i in range(300 * 64)]
    df = spark.createDataFrame(rows, ["all", *features, spec.NUMERIC_FEATURE, "target"])
    sums = moments.sums_by_labels(df, "all", moments.groups_of(features), features)
    # 64 combinations of six labels, 20 months, 15 regions, and pairs of these with each other and twelve labels.
    assert sums.count() == 64 + 20 + 15 + 20 * 15 + (20 + 15) * 12
    market = moments.moments(df, "all", features)[1]
    inputs = pd.get_dummies(df.toPandas()[list(features)].astype(str), prefix_sep="=", dtype=float)
    inputs[moments.ONE], inputs[spec.NUMERIC_FEATURE], inputs[moments.TARGET] = 1.0, 8.0, [row[-1] for row in rows]
    inputs = inputs[market.names].to_numpy()
    assert market.rows == len(rows) and np.allclose(market.sums, inputs.T @ inputs, rtol=1e-12)
