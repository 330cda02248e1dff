"""Exact group percentiles against numpy, with brackets forced small so refinement runs."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import udf

from valora.operators.stats import group_percentiles


@pytest.mark.parametrize("wanted", [{"median": 0.5}, {"low": 0.1, "median": 0.5, "high": 0.95, "top": 1.0}])
def test_matches_numpy(spark, wanted):
    rng = random.Random(1)
    rows = []
    # made-up values: a null group, a one-row group, a wide group and a group full of ties
    for g, n in ((None, 5), (1, 1), (2, 12000), (3, 9000)):
        for _ in range(n):
            v = rng.choice([rng.random() * 100, 42.0, float(rng.randint(0, 5))]) if g == 3 else rng.gauss(0, 1)
            rows.append((g, v))
    rows += [(2, None), (2, float("nan"))]
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r.g: r for r in group_percentiles(df, ["g"], "v", wanted, max_bracket_rows=100, buckets=16).collect()}
    pdf = pd.DataFrame([r for r in rows if r[1] is not None and r[1] == r[1]], columns=["g", "v"])
    assert len(got) == 4
    for g, part in pdf.groupby("g", dropna=False):
        key = None if pd.isna(g) else int(g)
        for name, p in wanted.items():
            assert got[key][name] == pytest.approx(float(np.quantile(part["v"].to_numpy(), p)), abs=1e-12)


def test_each_value_is_computed_once(spark):
    seen = spark.sparkContext.accumulator(0)

    @udf("double")
    def counted(x):
        seen.add(1)
        return float(x)

    group_percentiles(spark.range(100).select(counted("id").alias("v")), [], "v", {"median": 0.5})
    assert seen.value == 100
