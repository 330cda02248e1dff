"""A price index that compares like with like."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valora import spec
from valora.operators import prepare
from valora.operators.moments import ONE, moments
from valora.sources import tables

INDEX_DDL = "month STRING, rows BIGINT, index DOUBLE"


def quality_adjusted_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Price level of every month, the first being 100, for flats of the same kind in the same region.

    The log price per m² is fitted as a sum of effects of month, region, the
    six labels and kitchen area.  A month has no index if its flats have too
    little in common with those of the first month to tell time from place or
    kind.  Listings without a posting time or region take no part.  The rows are
    read once and added up; the driver gets a number per pair of labels.
    """
    listed = prepare.prepare_labelled(tables.listings(spark, folder), keep=("posted_at", "region_code"))
    rows = listed.filter("posted_at is not null and region_code is not null").withColumns(
        {"month": F.date_format("posted_at", "yyyy-MM"), "all": F.lit("all")})
    results = []
    for market in moments(rows, "all", ("month", "region_code", *spec.CATEGORICAL_FEATURES)).values():
        months = [name for name in market.names if name.startswith("month=")]
        counts = market.sums[market.names.index(ONE)]
        for name, change in zip(months, market.differences(months[0], months)):
            level = None if change is None else 100 * math.exp(change)
            results.append((name.removeprefix("month="), round(counts[market.names.index(name)]), level))
    return spark.createDataFrame(results, INDEX_DDL)
