"""Listing versions: current rows, exact repeats and price histories.

Everything here is an aggregation keyed by listing, so a listing with very
many rows is pre-aggregated on the map side before the shuffle instead of
being gathered whole into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valora.functions.times import epoch_micros
from valora.session import BROADCAST_ROW_LIMIT, checkpoint
from valora.sources.tables import LISTING_COLUMNS


def latest_versions(df: DataFrame, key: str = "listing_id", time_col: str = "ingested_at") -> DataFrame:
    """One row per listing: the row with the greatest ingestion time, unchanged."""
    cols = [c for c in df.columns]
    latest = F.max_by(F.struct(*cols), F.col(time_col)).alias("_latest")
    return df.groupBy(key).agg(latest).select("_latest.*")


def latest_with_counts(df: DataFrame) -> DataFrame:
    """Current version of each listing with its distinct-row and total-row counts."""
    cols = LISTING_COLUMNS
    distinct_rows = df.groupBy(*cols).agg(F.count("*").alias("_copies"))
    return (
        distinct_rows.groupBy("listing_id")
        .agg(
            F.max_by(F.struct(*cols), F.col("ingested_at")).alias("_latest"),
            F.count("*").alias("versions"),
            F.sum("_copies").alias("total_rows"),
        )
        .select("_latest.*", "versions", "total_rows")
    )


def exact_duplicates(df: DataFrame) -> DataFrame:
    """Groups of identical rows (nulls equal, NaN equal to NaN) having at least two members."""
    return (
        df.groupBy(*LISTING_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .filter(F.col("copies") >= 2)
        .select("listing_id", "ingested_at", "copies")
    )


HOT_LISTING_ROWS = 1_000_000
HOT_SPLITS = 64


def price_history(rows: DataFrame, hot_rows: int = HOT_LISTING_ROWS, splits: int = HOT_SPLITS) -> DataFrame:
    """Versions of listings with at least two rows, numbered in time order with the previous price.

    ``rows`` holds ``listing_id, ingested_at, price`` (one row per distinct
    listing row).  Versions are ordered by ingestion time, then price with
    nulls first.

    A listing with more than ``hot_rows`` versions is cut into up to
    ``splits`` time ranges at approximate quantiles (a small table, one row
    per such listing, computed first).  All rows are then partitioned by
    (listing, range) and ranked within their range, so no listing is ranked
    whole in one task; ranges after the first are stitched with per-range row
    offsets and the last row of the range before, which only hot listings
    have.  Returns ``listing_id, version_no, ingested_at, price, prev_price,
    _prev_at``.
    """
    # hot listings: one aggregation of counts, kept as a small checkpointed table
    hot = checkpoint(rows.groupBy("listing_id").agg(F.count("*").alias("_n")).filter(F.col("_n") > hot_rows).select("listing_id"))
    fractions = [i / splits for i in range(1, splits)]
    splitters = checkpoint(
        rows.join(hot, "listing_id", "left_semi")
        .groupBy("listing_id")
        .agg(F.percentile_approx(epoch_micros(F.col("ingested_at")), fractions, 10000).alias("_cuts"))
    )
    n_hot = splitters.count()

    ts = epoch_micros(F.col("ingested_at"))
    marked = rows.join(splitters, "listing_id", "left").select(
        "listing_id",
        "ingested_at",
        "price",
        F.col("_cuts").isNotNull().alias("_hot"),
        F.coalesce(F.size(F.filter(F.array_distinct("_cuts"), lambda c: c <= ts)), F.lit(0)).alias("_b"),
    )
    part = Window.partitionBy("listing_id", "_b")
    order = part.orderBy(F.col("ingested_at"), F.col("price").asc_nulls_first())
    local = (
        marked.repartition("listing_id", "_b")
        .withColumn("_r", F.row_number().over(order))
        .withColumn("_prev_price", F.lag("price").over(order))
        .withColumn("_prev_at", F.lag("ingested_at").over(order))
        .withColumn("_c", F.count("*").over(part))
        .filter(F.col("_hot") | (F.col("_c") >= 2))
    )
    last_key = F.struct(F.col("ingested_at"), F.col("price").isNotNull(), F.col("price"))
    ranges = (
        local.filter("_hot")
        .groupBy("listing_id", "_b")
        .agg(F.first("_c").alias("_c"), F.max_by(F.struct("price", "ingested_at"), last_key).alias("_last"))
    )
    wr = Window.partitionBy("listing_id").orderBy("_b")
    ranges = ranges.select(
        "listing_id",
        "_b",
        F.coalesce(F.sum("_c").over(wr.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.lag("_last").over(wr).alias("_before"),
    )
    if n_hot * splits <= BROADCAST_ROW_LIMIT:
        ranges = F.broadcast(ranges)
    stitched = local.join(ranges, ["listing_id", "_b"], "left")
    first = (F.col("_r") == 1) & F.col("_before").isNotNull()
    return stitched.select(
        "listing_id",
        (F.col("_r") + F.coalesce(F.col("_offset"), F.lit(0))).cast("int").alias("version_no"),
        "ingested_at",
        "price",
        F.when(first, F.col("_before.price")).otherwise(F.col("_prev_price")).alias("prev_price"),
        F.when(first, F.col("_before.ingested_at")).otherwise(F.col("_prev_at")).alias("_prev_at"),
    )
