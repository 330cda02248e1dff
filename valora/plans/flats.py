"""Which adverts are for the same flat, and which flats are alike."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from valora.functions.times import epoch_micros
from valora.operators import prepare
from valora.operators.components import component_of
from valora.session import checkpoint
from valora.sources import tables

FLAT_KEY = ["house_id", "level", "rooms"]
COMPARABLES = 5


def group_listings_by_flat(spark: SparkSession, folder: str, max_area_gap: float = 1.0, max_days: int = 30) -> DataFrame:
    """Every listing with the smallest listing_id of its flat and how many listings advertise it.

    Adverts of one house, level and room count are for the same flat if area and
    posting time are close, directly or over a chain of such adverts.
    """
    listings = tables.listings(spark, folder).select("listing_id", *FLAT_KEY, "area", "posted_at")
    linked = component_of(advert_links(listings, max_area_gap, max_days)).withColumnsRenamed({"node": "listing_id", "lowest": "flat_id"})
    sizes = linked.groupBy("flat_id").agg(F.count("*").alias("listings"))
    # Listings without links are flats of their own.
    return listings.select("listing_id").distinct().join(linked.join(sizes, "flat_id"), "listing_id", "left") \
        .select("listing_id", F.coalesce("flat_id", "listing_id").alias("flat_id"), F.coalesce("listings", F.lit(1)).alias("listings"))


def advert_links(listings: DataFrame, max_area_gap: float, max_days: int) -> DataFrame:
    """Edges (a, b) between listings that connect just those whose adverts are close, without listing all close pairs.

    Adverts lie on a plane of area and time, cut into cells as wide as the
    largest gaps.  Those in one cell are all close, so each is linked with one of
    them.  Between neighbouring cells one close pair is enough, and it is found
    among the outermost adverts of both.  All of a cell's outermost adverts are
    found where the cell lies; only those that look back at a neighbour move there.
    """
    day = 86_400_000_000
    sound = (F.col("area").isNotNull() & (F.abs("area") < float("inf")) & F.col("posted_at").isNotNull()
             & F.col("house_id").isNotNull() & F.col("level").isNotNull() & F.col("rooms").isNotNull())
    points = listings.filter(sound).select("listing_id", *FLAT_KEY, "area", epoch_micros(F.col("posted_at")).alias("at"))
    cell = [*FLAT_KEY, "i", "j"]
    placed = points.withColumn("i", F.floor(F.col("area") / max_area_gap)).withColumn("j", F.floor(F.col("at") / (max_days * day)))
    area, at = F.col("area"), F.col("at")
    edges = {"largest": (area, at), "smallest": (-area, -at), "earliest": (-at, area), "latest": (at, -area)}
    for name, (across, along) in edges.items():
        placed = placed.withColumn(name, _outermost(cell, across, along))
    first = F.first("listing_id").over(Window.partitionBy(*cell).orderBy("at", "listing_id").rowsBetween(Window.unboundedPreceding, 0))
    # Cells side by side are always close in the other coordinate, so there the very outermost of both are enough.
    ways = [(1, 0, F.col("largest") == 2, F.col("smallest") == 2), (0, 1, F.col("latest") == 2, F.col("earliest") == 2),
            (1, 1, F.col("largest") > 0, F.col("smallest") > 0), (1, -1, F.col("earliest") > 0, F.col("latest") > 0)]
    ahead = F.array_compact(F.array(*[F.when(lower, way) for way, (_, _, lower, _) in enumerate(ways)]))
    back = F.array_compact(F.array(*[F.when(upper, F.struct(F.lit(way).alias("way"), F.lit(right).alias("right"), F.lit(up).alias("up")))
                                     for way, (right, up, _, upper) in enumerate(ways)]))
    placed = checkpoint(placed.select("listing_id", *cell, "area", "at", first.alias("first"), ahead.alias("ahead"), back.alias("back")))
    near = placed.select("*", F.inline("back")).select(*FLAT_KEY, (F.col("i") - F.col("right")).alias("i"), (F.col("j") - F.col("up")).alias("j"),
                                                       "way", F.col("listing_id").alias("b"), area.alias("area_b"), at.alias("at_b"))
    close = (F.abs(F.col("area_b") - area) <= max_area_gap) & (F.abs(F.col("at_b") - at) <= max_days * day)
    across_cells = placed.filter(F.size("ahead") > 0).join(near, cell).filter(F.array_contains("ahead", F.col("way")) & close)
    within_cells = placed.select(F.col("first").alias("a"), F.col("listing_id").alias("b"))
    return within_cells.unionByName(across_cells.select(F.col("listing_id").alias("a"), "b")).filter("a != b")


def _outermost(cell: list[str], across: Column, along: Column) -> Column:
    """2 for the advert of a cell that is farthest ``across``, 1 for others that none equals or surpasses in both coordinates, else 0."""
    before = Window.partitionBy(*cell).orderBy(across.desc(), along.desc(), "listing_id").rowsBetween(Window.unboundedPreceding, -1)
    farthest = F.max(along).over(before)
    return F.when(farthest.isNull(), 2).when(along > farthest, 1).otherwise(0)


def comparable_listings(spark: SparkSession, folder: str, k: int = COMPARABLES) -> DataFrame:
    """The ``k`` listings nearest in area to each current one, of the same region, rooms, material and market.

    Ties go to the later version, then the smaller listing_id.
    """
    listings = tables.listings(spark, folder)
    newest = F.max(F.struct("ingested_at", *[c for c in listings.columns if c != "ingested_at"])).alias("_newest")
    current = listings.groupBy("listing_id").agg(newest).select("_newest.*")
    flats = prepare.prepare_labelled(current, keep=("listing_id", "ingested_at", "region_code")).filter("region_code is not null")
    kind = ["region_code", "rooms_label", "building_type", "object_type"]
    flats = checkpoint(flats.select("listing_id", "ingested_at", *kind, "area", "price_m2"))
    return nearest_in_area(flats, kind, k)


def nearest_in_area(flats: DataFrame, kind: list[str], k: int) -> DataFrame:
    """Rank 1 to ``k`` of the flats of the same ``kind`` nearest in area, for every flat.

    Flats of equal area are cut to the first ``k + 1``, more are never needed.
    The distinct areas are sorted in ranges, so that no kind is one task's work,
    and each area looks ``k`` places both ways.  The flats kept with an area get
    their answer there; those cut off have the first ``k`` of their own area.
    Flats with a part of their kind missing have no comparables.
    """
    flats = flats.dropna(subset=kind)
    alike = Window.partitionBy(*kind, "area").orderBy(F.desc("ingested_at"), "listing_id")
    facts = F.struct((-epoch_micros(F.col("ingested_at"))).alias("age"), "listing_id", "area", "price_m2")
    first = flats.withColumn("_seat", F.row_number().over(alike)).filter(F.col("_seat") <= k + 1)
    # Collected over the window that is already sorted: grouping would move all rows once more.
    spots = first.withColumn("_here", F.collect_list(facts).over(alike.rowsBetween(0, k))).filter("_seat = 1").select(*kind, "area", "_here")
    ranges = checkpoint(spots.repartitionByRange(*kind, "area").withColumn("_range", F.spark_partition_id()))
    known = ranges.withColumn("_own", F.lit(True)).unionByName(_beyond_borders(ranges, kind, k).withColumn("_own", F.lit(False)))
    around = Window.partitionBy(*kind, "_range").orderBy("area").rowsBetween(-k, k)
    nearby = known.withColumn("_near", F.flatten(F.collect_list("_here").over(around))).filter("_own")
    kept = nearby.select("_here", _by_distance("_near", k + 1).alias("_ranked")).select(F.explode("_here.listing_id").alias("listing_id"), "_ranked")
    crowded = ranges.filter(F.size("_here") > k).select(*kind, "area", _by_distance("_here", k + 1).alias("_ranked"))
    cut_off = flats.select("listing_id", *kind, "area").join(crowded, [*kind, "area"]) \
        .filter(~F.array_contains("_ranked.comparable_id", F.col("listing_id"))).select("listing_id", "_ranked")
    others = F.filter("_ranked", lambda other: other["comparable_id"] != F.col("listing_id"))
    found = kept.unionByName(cut_off).select("listing_id", F.posexplode(F.slice(others, 1, k)).alias("place", "_other"))
    return found.select("listing_id", (F.col("place") + 1).alias("comp_rank"), "_other.comparable_id", "_other.area_diff", "_other.comparable_price_m2")


def _by_distance(flats: str, n: int) -> Column:
    """The first ``n`` of an array of flats by distance from the row's area, then age and listing_id."""
    return F.slice(F.sort_array(F.transform(flats, lambda other: F.struct(
        F.abs(other["area"] - F.col("area")).alias("area_diff"), other["age"].alias("age"),
        other["listing_id"].alias("comparable_id"), other["price_m2"].alias("comparable_price_m2")))), 1, n)


def _beyond_borders(ranges: DataFrame, kind: list[str], k: int) -> DataFrame:
    """The ``k`` areas before and after each range of a kind, under that range's number.

    Those after it are among the first ``k`` of the later ranges and those before
    it among the last ``k`` of the earlier ones, so only these are moved and sorted per kind.
    """
    after, before = (_beyond(ranges, kind, k, order) for order in (F.asc("area"), F.desc("area")))
    return after.unionByName(before)


def _beyond(ranges: DataFrame, kind: list[str], k: int, order: Column) -> DataFrame:
    """The ``k`` areas that follow each range of a kind in the given order."""
    place = F.row_number().over(Window.partitionBy(*kind, "_range").orderBy(order))
    ends = ranges.withColumn("_place", place).filter(F.col("_place") <= k)
    line = Window.partitionBy(*kind).orderBy(order)
    following = F.collect_list(F.struct("area", "_here")).over(line.rowsBetween(1, k))
    last = ends.withColumn("_following", following).withColumn("_next", F.lead("_range").over(line)).filter("_next != _range")
    return last.select(*kind, "_range", F.inline("_following"))
