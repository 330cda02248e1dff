"""Parsing incoming ``;``-separated listing files stored one line per row.

A feed table holds ``(file_name, line_no, received_at, line)``.  Line 1 of
every file is its header; fields are bound by normalised header name, so
files may order, pad or capitalise their fields differently.  The header of
each file is joined to that file's lines (broadcast when the number of files
is proven small), and every line is then classified and typed in one
projection:

* blank lines are skipped;
* a line whose field count differs from its header's, or whose listing id is
  not an integer, is quarantined with the reason;
* every other line becomes a typed listing row.  A cell that does not parse
  becomes null and is counted in ``bad_cells``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valora import spec

# Target type of every field of an incoming file.
FIELD_TYPES = {
    "listing_id": "bigint",
    "date": "date",
    "time": "time",
    "geo_lat": "double",
    "geo_lon": "double",
    "region": "int",
    "building_type": "int",
    "level": "int",
    "levels": "int",
    "rooms": "int",
    "area": "double",
    "kitchen_area": "double",
    "object_type": "int",
    "price": "bigint",
}

_INT = r"^[+-]?[0-9]+(\.0*)?$"
_DEC = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_TIME = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"

OUTPUT_COLUMNS = [
    "file_name",
    "line_no",
    "received_at",
    "listing_id",
    "posted_at",
    "region_code",
    "geo_lat",
    "geo_lon",
    "building_type",
    "object_type",
    "level",
    "levels",
    "rooms",
    "area",
    "kitchen_area",
    "price",
    "bad_cells",
]


def strip_ws(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def header_name(c: Column) -> Column:
    """A header field with byte-order mark, surrounding white space and case removed."""
    return F.lower(strip_ws(F.regexp_replace(c, "^\ufeff", "")))


def clean_cells(cells: Column) -> Column:
    """Trim every cell, drop one pair of surrounding double quotes, and map the null tokens to null."""
    # Two steps, because a function of array elements computes an expression as often as it names it.
    unquoted = F.transform(cells, lambda c: F.regexp_replace(strip_ws(c), r'^"(.*)"$', "$1"))
    return F.transform(unquoted, lambda c: F.when(~c.isin(spec.FEED_NULL_TOKENS), c))


def parse_value(c: Column, kind: str) -> Column:
    """Typed value of a cleaned cell, null when it does not parse."""
    if kind in ("int", "bigint"):
        whole = F.regexp_extract(c, r"^([+-]?[0-9]+)", 1)
        return F.when(c.rlike(_INT), whole.try_cast(kind))
    if kind == "double":
        return F.when(c.rlike(_DEC), c.try_cast("double"))
    if kind == "date":
        return F.when(c.rlike(_DATE), F.try_to_date(c, "yyyy-MM-dd"))
    if kind == "time":
        return F.when(c.rlike(_TIME), c)
    raise ValueError(kind)


def headers(feed: DataFrame) -> DataFrame:
    """One row per file: its normalised header names and, per expected field, its 1-based position."""
    names = F.transform(F.split(F.regexp_replace("line", "\r$", ""), ";", -1), header_name)
    h = feed.filter(F.col("line_no") == 1).select("file_name", names.alias("header_names"))
    return h.select(
        "file_name",
        "header_names",
        F.size("header_names").alias("header_fields"),
        *[F.array_position("header_names", f).cast("int").alias(f"_pos_{f}") for f in spec.FEED_FIELDS],
    )


def classify(feed: DataFrame, header_lines: DataFrame | None = None) -> DataFrame:
    """Every data line (after line 1) with its kind (blank, field_count, bad_listing_id, row) and parsed cells.

    ``header_lines`` supplies the header rows when they are kept apart from
    the lines, as in a stream; ``has_header`` tells whether a line's file has one.
    The work is staged in projections (split, clean, parse) so each cell
    expression is computed once and the generated code stays compact.
    """
    lines = feed.filter(F.col("line_no") > 1)
    hdr = headers(feed if header_lines is None else header_lines)
    joined = lines.join(hdr.withColumn("has_header", F.lit(True)), "file_name", "left")
    text = joined.withColumn("_text", F.regexp_replace("line", "\r$", "")).withColumn("_cells", F.split("_text", ";", -1))
    split_ = text.select(
        "file_name",
        "line_no",
        "received_at",
        "line",
        "has_header",
        "header_fields",
        "_text",
        # without a header no cell has a name, so none is read
        F.when(F.col("header_fields").isNotNull(), clean_cells(F.col("_cells"))).alias("_clean"),
        F.size("_cells").alias("_fields"),
        *[F.col(f"_pos_{f}") for f in spec.FEED_FIELDS],
    )

    def cell(f: str) -> Column:
        pos = F.col(f"_pos_{f}")
        return F.when(pos > 0, F.try_element_at(F.col("_clean"), pos))

    base = ["file_name", "line_no", "received_at", "line", "has_header", "header_fields", "_text", "_fields"]
    raw = split_.select(*base, *[cell(f).alias(f"_r_{f}") for f in spec.FEED_FIELDS])
    parsed = raw.select(
        *base,
        *[F.col(f"_r_{f}") for f in spec.FEED_FIELDS],
        # Filters are not pushed below a generator, so they don't repeat the parsing.
        F.inline(F.array(F.struct(*[parse_value(F.col(f"_r_{f}"), FIELD_TYPES[f]).alias(f"_p_{f}") for f in spec.FEED_FIELDS]))),
    )
    kind = (
        F.when(strip_ws(F.col("_text")) == "", "blank")
        .when(F.col("header_fields").isNull() | (F.col("_fields") != F.col("header_fields")), "field_count")
        .when(F.col("_p_listing_id").isNull(), "bad_listing_id")
        .otherwise("row")
    )
    bad = sum((F.col(f"_r_{f}").isNotNull() & F.col(f"_p_{f}").isNull()).cast("int") for f in spec.FEED_FIELDS)
    return parsed.select(
        "file_name",
        "line_no",
        "received_at",
        "line",
        F.coalesce("has_header", F.lit(False)).alias("has_header"),
        kind.alias("kind"),
        *[F.col(f"_p_{f}") for f in spec.FEED_FIELDS],
        bad.cast("int").alias("bad_cells"),
    )


def typed_rows(classified: DataFrame) -> DataFrame:
    rows = classified.filter(F.col("kind") == "row")
    t = F.col("_p_time")
    posted = F.make_timestamp_ntz(
        F.year("_p_date"),
        F.month("_p_date"),
        F.dayofmonth("_p_date"),
        F.substring(t, 1, 2).cast("int"),
        F.substring(t, 4, 2).cast("int"),
        F.substring(t, 7, 2).cast("decimal(16,6)"),
    )
    return rows.select(
        "file_name",
        "line_no",
        "received_at",
        F.col("_p_listing_id").alias("listing_id"),
        F.when(F.col("_p_date").isNotNull() & t.isNotNull(), posted).alias("posted_at"),
        F.col("_p_region").alias("region_code"),
        F.col("_p_geo_lat").alias("geo_lat"),
        F.col("_p_geo_lon").alias("geo_lon"),
        F.col("_p_building_type").alias("building_type"),
        F.col("_p_object_type").alias("object_type"),
        F.col("_p_level").alias("level"),
        F.col("_p_levels").alias("levels"),
        F.col("_p_rooms").alias("rooms"),
        F.col("_p_area").alias("area"),
        F.col("_p_kitchen_area").alias("kitchen_area"),
        F.col("_p_price").alias("price"),
        "bad_cells",
    )


def quarantined(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("kind").isin("field_count", "bad_listing_id")).select(
        "file_name", "line_no", F.col("kind").alias("reason"), "line"
    )


@dataclass
class ParsedFeed:
    rows: DataFrame
    quarantine: DataFrame


def parse_feed(feed: DataFrame) -> ParsedFeed:
    c = classify(feed)
    return ParsedFeed(typed_rows(c), quarantined(c))


def header_audit(feed: DataFrame) -> DataFrame:
    """Per file: missing and unknown header fields, standard order, and line counts by outcome."""
    expected = F.array(*[F.lit(f) for f in spec.FEED_FIELDS])
    h = headers(feed).select(
        "file_name",
        F.filter(expected, lambda f: ~F.array_contains(F.col("header_names"), f)).alias("missing"),
        F.filter("header_names", lambda n: ~F.array_contains(expected, n)).alias("unknown"),
        (F.col("header_names") == expected).alias("standard_order"),
    )
    counts = classify(feed).groupBy("file_name").agg(
        F.count("*").alias("data_lines"),
        F.count_if(F.col("kind") == "blank").alias("blank_lines"),
        F.count_if(F.col("kind") == "row").alias("output_lines"),
        F.count_if(F.col("kind").isin("field_count", "bad_listing_id")).alias("quarantined_lines"),
    )
    files = feed.select("file_name").distinct()
    out = files.join(h, "file_name", "left").join(counts, "file_name", "left")
    return out.select(
        "file_name",
        "missing",
        "unknown",
        "standard_order",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("data_lines", "blank_lines", "output_lines", "quarantined_lines")],
    )
