"""Reading listing CSV files: ``;``-separated, with a header, bound by column name.

Every column is read as text and converted by header name, so a bad cell becomes
null instead of turning the column into strings or failing the job, and no extra
pass is spent inferring types.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valora.sources.feed import parse_value, strip_ws
from valora.sources.tables import LISTINGS_DDL


def _typed(text: Column, dtype: str) -> Column:
    """Whole numbers may be written as ``5.0``, as exports of columns with gaps do."""
    if dtype in ("INT", "BIGINT"):
        return parse_value(strip_ws(text), dtype.lower())
    return text.try_cast(dtype)


def read_listings_csv(spark: SparkSession, path: str, sep: str = ";", multi_line: bool = False) -> DataFrame:
    """Listings from CSV files, typed by the declared listing schema; absent columns are null.

    All files of ``path`` must have their columns in the same order; a file whose
    header differs fails the job.  Set ``multi_line`` only where quoted cells hold
    line breaks: each file is then read by a single task.
    """
    raw = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("inferSchema", False)
        .option("enforceSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", multi_line)
        .csv(path)
    )
    present = {c.strip().lower(): c for c in raw.columns}
    cols = []
    for item in LISTINGS_DDL.split(", "):
        name, dtype = item.split()
        src = present.get(name)
        col = _typed(F.col(f"`{src}`"), dtype) if src else F.lit(None).cast(dtype)
        cols.append(col.alias(name))
    return raw.select(*cols)


def read_listing_files(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Listings from separated text files that may each order their columns differently; absent columns are null.

    A file's header is the line that names its kitchen area, and its cells belong
    to the names there.  Cells hold neither line breaks nor separators.  A cell
    that doesn't parse is null, as are all cells of a file without a header.
    """
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("_file"), F.split("value", sep).alias("_cells"))
    names = F.transform("_cells", lambda cell: F.lower(F.regexp_replace(strip_ws(cell), "[\ufeff\"]", "")))
    named = lines.withColumn("_names", names)
    is_header = F.array_contains("_names", "kitchen_area")
    headers = named.filter(is_header).groupBy("_file").agg(F.min("_names").alias("_header"))
    rows = named.filter(~is_header).select("_file", "_cells").join(headers, "_file", "left")

    def typed(name: str, dtype: str) -> Column:
        cell = F.get("_cells", F.array_position("_header", name).cast("int") - 1)
        return _typed(F.nullif(strip_ws(cell), F.lit("")), dtype).alias(name)

    # Filters are not pushed below a generator, so they don't repeat the parsing.
    return rows.select(F.inline(F.array(F.struct(*[typed(*item.split()) for item in LISTINGS_DDL.split(", ")]))))
