"""What each quality filter removes, in every order in which the filters can run.

A document is known by the set of filters it fails, so documents are counted per
such set once and never filtered again.  The filters already applied form a
lattice: its states are sets of filters and every edge applies one more.  An
order of filters is a path through it.  Counting the paths that reach the start
of an edge and those that leave its end tells in how many orders the edge is
taken, which gives each filter's Shapley value without going through the orders.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from valora.llm.common import SPACE, text_or_empty
from valora.sources.tables import read_table


def text_filters() -> dict[str, Column]:
    """Failure conditions over the column ``_text``, named by letters in the order of their bits."""
    words = F.array_remove(F.split("_text", SPACE), "")
    capitals = F.length("_text") - F.length(F.regexp_replace("_text", "[A-Z]+", ""))
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * capitals > 10 * F.length("_text"),
        "D": F.col("_text").rlike(r"[#$%&*|]"),
    }


COPY = "E"


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part`` (language), ``fails`` (a bit per filter) and how many documents have them: ``n``, ``good``, ``toxic``.

    Besides the text filters there is COPY: some smaller doc_id has the same
    text, compared by a 128-bit hash.  Rows with one doc_id are no copies of each
    other, and rows without one never fail as copies.  Copies are counted together before
    they meet, so a text that fills a third of the table is a handful of rows.
    """
    fails = sum((F.when(failed, 1 << bit).otherwise(0) for bit, failed in enumerate(text_filters().values())), F.lit(0))
    facts = docs.select("doc_id", F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"), text_or_empty().alias("_text")) \
        .select("doc_id", "part", fails.alias("fails"), F.unhex(F.md5("_text")).alias("digest"))
    marks = labels.filter("doc_id is not null").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    marked = facts.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    kinds = ["digest", "fails", "part", "good", "toxic"]
    rows = marked.groupBy("doc_id", *kinds).agg(F.count("*").alias("n"))
    same = rows.groupBy(*kinds, F.col("doc_id").isNull().alias("unnamed")).agg(
        F.sum("n").alias("n"), F.min("doc_id").alias("first"), F.min_by("n", "doc_id").alias("n_first"))
    original = F.col("first") == F.min("first").over(Window.partitionBy("digest"))
    firsts = F.when(F.col("unnamed"), F.col("n")).when(original, F.col("n_first")).otherwise(0)
    split = same.withColumn("firsts", firsts).select("part", "good", "toxic", F.explode(F.array(
        F.struct("fails", F.col("firsts").alias("n")),
        F.struct((F.col("fails") + (1 << len(text_filters()))).alias("fails"), (F.col("n") - F.col("firsts")).alias("n")))).alias("_"))
    return split.select("part", "good", "toxic", "_.*").groupBy("part", "fails").agg(
        F.sum("n").alias("n"), F.sum(F.col("good") * F.col("n")).alias("good"), F.sum(F.col("toxic") * F.col("n")).alias("toxic"))


def edge_orders(filters: int) -> dict[tuple[int, int], int]:
    """In how many orders of all filters each edge (state, bit added) is taken."""
    full = 2**filters - 1
    reach, leave = {0: 1}, {full: 1}
    for state in range(1, full + 1):  # a subset is always a smaller number
        reach[state] = sum(reach[state & ~(1 << bit)] for bit in range(filters) if state >> bit & 1)
    for state in range(full - 1, -1, -1):
        leave[state] = sum(leave[state | 1 << bit] for bit in range(filters) if not state >> bit & 1)
    return {(state, bit): reach[state] * leave[state | 1 << bit]
            for state in range(full + 1) for bit in range(filters) if not state >> bit & 1}


def audit(counts: DataFrame, names: str) -> DataFrame:
    """One row per ``part``, order of the filters ``names`` and step, from counts per set of failed filters.

    Parts without documents have no rows; steps that remove nothing have zeros.
    """
    spark = counts.sparkSession
    edges = F.array(*[F.struct(F.lit(state).alias("state"), F.lit(1 << bit).alias("bit"), F.lit(orders).cast("bigint").alias("orders"))
                      for (state, bit), orders in edge_orders(len(names)).items()])
    here = F.col("fails").bitwiseAND(F.col("bit")) != 0
    before = F.col("fails").bitwiseAND(F.col("state")) != 0

    def total(column: str, where: Column) -> Column:
        return F.sum(F.when(where, F.col(column)).otherwise(0)).cast("bigint")

    taken = counts.withColumn("_edge", F.explode(edges)).select(*counts.columns, "_edge.*").groupBy("part", "state", "bit", "orders").agg(
        total("n", ~before & ~here).alias("kept"), total("n", ~before & here).alias("removed"), total("n", before & here).alias("redundant"),
        total("n", F.col("fails") == F.col("bit")).alias("unique_fails"),
        total("good", ~before & here).alias("good_lost"), total("toxic", ~before & here).alias("toxic_lost"))
    valued = taken.withColumn("shapley", F.sum(F.col("removed") * F.col("orders")).over(Window.partitionBy("part", "bit")))
    steps = [("".join(order), step + 1, sum(1 << names.index(name) for name in order[:step]), 1 << names.index(order[step]))
             for order in permutations(names) for step in range(len(names))]
    paths = spark.createDataFrame(steps, "filter_order STRING, step INT, state INT, bit INT")
    return valued.join(F.broadcast(paths), ["state", "bit"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def filter_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per language, what each of five filters removes at each step of each of their 120 orders."""
    counts = failure_counts(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return audit(counts, "".join(text_filters()) + COPY)
