"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valora.llm.common import checkpoint


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for every node of ``edges`` (a, b).

    Each round points every node at its smallest neighbour and contracts the
    graph along these pointers; edges inside a contracted node disappear.
    """
    pairs = checkpoint(edges.filter("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    roots = checkpoint(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node")))
    while not pairs.isEmpty():
        # Every edge offers its smaller end to its larger one; nodes without an offer stay.
        parents = pairs.groupBy(F.col("b").alias("_node")).agg(F.min("a").alias("_parent"))
        roots = checkpoint(roots.join(parents, F.col("root") == F.col("_node"), "left")
                           .select("node", F.coalesce("_parent", "root").alias("root")))
        moved = pairs
        for end in ("a", "b"):
            moved = moved.join(parents, F.col(end) == F.col("_node"), "left") \
                .withColumn(end, F.coalesce("_parent", end)).drop("_node", "_parent")
        pairs = checkpoint(moved.filter("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    return roots
