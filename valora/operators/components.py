"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valora.session import checkpoint


def component_of(edges: DataFrame) -> DataFrame:
    """``node`` and ``lowest``, the smallest node it is connected to, for every node of ``edges`` (a, b).

    Each round every node moves to the neighbour with the lowest hash, itself
    included, and edges within a node disappear.  Hashes change from round to
    round, so about half of the nodes go each time, also in a long chain.
    """
    edges = checkpoint(edges.select("a", "b").distinct())
    left = edges.filter("a != b")
    nodes = checkpoint(edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node")))
    turn = 0
    while not left.isEmpty():
        turn += 1
        both = left.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("_")).select("_.*")
        order = F.struct(F.xxhash64(F.col("b"), F.lit(turn)), F.col("b"))
        best = both.groupBy(F.col("a").alias("root")).agg(F.min(order)["b"].alias("_b"))
        own, other = (F.struct(F.xxhash64(F.col(c), F.lit(turn)), F.col(c)) for c in ("root", "_b"))
        moves = checkpoint(best.select("root", F.when(own < other, F.col("root")).otherwise(F.col("_b")).alias("to")))
        nodes = checkpoint(nodes.join(moves, "root", "left").select("node", F.coalesce("to", "root").alias("root")))
        for end in ("a", "b"):
            left = left.join(moves.withColumnRenamed("root", end), end).withColumn(end, F.col("to")).drop("to")
        left = checkpoint(left.filter("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    return nodes.select("node", F.min("node").over(Window.partitionBy("root")).alias("lowest"))
