"""Mixing text sources to target weights, with a limit on how often a source repeats.

Each source is due a share of the mix by its weight.  A source whose share
exceeds its size times the largest number of epochs is held there, and what it
leaves is shared again among the others by weight, until no share exceeds its
limit.  Whole epochs repeat every document; the rest of a share takes documents
in a seeded random order up to the point nearest the target.  Everything is
DataFrame functions: no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from valora.llm.common import WORD, checkpoint, lookup, null_safe_key, text_or_empty
from valora.sources.tables import read_table

MAX_EPOCHS = 3
SEED = 20_240_601
# Documents of a source are ordered in this many ranges of their random number,
# so that no source is ever sorted whole in one task.
RANGE_BITS = 12


def word_count(text: str = "text") -> Column:
    return F.regexp_count(text_or_empty(text), F.lit(WORD)).cast("long")


def water_fill(sources: DataFrame, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to a table with one row per source (``size``, ``weight``).

    The targets add up to the sum of all sizes.  The driver sees only sums.
    """
    limit = F.col("size") * F.lit(float(max_epochs))
    level = 0.0
    held = -1
    while True:
        # A source is held at its limit once its share at this level reaches it.
        full = F.col("weight") * F.lit(level) >= limit
        totals = sources.agg(
            F.sum("size").alias("total"),
            F.sum(F.when(full, limit).otherwise(0.0)).alias("fixed"),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("weight"),
            F.sum(F.when(full, 1).otherwise(0)).alias("held"),
        ).first()
        if totals["held"] == held or not totals["weight"]:
            break
        held = totals["held"]
        level = max(level, (totals["total"] - totals["fixed"]) / totals["weight"])
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), limit))


def _cuts(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: whole epochs, and which random numbers its last, partial epoch takes."""
    plan = targets.withColumn("epochs", F.coalesce(F.floor(F.try_divide("target", "size")), F.lit(0)).cast("int"))
    plan = plan.withColumn("due", F.col("target") - F.col("epochs") * F.col("size"))
    ranges = sized.groupBy("_source", "_range").agg(F.sum("_size").alias("_words"))
    upto = Window.partitionBy("_source").orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)
    reached = lookup(ranges.withColumn("_upto", F.sum("_words").over(upto)), plan.select("_source", "due"), ["_source"])
    last = reached.filter((F.col("_upto") >= F.col("due")) & (F.col("_upto") - F.col("_words") < F.col("due")))
    last = checkpoint(last.select("_source", "_range", "due", (F.col("_upto") - F.col("_words")).alias("_before")))
    inside = lookup(sized, last, ["_source", "_range"]).filter(F.col("due").isNotNull())
    ordered = Window.partitionBy("_source").orderBy("_pick")  # equal numbers are taken together
    tried = inside.withColumn("_gap", F.col("due") - F.col("_before") - F.sum("_size").over(ordered))
    fits = tried.groupBy("_source").agg(
        F.max(F.when(F.col("_gap") >= 0, F.struct("_pick", "_gap"))).alias("at"),
        F.min("_pick").alias("least"), F.first(F.col("due") - F.col("_before")).alias("short"))
    cut = checkpoint(fits.select("_source", F.coalesce("at._pick", F.col("least") - 1).alias("cut"),
                                 F.coalesce("at._gap", "short").alias("short")))
    # One more document fills what is still missing, the one whose size is nearest.
    rest = lookup(sized, cut, ["_source"]).filter(F.col("_pick") > F.col("cut"))
    off = F.abs(F.col("_size") - F.col("short"))
    last_one = rest.filter(off < F.col("short")).groupBy("_source").agg(F.min(F.struct(off, "_pick"))["_pick"].alias("extra"))
    return (plan.join(cut, "_source", "left").join(last_one, "_source", "left")
            .select("_source", "epochs", "cut", "extra", "target", F.col("size").alias("source_size")))


def plan_mix(docs: DataFrame, weights: DataFrame, max_epochs: float = MAX_EPOCHS, seed: int = SEED,
             keep: list[str] = []) -> tuple[DataFrame, DataFrame]:
    """Sizes of all documents, and one row per source with its target and how to reach it.

    ``weights`` has ``source`` and a positive ``weight``; a source without one takes no part.
    """
    pick = F.xxhash64(F.lit(seed), F.col("doc_id"))
    sized = checkpoint(
        docs.select(*keep, null_safe_key("source").alias("_source"), word_count().alias("_size"), pick.alias("_pick"))
        .withColumn("_range", F.shiftright("_pick", 64 - RANGE_BITS))
    )
    by_source = sized.groupBy("_source").agg(F.sum("_size").alias("size"))
    weighted = weights.select(null_safe_key("source").alias("_source"), F.col("weight").cast("double").alias("weight"))
    targets = checkpoint(water_fill(checkpoint(by_source.join(weighted, "_source")), max_epochs))
    return sized, checkpoint(_cuts(sized, targets))


def times_taken() -> Column:
    return (F.coalesce(F.col("epochs"), F.lit(0))
            + F.when((F.col("_pick") <= F.col("cut")) | (F.col("_pick") == F.col("extra")), 1).otherwise(0)).cast("int")


def mix(docs: DataFrame, weights: DataFrame, max_epochs: float = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """``docs`` as the mix has them: left out, once or repeated, with their columns as they were.

    Texts are not shuffled: each row looks up its source's plan.
    """
    _, plan = plan_mix(docs, weights, max_epochs, seed)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    placed = docs.select(row.alias("_row"), null_safe_key("source").alias("_source"),
                         F.xxhash64(F.lit(seed), F.col("doc_id")).alias("_pick"))
    taken = lookup(placed, plan, ["_source"]).withColumn("_times", times_taken()).filter("_times > 0")
    return taken.select("_row", F.explode(F.sequence(F.lit(1), F.col("_times")))).select("_row.*")


def ranked_weights(docs: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, .. ``cycle``, repeating over the sources in code point order, null last.

    Only the list of distinct sources is ranked in one task.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return docs.select("source").distinct().withColumn("weight", ((rank - 1) % cycle + 1).cast("double"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix as large as the corpus takes from every document.

    A null text has no words.  Rows repeating a doc_id are taken or left together.
    """
    docs = read_table(spark, folder, "documents")
    sized, plan = plan_mix(docs, ranked_weights(docs), keep=["doc_id"])
    return lookup(sized, plan, ["_source"]).select(
        "doc_id", F.col("_size").alias("size"), F.coalesce("source_size", F.lit(0)).cast("long").alias("source_size"),
        F.coalesce("target", F.lit(0.0)).alias("target"), (F.col("_size") * times_taken()).alias("taken"))
