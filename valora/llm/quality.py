"""Quality rules whose thresholds adapt to the language and source of a document.

Every document gets a few ratios.  A quantile sketch of each ratio is built per
language and source; its median and lower quartile place a fence far outside
the bulk of that group, and documents beyond a fence are rejected.  This holds
while less than half of a group is junk.  Sketches merge, so each
fence is blended with that of all groups together, which fades as a group grows.  Everything is
DataFrame functions: no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valora.llm.common import SPACE, WORD, checkpoint, lookup, null_safe_key, text_or_empty
from valora.sources.tables import read_table

SYMBOLS = r"[#*$%&|<>]"

# Ratio -> least distance of its fence from the median, so that a group of equal
# documents does not reject the first one that differs slightly.
RATIOS = {
    "symbol_share": 0.05,
    "repeat_share": 0.25,
    "dup_line_share": 0.5,
    "upper_share": 0.30,
    "word_length": 6.0,
}
# The fence stands this many times the distance from lower quartile to median above the median.
# The lower half sets it, since junk has high ratios and would widen the upper half.
REACH = 8.0
# The fences of the whole corpus weigh as much as this many documents of a group.
CORPUS_ROWS = 20
MIN_WORDS = 50
MEASURES = ["n_words", "word_chars", "n_symbols", "n_upper", "n_lines", "n_dup_lines", "n_repeat_words"]
SKETCH_K = 400


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add word counts and quality counts of the whole text; all zero for a null or empty text.

    ``n_repeat_words`` counts words inside a three-word window that occurs at
    least twice in the text.  Windows are compared by a 64-bit hash.
    """
    grams = F.transform(
        F.sequence(F.lit(0), F.col("n_words").cast("int") - 3),
        lambda i: F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)),
    )
    placed = F.sort_array(F.transform("_grams", lambda gram, i: F.struct(gram.alias("gram"), i.alias("at"))))

    def met_again(window: Column, i: Column) -> Column:
        gram = window["gram"]
        return (gram == F.get("_placed", i - 1)["gram"]) | (gram == F.get("_placed", i + 1)["gram"])

    starts = F.array_sort(F.transform(F.filter("_placed", lambda w, i: F.coalesce(met_again(w, i), F.lit(False))),
                                      lambda w: w["at"]))
    covered = F.aggregate(
        "_starts",
        F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n")),
        lambda done, at: F.struct(at.alias("last"), (done["n"] + F.least(F.lit(3), at - done["last"])).alias("n")),
        lambda done: done["n"],
    )
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(WORD))
    counted = (
        docs.withColumn("_text", text_or_empty(text))
        .withColumn("_words", F.array_remove(F.split("_text", SPACE), ""))
        .withColumns({
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": (F.length("_text") - F.length(F.regexp_replace("_text", SYMBOLS, ""))).cast("long"),
            "n_upper": (F.length("_text") - F.length(F.regexp_replace("_text", r"\p{Lu}+", ""))).cast("long"),
            "_lines": lines,
        })
        .withColumn("_grams", F.when(F.col("n_words") >= 3, grams))
        .withColumn("_placed", F.when(F.size(F.array_distinct("_grams")) < F.size("_grams"), placed))
        .withColumn("_starts", F.when(F.col("_placed").isNotNull(), starts))
        .withColumns({
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
        })
    )
    # Behind a generator the counts are computed once: later filters cannot pull their expressions apart.
    columns = [F.col(f"`{c}`") for c in docs.columns]
    return counted.select(*columns, F.explode(F.array(F.struct(*MEASURES))).alias("_measured")) \
        .select(*columns, "_measured.*")


def ratios() -> dict[str, Column]:
    """The ratios that have fences; null where a document has no words."""
    return {
        "symbol_share": F.try_divide("n_symbols", "word_chars"),
        "repeat_share": F.try_divide("n_repeat_words", "n_words"),
        "dup_line_share": F.try_divide("n_dup_lines", "n_lines"),
        "upper_share": F.try_divide("n_upper", "word_chars"),
        "word_length": F.try_divide("word_chars", "n_words"),
    }


def _fence(sketch: Column, margin: float) -> Column:
    middle = F.kll_sketch_get_quantile_double(sketch, F.lit(0.5))
    lower = F.kll_sketch_get_quantile_double(sketch, F.lit(0.25))
    return middle + F.greatest(F.lit(margin), REACH * (middle - lower))


def fences(measured: DataFrame, by: list[str]) -> DataFrame:
    """One row per value of ``by`` with the fence of every ratio, from sketches over all documents."""
    keys = [f"_key_{c}" for c in by]
    sketched = checkpoint(
        measured.filter("n_words > 0").select(*[null_safe_key(c).alias(k) for c, k in zip(by, keys)],
                                               *[value.alias(name) for name, value in ratios().items()])
        .groupBy(*keys)
        .agg(F.count("*").alias("_rows"),
             *[F.kll_sketch_agg_double(name, F.lit(SKETCH_K)).alias(name) for name in RATIOS])
    )
    # Merging gives the sketch of the whole corpus without reading it again.
    # These few kilobytes become literals; without any words there are no fences.
    merged = sketched.agg(F.count("*").alias("_groups"), *[F.kll_merge_agg_double(name).alias(name) for name in RATIOS]).first()
    overall = {name: F.lit(merged[name] if merged["_groups"] else None).cast("binary") for name in RATIOS}
    own = F.col("_rows") / (F.col("_rows") + CORPUS_ROWS)
    chosen = {
        f"max_{name}": own * _fence(F.col(name), margin) + (1 - own) * _fence(overall[name], margin)
        for name, margin in RATIOS.items()
    }
    return sketched.select(*keys, *[value.alias(name) for name, value in chosen.items()])


def judge(measured: DataFrame, limits: DataFrame, by: list[str], min_words: int = MIN_WORDS) -> DataFrame:
    """Add ``base_failed`` (too short, or over half repeated) and ``kept`` (within every fence too)."""
    keyed = measured.withColumns({f"_key_{c}": null_safe_key(c) for c in by})
    joined = lookup(keyed, limits, [f"_key_{c}" for c in by])
    within = F.lit(True)
    for name, value in ratios().items():
        within = within & F.coalesce(value <= F.col(f"max_{name}"), F.lit(True))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        joined.withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & within)
        .drop(*[f"_key_{c}" for c in by], *[f"max_{name}" for name in RATIOS])
    )


def keep_good(docs: DataFrame, by: list[str] = ["lang", "source"]) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns as they were.

    Columns of ``docs`` that share a name with a measure are left alone.
    """
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"))
    slim = packed.select("_row", *[F.col("_row")[c].alias(c) for c in ["text", *by]])
    measured = measure(slim)
    limits = fences(measured, by)
    return judge(measured, limits, by).filter("kept").select("_row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document.

    A null text counts as empty and fails as too short.  Repeated rows are
    judged each on their own; a null language or source is a group like any other.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    measured = checkpoint(measure(docs).drop("text"))
    judged = judge(measured, fences(measured, ["lang", "source"]), ["lang", "source"])
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "n_upper")
