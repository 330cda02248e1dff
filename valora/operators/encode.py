"""Category vocabularies and one-hot feature vectors.

A vocabulary is model-sized: one row per (feature, label) seen in training.
It is learned with one aggregation, ordered by count descending then label
(the order of MLlib's ``StringIndexer`` with ``frequencyDesc``), and turned
into literal maps so encoding is a projection with no join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valora import spec

MAX_VOCABULARY_ROWS = 100_000


def label_pairs(df: DataFrame, features=spec.CATEGORICAL_FEATURES) -> DataFrame:
    """Unpivot the label columns into (feature, label) rows."""
    pairs = ", ".join(f"'{f}', `{f}`" for f in features)
    return df.selectExpr(f"stack({len(features)}, {pairs}) AS (feature, label)")


def vocabulary(train: DataFrame, features=spec.CATEGORICAL_FEATURES) -> DataFrame:
    """(feature, label, label_count, idx) learned from training rows; nulls are not labels."""
    counts = (
        label_pairs(train, features)
        .filter(F.col("label").isNotNull())
        .groupBy("feature", "label")
        .agg(F.count("*").alias("label_count"))
    )
    order = Window.partitionBy("feature").orderBy(F.col("label_count").desc(), F.col("label").asc())
    return counts.withColumn("idx", (F.row_number().over(order) - 1).cast("int"))


@dataclass
class Encoding:
    """Slot layout of the feature vector: one block of k + 1 slots per feature, then kitchen area."""

    labels: dict  # feature -> list of labels in index order

    @classmethod
    def from_vocabulary(cls, vocab: DataFrame, features=spec.CATEGORICAL_FEATURES) -> "Encoding":
        rows = vocab.select("feature", "label", "idx").limit(MAX_VOCABULARY_ROWS + 1).collect()
        if len(rows) > MAX_VOCABULARY_ROWS:
            raise ValueError("vocabulary is too large for a one-hot model")
        labels = {f: [] for f in features}
        for r in sorted(rows, key=lambda r: (r["feature"], r["idx"])):
            labels[r["feature"]].append(r["label"])
        return cls(labels)

    def offsets(self) -> dict:
        out, pos = {}, 0
        for f in spec.CATEGORICAL_FEATURES:
            out[f] = pos
            pos += len(self.labels[f]) + 1
        return out

    @property
    def size(self) -> int:
        return sum(len(v) + 1 for v in self.labels.values()) + 1

    def slot(self, feature: str, label: Column) -> Column:
        """Vector position of a label; unseen labels and nulls take the block's last slot."""
        labels = self.labels[feature]
        base = self.offsets()[feature]
        if not labels:
            return F.lit(base)
        pairs = []
        for i, lab in enumerate(labels):
            pairs += [F.lit(lab), F.lit(base + i)]
        return F.coalesce(F.try_element_at(F.create_map(*pairs), label), F.lit(base + len(labels)))

    def entries(self, df: DataFrame) -> Column:
        """Array of (position, value) for the non-zero slots of each row."""
        items = [F.struct(self.slot(f, F.col(f)).alias("position"), F.lit(1.0).alias("value")) for f in spec.CATEGORICAL_FEATURES]
        items.append(
            F.struct(F.lit(self.size - 1).alias("position"), F.col(spec.NUMERIC_FEATURE).cast("double").alias("value"))
        )
        return F.filter(F.array(*items), lambda e: e["value"] != 0)

def one_hot_entries(df: DataFrame, enc: Encoding, keep=("listing_id", "ingested_at")) -> DataFrame:
    """One row per input row and non-zero slot: (keep..., position, value, size)."""
    return df.select(*keep, F.inline(enc.entries(df))).withColumn("size", F.lit(enc.size))
