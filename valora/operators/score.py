"""Scoring with a linear model stored as a coefficient table.

A model is a handful of rows ``(model_name, feature, category, coefficient)``.
It is read once per job, checked to be model-sized, and turned into literal
maps, so scoring is one projection that stays inside whole-stage code
generation: no join, no shuffle and no Python per row.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valora import spec

# A coefficient table larger than this is not a valuation model.
MAX_MODEL_ROWS = 200_000


@dataclass
class LinearModel:
    """Intercept, one weight per (feature, label) and the kitchen-area weight."""

    name: str
    intercept: float = 0.0
    kitchen_weight: float = 0.0
    weights: dict = field(default_factory=dict)  # feature -> {label: weight}

    @classmethod
    def from_rows(cls, name: str, rows) -> "LinearModel":
        """Build from (model_name, feature, category, coefficient) tuples of one model."""
        m = cls(name)
        for _, feature, category, coef in rows:
            if feature == spec.INTERCEPT_FEATURE:
                m.intercept = coef
            elif feature == spec.NUMERIC_FEATURE:
                m.kitchen_weight = coef
            elif category is not None:
                m.weights.setdefault(feature, {})[category] = coef
        return m

    def label_weight(self, feature: str, label: Column) -> Column:
        table = self.weights.get(feature)
        if not table:
            return F.lit(0.0)
        pairs = []
        for k, v in sorted(table.items()):
            pairs += [F.lit(k), F.lit(float(v))]
        return F.coalesce(F.try_element_at(F.create_map(*pairs), label), F.lit(0.0))

    def log_score(self, cols: dict) -> Column:
        """Log price per m² from the six label columns and kitchen area."""
        s = F.lit(float(self.intercept))
        for f in spec.CATEGORICAL_FEATURES:
            s = s + self.label_weight(f, cols[f])
        return s + F.lit(float(self.kitchen_weight)) * cols[spec.NUMERIC_FEATURE].cast("double")

    def covers(self, feature: str, label: Column) -> Column:
        """True when the model has a coefficient row for the label."""
        labels = sorted(self.weights.get(feature, {}))
        if not labels:
            return F.lit(False)
        return F.coalesce(label.isin(labels), F.lit(False))


def load_models(coefficients: DataFrame, names: list[str] | None = None) -> dict[str, LinearModel]:
    """Read the named models (all when None) once; the rows must be model-sized."""
    df = coefficients
    if names is not None:
        df = df.filter(F.col("model_name").isin(names))
    rows = df.select("model_name", "feature", "category", "coefficient").limit(MAX_MODEL_ROWS + 1).collect()
    if len(rows) > MAX_MODEL_ROWS:
        raise ValueError(f"coefficient table exceeds {MAX_MODEL_ROWS} rows")
    models: dict[str, LinearModel] = {}
    # repeated rows are copies of one coefficient, so the last one read stands for all
    for r in rows:
        m = models.setdefault(r["model_name"], LinearModel(r["model_name"]))
        if r["feature"] == spec.INTERCEPT_FEATURE:
            m.intercept = r["coefficient"]
        elif r["feature"] == spec.NUMERIC_FEATURE:
            m.kitchen_weight = r["coefficient"]
        elif r["category"] is not None:
            m.weights.setdefault(r["feature"], {})[r["category"]] = r["coefficient"]
    for n in names or []:
        if n not in models:
            raise KeyError(f"model {n!r} is not in the coefficient table")
    return models


def load_model(coefficients: DataFrame, name: str) -> LinearModel:
    return load_models(coefficients, [name])[name]


def feature_cols(df: DataFrame) -> dict:
    return {c: F.col(c) for c in spec.CATEGORICAL_FEATURES + [spec.NUMERIC_FEATURE]}


def value_listings(df: DataFrame, model: LinearModel, keep=("listing_id", "ingested_at", "region_code")) -> DataFrame:
    """Log prediction, price per m² and total price of labelled listings."""
    s = model.log_score(feature_cols(df))
    unit = F.exp(s)
    return df.select(
        *[F.col(c) for c in keep],
        s.alias("log_prediction"),
        unit.alias("unit_price"),
        (unit * F.col("area")).alias("estimated_price"),
    )
