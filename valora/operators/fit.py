"""Fitting the elastic-net valuation model with MLlib, and exporting it as coefficients.

The model is MLlib's ``Pipeline`` of ``StringIndexer`` (keeping unseen labels),
``OneHotEncoder`` (one slot per label plus the unseen slot), ``VectorAssembler``
and ``LinearRegression`` with standardisation, which minimises

    (1/2n)·Σ(y − b − x·w)² + λα·Σ σj·|wj| + λ(1−α)/(2σy)·Σ (σj·wj)².

With ``solver="normal"`` the training rows are reduced to their second
moments in one distributed pass; only the small Gram matrix reaches the
driver, where the L1 term is solved by OWL-QN.
"""

from __future__ import annotations

import json
import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from valora import spec

# Typed input signature of a stored model: six labels and the kitchen area.
DEFAULT_SIGNATURE = T.StructType(
    [T.StructField(f, T.StringType()) for f in spec.CATEGORICAL_FEATURES]
    + [T.StructField(spec.NUMERIC_FEATURE, T.DoubleType())]
)


def pipeline(params: spec.ModelParams = spec.ModelParams()) -> Pipeline:
    feats = spec.CATEGORICAL_FEATURES
    indexer = StringIndexer(
        inputCols=feats,
        outputCols=[f"{f}_idx" for f in feats],
        handleInvalid="keep",
        stringOrderType="frequencyDesc",
    )
    encoder = OneHotEncoder(
        inputCols=[f"{f}_idx" for f in feats],
        outputCols=[f"{f}_vec" for f in feats],
        handleInvalid="keep",
        dropLast=True,
    )
    assembler = VectorAssembler(
        inputCols=[f"{f}_vec" for f in feats] + [spec.NUMERIC_FEATURE], outputCol="features"
    )
    lr = LinearRegression(
        featuresCol="features",
        labelCol="target",
        regParam=params.reg_param,
        elasticNetParam=params.elastic_net_param,
        maxIter=params.max_iter,
        tol=params.tol,
        solver=params.solver,
        standardization=True,
    )
    return Pipeline(stages=[indexer, encoder, assembler, lr])


def fit(train: DataFrame, params: spec.ModelParams = spec.ModelParams()) -> PipelineModel:
    return pipeline(params).fit(train)


def vocabulary_of(model: PipelineModel) -> dict:
    indexer = model.stages[0]
    return dict(zip(spec.CATEGORICAL_FEATURES, [list(x) for x in indexer.labelsArray]))


def weights(model: PipelineModel) -> tuple[float, list]:
    lr = model.stages[-1]
    return float(lr.intercept), [float(x) for x in lr.coefficients.toArray()]


def coefficient_rows(model: PipelineModel, model_name: str) -> list[tuple]:
    """The fitted model in coefficient-table form: intercept, kitchen weight, one row per seen label."""
    b, w = weights(model)
    vocab = vocabulary_of(model)
    rows = [(model_name, spec.INTERCEPT_FEATURE, None, b)]
    pos = 0
    for f in spec.CATEGORICAL_FEATURES:
        for i, lab in enumerate(vocab[f]):
            rows.append((model_name, f, lab, w[pos + i]))
        pos += len(vocab[f]) + 1
    rows.append((model_name, spec.NUMERIC_FEATURE, None, w[pos]))
    return rows


COEFFICIENT_SCHEMA = "model_name STRING, feature STRING, category STRING, coefficient DOUBLE"


def coefficient_table(spark: SparkSession, model: PipelineModel, model_name: str) -> DataFrame:
    return spark.createDataFrame(coefficient_rows(model, model_name), COEFFICIENT_SCHEMA)


def save_model(
    spark: SparkSession,
    model: PipelineModel,
    path: str,
    model_name: str = "flat_value_fit",
    signature: T.StructType | None = None,
) -> None:
    """Store the fitted pipeline, its coefficient table and its typed input signature under ``path``.

    ``<path>/pipeline`` reloads with :class:`PipelineModel`; ``<path>/coefficients``
    is a Parquet table any engine can score with; ``<path>/signature`` is a
    one-row JSON table holding the input schema.
    """
    sig = signature or DEFAULT_SIGNATURE
    model.write().overwrite().save(os.path.join(path, "pipeline"))
    coefficient_table(spark, model, model_name).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(path, "coefficients")
    )
    spark.createDataFrame([(model_name, sig.json())], "model_name STRING, signature STRING").coalesce(
        1
    ).write.mode("overwrite").json(os.path.join(path, "signature"))


def load_pipeline(path: str) -> PipelineModel:
    return PipelineModel.load(os.path.join(path, "pipeline"))


def load_signature(spark: SparkSession, path: str) -> T.StructType:
    row = spark.read.schema("model_name STRING, signature STRING").json(os.path.join(path, "signature")).first()
    return T.StructType.fromJson(json.loads(row["signature"]))


def conform(df: DataFrame, signature: T.StructType) -> DataFrame:
    """Cast model inputs to the stored signature, by name."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in signature.fields], *[
        c for c in df.columns if c not in signature.fieldNames()
    ])


def rmse_by_sample(scored: DataFrame, label: str = "target", prediction: str = "prediction") -> DataFrame:
    """(sample, rows, rmse) for every sample, in one aggregation."""
    err = F.pow(F.col(label) - F.col(prediction), 2)
    return scored.groupBy("sample").agg(F.count("*").alias("rows"), F.sqrt(F.avg(err)).alias("rmse"))
