"""Scoring valid requests with an ONNX model file, distributed with ``mapInPandas``.

The model file is read once on the driver, its size checked, and shipped to
the executors as a broadcast variable.  Each task opens one runtime session
and feeds it whole Arrow batches as ``[n, 1]`` tensors: labels as strings,
numbers as float32, in the order of the model's input signature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from valora import spec
from valora.operators import requests as rq

# An ONNX file larger than this is not a linear valuation model.
MAX_MODEL_BYTES = 256 * 1024 * 1024

INPUTS = spec.CATEGORICAL_FEATURES + [spec.NUMERIC_FEATURE]


def read_model_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a model file through Spark's file system layer, checking its size."""
    row = spark.read.format("binaryFile").load(path).select("length", "content").first()
    if row is None:
        raise FileNotFoundError(path)
    if row["length"] > MAX_MODEL_BYTES:
        raise ValueError(f"model file is {row['length']} bytes, over {MAX_MODEL_BYTES}")
    return bytes(row["content"])


def _scorer(model_bc, output_col: str, numeric_inputs: tuple):
    """The per-task function: one runtime session, whole batches in, one column out.

    It refers only to numpy, pandas and onnxruntime, so executors need no copy
    of this package.
    """

    def score(batches):
        import numpy
        import onnxruntime
        import pandas

        session = onnxruntime.InferenceSession(model_bc.value, providers=["CPUExecutionProvider"])
        names = [i.name for i in session.get_inputs()]
        for pdf in batches:
            if len(pdf) == 0:
                yield pdf.assign(**{output_col: pandas.Series([], dtype="float64")})
                continue
            feeds = {}
            for name in names:
                col = pdf[name]
                if name in numeric_inputs:
                    feeds[name] = col.to_numpy(dtype=numpy.float32).reshape(-1, 1)
                else:
                    feeds[name] = col.astype(object).to_numpy().reshape(-1, 1)
            out = session.run(None, feeds)[0]
            yield pdf.assign(**{output_col: numpy.asarray(out, dtype=numpy.float64).reshape(-1)})

    return score


def score_inputs(df: DataFrame, model_bytes: bytes, output_col: str = "log_prediction") -> DataFrame:
    """Append the model's output for each row of model inputs (the seven input columns by name)."""
    spark = df.sparkSession
    model_bc = spark.sparkContext.broadcast(model_bytes)
    schema = T.StructType(list(df.schema.fields) + [T.StructField(output_col, T.DoubleType())])
    return df.mapInPandas(_scorer(model_bc, output_col, (spec.NUMERIC_FEATURE,)), schema)


def score_requests_onnx(requests: DataFrame, model_bytes: bytes) -> DataFrame:
    """Prices of every valid request from an ONNX model of log price per m²."""
    inputs = rq.model_inputs(requests, keep=("request_id", "received_at", "_rq_area"))
    scored = score_inputs(inputs.withColumnRenamed("_rq_area", "area"), model_bytes)
    unit = F.exp("log_prediction")
    return scored.select(
        "request_id", "received_at", unit.alias("model_prediccion"), (unit * F.col("area")).alias("price")
    )
