"""Stream sources and exactly-once sinks."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from valora.session import new_work_dir


def table_glob(folder: str, name: str) -> str:
    """A path that matches exactly the table file ``<folder>/<name>.parquet`` as a file stream."""
    return os.path.join(folder, f"{name}.parque[t]")


def read_stream(spark: SparkSession, path: str, ddl: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(ddl)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch under ``root/batch_id=N``, replacing that batch's earlier output only.

    ``partition_by`` names further partition columns below the batch.
    """
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.option("partitionOverwriteMode", "dynamic")
        .mode("overwrite")
        .partitionBy("batch_id", *partition_by)
        .parquet(root)
    )


def read_batches(spark: SparkSession, root: str, ddl: str) -> DataFrame:
    """All rows written by :func:`write_batch`, with their ``batch_id``."""
    return spark.read.schema(f"{ddl}, batch_id BIGINT").parquet(root)


def read_latest_by_key(spark: SparkSession, root: str, ddl: str, keys: list[str]) -> DataFrame:
    """The latest changelog entry of every key: the keyed table the stream maintains."""
    log = read_batches(spark, root, ddl)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    """A fresh (output, checkpoint) pair of folders in the shared work area."""
    root = new_work_dir(spark, name)
    return os.path.join(root, "out"), os.path.join(root, "checkpoint")


def compact(spark: SparkSession, root: str, ddl: str, keys: list[str], out: str) -> DataFrame:
    """Fold a keyed changelog into a plain table holding each key's latest entry.

    The compacted table is written to ``out`` (a new folder) and returned as
    read back; readers can then scan it instead of aggregating the whole log.
    """
    read_latest_by_key(spark, root, ddl, keys).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
