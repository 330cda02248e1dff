"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a side may have to be broadcast to every task.
BROADCAST_ROW_LIMIT = 1_000_000


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a local session with no setting, a fresh temporary folder is taken and
    set as the checkpoint folder; a cluster must name a shared folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="valora-")
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A folder under the work root that no other run uses."""
    return os.path.join(work_root(spark), f"valora-{purpose}-{uuid.uuid4().hex[:12]}")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(work_root(spark), "rdd-checkpoints"))


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder, cutting its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def bounded_count(df: DataFrame, limit: int) -> int | None:
    """Row count of ``df`` if it is at most ``limit``, else None.

    Only ``limit + 1`` rows are ever counted, so a big side stops early.
    """
    n = df.limit(limit + 1).count()
    return n if n <= limit else None


HOT_KEY_ROWS = 1_000_000
SALTS = 64


def hot_keys(big: DataFrame, keys: list[str], hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Keys holding more than ``hot_rows`` rows of ``big``, as a small checkpointed table.

    There are at most ``rows(big) / hot_rows`` of them.
    """
    counts = big.groupBy(*keys).agg(F.count("*").alias("_rows"))
    return checkpoint(counts.filter(F.col("_rows") > hot_rows).select(*keys))


def salted_join(
    big: DataFrame,
    dim: DataFrame,
    keys: list[str],
    how: str = "inner",
    hot_rows: int = HOT_KEY_ROWS,
    salts: int = SALTS,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join ``big`` with ``dim`` (at most one row per key) when a key of ``big`` may be hot.

    Hot keys are counted on ``key_source`` when given (a cheaper table whose
    keys cover those of ``big``, such as the raw input of a costly derivation),
    else on ``big`` itself.

    Rows of a hot key are spread over ``salts`` salt values by a hash of the
    whole row, and that key's single ``dim`` row is repeated once per salt, so
    the hot key is joined by many tasks.  Other keys join as usual.
    """
    if how not in ("inner", "left"):
        raise ValueError(how)
    hot = hot_keys(big if key_source is None else key_source, keys, hot_rows)
    if bounded_count(hot, 0) is not None:
        return big.join(dim, keys, how)
    flag = F.broadcast(hot.withColumn("_hot", F.lit(True)))
    salt = F.when(F.col("_hot"), F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(salts))).otherwise(0)
    big_s = big.join(flag, keys, "left").withColumn("_salt", salt.cast("int")).drop("_hot")
    fan = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    dim_s = dim.join(flag, keys, "left").withColumn("_salt", F.explode(fan)).drop("_hot")
    return big_s.join(dim_s, keys + ["_salt"], how).drop("_salt")
