"""Session-level helpers: where jobs may write tables and checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """Shared folder for written tables, checkpoints and streaming state.

    The cluster names it in ``spark.checkpoint.dir``. Only a local-mode
    session without that setting gets a fresh temporary folder of its own,
    set as the context's checkpoint folder and reused from then on.
    """
    context = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(base)
        return base.rstrip("/")
    current = context.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="cratekit-"))
    return context.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the work folder, one per run."""
    return f"{work_dir(spark)}/cratekit/{purpose}/{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a table in a fresh work folder and read it back.

    For intermediate results a job reads several times: they are computed
    once, and lineage restarts at the stored table, so a lost executor does
    not force recomputation from the raw inputs.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
