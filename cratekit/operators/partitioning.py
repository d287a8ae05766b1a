"""Partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spread rows over all task slots before costly per-row work, when the
    input comes from fewer files than there are slots.

    A few small files are read by a few tasks, which would then parse every
    row alone. A large table has many files and is left as it is, so no
    shuffle is added where the scan is already parallel. Round-robin
    repartitioning sorts rows first, so a retried task gets the same rows.
    """
    if df.isStreaming:
        return df
    slots = df.sparkSession.sparkContext.defaultParallelism
    if len(df.inputFiles()) >= slots:
        return df
    return df.repartition(slots)
