"""Epoch-folder sink: one folder per micro-batch, merged on read."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cratekit.streaming.sources import matching_folders, path_exists

EPOCH = "epoch"
WRITER = "_writer"


def epoch_path(table_dir: str, epoch_id: int) -> str:
    return f"{table_dir}/{EPOCH}={epoch_id}"


def write_once(df: DataFrame, path: str) -> bool:
    """Write ``df`` to ``path`` unless a committed write is already there.

    A replayed micro-batch carries the same rows as its first attempt, so
    once ``_SUCCESS`` marks the folder as committed the replay writes
    nothing. Only output left without that marker by an interrupted attempt
    is replaced. Returns whether anything was written.
    """
    if path_exists(df.sparkSession, f"{path}/_SUCCESS"):
        return False
    df.write.mode("overwrite").parquet(path)
    return True


def _claim(spark: SparkSession, table_dir: str) -> None:
    """Note the running stream's id, which its checkpoint keeps, beside the
    table; raise when the table belongs to another."""
    query = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    if query is None:
        return
    path = f"{table_dir}{WRITER}"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        spark.createDataFrame([(query,)], "query string").write.mode("append").parquet(path)
    if spark.read.schema("query string").parquet(path).filter(F.col("query") != query).count():
        raise ValueError(f"{table_dir} was written with another checkpoint; continue with that one or name a new folder")


def epoch_writer(table_dir: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each batch (optionally transformed)
    to its own epoch folder, exactly once.

    Epochs are counted by the stream's checkpoint. A stream that starts with a
    new checkpoint counts from 0 again, so it is refused for a table that
    another one has written; it needs a new table folder.
    """
    claimed = False

    def write(batch: DataFrame, epoch_id: int) -> None:
        nonlocal claimed
        if not claimed:
            _claim(batch.sparkSession, table_dir)
            claimed = True
        write_once(transform(batch) if transform else batch, epoch_path(table_dir, epoch_id))

    return write


SNAPSHOTS = "_snapshots"
THROUGH = "through"


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_epochs(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """Committed output with an ``epoch`` column; empty when nothing is committed.

    When the table has been compacted, the latest snapshot stands in for
    every epoch it covers (its rows carry the last covered epoch) and only
    later epochs are read, so reading cost stays bounded as batches pile up.
    """
    full = T.StructType(schema.fields + [T.StructField(EPOCH, T.LongType(), True)])
    snapshot_schema = T.StructType(schema.fields + [T.StructField(THROUGH, T.LongType(), True)])
    snapshots = _read_or_empty(spark, f"{table_dir}{SNAPSHOTS}", snapshot_schema)
    through = snapshots.agg(F.max(THROUGH)).first()[0]
    committed = matching_folders(spark, f"{table_dir}/{EPOCH}=*/_SUCCESS")
    reader = spark.read.schema(full).option("basePath", table_dir)
    epochs = reader.parquet(*committed) if committed else spark.createDataFrame([], full)
    if through is None:
        return epochs
    latest = snapshots.filter(F.col(THROUGH) == through).select(*schema.names, F.col(THROUGH).alias(EPOCH))
    return latest.unionByName(epochs.filter(F.col(EPOCH) > through))


def compact(
    spark: SparkSession, table_dir: str, schema: T.StructType, merge: Callable[[DataFrame], DataFrame]
) -> int | None:
    """Merge everything committed so far into a new snapshot; returns the last
    epoch it covers, or None when there is nothing to compact.

    ``merge`` turns rows of the table (with ``epoch``) into rows of the same
    shape that the table's reader would merge to the same result. Epochs
    committed while this runs are newer than the snapshot and stay visible.
    Nothing is deleted: older epochs and snapshots are simply no longer read.
    """
    current = read_epochs(spark, table_dir, schema)
    through = current.agg(F.max(EPOCH)).first()[0]
    if through is None:
        return None
    merged = merge(current.filter(F.col(EPOCH) <= through))
    snapshot = merged.select(*schema.names).withColumn(THROUGH, F.lit(through).cast("bigint"))
    write_once(snapshot, f"{table_dir}{SNAPSHOTS}/{THROUGH}={through}")
    return through


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input; re-raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(str(error))


def latest_by_epoch(epochs: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row from the latest epoch (update-mode output)."""
    rest = [c for c in epochs.columns if c not in keys and c != EPOCH]
    winner = F.max(F.struct(F.col(EPOCH), *[F.col(c) for c in rest])).alias("_w")
    return epochs.groupBy(*keys).agg(winner).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in rest])
