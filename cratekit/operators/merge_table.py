"""Tables kept current by merges that write only the rows they change.

A table is dealt over parts by a hash of its key. A merge writes new and changed
rows to a folder of its own and then commits a list naming the folders of every
part. Of the rows of one key, readers take the latest. They follow the newest
committed list, so they see a merge as a whole or not at all, and an interrupted
merge changes nothing. Earlier versions stay readable; nothing is deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cratekit.operators.latest import latest_per_key
from cratekit.session import stored
from cratekit.streaming.sources import matching_folders

_PART = "_part"
_LIST = "part int, folder string, parts int, key string, order_by array<string>"
#: A merge into a table of so many folders first writes the table anew as one.
_FOLDERS = 16


def _versions(spark: SparkSession, table_dir: str, marker: str) -> list[int]:
    return [int(f.rpartition("=")[2]) for f in matching_folders(spark, f"{table_dir}/versions/version=*/{marker}")]


def current_version(spark: SparkSession, table_dir: str) -> int | None:
    """Number of the newest committed version; None before the first merge."""
    return max(_versions(spark, table_dir, "_SUCCESS"), default=None)


def _parts(spark: SparkSession, table_dir: str, version: int | None) -> list:
    """``part``, ``folder``, and how the table is kept; a row for each part in each folder."""
    if version is None:
        return []
    return spark.read.schema(_LIST).parquet(f"{table_dir}/versions/version={version}").collect()


def _read_parts(spark: SparkSession, table_dir: str, schema: T.StructType, parts: list) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], schema)
    # Whole folders are listed at once; files of other parts are not read.
    reader = spark.read.schema(T.StructType([*schema.fields, T.StructField(_PART, T.IntegerType())]))
    each = [reader.parquet(f"{table_dir}/data/{folder}") for folder in sorted({p.folder for p in parts})]
    return reduce(DataFrame.union, each).filter(F.col(_PART).isin(sorted({p.part for p in parts}))).drop(_PART)


def _current(rows: DataFrame, parts: list) -> DataFrame:
    """The latest row of each key, where rows of ``parts`` may replace each other."""
    if len({p.folder for p in parts}) < 2:
        return rows
    return latest_per_key(rows, parts[0].key, parts[0].order_by).select(*rows.columns)


def read_version(spark: SparkSession, table_dir: str, schema: T.StructType, version: int | None = None) -> DataFrame:
    """All rows of a version, the newest by default; none before the first merge."""
    if version is None:
        version = current_version(spark, table_dir)
    parts = _parts(spark, table_dir, version)
    return _current(_read_parts(spark, table_dir, schema, parts), parts)


def read_changed(spark: SparkSession, table_dir: str, schema: T.StructType, version: int) -> tuple[DataFrame | None, DataFrame]:
    """Rows that the merge which made ``version`` replaced, None for the first, and those that it wrote."""
    after = _parts(spark, table_dir, version)
    earlier = [v for v in _versions(spark, table_dir, "_SUCCESS") if v < version]
    if not earlier:
        return None, _read_parts(spark, table_dir, schema, after)
    known = {p.folder for p in _parts(spark, table_dir, max(earlier))}
    written = [p for p in after if p.folder not in known]
    replaced = [f"{table_dir}/replaced/{folder}" for folder in {p.folder for p in written}]
    before = spark.read.schema(schema).parquet(*replaced) if replaced else spark.createDataFrame([], schema)
    return before, _read_parts(spark, table_dir, schema, written)


def _part_of(key: str, parts: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


def _write(table_dir: str, rows: DataFrame, key: str, order_by: list[str], parts: int, folder: str) -> list[tuple]:
    """Write ``rows`` to a folder of their own; returns its places in a list."""
    path = f"{table_dir}/data/{folder}"
    # Spark evens out the files: small parts share a task, large ones are split.
    rows.withColumn(_PART, _part_of(key, parts)).hint("rebalance", _PART).write.partitionBy(_PART).parquet(path)
    files = matching_folders(rows.sparkSession, f"{path}/{_PART}=*/*.parquet")
    return [(part, folder, parts, key, order_by) for part in sorted({int(f.rpartition("=")[2]) for f in files})]


def _commit(spark: SparkSession, table_dir: str, listed: list) -> int:
    number = max(_versions(spark, table_dir, "*"), default=-1) + 1
    spark.createDataFrame(listed, _LIST).coalesce(1).write.parquet(f"{table_dir}/versions/version={number}")
    return number


def _replacing(incoming: DataFrame, held: DataFrame, parts: list, key: str, order_by: list[str]) -> DataFrame:
    """``new`` rows that are later than the ``old`` row of their key in the table, or have none.

    Rows of the table meet a small set of hashes first, so that only those with
    an incoming key, and few others, are dealt by key.
    """
    short = F.hash(key).alias("_hash")
    hashes = stored(incoming.select(short).distinct(), "merged_keys")
    met = held.select("*", short).join(hashes, "_hash", "left_semi").drop("_hash")
    # Compared as latest_per_key does.
    ordered = F.struct(*order_by, *[c for c in incoming.columns if c != key and c not in order_by])
    row = F.struct(*incoming.columns)
    old = _current(met, parts).select(F.col(key).alias("_key"), row.alias("old"), ordered.alias("_before"))
    new = incoming.select(F.col(key).alias("_key"), row.alias("new"), ordered.alias("_after"))
    both = new.join(old, new["_key"].eqNullSafe(old["_key"]), "left")
    return both.filter(F.col("old").isNull() | (F.col("_after") > F.col("_before"))).select("old", "new")


def merge_latest(table_dir: str, incoming: DataFrame, key: str, order_by: Sequence[str], parts: int = 32) -> int:
    """Merge ``incoming`` rows into the table, which starts with the first merge.

    Of the rows of one key, that with the largest ``order_by`` stays, so merging
    rows again, or older ones late, changes nothing. Rows need the columns of
    the table in any order. The number of ``parts`` counts for a new table
    only. Returns the version that the merge committed.
    """
    spark, order_by, folder = incoming.sparkSession, list(order_by), uuid.uuid4().hex
    listed = _parts(spark, table_dir, current_version(spark, table_dir))
    incoming = latest_per_key(incoming, key, order_by)
    if not listed:
        return _commit(spark, table_dir, _write(table_dir, incoming, key, order_by, parts, folder))
    parts = listed[0].parts
    if len({p.folder for p in listed}) >= _FOLDERS:
        whole = _current(_read_parts(spark, table_dir, incoming.schema, listed), listed)
        _commit(spark, table_dir, _write(table_dir, whole, key, order_by, parts, uuid.uuid4().hex))
        listed = _parts(spark, table_dir, current_version(spark, table_dir))
    # The smaller side, needed for its parts and for its rows.
    incoming = stored(incoming, "merged_rows")
    touched = {row[0] for row in incoming.select(_part_of(key, parts)).distinct().collect()}
    held = [p for p in listed if p.part in touched]
    changes = stored(_replacing(incoming, _read_parts(spark, table_dir, incoming.schema, held), held, key, order_by), "merged_changes")
    changes.filter(F.col("old").isNotNull()).select("old.*").write.parquet(f"{table_dir}/replaced/{folder}")
    return _commit(spark, table_dir, [*map(tuple, listed), *_write(table_dir, changes.select("new.*"), key, order_by, parts, folder)])
