"""Applying the order change feed: current state and time travel."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cratekit.functions.dates import utc_date, utc_timestamp, year_month
from cratekit.operators.latest import latest_per_key
from cratekit.operators.merge_table import merge_latest, read_changed, read_version
from cratekit.session import fresh_dir
from cratekit.sources.tables import CRATE_ORDERS_SCHEMA, ORDER_COLUMNS, crate_orders, order_changes

VERSION_COLUMNS = (*ORDER_COLUMNS, "version_at", "change_id")

# Precedence of the events for one order, compared left to right: the later
# time wins; at equal time a change beats a load; then the larger change id;
# among loads the larger source file, then line number.
EVENT_ORDER = ["version_at", "is_change", "change_id", "source_file", "line_no"]

ORDERS_AS_OF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def load_events(orders: DataFrame) -> DataFrame:
    """Every loaded order row as an upsert event at its load time."""
    return orders.filter(F.col("order_id").isNotNull()).select(
        *ORDER_COLUMNS,
        F.col("loaded_at").alias("version_at"),
        F.lit(0).alias("is_change"),
        F.lit(None).cast("bigint").alias("change_id"),
        "source_file",
        "line_no",
        F.lit(False).alias("is_delete"),
    )


def change_events(changes: DataFrame) -> DataFrame:
    """Every change-feed row as an event at its change time."""
    return changes.select(
        *ORDER_COLUMNS,
        F.col("changed_at").alias("version_at"),
        F.lit(1).alias("is_change"),
        "change_id",
        F.lit(None).cast("string").alias("source_file"),
        F.lit(None).cast("bigint").alias("line_no"),
        (F.col("op") == "delete").alias("is_delete"),
    )


def latest_events(events: DataFrame) -> DataFrame:
    """The winning event per order id, deletes included."""
    return latest_per_key(events, "order_id", EVENT_ORDER)


def resolve_versions(events: DataFrame) -> DataFrame:
    """Current orders from events: the winner per order, absent when it is a delete.

    Re-delivered events and arrival order do not change the result.
    """
    return latest_events(events).filter(~F.col("is_delete")).select(*VERSION_COLUMNS)


def apply_order_changes(orders: DataFrame, changes: DataFrame) -> DataFrame:
    return resolve_versions(load_events(orders).unionByName(change_events(changes)))


def orders_as_of(orders: DataFrame, changes: DataFrame, as_of: dt.datetime = ORDERS_AS_OF) -> DataFrame:
    """The state of every order at instant ``as_of`` (inclusive)."""
    micros = int(as_of.timestamp()) * 1_000_000 + as_of.microsecond
    cut = utc_timestamp(micros)
    return apply_order_changes(orders.filter(F.col("loaded_at") <= cut), changes.filter(F.col("changed_at") <= cut))


def order_version_history(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of every order with the time span in which it was valid.

    Of several events at one instant the winner counts, and one that leaves the
    order as it was starts no version. ``valid_to`` is exclusive, and null for
    the version that still stands; a deleted order has none until it returns.
    """
    events = load_events(orders).unionByName(change_events(changes))
    rest = [name for name in EVENT_ORDER if name != "version_at"]
    winners = latest_per_key(events, ["order_id", "version_at"], rest)
    by_time = Window.partitionBy("order_id").orderBy("version_at")
    state = F.when(~F.col("is_delete"), F.struct(*ORDER_COLUMNS[1:]))
    states = winners.select("order_id", "version_at", state.alias("state"))
    changed = states.withColumn("before", F.lag("state").over(by_time)).filter(~F.col("state").eqNullSafe(F.col("before")))
    spans = changed.withColumn("valid_to", F.lead("version_at").over(by_time)).filter(F.col("state").isNotNull())
    return spans.select(
        "order_id",
        F.row_number().over(by_time).cast("bigint").alias("version"),
        "state.*",
        F.col("version_at").alias("valid_from"),
        "valid_to",
    )


# ------------------------------------------------- the stored orders table

#: Later months are merged one by one into the table of all events before this.
FIRST_BATCH = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def merge_order_events(events: DataFrame, table_dir: str) -> int:
    """Merge loads and changes into the orders table at ``table_dir``.

    The table keeps the winning event of every order, deletes included, so
    batches may repeat, overlap or come late. Returns the new version.
    """
    return merge_latest(table_dir, events, "order_id", EVENT_ORDER)


def _event_schema(spark: SparkSession):
    return load_events(spark.createDataFrame([], CRATE_ORDERS_SCHEMA)).schema


def _present(events: DataFrame) -> DataFrame:
    return events.filter(~F.col("is_delete")).select(*VERSION_COLUMNS)


def read_orders_table(spark: SparkSession, table_dir: str, version: int | None = None) -> DataFrame:
    """Current orders of the stored table, or those of an earlier ``version``."""
    return _present(read_version(spark, table_dir, _event_schema(spark), version))


def merge_effect(spark: SparkSession, table_dir: str, version: int) -> tuple[int, int, int]:
    """How many orders the merge that made ``version`` inserted, updated and deleted.

    Only the rows that it replaced and wrote are compared.
    """
    before, after = read_changed(spark, table_dir, _event_schema(spark), version)
    if before is None:
        return _present(after).count(), 0, 0
    before, after = _present(before), _present(after)
    values = F.struct(*ORDER_COLUMNS)
    both = before.select("order_id", values.alias("old")).join(
        after.select("order_id", values.alias("new")), "order_id", "full_outer"
    )
    row = both.agg(
        F.count_if(F.col("old").isNull()).alias("inserted"),
        F.count_if(F.col("old").isNotNull() & F.col("new").isNotNull() & ~F.col("old").eqNullSafe(F.col("new"))).alias("updated"),
        F.count_if(F.col("new").isNull()).alias("deleted"),
    ).first()
    return row.inserted, row.updated, row.deleted


def merge_order_batches(
    orders: DataFrame, changes: DataFrame, table_dir: str, since: dt.datetime = FIRST_BATCH
) -> list[tuple[str, int, int, int, int]]:
    """Build the orders table from all events before ``since``, then merge each
    later UTC month of events into it.

    Returns a log with a row for each batch: ``initial`` or the month, orders
    inserted, updated (any raw column changed) and deleted, and orders left.
    """
    spark = orders.sparkSession
    events = load_events(orders).unionByName(change_events(changes))
    start = utc_timestamp(int(since.timestamp()) * 1_000_000)
    month = year_month(utc_date(F.col("version_at")))
    later = events.filter(F.col("version_at") >= start)
    months = sorted(row[0] for row in later.select(month).distinct().collect())
    batches = [("initial", events.filter(F.col("version_at") < start))]
    batches += [(name, later.filter(month == name)) for name in months]
    log, total = [], 0
    for name, batch in batches:
        inserted, updated, deleted = merge_effect(spark, table_dir, merge_order_events(batch, table_dir))
        total += inserted - deleted
        log.append((name, inserted, updated, deleted, total))
    return log


def change_feed_summary(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Monitoring of the change feed per month of change time (UTC).

    Per ``change_month``: ``events``, ``upserts``, ``deletes``, distinct
    ``orders``, ``redelivered`` (events repeating an earlier event's content
    under a new change id) and ``unknown_orders`` (events for order ids never
    loaded). Re-deliveries are counted per content group with map-side
    combine, and order ids are checked with an anti join on distinct ids.
    """
    content = ["order_id", "op", "changed_at", *ORDER_COLUMNS[1:]]
    month = year_month(utc_date(F.col("changed_at"))).alias("change_month")
    loaded = orders.select("order_id").filter(F.col("order_id").isNotNull()).distinct()
    unknown = changes.join(loaded, "order_id", "left_anti").groupBy(month).agg(F.count("*").alias("unknown_orders"))
    repeats = (
        changes.groupBy(*content)
        .agg(F.count("*").alias("_n"))
        .groupBy(month)
        .agg(F.sum(F.col("_n") - 1).alias("redelivered"))
    )
    counts = changes.groupBy(month).agg(
        F.count("*").alias("events"),
        F.count_if(F.col("op") == "upsert").alias("upserts"),
        F.count_if(F.col("op") == "delete").alias("deletes"),
        F.countDistinct("order_id").alias("orders"),
    )
    return (
        counts.join(repeats, "change_month", "left")
        .join(unknown, "change_month", "left")
        .select(
            "change_month",
            "events",
            "upserts",
            "deletes",
            "orders",
            F.coalesce("redelivered", F.lit(0)).cast("bigint").alias("redelivered"),
            F.coalesce("unknown_orders", F.lit(0)).cast("bigint").alias("unknown_orders"),
        )
    )


# --------------------------------------------------------------- jobs


def apply_order_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the change feed into the stored orders table and return the table."""
    table_dir = fresh_dir(spark, "orders_table")
    merge_order_events(load_events(crate_orders(spark, tables_dir)), table_dir)
    merge_order_events(change_events(order_changes(spark, tables_dir)), table_dir)
    return read_orders_table(spark, table_dir)


def merge_order_batches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep an orders table current month by month and log what each batch did."""
    orders, changes = crate_orders(spark, tables_dir), order_changes(spark, tables_dir)
    log = merge_order_batches(orders, changes, fresh_dir(spark, "orders_table"))
    return spark.createDataFrame(log, "batch string, inserted long, updated long, deleted long, table_rows long")


def orders_as_of_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders_as_of(crate_orders(spark, tables_dir), order_changes(spark, tables_dir))


def change_feed_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return change_feed_summary(crate_orders(spark, tables_dir), order_changes(spark, tables_dir))


def order_version_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_version_history(crate_orders(spark, tables_dir), order_changes(spark, tables_dir))
