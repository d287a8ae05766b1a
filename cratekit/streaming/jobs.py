"""Streaming jobs: incremental order upserts, change feed, load monitor,
monthly plastic orders and sales commissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cratekit.functions.dates import year_month
from cratekit.functions.money import net_value, round_money
from cratekit.operators.latest import latest_per_key
from cratekit.plans.changes import VERSION_COLUMNS, change_events, latest_events, load_events
from cratekit.plans.commissions import commission_lines
from cratekit.plans.invoices import invoice_occurrences, typed_invoices
from cratekit.plans.orders import current_orders
from cratekit.plans.owners import owner_crate_rows
from cratekit.session import fresh_dir
from cratekit.sources.tables import CRATE_ORDERS_SCHEMA, ORDER_COLUMNS, crate_orders
from cratekit.streaming.sinks import compact, epoch_writer, latest_by_epoch, read_epochs, run_to_end
from cratekit.streaming.sources import table_stream

ORDER_KEY_ORDER = ["loaded_at", "source_file", "line_no"]


DRAIN = {"availableNow": True}


def _start(stream: DataFrame, sink, checkpoint_dir: str, output_mode: str = "append", trigger: dict | None = None):
    """Start ``stream`` into ``sink``. The default trigger drains what is
    available and stops; pass e.g. ``{"processingTime": "1 minute"}`` to keep
    the query running."""
    return (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or DRAIN))
        .start()
    )


# ------------------------------------------------------ order upserts


def start_order_upserts(
    spark: SparkSession, tables_dir: str, table_dir: str, checkpoint_dir: str, max_files_per_trigger=None, trigger=None
):
    """Stream order drops into the current-orders table keyed by order id.

    Each micro-batch keeps its latest row per order id and commits it as one
    epoch; :func:`read_current_orders` merges the epochs, so a late row
    older than the stored version never replaces it.
    """
    stream = table_stream(spark, tables_dir, "crate_orders", max_files_per_trigger)
    return _start(stream, epoch_writer(table_dir, current_orders), checkpoint_dir, trigger=trigger)


def read_current_orders(spark: SparkSession, table_dir: str) -> DataFrame:
    epochs = read_epochs(spark, table_dir, CRATE_ORDERS_SCHEMA).drop("epoch")
    return latest_per_key(epochs, "order_id", ORDER_KEY_ORDER).select(*ORDER_COLUMNS, "loaded_at", "source_file", "line_no")


def compact_current_orders(spark: SparkSession, table_dir: str) -> int | None:
    """Snapshot the current-orders table so reads skip the epochs it covers."""
    return compact(spark, table_dir, CRATE_ORDERS_SCHEMA, lambda rows: latest_per_key(rows, "order_id", ORDER_KEY_ORDER))


# -------------------------------------------------------- change feed


def _latest_changes(batch: DataFrame) -> DataFrame:
    return latest_events(change_events(batch))


def start_order_changes(
    spark: SparkSession, tables_dir: str, table_dir: str, checkpoint_dir: str, max_files_per_trigger=None, trigger=None
):
    """Stream the change feed; each micro-batch commits its latest event per order."""
    stream = table_stream(spark, tables_dir, "order_changes", max_files_per_trigger)
    return _start(stream, epoch_writer(table_dir, _latest_changes), checkpoint_dir, trigger=trigger)


def read_changed_orders(spark: SparkSession, base_orders: DataFrame, table_dir: str) -> DataFrame:
    """Starting orders merged with every committed change: latest event wins,
    a delete removes the order."""
    base = load_events(base_orders)
    epochs = read_epochs(spark, table_dir, latest_events(base).schema).drop("epoch")
    winners = latest_events(base.unionByName(epochs.select(*base.columns)))
    return winners.filter(~F.col("is_delete")).select(*VERSION_COLUMNS)


def compact_changed_orders(spark: SparkSession, base_orders: DataFrame, table_dir: str) -> int | None:
    """Snapshot the committed change events (latest per order, deletes kept)."""
    schema = latest_events(load_events(base_orders)).schema
    return compact(spark, table_dir, schema, lambda rows: latest_events(rows.drop("epoch")))


# ------------------------------------------------------ load monitor


def _hourly_parts(batch: DataFrame) -> DataFrame:
    hour = F.window("loaded_at", "1 hour").start
    return batch.groupBy(hour.alias("window_start"), "order_id").agg(
        F.count("*").alias("lines"), F.count_if(F.col("crate_type") == "Plastic").alias("plastic")
    )


HOURLY_PART_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("lines", T.LongType()),
        T.StructField("plastic", T.LongType()),
    ]
)


def start_hourly_loads(
    spark: SparkSession, tables_dir: str, table_dir: str, checkpoint_dir: str, max_files_per_trigger=None, trigger=None
):
    """Count loaded lines per UTC hour and order id, one epoch per micro-batch.

    No watermark: a row loaded for an old hour still counts, and no state
    accumulates between batches.
    """
    stream = table_stream(spark, tables_dir, "crate_orders", max_files_per_trigger)
    return _start(stream, epoch_writer(table_dir, _hourly_parts), checkpoint_dir, trigger=trigger)


def read_hourly_loads(spark: SparkSession, table_dir: str) -> DataFrame:
    parts = read_epochs(spark, table_dir, HOURLY_PART_SCHEMA)
    per_order = parts.groupBy("window_start", "order_id").agg(F.sum("lines").alias("lines"), F.sum("plastic").alias("plastic"))
    return per_order.groupBy("window_start").agg(
        F.sum("lines").alias("line_count"), F.sum("plastic").alias("plastic_count"), F.count("order_id").alias("orders")
    )


def compact_hourly_loads(spark: SparkSession, table_dir: str) -> int | None:
    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy("window_start", "order_id").agg(F.sum("lines").alias("lines"), F.sum("plastic").alias("plastic"))

    return compact(spark, table_dir, HOURLY_PART_SCHEMA, merge)


# ---------------------------------------------- monthly plastic orders


def start_owner_monthly_orders(
    spark: SparkSession, tables_dir: str, table_dir: str, checkpoint_dir: str, max_files_per_trigger=None, trigger=None
):
    """Stateful streaming count of plastic orders per owner and month, in update mode.

    The state is one counter per (owner, month). No watermark, so rows
    arriving long after their month still count.
    """
    stream = table_stream(spark, tables_dir, "crate_orders", max_files_per_trigger)
    rows = owner_crate_rows(stream)
    counts = rows.groupBy("salesowner", year_month(F.col("order_date")).alias("year_month")).agg(
        F.count("order_id").alias("monthly_order_count")
    )
    return _start(counts, epoch_writer(table_dir), checkpoint_dir, "update", trigger)


MONTHLY_SCHEMA = T.StructType(
    [
        T.StructField("salesowner", T.StringType()),
        T.StructField("year_month", T.StringType()),
        T.StructField("monthly_order_count", T.LongType()),
    ]
)


def read_owner_monthly_orders(spark: SparkSession, table_dir: str) -> DataFrame:
    return latest_by_epoch(read_epochs(spark, table_dir, MONTHLY_SCHEMA), ["salesowner", "year_month"])


def compact_owner_monthly_orders(spark: SparkSession, table_dir: str) -> int | None:
    return compact(spark, table_dir, MONTHLY_SCHEMA, lambda rows: latest_by_epoch(rows, ["salesowner", "year_month"]))


# -------------------------------------------------- sales commissions


def start_invoice_commissions(
    spark: SparkSession,
    tables_dir: str,
    orders: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger=None,
    trigger=None,
):
    """Stateful streaming commission totals per owner, in update mode.

    Invoice documents stream in; every order row is a static table joined
    to each micro-batch. Totals stay exact decimals in the state; rounding
    happens when the table is read.
    """
    docs = table_stream(spark, tables_dir, "invoice_documents", max_files_per_trigger)
    invoices = typed_invoices(invoice_occurrences(docs)).select("invoice_id", "order_id", "gross_cents", "vat_pct")
    joined = invoices.join(orders.select("order_id", "salesowners"), "order_id")
    nets = joined.select("invoice_id", "order_id", "salesowners", net_value(F.col("gross_cents"), F.col("vat_pct")).alias("net_value"))
    totals = commission_lines(nets).groupBy("salesowner").agg(F.sum("commission").alias("total"))
    return _start(totals, epoch_writer(table_dir), checkpoint_dir, "update", trigger)


COMMISSION_TOTAL_SCHEMA = T.StructType(
    [T.StructField("salesowner", T.StringType()), T.StructField("total", T.DecimalType(38, 8))]
)


def read_invoice_commissions(spark: SparkSession, table_dir: str) -> DataFrame:
    latest = latest_by_epoch(read_epochs(spark, table_dir, COMMISSION_TOTAL_SCHEMA), ["salesowner"])
    return latest.select("salesowner", round_money(F.col("total")).alias("total_commission"))


def compact_invoice_commissions(spark: SparkSession, table_dir: str) -> int | None:
    return compact(spark, table_dir, COMMISSION_TOTAL_SCHEMA, lambda rows: latest_by_epoch(rows, ["salesowner"]))


# --------------------------------------------------------------- jobs


def _dirs(spark: SparkSession, purpose: str) -> tuple[str, str]:
    base = fresh_dir(spark, purpose)
    return f"{base}/table", f"{base}/checkpoint"


def order_upsert_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    table, checkpoint = _dirs(spark, "order_upsert_stream")
    run_to_end(start_order_upserts(spark, tables_dir, table, checkpoint))
    return read_current_orders(spark, table)


def stream_apply_order_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    table, checkpoint = _dirs(spark, "stream_apply_order_changes")
    run_to_end(start_order_changes(spark, tables_dir, table, checkpoint))
    return read_changed_orders(spark, crate_orders(spark, tables_dir), table)


def stream_hourly_order_loads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    table, checkpoint = _dirs(spark, "stream_hourly_order_loads")
    run_to_end(start_hourly_loads(spark, tables_dir, table, checkpoint))
    return read_hourly_loads(spark, table)


def stream_owner_monthly_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    table, checkpoint = _dirs(spark, "stream_owner_monthly_orders")
    run_to_end(start_owner_monthly_orders(spark, tables_dir, table, checkpoint))
    return read_owner_monthly_orders(spark, table)


def stream_invoice_commissions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    table, checkpoint = _dirs(spark, "stream_invoice_commissions")
    run_to_end(start_invoice_commissions(spark, tables_dir, crate_orders(spark, tables_dir), table, checkpoint))
    return read_invoice_commissions(spark, table)
