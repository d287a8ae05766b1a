"""Streaming alerts for orders that nobody invoiced in time.

Order lines and invoice documents are two streams. Each micro-batch notes when its
orders were loaded and invoiced, and then raises the alerts that are new. The clock
is the latest arrival of a document: once it has passed an order's deadline, every
document that could have met the deadline has been read. So the result does not
depend on batch sizes or on which stream runs ahead, as long as each is read in the
order of its times.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cratekit.plans.invoices import invoice_occurrences
from cratekit.session import fresh_dir
from cratekit.streaming.sinks import epoch_writer, read_epochs, run_to_end
from cratekit.streaming.sources import table_stream

INVOICE_WITHIN = dt.timedelta(days=45)

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("first_loaded", T.TimestampType()),
        T.StructField("due_at", T.TimestampType()),
    ]
)

#: Microseconds since the epoch: first load and first invoice of an order, and in
#: the row without an order the latest arrival of a document.
_TIMES = T.StructType(
    [T.StructField("order_id", T.StringType())] + [T.StructField(name, T.LongType()) for name in ("loaded", "invoiced", "clock")]
)


def _events(orders: DataFrame, documents: DataFrame) -> DataFrame:
    """Loads and invoices by order id, and a row for each document to move the clock.

    A damaged document still moves it.
    """
    loads = orders.filter(F.col("order_id").isNotNull()).select("order_id", F.unix_micros("loaded_at").alias("loaded"))
    invoices = invoice_occurrences(documents).filter(F.col("orderId").isNotNull()).select(
        F.col("orderId").alias("order_id"), F.unix_micros("received_at").alias("invoiced")
    )
    ticks = documents.select(F.unix_micros("received_at").alias("clock"))
    return loads.unionByName(invoices, allowMissingColumns=True).unionByName(ticks, allowMissingColumns=True)


def _times(events: DataFrame) -> DataFrame:
    return events.groupBy("order_id").agg(
        F.min("loaded").alias("loaded"), F.min("invoiced").alias("invoiced"), F.max("clock").alias("clock")
    )


def _new_alerts(noted: DataFrame, raised: DataFrame, within: dt.timedelta) -> DataFrame:
    """Alerts for orders whose deadline has passed without an invoice, but for those ``raised`` before."""
    clock = noted.agg(F.max("clock")).first()[0]
    due = F.col("loaded") + F.lit(within // dt.timedelta(microseconds=1))
    missed = (due < F.lit(clock).cast("long")) & (F.col("invoiced").isNull() | (F.col("invoiced") > due))
    late = _times(noted.filter(F.col("order_id").isNotNull())).filter(missed)
    alerts = late.select("order_id", F.timestamp_micros("loaded").alias("first_loaded"), F.timestamp_micros(due).alias("due_at"))
    return alerts.join(raised.select("order_id"), "order_id", "left_anti")


def start_overdue_invoicing(
    spark: SparkSession,
    tables_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger=None,
    trigger=None,
    within: dt.timedelta = INVOICE_WITHIN,
):
    """Append an alert for every order without an invoice ``within`` its first load.

    Each alert is written once: a restart continues from the checkpoint, and a
    later invoice or a re-sent order does not change it. The times noted are a
    table beside ``table_dir``.
    """
    orders = table_stream(spark, tables_dir, "crate_orders", max_files_per_trigger)
    documents = table_stream(spark, tables_dir, "invoice_documents", max_files_per_trigger)
    times_dir = f"{table_dir}_times"

    def new_alerts(batch: DataFrame) -> DataFrame:
        session = batch.sparkSession
        return _new_alerts(read_epochs(session, times_dir, _TIMES), read_epochs(session, table_dir, ALERT_SCHEMA), within)

    note, alert = epoch_writer(times_dir, _times), epoch_writer(table_dir, new_alerts)

    def write(batch: DataFrame, epoch_id: int) -> None:
        note(batch, epoch_id)
        alert(batch, epoch_id)

    writer = _events(orders, documents).writeStream.foreachBatch(write)
    return writer.option("checkpointLocation", checkpoint_dir).trigger(**(trigger or {"availableNow": True})).start()


def read_overdue_invoicing(spark: SparkSession, table_dir: str) -> DataFrame:
    """All alerts raised so far."""
    return read_epochs(spark, table_dir, ALERT_SCHEMA).select(*ALERT_SCHEMA.names)


def stream_overdue_invoicing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = fresh_dir(spark, "stream_overdue_invoicing")
    run_to_end(start_overdue_invoicing(spark, tables_dir, f"{base}/table", f"{base}/checkpoint"))
    return read_overdue_invoicing(spark, f"{base}/table")
