"""Monthly commission statements that settle later corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cratekit.functions.dates import month_index, month_name, utc_date, year_month
from cratekit.functions.money import net_value
from cratekit.operators.latest import latest_per_key
from cratekit.plans.changes import EVENT_ORDER, change_events, load_events
from cratekit.plans.commissions import commission_lines
from cratekit.plans.invoices import INVOICE_VERSION, invoice_occurrences, typed_invoices
from cratekit.sources.tables import crate_orders, invoice_documents, order_changes


def _spans(versions: DataFrame, key: str, changed_at: str, order_by: list[str]) -> DataFrame:
    """The version of each ``key`` that stood at the end of every month.

    ``since`` is the first month with it, ``until`` the first with another, null
    for the last one. A key has one row for each month in which it changed.
    """
    month = month_index(year_month(utc_date(F.col(changed_at)))).alias("since")
    monthly = latest_per_key(versions.select("*", month), [key, "since"], order_by)
    following = Window.partitionBy(key).orderBy("since")
    return monthly.withColumn("until", F.lead("since").over(following))


def commission_statements(orders: DataFrame, changes: DataFrame, documents: DataFrame) -> DataFrame:
    """What each owner is due per month: new invoices, and corrections of earlier months.

    Orders and invoices are versions that hold for a span of months. Where the
    spans of an invoice and its order overlap, its commission is earned from
    the first common month and taken back when either changes, so no month is
    computed anew. ``earned_to_date`` is the running total, rounded once;
    ``payout`` is its change since the month before. Months without one have no row.
    """
    events = load_events(orders).unionByName(change_events(changes))
    events = events.select("order_id", "salesowners", "is_delete", *EVENT_ORDER)
    order_spans = _spans(events, "order_id", "version_at", EVENT_ORDER).filter(~F.col("is_delete"))
    order_spans = order_spans.select("order_id", "salesowners", F.col("since").alias("order_since"), F.col("until").alias("order_until"))
    invoices = typed_invoices(invoice_occurrences(documents).filter(F.col("id").isNotNull()))
    invoices = invoices.select("invoice_id", "order_id", "gross_cents", "vat_pct", *INVOICE_VERSION)
    both = _spans(invoices, "invoice_id", "received_at", INVOICE_VERSION).join(order_spans, "order_id")
    # least and greatest pass over nulls, which stand for no end.
    valid = both.select(
        "salesowners",
        net_value(F.col("gross_cents"), F.col("vat_pct")).alias("net_value"),
        F.greatest("since", "order_since").alias("since"),
        F.least("until", "order_until").alias("until"),
    ).filter(F.col("until").isNull() | (F.col("since") < F.col("until")))
    lines = commission_lines(valid).filter(F.col("commission").isNotNull())
    earned = lines.select("salesowner", F.col("since").alias("m"), "commission")
    taken_back = lines.filter(F.col("until").isNotNull()).select("salesowner", F.col("until").alias("m"), -F.col("commission"))
    monthly = earned.union(taken_back).groupBy("salesowner", "m").agg(F.sum("commission").alias("change"))
    by_month = Window.partitionBy("salesowner").orderBy("m")
    total = F.round(F.sum("change").over(by_month.rowsBetween(Window.unboundedPreceding, 0)), 2).cast("decimal(38,2)")
    running = monthly.select("salesowner", "m", total.alias("earned_to_date"))
    payout = F.col("earned_to_date") - F.coalesce(F.lag("earned_to_date").over(by_month), F.lit(0).cast("decimal(38,2)"))
    return running.select(
        "salesowner", month_name(F.col("m")).alias("month"), payout.cast("decimal(38,2)").alias("payout"), "earned_to_date"
    ).filter("payout != 0")


def commission_statements_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return commission_statements(
        crate_orders(spark, tables_dir), order_changes(spark, tables_dir), invoice_documents(spark, tables_dir)
    )
