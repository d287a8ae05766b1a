"""Where payments without a valid invoice reference may belong."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cratekit.functions.dates import utc_date
from cratekit.plans.invoices import invoice_upsert, parsed_documents
from cratekit.plans.payments import payable_invoices
from cratekit.session import stored
from cratekit.sources.tables import invoice_documents, payments


def _plain_id(invoice_id: str) -> Column:
    return F.btrim(F.lower(invoice_id), F.lit(" "))


def _latest_of_amount(unexplained: DataFrame, invoices: DataFrame) -> DataFrame:
    """For each payment the invoice open with just its amount that arrived last before it.

    Rows of one amount are put in order within a day, and days by their last
    invoice, so that a common price is not gathered in one task.
    """
    found = invoices.groupBy("amount_cents", F.col("arrived").alias("at")).agg(F.min("invoice_id").alias("invoice_id"))
    found = found.withColumn("last", F.struct("at", "invoice_id")).drop("invoice_id")
    paid = unexplained.select("payment_id", "amount_cents", F.col("paid_at").alias("at"))
    both = found.unionByName(paid, allowMissingColumns=True).withColumn("day", utc_date(F.col("at")))
    by_day = both.groupBy("amount_cents", "day").agg(F.max("last").alias("last"))
    days = Window.partitionBy("amount_cents").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = by_day.select("amount_cents", "day", F.last("last", ignorenulls=True).over(days).alias("earlier"))
    # Rows of one instant are taken together, so an invoice counts for a payment of its own instant.
    within = Window.partitionBy("amount_cents", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    today = both.withColumn("today", F.max("last").over(within)).filter(F.col("payment_id").isNotNull())
    last = F.coalesce("today", "earlier")
    return today.join(earlier, ["amount_cents", "day"]).select("payment_id", last["invoice_id"].alias("by_amount"))


def stray_payments(documents: DataFrame, paid: DataFrame) -> DataFrame:
    """Payments that name no known invoice, with the first ``basis`` that explains them.

    ``reference``: the id differs from an invoice's only in case or outer spaces.
    ``document``: the id stands in quotes in a damaged document. ``amount``: an
    invoice that had arrived is open with just this amount. Otherwise ``none``.
    Ids hold no quotation marks.
    """
    known = stored(invoice_upsert(documents).select("invoice_id"), "invoice_ids")
    unknown = paid.join(known, "invoice_id", "left_anti").withColumnRenamed("invoice_id", "named_id")
    references = known.groupBy(_plain_id("invoice_id").alias("plain_id")).agg(F.min("invoice_id").alias("by_reference"))
    stray = unknown.withColumn("plain_id", _plain_id("named_id")).join(references, "plain_id", "left").drop("plain_id")
    stray = stored(stray, "stray_payments")

    parts = F.split("body", '"')
    bodies = documents.join(parsed_documents(documents).filter("not _valid").select("doc_id"), "doc_id", "left_semi")
    quoted = bodies.select("doc_id", F.explode(F.slice(parts, F.lit(2), F.greatest(F.size(parts) - 2, F.lit(0)))).alias("named_id"))
    quoted = quoted.groupBy("named_id").agg(F.min("doc_id").alias("by_document"))

    named = paid.select("invoice_id", "amount_cents").unionByName(
        stray.filter("by_reference is not null").select(F.col("by_reference").alias("invoice_id"), "amount_cents")
    )
    sums = named.groupBy("invoice_id").agg(F.sum("amount_cents").alias("paid_cents"))
    left = F.col("gross_cents") - F.coalesce("paid_cents", F.lit(0))
    still_open = payable_invoices(documents).join(sums, "invoice_id", "left").withColumn("amount_cents", left).filter("amount_cents > 0")
    still_open = still_open.select("invoice_id", "amount_cents", "arrived")

    found = stored(stray.join(quoted, "named_id", "left"), "stray_payments")
    unexplained = found.filter("by_reference is null and by_document is null")
    by_amount = _latest_of_amount(unexplained, still_open)
    basis = (
        F.when(F.col("by_reference").isNotNull(), "reference")
        .when(F.col("by_document").isNotNull(), "document")
        .when(F.col("by_amount").isNotNull(), "amount")
        .otherwise("none")
    )
    return found.join(by_amount, "payment_id", "left").select(
        "payment_id",
        "named_id",
        basis.alias("basis"),
        F.coalesce("by_reference", "by_amount").alias("invoice_id"),
        F.when(F.col("by_reference").isNull(), F.col("by_document")).alias("doc_id"),
    )


def stray_payments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stray_payments(invoice_documents(spark, tables_dir), payments(spark, tables_dir))
