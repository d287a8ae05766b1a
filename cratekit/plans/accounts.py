"""What companies owe: statements of account and receivables by age.

A payment belongs to the invoice whose id it names exactly. An invoice that is
sent again with another amount corrects the account by the difference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cratekit.functions.dates import month_index, month_name, utc_date, year_month
from cratekit.operators.latest import latest_per_key
from cratekit.plans.invoices import INVOICE_VERSION, invoice_occurrences, typed_invoices
from cratekit.session import stored
from cratekit.sources.tables import invoice_documents, payments

CENTS = "decimal(38,0)"

#: Columns of the aging report, with the largest age in days that each holds.
AGES = {"days_0_30": 30, "days_31_60": 60, "days_61_90": 90, "over_90": None}


def _versions(documents: DataFrame) -> DataFrame:
    """The amount and company that each document gave an invoice; the last place in it counts."""
    typed = typed_invoices(invoice_occurrences(documents).filter(F.col("id").isNotNull()))
    rows = typed.select("invoice_id", "company_id", F.col("gross_cents").cast("decimal(20,0)").alias("gross"), *INVOICE_VERSION)
    return latest_per_key(rows, ["invoice_id", "received_at", "doc_id"], ["position"])


def account_postings(documents: DataFrame, paid: DataFrame) -> DataFrame:
    """Every invoice, correction and payment as an amount on its company's account.

    Payments that name no known invoice are on the account without a company.
    """
    versions = stored(_versions(documents), "invoice_versions")
    company = latest_per_key(versions.select("invoice_id", "company_id", "received_at", "doc_id"), "invoice_id", ["received_at", "doc_id"])
    company = company.select("invoice_id", "company_id")
    by_time = Window.partitionBy("invoice_id").orderBy("received_at", "doc_id")
    gross = F.coalesce("gross", F.lit(0))
    change = gross - F.coalesce(F.lag(gross).over(by_time), F.lit(0))
    invoiced = versions.select(
        "invoice_id",
        F.col("received_at").alias("posted_at"),
        F.lit("invoice").alias("kind"),
        F.col("doc_id").alias("source_id"),
        change.cast(CENTS).alias("amount_cents"),
    ).filter("amount_cents != 0")
    received = paid.select(
        "invoice_id",
        F.col("paid_at").alias("posted_at"),
        F.lit("payment").alias("kind"),
        F.col("payment_id").alias("source_id"),
        (-F.col("amount_cents").cast(CENTS)).cast(CENTS).alias("amount_cents"),
    )
    return invoiced.unionByName(received).join(company, "invoice_id", "left")


def account_statements(documents: DataFrame, paid: DataFrame) -> DataFrame:
    """The postings with ``balance_cents``, what the company owes after each.

    Postings are put in order within a day, and days by their sums, so that a
    company with very many of them is not gathered in one task.
    """
    postings = stored(account_postings(documents, paid).withColumn("day", utc_date(F.col("posted_at"))), "postings")
    by_day = postings.groupBy("company_id", "day").agg(F.sum("amount_cents").alias("cents"))
    earlier = Window.partitionBy("company_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = by_day.select(
        F.col("company_id").alias("account"), F.col("day").alias("on"), F.coalesce(F.sum("cents").over(earlier), F.lit(0)).alias("before")
    )
    order = ["posted_at", "kind", "source_id", "invoice_id"]
    within = Window.partitionBy("company_id", "day").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    running = postings.withColumn("so_far", F.sum("amount_cents").over(within))
    same_day = F.col("company_id").eqNullSafe(F.col("account")) & (F.col("day") == F.col("on"))
    return running.join(before, same_day).select(
        "company_id",
        "posted_at",
        "kind",
        "source_id",
        "invoice_id",
        "amount_cents",
        (F.col("before") + F.col("so_far")).cast(CENTS).alias("balance_cents"),
    )


def _month(ts: str) -> Column:
    return month_index(year_month(utc_date(F.col(ts))))


def _open_spans(documents: DataFrame, paid: DataFrame) -> DataFrame:
    """Spans of months at whose ends an invoice was open with the same amount, company and age column.

    An invoice has a row for each month in which it was sent, and one for each
    in which it was paid. Its spans are cut at the first four months after its
    arrival, by when its age has passed all limits.
    """
    typed = typed_invoices(invoice_occurrences(documents).filter(F.col("id").isNotNull()))
    state = F.struct(*INVOICE_VERSION, "company_id", F.col("gross_cents").cast("decimal(20,0)").alias("gross"))
    sent = typed.groupBy("invoice_id", _month("received_at").alias("m")).agg(F.max(state).alias("state"), F.min("received_at").alias("arrived"))
    sums = paid.filter(F.col("invoice_id").isNotNull()).groupBy("invoice_id", _month("paid_at").alias("m"))
    points = sent.unionByName(
        sums.agg(F.sum(F.col("amount_cents").cast("decimal(20,0)")).cast(CENTS).alias("paid")), allowMissingColumns=True
    )
    by_month = Window.partitionBy("invoice_id").orderBy("m")
    # Both rows of a month see each other; the first of them gets an empty span.
    so_far = by_month.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = points.select(
        F.last("state", ignorenulls=True).over(so_far).alias("state"),
        F.min("arrived").over(so_far).alias("arrived"),
        F.coalesce(F.sum("paid").over(so_far), F.lit(0)).alias("paid"),
        F.col("m").alias("since"),
        F.lead("m").over(by_month).alias("until"),
    )
    spans = known.filter("state.gross > 0 and state.gross > paid and (until is null or until > since)")
    first, since, until = _month("arrived"), F.col("since"), F.col("until")
    cuts = F.filter(F.sequence(first + 1, first + 4), lambda m: (m > since) & (until.isNull() | (m < until)))
    pieces = F.arrays_zip(F.concat(F.array(since), cuts).alias("since"), F.concat(cuts, F.array(until)).alias("until"))
    cut = spans.select("state", "arrived", "paid", F.inline(pieces).alias("since", "until"))
    month_end = F.last_day(F.to_date(F.concat(month_name(since), F.lit("-01"))))
    return cut.select(
        F.col("state.company_id").alias("company_id"),
        (F.col("state.gross") - F.col("paid")).cast(CENTS).alias("open"),
        F.datediff(month_end, utc_date(F.col("arrived"))).alias("age"),
        "since",
        "until",
    )


def receivables_aging(documents: DataFrame, paid: DataFrame) -> DataFrame:
    """What each company owed at every month end, by the age of its invoices.

    An open invoice is added in the month from which it counts and taken off in
    the one from which it does not, and running totals give the months between,
    so the work does not grow with the time that invoices stay open.
    """
    months = documents.select(_month("received_at").alias("m")).union(paid.select(_month("paid_at")))
    latest = F.lit(months.agg(F.max("m")).first()[0]).cast("int")
    begins = F.struct(F.col("since").alias("m"), F.lit(1).alias("sign"))
    ends = F.struct(F.col("until").alias("m"), F.lit(-1).alias("sign"))
    changes = _open_spans(documents, paid).select("company_id", "open", "age", F.inline(F.array(begins, ends)))
    amounts, above = {"invoices": F.col("sign")}, None
    for name, limit in AGES.items():
        inside = F.lit(True) if limit is None else F.col("age") <= limit
        inside = inside if above is None else inside & (F.col("age") > above)
        amounts[name], above = F.when(inside, F.col("sign") * F.col("open")).otherwise(0), limit
    monthly = changes.filter(F.col("m") <= latest).groupBy("company_id", "m").agg(
        *[F.sum(amount).alias(name) for name, amount in amounts.items()]
    )
    by_month = Window.partitionBy("company_id").orderBy("m")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, 0)
    totals = monthly.select(
        "company_id",
        F.sequence("m", F.coalesce(F.lead("m").over(by_month) - 1, latest)).alias("months"),
        F.sum("invoices").over(so_far).alias("invoices"),
        *[F.sum(name).over(so_far).cast(CENTS).alias(name) for name in AGES],
    )
    each = totals.filter("invoices > 0").withColumn("m", F.explode("months"))
    return each.select("company_id", month_name(F.col("m")).alias("month"), "invoices", *AGES)


# --------------------------------------------------------------- jobs


def account_statements_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return account_statements(invoice_documents(spark, tables_dir), payments(spark, tables_dir))


def receivables_aging_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return receivables_aging(invoice_documents(spark, tables_dir), payments(spark, tables_dir))
