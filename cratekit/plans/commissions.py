"""Net invoice values and tiered sales commissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cratekit.functions.dates import year_month
from cratekit.functions.money import COMMISSION_RATES, commission, net_value, round_money
from cratekit.functions.owners import comma_space_list, space_trim
from cratekit.operators.forecast import monthly_trend_forecast
from cratekit.plans.invoices import invoiced_current_orders, typed_invoices, invoice_occurrences
from cratekit.session import stored
from cratekit.sources.tables import crate_orders, invoice_documents


def invoice_net_value(
    orders: DataFrame, documents: DataFrame | None = None, occurrences: DataFrame | None = None
) -> DataFrame:
    """Every invoice occurrence joined to every order row with its id.

    Repeated or re-sent order rows give several matches; unmatched rows on
    either side vanish; company ids are not compared. VAT is a share of gross.
    Pass ``occurrences`` (as from ``invoice_occurrences``) instead of
    ``documents`` when they are already parsed.
    """
    if occurrences is None:
        occurrences = invoice_occurrences(documents)
    invoices = typed_invoices(occurrences).select("invoice_id", "order_id", "gross_cents", "vat_pct")
    joined = invoices.join(orders.select("order_id", "salesowners"), "order_id")
    return joined.select(
        "invoice_id", "order_id", "salesowners", net_value(F.col("gross_cents"), F.col("vat_pct")).alias("net_value")
    )


def commission_lines(net_rows: DataFrame, rates=COMMISSION_RATES) -> DataFrame:
    """One line per invoice row and listed owner, rated by list position.

    The list is split on comma-space. The owner is the element with spaces
    trimmed; its rank is the first position of that trimmed text in the
    untrimmed list (0 when absent), so a padded name earns nothing and a
    repeated name earns its first position's rate twice.
    """
    listed = net_rows.select("*", F.explode(comma_space_list(F.col("salesowners"))).alias("_piece"))
    lines = listed.select("*", space_trim(F.col("_piece")).alias("salesowner"))
    ranked = lines.withColumn("rank", F.array_position(comma_space_list(F.col("salesowners")), F.col("salesowner")).cast("int"))
    keep = [c for c in net_rows.columns if c not in ("salesowners", "net_value")]
    return ranked.select(*keep, "salesowner", "rank", commission(F.col("net_value"), F.col("rank"), rates).alias("commission"))


def commission_totals(lines: DataFrame, groups=("salesowner",)) -> DataFrame:
    """Exact, unrounded commission sums; null when every line is null."""
    return lines.groupBy(*groups).agg(F.sum("commission").alias("total"))


def sales_commissions(
    orders: DataFrame, documents: DataFrame | None = None, occurrences: DataFrame | None = None
) -> DataFrame:
    """Total commission per owner, rounded to cents once after summing, highest first."""
    totals = commission_totals(commission_lines(invoice_net_value(orders, documents, occurrences)))
    return totals.select("salesowner", round_money(F.col("total")).alias("total_commission")).orderBy(
        F.col("total_commission").desc_nulls_last(), F.col("salesowner").asc()
    )


def current_commission_lines(
    orders: DataFrame, documents: DataFrame | None = None, occurrences: DataFrame | None = None
) -> DataFrame:
    """Commission lines on latest invoice versions and current orders only."""
    joined = invoiced_current_orders(orders, documents, occurrences).select(
        "invoice_id", "order_id", "salesowners", "net_value", year_month(F.col("order_date")).alias("year_month")
    )
    return commission_lines(joined)


def commission_by_owner_month(orders: DataFrame, documents: DataFrame) -> DataFrame:
    totals = commission_totals(current_commission_lines(orders, documents), ("salesowner", "year_month"))
    return totals.select("salesowner", "year_month", round_money(F.col("total")).alias("commission"))


def top_commission_share(orders: DataFrame, documents: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` owners with the highest total commission and their share of all of it."""
    totals = sales_commissions(orders, documents).filter(F.col("total_commission").isNotNull())
    # Both windows run over one row per owner, after aggregation.
    everyone = Window.partitionBy()
    ordered = Window.orderBy(F.col("total_commission").desc(), F.col("salesowner").asc())
    shared = totals.select(
        "salesowner",
        "total_commission",
        (F.lit(100.0) * F.col("total_commission") / F.sum("total_commission").over(everyone)).alias("share_pct"),
        F.row_number().over(ordered).alias("position"),
    )
    return shared.filter(F.col("position") <= k).select(
        F.col("position").cast("int"), "salesowner", "total_commission", F.col("share_pct").cast("double")
    )


def commission_overpayment(orders: DataFrame, documents: DataFrame) -> DataFrame:
    """Commission paid on every order row and invoice copy, minus commission due
    on current orders and latest invoice versions, per owner."""
    # Both sides read the same invoices: parse the documents once.
    occurrences = stored(invoice_occurrences(documents), "invoice_occurrences")
    paid = commission_totals(commission_lines(invoice_net_value(orders, occurrences=occurrences)))
    due = commission_totals(current_commission_lines(orders, occurrences=occurrences))
    paid, due = paid.withColumnRenamed("total", "paid"), due.withColumnRenamed("total", "due")
    both = paid.join(due, "salesowner", "full_outer")
    p = F.coalesce(F.col("paid"), F.lit(0))
    d = F.coalesce(F.col("due"), F.lit(0))
    return both.select("salesowner", round_money(p).alias("paid"), round_money(d).alias("due"), round_money(p - d).alias("excess"))


def owner_commission_forecast(orders: DataFrame, documents: DataFrame, history_months: int = 12) -> DataFrame:
    """Next month's commission per owner, to plan payouts.

    Monthly commission per owner (current orders, latest invoice versions,
    exact sums; null months and null totals left out) is extended by a
    least-squares trend over the last ``history_months`` calendar months.
    """
    # One row per owner and month, read twice by the trend fit: stored once.
    totals = stored(
        commission_totals(current_commission_lines(orders, documents), ("salesowner", "year_month")).filter(
            F.col("total").isNotNull()
        ),
        "monthly_commission",
    )
    forecast = monthly_trend_forecast(totals, "salesowner", "total", history_months)
    return forecast.select(
        "salesowner",
        "forecast_month",
        "history_months",
        F.round("recent_mean", 2).alias("recent_mean"),
        F.round("forecast", 2).alias("forecast_commission"),
    )


# --------------------------------------------------------------- jobs


def invoice_net_value_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return invoice_net_value(crate_orders(spark, tables_dir), invoice_documents(spark, tables_dir))


def commission_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return commission_lines(invoice_net_value(crate_orders(spark, tables_dir), invoice_documents(spark, tables_dir)))


def sales_commissions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_commissions(crate_orders(spark, tables_dir), invoice_documents(spark, tables_dir))


def commission_by_owner_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return commission_by_owner_month(crate_orders(spark, tables_dir), invoice_documents(spark, tables_dir))


def top_commission_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_commission_share(crate_orders(spark, tables_dir), invoice_documents(spark, tables_dir))


def commission_overpayment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return commission_overpayment(crate_orders(spark, tables_dir), invoice_documents(spark, tables_dir))


def owner_commission_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return owner_commission_forecast(crate_orders(spark, tables_dir), invoice_documents(spark, tables_dir))
