"""Cleaning, de-duplication, data quality and order-level reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cratekit.functions.contacts import (
    CONTACT_FIELDS,
    address,
    full_name,
    repaired_contact_json,
)
from cratekit.functions.dates import parse_order_date, utc_date, year_month
from cratekit.functions.json import is_json, is_object, read_json
from cratekit.operators.latest import latest_per_key
from cratekit.operators.partitioning import spread_small_input
from cratekit.session import fresh_dir
from cratekit.sources.tables import ORDER_COLUMNS, crate_orders

CRATE_TYPES = ("Plastic", "Wood", "Metal")

CLEAN_ORDER_COLUMNS = (
    "order_id",
    "order_date",
    "company_id",
    "company_name",
    "crate_type",
    *CONTACT_FIELDS,
    "contact_count",
    "salesowners",
    "source_file",
    "line_no",
)

QUALITY_CHECKS = ("missing_id", "bad_date", "bad_crate", "bad_contacts", "no_owner")


# ---------------------------------------------------------------- cleaning


def repair_contact_json(orders: DataFrame) -> DataFrame:
    """Contact cells repaired into JSON array text, one row per input row."""
    return orders.select("order_id", "source_file", "line_no", repaired_contact_json(F.col("contact_data")).alias("contact_json"))


def _with_contact_texts(orders: DataFrame) -> DataFrame:
    """Add ``_items``, the JSON text of every element of the contact list; null if unreadable."""
    text = orders.withColumn("_json", repaired_contact_json(F.col("contact_data")))
    items = F.when(is_json(F.col("_json")), read_json(F.col("_json"), "array<string>"))
    return text.withColumn("_items", items).drop("_json")


_CONTACT_SCHEMA = ", ".join(f"{name} string" for name in CONTACT_FIELDS)


def all_contacts(orders: DataFrame, *columns: str) -> DataFrame:
    """A row for every contact listed on an order: ``columns`` of the order, the
    contact's ``position`` in the list and its fields. Elements that are not
    objects are left out."""
    listed = _with_contact_texts(orders).select(*columns, F.posexplode("_items").alias("position", "_item"))
    read = listed.filter(is_object(F.col("_item"))).withColumn("_contact", read_json(F.col("_item"), _CONTACT_SCHEMA))
    return read.select(*columns, "position", "_contact.*")


def with_contacts(orders: DataFrame, spread: bool = False) -> DataFrame:
    """Add the first contact's fields and ``contact_count``; parses once per row.

    Orders that already carry them (cleaned orders) pass through unchanged.
    With ``spread``, rows of a small raw input are first spread over all
    task slots, as parsing dominates the cost.
    """
    if all(c in orders.columns for c in (*CONTACT_FIELDS, "contact_count")):
        return orders
    if spread:
        orders = spread_small_input(orders)
    parsed = _with_contact_texts(orders).withColumn("_first", read_json(F.get("_items", F.lit(0)), _CONTACT_SCHEMA))
    fields = [F.col("_first")[name].alias(name) for name in CONTACT_FIELDS]
    count = F.when(F.col("_items").isNotNull(), F.size("_items")).cast("int").alias("contact_count")
    return parsed.select(*orders.columns, *fields, count)


def with_order_date(orders: DataFrame) -> DataFrame:
    """Add ``order_date`` parsed from ``date``, unless the orders already have it."""
    if "order_date" in orders.columns:
        return orders
    return orders.withColumn("order_date", parse_order_date(F.col("date")))


def clean_orders(orders: DataFrame) -> DataFrame:
    """Typed orders: ``order_date`` parsed, contacts parsed; no row dropped."""
    return with_contacts(with_order_date(orders), spread=True).select(*CLEAN_ORDER_COLUMNS)


ORDER_VERSION = ["loaded_at", "source_file", "line_no"]


def current_orders(orders: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per non-null ``order_id``: the latest load wins.

    Ties on ``loaded_at`` go to the larger ``source_file``, then ``line_no``.
    Pass the ``columns`` the caller needs: the choice shuffles every row it
    carries, and Spark cannot prune fields inside the aggregate, so wide
    unused text (contacts) would otherwise travel with each order. Rows
    equal in file and line are copies, so pruning never changes a winner.
    """
    keyed = orders.filter(F.col("order_id").isNotNull())
    if columns is not None:
        keep = [c for c in columns if c not in ("order_id", *ORDER_VERSION)]
        keyed = keyed.select("order_id", *ORDER_VERSION, *keep)
    latest = latest_per_key(keyed, "order_id", ORDER_VERSION)
    return latest.select(*keyed.columns)


def dedupe_orders(orders: DataFrame) -> DataFrame:
    return current_orders(orders).select(*ORDER_COLUMNS, "source_file", "line_no", "loaded_at")


def row_hash(df: DataFrame) -> F.Column:
    """64-bit hash of every column of a row."""
    return F.xxhash64(*[F.col(c) for c in df.columns])


def exact_duplicate_orders(orders: DataFrame) -> DataFrame:
    """Order lines loaded more than once, identical in every column.

    Rows of one file and line are copies of each other, so the grouping
    key is (source_file, line_no) plus a hash of the whole row, which keeps
    rows apart should they ever differ. Only these narrow columns are
    shuffled, not the wide text of every row.
    """
    return (
        orders.groupBy("source_file", "line_no", row_hash(orders).alias("_row"))
        .agg(F.first("order_id").alias("order_id"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
        .select("source_file", "line_no", "order_id", "copies")
    )


# ------------------------------------------------------------ data quality


def quality_flags(orders: DataFrame) -> DataFrame:
    """Cleaned orders plus one boolean column per failed check."""
    clean = with_contacts(with_order_date(orders), spread=True)
    return clean.select(
        "*",
        F.col("order_id").isNull().alias("missing_id"),
        F.col("order_date").isNull().alias("bad_date"),
        (~F.coalesce(F.col("crate_type").isin(*CRATE_TYPES), F.lit(False))).alias("bad_crate"),
        (F.col("contact_data").isNotNull() & F.col("contact_count").isNull()).alias("bad_contacts"),
        (F.col("salesowners").isNull() | (F.btrim(F.col("salesowners"), F.lit(" \t")) == "")).alias("no_owner"),
    )


def _any_failed() -> F.Column:
    failed = F.lit(False)
    for check in QUALITY_CHECKS:
        failed = failed | F.col(check)
    return failed


def order_quarantine(orders: DataFrame) -> DataFrame:
    """Rows failing at least one check, with the reasons."""
    return quality_flags(orders).filter(_any_failed()).select("source_file", "line_no", "order_id", *QUALITY_CHECKS)


def passing_orders(orders: DataFrame) -> DataFrame:
    """Cleaned rows passing every check."""
    return quality_flags(orders).filter(~_any_failed()).select(*CLEAN_ORDER_COLUMNS)


def order_quality_summary(orders: DataFrame) -> DataFrame:
    """Rows failing each check, exact repeats, re-sent orders and the total."""
    flags = quality_flags(orders)
    counts = flags.agg(
        *[F.count_if(F.col(c)).alias(c) for c in QUALITY_CHECKS],
        F.count("*").alias("total"),
    )
    checks = counts.unpivot([], [*QUALITY_CHECKS, "total"], "check", "row_count")
    repeats = (
        orders.groupBy("source_file", "line_no", row_hash(orders).alias("_row"))
        .agg(F.count("*").alias("n"))
        .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("row_count"))
        .select(F.lit("exact_repeat").alias("check"), "row_count")
    )
    resent = (
        orders.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count("*").alias("n"))
        .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("row_count"))
        .select(F.lit("resent").alias("check"), "row_count")
    )
    return checks.unionByName(repeats).unionByName(resent).select("check", F.col("row_count").cast("bigint"))


# ---------------------------------------------------------- order reports


def crate_distribution(orders: DataFrame) -> DataFrame:
    """Orders per company name and crate type, spellings not merged."""
    return orders.groupBy("company_name", "crate_type").agg(F.count("*").alias("order_count"))


def crate_type_share(orders: DataFrame) -> DataFrame:
    """Order count and share, to one decimal place, per crate type."""
    counts = orders.groupBy("crate_type").agg(F.count("order_id").alias("order_count"))
    # The window spans the aggregated rows only: one per distinct crate type.
    with_total = counts.withColumn("_total", F.sum("order_count").over(Window.partitionBy()))
    # 100 * n / total rounded half up to one decimal, in exact integer
    # arithmetic: floor((2000 n + total) / (2 total)) tenths.
    tenths = F.expr("(2000 * order_count + _total) div (2 * _total)")
    share = F.when(F.col("_total") > 0, tenths / F.lit(10.0))
    return with_total.select("crate_type", "order_count", share.cast("double").alias("share_pct"))


def order_contact_name(orders: DataFrame) -> DataFrame:
    clean = with_contacts(orders, spread=True)
    return clean.select("order_id", full_name(F.col("contact_name"), F.col("contact_surname")).alias("contact_full_name"))


def order_contact_address(orders: DataFrame) -> DataFrame:
    clean = with_contacts(orders, spread=True)
    return clean.select("order_id", address(F.col("city"), F.col("cp")).alias("contact_address"))


def late_order_arrivals(orders: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Per load month (UTC), rows loaded more than ``late_after_days`` after the order date."""
    dated = with_order_date(orders).filter(F.col("order_date").isNotNull())
    loaded = utc_date(F.col("loaded_at"))
    lagged = dated.select(
        year_month(loaded).alias("load_month"), F.datediff(loaded, F.col("order_date")).alias("lag_days")
    )
    late = F.col("lag_days") > late_after_days
    return (
        lagged.groupBy("load_month")
        .agg(
            F.count_if(late).alias("late_rows"),
            F.count("*").alias("total_rows"),
            F.max(F.when(late, F.col("lag_days"))).cast("int").alias("max_lag_days"),
        )
        .filter(F.col("late_rows") > 0)
    )


def crate_mix_by_month(orders: DataFrame) -> DataFrame:
    """Current orders per month with one count column per crate type."""
    dated = with_order_date(current_orders(orders, ["date", "crate_type"])).filter(F.col("order_date").isNotNull())
    crate = F.col("crate_type")
    counts = [F.count_if(crate == t).alias(t.lower()) for t in CRATE_TYPES]
    known = F.coalesce(crate.isin(*CRATE_TYPES), F.lit(False))
    return dated.groupBy(year_month(F.col("order_date")).alias("year_month")).agg(
        *counts, F.count_if(~known).alias("other")
    )


def yearly_crate_growth(orders: DataFrame) -> DataFrame:
    """Orders per year and crate type, with growth over the previous calendar year."""
    dated = with_order_date(current_orders(orders, ["date", "crate_type"])).filter(
        F.col("order_date").isNotNull() & F.col("crate_type").isin(*CRATE_TYPES)
    )
    yearly = dated.groupBy(F.year("order_date").alias("year"), "crate_type").agg(F.count("*").alias("orders"))
    # One row per year and crate type, so each window partition is a handful of rows.
    by_crate = Window.partitionBy("crate_type").orderBy("year")
    prev_year = F.lag("year").over(by_crate)
    prev_orders = F.when(prev_year == F.col("year") - 1, F.lag("orders").over(by_crate))
    growth = F.lit(100.0) * (F.col("orders") - prev_orders) / prev_orders
    return yearly.select("year", "crate_type", "orders", growth.cast("double").alias("growth_pct"))


def city_order_counts(orders: DataFrame) -> DataFrame:
    """Current orders and distinct companies per first-contact city."""
    clean = with_contacts(current_orders(orders, ["contact_data", "company_id"]))
    return clean.groupBy("city").agg(F.count("*").alias("orders"), F.countDistinct("company_id").alias("companies"))


# --------------------------------------------------------------- jobs


def repair_contact_json_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repair_contact_json(crate_orders(spark, tables_dir))


def clean_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_orders(crate_orders(spark, tables_dir))


def dedupe_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe_orders(crate_orders(spark, tables_dir))


def exact_duplicate_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exact_duplicate_orders(crate_orders(spark, tables_dir))


def order_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the quarantine and the passing rows as two tables; return the quarantine."""
    orders = crate_orders(spark, tables_dir)
    out = fresh_dir(spark, "order_quarantine")
    order_quarantine(orders).write.parquet(f"{out}/quarantine")
    passing_orders(orders).write.parquet(f"{out}/clean")
    return spark.read.parquet(f"{out}/quarantine")


def order_quality_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_quality_summary(crate_orders(spark, tables_dir))


def crate_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crate_distribution(crate_orders(spark, tables_dir))


def crate_type_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crate_type_share(crate_orders(spark, tables_dir))


def order_contact_name_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_contact_name(crate_orders(spark, tables_dir))


def order_contact_address_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_contact_address(crate_orders(spark, tables_dir))


def late_order_arrivals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_order_arrivals(crate_orders(spark, tables_dir))


def crate_mix_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crate_mix_by_month(crate_orders(spark, tables_dir))


def yearly_crate_growth_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return yearly_crate_growth(crate_orders(spark, tables_dir))


def city_order_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return city_order_counts(crate_orders(spark, tables_dir))
