"""Invoice documents: unwrapping, typing, versions and invoice reports."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratekit.functions.dates import quarter_index, quarter_name, utc_date, year_month
from cratekit.functions.json import is_json, is_object, read_json
from cratekit.functions.money import NET_TYPE, net_value
from cratekit.functions.numbers import whole_number
from cratekit.operators.latest import latest_per_key
from cratekit.operators.merge_table import merge_latest, read_version
from cratekit.operators.partitioning import spread_small_input
from cratekit.operators.quantiles import exact_median
from cratekit.operators.sampling import bernoulli
from cratekit.plans.orders import CRATE_TYPES, current_orders, with_contacts, with_order_date
from cratekit.session import fresh_dir, stored
from cratekit.sources.files import INVOICE_FIELDS, INVOICE_SCHEMA, invoice_items
from cratekit.sources.tables import INVOICE_DOCUMENTS_SCHEMA, crate_orders, invoice_documents

CLEAN_INVOICE_COLUMNS = ("invoice_id", "order_id", "company_id", "gross_cents", "vat_pct")

# Of several versions of an invoice, the one with the largest of these counts.
INVOICE_VERSION = ["received_at", "doc_id", "position"]


# ---------------------------------------------------------------- parsing


def parsed_documents(documents: DataFrame) -> DataFrame:
    """Documents with ``_valid``, whether the body is one JSON value, and
    ``_items``, the texts of its invoices."""
    checked = spread_small_input(documents).select(
        "doc_id", "source_file", "received_at", "body", is_json(F.col("body")).alias("_valid")
    )
    items = F.when(F.col("_valid"), invoice_items(F.col("body")))
    return checked.select("doc_id", "source_file", "received_at", "_valid", items.alias("_items"))


def _with_fields(exploded: DataFrame) -> DataFrame:
    """The declared fields of each ``_inv`` as columns, in its place."""
    read = exploded.withColumn("_inv", read_json(F.col("_inv"), INVOICE_SCHEMA))
    return read.select("*", *[F.col("_inv")[name].alias(name) for name in INVOICE_FIELDS]).drop("_inv")


def invoice_occurrences(documents: DataFrame) -> DataFrame:
    """Every invoice object of every document that parses, one row each.

    Fields are raw text (a JSON number as its text); ``position`` is the
    invoice's place in its document. Cut-off documents contribute nothing,
    and neither do items that are no objects.
    """
    items = F.posexplode_outer("_items").alias("position", "_inv")
    exploded = parsed_documents(documents).select("doc_id", "source_file", "received_at", items)
    return _with_fields(exploded.filter(is_object(F.col("_inv"))))


def bad_documents(documents: DataFrame) -> DataFrame:
    """Documents whose body is not valid JSON."""
    return parsed_documents(documents).filter("not _valid").select("doc_id", "source_file", "received_at")


def typed_invoices(occurrences: DataFrame) -> DataFrame:
    """Snake-case keys, whole-number cents and VAT percent; other columns kept."""
    return occurrences.select(
        "*",
        F.col("id").alias("invoice_id"),
        F.col("orderId").alias("order_id"),
        F.col("companyId").alias("company_id"),
        whole_number(F.col("grossValue"), "bigint").alias("gross_cents"),
        whole_number(F.col("vat"), "int").alias("vat_pct"),
    )


def clean_invoices(documents: DataFrame) -> DataFrame:
    return typed_invoices(invoice_occurrences(documents)).select(*CLEAN_INVOICE_COLUMNS)


def latest_invoices(documents: DataFrame | None = None, occurrences: DataFrame | None = None) -> DataFrame:
    """One row per non-null invoice id: the occurrence from the latest document.

    Ties on ``received_at`` go to the larger ``doc_id``, then the later position.
    """
    if occurrences is None:
        occurrences = invoice_occurrences(documents)
    occ = occurrences.filter(F.col("id").isNotNull())
    latest = latest_per_key(occ, "id", INVOICE_VERSION)
    return typed_invoices(latest)


def invoice_upsert(documents: DataFrame | None = None, occurrences: DataFrame | None = None) -> DataFrame:
    return latest_invoices(documents, occurrences).select(*CLEAN_INVOICE_COLUMNS, "doc_id")


def _invoice_versions(documents: DataFrame) -> DataFrame:
    typed = typed_invoices(invoice_occurrences(documents).filter(F.col("id").isNotNull()))
    return typed.select(*CLEAN_INVOICE_COLUMNS, *INVOICE_VERSION)


def merge_invoices(documents: DataFrame, table_dir: str) -> int:
    """Merge the invoices of ``documents`` into the invoices table at ``table_dir``.

    The latest version of each invoice id stays, whatever the order in which
    documents are merged. Returns the new version of the table.
    """
    return merge_latest(table_dir, _invoice_versions(documents), "invoice_id", INVOICE_VERSION)


def read_invoices_table(spark: SparkSession, table_dir: str) -> DataFrame:
    schema = _invoice_versions(spark.createDataFrame([], INVOICE_DOCUMENTS_SCHEMA)).schema
    return read_version(spark, table_dir, schema).select(*CLEAN_INVOICE_COLUMNS, "doc_id")


def invoices_and_bad_documents(documents: DataFrame) -> DataFrame:
    """Typed invoices and unparseable documents from one parse of every body.

    ``kind`` is ``invoice`` for each invoice of a valid document and
    ``bad_document`` for one placeholder row per document that is not valid
    JSON (its invoice fields are null). Jobs that need both kinds read
    this once instead of parsing every body twice.
    """
    items = F.when(F.col("_valid"), F.col("_items")).otherwise(F.array(F.lit(None).cast("string")))
    kind = F.when(F.col("_valid"), F.lit("invoice")).otherwise(F.lit("bad_document"))
    exploded = parsed_documents(documents).select(
        "doc_id", "source_file", "received_at", kind.alias("kind"), F.posexplode_outer(items).alias("position", "_inv")
    )
    rows = _with_fields(exploded.filter((F.col("kind") == "bad_document") | is_object(F.col("_inv"))))
    return typed_invoices(rows)


def invoice_quarantine(documents: DataFrame) -> DataFrame:
    """Unparseable documents, and invoices whose gross or VAT cannot be typed."""
    rows = invoices_and_bad_documents(documents)
    bad_document = F.col("kind") == "bad_document"
    failed = bad_document | F.col("gross_cents").isNull() | F.col("vat_pct").isNull()
    reason = (
        F.when(bad_document, F.lit("bad_document"))
        .when(F.col("gross_cents").isNull(), F.lit("bad_gross"))
        .otherwise(F.lit("bad_vat"))
    )
    return rows.filter(failed).select("doc_id", "invoice_id", "grossValue", "vat", reason.alias("reason"))


# ------------------------------------------------------- invoice reports


def invoiced_current_orders(
    orders: DataFrame, documents: DataFrame | None = None, occurrences: DataFrame | None = None
) -> DataFrame:
    """Latest invoice versions joined to current orders, with ``net_value``.

    Keeps the order's ``company_id`` as ``company_id`` and the invoice's as
    ``invoice_company_id``; ``order_date`` parsed.
    """
    invoices = invoice_upsert(documents, occurrences).select(
        "invoice_id", "order_id", F.col("company_id").alias("invoice_company_id"), "gross_cents", "vat_pct", "doc_id"
    )
    current = with_order_date(current_orders(orders, ["date", "company_id", "crate_type", "salesowners"]))
    joined = invoices.join(current, "order_id")
    return joined.withColumn("net_value", net_value(F.col("gross_cents"), F.col("vat_pct")))


def duplicate_invoices(documents: DataFrame) -> DataFrame:
    """Same order, cents and VAT under two or more invoice ids."""
    upsert = invoice_upsert(documents).filter(F.col("order_id").isNotNull())
    return (
        upsert.groupBy("order_id", "gross_cents", "vat_pct")
        .agg(F.count("*").alias("copies"), F.collect_list("invoice_id").alias("_ids"))
        .filter(F.col("copies") >= 2)
        .select(
            "order_id", "gross_cents", "vat_pct", F.concat_ws(", ", F.array_sort("_ids")).alias("invoice_ids"), "copies"
        )
    )


def resent_invoices(documents: DataFrame) -> DataFrame:
    """Invoice ids sent more than once, and whether their raw content changed."""
    occ = invoice_occurrences(documents).filter(F.col("id").isNotNull())
    content = F.struct("orderId", "companyId", "grossValue", "vat")
    return (
        occ.groupBy(F.col("id").alias("invoice_id"))
        .agg(
            F.count("*").alias("occurrences"),
            F.countDistinct("doc_id").alias("documents"),
            F.min(content).alias("_lo"),
            F.max(content).alias("_hi"),
        )
        .filter(F.col("occurrences") > 1)
        .select("invoice_id", "occurrences", "documents", (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("changed"))
    )


def orphan_invoices(orders: DataFrame, documents: DataFrame) -> DataFrame:
    """Latest invoice versions whose order id matches no loaded order at all."""
    known = orders.select("order_id").filter(F.col("order_id").isNotNull()).distinct()
    return invoice_upsert(documents).join(known, "order_id", "left_anti").select(
        "invoice_id", "order_id", "company_id", "gross_cents", "doc_id"
    )


def uninvoiced_orders(orders: DataFrame, documents: DataFrame) -> DataFrame:
    """Current orders that no invoice of any parseable document refers to."""
    referenced = invoice_occurrences(documents).select(F.col("orderId").alias("order_id")).distinct()
    current = with_order_date(current_orders(orders, ["date", "company_id", "crate_type"]))
    return current.join(referenced, "order_id", "left_anti").select("order_id", "company_id", "order_date", "crate_type")


def invoice_company_mismatch(orders: DataFrame, documents: DataFrame) -> DataFrame:
    joined = invoiced_current_orders(orders, documents)
    return joined.filter(~F.col("invoice_company_id").eqNullSafe(F.col("company_id"))).select(
        "invoice_id", "order_id", "invoice_company_id", F.col("company_id").alias("order_company_id")
    )


def net_value_by_company_month(orders: DataFrame, documents: DataFrame) -> DataFrame:
    joined = invoiced_current_orders(orders, documents)
    return joined.groupBy("company_id", year_month(F.col("order_date")).alias("year_month")).agg(
        F.count("*").alias("invoices"), F.sum("net_value").cast("decimal(38,4)").alias("net_value")
    )


def net_value_rollup(orders: DataFrame, documents: DataFrame) -> DataFrame:
    """Net euros by year, month and crate type with subtotals and a grand total."""
    joined = invoiced_current_orders(orders, documents).filter(
        F.col("order_date").isNotNull() & F.col("crate_type").isin(*CRATE_TYPES)
    )
    return (
        joined.select(F.year("order_date").alias("year"), F.month("order_date").alias("month"), "crate_type", "net_value")
        .rollup("year", "month", "crate_type")
        .agg(F.count("*").alias("invoices"), F.sum("net_value").cast("decimal(38,4)").alias("net_value"))
    )


def vat_rate_mix(documents: DataFrame) -> DataFrame:
    upsert = invoice_upsert(documents)
    return upsert.groupBy("vat_pct").agg(
        F.count("*").alias("invoices"),
        (F.sum(F.col("gross_cents").cast("decimal(20,0)")) * F.lit(Decimal("0.01"))).cast("decimal(38,2)").alias("gross_eur"),
        F.sum(net_value(F.col("gross_cents"), F.col("vat_pct"))).cast("decimal(38,4)").alias("net_eur"),
    )


def invoice_value_outliers(orders: DataFrame, documents: DataFrame, min_invoices: int = 5, threshold: int = 5) -> DataFrame:
    """Invoices far from their company's median net value, in median absolute deviations."""
    joined = invoiced_current_orders(orders, documents).filter(
        F.col("net_value").isNotNull() & F.col("company_id").isNotNull()
    )
    nets = stored(joined.select("invoice_id", "company_id", "net_value"), "invoice_nets")
    # One row per company, read by both the deviation and the final step.
    med = stored(exact_median(nets, ["company_id"], "net_value", "med").filter(F.col("n") >= min_invoices), "company_medians")
    with_med = nets.join(med.select("company_id", "med"), "company_id")
    dev = with_med.withColumn("_dev", F.abs(F.col("net_value") - F.col("med")))
    mad = exact_median(dev, ["company_id"], "_dev", "mad").select("company_id", "mad")
    scored = dev.join(mad, "company_id").filter((F.col("mad") > 0) & (F.col("_dev") > F.col("mad") * threshold))
    return scored.select(
        "invoice_id",
        "company_id",
        F.col("net_value").cast(NET_TYPE).alias("net_value"),
        F.col("med").cast("double").alias("med"),
        (F.col("_dev") / F.col("mad")).cast("double").alias("score"),
    )


def order_invoice_coverage(orders: DataFrame, documents: DataFrame) -> DataFrame:
    """Share of current orders with at least one invoice, per order month."""
    referenced = (
        invoice_occurrences(documents)
        .select(F.col("orderId").alias("order_id"))
        .filter(F.col("order_id").isNotNull())
        .distinct()
        .withColumn("_invoiced", F.lit(1))
    )
    current = with_order_date(current_orders(orders, ["date"]))
    flagged = current.join(referenced, "order_id", "left")
    return (
        flagged.groupBy(year_month(F.col("order_date")).alias("year_month"))
        .agg(F.count("*").alias("orders"), F.count("_invoiced").alias("invoiced"))
        .select("year_month", "orders", "invoiced", (F.col("invoiced") / F.col("orders")).cast("double").alias("coverage"))
    )


def _days_to_first_invoice(orders: DataFrame, documents: DataFrame) -> DataFrame:
    """``orders`` that are invoiced, with ``days`` from order date to the first invoice's arrival."""
    first = (
        invoice_occurrences(documents)
        .filter(F.col("orderId").isNotNull())
        .groupBy(F.col("orderId").alias("order_id"))
        .agg(F.min("received_at").alias("first_invoice"))
    )
    dated = with_order_date(orders).filter(F.col("order_date").isNotNull())
    return dated.join(first, "order_id").withColumn("days", F.datediff(utc_date(F.col("first_invoice")), F.col("order_date")))


def _summary_of_days(days: DataFrame, *groups: str | Column) -> DataFrame:
    return days.groupBy(*groups).agg(
        F.count("*").alias("invoiced_orders"),
        F.avg("days").cast("double").alias("avg_days"),
        F.max("days").cast("int").alias("max_days"),
    )


def invoice_latency(orders: DataFrame, documents: DataFrame) -> DataFrame:
    """Days from order date to its first invoice's arrival, per order month."""
    days = _days_to_first_invoice(current_orders(orders, ["date"]), documents)
    return _summary_of_days(days, year_month(F.col("order_date")).alias("year_month"))


def city_invoice_latency(orders: DataFrame, documents: DataFrame) -> DataFrame:
    """The same per city of the order's first contact and quarter of the order date."""
    days = _days_to_first_invoice(current_orders(orders, ["date", "contact_data"]), documents)
    quarter = quarter_name(quarter_index(F.col("order_date"))).alias("quarter")
    return _summary_of_days(with_contacts(days), "city", quarter)


def approx_net_value_quantiles(orders: DataFrame, documents: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of invoice net value per crate type.

    Latest invoice versions on current orders with a net value and a known
    crate type. Quantiles come from Spark's mergeable quantile sketch
    (rank error at most 1/``accuracy``, fixed memory per group, combined
    map-side), so a crate type with most of the invoices costs no more than
    the others; ``n`` is exact.
    """
    joined = invoiced_current_orders(orders, documents).filter(
        F.col("net_value").isNotNull() & F.col("crate_type").isin(*CRATE_TYPES)
    )
    q = F.percentile_approx("net_value", [0.5, 0.9, 0.99], accuracy)
    summary = joined.groupBy("crate_type").agg(F.count("*").alias("n"), q.alias("_q"))
    return summary.select(
        "crate_type", "n", *[F.col("_q")[i].cast("double").alias(name) for i, name in enumerate(("p50", "p90", "p99"))]
    )


def invoice_credit_notes(orders: DataFrame, documents: DataFrame) -> DataFrame:
    """Credit notes (negative gross) per order company and month.

    Latest invoice versions joined to current orders. Per (company_id,
    year_month) with any credit: ``credit_notes`` and ``credit_eur`` (their
    gross, negative), ``orders_credited`` (distinct orders), and
    ``invoiced_eur``, the positive gross invoiced on those same orders, to
    see what the credits correct.
    """
    joined = invoiced_current_orders(orders, documents).select(
        "order_id", "company_id", year_month(F.col("order_date")).alias("year_month"), "gross_cents"
    )
    per_order = joined.groupBy("company_id", "year_month", "order_id").agg(
        F.count_if(F.col("gross_cents") < 0).alias("_credits"),
        F.sum(F.when(F.col("gross_cents") < 0, F.col("gross_cents").cast("decimal(20,0)"))).alias("_credit"),
        F.sum(F.when(F.col("gross_cents") > 0, F.col("gross_cents").cast("decimal(20,0)"))).alias("_invoiced"),
    )
    credited = per_order.filter(F.col("_credits") > 0)
    cents = F.lit(Decimal("0.01"))
    return credited.groupBy("company_id", "year_month").agg(
        F.sum("_credits").alias("credit_notes"),
        (F.sum("_credit") * cents).cast("decimal(38,2)").alias("credit_eur"),
        F.count("*").alias("orders_credited"),
        (F.coalesce(F.sum("_invoiced"), F.lit(0)) * cents).cast("decimal(38,2)").alias("invoiced_eur"),
    )


def stratified_order_sample(orders: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """About ``fraction`` of current orders of each crate type, drawn per order.

    Each order is kept by a hash of its id and the seed, so the draw is
    independent per order, the same for the same seed and input whatever the
    partitioning, and needs no shuffle beyond finding current orders.
    """
    strata = current_orders(orders, ["crate_type"]).filter(F.col("crate_type").isin(*CRATE_TYPES))
    return strata.filter(bernoulli(F.col("order_id"), fraction, seed)).select("order_id", "crate_type")


# --------------------------------------------------------------- jobs


def clean_invoices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_invoices(invoice_documents(spark, tables_dir))


def invoice_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all documents into the invoices table keyed by id and return the table."""
    table_dir = fresh_dir(spark, "invoices_table")
    merge_invoices(invoice_documents(spark, tables_dir), table_dir)
    return read_invoices_table(spark, table_dir)


def invoice_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_dir(spark, "invoice_quarantine")
    invoice_quarantine(invoice_documents(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)


def duplicate_invoices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_invoices(invoice_documents(spark, tables_dir))


def resent_invoices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resent_invoices(invoice_documents(spark, tables_dir))


def orphan_invoices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphan_invoices(crate_orders(spark, tables_dir), invoice_documents(spark, tables_dir))


def uninvoiced_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uninvoiced_orders(crate_orders(spark, tables_dir), invoice_documents(spark, tables_dir))


def invoice_company_mismatch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return invoice_company_mismatch(crate_orders(spark, tables_dir), invoice_documents(spark, tables_dir))


def net_value_by_company_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return net_value_by_company_month(crate_orders(spark, tables_dir), invoice_documents(spark, tables_dir))


def net_value_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return net_value_rollup(crate_orders(spark, tables_dir), invoice_documents(spark, tables_dir))


def vat_rate_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vat_rate_mix(invoice_documents(spark, tables_dir))


def invoice_value_outliers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return invoice_value_outliers(crate_orders(spark, tables_dir), invoice_documents(spark, tables_dir))


def order_invoice_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_invoice_coverage(crate_orders(spark, tables_dir), invoice_documents(spark, tables_dir))


def invoice_latency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return invoice_latency(crate_orders(spark, tables_dir), invoice_documents(spark, tables_dir))


def city_invoice_latency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return city_invoice_latency(crate_orders(spark, tables_dir), invoice_documents(spark, tables_dir))


def stratified_order_sample_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stratified_order_sample(crate_orders(spark, tables_dir))


def invoice_credit_notes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return invoice_credit_notes(crate_orders(spark, tables_dir), invoice_documents(spark, tables_dir))


def approx_net_value_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_net_value_quantiles(crate_orders(spark, tables_dir), invoice_documents(spark, tables_dir))
