"""End-to-end loads: cleaned order and invoice tables, and the scheduled
batch that writes all eight standard reports in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratekit.functions.dates import year_month
from cratekit.plans import commissions, companies, orders as order_reports, owners
from cratekit.plans.invoices import invoices_and_bad_documents
from cratekit.plans.orders import CLEAN_ORDER_COLUMNS, clean_orders
from cratekit.session import fresh_dir, stored
from cratekit.sources.files import INVOICE_FIELDS, read_invoice_documents, read_orders_csv
from cratekit.sources.tables import crate_orders, invoice_documents

ORDER_MONTH = "order_month"
MAX_RECORDS_PER_FILE = 5_000_000

INGESTED_INVOICE_COLUMNS = ("invoice_id", "order_id", "company_id", "gross_cents", "vat_pct", "doc_id")


def ingest_orders(orders: DataFrame, output: str) -> None:
    """Write every raw order row, cleaned, partitioned by order month.

    Rows whose date does not parse land in the null-month partition. There
    is no shuffle: each task sorts its own rows by month and writes one file
    per month it holds, as drops arrive roughly in date order.
    """
    cleaned = clean_orders(orders).withColumn(ORDER_MONTH, year_month(F.col("order_date")))
    (
        cleaned.sortWithinPartitions(ORDER_MONTH)
        .write.mode("errorifexists")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy(ORDER_MONTH)
        .parquet(output)
    )


def read_ingested_orders(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*CLEAN_ORDER_COLUMNS)


def ingest_invoices(documents: DataFrame, output: str) -> None:
    """Write typed invoices and the quarantine of unparseable documents in one pass.

    Every body is parsed once. Invoices land under ``kind=invoice``; each
    document that is not valid JSON becomes one ``kind=bad_document`` row
    carrying its ``doc_id`` and ``source_file``.
    """
    rows = invoices_and_bad_documents(documents).select(*INGESTED_INVOICE_COLUMNS, "source_file", "kind")
    rows.write.mode("errorifexists").partitionBy("kind").parquet(output)


def read_ingested_invoices(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).filter(F.col("kind") == "invoice").select(*INGESTED_INVOICE_COLUMNS)


def read_invoice_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).filter(F.col("kind") == "bad_document").select("doc_id", "source_file")


STANDARD_REPORTS = (
    "crate_distribution",
    "order_contact_name",
    "order_contact_address",
    "sales_commissions",
    "company_sales_owners",
    "crate_type_share",
    "owner_training_need",
    "top_rolling_performers",
)


def reports_batch(spark: SparkSession, orders: DataFrame, documents: DataFrame, output_dir: str) -> DataFrame:
    """Clean the orders once, then write the eight standard reports.

    The cleaned orders are written first and every report reads them back,
    so dates and contacts are parsed once per run and each report's lineage
    starts at a stored table. Returns one row per report: its name, row
    count and path.
    """
    staged = f"{output_dir}/_cleaned_orders"
    clean_orders(orders).write.mode("errorifexists").parquet(staged)
    cleaned = spark.read.parquet(staged)
    reports = {
        "crate_distribution": order_reports.crate_distribution(cleaned),
        "order_contact_name": order_reports.order_contact_name(cleaned),
        "order_contact_address": order_reports.order_contact_address(cleaned),
        "sales_commissions": commissions.sales_commissions(cleaned, documents),
        "company_sales_owners": companies.company_sales_owners(cleaned),
        "crate_type_share": order_reports.crate_type_share(cleaned),
        "owner_training_need": owners.owner_training_need(cleaned),
        "top_rolling_performers": owners.top_rolling_performers(owners.owner_rolling_orders(owners.owner_monthly_orders(cleaned))),
    }
    summaries = []
    for name in STANDARD_REPORTS:
        path = f"{output_dir}/{name}"
        reports[name].write.mode("errorifexists").parquet(path)
        summaries.append(
            spark.read.parquet(path).agg(F.count("*").alias("rows")).select(
                F.lit(name).alias("report"), "rows", F.lit(path).alias("path")
            )
        )
    result = summaries[0]
    for more in summaries[1:]:
        result = result.unionByName(more)
    return result


def commissions_from_files(spark: SparkSession, order_files: str, invoice_files: str, output_dir: str) -> DataFrame:
    """Total commission per owner from folders of order CSV files and invoice JSON files.

    Writes the cleaned orders to ``output_dir/orders``, all invoices to
    ``output_dir/invoices``, and the files that are not one JSON document to
    ``output_dir/unreadable_invoice_files``; these add nothing and do not stop
    the run. Every order line and every invoice counts, repeats included.
    """
    clean_orders(read_orders_csv(spark, order_files)).write.parquet(f"{output_dir}/orders")
    rows = stored(invoices_and_bad_documents(read_invoice_documents(spark, invoice_files)), "invoice_file_rows")
    rows.filter("kind = 'bad_document'").select("source_file").write.parquet(f"{output_dir}/unreadable_invoice_files")
    rows.filter("kind = 'invoice'").select("source_file", *INVOICE_FIELDS).write.parquet(f"{output_dir}/invoices")
    orders, invoices = (spark.read.parquet(f"{output_dir}/{name}") for name in ("orders", "invoices"))
    return commissions.sales_commissions(orders, occurrences=invoices)


# --------------------------------------------------------------- jobs


def ingest_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_dir(spark, "ingest_orders")
    ingest_orders(crate_orders(spark, tables_dir), out)
    return read_ingested_orders(spark, out)


def ingest_invoices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_dir(spark, "ingest_invoices")
    ingest_invoices(invoice_documents(spark, tables_dir), out)
    return read_ingested_invoices(spark, out)


def reports_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_dir(spark, "reports_batch")
    return reports_batch(spark, crate_orders(spark, tables_dir), invoice_documents(spark, tables_dir), out)
