"""Readers for order CSV drops and invoice JSON documents as files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratekit.functions.json import is_json, is_object, read_json
from cratekit.session import stored
from cratekit.sources.tables import ORDER_COLUMNS, RAW_ORDER_SCHEMA

# The CSV dialect of the order drops: ';' separated, one header line,
# quoted cells with inner quotes doubled, null as an empty unquoted cell and
# the empty string as an empty quoted cell ("").
_CSV_DIALECT = {
    "sep": ";",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
ORDER_CSV_WRITE_OPTIONS = dict(_CSV_DIALECT, nullValue="", emptyValue='""', quoteAll="false", escapeQuotes="true")
# Spark's reader compares every cell, quoted or not, with ``nullValue``. A
# marker no real cell holds makes only the unquoted empty cell null, so an
# empty quoted cell reads back as the empty string.
ORDER_CSV_READ_OPTIONS = dict(
    _CSV_DIALECT, nullValue="\u0000null\u0000", emptyValue="", multiLine="true", mode="PERMISSIVE", recursiveFileLookup="true"
)

INVOICE_FIELDS = ("id", "orderId", "companyId", "grossValue", "vat")

INVOICE_SCHEMA = ", ".join(f"{name} string" for name in INVOICE_FIELDS)


def invoice_items(body: Column) -> Column:
    """The list ``data.invoices`` of a document, each item as its JSON text."""
    return read_json(body, "data struct<invoices: array<string>>")["data"]["invoices"]


def read_orders_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Order CSV drops as rows of the table ``crate_orders``, which all order reports read.

    ``line_no`` grows from row to row within a file, and the time of a file's
    last change counts as its load time.

    Never infers: the schema is declared, so every cell stays text, an empty
    quoted cell stays an empty string and an empty unquoted cell is null.
    The header line of every file is skipped. Quoted cells may span lines, so
    each file is read whole by one task; parallelism comes from many drops.
    """
    reader = spark.read.schema(RAW_ORDER_SCHEMA).options(**ORDER_CSV_READ_OPTIONS)
    df = reader.csv(paths)
    return df.select(
        *ORDER_COLUMNS,
        F.col("_metadata.file_path").alias("source_file"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("_metadata.file_modification_time").alias("loaded_at"),
    )


def read_invoice_documents(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Invoice JSON files as rows of the table ``invoice_documents``, which all
    invoice reports read. ``doc_id`` is a hash of the file's path, and the time
    of its last change counts as its arrival. Each file is read whole."""
    files = spark.read.text(paths, wholetext=True, recursiveFileLookup=True)
    path = F.col("_metadata.file_path")
    arrived = F.col("_metadata.file_modification_time")
    return files.select(
        F.xxhash64(path).alias("doc_id"), path.alias("source_file"), arrived.alias("received_at"), F.col("value").alias("body")
    )


def load_invoice_files(spark: SparkSession, paths: str | list[str], report_path: str) -> DataFrame:
    """Invoices of every JSON file that parses; files that do not are written
    to ``report_path`` (their ``source_file``) as the parse-failure report."""
    documents = read_invoice_documents(spark, paths).select(
        "source_file", is_json(F.col("body")).alias("valid"), invoice_items(F.col("body")).alias("items")
    )
    checked = stored(documents, "invoice_files")
    checked.filter("not valid").select("source_file").write.mode("errorifexists").parquet(report_path)
    items = checked.filter("valid").select(F.explode("items").alias("item")).filter(is_object(F.col("item")))
    return items.select(read_json(F.col("item"), INVOICE_SCHEMA).alias("invoice")).select("invoice.*")
