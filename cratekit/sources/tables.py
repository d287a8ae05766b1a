"""Declared schemas and loaders for the raw tables.

``crate_orders`` holds one row per order CSV line as loaded (file, line and
load time kept), ``invoice_documents`` one row per received invoice JSON
document, ``order_changes`` the change feed correcting orders, and ``payments``
the payments booked. Schemas are
declared, never inferred: every business field is text until a job types it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ORDER_COLUMNS = ("order_id", "date", "company_id", "company_name", "crate_type", "contact_data", "salesowners")

RAW_ORDER_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in ORDER_COLUMNS])

CRATE_ORDERS_SCHEMA = T.StructType(
    RAW_ORDER_SCHEMA.fields
    + [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("loaded_at", T.TimestampType(), True),
    ]
)

INVOICE_DOCUMENTS_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType(), True),
        T.StructField("source_file", T.StringType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

ORDER_CHANGES_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType(), True),
        T.StructField("order_id", T.StringType(), True),
        T.StructField("op", T.StringType(), True),
        T.StructField("changed_at", T.TimestampType(), True),
    ]
    + [T.StructField(c, T.StringType(), True) for c in ORDER_COLUMNS[1:]]
)

PAYMENTS_SCHEMA = T.StructType(
    [
        T.StructField("payment_id", T.LongType(), True),
        T.StructField("invoice_id", T.StringType(), True),
        T.StructField("paid_at", T.TimestampType(), True),
        T.StructField("amount_cents", T.LongType(), True),
    ]
)

SCHEMAS = {
    "crate_orders": CRATE_ORDERS_SCHEMA,
    "invoice_documents": INVOICE_DOCUMENTS_SCHEMA,
    "order_changes": ORDER_CHANGES_SCHEMA,
    "payments": PAYMENTS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Parquet table ``name`` under ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def crate_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "crate_orders")


def invoice_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "invoice_documents")


def order_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_changes")


def payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "payments")
