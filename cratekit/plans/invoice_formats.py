"""Which fields and JSON types invoice documents use, month by month."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratekit.functions.dates import utc_date, year_month
from cratekit.sources.files import INVOICE_FIELDS
from cratekit.sources.tables import invoice_documents

_TYPES = {str: "string", float: "number", bool: "boolean", type(None): "null", dict: "object", list: "array"}


def _no_json(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


#: All numbers are read as one type, however many digits they have.
_DECODER = json.JSONDecoder(parse_int=float, parse_constant=_no_json)


def invoice_fields(body: str) -> Iterator[tuple[str, str]]:
    """Name and type of every field of every invoice in a document.

    Declared fields that an invoice lacks are ``absent``. A document that is not
    JSON, or has no list of invoices, gives nothing. A repeated name counts once.
    """
    try:
        found = _DECODER.decode(body)
    except (ValueError, RecursionError):
        return
    for name in ("data", "invoices"):
        found = found.get(name) if isinstance(found, dict) else None
    for invoice in found if isinstance(found, list) else []:
        if isinstance(invoice, dict):
            for name, value in invoice.items():
                yield name.encode("utf-8", "replace").decode(), _TYPES[type(value)]
            for name in INVOICE_FIELDS:
                if name not in invoice:
                    yield name, "absent"


def invoice_format_drift(documents: DataFrame) -> DataFrame:
    """Invoices by month of arrival, field and JSON type; ``is_new`` marks a pair's first month.

    A declared schema drops unknown fields and hides types, so whole documents
    are read in Python, which returns counts only.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = Counter((month, *field) for month, body in zip(batch["month"], batch["body"]) for field in invoice_fields(body))
            yield pd.DataFrame([(*key, n) for key, n in seen.items()], columns=["month", "field", "json_type", "invoices"])

    bodies = documents.filter(F.col("body").isNotNull()).select(year_month(utc_date(F.col("received_at"))).alias("month"), "body")
    counts = bodies.mapInPandas(count, "month string, field string, json_type string, invoices long")
    monthly = counts.groupBy("field", "json_type", "month").agg(F.sum("invoices").alias("invoices"))
    first = monthly.groupBy("field", "json_type").agg(F.min("month").alias("first"))
    return monthly.join(first, ["field", "json_type"]).select(
        "month", "field", "json_type", "invoices", (F.col("month") == F.col("first")).alias("is_new")
    )


def invoice_format_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return invoice_format_drift(invoice_documents(spark, tables_dir))
