"""Load jobs and invariants over whole tables."""

from __future__ import annotations

import pyarrow.parquet as pq

from cratekit.plans import ingest, invoices, orders
from cratekit.session import fresh_dir


def _tables(spark, data_root, scale="sf0.01"):
    base = str(data_root / scale)
    return spark.read.parquet(f"{base}/crate_orders.parquet"), spark.read.parquet(f"{base}/invoice_documents.parquet")


def test_ingest_orders_keeps_every_row_and_partitions_by_month(spark, data_root):
    raw, _ = _tables(spark, data_root, "odd")
    out = fresh_dir(spark, "test-ingest-orders")
    ingest.ingest_orders(raw, out)
    back = ingest.read_ingested_orders(spark, out)
    assert back.count() == raw.count()
    months = {r.order_month for r in spark.read.parquet(out).select("order_month").distinct().collect()}
    assert None in months and all(m is None or len(m) == 7 for m in months)
    assert back.filter("order_date IS NULL").count() == orders.clean_orders(raw).filter("order_date IS NULL").count()


def test_ingest_invoices_quarantines_bad_documents(spark, data_root):
    _, docs = _tables(spark, data_root, "odd")
    out = fresh_dir(spark, "test-ingest-invoices")
    ingest.ingest_invoices(docs, out)
    assert ingest.read_ingested_invoices(spark, out).count() == invoices.clean_invoices(docs).count()
    bad = {r.doc_id for r in ingest.read_invoice_quarantine(spark, out).collect()}
    assert bad == {r.doc_id for r in invoices.bad_documents(docs).collect()} and bad


def test_order_quarantine_and_clean_rows_split_the_table(spark, data_root):
    raw, _ = _tables(spark, data_root, "odd")
    assert orders.order_quarantine(raw).count() + orders.passing_orders(raw).count() == raw.count()


def test_reports_batch_writes_the_eight_reports(spark, data_root):
    raw, docs = _tables(spark, data_root, "sf0.001")
    out = fresh_dir(spark, "test-reports")
    summary = {r.report: r.rows for r in ingest.reports_batch(spark, raw, docs, out).collect()}
    assert list(summary) == list(ingest.STANDARD_REPORTS)
    assert summary["order_contact_name"] == raw.count()
    assert summary["crate_distribution"] == orders.crate_distribution(raw).count()
    assert summary["top_rolling_performers"] == 5


def test_counts_add_up_and_per_row_reports_keep_rows(spark, data_root):
    for scale in ("sf0.01", "odd"):
        raw, _ = _tables(spark, data_root, scale)
        rows = pq.read_metadata(str(data_root / scale / "crate_orders.parquet")).num_rows
        assert orders.crate_distribution(raw).agg({"order_count": "sum"}).first()[0] == rows
        assert orders.order_contact_name(raw).count() == rows
        assert orders.order_contact_address(raw).count() == rows
        assert orders.clean_orders(raw).count() == rows
