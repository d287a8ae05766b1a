"""Overdue alerts: many drops, restarts, and either stream ahead of the other."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from cratekit.streaming import overdue
from cratekit.streaming.sinks import run_to_end
from tests import plain
from tests.fixtures import documents_df, invoice_body, orders_df

WITHIN = dt.timedelta(days=45)


def _expected(loads, documents):
    invoiced, first = {}, {}
    for version, _, order_id, *_ in plain.invoices(documents):
        invoiced[order_id] = min(invoiced.get(order_id, version[0]), version[0])
    for r in loads:
        if r["order_id"] is not None:
            first[r["order_id"]] = min(first.get(r["order_id"], r["loaded_at"]), r["loaded_at"])
    clock = max(d["received_at"] for d in documents)
    late = {k: at for k, at in first.items() if at + WITHIN < clock and not (k in invoiced and invoiced[k] <= at + WITHIN)}
    return Counter((k, at, at + WITHIN) for k, at in late.items())


def _alerts(spark, table_dir):
    rows = overdue.read_overdue_invoicing(spark, table_dir).collect()
    return Counter((r.order_id, r.first_loaded.astimezone(plain.UTC), r.due_at.astimezone(plain.UTC)) for r in rows)


def test_only_an_invoice_by_the_deadline_prevents_an_alert(spark, tmp_path):
    loaded = dt.datetime(2025, 1, 1, tzinfo=plain.UTC)
    row = lambda order_id, at, line: (order_id, "01.01.25", "c", "C", "Wood", None, "A", "f", line, at)
    orders = [row("in time", loaded, 1), row("late", loaded, 2), row("never", loaded, 3), row("never", loaded + dt.timedelta(days=30), 4)]
    orders += [row("early", loaded, 5), row("not due", loaded + dt.timedelta(days=20), 6), row(None, loaded, 7)]
    bodies = [(-5, "early"), (45, "in time"), (46, "late"), (60, "other")]
    documents = [(i, "f", loaded + dt.timedelta(days=day), invoice_body([(f"i{i}", name, "c", "1", "0")])) for i, (day, name) in enumerate(bodies)]
    documents += [(9, "f", loaded + dt.timedelta(days=64), "cut off {")]
    orders_df(spark, orders).write.parquet(f"{tmp_path}/crate_orders.parquet")
    spark.createDataFrame(documents, documents_df(spark, []).schema).write.parquet(f"{tmp_path}/invoice_documents.parquet")
    run_to_end(overdue.start_overdue_invoicing(spark, str(tmp_path), f"{tmp_path}/alerts", f"{tmp_path}/checkpoint"))
    assert {order_id for order_id, _, _ in _alerts(spark, f"{tmp_path}/alerts").elements()} == {"late", "never"}


def test_deadlines_are_compared_to_the_microsecond(spark, tmp_path):
    loaded = dt.datetime(2025, 1, 1, tzinfo=plain.UTC)
    at = [loaded + dt.timedelta(microseconds=i) for i in (0, 1, 2)]
    orders_df(spark, [(f"o{i}", "01.01.25", "c", "C", "Wood", None, "A", "f", i, at[i]) for i in range(3)]).write.parquet(f"{tmp_path}/crate_orders.parquet")
    bodies = [(1, at[0] + WITHIN, [("i1", "o0", "c", "1", "0")]), (2, at[2] + WITHIN, [("i2", "other", "c", "1", "0")])]
    documents = [(i, "f", received, invoice_body(invoices)) for i, received, invoices in bodies]
    spark.createDataFrame(documents, documents_df(spark, []).schema).write.parquet(f"{tmp_path}/invoice_documents.parquet")
    run_to_end(overdue.start_overdue_invoicing(spark, str(tmp_path), f"{tmp_path}/alerts", f"{tmp_path}/checkpoint"))
    assert set(_alerts(spark, f"{tmp_path}/alerts")) == {("o1", at[1], at[1] + WITHIN)}
