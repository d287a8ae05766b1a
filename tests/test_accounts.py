"""Statements of account and receivables against plain Python over the same rows."""

from __future__ import annotations

import calendar
import datetime as dt
from collections import Counter

import pytest

from cratekit.plans import accounts
from cratekit.sources.tables import INVOICE_DOCUMENTS_SCHEMA, PAYMENTS_SCHEMA
from tests import plain

SCALES = ["sf0.001", "odd"]


def _by_text(row):
    return tuple((value is not None, str(value)) for value in row)


@pytest.mark.parametrize("scale", SCALES)
def test_statements_post_every_change_and_payment(spark, data_root, scale):
    found = plain.invoices(plain.rows(data_root, scale, "invoice_documents"))
    company = {key: invoice[3] for key, invoice in plain.latest_invoices(found).items()}
    after = {}
    for version, invoice_id, _, _, cents, _ in sorted(found, key=lambda invoice: invoice[0]):
        if invoice_id is not None:
            after.setdefault(invoice_id, {})[version[:2]] = cents or 0
    postings = []
    for invoice_id, by_document in after.items():
        before = 0
        for (at, doc_id), cents in by_document.items():
            if cents != before:
                postings.append((company[invoice_id], at, "invoice", doc_id, invoice_id, cents - before))
            before = cents
    for p in plain.rows(data_root, scale, "payments"):
        postings.append((company.get(p["invoice_id"]), p["paid_at"], "payment", p["payment_id"], p["invoice_id"], -p["amount_cents"]))
    balance, expected = Counter(), []
    for row in sorted(postings, key=lambda p: (*p[1:4], p[4] or "")):
        balance[row[0]] += row[5]
        expected.append((*row, balance[row[0]]))
    got = accounts.account_statements_job(spark, str(data_root / scale)).collect()
    got = [(r[0], r[1].astimezone(plain.UTC), *r[2:5], int(r[5]), int(r[6])) for r in got]
    expected = [(r[0], r[1].astimezone(plain.UTC), *r[2:]) for r in expected]
    assert sorted(got, key=_by_text) == sorted(expected, key=_by_text)


def _aging(documents, paid):
    found = plain.invoices(documents)
    times = [d["received_at"] for d in documents]
    first, last = min(times), max(times + [p["paid_at"] for p in paid])
    rows = {}
    for m in range(first.year * 12 + first.month - 1, last.year * 12 + last.month):
        year, month = m // 12, m % 12 + 1
        following = dt.datetime((m + 1) // 12, (m + 1) % 12 + 1, 1, tzinfo=plain.UTC)
        known = [invoice for invoice in found if invoice[0][0] < following]
        arrived, total = {}, Counter()
        for invoice in known:
            arrived[invoice[1]] = min(arrived.get(invoice[1], invoice[0][0]), invoice[0][0])
        for p in paid:
            if p["paid_at"] < following:
                total[p["invoice_id"]] += p["amount_cents"]
        for invoice_id, (_, _, _, company, cents, _) in plain.latest_invoices(known).items():
            left = (cents or 0) - total[invoice_id]
            if (cents or 0) > 0 and left > 0:
                age = (dt.date(year, month, calendar.monthrange(year, month)[1]) - arrived[invoice_id].astimezone(plain.UTC).date()).days
                row = rows.setdefault((company, f"{year:04d}-{month:02d}"), [0, 0, 0, 0, 0])
                row[0] += 1
                row[1 + (age > 30) + (age > 60) + (age > 90)] += left
    return [(*key, *row) for key, row in rows.items()]


@pytest.mark.parametrize("scale", SCALES)
def test_aging_equals_counting_every_month_anew(spark, data_root, scale):
    expected = _aging(plain.rows(data_root, scale, "invoice_documents"), plain.rows(data_root, scale, "payments"))
    got = [(*r[:2], *map(int, r[2:])) for r in accounts.receivables_aging_job(spark, str(data_root / scale)).collect()]
    assert sorted(got, key=_by_text) == sorted(expected, key=_by_text)
    assert all(sum(row[3 + i] for row in got) for i in range(4))


def test_empty_tables(spark):
    documents, paid = spark.createDataFrame([], INVOICE_DOCUMENTS_SCHEMA), spark.createDataFrame([], PAYMENTS_SCHEMA)
    assert accounts.account_statements(documents, paid).isEmpty()
    assert accounts.receivables_aging(documents, paid).isEmpty()


def test_months_between_are_added_after_the_sort(spark):
    documents, paid = spark.createDataFrame([], INVOICE_DOCUMENTS_SCHEMA), spark.createDataFrame([], PAYMENTS_SCHEMA)
    plan = accounts._open_spans(documents, paid)._jdf.queryExecution().optimizedPlan().toString()
    above, _, below = plan.partition("Window")
    assert "inline(" in above and "explode(sequence" not in below and "parquet" not in below
