"""Stray payments against trying every invoice and document in plain Python."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from cratekit.plans.stray_payments import stray_payments_job
from tests import plain


def _damaged(body):
    try:
        json.loads(body)
    except ValueError:
        return True
    return False


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_stray_payment_has_its_first_basis(spark, data_root, scale):
    documents, paid = plain.rows(data_root, scale, "invoice_documents"), plain.rows(data_root, scale, "payments")
    found = plain.invoices(documents)
    latest = plain.latest_invoices(found)
    damaged = [d for d in documents if _damaged(d["body"])]
    arrived, by_plain, total = {}, {}, Counter()
    for version, invoice_id, *_ in found:
        arrived[invoice_id] = min(arrived.get(invoice_id, version[0]), version[0])
    for invoice_id in latest:
        key = invoice_id.lower().strip(" ")
        by_plain[key] = min(by_plain.get(key, invoice_id), invoice_id)
    for p in paid:
        name = p["invoice_id"]
        total[name if name is None or name in latest else by_plain.get(name.lower().strip(" "))] += p["amount_cents"]
    due = [(i, invoice[4] - total[i], arrived[i]) for i, invoice in latest.items() if invoice[4] and invoice[4] > 0]
    expected = []
    for p in paid:
        name = p["invoice_id"]
        if name in latest:
            continue
        reference = None if name is None else by_plain.get(name.lower().strip(" "))
        document = None if name is None else min((d["doc_id"] for d in damaged if f'"{name}"' in d["body"]), default=None)
        fits = [(at, i) for i, left, at in due if left > 0 and left == p["amount_cents"] and at <= p["paid_at"]]
        if reference is not None:
            row = "reference", reference, None
        elif document is not None:
            row = "document", None, document
        elif fits:
            row = "amount", min(i for at, i in fits if at == max(fits)[0]), None
        else:
            row = "none", None, None
        expected.append((p["payment_id"], name, *row))
    got = [tuple(r) for r in stray_payments_job(spark, str(data_root / scale)).collect()]
    assert sorted(got, key=lambda r: r[0]) == sorted(expected, key=lambda r: r[0])
    assert {"reference", "document"} <= {row[2] for row in got}
