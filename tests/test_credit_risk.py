"""Format changes against plain Python, and risk estimates against what happened later."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest

from cratekit.plans import invoice_formats
from tests import plain

FIELDS = ("id", "orderId", "companyId", "grossValue", "vat")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_format_drift(spark, data_root, scale):
    names = {str: "string", int: "number", float: "number", type(None): "null", bool: "boolean", dict: "object", list: "array"}
    seen = Counter()
    for doc in plain.rows(data_root, scale, "invoice_documents"):
        try:
            listed = json.loads(doc["body"])["data"]["invoices"]
        except ValueError:
            continue
        month = doc["received_at"].astimezone(plain.UTC).strftime("%Y-%m")
        for invoice in listed:
            seen.update((month, name, names[type(value)]) for name, value in invoice.items())
            seen.update((month, name, "absent") for name in FIELDS if name not in invoice)
    first = {}
    for month, *kind in sorted(seen):
        first.setdefault(tuple(kind), month)
    expected = [(*key, n, first[key[1:]] == key[0]) for key, n in seen.items()]
    got = invoice_formats.invoice_format_drift_job(spark, str(data_root / scale))
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_fields_of_odd_documents():
    fields = invoice_formats.invoice_fields
    assert list(fields('{"data": {"invoices": ["{}", 3, null]}}')) == []
    assert not [*fields("[]"), *fields('{"data": 1}'), *fields("NaN"), *fields("{} {}"), *fields("")]
    item = '{"id": [], "orderId": {}, "companyId": true, "grossValue": %s, "vat": null, " x": "{"}' % ("9" * 5000)
    assert [kind for _, kind in fields('{"data": {"invoices": [%s]}}' % item)] == ["array", "object", "boolean", "number", "null", "string"]
