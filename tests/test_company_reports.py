"""Contact directory, cohorts, name periods and city latency against plain Python."""

from __future__ import annotations

from collections import defaultdict

import pytest

from cratekit.plans import companies, invoices
from tests import plain
from tests.compare import normalize

SCALES = ["sf0.01", "odd"]


def _orders(data_root, scale):
    return [(r, plain.order_date(r["date"])) for r in plain.current_orders(plain.rows(data_root, scale, "crate_orders"))]


@pytest.mark.parametrize("scale", SCALES)
def test_contact_directory(spark, data_root, scale):
    people = defaultdict(list)
    for r, date in _orders(data_root, scale):
        if r["company_id"] is None:
            continue
        for position, item in enumerate(plain.contacts(r["contact_data"]) or []):
            if isinstance(item, dict) and item.get("contact_name") is not None and item.get("contact_surname") is not None:
                rank = ("" if date is None else date.isoformat(), r["order_id"], position)
                people[r["company_id"], item["contact_name"], item["contact_surname"]].append((rank, item.get("city"), item.get("cp")))
    expected = []
    for person, entries in people.items():
        rank, city, cp = max(entries, key=lambda e: e[0])
        expected.append((*person, city, cp, len({e[0][1] for e in entries}), rank[0] or None))
    got = companies.company_contact_directory_job(spark, str(data_root / scale))
    assert normalize(got.collect()) == normalize(expected)


@pytest.mark.parametrize("scale", SCALES)
def test_cohort_retention(spark, data_root, scale):
    quarters = defaultdict(set)
    for r, date in _orders(data_root, scale):
        if r["company_id"] is not None and date is not None:
            quarters[r["company_id"]].add(date.year * 4 + (date.month - 1) // 3)
    active, size = defaultdict(int), defaultdict(int)
    for own in quarters.values():
        size[min(own)] += 1
        for q in own:
            active[min(own), q - min(own)] += 1
    expected = [(f"{c // 4}-Q{c % 4 + 1}", since, n, size[c], n / size[c]) for (c, since), n in active.items()]
    got = companies.company_cohort_retention_job(spark, str(data_root / scale))
    assert normalize(got.collect()) == normalize(expected)


@pytest.mark.parametrize("scale", SCALES)
def test_city_latency(spark, data_root, scale):
    first = {}
    for version, _, order_id, *_ in plain.invoices(plain.rows(data_root, scale, "invoice_documents")):
        first[order_id] = min(first.get(order_id, version[0]), version[0])
    groups = defaultdict(list)
    for r, date in _orders(data_root, scale):
        if date is not None and r["order_id"] in first:
            listed = plain.contacts(r["contact_data"]) or [None]
            city = listed[0].get("city") if isinstance(listed[0], dict) else None
            groups[city, f"{date.year}-Q{(date.month + 2) // 3}"].append((first[r["order_id"]].astimezone(plain.UTC).date() - date).days)
    expected = [(*key, len(days), sum(days) / len(days), max(days)) for key, days in groups.items()]
    got = invoices.city_invoice_latency_job(spark, str(data_root / scale))
    assert normalize(got.collect()) == normalize(expected)


def test_name_periods_number_spellings_that_alternate_on_one_day(spark):
    names = [("01.01.24", "A"), ("01.01.24", "b"), ("01.01.24", "A"), ("02.01.24", "A"), ("05.01.24", "b"), ("05.01.24", "A")]
    loads = [(f"o{i}", date, "c", name, "f", i) for i, (date, name) in enumerate(names)]
    orders = spark.createDataFrame(loads, "order_id string, date string, company_id string, company_name string, source_file string, line_no long")
    orders = orders.selectExpr("*", "null as crate_type", "timestamp'2024-02-01' as loaded_at")
    got = sorted((r.period, r.company_name, r.valid_from.day, r.valid_to and r.valid_to.day, r.orders) for r in companies.company_name_history(orders).collect())
    assert got == [(1, "A", 1, 1, 1), (2, "b", 1, 1, 1), (3, "A", 1, 5, 2), (4, "b", 5, 5, 1), (5, "A", 5, None, 1)]
