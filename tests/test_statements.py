"""Monthly statements against computing every month from scratch."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from cratekit.plans import statements
from tests import plain


def _earned(loads, feed, found, before):
    """Every owner's commission on what was known before an instant."""
    best = {}
    for r in loads:
        if r["order_id"] is not None and r["loaded_at"] < before:
            event = ((r["loaded_at"], 0, 0, r["source_file"], r["line_no"]), "upsert", r["salesowners"])
            best[r["order_id"]] = max(best.get(r["order_id"], event), event, key=lambda e: e[0])
    for r in feed:
        if r["changed_at"] < before:
            event = ((r["changed_at"], 1, r["change_id"], "", 0), r["op"], r["salesowners"])
            best[r["order_id"]] = max(best.get(r["order_id"], event), event, key=lambda e: e[0])
    totals = defaultdict(Decimal)
    for _, _, order_id, _, cents, vat in plain.latest_invoices([i for i in found if i[0][0] < before]).values():
        if order_id in best and best[order_id][1] != "delete":
            for owner, amount in plain.commissions(best[order_id][2], cents, vat):
                totals[owner] += amount
    return {owner: plain.cents(total) for owner, total in totals.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_statements_match_monthly_recomputation(spark, data_root, scale):
    loads, feed = plain.rows(data_root, scale, "crate_orders"), plain.rows(data_root, scale, "order_changes")
    found = plain.invoices(plain.rows(data_root, scale, "invoice_documents"))
    times = [r["loaded_at"] for r in loads] + [r["changed_at"] for r in feed] + [i[0][0] for i in found]
    first, last = min(times), max(times)
    expected, before = [], {}
    for m in range(first.year * 12 + first.month - 1, last.year * 12 + last.month):
        after = _earned(loads, feed, found, dt.datetime((m + 1) // 12, (m + 1) % 12 + 1, 1, tzinfo=plain.UTC))
        for owner in before.keys() | after.keys():
            earned = after.get(owner, Decimal(0))
            payout = earned - before.get(owner, Decimal(0))
            if payout:
                expected.append((owner, f"{m // 12:04d}-{m % 12 + 1:02d}", payout, earned))
        before = after
    got = [tuple(r) for r in statements.commission_statements_job(spark, str(data_root / scale)).collect()]
    assert sorted(got) == sorted(expected)
    assert any(row[2] < 0 for row in got)
