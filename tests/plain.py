"""Plain-Python readings of the raw tables, to compare jobs with."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

UTC = dt.timezone.utc


def rows(data_root, scale, name):
    return pq.read_table(data_root / scale / f"{name}.parquet").to_pylist()


def current_orders(loads):
    best = {}
    for r in loads:
        if r["order_id"] is not None:
            version = (r["loaded_at"], r["source_file"], r["line_no"])
            if r["order_id"] not in best or version > best[r["order_id"]][0]:
                best[r["order_id"]] = (version, r)
    return [r for _, r in best.values()]


def order_date(text):
    if text is None or not re.fullmatch(r"\d\d\.\d\d\.\d\d", text, re.ASCII):
        return None
    day, month, year = map(int, text.split("."))
    try:
        return dt.date(2000 + year, month, day)
    except ValueError:
        return None


def _load(text):
    return json.loads(text, parse_float=str, parse_int=str)


def contacts(cell):
    """The contact list of an order; None if it cannot be read."""
    if cell is None:
        return []
    text = cell.strip('"')
    text = text if text.startswith("[") else "[" + text
    text = text if text.endswith("]") else text + "]"
    if cell.startswith('"'):
        text = text.replace('""', '"')
    try:
        return _load(text)
    except ValueError:
        return None


def _whole(text):
    return int(text) if text is not None and re.fullmatch("-?[0-9]+", text) else None


def invoices(documents):
    """Every invoice of every document that parses: (version, id, order, company, cents, vat)."""
    found = []
    for doc in documents:
        try:
            listed = _load(doc["body"])["data"]["invoices"]
        except ValueError:
            continue
        for position, item in enumerate(listed):
            version = (doc["received_at"], doc["doc_id"], position)
            found.append((version, item.get("id"), item.get("orderId"), item.get("companyId"), _whole(item.get("grossValue")), _whole(item.get("vat"))))
    return found


def latest_invoices(found):
    best = {}
    for invoice in found:
        if invoice[1] is not None and (invoice[1] not in best or invoice[0] > best[invoice[1]][0]):
            best[invoice[1]] = invoice
    return best


def commissions(text, cents, vat):
    """Owner and commission for each piece of an owner list."""
    if text is None:
        return []
    listed = text.split(", ")
    lines = []
    for piece in listed:
        owner = piece.strip(" ")
        rank = listed.index(owner) + 1 if owner in listed else 0
        rate = {1: Decimal("0.06"), 2: Decimal("0.025"), 3: Decimal("0.0095")}.get(rank)
        if rate is None:
            lines.append((owner, Decimal(0)))
        elif cents is not None and vat is not None:
            lines.append((owner, Decimal(cents) * (100 - vat) / 10000 * rate))
    return lines


def cents(amount: Decimal) -> Decimal:
    return amount.quantize(Decimal("0.01"), ROUND_HALF_UP)
