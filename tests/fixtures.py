"""Small input tables built inside the tests."""

from __future__ import annotations

import datetime as dt
import json

from cratekit.sources.tables import CRATE_ORDERS_SCHEMA, INVOICE_DOCUMENTS_SCHEMA, ORDER_CHANGES_SCHEMA

LOADED = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)

# Orders and invoices made up for the tests, with results worked out by hand.
SAMPLE_ORDERS = [
    ("a-17", "05.03.24", "k1", "Harbor Melons", "Wood",
     '[{"contact_name":"Ines","contact_surname":"Roth","city":"Porto","cp":"4000"},{"contact_name":"Max"}]', "Vera Lund, Tom Ito"),
    ("a-18", "06.03.24", "k1", "HARBOR MELONS", "Wood", '{"contact_name":"Ines","city":"Porto"}', "Tom Ito"),
    ("b-02", "31.03.24", "k2", "Nordic Roots", "Plastic",
     '"[{""contact_name"":""Åsa"",""contact_surname"":""Berg"",""cp"":7020}"', "Tom Ito, Vera Lund, Kai Moe, Ola Ek"),
    ("b-03", "02.04.24", "k2", "Nordic Roots", "Plastic", None, "Kai Moe, Vera Lund"),
]

SAMPLE_INVOICES = [
    ("v1", "a-17", "k1", "100000", "20"),
    ("v2", "a-18", "k1", "50000", "0"),
    ("v3", "b-02", "k2", "200000", "25"),
    ("v4", "b-02", "k2", "10000", "10"),
    ("v5", "z-99", "k2", "10000", "10"),
]


def orders_df(spark, rows, loaded_at=LOADED, source_file="orders/day-1.csv"):
    """Raw order rows (seven text columns) as crate_orders rows, numbered by line."""
    full = []
    for i, r in enumerate(rows):
        if len(r) == 7:
            full.append((*r, source_file, i + 2, loaded_at))
        else:
            full.append(tuple(r))
    return spark.createDataFrame(full, CRATE_ORDERS_SCHEMA)


def invoice_body(invoices, pretty: bool = True) -> str:
    items = [dict(zip(("id", "orderId", "companyId", "grossValue", "vat"), inv)) for inv in invoices]
    return json.dumps({"data": {"invoices": items}}, indent=2 if pretty else None)


def documents_df(spark, bodies, received=LOADED):
    rows = [(i + 1, f"invoices/doc-{i + 1}.json", received + dt.timedelta(hours=i), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, INVOICE_DOCUMENTS_SCHEMA)


def changes_df(spark, rows):
    return spark.createDataFrame(rows, ORDER_CHANGES_SCHEMA)
