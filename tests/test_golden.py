"""A few sample orders and the results the business rules give for them."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from cratekit.plans import commissions, companies, ingest, orders, owners
from tests.fixtures import SAMPLE_INVOICES, SAMPLE_ORDERS, documents_df, invoice_body, orders_df

# Net values are 800, 500, 1500 and 90; owners earn 6, 2.5 and 0.95 percent by position.
COMMISSIONS = [("Tom Ito", 145.4), ("Vera Lund", 87.75), ("Kai Moe", 15.11), ("Ola Ek", 0.0)]


@pytest.fixture(scope="module")
def sample(spark):
    return orders_df(spark, SAMPLE_ORDERS), documents_df(spark, [invoice_body(SAMPLE_INVOICES)])


def test_crate_distribution_keeps_spellings_apart(sample):
    got = {tuple(r) for r in orders.crate_distribution(sample[0]).collect()}
    assert got == {("Harbor Melons", "Wood", 1), ("HARBOR MELONS", "Wood", 1), ("Nordic Roots", "Plastic", 2)}


def test_contact_names_and_addresses(sample):
    names = dict(tuple(r) for r in orders.order_contact_name(sample[0]).collect())
    assert names == {"a-17": "Ines Roth", "a-18": "John Doe", "b-02": "Åsa Berg", "b-03": "John Doe"}
    addresses = dict(tuple(r) for r in orders.order_contact_address(sample[0]).collect())
    assert addresses == {"a-17": "Porto, 4000", "a-18": "Porto, UNK00", "b-02": "Unknown, 7020", "b-03": "Unknown, UNK00"}


def test_net_values_take_vat_from_gross(sample):
    nets = {r.invoice_id: r.net_value for r in commissions.invoice_net_value(*sample).collect()}
    assert nets == {"v1": Decimal(800), "v2": Decimal(500), "v3": Decimal(1500), "v4": Decimal(90)}


def test_sales_commissions_in_order(sample):
    assert [tuple(r) for r in commissions.sales_commissions(*sample).collect()] == COMMISSIONS


def test_commissions_from_files_report_unreadable_invoices(spark, tmp_path):
    text = lambda cell: "" if cell is None else '"' + cell.replace('"', '""') + '"'
    header = "order_id;date;company_id;company_name;crate_type;contact_data;salesowners"
    for folder in ("orders", "invoices"):
        (tmp_path / folder).mkdir()
    for i, half in enumerate((SAMPLE_ORDERS[:1], SAMPLE_ORDERS[1:])):
        (tmp_path / "orders" / f"{i}.csv").write_text("\n".join([header, *(";".join(map(text, row)) for row in half)]), encoding="utf-8")
    for i, invoice in enumerate(SAMPLE_INVOICES):
        (tmp_path / "invoices" / f"{i}.json").write_text(invoice_body([invoice]))
    # Deliberately damaged files.
    (tmp_path / "invoices" / "cut.json").write_text(invoice_body(SAMPLE_INVOICES)[:90])
    (tmp_path / "invoices" / "two.json").write_text(invoice_body(SAMPLE_INVOICES) * 2)
    out = f"{tmp_path}/out"
    got = ingest.commissions_from_files(spark, f"{tmp_path}/orders", f"{tmp_path}/invoices", out)
    assert [tuple(r) for r in got.collect()] == COMMISSIONS
    unreadable = spark.read.parquet(f"{out}/unreadable_invoice_files").collect()
    assert sorted(r.source_file.rpartition("/")[2] for r in unreadable) == ["cut.json", "two.json"]
    cleaned = {r.order_id: (r.order_date, r.city) for r in spark.read.parquet(f"{out}/orders").collect()}
    assert cleaned["a-17"] == (dt.date(2024, 3, 5), "Porto") and len(cleaned) == 4


def test_company_rosters(sample):
    got = {r.company_name: r.list_salesowners for r in companies.company_sales_owners(sample[0]).collect()}
    assert got == {
        "Harbor Melons": "Tom Ito, Vera Lund",
        "HARBOR MELONS": "Tom Ito",
        "Nordic Roots": "Kai Moe, Ola Ek, Tom Ito, Vera Lund",
    }


def test_crate_type_share(sample):
    assert {tuple(r) for r in orders.crate_type_share(sample[0]).collect()} == {("Wood", 2, 50.0), ("Plastic", 2, 50.0)}


def test_training_need_keeps_padded_names_apart(sample):
    got = [tuple(r) for r in owners.owner_training_need(sample[0], as_of=dt.date(2024, 6, 15)).collect()]
    assert got == [(" Kai Moe", 1), (" Ola Ek", 1), ("Kai Moe", 1), ("Tom Ito", 1), (" Vera Lund", 2)]


def test_rolling_and_top_performers(sample):
    rolling = owners.owner_rolling_orders(owners.owner_monthly_orders(sample[0]))
    got = {(r.salesowner, r.year_month): r.rolling_3_months_sales for r in rolling.collect()}
    assert len(got) == 6 and got[" Vera Lund", "2024-04"] == 2 and got["Kai Moe", "2024-04"] == 1
    top = owners.top_rolling_performers(rolling).collect()
    assert len(top) == 5 and (top[0].salesowner, top[0].year_month) == (" Vera Lund", "2024-04")
