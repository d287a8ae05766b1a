"""Odd but valid JSON, and text that only looks like JSON."""

import pytest

from cratekit.plans.commissions import sales_commissions
from cratekit.plans.invoices import bad_documents, clean_invoices, invoice_occurrences
from cratekit.plans.orders import clean_orders
from cratekit.sources.files import load_invoice_files, read_invoice_documents, read_orders_csv
from cratekit.sources.tables import CRATE_ORDERS_SCHEMA, INVOICE_DOCUMENTS_SCHEMA

# Bodies made up for the test.
NOT_JSON = ['{"data":{"invoices":[{}]}},"w":1', '{"a":1} {"b":2}', '{"a":1},"end"]', "{'a':1}", '{"a":NaN}', "", "1]", None]


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.set("spark.sql.ansi.enabled", before)


def documents(spark, bodies):
    return spark.createDataFrame([(i, "f", None, b) for i, b in enumerate(bodies)], INVOICE_DOCUMENTS_SCHEMA)


def test_numbers_keep_their_fraction(spark, ansi):
    body = '{"data":{"invoices":[{"id":"a","vat":19.0,"grossValue":100.0},{"id":"b","vat":19,"grossValue":"100"}]}}'
    rows = {r.invoice_id: (r.gross_cents, r.vat_pct) for r in clean_invoices(documents(spark, [body])).collect()}
    assert rows == {"a": (None, None), "b": (100, 19)}


def test_only_objects_are_invoices_and_the_last_repeated_key_counts(spark, ansi):
    body = '{"data":{"invoices":[null,"x",5,{"id":"a","id":"b"}]}}'
    rows = invoice_occurrences(documents(spark, [body, "5", "null", '{"data":1}'])).collect()
    assert [(r.position, r.id) for r in rows] == [(3, "b")]


def test_text_around_a_value_makes_a_document_bad(spark, ansi):
    docs = documents(spark, [*NOT_JSON, "5", "null", '{"data":{}}'])
    assert {r.doc_id for r in bad_documents(docs).collect()} == set(range(len(NOT_JSON)))
    assert invoice_occurrences(docs).count() == 0


def test_contacts_with_repeated_keys_and_numbers(spark, ansi):
    cells = ['[{"contact_name":"A","contact_name":"B","cp":4021.0}]', '["x"]', "[]", '[{"cp":1}],[2]']
    orders = spark.createDataFrame([(str(i),) + (None,) * 4 + (c,) + (None,) * 4 for i, c in enumerate(cells)], CRATE_ORDERS_SCHEMA)
    rows = [(r.contact_name, r.cp, r.contact_count) for r in clean_orders(orders).orderBy("order_id").collect()]
    assert rows == [("B", "4021.0", 1), (None, None, 1), (None, None, 0), (None, None, None)]


def test_files_flow_into_commissions(spark, tmp_path):
    (tmp_path / "orders").mkdir()
    (tmp_path / "invoices").mkdir()
    header = "order_id;date;company_id;company_name;crate_type;contact_data;salesowners\n"
    (tmp_path / "orders" / "a.csv").write_text(header + "o1;29.01.22;c1;Fresh;Plastic;;Ann Lee, Bo Ray\n")
    good = '{"data":{"invoices":[{"id":"i1","orderId":"o1","companyId":"c1","grossValue":"119000","vat":"19"}]}}'
    (tmp_path / "invoices" / "a.json").write_text(good)
    (tmp_path / "invoices" / "b.json").write_text(good + good)
    orders = read_orders_csv(spark, str(tmp_path / "orders"))
    assert clean_orders(orders).count() == 1
    assert load_invoice_files(spark, str(tmp_path / "invoices"), str(tmp_path / "report")).count() == 1
    assert spark.read.parquet(str(tmp_path / "report")).count() == 1
    paid = sales_commissions(orders, read_invoice_documents(spark, str(tmp_path / "invoices"))).collect()
    assert [float(r[1]) for r in paid] == [57.83, 24.1]
