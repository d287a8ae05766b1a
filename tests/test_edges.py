"""Odd inputs: each rule that is easy to get wrong, with ANSI mode on and off."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from cratekit.plans import changes, commissions, companies, invoices, orders, owners
from tests.compare import normalize
from tests.fixtures import changes_df, documents_df, invoice_body, orders_df


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def session(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", before)


def _row(order_id, contact=None, owners_text="Ana Kal", date="01.02.23", crate="Plastic", company=("c1", "Co")):
    return (order_id, date, company[0], company[1], crate, contact, owners_text)


# Made-up contact cells, several deliberately damaged:
# (contact cell, expected name, expected address, expected count).
CONTACT_CASES = [
    (None, "John Doe", "Unknown, UNK00", 0),
    ("", "John Doe", "Unknown, UNK00", 0),
    ("[]", "John Doe", "Unknown, UNK00", 0),
    ('{"contact_name":"A","contact_surname":"B","city":"X","cp":"1"}', "A B", "X, 1", 1),
    ('[{"contact_name":"A","contact_surname":"B","city":"X;Y","cp":7}', "A B", "X;Y, 7", 1),
    ('"[{""contact_name"":""A"",""contact_surname"":""B"",""city"":""""}]"', "A B", ", UNK00", 1),
    ('[{"contact_name":"A","city":""}]', "John Doe", ", UNK00", 1),
    ('[{"contact_name":"A","contact_surname":"B"},{"contact_name":"C","contact_surname":"D"}]', "A B", "Unknown, UNK00", 2),
    ("not json", "John Doe", "Unknown, UNK00", None),
    ('[{"contact_name":"A","contact_surname":"B"}] ', "John Doe", "Unknown, UNK00", None),
    ('[{"contact_name":null,"contact_surname":"B","city":"\\u00c9vry"}]', "John Doe", "Évry, UNK00", 1),
    ('["x"]', "John Doe", "Unknown, UNK00", 1),
]


def test_contact_rules(session):
    rows = [_row(f"o{i}", c[0]) for i, c in enumerate(CONTACT_CASES)]
    df = orders_df(session, rows)
    names = {r.order_id: r.contact_full_name for r in orders.order_contact_name(df).collect()}
    addresses = {r.order_id: r.contact_address for r in orders.order_contact_address(df).collect()}
    counts = {r.order_id: r.contact_count for r in orders.clean_orders(df).collect()}
    for i, (cell, name, address, count) in enumerate(CONTACT_CASES):
        assert (names[f"o{i}"], addresses[f"o{i}"], counts[f"o{i}"]) == (name, address, count), cell


def test_repair_only_undoubles_quote_wrapped_cells(session):
    # Made-up cells: plain, quote-wrapped with doubled quotes, null, empty.
    df = orders_df(session, [_row("a", '[{"city":""}]'), _row("b", '"[{""city"":""""}]"'), _row("c", None), _row("d", "")])
    got = {r.order_id: r.contact_json for r in orders.repair_contact_json(df).collect()}
    assert got == {"a": '[{"city":""}]', "b": '[{"city":""}]', "c": "[]", "d": "[]"}


def test_dates_parse_only_exact_two_digit_years(session):
    # Made-up date texts in right and wrong forms.
    texts = ["01.02.23", "1.2.23", "01.02.2023", "2023-02-01", "31.02.23", "29.02.24", "", None, " 01.02.23", "01.02.99"]
    df = orders_df(session, [_row(f"o{i}", date=t) for i, t in enumerate(texts)])
    got = {r.order_id: r.order_date for r in orders.clean_orders(df).collect()}
    expected = [dt.date(2023, 2, 1), None, None, None, None, dt.date(2024, 2, 29), None, None, None, dt.date(2099, 2, 1)]
    assert [got[f"o{i}"] for i in range(len(texts))] == expected


def test_amounts_are_whole_numbers_only(session):
    # Made-up invoices with malformed amounts.
    body = invoice_body(
        [
            ("i1", "o1", "c1", "12.5", "19"),
            ("i2", "o1", "c1", "12,50", "19"),
            ("i3", "o1", "c1", "3000000000", "19.0"),
            ("i4", "o1", "c1", "", None),
            ("i5", "o1", "c1", "-500", "21"),
            ("i6", "o1", "c1", "99999999999999999999", "7"),
        ]
    )
    body = body.replace('"grossValue": "-500"', '"grossValue": -500')
    got = {r.invoice_id: (r.gross_cents, r.vat_pct) for r in invoices.clean_invoices(documents_df(session, [body])).collect()}
    assert got == {
        "i1": (None, 19),
        "i2": (None, 19),
        "i3": (3000000000, None),
        "i4": (None, None),
        "i5": (-500, 21),
        "i6": (None, 7),
    }


def test_cut_off_documents_give_no_invoices_and_are_quarantined(session):
    # A made-up document, and a copy deliberately cut off half way.
    good = invoice_body([("i1", "o1", "c1", "100", "0")])
    docs = documents_df(session, [good, good[: len(good) // 2]])
    assert [r.invoice_id for r in invoices.clean_invoices(docs).collect()] == ["i1"]
    reasons = [(r.doc_id, r.reason) for r in invoices.invoice_quarantine(docs).collect()]
    assert reasons == [(2, "bad_document")]


def test_commission_rank_rules(session):
    # Made-up owners: a padded name, a repeated name, a fourth owner, a null list.
    rows = [
        _row("o1", owners_text="Ana Kal,  Bo Lind, Ana Kal, Cy Dee, Di Eve"),
        _row("o2", owners_text=None),
    ]
    docs = documents_df(session, [invoice_body([("i1", "o1", "c1", "10000", "0"), ("i2", "o2", "c1", "10000", "0"), ("i3", "zz", "c1", "5", "0")])])
    lines = commissions.commission_lines(commissions.invoice_net_value(orders_df(session, rows), docs)).collect()
    got = sorted((r.salesowner, r.rank, r.commission) for r in lines)
    assert got == sorted(
        [
            ("Ana Kal", 1, Decimal("6.00000000")),
            ("Bo Lind", 0, Decimal("0E-8")),
            ("Ana Kal", 1, Decimal("6.00000000")),
            ("Cy Dee", 4, Decimal("0E-8")),
            ("Di Eve", 5, Decimal("0E-8")),
        ]
    )


def test_null_net_keeps_null_commission_for_ranked_owners(session):
    rows = [_row("o1", owners_text="Ana Kal, Bo Lind, Cy Dee, Di Eve")]
    docs = documents_df(session, [invoice_body([("i1", "o1", "c1", "bad", "0")])])
    got = {r.salesowner: r.commission for r in commissions.commission_lines(commissions.invoice_net_value(orders_df(session, rows), docs)).collect()}
    assert got == {"Ana Kal": None, "Bo Lind": None, "Cy Dee": None, "Di Eve": Decimal("0E-8")}
    totals = {r.salesowner: r.total_commission for r in commissions.sales_commissions(orders_df(session, rows), docs).collect()}
    assert totals["Ana Kal"] is None and totals["Di Eve"] == 0.0


def test_roster_sorts_in_binary_order(session):
    rows = [_row("o1", owners_text="bo Lind, Ana Kal"), _row("o2", owners_text="Ana Kal, ana kal, , Zed")]
    got = [r.list_salesowners for r in companies.company_sales_owners(orders_df(session, rows)).collect()]
    assert got == ["Ana Kal, Zed, ana kal, bo Lind"]


def test_trimmed_training_need_merges_padded_names(session):
    rows = [_row("o1", owners_text="Ana Kal, Bo Lind", date="01.08.25"), _row("o2", owners_text="Bo Lind,Ana Kal", date="01.08.25"),
            _row(None, owners_text="Ana Kal", date="01.08.25")]
    df = orders_df(session, rows)
    as_of = dt.date(2026, 7, 1)
    plain = {r.salesowner: r.order_count for r in owners.owner_training_need(df, as_of=as_of).collect()}
    trimmed = {r.salesowner: r.order_count for r in owners.owner_training_need(df, as_of=as_of, trim=True).collect()}
    assert plain == {"Ana Kal": 2, " Bo Lind": 1, "Bo Lind": 1}
    assert trimmed == {"Ana Kal": 2, "Bo Lind": 2}


def test_calendar_rolling_respects_month_gaps(session):
    dates = ["01.11.23", "01.01.24", "01.03.24"]
    df = orders_df(session, [_row(f"o{i}", date=d) for i, d in enumerate(dates)])
    monthly = owners.owner_monthly_orders(df)
    by_rows = {r.year_month: r.rolling_3_months_sales for r in owners.owner_rolling_orders(monthly).collect()}
    by_calendar = {r.year_month: r.rolling_3_months_sales for r in owners.owner_rolling_orders_calendar(monthly).collect()}
    assert by_rows == {"2023-11": 1, "2024-01": 2, "2024-03": 3}
    assert by_calendar == {"2023-11": 1, "2024-01": 2, "2024-03": 2}


def test_change_feed_precedence(session):
    t0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    base = orders_df(session, [_row("o1", crate="Wood"), _row("o2"), _row("o3")], loaded_at=t0)
    feed = changes_df(
        session,
        [
            (1, "o1", "upsert", t0, "01.02.23", "c1", "Co", "Metal", None, "Ana Kal"),
            (2, "o2", "delete", t0 + dt.timedelta(days=1), None, None, None, None, None, None),
            (3, "o2", "upsert", t0, "01.02.23", "c1", "Co", "Metal", None, "Ana Kal"),
            (4, "o4", "upsert", t0, "01.02.23", "c1", "Co", "Wood", None, "Ana Kal"),
            (5, "o4", "upsert", t0, "01.02.23", "c1", "Co", "Plastic", None, "Ana Kal"),
            (6, "o9", "delete", t0, None, None, None, None, None, None),
        ],
    )
    got = {r.order_id: (r.crate_type, r.change_id) for r in changes.apply_order_changes(base, feed).collect()}
    assert got == {"o1": ("Metal", 1), "o3": ("Plastic", None), "o4": ("Plastic", 5)}


def test_latest_invoice_version_wins(session):
    first = invoice_body([("i1", "o1", "c1", "100", "0"), ("i1", "o1", "c1", "150", "0")])
    second = invoice_body([("i1", "o1", "c1", "200", "0")])
    docs = documents_df(session, [second, first], received=dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc))
    got = [(r.invoice_id, r.gross_cents, r.doc_id) for r in invoices.invoice_upsert(docs).collect()]
    assert got == [("i1", 150, 2)]
    resent = invoices.resent_invoices(docs).collect()
    assert [(r.invoice_id, r.occurrences, r.documents, r.changed) for r in resent] == [("i1", 3, 2, True)]


def test_results_do_not_depend_on_partitioning(session, data_root):
    df = session.read.parquet(str(data_root / "sf0.001" / "crate_orders.parquet"))
    for job in (orders.crate_distribution, companies.company_sales_owners, owners.owner_monthly_orders, orders.dedupe_orders):
        assert normalize(job(df).collect()) == normalize(job(df.repartition(5)).collect())
