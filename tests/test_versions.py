"""Order versions and pseudonyms against plain Python over the same rows."""

from __future__ import annotations

from collections import defaultdict

import pytest

from cratekit.plans import changes, pseudonymised
from cratekit.sources.tables import ORDER_COLUMNS, crate_orders
from tests import plain

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_history_equals_replaying_every_instant(spark, data_root, scale):
    events = defaultdict(dict)
    for r in plain.rows(data_root, scale, "crate_orders"):
        if r["order_id"] is not None:
            event = ((0, 0, r["source_file"], r["line_no"]), tuple(r[c] for c in ORDER_COLUMNS[1:]))
            at = events[r["order_id"]]
            at[r["loaded_at"]] = max(at.get(r["loaded_at"], event), event, key=lambda e: e[0])
    for r in plain.rows(data_root, scale, "order_changes"):
        event = ((1, r["change_id"], "", 0), None if r["op"] == "delete" else tuple(r[c] for c in ORDER_COLUMNS[1:]))
        at = events[r["order_id"]]
        at[r["changed_at"]] = max(at.get(r["changed_at"], event), event, key=lambda e: e[0])
    expected = {}
    for order_id, instants in events.items():
        state, version = None, 0
        for at, (_, values) in sorted(instants.items(), key=lambda item: item[0]):
            if values == state:
                continue
            if state is not None:
                expected[order_id, version][-1] = at
            if values is not None:
                version += 1
                expected[order_id, version] = [*values, at, None]
            state = values
    got = {}
    for r in changes.order_version_history_job(spark, str(data_root / scale)).collect():
        assert (r[0], r[1]) not in got
        got[r[0], r[1]] = [*r[2:8], *(t and t.astimezone(plain.UTC) for t in r[8:])]
    assert got == expected
    assert any(version > 1 for _, version in got)


@pytest.mark.parametrize("scale", SCALES)
def test_pseudonyms_are_equal_exactly_where_names_are(spark, data_root, scale):
    orders = crate_orders(spark, str(data_root / scale))
    hidden = {r.order_id: r for r in pseudonymised.pseudonymised_orders(orders, "made-up secret").collect()}
    current = plain.current_orders(plain.rows(data_root, scale, "crate_orders"))
    assert hidden.keys() == {r["order_id"] for r in current}
    contacts, owners = {}, {"": ""}
    for r in current:
        row, listed = hidden[r["order_id"]], plain.contacts(r["contact_data"])
        first = listed[0] if listed and isinstance(listed[0], dict) else {}
        pair = first.get("contact_name"), first.get("contact_surname")
        assert (row.order_date, row.company_id, row.crate_type) == (plain.order_date(r["date"]), r["company_id"], r["crate_type"])
        assert (row.contact is None) == (None in pair)
        if row.contact:
            assert contacts.setdefault(pair, row.contact) == row.contact
        if r["salesowners"] is None:
            assert row.owners is None
            continue
        names = [name.strip(" ") for name in r["salesowners"].split(", ")]
        assert [owners.setdefault(name, hidden_name) for name, hidden_name in zip(names, row.owners, strict=True)] == row.owners
    assert len(set(contacts.values())) == len(contacts) > 1
    assert len(set(owners.values())) == len(owners) > 1


def test_another_secret_gives_other_pseudonyms(spark, data_root):
    orders = crate_orders(spark, str(data_root / "odd"))
    one, same, other = (
        {(r.order_id, r.contact) for r in pseudonymised.pseudonymised_orders(orders, secret).collect() if r.contact}
        for secret in ("a", "a", "b")
    )
    assert one == same and not one & other
    with pytest.raises(ValueError):
        pseudonymised.pseudonymised_orders(orders, "")
