"""The stored orders table: monthly merges against replaying all events in Python."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cratekit.operators.merge_table import current_version, merge_latest, read_version
from cratekit.plans import changes
from cratekit.sources.tables import ORDER_COLUMNS, crate_orders, order_changes
from tests.compare import normalize


def _state(data_root, scale, before):
    """Raw columns of every order from the events before an instant."""
    best = {}
    for r in pq.read_table(data_root / scale / "crate_orders.parquet").to_pylist():
        if r["order_id"] is not None and r["loaded_at"] < before:
            event = ((r["loaded_at"], 0, 0, r["source_file"], r["line_no"]), "upsert", r)
            best[r["order_id"]] = max(best.get(r["order_id"], event), event, key=lambda e: e[0])
    for r in pq.read_table(data_root / scale / "order_changes.parquet").to_pylist():
        if r["changed_at"] < before:
            event = ((r["changed_at"], 1, r["change_id"], "", 0), r["op"], r)
            best[r["order_id"]] = max(best.get(r["order_id"], event), event, key=lambda e: e[0])
    return {k: tuple(r[c] for c in ORDER_COLUMNS) for k, (_, op, r) in best.items() if op != "delete"}


def _months(data_root, scale, start):
    times = pq.read_table(data_root / scale / "crate_orders.parquet", columns=["order_id", "loaded_at"]).to_pylist()
    found = {r["loaded_at"].strftime("%Y-%m") for r in times if r["order_id"] is not None and r["loaded_at"] >= start}
    found |= {
        t.strftime("%Y-%m") for t in pq.read_table(data_root / scale / "order_changes.parquet")["changed_at"].to_pylist() if t >= start
    }
    return sorted(found)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_monthly_merges_match_replayed_events(spark, data_root, scale):
    utc = dt.timezone.utc
    start = dt.datetime(2026, 1, 1, tzinfo=utc)
    state = _state(data_root, scale, start)
    expected = [("initial", len(state), 0, 0, len(state))]
    for month in _months(data_root, scale, start):
        year, number = map(int, month.split("-"))
        end = dt.datetime(year + number // 12, number % 12 + 1, 1, tzinfo=utc)
        after = _state(data_root, scale, end)
        both = state.keys() & after.keys()
        updated = sum(state[k] != after[k] for k in both)
        expected.append((month, len(after) - len(both), updated, len(state) - len(both), len(after)))
        state = after
    got = changes.merge_order_batches_job(spark, str(data_root / scale))
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_merging_again_changes_nothing_and_equals_a_rebuild(spark, data_root, tmp_path):
    tables, table_dir = str(data_root / "odd"), str(tmp_path / "orders")
    orders, feed = crate_orders(spark, tables), order_changes(spark, tables)
    changes.merge_order_batches(orders, feed, table_dir)
    rows = normalize(changes.read_orders_table(spark, table_dir).collect())
    assert rows == normalize(changes.apply_order_changes(orders, feed).collect())
    march = feed.filter(F.date_format("changed_at", "yyyy-MM") == "2026-03")
    assert march.count() > 0
    version = changes.merge_order_events(changes.change_events(march), table_dir)
    assert changes.merge_effect(spark, table_dir, version) == (0, 0, 0)
    assert normalize(changes.read_orders_table(spark, table_dir).collect()) == rows


def test_merge_rewrites_only_parts_with_incoming_keys(spark, tmp_path):
    table = str(tmp_path / "table")
    rows = spark.range(200).selectExpr("cast(id as string) as k", "1 as at", "id as v")
    merge_latest(table, rows, "k", ["at"], parts=16)
    merge_latest(table, spark.createDataFrame([("7", 2, 70), ("8", 0, 80)], rows.schema), "k", ["at"])
    folders = [p for p in (tmp_path / "table" / "data").iterdir()]
    assert sorted(len(list(f.glob("_part=*"))) for f in folders) in ([1, 16], [2, 16])
    values = {r.k: r.v for r in read_version(spark, table, rows.schema).collect()}
    assert len(values) == 200 and values["7"] == 70 and values["8"] == 8
    assert {r.v for r in read_version(spark, table, rows.schema, 0).collect()} == set(range(200))


def test_interrupted_merge_is_not_read(spark, tmp_path):
    table = str(tmp_path / "table")
    rows = spark.createDataFrame([("a", 1)], "k string, at int")
    merge_latest(table, rows, "k", ["at"])
    (tmp_path / "table" / "versions" / "version=1" / "_temporary").mkdir(parents=True)
    assert current_version(spark, table) == 0
    assert merge_latest(table, spark.createDataFrame([("a", 2)], rows.schema), "k", ["at"]) == 2
    assert [tuple(r) for r in read_version(spark, table, rows.schema).collect()] == [("a", 2)]
    empty = str(tmp_path / "empty")
    merge_latest(empty, rows.limit(0), "k", ["at"])
    assert read_version(spark, empty, rows.schema).count() == 0


def test_merge_writes_only_changed_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("cratekit.operators.merge_table._FOLDERS", 3)
    table = str(tmp_path / "table")
    rows = spark.range(500).selectExpr("cast(id as string) as k", "1 as at", "id as v").union(spark.sql("select null, 1, 500L"))
    merge_latest(table, rows, "k", ["at"], parts=2)
    for at in range(2, 6):
        merge_latest(table, spark.createDataFrame([("7", at, 70 + at), (None, at, at), ("8", 0, 80)], rows.schema), "k", ["at"])
        if at == 3:
            assert sum(pq.read_table(f).num_rows for f in (tmp_path / "table" / "data").glob("*/*/*.parquet")) == 501 + 2 * 2
    found = {r.k: r.v for r in read_version(spark, table, rows.schema).collect()}
    assert len(found) == read_version(spark, table, rows.schema).count() == 501
    assert (found["7"], found[None], found["8"]) == (75, 5, 8)
