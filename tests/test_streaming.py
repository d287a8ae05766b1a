"""Streaming jobs: several drops, a stop and restart, late and repeated rows;
the final tables must equal the batch jobs over all input."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cratekit.plans import changes, commissions, orders, owners
from cratekit.sources.tables import SCHEMAS
from cratekit.streaming import jobs as streaming
from cratekit.streaming.sinks import run_to_end
from tests.compare import normalize


def _arrow_schema(name):
    fields = []
    for f in SCHEMAS[name].fields:
        kind = f.dataType.simpleString()
        t = {"string": pa.string(), "bigint": pa.int64(), "timestamp": pa.timestamp("us", tz="UTC")}[kind]
        fields.append(pa.field(f.name, t))
    return pa.schema(fields)


def _split(data_root: Path, name: str, time_col: str, parts: int, extra=None):
    """Rows of table ``name`` ordered by ``time_col``, cut into ``parts`` drops."""
    table = pq.read_table(data_root / "sf0.001" / f"{name}.parquet").cast(_arrow_schema(name))
    rows = table.sort_by(time_col).to_pylist()
    if extra:
        rows = rows + extra
    size = -(-len(rows) // parts)
    return [pa.Table.from_pylist(rows[i : i + size], schema=_arrow_schema(name)) for i in range(0, len(rows), size)]


def _write_drop(folder: Path, name: str, index: int, table: pa.Table):
    target = folder / f"{name}.parquet"
    target.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, target / f"drop-{index:03d}.parquet")


def _run_twice(spark, tmp_path, name, drops, start, compact=None, **kwargs):
    """Stream the first half of the drops, stop (and compact), add the rest, restart."""
    tables = tmp_path / "tables"
    table_dir, checkpoint = str(tmp_path / "out" / "table"), str(tmp_path / "out" / "checkpoint")
    half = len(drops) // 2
    for i, drop in enumerate(drops[:half]):
        _write_drop(tables, name, i, drop)
    run_to_end(start(spark, str(tables), table_dir=table_dir, checkpoint_dir=checkpoint, max_files_per_trigger=1, **kwargs))
    if compact is not None:
        assert compact(table_dir) is not None
    for i, drop in enumerate(drops[half:], start=half):
        _write_drop(tables, name, i, drop)
    run_to_end(start(spark, str(tables), table_dir=table_dir, checkpoint_dir=checkpoint, max_files_per_trigger=1, **kwargs))
    return str(tables), table_dir


def _late_and_repeated(data_root):
    first = pq.read_table(data_root / "sf0.001" / "crate_orders.parquet").to_pylist()[:3]
    late = dict(first[0], crate_type="Wood", loaded_at=first[0]["loaded_at"] - dt.timedelta(days=400), line_no=999)
    return [first[1], first[2], late]


def _same(a, b):
    assert normalize([tuple(r) for r in a.collect()]) == normalize([tuple(r) for r in b.collect()])


def test_order_upserts_survive_restart(spark, data_root, tmp_path):
    drops = _split(data_root, "crate_orders", "loaded_at", 5, _late_and_repeated(data_root))
    compact = lambda d: streaming.compact_current_orders(spark, d)
    tables, table_dir = _run_twice(spark, tmp_path, "crate_orders", drops, streaming.start_order_upserts, compact)
    got = streaming.read_current_orders(spark, table_dir)
    expected = orders.dedupe_orders(spark.read.parquet(f"{tables}/crate_orders.parquet")).select(*got.columns)
    _same(got, expected)
    compact(table_dir)
    _same(streaming.read_current_orders(spark, table_dir), expected)


def test_hourly_loads_count_every_row(spark, data_root, tmp_path):
    drops = _split(data_root, "crate_orders", "loaded_at", 4, _late_and_repeated(data_root))
    compact = lambda d: streaming.compact_hourly_loads(spark, d)
    tables, table_dir = _run_twice(spark, tmp_path, "crate_orders", drops, streaming.start_hourly_loads, compact)
    got = streaming.read_hourly_loads(spark, table_dir)
    all_rows = spark.read.parquet(f"{tables}/crate_orders.parquet")
    assert got.agg({"line_count": "sum"}).first()[0] == all_rows.count()
    from pyspark.sql import functions as F

    expected = all_rows.groupBy(F.window("loaded_at", "1 hour").start.alias("window_start")).agg(
        F.count("*").alias("line_count"),
        F.count_if(F.col("crate_type") == "Plastic").alias("plastic_count"),
        F.countDistinct("order_id").alias("orders"),
    )
    _same(got, expected)


def test_owner_monthly_orders_stream(spark, data_root, tmp_path):
    drops = _split(data_root, "crate_orders", "loaded_at", 4, _late_and_repeated(data_root))
    compact = lambda d: streaming.compact_owner_monthly_orders(spark, d)
    tables, table_dir = _run_twice(spark, tmp_path, "crate_orders", drops, streaming.start_owner_monthly_orders, compact)
    got = streaming.read_owner_monthly_orders(spark, table_dir)
    expected = owners.owner_monthly_orders(spark.read.parquet(f"{tables}/crate_orders.parquet"))
    _same(got, expected.select(*got.columns))


def test_change_feed_stream_matches_merge(spark, data_root, tmp_path):
    drops = _split(data_root, "order_changes", "change_id", 4)
    # Deliver the newest drop first: arrival order must not matter.
    drops = drops[::-1]
    base = spark.read.parquet(str(data_root / "sf0.001" / "crate_orders.parquet"))
    compact = lambda d: streaming.compact_changed_orders(spark, base, d)
    tables, table_dir = _run_twice(spark, tmp_path, "order_changes", drops, streaming.start_order_changes, compact)
    got = streaming.read_changed_orders(spark, base, table_dir)
    expected = changes.apply_order_changes(base, spark.read.parquet(f"{tables}/order_changes.parquet"))
    _same(got, expected)


def test_invoice_commission_stream(spark, data_root, tmp_path):
    drops = _split(data_root, "invoice_documents", "received_at", 3)
    base = spark.read.parquet(str(data_root / "sf0.001" / "crate_orders.parquet"))
    compact = lambda d: streaming.compact_invoice_commissions(spark, d)
    tables, table_dir = _run_twice(
        spark, tmp_path, "invoice_documents", drops, streaming.start_invoice_commissions, compact, orders=base
    )
    got = streaming.read_invoice_commissions(spark, table_dir)
    expected = commissions.sales_commissions(base, spark.read.parquet(f"{tables}/invoice_documents.parquet"))
    _same(got, expected)


def test_replayed_batch_writes_nothing(spark, tmp_path):
    from cratekit.streaming.sinks import epoch_writer, read_epochs

    table = str(tmp_path / "table")
    write = epoch_writer(table)
    batch = spark.createDataFrame([("a", 1)], "k string, v bigint")
    write(batch, 0)
    write(spark.createDataFrame([("a", 2)], "k string, v bigint"), 0)
    rows = read_epochs(spark, table, batch.schema).collect()
    assert [(r.k, r.v, r.epoch) for r in rows] == [("a", 1, 0)]


def test_new_checkpoint_is_refused_for_a_written_table(spark, tmp_path, data_root):
    tables, table_dir = tmp_path / "tables", str(tmp_path / "table")
    first, second = _split(data_root, "crate_orders", "loaded_at", 2)[:2]
    _write_drop(tables, "crate_orders", 0, first)
    run_to_end(streaming.start_order_upserts(spark, str(tables), table_dir, str(tmp_path / "one")))
    before = streaming.read_current_orders(spark, table_dir).count()
    _write_drop(tables, "crate_orders", 1, second)
    with pytest.raises(Exception, match="another checkpoint"):
        run_to_end(streaming.start_order_upserts(spark, str(tables), table_dir, str(tmp_path / "two")))
    assert streaming.read_current_orders(spark, table_dir).count() == before
    run_to_end(streaming.start_order_upserts(spark, str(tables), table_dir, str(tmp_path / "one")))
    assert streaming.read_current_orders(spark, table_dir).count() > before


def test_half_written_epochs_are_not_read(spark, tmp_path):
    from cratekit.streaming.sinks import epoch_path, epoch_writer, read_epochs

    table = str(tmp_path / "table")
    batch = spark.createDataFrame([("a", 1)], "k string, v bigint")
    epoch_writer(table)(batch, 0)
    batch.write.parquet(epoch_path(table, 1))
    (Path(epoch_path(table, 1)) / "_SUCCESS").unlink()
    assert read_epochs(spark, table, batch.schema).count() == 1
