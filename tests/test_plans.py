"""Physical plans: filters reach the scan, unused columns are pruned, the hot
path has no Python evaluation, and per-row jobs shuffle on no key."""

from __future__ import annotations

import pytest

from cratekit.plans import commissions, orders, owners


def _plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "simple")


@pytest.fixture(scope="module")
def tables(spark, data_root):
    base = str(data_root / "sf0.01")
    return spark.read.parquet(f"{base}/crate_orders.parquet"), spark.read.parquet(f"{base}/invoice_documents.parquet")


def test_crate_filter_and_pruning_reach_the_scan(tables):
    plan = _plan(owners.owner_monthly_orders(tables[0]))
    assert "PushedFilters: [IsNotNull(crate_type), EqualTo(crate_type,Plastic)]" in plan
    assert "ReadSchema: struct<order_id:string,date:string,crate_type:string,salesowners:string>" in plan


def test_commissions_read_two_order_columns_and_no_python(tables):
    plan = _plan(commissions.sales_commissions(*tables))
    assert "ReadSchema: struct<order_id:string,salesowners:string>" in plan
    assert "ReadSchema: struct<body:string>" in plan
    assert "EvalPython" not in plan
    assert "PythonUDF" not in plan


@pytest.mark.parametrize("job", [orders.repair_contact_json, orders.clean_orders, orders.order_contact_name, orders.order_contact_address])
def test_per_row_jobs_shuffle_on_no_key(tables, job):
    plan = _plan(job(tables[0]))
    assert "hashpartitioning" not in plan and "rangepartitioning" not in plan
    assert "EvalPython" not in plan


def test_top_performers_is_a_global_top_k(tables):
    plan = _plan(owners.top_rolling_performers(owners.owner_rolling_orders(owners.owner_monthly_orders(tables[0]))))
    assert "TakeOrderedAndProject" in plan


def test_latest_version_uses_partial_aggregation(tables):
    plan = _plan(orders.dedupe_orders(tables[0]))
    assert "partial_max" in plan
    assert "Window" not in plan


def test_invoice_cleaning_shuffles_on_no_key_and_parses_once(tables):
    from cratekit.plans import invoices

    plan = _plan(invoices.clean_invoices(tables[1]))
    assert "hashpartitioning" not in plan and "rangepartitioning" not in plan
    assert plan.count("from_json(StructField(data") == 1
