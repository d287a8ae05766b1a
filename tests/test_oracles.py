"""Every job that has reference SQL beside it must agree with DuckDB on that SQL."""

from __future__ import annotations

import importlib
from pathlib import Path

import pytest

from tests.compare import assert_same, duck_rows

PACKAGE = Path(__file__).resolve().parent.parent / "cratekit"
MODULES = (
    "plans.orders",
    "plans.invoices",
    "plans.commissions",
    "plans.companies",
    "plans.owners",
    "plans.changes",
    "plans.ingest",
    "streaming.jobs",
)


def _job(name: str):
    for module in MODULES:
        fn = getattr(importlib.import_module(f"cratekit.{module}"), f"{name}_job", None)
        if fn is not None:
            return fn
    raise LookupError(name)


SQL_FILES = sorted(PACKAGE.glob("plans/*.sql")) + sorted(PACKAGE.glob("streaming/*.sql"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("sql_file", SQL_FILES, ids=[p.stem for p in SQL_FILES])
def test_matches_reference_sql(spark, data_root, sql_file, scale):
    tables = str(data_root / scale)
    df = _job(sql_file.stem)(spark, tables)
    rows = df.collect()
    cols, expected = duck_rows(tables, sql_file.read_text())
    assert_same(df.columns, rows, cols, expected)
