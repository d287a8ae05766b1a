"""The file readers on small files written by the test."""

from __future__ import annotations

import json

from cratekit.sources.files import load_invoice_files, read_orders_csv
from cratekit.sources.tables import ORDER_COLUMNS

# A made-up order drop: doubled quotes, ';' and a line break inside quoted
# cells, an empty quoted cell (empty text) and empty unquoted cells (null).
DROP = (
    "order_id;date;company_id;company_name;crate_type;contact_data;salesowners\n"
    'o1;01.02.23;c1;"Fresh; Fruits";Plastic;"[{""contact_name"":""Ana"",""city"":""A;B""}]";Ana Kal, Bo Lind\n'
    'o2;02.02.23;c2;"Two\nLines";Wood;"";  padded , x \n'
    "o3;;c3;Co;;;\n"
)

EXPECTED = [
    ("o1", "01.02.23", "c1", "Fresh; Fruits", "Plastic", '[{"contact_name":"Ana","city":"A;B"}]', "Ana Kal, Bo Lind"),
    ("o2", "02.02.23", "c2", "Two\nLines", "Wood", "", "  padded , x "),
    ("o3", None, "c3", "Co", None, None, None),
]


def test_order_csv_cells_read_back_exactly(spark, tmp_path):
    (tmp_path / "day-1").mkdir()
    (tmp_path / "day-1" / "orders.csv").write_text(DROP, encoding="utf-8")
    (tmp_path / "day-2").mkdir()
    (tmp_path / "day-2" / "orders.csv").write_text(DROP.split("\n")[0] + "\n", encoding="utf-8")
    df = read_orders_csv(spark, str(tmp_path))
    assert df.columns == [*ORDER_COLUMNS, "source_file", "line_no", "loaded_at"]
    rows = sorted(tuple(r)[:7] for r in df.collect())
    assert rows == EXPECTED
    assert {r.source_file.rsplit("/", 2)[-2] for r in df.collect()} == {"day-1"}


def test_invoice_files_report_cut_off_documents(spark, tmp_path):
    # Made-up invoices; the second document is deliberately cut off.
    good = {"data": {"invoices": [{"id": "i1", "orderId": "o1", "companyId": "c1", "grossValue": 324222, "vat": "19"},
                                  {"id": "i2", "orderId": "o2", "grossValue": "1.5", "vat": None, "currency": "EUR"}]}}
    (tmp_path / "docs").mkdir()
    (tmp_path / "docs" / "a.json").write_text(json.dumps(good, indent=2))
    (tmp_path / "docs" / "b.json").write_text(json.dumps(good, indent=2)[:60])
    invoices = load_invoice_files(spark, str(tmp_path / "docs"), str(tmp_path / "report"))
    assert sorted(tuple(r) for r in invoices.collect()) == [("i1", "o1", "c1", "324222", "19"), ("i2", "o2", None, "1.5", None)]
    report = spark.read.parquet(str(tmp_path / "report")).collect()
    assert [r.source_file.rsplit("/", 1)[-1] for r in report] == ["b.json"]
