"""Reading distributor CSV exports: header names in any case, text kept, numbers
typed leniently, file order recovered as line_id."""

from __future__ import annotations

import csv
import decimal
import os
import tempfile

from rxledger.schema import BUSINESS_COLUMNS
from rxledger.sources.csv import read_purchases_csv
from rxledger.sources.tables import clean_lines


def _write(folder: str, name: str, rows: list[dict]) -> None:
    header = ["_".join(p.capitalize() for p in c.split("_")) for c in BUSINESS_COLUMNS]
    header = [h.replace("Gst", "GST").replace("Dl", "DL").replace("Hsn", "HSN").replace("Mrp", "MRP")
              .replace("Po_No", "PO_No").replace("Cgst", "CGST").replace("Sgst", "SGST").replace("Igst", "IGST")
              for h in header]
    with open(os.path.join(folder, name), "w", newline="", encoding="utf-8") as fh:
        w = csv.writer(fh)
        w.writerow(header)
        for r in rows:
            w.writerow([r.get(c, "") for c in BUSINESS_COLUMNS])


def test_csv_reader_types_and_orders(spark):
    folder = tempfile.mkdtemp(prefix="run-csv-", dir="/tmp")
    # Invented export lines, including a quoted comma, a doubled quote and odd numbers.
    _write(folder, "a.csv", [
        {"invoice_no": "INV/1", "invoice_date": "2024-04-03", "product_name": 'Syrup "Kids", 60ml',
         "qty_packs": "50.0", "mrp_per_pack": "12.5", "taxable_amount": "bad", "remarks": "NA",
         "expiry_date": "Mar-26"},
        {"invoice_no": "INV/1", "invoice_date": "2024-04-03", "product_name": "Tab", "qty_packs": "7"},
    ])
    _write(folder, "b.csv", [{"invoice_no": "INV/2", "hsn_code": "03004", "qty_packs": ""}])
    raw = read_purchases_csv(spark, folder)
    rows = raw.orderBy("line_id").collect()
    assert [r.line_id for r in rows] == [1, 2, 3]
    assert [r.invoice_no for r in rows] == ["INV/1", "INV/1", "INV/2"]
    assert rows[0].product_name == 'Syrup "Kids", 60ml'
    assert rows[0].qty_packs == 50 and rows[1].qty_packs == 7 and rows[2].qty_packs is None
    assert rows[0].mrp_per_pack == decimal.Decimal("12.50") and rows[0].taxable_amount is None
    assert rows[2].hsn_code == "03004"           # codes stay text, leading zero kept
    assert rows[0].src_file.endswith("a.csv")
    cleaned = clean_lines(raw).orderBy("line_id").collect()
    assert cleaned[0].remarks == "" and str(cleaned[0].expiry_date) == "2026-03-01"


def test_line_ids_follow_file_order_across_many_splits(spark):
    folder = tempfile.mkdtemp(prefix="run-csv-splits-", dir="/tmp")
    # Invented rows; the invoice number records each row's position in its file.
    for f, n in (("a.csv", 4000), ("b.csv", 7), ("c.csv", 2500)):
        _write(folder, f, [{"invoice_no": f"{f}:{i:05d}", "remarks": "x" * 40} for i in range(n)])
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    spark.conf.set("spark.sql.files.openCostInBytes", "1k")
    try:
        raw = read_purchases_csv(spark, folder)
        assert raw.rdd.getNumPartitions() > 10
        got = [r.invoice_no for r in raw.orderBy("line_id").collect()]
        ids = sorted(r.line_id for r in raw.select("line_id").collect())
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    want = [f"{f}:{i:05d}" for f, n in (("a.csv", 4000), ("b.csv", 7), ("c.csv", 2500)) for i in range(n)]
    assert got == want
    assert ids == list(range(1, len(want) + 1))
