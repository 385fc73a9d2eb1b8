"""Edge cases of the report operators on small hand-built lines."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from rxledger.operators import expiry, handling, parties, products, profile, tax
from rxledger.schema import RAW_LINE_SCHEMA
from rxledger.sources.records import to_records
from rxledger.sources.tables import clean_lines

D = decimal.Decimal


def raw_row(line_id, **kw):
    base = {f.name: None for f in RAW_LINE_SCHEMA.fields}
    base.update(line_id=line_id, src_file="f1.csv", loaded_at=dt.datetime(2024, 5, 1, 10, 0))
    base.update(kw)
    return tuple(base[f.name] for f in RAW_LINE_SCHEMA.fields)


@pytest.fixture(scope="module")
def lines(spark):
    # Invented rows for the tests; names and ids are made up.
    rows = [
        raw_row(1, invoice_no="INV/1", invoice_date="2024-04-03", supplier_name="Alpha Pharma",
                supplier_gst_no="27ABCDE1234F1Z5", buyer_name="Ganesh Medical", product_name="Para (500) Tab",
                manufacturer_name="Cipla Ltd", drug_schedule="Schedule H", expiry_date="Mar-26",
                mfg_date="Mar-24", qty_packs=10, mrp_per_pack=D("10.00"), discount_pct=D("5.00"),
                taxable_amount=D("100.00"), cgst_amt=D("6.00"), sgst_amt=D("6.00"), igst_amt=D("0.00"),
                total_invoice_amt=D("112.00"), cold_chain="Yes", narcotic_schedule="No"),
        raw_row(2, invoice_no="INV/1", invoice_date="2024-04-03", supplier_name="Alpha Pharma",
                supplier_gst_no="27ABCDE1234F1Z5", buyer_name="Ganesh Medical", product_name="Amox 250",
                manufacturer_name="cipla ltd", drug_schedule="schedule h", expiry_date="APR-26",
                qty_packs=5, mrp_per_pack=D("20.00"), discount_pct=D("10.00"),
                taxable_amount=D("50.00"), cgst_amt=None, sgst_amt=D("3.00"), igst_amt=D("0.00"),
                total_invoice_amt=D("56.00"), cold_chain=" Yes", narcotic_schedule="YES"),
        raw_row(3, invoice_no="INV/2", invoice_date="03-04-2024", supplier_name="Beta Distributors",
                buyer_name="City Hospital", product_name="Amox 250", manufacturer_name="Other Labs",
                drug_schedule="Schedule X", expiry_date="2026-03", qty_packs=None, mrp_per_pack=None,
                discount_pct=D("10.00"), taxable_amount=None, cgst_amt=None, sgst_amt=None,
                igst_amt=D("18.00"), total_invoice_amt=D("118.00"), cold_chain="yes",
                narcotic_schedule="N/A", remarks="NA"),
        raw_row(4, invoice_no="INV/3", invoice_date="2024-02-30", supplier_name="alpha pharma",
                buyer_name="Ganesh Medical", product_name="Zinc", manufacturer_name="Cipla Ltd",
                drug_schedule="", expiry_date="Jan-70", qty_packs=1, mrp_per_pack=D("10.00"),
                discount_pct=D("0.00"), taxable_amount=D("1.00"), total_invoice_amt=D("1.00"),
                cold_chain=None, narcotic_schedule="Y"),
    ]
    return clean_lines(spark.createDataFrame(rows, RAW_LINE_SCHEMA))


def ids(df):
    return [r.line_id for r in df.collect()]


def test_cleaning_parses_dates_and_blanks_tokens(lines):
    rows = {r.line_id: r for r in lines.collect()}
    assert rows[1].invoice_date == dt.date(2024, 4, 3)
    assert rows[3].invoice_date is None          # dd-MM-yyyy is not accepted
    assert rows[4].invoice_date is None          # impossible calendar date
    assert rows[1].expiry_date == dt.date(2026, 3, 1)
    assert rows[2].expiry_date == dt.date(2026, 4, 1)   # month in capitals
    assert rows[3].expiry_date is None           # yyyy-MM is not accepted
    assert rows[4].expiry_date == dt.date(1970, 1, 1)   # two-digit years from 69 are 19yy
    assert rows[3].remarks == "" and rows[3].narcotic_schedule == ""
    assert rows[4].cold_chain == "" and rows[1].remarks == ""
    assert rows[2].cold_chain == " Yes"          # text is never trimmed


def test_expiry_boundaries(lines):
    as_of = dt.date(2026, 3, 1)
    assert ids(expiry.already_expired(lines, as_of)) == [4, 1]           # expired from the 1st
    assert ids(expiry.expiring_soon(lines, 31, as_of)) == [2]            # 2026-04-01 is day 31
    assert ids(expiry.expiring_soon(lines, 30, as_of)) == []
    c = expiry.expiry_counts(lines, 31, as_of).first()
    assert (c.check_date, c.cutoff_date, c.expiring_soon_count, c.already_expired_count) == \
        ("2026-03-01", "2026-04-01", 1, 2)
    assert ids(expiry.expiring_before(lines, "2026-03-02")) == [4, 1]


def test_party_overviews_pool_matches(lines):
    s = parties.supplier_overview(lines, "ALPHA").first()
    assert (s.supplier_name, s.matched_parties, s.total_invoices, s.total_line_items) == \
        ("Alpha Pharma", 2, 2, 3)
    assert s.total_gst_collected == D("15.00")        # each tax summed on its own
    assert parties.supplier_overview(lines, "nobody").count() == 0
    b = parties.buyer_overview(lines, "ganesh").first()
    assert (b.total_products_purchased, b.total_quantity_packs, b.total_spend) == (3, 16, D("169.00"))
    mix = parties.buyer_schedule_mix(lines, "ganesh").collect()
    assert sum(r.line_count for r in mix) == b.total_products_purchased


def test_top_products_modes_and_ties(lines):
    by_mrp = products.top_products(lines, "MRP", "", 10).collect()
    assert [r.avg_mrp for r in by_mrp][:2] == [20.0, 10.0]
    assert by_mrp[-1].avg_mrp is None                  # nulls last
    by_qty = products.top_products(lines, "quantity", "schedule h", 1).collect()
    assert [(r.product_name, r.total_qty_packs) for r in by_qty] == [("Para (500) Tab", 10)]
    hd = products.highest_discount_invoices(lines).orderBy("invoice_no").collect()
    assert [(r.invoice_no, r.lines_at_max) for r in hd] == [("INV/1", 1), ("INV/2", 1)]


def test_gst_bounds_and_totals_law(lines):
    assert tax.gst_breakdown(lines, "supplier").count() == 3
    bounded = tax.gst_breakdown(lines, "invoice", start_date="2024-01-01")
    assert [r.group_key for r in bounded.collect()] == ["INV/1"]   # undated lines drop out
    for group_by in ("invoice", "supplier", "buyer"):
        parts = tax.gst_breakdown(lines, group_by).agg(*[F.sum(c).alias(c) for c in
                                                         ("taxable_amount", "total_gst", "total_invoice")]).first()
        total = tax.gst_totals(lines).first()
        assert (parts.taxable_amount, parts.total_gst, parts.total_invoice) == \
            (total.total_taxable, total.total_gst, total.grand_total_inv)
    empty = tax.gst_totals(lines, "2030-01-01").first()
    assert empty.total_gst == D("0.00") and empty.grand_total_inv == D("0.00")


def test_handling_flags(lines):
    assert ids(handling.cold_chain_items(lines)) == [1, 3]
    assert ids(handling.narcotic_items(lines)) == [2]
    assert handling.handling_counts(lines, cold_chain=False).first().asDict() == \
        {"cold_chain_count": 0, "narcotic_count": 1}
    kinds = {r.line_id: r.kind for r in handling.schedule_flag_mismatch(lines).collect()}
    assert kinds == {2: "flagged_other", 3: "unflagged_x", 4: "flagged_other"}


def test_profile_and_distinct_values(lines):
    p = profile.dataset_profile(lines).first()
    assert p.total_rows == 4 and p.date_from == dt.date(2024, 4, 3) and len(p.columns.split(",")) == 34
    dv = {(r.dimension, r.value): r.first_line_id for r in profile.distinct_values(lines).collect()}
    assert dv[("schedule", "")] == 4 and dv[("product", "Amox 250")] == 2


def test_records_format_dates_and_keep_other_nulls(lines):
    recs = to_records(lines, 3).collect()
    assert [r.line_id for r in recs] == [1, 2, 3]
    assert recs[2].invoice_date == "" and recs[0].expiry_date == "2026-03-01"
    assert recs[2].qty_packs is None


def test_results_survive_repartition(lines):
    a = sorted(tax.gst_breakdown(lines, "buyer").collect())
    b = sorted(tax.gst_breakdown(lines.repartition(7), "buyer").collect())
    assert a == b


def test_json_export_keeps_null_fields(spark, lines):
    import json
    import os
    import tempfile

    from rxledger.sources.records import write_records_json

    out = os.path.join(tempfile.mkdtemp(prefix="run-json-", dir="/tmp"), "records")
    write_records_json(to_records(lines, None).coalesce(1), out)
    part = [f for f in os.listdir(out) if f.endswith(".json")][0]
    recs = [json.loads(x) for x in open(os.path.join(out, part), encoding="utf-8")]
    assert [r["line_id"] for r in recs] == [1, 2, 3, 4]
    assert recs[2]["invoice_date"] == "" and recs[2]["qty_packs"] is None and "qty_packs" in recs[2]


def test_invoice_date_format_option(spark):
    df = spark.createDataFrame([raw_row(1, invoice_date="03-04-2024")], RAW_LINE_SCHEMA)
    assert clean_lines(df, "dd-MM-yyyy").first().invoice_date == dt.date(2024, 4, 3)
    assert clean_lines(df).first().invoice_date is None


def test_batch_trace_matches_trimmed_batch_ignoring_case(spark):
    rows = [raw_row(1, batch_no="B1 ", buyer_gst_no="G1", buyer_name="One", qty_packs=5, free_qty=1,
                    invoice_no="I1", invoice_date="2024-01-02", manufacturer_name="Cipla"),
            raw_row(2, batch_no="b1", buyer_gst_no="G1", buyer_name="One", qty_packs=None, free_qty=2,
                    invoice_no="I2", invoice_date="2024-02-02", manufacturer_name="Cipla"),
            raw_row(3, batch_no="B1", buyer_gst_no="G2", buyer_name="Two", qty_packs=3,
                    invoice_no="I3", manufacturer_name="Other"),
            raw_row(4, batch_no="B2", buyer_gst_no="G3", buyer_name="Three", qty_packs=1, invoice_no="I4")]
    lines = clean_lines(spark.createDataFrame(rows, RAW_LINE_SCHEMA))
    got = {r.buyer_gst_no: (r.lines, r.packs, r.invoices, r.first_invoice_date, r.last_invoice_date)
           for r in expiry.batch_trace(lines, " B1").collect()}
    assert got == {"G1": (2, 8, 2, dt.date(2024, 1, 2), dt.date(2024, 2, 2)), "G2": (1, 3, 1, None, None)}
    assert expiry.batch_trace(lines, "b1", "cipla").count() == 1
    assert [r.buyer_gst_no for r in expiry.latest_batch_trace(lines).collect()] == ["G3"]
