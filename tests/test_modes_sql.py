"""Non-default modes of the parameterised reports, compared with DuckDB SQL."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from rxledger.operators import expiry, parties, products, tax
from rxledger.sources.tables import clean_lines, read_invoice_lines
from rxledger.sqlref import TOTAL_GST, WITH_LINES, count0, money


@pytest.fixture(scope="module")
def lines(spark, sf001):
    return clean_lines(read_invoice_lines(spark, sf001))


@pytest.mark.parametrize("rank_by,col", [("quantity", "total_qty_packs"), ("mrp", "avg_mrp"),
                                         ("taxable_amount", "total_taxable_amount")])
def test_top_products_modes(lines, sf001, rank_by, col):
    sql = WITH_LINES + f"""
    SELECT product_name, manufacturer_name, {money('taxable_amount')} AS total_taxable_amount,
           {count0('qty_packs')} AS total_qty_packs, CAST(sum(mrp_per_pack) AS DOUBLE) / count(mrp_per_pack) AS avg_mrp,
           CAST(count(DISTINCT invoice_no) AS BIGINT) AS invoices
    FROM lines WHERE lower(drug_schedule) = 'schedule h1' GROUP BY 1, 2
    ORDER BY {col} DESC NULLS LAST, product_name, manufacturer_name LIMIT 15"""
    assert_same_rows(products.top_products(lines, rank_by, "SCHEDULE H1", 15), sf001, sql)


@pytest.mark.parametrize("group_by,key", [("supplier", "supplier_name"), ("BUYER", "buyer_name"),
                                          ("other", "invoice_no")])
def test_gst_breakdown_modes_with_bounds(lines, sf001, group_by, key):
    sql = WITH_LINES + f"""
    SELECT {key} AS group_key, {money('taxable_amount')} AS taxable_amount, {money('cgst_amt')} AS cgst_amount,
           {money('sgst_amt')} AS sgst_amount, {money('igst_amt')} AS igst_amount,
           {money('total_invoice_amt')} AS total_invoice, {TOTAL_GST} AS total_gst
    FROM lines WHERE invoice_date >= DATE '2023-04-01' AND invoice_date <= DATE '2024-03-31'
    GROUP BY 1 ORDER BY total_invoice DESC, group_key"""
    assert_same_rows(tax.gst_breakdown(lines, group_by, "2023-04-01", "2024-03-31"), sf001, sql)


def test_named_overviews(lines, sf001):
    sql = WITH_LINES + f"""
    SELECT arg_min(supplier_name, line_id) AS supplier_name, arg_min(supplier_gst_no, line_id) AS supplier_gst,
           CAST(count(DISTINCT supplier_name) AS BIGINT) AS matched_parties,
           CAST(count(DISTINCT invoice_no) AS BIGINT) AS total_invoices, CAST(count(*) AS BIGINT) AS total_line_items,
           {money('taxable_amount')} AS total_taxable_amount, {TOTAL_GST} AS total_gst_collected,
           {money('total_invoice_amt')} AS total_invoice_amount
    FROM lines WHERE contains(lower(supplier_name), 'pharma') HAVING count(*) > 0"""
    assert_same_rows(parties.supplier_overview(lines, "PHARMA"), sf001, sql)
    sql = WITH_LINES + """
    SELECT drug_schedule, CAST(count(*) AS BIGINT) AS line_count FROM lines
    WHERE contains(lower(buyer_name), 'hospital') GROUP BY 1 ORDER BY line_count DESC, drug_schedule"""
    assert_same_rows(parties.buyer_schedule_mix(lines, "Hospital"), sf001, sql)


def test_expiry_on_a_fixed_date_partitions_the_lines(lines, sf001):
    cols = "product_name, manufacturer_name, batch_no, expiry_date, qty_packs, buyer_name, invoice_no, line_id"
    assert_same_rows(expiry.expiring_soon(lines, 90, "2024-06-15"), sf001,
                     WITH_LINES + f"SELECT {cols} FROM lines WHERE expiry_date > DATE '2024-06-15' "
                                  "AND expiry_date <= DATE '2024-09-13' ORDER BY expiry_date, line_id")
    expired = expiry.already_expired(lines, "2024-06-15").count()
    soon = expiry.expiring_soon(lines, 90, "2024-06-15").count()
    later = lines.filter("expiry_date > DATE'2024-09-13'").count()
    undated = lines.filter("expiry_date IS NULL").count()
    assert expired + soon + later + undated == lines.count()


def test_gst_rollup_levels_add_up(lines):
    rows = tax.gst_rollup_supplier_month(lines).collect()
    months, suppliers, total = {}, {}, None
    for r in rows:
        vals = (r.lines, r.taxable_amount, r.cgst_amount, r.sgst_amount, r.igst_amount, r.total_invoice)
        if r.level == "month":
            months.setdefault(r.gstin, []).append(vals)
        elif r.level == "supplier":
            suppliers[r.gstin] = vals
        else:
            total = vals
    assert set(months) == set(suppliers)
    for g, parts in months.items():
        assert tuple(sum(p[i] for p in parts) for i in range(6)) == suppliers[g]
    assert tuple(sum(v[i] for v in suppliers.values()) for i in range(6)) == total
