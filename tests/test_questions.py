"""Prose answers agree with the reports they are drawn from."""

from __future__ import annotations

import datetime as dt

from rxledger.operators import expiry, products
from rxledger.operators.questions import answer_question
from rxledger.sources.tables import clean_lines, read_invoice_lines


def test_answers_quote_the_reports(spark, sf0001):
    lines = clean_lines(read_invoice_lines(spark, sf0001))
    top = products.top_suppliers_for_schedule(lines, "Schedule H", 1).first()
    a = answer_question(lines, "Which supplier sold the most schedule h drugs?").first()
    assert a.answered_by == "top_suppliers_for_schedule"
    assert a.answer.startswith(f"{top.supplier_name} sold the most Schedule H: {top.total_qty_packs} packs")
    mean = products.avg_mrp_for_schedule(lines, "Schedule X").first()
    a = answer_question(lines, "average MRP of Schedule X drugs").first()
    assert f"{mean.avg_mrp:,.2f}" in a.answer
    a = answer_question(lines, "Total GST paid by no-such-buyer-name?").first()
    assert a.answer == "No buyer name contains 'no-such-buyer-name'."
    a = answer_question(lines, "What colour is the sky?").first()
    assert a.answered_by == "dataset_profile" and "purchase lines" in a.answer


def test_list_questions_name_every_item(spark, sf0001):
    lines = clean_lines(read_invoice_lines(spark, sf0001))
    maker = lines.filter("trunc(invoice_date, 'month') = date'2024-03-01' and manufacturer_name <> ''").first().manufacturer_name
    bought = products.manufacturer_lines_in_month(lines, maker, 2024, 3).select("product_name").distinct().count()
    assert answer_question(lines, f"List all {maker} products purchased in March 2024").count() == bought > 0
    batches = expiry.expiring_before(lines, dt.date(2024, 9, 1)).select("product_name", "batch_no", "expiry_date").distinct().count()
    assert answer_question(lines, "Which medicines expire before Sept 2024?").count() == batches > 0
    best = products.highest_discount_invoices(lines).count()
    assert answer_question(lines, "Which invoices have the highest discount?").count() == best > 0
    top = products.top_products_by_total_spend(lines, 3).first()
    assert top.product_name in answer_question(lines, "top 3 products by spend").first().answer
    assert answer_question(lines, "What will expire before year 2025?").first().answered_by == "dataset_profile"
