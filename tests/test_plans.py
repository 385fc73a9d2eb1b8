"""Plan shape: built-in expressions only, top-k instead of full sorts, and date
filters that reach the Parquet scan of the cleaned table."""

from __future__ import annotations

import uuid
from rxledger.plans import reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_limited_lists_are_top_k(spark, sf0001):
    plan = _plan(reports.search_lines(spark, sf0001, q="a"))
    assert "TakeOrderedAndProject" in plan


def test_price_history_never_gathers_a_product_in_one_task(spark, sf0001):
    plan = _plan(reports.product_price_history(spark, sf0001))
    assert "hashpartitioning(product_name" not in plan


def test_names_match_as_patterns_on_request(spark, sf0001):
    names = {r.buyer for r in reports.supplier_invoices(spark, sf0001, "^kavirona.*ltd$", regex=True).select("buyer").collect()}
    assert names and reports.supplier_invoices(spark, sf0001, "^kavirona.*ltd$").count() == 0
    assert reports.buyer_gst_paid(spark, sf0001, "^(?!.*a)", regex=True).filter("lower(buyer_name) like '%a%'").count() == 0
