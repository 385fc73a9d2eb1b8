"""Prose answers to the documented kinds of free-form question about the purchase data.

A question is matched against a small set of forms (which supplier sold the most
of a schedule, GST paid by a buyer, a maker's lines in a month, medicines expiring
before a date, top products by spend, the highest discount, the mean MRP of a
schedule). The matching form's report runs on Spark and its result is written
into sentences with Spark string functions; nothing is collected to the driver.
A question of no known form is answered with a profile of the data and the forms
that can be answered.
"""

from __future__ import annotations

import calendar
import datetime as dt
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.operators import expiry, parties, products, profile

_MONTHS = {name.lower(): i for i, name in enumerate(calendar.month_name) if name}
_MONTHS.update({name.lower(): i for i, name in enumerate(calendar.month_abbr) if name})

_MONTHS["sept"] = 9
_MONTH = f"({'|'.join(sorted(_MONTHS, key=len, reverse=True))})"

_SCHEDULE = r"(schedule\s+h1|schedule\s+[hgx]|otc)"


def _schedule_text(s: str) -> str:
    s = re.sub(r"\s+", " ", s.strip())
    return "OTC" if s.lower() == "otc" else "Schedule " + s.split(" ")[1].upper()


def _one_row(answer: DataFrame, text: Column, empty: str) -> DataFrame:
    """The answer sentence of a report with at most one row, or ``empty`` when it has none."""
    agg = answer.agg(F.count(F.lit(1)).alias("_n"), F.max(text).alias("_t"))
    return agg.select(F.when(F.col("_n") > 0, F.col("_t")).otherwise(F.lit(empty)).alias("answer"))


def _each_row(answers: DataFrame, text: Column, empty: str) -> DataFrame:
    """One sentence for every row of a report, or ``empty`` when it has none."""
    sentences = answers.select(text.alias("answer"))
    none = sentences.limit(1).agg(F.count(F.lit(1)).alias("n")).filter("n = 0").select(F.lit(empty).alias("answer"))
    return sentences.union(none)


def _top_supplier(lines: DataFrame, m: re.Match) -> DataFrame:
    sched = _schedule_text(m.group(1))
    top = products.top_suppliers_for_schedule(lines, sched, 1)
    return _one_row(top, F.format_string("%s sold the most %s: %d packs over %d lines.", "supplier_name",
                                         F.lit(sched), "total_qty_packs", "lines"),
                    f"No lines of {sched} were found.")


def _gst_paid(lines: DataFrame, m: re.Match) -> DataFrame:
    name = m.group(1).strip()
    rows = parties.buyer_gst_paid(lines, name)
    total = rows.agg(F.count(F.lit(1)).alias("n"), F.sum("total_gst").alias("g"),
                     F.sum("taxable_amount").alias("t"))
    text = F.format_string("Buyers matching '%s' (%d) paid %s GST on a taxable amount of %s.",
                           F.lit(name), "n", F.format_number("g", 2), F.format_number("t", 2))
    return _one_row(total.filter(F.col("n") > 0), text, f"No buyer name contains '{name}'.")


def _maker_month(lines: DataFrame, m: re.Match) -> DataFrame:
    maker, month, year = m.group(1).strip(), _MONTHS[m.group(2).lower()], int(m.group(3))
    rows = products.manufacturer_lines_in_month(lines, maker, year, month)
    per_product = rows.groupBy("product_name").agg(F.coalesce(F.sum("qty_packs"), F.lit(0)).alias("packs"))
    when = f"{calendar.month_name[month]} {year}"
    return _each_row(per_product, F.format_string(f"%s was purchased in {when}: %d packs.", "product_name", "packs"),
                     f"No {maker} products were purchased in {when}.")


def _expire_before(lines: DataFrame, m: re.Match) -> DataFrame:
    month, year = _MONTHS[m.group(1).lower()], int(m.group(2))
    before = dt.date(year, month, 1)
    rows = expiry.expiring_before(lines, before)
    per_batch = rows.groupBy("product_name", "batch_no", "expiry_date").agg(F.coalesce(F.sum("qty_packs"), F.lit(0)).alias("packs"))
    text = F.format_string("%s, batch %s, expires in %s: %d packs.", "product_name", "batch_no",
                           F.date_format("expiry_date", "MMMM yyyy"), "packs")
    return _each_row(per_batch, text, f"No batch expires before {before.isoformat()}.")


def _top_spend(lines: DataFrame, m: re.Match) -> DataFrame:
    n = int(m.group(1) or 5)
    top = products.top_products_by_total_spend(lines, n)
    # At most n rows reach this list; it is ordered by spend, then name, as ranked.
    ranked = top.agg(F.sort_array(F.collect_list(F.struct(
        (-F.col("total_spend")).alias("k"), F.col("product_name").alias("p"),
        F.format_string("%s (%s)", "product_name", F.format_number("total_spend", 2)).alias("s")))).alias("a"))
    text = F.concat(F.lit(f"Top {n} products by spend with tax: "),
                    F.array_join(F.transform("a", lambda x: x["s"]), "; "), F.lit("."))
    return _one_row(ranked.filter(F.size("a") > 0), text, "There are no purchases.")


def _highest_discount(lines: DataFrame, m: re.Match) -> DataFrame:
    inv = products.highest_discount_invoices(lines)
    text = F.format_string("Invoice %s has the highest discount, %s%%.", "invoice_no", F.col("discount_pct").cast("string"))
    return _each_row(inv, text, "No line has a discount.")


def _mean_mrp(lines: DataFrame, m: re.Match) -> DataFrame:
    sched = _schedule_text(m.group(1))
    r = products.avg_mrp_for_schedule(lines, sched)
    text = F.format_string("The average MRP of %s lines is %s per pack over %d lines.", F.lit(sched),
                           F.format_number("avg_mrp", 2), "lines")
    return _one_row(r.filter(F.col("avg_mrp").isNotNull()), text, f"No {sched} line has an MRP.")


FORMS: list[tuple[str, str, Callable[[DataFrame, re.Match], DataFrame]]] = [
    ("top_suppliers_for_schedule", rf"which supplier sold the most {_SCHEDULE}", _top_supplier),
    ("buyer_gst_paid", r"(?:total )?gst paid by (.+?)\??$", _gst_paid),
    ("manufacturer_lines_in_month", rf"list all (.+?) products purchased in {_MONTH} (\d{{4}})", _maker_month),
    ("expiring_before", rf"expir\w* before {_MONTH} (\d{{4}})", _expire_before),
    ("top_products_by_total_spend", r"top (\d+)? ?products by (?:total )?spend", _top_spend),
    ("highest_discount_invoices", r"highest discount", _highest_discount),
    ("avg_mrp_for_schedule", rf"average mrp (?:of|for) {_SCHEDULE}", _mean_mrp),
]


def answer_question(lines: DataFrame, question: str) -> DataFrame:
    """The question, the report that answered it, and the answer in prose.

    Questions that ask for a list get one row for each product, batch or invoice.
    """
    q = question.strip()
    for name, pattern, handler in FORMS:
        m = re.search(pattern, q, flags=re.IGNORECASE)
        if m:
            ans = handler(lines, m)
            return ans.select(F.lit(question).alias("question"), F.lit(name).alias("answered_by"), "answer")
    prof = profile.dataset_profile(lines)
    text = F.format_string(
        "The data has %d purchase lines invoiced from %s to %s. Questions I can answer: which supplier sold "
        "the most of a schedule; total GST paid by a buyer; a maker's products purchased in a month; "
        "medicines expiring before a month; top products by spend; the highest discount; the average MRP "
        "of a schedule.", "total_rows", F.col("date_from").cast("string"), F.col("date_to").cast("string"))
    return prof.select(F.lit(question).alias("question"), F.lit("dataset_profile").alias("answered_by"),
                       text.alias("answer"))
