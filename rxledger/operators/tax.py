"""GST reports and tax consistency checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.functions.aggregates import money_sum
from rxledger.functions.dates import month_start
from rxledger.functions.text import party_id
from rxledger.schema import MONEY_SUM

GROUP_KEYS = {"invoice": "invoice_no", "supplier": "supplier_name", "buyer": "buyer_name"}


def _date(d: dt.date | str | None) -> dt.date | None:
    if d is None or d == "":
        return None
    return dt.date.fromisoformat(d) if isinstance(d, str) else d


def within_dates(lines: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """Lines inside the optional inclusive invoice-date bounds.

    With a bound given, undated lines drop out; with none, every line counts.
    Bounds are literals, so the comparison can reach the Parquet scan.
    """
    start, end = _date(start_date), _date(end_date)
    if start is not None:
        lines = lines.filter(F.col("invoice_date") >= F.lit(start))
    if end is not None:
        lines = lines.filter(F.col("invoice_date") <= F.lit(end))
    return lines


def _tax_sums() -> list:
    return [money_sum("taxable_amount").alias("taxable_amount"),
            money_sum("cgst_amt").alias("cgst_amount"),
            money_sum("sgst_amt").alias("sgst_amount"),
            money_sum("igst_amt").alias("igst_amount"),
            money_sum("total_invoice_amt").alias("total_invoice")]


def gst_breakdown(lines: DataFrame, group_by: str = "invoice", start_date=None,
                  end_date=None) -> DataFrame:
    """Per invoice, supplier or buyer: taxable amount, each tax, invoice total and all GST."""
    key = GROUP_KEYS.get((group_by or "").lower(), "invoice_no")
    return (within_dates(lines, start_date, end_date)
            .groupBy(F.col(key).alias("group_key"))
            .agg(*_tax_sums())
            .withColumn("total_gst", (F.col("cgst_amount") + F.col("sgst_amount")
                                      + F.col("igst_amount")).cast(MONEY_SUM))
            .orderBy(F.col("total_invoice").desc(), F.col("group_key")))


def gst_totals(lines: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """One row of totals over the lines within the bounds; zeros when nothing matches."""
    return (within_dates(lines, start_date, end_date)
            .agg(money_sum("taxable_amount").alias("total_taxable"),
                 money_sum("cgst_amt").alias("total_cgst"),
                 money_sum("sgst_amt").alias("total_sgst"),
                 money_sum("igst_amt").alias("total_igst"),
                 money_sum("total_invoice_amt").alias("grand_total_inv"))
            .select("total_taxable", "total_cgst", "total_sgst", "total_igst",
                    (F.col("total_cgst") + F.col("total_sgst") + F.col("total_igst"))
                    .cast(MONEY_SUM).alias("total_gst"),
                    "grand_total_inv"))


def gst_rollup_supplier_month(lines: DataFrame) -> DataFrame:
    """Tax per supplier per invoice month, with supplier subtotals and a grand total.

    One ROLLUP aggregate produces all three levels in a single shuffle.
    """
    dated = (lines.filter(F.col("invoice_date").isNotNull())
             .select(party_id("supplier_gst_no").alias("gstin"),
                     month_start("invoice_date").alias("month"), "taxable_amount", "cgst_amt",
                     "sgst_amt", "igst_amt", "total_invoice_amt"))
    level = (F.when(F.grouping_id() == 0, F.lit("month"))
             .when(F.grouping_id() == 1, F.lit("supplier")).otherwise(F.lit("total")))
    return (dated.rollup("gstin", "month")
            .agg(level.alias("level"), F.count(F.lit(1)).alias("lines"), *_tax_sums())
            .select("level", "gstin", "month", "lines", "taxable_amount", "cgst_amount",
                    "sgst_amount", "igst_amount", "total_invoice"))


def tax_consistency_check(lines: DataFrame) -> DataFrame:
    """One row per (line, issue) where the tax figures contradict each other.

    All rules are evaluated in one pass: each line yields an array of issues,
    which is exploded, so the table is scanned once whatever the number of rules.
    """
    tx, cg, sg, ig, tot = (F.col(c) for c in
                           ("taxable_amount", "cgst_amt", "sgst_amt", "igst_amt", "total_invoice_amt"))
    g, cp, sp, ip = (F.col(c) for c in ("gst_pct", "cgst_pct", "sgst_pct", "igst_pct"))
    parts = tx + cg + sg + ig
    all_amounts = tx.isNotNull() & cg.isNotNull() & sg.isNotNull() & ig.isNotNull() & tot.isNotNull()
    diff = lambda a: a.cast(MONEY_SUM)
    issues = F.array(
        F.when(all_amounts & (tot != parts),
               F.struct(F.lit("total").alias("issue"), diff(tot - parts).alias("difference"))),
        F.when(cg.isNotNull() & sg.isNotNull() & (cg != sg),
               F.struct(F.lit("cgst_sgst").alias("issue"), diff(cg - sg).alias("difference"))),
        F.when((ig > 0) & ((cg > 0) | (sg > 0)),
               F.struct(F.lit("mixed").alias("issue"), F.lit(None).cast(MONEY_SUM).alias("difference"))),
        F.when(g.isNotNull() & cp.isNotNull() & sp.isNotNull() & ip.isNotNull() & (cp + sp + ip != g),
               F.struct(F.lit("rate").alias("issue"), F.lit(None).cast(MONEY_SUM).alias("difference"))),
    )
    return (lines.select("line_id", F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("i"))
            .select("line_id", "i.issue", "i.difference"))


def amount_recompute_gap(lines: DataFrame, limit: str | float = "5.00") -> DataFrame:
    """Lines whose stated taxable amount is more than ``limit`` from qty x rate less discount.

    ``expected`` is computed in exact decimals and rounded half up to 2 places;
    stated amounts are never changed.
    """
    q, r, d, t = (F.col(c) for c in ("qty_packs", "purchase_rate", "discount_pct", "taxable_amount"))
    expected = F.round(q.cast("decimal(20,0)") * r * (F.lit(100) - d) / F.lit(100), 2).cast("decimal(38,2)")
    return (lines.filter(q.isNotNull() & r.isNotNull() & d.isNotNull() & t.isNotNull())
            .select("line_id", expected.alias("expected"), "taxable_amount")
            .withColumn("gap", (F.col("taxable_amount") - F.col("expected")).cast("decimal(38,2)"))
            .filter(F.abs(F.col("gap")) > F.lit(str(limit)).cast("decimal(10,2)")))
