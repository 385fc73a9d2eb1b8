"""Supplier and buyer analysis.

The name-based reports pool every party whose name contains the text, as a
user typing part of a name expects, or matches it as a pattern with ``regex=True``. The scorecards key parties by tax id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxledger.functions.aggregates import (
    first_by_line,
    first_non_null_by_line,
    money_sum,
    sum0,
    total_gst,
)
from rxledger.functions.text import match_text, party_id
from rxledger.operators.common import ranked_head


def supplier_lines(lines: DataFrame, supplier_name: str, regex: bool = False) -> DataFrame:
    """Lines of suppliers whose name contains a text, or matches a pattern; case is ignored."""
    return lines.filter(match_text("supplier_name", supplier_name or "", regex))


def buyer_lines(lines: DataFrame, buyer_name: str, regex: bool = False) -> DataFrame:
    """Lines of buyers whose name contains a text, or matches a pattern; case is ignored."""
    return lines.filter(match_text("buyer_name", buyer_name or "", regex))


def supplier_overview(lines: DataFrame, supplier_name: str, regex: bool = False) -> DataFrame:
    """One row over all matching suppliers; no row when nothing matches."""
    return (supplier_lines(lines, supplier_name, regex)
            .agg(first_by_line("supplier_name").alias("supplier_name"),
                 first_by_line("supplier_gst_no").alias("supplier_gst"),
                 F.count_distinct("supplier_name").alias("matched_parties"),
                 F.count_distinct("invoice_no").alias("total_invoices"),
                 F.count(F.lit(1)).alias("total_line_items"),
                 money_sum("taxable_amount").alias("total_taxable_amount"),
                 total_gst().alias("total_gst_collected"),
                 money_sum("total_invoice_amt").alias("total_invoice_amount"))
            .filter(F.col("total_line_items") > 0))


def supplier_top_products(lines: DataFrame, supplier_name: str, top_n: int = 10, regex: bool = False) -> DataFrame:
    """Products of matching suppliers by taxable amount, grouped by name only."""
    agg = (supplier_lines(lines, supplier_name, regex).groupBy("product_name")
           .agg(money_sum("taxable_amount").alias("total_taxable_amount")))
    return ranked_head(agg, top_n, F.col("total_taxable_amount").desc(), F.col("product_name"))


def supplier_invoices(lines: DataFrame, supplier_name: str, regex: bool = False) -> DataFrame:
    """Per invoice of the matching lines: first date and buyer, line count, total."""
    return (supplier_lines(lines, supplier_name, regex).groupBy("invoice_no")
            .agg(first_non_null_by_line("invoice_date").alias("date"),
                 first_by_line("buyer_name").alias("buyer"),
                 F.count(F.lit(1)).alias("items"),
                 money_sum("total_invoice_amt").alias("total_amt"))
            .orderBy("invoice_no"))


def buyer_overview(lines: DataFrame, buyer_name: str, regex: bool = False) -> DataFrame:
    """One row over all matching buyers; no row when nothing matches."""
    return (buyer_lines(lines, buyer_name, regex)
            .agg(first_by_line("buyer_name").alias("buyer_name"),
                 first_by_line("buyer_gst_no").alias("buyer_gst"),
                 F.count_distinct("buyer_name").alias("matched_parties"),
                 F.count_distinct("invoice_no").alias("total_invoices"),
                 F.count(F.lit(1)).alias("total_products_purchased"),
                 money_sum("total_invoice_amt").alias("total_spend"),
                 sum0("qty_packs").alias("total_quantity_packs"))
            .filter(F.col("total_products_purchased") > 0))


def buyer_schedule_mix(lines: DataFrame, buyer_name: str, regex: bool = False) -> DataFrame:
    """Lines per exact drug_schedule value for matching buyers, most frequent first."""
    return (buyer_lines(lines, buyer_name, regex).groupBy("drug_schedule")
            .agg(F.count(F.lit(1)).alias("line_count"))
            .orderBy(F.col("line_count").desc(), F.col("drug_schedule")))


def buyer_top_products(lines: DataFrame, buyer_name: str, top_n: int = 10, regex: bool = False) -> DataFrame:
    """Products of matching buyers by packs, grouped by name only."""
    agg = (buyer_lines(lines, buyer_name, regex).groupBy("product_name")
           .agg(sum0("qty_packs").alias("total_qty_packs")))
    return ranked_head(agg, top_n, F.col("total_qty_packs").desc(), F.col("product_name"))


def buyer_gst_paid(lines: DataFrame, buyer_name: str, regex: bool = False) -> DataFrame:
    """Tax paid by each matching buyer name (not pooled), largest first."""
    return (buyer_lines(lines, buyer_name, regex).groupBy("buyer_name")
            .agg(money_sum("taxable_amount").alias("taxable_amount"),
                 total_gst().alias("total_gst"),
                 money_sum("total_invoice_amt").alias("total_invoice"))
            .orderBy(F.col("total_gst").desc(), F.col("buyer_name")))


def all_supplier_scorecards(lines: DataFrame) -> DataFrame:
    """One overview row per supplier tax id over the whole data set."""
    return (lines.groupBy(party_id("supplier_gst_no").alias("gstin"))
            .agg(first_by_line("supplier_name").alias("supplier_name"),
                 F.count_distinct("supplier_name").alias("name_variants"),
                 F.count_distinct("invoice_no").alias("total_invoices"),
                 F.count(F.lit(1)).alias("total_line_items"),
                 money_sum("taxable_amount").alias("total_taxable_amount"),
                 total_gst().alias("total_gst_collected"),
                 money_sum("total_invoice_amt").alias("total_invoice_amount"),
                 F.min("invoice_date").alias("first_invoice_date"),
                 F.max("invoice_date").alias("last_invoice_date")))


def all_buyer_scorecards(lines: DataFrame) -> DataFrame:
    """One overview row per buyer (tax id, drug licence) over the whole data set."""
    sched = party_id("drug_schedule")
    return (lines.groupBy(party_id("buyer_gst_no").alias("gstin"), "buyer_dl_no")
            .agg(first_by_line("buyer_name").alias("buyer_name"),
                 F.count_distinct("invoice_no").alias("total_invoices"),
                 F.count(F.lit(1)).alias("total_products_purchased"),
                 money_sum("total_invoice_amt").alias("total_spend"),
                 sum0("qty_packs").alias("total_quantity_packs"),
                 F.count_distinct(F.when(sched != "", sched)).alias("schedules")))


def top_buyers_per_supplier(lines: DataFrame, top_n: int = 5) -> DataFrame:
    """Each supplier's largest buyers by spend with tax, ranked within the supplier.

    Lines are first reduced to one row per (supplier, buyer) with a partial
    aggregate, so the ranking window only sees pair totals, whose number per
    supplier is bounded by its distinct buyers rather than its lines.
    """
    pairs = (lines
             .select(party_id("supplier_gst_no").alias("supplier_gstin"),
                     party_id("buyer_gst_no").alias("buyer_gstin"), "total_invoice_amt")
             .filter((F.col("supplier_gstin") != "") & (F.col("buyer_gstin") != ""))
             .groupBy("supplier_gstin", "buyer_gstin")
             .agg(money_sum("total_invoice_amt").alias("spend")))
    w = Window.partitionBy("supplier_gstin").orderBy(F.col("spend").desc(), F.col("buyer_gstin"))
    return (pairs.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= top_n))


def buyer_purchase_intervals(lines: DataFrame) -> DataFrame:
    """Per buyer tax id: distinct invoice days, last day, mean and longest gap.

    Lines are reduced to distinct (buyer, day) pairs first, so each buyer's
    window holds at most one row per calendar day.
    """
    days = (lines.select(party_id("buyer_gst_no").alias("gstin"), "invoice_date")
            .filter((F.col("gstin") != "") & F.col("invoice_date").isNotNull())
            .distinct())
    w = Window.partitionBy("gstin").orderBy("invoice_date")
    gaps = days.withColumn("gap", F.datediff("invoice_date", F.lag("invoice_date").over(w)))
    return (gaps.groupBy("gstin")
            .agg(F.count(F.lit(1)).alias("invoice_days"),
                 F.max("invoice_date").alias("last_invoice_date"),
                 F.avg("gap").cast("double").alias("mean_gap_days"),
                 F.max("gap").cast("int").alias("max_gap_days")))


def party_name_variants(lines: DataFrame) -> DataFrame:
    """Per (side, tax id, name) where the tax id appears under two or more names."""
    sides = lines.select(
        F.explode(F.array(
            F.struct(F.lit("supplier").alias("side"), party_id("supplier_gst_no").alias("gstin"),
                     F.col("supplier_name").alias("name")),
            F.struct(F.lit("buyer").alias("side"), party_id("buyer_gst_no").alias("gstin"),
                     F.col("buyer_name").alias("name")))).alias("s")).select("s.*")
    per_name = (sides.filter(F.col("gstin") != "")
                .groupBy("side", "gstin", "name").agg(F.count(F.lit(1)).alias("lines")))
    w = Window.partitionBy("side", "gstin")
    return (per_name.withColumn("variants", F.count(F.lit(1)).over(w))
            .filter(F.col("variants") >= 2))


def free_goods_by_supplier(lines: DataFrame) -> DataFrame:
    """Free packs relative to billed packs per supplier tax id."""
    return (lines.groupBy(party_id("supplier_gst_no").alias("gstin"))
            .agg(sum0("qty_packs").alias("billed_packs"),
                 sum0("free_qty").alias("free_packs"),
                 F.count_if(F.col("free_qty") > 0).alias("lines_with_free"))
            .withColumn("free_ratio",
                        F.when(F.col("billed_packs") != 0,
                               F.col("free_packs").cast("double") / F.col("billed_packs"))))
