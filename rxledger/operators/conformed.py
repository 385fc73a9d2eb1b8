"""Invoice lines tied to the product master and the party register."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.functions.dates import parse_iso_date, parse_month_year
from rxledger.functions.text import name_key, party_id
from rxledger.operators.catalog import catalog_keys


def with_party(lines: DataFrame, parties: DataFrame, role: str) -> DataFrame:
    """Adds ``<role>_party_id``: the register's id of the line's supplier or buyer.

    The party is looked up by its tax id, and only if none matches by its licence. Of parties
    registered twice the smallest id is taken, so every line stays one line.
    """
    registered = parties.filter(F.col("role") == role)
    by_tax_id = registered.groupBy(party_id("gstin").alias("_tax_id")).agg(F.min("party_id").alias("_by_tax_id")).filter("_tax_id != ''")
    by_licence = registered.groupBy(F.col("dl_no").alias("_licence")).agg(F.min("party_id").alias("_by_licence"))
    return (lines.join(by_tax_id, party_id(f"{role}_gst_no") == F.col("_tax_id"), "left")
            .join(by_licence, F.col(f"{role}_dl_no") == F.col("_licence"), "left")
            .select(*lines.columns, F.coalesce("_by_tax_id", "_by_licence").alias(f"{role}_party_id")))


def conformed_lines(current: DataFrame, catalog: DataFrame, parties: DataFrame) -> DataFrame:
    """Current raw lines with dates, party ids, product code and the catalog's drug schedule.

    Lines of products that the catalog lacks keep the schedule they were delivered with.
    """
    products = catalog_keys(catalog).select("pk", "mk", "product_code", F.col("drug_schedule").alias("catalog_schedule"))
    lines = current.select(
        "line_id", "invoice_no", parse_iso_date("invoice_date").alias("invoice_date"), parse_month_year("expiry_date").alias("expiry_date"),
        "supplier_gst_no", "supplier_dl_no", "buyer_gst_no", "buyer_dl_no", "drug_schedule", "qty_packs", "free_qty",
        "taxable_amount", "total_invoice_amt", name_key("product_name").alias("pk"), name_key("manufacturer_name").alias("mk"))
    known = with_party(with_party(lines, parties, "supplier"), parties, "buyer").join(products, ["pk", "mk"], "left")
    schedule = F.when(F.col("product_code").isNotNull(), F.col("catalog_schedule")).otherwise(F.col("drug_schedule"))
    return known.select("line_id", "invoice_no", "invoice_date", "expiry_date", "supplier_party_id", "buyer_party_id", "product_code",
                        schedule.alias("drug_schedule"), "qty_packs", "free_qty", "taxable_amount", "total_invoice_amt")
