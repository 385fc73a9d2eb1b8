"""Product rankings and product-level reports."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxledger.functions.aggregates import mean_double, money_sum, sum0
from rxledger.functions.dates import month_start
from rxledger.functions.text import is_yes, match_text, name_key, party_id
from rxledger.operators.catalog import catalog_keys
from rxledger.operators.common import ranked_head, schedule_equals
from rxledger.operators.sequence import with_previous

RANK_METRICS = {
    "taxable_amount": "total_taxable_amount",
    "quantity": "total_qty_packs",
    "mrp": "avg_mrp",
}


def top_products(lines: DataFrame, rank_by: str = "taxable_amount", schedule: str | None = "",
                 top_n: int = 10) -> DataFrame:
    """Products with their manufacturer ranked by taxable amount, packs or mean MRP."""
    metric = RANK_METRICS.get((rank_by or "").lower(), "total_taxable_amount")
    src = lines.filter(schedule_equals(schedule)) if schedule else lines
    agg = (src.groupBy("product_name", "manufacturer_name")
           .agg(money_sum("taxable_amount").alias("total_taxable_amount"),
                sum0("qty_packs").alias("total_qty_packs"),
                mean_double("mrp_per_pack").alias("avg_mrp"),
                F.count_distinct("invoice_no").alias("invoices")))
    return ranked_head(agg, top_n, F.col(metric).desc_nulls_last(), F.col("product_name"),
                 F.col("manufacturer_name"))


def top_products_by_total_spend(lines: DataFrame, top_n: int = 5) -> DataFrame:
    """Products by spend including tax, manufacturers merged."""
    agg = lines.groupBy("product_name").agg(money_sum("total_invoice_amt").alias("total_spend"))
    return ranked_head(agg, top_n, F.col("total_spend").desc(), F.col("product_name"))


def top_suppliers_for_schedule(lines: DataFrame, schedule: str, top_n: int = 1) -> DataFrame:
    """Suppliers that sold the most packs of one drug schedule."""
    agg = (lines.filter(schedule_equals(schedule)).groupBy("supplier_name")
           .agg(sum0("qty_packs").alias("total_qty_packs"), F.count(F.lit(1)).alias("lines")))
    return ranked_head(agg, top_n, F.col("total_qty_packs").desc(), F.col("supplier_name"))


def avg_mrp_for_schedule(lines: DataFrame, schedule: str) -> DataFrame:
    """One row: the schedule's line count and unweighted mean MRP per pack."""
    return (lines.filter(schedule_equals(schedule))
            .agg(F.count(F.lit(1)).alias("lines"), mean_double("mrp_per_pack").alias("avg_mrp")))


def highest_discount_invoices(lines: DataFrame) -> DataFrame:
    """Every invoice holding a line at the highest discount, ties included.

    The maximum is a one-row global aggregate; joining it back is a broadcast of
    exactly one row, so its size is bounded whatever the data.
    """
    m = lines.agg(F.max("discount_pct").alias("m")).filter(F.col("m").isNotNull())
    at_max = lines.join(F.broadcast(m), F.col("discount_pct") == F.col("m"), "inner")
    return (at_max.groupBy("invoice_no")
            .agg(F.max("m").alias("discount_pct"), F.count(F.lit(1)).alias("lines_at_max")))


def manufacturer_lines_in_month(lines: DataFrame, manufacturer: str, year: int,
                                month: int, regex: bool = False) -> DataFrame:
    """One manufacturer's lines invoiced in a calendar month, in file order.

    The month is a half-open date range, which Parquet can use to skip row groups
    when the cleaned table is stored with typed dates.
    """
    start = dt.date(year, month, 1)
    end = dt.date(year + (month == 12), month % 12 + 1, 1)
    return (lines.filter(match_text("manufacturer_name", manufacturer or "", regex))
            .filter((F.col("invoice_date") >= F.lit(start)) & (F.col("invoice_date") < F.lit(end)))
            .orderBy("line_id"))


def manufacturer_monthly_spend(lines: DataFrame) -> DataFrame:
    """Per (manufacturer, invoice month): lines, packs, taxable amount, products, buyers."""
    buyer = party_id("buyer_gst_no")
    return (lines.filter(F.col("invoice_date").isNotNull())
            .groupBy(F.col("manufacturer_name").alias("manufacturer"),
                     month_start("invoice_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 sum0("qty_packs").alias("packs"),
                 money_sum("taxable_amount").alias("taxable_amount"),
                 F.count_distinct("product_name").alias("products"),
                 F.count_distinct(F.when(buyer != "", buyer)).alias("buyers")))


def supplier_share_by_schedule(lines: DataFrame) -> DataFrame:
    """Each supplier's share of the packs within each drug schedule.

    Schedule totals come from a window over the (schedule, supplier) totals, a
    few rows per supplier, after the lines were reduced by a partial aggregate.
    """
    pairs = (lines.select(party_id("drug_schedule").alias("schedule"),
                          party_id("supplier_gst_no").alias("supplier_gstin"), "qty_packs")
             .filter(F.col("schedule") != "")
             .groupBy("schedule", "supplier_gstin").agg(sum0("qty_packs").alias("packs")))
    total = F.sum("packs").over(Window.partitionBy("schedule"))
    return pairs.withColumn("share", F.when(total != 0, F.col("packs").cast("double") / total))


def narcotic_register_monthly(lines: DataFrame) -> DataFrame:
    """Monthly register of narcotic-flagged purchases per buyer licence and product."""
    return (lines.filter(is_yes("narcotic_schedule"))
            .groupBy("buyer_dl_no", "product_name", month_start("invoice_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 sum0(F.coalesce(F.col("qty_packs"), F.lit(0)) + F.coalesce(F.col("free_qty"), F.lit(0)))
                 .alias("packs"),
                 F.count_distinct("invoice_no").alias("invoices")))


def product_price_history(lines: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """One row each time a product's MRP differs from its previous line (by invoice date, line)."""
    dated = (lines.filter(F.col("invoice_date").isNotNull() & F.col("mrp_per_pack").isNotNull())
             .select("product_name", "manufacturer_name", "line_id", "invoice_date", "mrp_per_pack"))
    seq = with_previous(dated, ["product_name", "manufacturer_name"],
                        [F.col("invoice_date"), F.col("line_id")], ["mrp_per_pack"],
                        num_partitions=num_partitions)
    return (seq.filter(~F.col("prev_exists") | (F.col("prev_mrp_per_pack") != F.col("mrp_per_pack")))
            .select("product_name", "manufacturer_name", "line_id", "invoice_date", "mrp_per_pack",
                    F.col("prev_mrp_per_pack").alias("previous_mrp")))


def rate_outlier_lines(raw: DataFrame, high: float = 1.5, low: float = 0.5) -> DataFrame:
    """Lines whose purchase rate is above ``high`` or below ``low`` times the product's median.

    The median is the lower middle value (the ceil(n/2)-th smallest). It is found
    exactly from (product, rate) counts: the lines are first reduced to one row
    per distinct rate, and a running count over those rows locates the middle,
    so no task ever holds all lines of a popular product.
    """
    keys = ["product_name", "manufacturer_name"]
    rated = raw.filter(F.col("purchase_rate").isNotNull())
    counts = rated.groupBy(*keys, "purchase_rate").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys).orderBy("purchase_rate").rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("_c").over(Window.partitionBy(*keys))
    medians = (counts.withColumn("_cum", F.sum("_c").over(w)).withColumn("_n", total)
               .filter(F.col("_cum") >= F.ceil(F.col("_n") / 2))
               .groupBy(*keys).agg(F.min("purchase_rate").alias("median_rate")))
    # Null names form a group of their own, so the join back is null-safe.
    m = medians.select(*[F.col(k).alias(f"_m_{k}") for k in keys], "median_rate")
    cond = [F.col(k).eqNullSafe(F.col(f"_m_{k}")) for k in keys]
    j = rated.select("line_id", *keys, "purchase_rate").join(m, cond)
    hi = F.lit(decimal.Decimal(str(high)))
    lo = F.lit(decimal.Decimal(str(low)))
    return (j.filter((F.col("purchase_rate") > F.col("median_rate") * hi)
                     | (F.col("purchase_rate") < F.col("median_rate") * lo))
            .select("line_id", *keys, "purchase_rate", "median_rate"))


def rate_above_mrp(raw: DataFrame) -> DataFrame:
    """Lines bought at a purchase rate above the pack's maximum retail price.

    A wholesale rate above MRP cannot be recovered at retail and usually means a
    keying error in rate or MRP; ``excess`` is rate minus MRP per pack and
    ``excess_value`` that excess times the billed packs.
    """
    r, m = F.col("purchase_rate"), F.col("mrp_per_pack")
    return (raw.filter(r.isNotNull() & m.isNotNull() & (r > m))
            .select("line_id", "invoice_no", "supplier_gst_no", "product_name", "purchase_rate", "mrp_per_pack",
                    (r - m).cast("decimal(18,2)").alias("excess"),
                    ((r - m) * F.col("qty_packs")).cast("decimal(28,2)").alias("excess_value")))


def supplier_cost_comparison(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """What each supplier charges per pack of a product, discounts and free packs included.

    ``cost_index`` is 1 for the product's cheapest supplier. Lines without a product in the
    catalog, a supplier, a quantity or an amount are left out, and so are suppliers whose packs
    or spend do not add up to more than 0.
    """
    keys = catalog_keys(catalog).select("pk", "mk", "product_code")
    bought = (lines.filter(F.col("qty_packs").isNotNull() & F.col("taxable_amount").isNotNull())
              .select(name_key("product_name").alias("pk"), name_key("manufacturer_name").alias("mk"), party_id("supplier_gst_no").alias("gstin"),
                      (F.col("qty_packs") + F.coalesce("free_qty", F.lit(0))).alias("packs"), "taxable_amount").filter("gstin != ''")
              # Added up by name first, so that a popular product joins with few rows.
              .groupBy("pk", "mk", "gstin").agg(F.sum("packs").alias("packs"), F.sum("taxable_amount").alias("spend")))
    costs = (bought.join(keys, ["pk", "mk"]).groupBy("product_code", "gstin")
             .agg(F.sum("packs").alias("packs"), money_sum("spend").alias("spend")).filter("packs > 0 and spend > 0")
             .withColumn("unit_cost", F.col("spend").cast("double") / F.col("packs")))
    cheapest = F.min("unit_cost").over(Window.partitionBy("product_code"))
    return costs.withColumn("cost_index", F.col("unit_cost") / cheapest)
