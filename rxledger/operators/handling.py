"""Cold-chain and narcotic listings.

The listings follow the flag columns, not the drug schedule: a Schedule X line
flagged 'No' is not a narcotic line here. ``schedule_flag_mismatch`` reports
where the two disagree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxledger.functions.aggregates import sum0
from rxledger.functions.dates import month_start
from rxledger.functions.text import is_yes, is_yes_or_y, strip_ws
from rxledger.schema import HANDLING_COLUMNS


def cold_chain_items(lines: DataFrame) -> DataFrame:
    """Lines whose cold-chain flag upper-cased is 'YES', in file order."""
    return lines.filter(is_yes("cold_chain")).select(*HANDLING_COLUMNS).orderBy("line_id")


def narcotic_items(lines: DataFrame) -> DataFrame:
    """Lines whose narcotic flag upper-cased is 'YES', in file order."""
    return lines.filter(is_yes("narcotic_schedule")).select(*HANDLING_COLUMNS).orderBy("line_id")


def handling_counts(lines: DataFrame, cold_chain: bool = True, narcotic: bool = True) -> DataFrame:
    """One row of both counts from a single scan; a category switched off counts 0."""
    cc = F.count_if(is_yes("cold_chain")) if cold_chain else F.lit(0).cast("bigint")
    nc = F.count_if(is_yes("narcotic_schedule")) if narcotic else F.lit(0).cast("bigint")
    return lines.agg(cc.alias("cold_chain_count"), nc.alias("narcotic_count"))


def schedule_flag_mismatch(lines: DataFrame) -> DataFrame:
    """Lines where the narcotic flag and the schedule disagree."""
    is_x = F.upper(strip_ws("drug_schedule")) == F.lit("SCHEDULE X")
    flag = is_yes_or_y("narcotic_schedule")
    kind = (F.when(is_x & ~flag, F.lit("unflagged_x"))
            .when(flag & ~is_x, F.lit("flagged_other")))
    return (lines.select("line_id", "invoice_no", "product_name", "drug_schedule",
                         "narcotic_schedule", kind.alias("kind"))
            .filter(F.col("kind").isNotNull()))


def narcotic_order_monitoring(lines: DataFrame) -> DataFrame:
    """Each buyer's monthly packs of narcotic-flagged products against its own earlier months.

    ``earlier_mean`` is a mean over all calendar months since the buyer's first, so months
    without purchases pull it down. ``lines`` should hold invoices in their current version,
    or re-sent ones look like extra orders.
    """
    packs = F.coalesce("qty_packs", F.lit(0)) + F.coalesce("free_qty", F.lit(0))
    months = (lines.filter(is_yes("narcotic_schedule") & F.col("invoice_date").isNotNull())
              .groupBy("buyer_dl_no", month_start("invoice_date").alias("month")).agg(sum0(packs).alias("packs")))
    # One row per buyer and month, so a buyer's window stays small.
    earlier = Window.partitionBy("buyer_dl_no").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    since = F.months_between("month", F.min("month").over(earlier))
    return months.withColumn("earlier_mean", F.sum("packs").over(earlier) / since) \
        .withColumn("ratio", F.when(F.col("earlier_mean") != 0, F.col("packs") / F.col("earlier_mean")))
