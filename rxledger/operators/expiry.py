"""Expiry monitoring.

``expiry_date`` is the first day of the expiry month, so a batch counts as
expired from the first day of that month. ``as_of`` defaults to today.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.functions.aggregates import money_sum, sum0
from rxledger.functions.text import match_text, name_key, party_id, strip_ws
from rxledger.schema import EXPIRY_COLUMNS


def as_of_column(as_of: dt.date | str | None) -> Column:
    """The check date as a literal, or today's date when none is given."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def _listing(lines: DataFrame, cond: Column) -> DataFrame:
    return lines.filter(cond).select(*EXPIRY_COLUMNS).orderBy("expiry_date", "line_id")


def _expiring(as_of: Column, days_ahead: int) -> Column:
    e = F.col("expiry_date")
    return (e > as_of) & (e <= F.date_add(as_of, days_ahead))


def _expired(as_of: Column) -> Column:
    return F.col("expiry_date") <= as_of


def expiring_soon(lines: DataFrame, days_ahead: int = 180,
                  as_of: dt.date | str | None = None) -> DataFrame:
    """Lines with as_of < expiry_date <= as_of + days_ahead, earliest expiry first."""
    return _listing(lines, _expiring(as_of_column(as_of), days_ahead))


def already_expired(lines: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Lines whose expiry month has begun on or before as_of, earliest expiry first."""
    return _listing(lines, _expired(as_of_column(as_of)))


def expiring_before(lines: DataFrame, before: dt.date | str | None = None) -> DataFrame:
    """Lines with expiry_date < before (today when None), earliest expiry first."""
    return _listing(lines, F.col("expiry_date") < as_of_column(before))


def expiry_counts(lines: DataFrame, days_ahead: int = 180,
                  as_of: dt.date | str | None = None) -> DataFrame:
    """One row: check and cutoff dates as text and the two line counts."""
    d = as_of_column(as_of)
    return lines.agg(
        F.date_format(d, "yyyy-MM-dd").alias("check_date"),
        F.date_format(F.date_add(d, days_ahead), "yyyy-MM-dd").alias("cutoff_date"),
        F.count_if(_expiring(d, days_ahead)).alias("expiring_soon_count"),
        F.count_if(_expired(d)).alias("already_expired_count"),
    )


def expiry_exposure_by_buyer(lines: DataFrame, as_of: dt.date | str | None = None,
                             days_ahead: int = 180) -> DataFrame:
    """Per buyer (tax id, licence): expired and expiring lines and packs, value at risk."""
    d = as_of_column(as_of)
    expired = _expired(d)
    expiring = _expiring(d, days_ahead)
    qty = F.coalesce(F.col("qty_packs"), F.lit(0))
    return (lines.filter(expired | expiring)
            .groupBy(party_id("buyer_gst_no").alias("gstin"), "buyer_dl_no")
            .agg(F.count_if(expired).alias("expired_lines"),
                 sum0(F.when(expired, qty)).alias("expired_packs"),
                 F.count_if(expiring).alias("expiring_lines"),
                 sum0(F.when(expiring, qty)).alias("expiring_packs"),
                 money_sum(F.when(expiring, F.col("taxable_amount"))).alias("expiring_value")))


def shelf_life_anomalies(lines: DataFrame) -> DataFrame:
    """One row per (line, issue) for implausible dates, from a single pass over the lines."""
    mfg, exp, inv = F.col("mfg_date"), F.col("expiry_date"), F.col("invoice_date")
    issues = F.array(
        F.when(mfg.isNotNull() & exp.isNotNull() & (exp <= mfg), F.lit("expiry_not_after_mfg")),
        F.when(inv.isNotNull() & exp.isNotNull() & (exp <= inv), F.lit("expired_at_sale")),
    )
    return (lines.select("line_id", "mfg_date", "expiry_date", "invoice_date",
                         F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("issue"))
            .select("line_id", "issue", "mfg_date", "expiry_date", "invoice_date"))


def batch_key(c: str | Column = "batch_no") -> Column:
    """A batch number as compared for recalls: surrounding white space removed, upper-cased."""
    return F.upper(strip_ws(c))


def _trace(lines: DataFrame) -> DataFrame:
    return (lines.groupBy("buyer_gst_no", "buyer_name")
            .agg(F.count(F.lit(1)).alias("lines"),
                 sum0(F.coalesce(F.col("qty_packs"), F.lit(0)) + F.coalesce(F.col("free_qty"), F.lit(0)))
                 .alias("packs"),
                 F.count_distinct("invoice_no").alias("invoices"),
                 F.min("invoice_date").alias("first_invoice_date"),
                 F.max("invoice_date").alias("last_invoice_date")))


def batch_trace(lines: DataFrame, batch_no: str, manufacturer: str | None = "") -> DataFrame:
    """Every buyer that received a batch, for a recall: lines, packs with free packs,
    invoices and the first and last invoice dates."""
    picked = lines.filter(batch_key() == F.lit(batch_no.strip().upper()))
    if manufacturer:
        picked = picked.filter(match_text("manufacturer_name", manufacturer))
    return _trace(picked)


def latest_batch_trace(lines: DataFrame) -> DataFrame:
    """``batch_trace`` for the batch on the most recently delivered line that names one.

    The batch is found by a one-row aggregate joined back as a broadcast, so the
    choice stays on the cluster.
    """
    latest = (lines.filter(batch_key() != "")
              .agg(F.max_by(batch_key(), F.col("line_id")).alias("_batch")))
    return _trace(lines.join(F.broadcast(latest), batch_key() == F.col("_batch")).drop("_batch"))


def relabelled_batches(lines: DataFrame) -> DataFrame:
    """Batches sold under several expiry dates: one row per date, with its lines, packs and suppliers.

    A batch is one product, maker and batch number, whatever their case and spacing; full stops
    in the maker's name do not matter either.
    """
    batch, supplier = ["product", "manufacturer", "batch"], party_id("supplier_gst_no")
    maker = F.replace(F.coalesce(name_key("manufacturer_name"), F.lit("")), F.lit("."), F.lit(""))
    packs = F.coalesce("qty_packs", F.lit(0)) + F.coalesce("free_qty", F.lit(0))
    sold = lines.filter(F.col("expiry_date").isNotNull()).select(
        F.coalesce(name_key("product_name"), F.lit("")).alias("product"), maker.alias("manufacturer"), party_id("batch_no").alias("batch"),
        "expiry_date", packs.alias("packs"), supplier.alias("supplier")).filter("batch != ''")
    dates = (sold.groupBy(*batch, "expiry_date", "supplier").agg(F.count("*").alias("lines"), F.sum("packs").alias("packs"))
             .groupBy(*batch, "expiry_date").agg(F.sum("lines").alias("lines"), F.sum("packs").alias("packs"),
                                                F.count_if(F.col("supplier") != "").alias("suppliers")))
    several = dates.groupBy(*batch).agg(F.count("*").alias("dates")).filter("dates > 1")
    return dates.join(several, batch, "left_semi")
