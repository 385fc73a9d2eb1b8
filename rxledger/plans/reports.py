"""Report jobs over the cleaned purchase lines.

Parameters default to the broadest question: an empty name matches every
party, no date bound keeps every line, and no invoice list selects every invoice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.functions.dates import parse_iso_date
from rxledger.functions.text import blank_if_missing, match_text
from rxledger.operators import expiry, handling, parties, products, profile, search, tax
from rxledger.operators.common import SEARCH_SCOPES, check_limit, newest_first
from rxledger.operators.questions import answer_question
from rxledger.sources.records import read_records_json, to_records, write_records_json
from rxledger.sources.storage import fresh_work_dir
from rxledger.sources.tables import clean_lines, ingested_lines, purchase_lines, read_invoice_lines
from rxledger.sqlref import TOTAL_GST, WITH_LINES, count0, money, party_id


# Search and lookup -----------------------------------------------------------------

def _newest(spark: SparkSession, base_dir: str, matching: Callable[[DataFrame], DataFrame], max_results: int) -> DataFrame:
    """The newest of the matching lines. Raw lines are chosen on the columns that needs; only the chosen ones are cleaned in full."""
    check_limit(max_results, "max_results")
    ingested = ingested_lines(spark, base_dir)
    if ingested is not None:
        return newest_first(matching(ingested)).limit(max_results)
    tested = ["drug_schedule", *SEARCH_SCOPES["all"]]
    raw = read_invoice_lines(spark, base_dir).withColumns({c: blank_if_missing(c) for c in tested})
    chosen = matching(raw).orderBy(parse_iso_date("invoice_date").desc_nulls_last(), "line_id").limit(max_results)
    return clean_lines(chosen)


def search_lines(spark: SparkSession, base_dir: str, q: str = "", search_in: str = "all",
                 regex: bool = False, max_results: int = 20) -> DataFrame:
    """Lines whose names contain ``q``, newest invoices first."""
    return _newest(spark, base_dir, lambda lines: search.search_matches(lines, q, search_in, regex), max_results)


def search_counts(spark: SparkSession, base_dir: str, q: str = "", search_in: str = "all",
                  regex: bool = False, max_results: int = 20) -> DataFrame:
    """Matches of a name search before and after its limit."""
    return search.search_counts(purchase_lines(spark, base_dir), q, search_in, regex, max_results)


def _lines_of(spark: SparkSession, base_dir: str, invoice_numbers: str) -> DataFrame:
    """Lines that may be of the listed invoices: the list is tested where the table is scanned."""
    return purchase_lines(spark, base_dir, F.col("invoice_no").isin(search.parse_invoice_list(invoice_numbers)))


def invoice_line_lookup(spark: SparkSession, base_dir: str,
                        invoice_numbers: str | None = None) -> DataFrame:
    """Lines of the listed invoices in file order; with no list, every invoice."""
    if invoice_numbers is None:
        # Sort the raw rows, then clean: cleaning commutes with the order and
        # then runs once, after the shuffle, in parallel over the sorted ranges.
        return clean_lines(read_invoice_lines(spark, base_dir).orderBy("line_id"))
    return search.invoice_line_lookup(_lines_of(spark, base_dir, invoice_numbers), invoice_numbers)


def invoice_summary(spark: SparkSession, base_dir: str,
                    invoice_numbers: str | None = None) -> DataFrame:
    """Summary per listed invoice; with no list, the register of every invoice."""
    if invoice_numbers is None:
        return search.invoice_summary_all(purchase_lines(spark, base_dir))
    return search.invoice_summary(_lines_of(spark, base_dir, invoice_numbers), invoice_numbers)


def schedule_lines(spark: SparkSession, base_dir: str, schedule: str = "Schedule H",
                   supplier_name: str = "", max_results: int = 50, regex: bool = False) -> DataFrame:
    """Lines of one schedule, newest invoices first."""
    return _newest(spark, base_dir, lambda lines: search.schedule_matches(lines, schedule, supplier_name, regex), max_results)


def schedule_counts(spark: SparkSession, base_dir: str, schedule: str = "Schedule H",
                    supplier_name: str = "", max_results: int = 50, regex: bool = False) -> DataFrame:
    """Lines of one schedule before and after the limit."""
    return search.schedule_counts(purchase_lines(spark, base_dir), schedule, supplier_name, max_results, regex)


# Expiry ---------------------------------------------------------------------------

def expiring_soon(spark: SparkSession, base_dir: str, days_ahead: int = 180,
                  as_of: dt.date | str | None = None) -> DataFrame:
    """Batches expiring after as_of and within days_ahead of it."""
    return expiry.expiring_soon(purchase_lines(spark, base_dir), days_ahead, as_of)


def already_expired(spark: SparkSession, base_dir: str,
                    as_of: dt.date | str | None = None) -> DataFrame:
    """Batches whose expiry month has begun by as_of."""
    return expiry.already_expired(purchase_lines(spark, base_dir), as_of)


def expiry_counts(spark: SparkSession, base_dir: str, days_ahead: int = 180,
                  as_of: dt.date | str | None = None) -> DataFrame:
    """Counts of expired and expiring lines."""
    return expiry.expiry_counts(purchase_lines(spark, base_dir), days_ahead, as_of)


def expiring_before(spark: SparkSession, base_dir: str,
                    before: dt.date | str | None = None) -> DataFrame:
    """Batches expiring before a date (today when none is given)."""
    return expiry.expiring_before(purchase_lines(spark, base_dir), before)


def expiry_exposure_by_buyer(spark: SparkSession, base_dir: str,
                             as_of: dt.date | str | None = None, days_ahead: int = 180) -> DataFrame:
    """Per buyer, expired and expiring stock as of a date."""
    return expiry.expiry_exposure_by_buyer(purchase_lines(spark, base_dir), as_of, days_ahead)


def shelf_life_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines with implausible manufacture, expiry or invoice dates."""
    return expiry.shelf_life_anomalies(purchase_lines(spark, base_dir))


# Suppliers and buyers -------------------------------------------------------------

def supplier_overview(spark: SparkSession, base_dir: str, supplier_name: str = "", regex: bool = False) -> DataFrame:
    """Pooled summary of suppliers whose name contains the text."""
    return parties.supplier_overview(purchase_lines(spark, base_dir), supplier_name, regex)


def supplier_top_products(spark: SparkSession, base_dir: str, supplier_name: str = "",
                          top_n: int = 10, regex: bool = False) -> DataFrame:
    """Top products of matching suppliers by taxable amount."""
    return parties.supplier_top_products(purchase_lines(spark, base_dir), supplier_name, top_n, regex)


def supplier_invoices(spark: SparkSession, base_dir: str, supplier_name: str = "", regex: bool = False) -> DataFrame:
    """Invoices of matching suppliers."""
    return parties.supplier_invoices(purchase_lines(spark, base_dir), supplier_name, regex)


def buyer_overview(spark: SparkSession, base_dir: str, buyer_name: str = "", regex: bool = False) -> DataFrame:
    """Pooled summary of buyers whose name contains the text."""
    return parties.buyer_overview(purchase_lines(spark, base_dir), buyer_name, regex)


def buyer_schedule_mix(spark: SparkSession, base_dir: str, buyer_name: str = "", regex: bool = False) -> DataFrame:
    """Lines per drug schedule for matching buyers."""
    return parties.buyer_schedule_mix(purchase_lines(spark, base_dir), buyer_name, regex)


def buyer_top_products(spark: SparkSession, base_dir: str, buyer_name: str = "",
                       top_n: int = 10, regex: bool = False) -> DataFrame:
    """Top products of matching buyers by packs."""
    return parties.buyer_top_products(purchase_lines(spark, base_dir), buyer_name, top_n, regex)


def buyer_gst_paid(spark: SparkSession, base_dir: str, buyer_name: str = "", regex: bool = False) -> DataFrame:
    """GST paid per matching buyer name."""
    return parties.buyer_gst_paid(purchase_lines(spark, base_dir), buyer_name, regex)


def all_supplier_scorecards(spark: SparkSession, base_dir: str) -> DataFrame:
    """One overview row per supplier tax id."""
    return parties.all_supplier_scorecards(purchase_lines(spark, base_dir))


def all_buyer_scorecards(spark: SparkSession, base_dir: str) -> DataFrame:
    """One overview row per buyer tax id and licence."""
    return parties.all_buyer_scorecards(purchase_lines(spark, base_dir))


def top_buyers_per_supplier(spark: SparkSession, base_dir: str, top_n: int = 5) -> DataFrame:
    """Each supplier's largest buyers by spend."""
    return parties.top_buyers_per_supplier(purchase_lines(spark, base_dir), top_n)


def buyer_purchase_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchase regularity per buyer tax id."""
    return parties.buyer_purchase_intervals(purchase_lines(spark, base_dir))


def party_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names each tax id appears under, where there is more than one."""
    return parties.party_name_variants(purchase_lines(spark, base_dir))


def free_goods_by_supplier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Free packs relative to billed packs per supplier."""
    return parties.free_goods_by_supplier(purchase_lines(spark, base_dir))


# Products -------------------------------------------------------------------------

def top_products(spark: SparkSession, base_dir: str, rank_by: str = "taxable_amount",
                 schedule: str = "", top_n: int = 10) -> DataFrame:
    """Products ranked by taxable amount, packs or mean MRP."""
    return products.top_products(purchase_lines(spark, base_dir), rank_by, schedule, top_n)


def top_products_by_total_spend(spark: SparkSession, base_dir: str, top_n: int = 5) -> DataFrame:
    """Products ranked by spend including tax."""
    return products.top_products_by_total_spend(purchase_lines(spark, base_dir), top_n)


def top_suppliers_for_schedule(spark: SparkSession, base_dir: str, schedule: str = "Schedule H",
                               top_n: int = 1) -> DataFrame:
    """Suppliers that sold the most packs of a schedule."""
    return products.top_suppliers_for_schedule(purchase_lines(spark, base_dir), schedule, top_n)


def avg_mrp_for_schedule(spark: SparkSession, base_dir: str, schedule: str = "Schedule H") -> DataFrame:
    """Mean MRP per pack of a schedule's lines."""
    return products.avg_mrp_for_schedule(purchase_lines(spark, base_dir), schedule)


def highest_discount_invoices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invoices holding a line at the highest discount."""
    return products.highest_discount_invoices(purchase_lines(spark, base_dir))


def manufacturer_lines_in_month(spark: SparkSession, base_dir: str, manufacturer: str = "",
                                year: int | None = None, month: int | None = None, regex: bool = False) -> DataFrame:
    """A manufacturer's lines invoiced in one calendar month, in file order.

    With no year and month given, the month of the latest invoice date is used;
    it is found by a one-row aggregate joined back as a broadcast, without
    bringing anything to the driver. The rows are selected and sorted on the two
    columns the choice needs, and only the chosen rows are cleaned in full.
    """
    raw = read_invoice_lines(spark, base_dir)
    inv_date = parse_iso_date("invoice_date")
    maker = match_text(blank_if_missing("manufacturer_name"), manufacturer or "", regex)
    if year is not None and month is not None:
        start = dt.date(year, month, 1)
        end = dt.date(year + (month == 12), month % 12 + 1, 1)
        chosen = raw.filter(maker & (inv_date >= F.lit(start)) & (inv_date < F.lit(end)))
    else:
        latest = raw.agg(F.trunc(F.max(inv_date), "month").alias("_m"))
        chosen = (raw.filter(maker)
                  .join(F.broadcast(latest), F.trunc(inv_date, "month") == F.col("_m")).drop("_m"))
    return clean_lines(chosen.orderBy("line_id"))


def manufacturer_monthly_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly purchases per manufacturer."""
    return products.manufacturer_monthly_spend(purchase_lines(spark, base_dir))


def supplier_share_by_schedule(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each supplier's share of the packs of each schedule."""
    return products.supplier_share_by_schedule(purchase_lines(spark, base_dir))


def narcotic_register_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly register of narcotic-flagged purchases."""
    return products.narcotic_register_monthly(purchase_lines(spark, base_dir))


# Tax ------------------------------------------------------------------------------

def _dated_lines(spark: SparkSession, base_dir: str, start_date: str | None, end_date: str | None) -> DataFrame:
    """Lines that may be within date bounds: ISO dates sort as text, so the scan can test the bounds."""
    date, bounds = F.col("invoice_date"), F.lit(True)
    if start_date:
        bounds = bounds & (date >= F.lit(str(start_date)))
    if end_date:
        bounds = bounds & (date <= F.lit(str(end_date)))
    return purchase_lines(spark, base_dir, bounds)


def gst_breakdown(spark: SparkSession, base_dir: str, group_by: str = "invoice",
                  start_date: str | None = None, end_date: str | None = None) -> DataFrame:
    """Tax per invoice, supplier or buyer within optional dates."""
    return tax.gst_breakdown(_dated_lines(spark, base_dir, start_date, end_date), group_by, start_date, end_date)


def gst_totals(spark: SparkSession, base_dir: str, start_date: str | None = None,
               end_date: str | None = None) -> DataFrame:
    """Tax totals within optional dates."""
    return tax.gst_totals(_dated_lines(spark, base_dir, start_date, end_date), start_date, end_date)


def gst_rollup_supplier_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tax per supplier and month with subtotals and a grand total."""
    return tax.gst_rollup_supplier_month(purchase_lines(spark, base_dir))


# Handling -------------------------------------------------------------------------

def cold_chain_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cold-chain lines."""
    return handling.cold_chain_items(purchase_lines(spark, base_dir))


def narcotic_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Narcotic-flagged lines."""
    return handling.narcotic_items(purchase_lines(spark, base_dir))


def handling_counts(spark: SparkSession, base_dir: str, cold_chain: bool = True,
                    narcotic: bool = True) -> DataFrame:
    """Counts of cold-chain and narcotic lines."""
    return handling.handling_counts(purchase_lines(spark, base_dir), cold_chain, narcotic)


def schedule_flag_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines whose narcotic flag and schedule disagree."""
    return handling.schedule_flag_mismatch(purchase_lines(spark, base_dir))


# Profile and export ---------------------------------------------------------------

def dataset_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count, columns and invoice date range."""
    return profile.dataset_profile(purchase_lines(spark, base_dir))


def distinct_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct suppliers, buyers, products and schedules with first appearance."""
    return profile.distinct_values(purchase_lines(spark, base_dir))


def export_records(spark: SparkSession, base_dir: str, max_rows: int | None = 100,
                   out_dir: str | None = None) -> DataFrame:
    """Writes the first lines in file order as JSON records, dates as text, and returns what was written.

    With no ``out_dir`` the records go to a fresh folder under the cluster's checkpoint root.

    The limit is taken on the raw rows before cleaning and formatting, which
    only then touch ``max_rows`` rows.
    """
    raw = read_invoice_lines(spark, base_dir)
    if max_rows is not None:
        if max_rows < 0:
            raise ValueError(f"max_rows must not be negative, got {max_rows}")
        raw = raw.orderBy("line_id").limit(max_rows)
    records, target = to_records(clean_lines(raw), None), out_dir or fresh_work_dir(spark, "records")
    write_records_json(records, target)
    return read_records_json(spark, target, records.schema).orderBy("line_id")


# Expected-result SQL (DuckDB) for the jobs above at their default parameters -------------------
# Each statement runs over views named after the tables and states what the job
# returns, written independently of the DataFrame code so tests can compare the two.

_EXPIRY_COLS = "product_name, manufacturer_name, batch_no, expiry_date, qty_packs, buyer_name, invoice_no, line_id"
_HANDLING_COLS = ("line_id, invoice_no, invoice_date, product_name, manufacturer_name, drug_schedule, "
                  "batch_no, expiry_date, qty_packs, supplier_name, buyer_name, cold_chain, narcotic_schedule")
_NEWEST = "ORDER BY invoice_date DESC NULLS LAST, line_id"
_FIRST_DATE = "arg_min(invoice_date, line_id) FILTER (WHERE invoice_date IS NOT NULL)"

NEWEST_LINES_SQL = WITH_LINES + f"SELECT * FROM lines {_NEWEST} LIMIT 20"

ALL_LINES_COUNT_SQL = WITH_LINES + (
    "SELECT CAST(count(*) AS BIGINT) AS total_matches, CAST(least(count(*), 20) AS BIGINT) AS returned FROM lines")

ALL_LINES_IN_FILE_ORDER_SQL = WITH_LINES + "SELECT * FROM lines ORDER BY line_id"

INVOICE_REGISTER_SQL = WITH_LINES + f"""
SELECT invoice_no, arg_min(supplier_name, line_id) AS supplier, arg_min(buyer_name, line_id) AS buyer,
       {_FIRST_DATE} AS invoice_date, CAST(count(*) AS BIGINT) AS line_items,
       {money('taxable_amount')} AS total_taxable, {money('cgst_amt')} AS total_cgst,
       {TOTAL_GST} AS total_gst, {money('total_invoice_amt')} AS total_invoice_amt
FROM lines GROUP BY invoice_no ORDER BY invoice_no"""

SCHEDULE_H_NEWEST_SQL = WITH_LINES + f"SELECT * FROM lines WHERE lower(drug_schedule) = 'schedule h' {_NEWEST} LIMIT 50"

SCHEDULE_H_COUNTS_SQL = WITH_LINES + (
    "SELECT CAST(count(*) AS BIGINT) AS total_records, CAST(least(count(*), 50) AS BIGINT) AS returned "
    "FROM lines WHERE lower(drug_schedule) = 'schedule h'")

EXPIRING_IN_180_DAYS_SQL = WITH_LINES + (
    f"SELECT {_EXPIRY_COLS} FROM lines WHERE expiry_date > current_date AND expiry_date <= current_date + 180 "
    "ORDER BY expiry_date, line_id")

EXPIRED_BY_TODAY_SQL = WITH_LINES + (
    f"SELECT {_EXPIRY_COLS} FROM lines WHERE expiry_date <= current_date ORDER BY expiry_date, line_id")

EXPIRY_COUNTS_TODAY_SQL = WITH_LINES + """
SELECT strftime(current_date, '%Y-%m-%d') AS check_date, strftime(current_date + 180, '%Y-%m-%d') AS cutoff_date,
       CAST(count_if(expiry_date > current_date AND expiry_date <= current_date + 180) AS BIGINT) AS expiring_soon_count,
       CAST(count_if(expiry_date <= current_date) AS BIGINT) AS already_expired_count
FROM lines"""

EXPIRING_BEFORE_TODAY_SQL = WITH_LINES + (
    f"SELECT {_EXPIRY_COLS} FROM lines WHERE expiry_date < current_date ORDER BY expiry_date, line_id")

EXPIRY_EXPOSURE_TODAY_SQL = WITH_LINES + f"""
SELECT {party_id('buyer_gst_no')} AS gstin, buyer_dl_no,
       CAST(count_if(expiry_date <= current_date) AS BIGINT) AS expired_lines,
       {count0("CASE WHEN expiry_date <= current_date THEN coalesce(qty_packs, 0) END")} AS expired_packs,
       CAST(count_if(expiry_date > current_date AND expiry_date <= current_date + 180) AS BIGINT) AS expiring_lines,
       {count0("CASE WHEN expiry_date > current_date AND expiry_date <= current_date + 180 THEN coalesce(qty_packs, 0) END")} AS expiring_packs,
       {money("CASE WHEN expiry_date > current_date AND expiry_date <= current_date + 180 THEN taxable_amount END")} AS expiring_value
FROM lines WHERE expiry_date <= current_date + 180
GROUP BY 1, 2"""

SHELF_LIFE_ANOMALIES_SQL = WITH_LINES + """
SELECT line_id, 'expiry_not_after_mfg' AS issue, mfg_date, expiry_date, invoice_date FROM lines
WHERE mfg_date IS NOT NULL AND expiry_date IS NOT NULL AND expiry_date <= mfg_date
UNION ALL
SELECT line_id, 'expired_at_sale', mfg_date, expiry_date, invoice_date FROM lines
WHERE invoice_date IS NOT NULL AND expiry_date IS NOT NULL AND expiry_date <= invoice_date"""

ALL_SUPPLIERS_POOLED_SQL = WITH_LINES + f"""
SELECT arg_min(supplier_name, line_id) AS supplier_name, arg_min(supplier_gst_no, line_id) AS supplier_gst,
       CAST(count(DISTINCT supplier_name) AS BIGINT) AS matched_parties,
       CAST(count(DISTINCT invoice_no) AS BIGINT) AS total_invoices, CAST(count(*) AS BIGINT) AS total_line_items,
       {money('taxable_amount')} AS total_taxable_amount, {TOTAL_GST} AS total_gst_collected,
       {money('total_invoice_amt')} AS total_invoice_amount
FROM lines HAVING count(*) > 0"""

TOP_PRODUCTS_BY_TAXABLE_SQL = WITH_LINES + f"""
SELECT product_name, {money('taxable_amount')} AS total_taxable_amount FROM lines GROUP BY product_name
ORDER BY total_taxable_amount DESC, product_name LIMIT 10"""

ALL_SUPPLIER_INVOICES_SQL = WITH_LINES + f"""
SELECT invoice_no, {_FIRST_DATE} AS date, arg_min(buyer_name, line_id) AS buyer,
       CAST(count(*) AS BIGINT) AS items, {money('total_invoice_amt')} AS total_amt
FROM lines GROUP BY invoice_no ORDER BY invoice_no"""

ALL_BUYERS_POOLED_SQL = WITH_LINES + f"""
SELECT arg_min(buyer_name, line_id) AS buyer_name, arg_min(buyer_gst_no, line_id) AS buyer_gst,
       CAST(count(DISTINCT buyer_name) AS BIGINT) AS matched_parties,
       CAST(count(DISTINCT invoice_no) AS BIGINT) AS total_invoices,
       CAST(count(*) AS BIGINT) AS total_products_purchased, {money('total_invoice_amt')} AS total_spend,
       {count0('qty_packs')} AS total_quantity_packs
FROM lines HAVING count(*) > 0"""

SCHEDULE_MIX_SQL = WITH_LINES + """
SELECT drug_schedule, CAST(count(*) AS BIGINT) AS line_count FROM lines GROUP BY drug_schedule
ORDER BY line_count DESC, drug_schedule"""

TOP_PRODUCTS_BY_PACKS_SQL = WITH_LINES + f"""
SELECT product_name, {count0('qty_packs')} AS total_qty_packs FROM lines GROUP BY product_name
ORDER BY total_qty_packs DESC, product_name LIMIT 10"""

GST_PAID_PER_BUYER_SQL = WITH_LINES + f"""
SELECT buyer_name, {money('taxable_amount')} AS taxable_amount, {TOTAL_GST} AS total_gst,
       {money('total_invoice_amt')} AS total_invoice
FROM lines GROUP BY buyer_name ORDER BY total_gst DESC, buyer_name"""

SUPPLIER_SCORECARDS_SQL = WITH_LINES + f"""
SELECT {party_id('supplier_gst_no')} AS gstin, arg_min(supplier_name, line_id) AS supplier_name,
       CAST(count(DISTINCT supplier_name) AS BIGINT) AS name_variants,
       CAST(count(DISTINCT invoice_no) AS BIGINT) AS total_invoices, CAST(count(*) AS BIGINT) AS total_line_items,
       {money('taxable_amount')} AS total_taxable_amount, {TOTAL_GST} AS total_gst_collected,
       {money('total_invoice_amt')} AS total_invoice_amount,
       min(invoice_date) AS first_invoice_date, max(invoice_date) AS last_invoice_date
FROM lines GROUP BY 1"""

BUYER_SCORECARDS_SQL = WITH_LINES + f"""
SELECT {party_id('buyer_gst_no')} AS gstin, buyer_dl_no, arg_min(buyer_name, line_id) AS buyer_name,
       CAST(count(DISTINCT invoice_no) AS BIGINT) AS total_invoices,
       CAST(count(*) AS BIGINT) AS total_products_purchased, {money('total_invoice_amt')} AS total_spend,
       {count0('qty_packs')} AS total_quantity_packs,
       CAST(count(DISTINCT nullif({party_id('drug_schedule')}, '')) AS BIGINT) AS schedules
FROM lines GROUP BY 1, 2"""

TOP_5_BUYERS_PER_SUPPLIER_SQL = WITH_LINES + f"""
SELECT supplier_gstin, buyer_gstin, spend, rank FROM (
  SELECT supplier_gstin, buyer_gstin, spend,
         CAST(row_number() OVER (PARTITION BY supplier_gstin ORDER BY spend DESC, buyer_gstin) AS INTEGER) AS rank
  FROM (SELECT {party_id('supplier_gst_no')} AS supplier_gstin, {party_id('buyer_gst_no')} AS buyer_gstin,
               {money('total_invoice_amt')} AS spend
        FROM lines WHERE {party_id('supplier_gst_no')} <> '' AND {party_id('buyer_gst_no')} <> '' GROUP BY 1, 2))
WHERE rank <= 5"""

BUYER_INTERVALS_SQL = WITH_LINES + f"""
SELECT gstin, CAST(count(*) AS BIGINT) AS invoice_days, max(invoice_date) AS last_invoice_date,
       CAST(avg(gap) AS DOUBLE) AS mean_gap_days, CAST(max(gap) AS INTEGER) AS max_gap_days
FROM (SELECT gstin, invoice_date, date_diff('day', lag(invoice_date) OVER (PARTITION BY gstin ORDER BY invoice_date),
             invoice_date) AS gap
      FROM (SELECT DISTINCT {party_id('buyer_gst_no')} AS gstin, invoice_date FROM lines
            WHERE invoice_date IS NOT NULL AND {party_id('buyer_gst_no')} <> ''))
GROUP BY gstin"""

NAME_VARIANTS_SQL = WITH_LINES + f"""
SELECT side, gstin, name, lines, variants FROM (
  SELECT side, gstin, name, CAST(count(*) AS BIGINT) AS lines,
         CAST(count(*) OVER (PARTITION BY side, gstin) AS BIGINT) AS variants
  FROM (SELECT 'supplier' AS side, {party_id('supplier_gst_no')} AS gstin, supplier_name AS name FROM lines
        UNION ALL
        SELECT 'buyer', {party_id('buyer_gst_no')}, buyer_name FROM lines)
  WHERE gstin <> '' GROUP BY side, gstin, name)
WHERE variants >= 2"""

FREE_GOODS_SQL = WITH_LINES + f"""
SELECT gstin, billed_packs, free_packs, lines_with_free,
       CASE WHEN billed_packs <> 0 THEN CAST(free_packs AS DOUBLE) / billed_packs END AS free_ratio
FROM (SELECT {party_id('supplier_gst_no')} AS gstin, {count0('qty_packs')} AS billed_packs,
             {count0('free_qty')} AS free_packs, CAST(count_if(free_qty > 0) AS BIGINT) AS lines_with_free
      FROM lines GROUP BY 1)"""

TOP_PRODUCTS_SQL = WITH_LINES + f"""
SELECT product_name, manufacturer_name, {money('taxable_amount')} AS total_taxable_amount,
       {count0('qty_packs')} AS total_qty_packs,
       CAST(sum(mrp_per_pack) AS DOUBLE) / count(mrp_per_pack) AS avg_mrp,
       CAST(count(DISTINCT invoice_no) AS BIGINT) AS invoices
FROM lines GROUP BY product_name, manufacturer_name
ORDER BY total_taxable_amount DESC NULLS LAST, product_name, manufacturer_name LIMIT 10"""

TOP_PRODUCTS_BY_SPEND_SQL = WITH_LINES + f"""
SELECT product_name, {money('total_invoice_amt')} AS total_spend FROM lines GROUP BY product_name
ORDER BY total_spend DESC, product_name LIMIT 5"""

TOP_SCHEDULE_H_SUPPLIER_SQL = WITH_LINES + f"""
SELECT supplier_name, {count0('qty_packs')} AS total_qty_packs, CAST(count(*) AS BIGINT) AS lines
FROM lines WHERE lower(drug_schedule) = 'schedule h' GROUP BY supplier_name
ORDER BY total_qty_packs DESC, supplier_name LIMIT 1"""

SCHEDULE_H_MEAN_MRP_SQL = WITH_LINES + """
SELECT CAST(count(*) AS BIGINT) AS lines, CAST(sum(mrp_per_pack) AS DOUBLE) / count(mrp_per_pack) AS avg_mrp
FROM lines WHERE lower(drug_schedule) = 'schedule h'"""

HIGHEST_DISCOUNT_INVOICES_SQL = WITH_LINES + """
SELECT invoice_no, max(discount_pct) AS discount_pct, CAST(count(*) AS BIGINT) AS lines_at_max
FROM lines WHERE discount_pct = (SELECT max(discount_pct) FROM lines) GROUP BY invoice_no"""

LATEST_MONTH_LINES_SQL = WITH_LINES + """
SELECT * FROM lines
WHERE date_trunc('month', invoice_date) = (SELECT date_trunc('month', max(invoice_date)) FROM lines)
ORDER BY line_id"""

MANUFACTURER_MONTHS_SQL = WITH_LINES + f"""
SELECT manufacturer_name AS manufacturer, CAST(date_trunc('month', invoice_date) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS lines, {count0('qty_packs')} AS packs, {money('taxable_amount')} AS taxable_amount,
       CAST(count(DISTINCT product_name) AS BIGINT) AS products,
       CAST(count(DISTINCT nullif({party_id('buyer_gst_no')}, '')) AS BIGINT) AS buyers
FROM lines WHERE invoice_date IS NOT NULL GROUP BY 1, 2"""

SUPPLIER_SCHEDULE_SHARE_SQL = WITH_LINES + f"""
SELECT schedule, supplier_gstin, packs,
       CASE WHEN sum(packs) OVER (PARTITION BY schedule) <> 0
            THEN CAST(packs AS DOUBLE) / sum(packs) OVER (PARTITION BY schedule) END AS share
FROM (SELECT {party_id('drug_schedule')} AS schedule, {party_id('supplier_gst_no')} AS supplier_gstin,
             {count0('qty_packs')} AS packs
      FROM lines WHERE {party_id('drug_schedule')} <> '' GROUP BY 1, 2)"""

NARCOTIC_REGISTER_SQL = WITH_LINES + f"""
SELECT buyer_dl_no, product_name, CAST(date_trunc('month', invoice_date) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS lines, {count0('coalesce(qty_packs, 0) + coalesce(free_qty, 0)')} AS packs,
       CAST(count(DISTINCT invoice_no) AS BIGINT) AS invoices
FROM lines WHERE upper(narcotic_schedule) = 'YES' GROUP BY 1, 2, 3"""

GST_BY_INVOICE_SQL = WITH_LINES + f"""
SELECT invoice_no AS group_key, {money('taxable_amount')} AS taxable_amount, {money('cgst_amt')} AS cgst_amount,
       {money('sgst_amt')} AS sgst_amount, {money('igst_amt')} AS igst_amount,
       {money('total_invoice_amt')} AS total_invoice, {TOTAL_GST} AS total_gst
FROM lines GROUP BY invoice_no ORDER BY total_invoice DESC, group_key"""

GST_GRAND_TOTALS_SQL = WITH_LINES + f"""
SELECT {money('taxable_amount')} AS total_taxable, {money('cgst_amt')} AS total_cgst, {money('sgst_amt')} AS total_sgst,
       {money('igst_amt')} AS total_igst, {TOTAL_GST} AS total_gst, {money('total_invoice_amt')} AS grand_total_inv
FROM lines"""

GST_ROLLUP_SQL = WITH_LINES + f"""
SELECT CASE grouping(gstin, month) WHEN 0 THEN 'month' WHEN 1 THEN 'supplier' ELSE 'total' END AS level,
       gstin, month, CAST(count(*) AS BIGINT) AS lines, {money('taxable_amount')} AS taxable_amount,
       {money('cgst_amt')} AS cgst_amount, {money('sgst_amt')} AS sgst_amount, {money('igst_amt')} AS igst_amount,
       {money('total_invoice_amt')} AS total_invoice
FROM (SELECT {party_id('supplier_gst_no')} AS gstin, CAST(date_trunc('month', invoice_date) AS DATE) AS month, *
      EXCLUDE (invoice_date) FROM lines WHERE invoice_date IS NOT NULL)
GROUP BY ROLLUP (gstin, month)"""

COLD_CHAIN_LINES_SQL = WITH_LINES + f"SELECT {_HANDLING_COLS} FROM lines WHERE upper(cold_chain) = 'YES' ORDER BY line_id"

NARCOTIC_FLAG_LINES_SQL = WITH_LINES + (
    f"SELECT {_HANDLING_COLS} FROM lines WHERE upper(narcotic_schedule) = 'YES' ORDER BY line_id")

HANDLING_COUNTS_SQL = WITH_LINES + """
SELECT CAST(count_if(upper(cold_chain) = 'YES') AS BIGINT) AS cold_chain_count,
       CAST(count_if(upper(narcotic_schedule) = 'YES') AS BIGINT) AS narcotic_count FROM lines"""

SCHEDULE_FLAG_MISMATCH_SQL = WITH_LINES + """
SELECT line_id, invoice_no, product_name, drug_schedule, narcotic_schedule,
       CASE WHEN x AND NOT flag THEN 'unflagged_x' ELSE 'flagged_other' END AS kind
FROM (SELECT *, upper(regexp_replace(drug_schedule, '^[\\s\\x{00A0}]+|[\\s\\x{00A0}]+$', '', 'g')) = 'SCHEDULE X' AS x,
             upper(regexp_replace(narcotic_schedule, '^[\\s\\x{00A0}]+|[\\s\\x{00A0}]+$', '', 'g')) IN ('YES', 'Y') AS flag
      FROM lines)
WHERE (x AND NOT flag) OR (flag AND NOT x)"""

PROFILE_SQL = WITH_LINES + """
SELECT CAST(count(*) AS BIGINT) AS total_rows,
       'invoice_no,invoice_date,supplier_name,supplier_dl_no,supplier_gst_no,buyer_name,buyer_dl_no,buyer_gst_no,product_name,manufacturer_name,hsn_code,drug_schedule,batch_no,mfg_date,expiry_date,pack_size,qty_packs,free_qty,mrp_per_pack,purchase_rate,discount_pct,taxable_amount,gst_pct,cgst_pct,cgst_amt,sgst_pct,sgst_amt,igst_pct,igst_amt,total_invoice_amt,po_no,cold_chain,narcotic_schedule,remarks' AS columns,
       min(invoice_date) AS date_from, max(invoice_date) AS date_to
FROM lines"""

DISTINCT_VALUES_SQL = WITH_LINES + """
SELECT dimension, value, min(line_id) AS first_line_id FROM (
  SELECT 'supplier' AS dimension, supplier_name AS value, line_id FROM lines
  UNION ALL SELECT 'buyer', buyer_name, line_id FROM lines
  UNION ALL SELECT 'product', product_name, line_id FROM lines
  UNION ALL SELECT 'schedule', drug_schedule, line_id FROM lines)
GROUP BY dimension, value"""

FIRST_100_RECORDS_SQL = WITH_LINES + """
SELECT * REPLACE (coalesce(strftime(invoice_date, '%Y-%m-%d'), '') AS invoice_date,
                  coalesce(strftime(mfg_date, '%Y-%m-%d'), '') AS mfg_date,
                  coalesce(strftime(expiry_date, '%Y-%m-%d'), '') AS expiry_date)
FROM lines ORDER BY line_id LIMIT 100"""


def rate_outlier_lines(spark: SparkSession, base_dir: str, high: float = 1.5, low: float = 0.5) -> DataFrame:
    """Lines whose purchase rate is far from the product's median rate."""
    return products.rate_outlier_lines(read_invoice_lines(spark, base_dir), high, low)


def product_price_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """MRP changes per product and manufacturer over invoice time."""
    return products.product_price_history(purchase_lines(spark, base_dir))


RATE_OUTLIERS_SQL = """
WITH r AS (SELECT line_id, product_name, manufacturer_name, purchase_rate FROM invoice_lines
           WHERE purchase_rate IS NOT NULL),
o AS (SELECT product_name, manufacturer_name, purchase_rate,
             row_number() OVER (PARTITION BY product_name, manufacturer_name ORDER BY purchase_rate) AS k,
             count(*) OVER (PARTITION BY product_name, manufacturer_name) AS n FROM r),
m AS (SELECT product_name, manufacturer_name, purchase_rate AS median_rate FROM o WHERE k = CAST(ceil(n / 2.0) AS BIGINT))
SELECT r.line_id, r.product_name, r.manufacturer_name, r.purchase_rate, m.median_rate
FROM r JOIN m ON r.product_name IS NOT DISTINCT FROM m.product_name
             AND r.manufacturer_name IS NOT DISTINCT FROM m.manufacturer_name
WHERE r.purchase_rate > m.median_rate * 1.5 OR r.purchase_rate < m.median_rate * 0.5"""

PRICE_CHANGES_SQL = WITH_LINES + """
SELECT product_name, manufacturer_name, line_id, invoice_date, mrp_per_pack, previous_mrp FROM (
  SELECT *, lag(mrp_per_pack) OVER w AS previous_mrp, row_number() OVER w AS k
  FROM lines WHERE invoice_date IS NOT NULL AND mrp_per_pack IS NOT NULL
  WINDOW w AS (PARTITION BY product_name, manufacturer_name ORDER BY invoice_date, line_id))
WHERE k = 1 OR mrp_per_pack <> previous_mrp"""


def natural_language_answer(spark: SparkSession, base_dir: str,
                            question: str = "Which supplier sold the most Schedule H drugs?") -> DataFrame:
    """A prose answer to a question of one of the documented forms."""
    return answer_question(purchase_lines(spark, base_dir), question)


def batch_trace(spark: SparkSession, base_dir: str, batch_no: str | None = None,
                manufacturer: str = "") -> DataFrame:
    """Buyers that received a batch; with no batch given, the most recently delivered one."""
    lines = purchase_lines(spark, base_dir)
    if batch_no is None:
        return expiry.latest_batch_trace(lines)
    return expiry.batch_trace(lines, batch_no, manufacturer)


LATEST_BATCH_TRACE_SQL = WITH_LINES + """,
b AS (SELECT *, upper(regexp_replace(batch_no, '^[\\s\\x{00A0}]+|[\\s\\x{00A0}]+$', '', 'g')) AS bk FROM lines)
SELECT buyer_gst_no, buyer_name, CAST(count(*) AS BIGINT) AS lines,
       CAST(coalesce(sum(coalesce(qty_packs, 0) + coalesce(free_qty, 0)), 0) AS BIGINT) AS packs,
       CAST(count(DISTINCT invoice_no) AS BIGINT) AS invoices,
       min(invoice_date) AS first_invoice_date, max(invoice_date) AS last_invoice_date
FROM b WHERE bk = (SELECT arg_max(bk, line_id) FROM b WHERE bk <> '')
GROUP BY buyer_gst_no, buyer_name"""
