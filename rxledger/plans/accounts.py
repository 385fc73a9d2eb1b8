"""Jobs on what purchases cost and what is still owed: balances, statements, payments, credits and prices.

Besides the invoice lines they read ``supplier_payments``, ``credit_notes``, ``price_ceilings``,
``drug_catalog`` or ``trade_parties``. Re-sent invoices count in their current version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxledger.operators import accounts, catalog, conformed, expiry, handling, products
from rxledger.operators.deliveries import current_invoices
from rxledger.operators.tax import within_dates
from rxledger.plans.pipelines import CURRENT_INVOICE_LINES_SQL
from rxledger.sources.storage import fresh_work_dir, materialize
from rxledger.sources.tables import (
    CLEAN_LINES_SQL,
    clean_lines,
    read_credit_notes,
    read_drug_catalog,
    read_invoice_lines,
    read_price_ceilings,
    read_supplier_payments,
    read_trade_parties,
)
from rxledger.sqlref import count0, money, name_key, party_id


def _current(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_invoices(read_invoice_lines(spark, base_dir))


def mrp_ceiling_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines priced above the ceiling in force for their product on the invoice date."""
    return catalog.mrp_ceiling_check(read_invoice_lines(spark, base_dir), read_drug_catalog(spark, base_dir),
                                     read_price_ceilings(spark, base_dir))


def open_invoice_balances(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    """Invoices not settled on a date (default today), with what was billed, credited and paid."""
    return accounts.open_invoice_balances(_current(spark, base_dir), read_supplier_payments(spark, base_dir),
                                          read_credit_notes(spark, base_dir), as_of)


def conformed_purchase_lines(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the current lines with their product and party ids as the table analysts read, and returns it.

    With no ``out_dir`` the table goes to a fresh folder under the cluster's checkpoint root.
    """
    target = out_dir or fresh_work_dir(spark, "conformed_lines")
    conformed.conformed_lines(_current(spark, base_dir), read_drug_catalog(spark, base_dir), read_trade_parties(spark, base_dir)) \
        .write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def narcotic_order_monitoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buyers' monthly narcotic purchases against the mean of their earlier months."""
    return handling.narcotic_order_monitoring(clean_lines(_current(spark, base_dir)))


def supplier_payment_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days each supplier waits for its money."""
    return accounts.supplier_payment_terms(read_invoice_lines(spark, base_dir), read_supplier_payments(spark, base_dir))


def net_spend_after_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spend per supplier and product after credit notes."""
    return accounts.net_spend_after_returns(_current(spark, base_dir), read_credit_notes(spark, base_dir))


def supplier_cost_comparison(spark: SparkSession, base_dir: str, start_date: str | None = None,
                             end_date: str | None = None) -> DataFrame:
    """Cost per pack of each product by supplier, optionally within invoice date bounds."""
    lines = within_dates(clean_lines(_current(spark, base_dir)), start_date, end_date)
    return products.supplier_cost_comparison(lines, read_drug_catalog(spark, base_dir))


def settle_payments_on_account(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    """Payments that name no invoice, used up on the supplier's oldest open invoices."""
    balances = materialize(open_invoice_balances(spark, base_dir, as_of), "balances")
    return accounts.settle_payments_on_account(balances, read_supplier_payments(spark, base_dir), as_of)


def payments_booked_twice(spark: SparkSession, base_dir: str, days: int = 3) -> DataFrame:
    """Payments that repeat an equal one made a few days before."""
    return accounts.payments_booked_twice(read_supplier_payments(spark, base_dir), days)


def match_misspelled_products(spark: SparkSession, base_dir: str, max_distance: int = 3) -> DataFrame:
    """The likely catalog product for every spelling that the catalog lookup misses."""
    return catalog.match_misspelled_products(read_invoice_lines(spark, base_dir), read_drug_catalog(spark, base_dir), max_distance)


def supplier_account_statement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each supplier's monthly statement, from opening to closing balance."""
    return accounts.supplier_account_statement(_current(spark, base_dir), read_supplier_payments(spark, base_dir),
                                               read_credit_notes(spark, base_dir))


def credit_note_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credit notes that claim more than was bought or billed."""
    return accounts.credit_note_audit(_current(spark, base_dir), read_credit_notes(spark, base_dir))


def relabelled_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batches sold under more than one expiry date."""
    return expiry.relabelled_batches(clean_lines(_current(spark, base_dir)))


# Expected-result SQL (DuckDB) for the jobs above, over views named after the tables -------------

_WITH_CURRENT = f"WITH cur AS ({CURRENT_INVOICE_LINES_SQL}), lines AS ({CLEAN_LINES_SQL.replace('FROM invoice_lines', 'FROM cur')})"
_CATALOG = f"""SELECT {name_key('product_name')} AS pk, {name_key('manufacturer_name')} AS mk, min(product_code) AS product_code
FROM drug_catalog GROUP BY 1, 2"""
_OF_CATALOG = f"{name_key('l.product_name')} = k.pk AND {name_key('l.manufacturer_name')} = k.mk"
_PRODUCT = f"coalesce({name_key('product_name')}, '')"
_GSTIN = party_id("supplier_gst_no")
_PACKS = "coalesce(qty_packs, 0) + coalesce(free_qty, 0)"

LINES_ABOVE_CEILING_SQL = f"""
WITH lines AS ({CLEAN_LINES_SQL}), k AS ({_CATALOG}),
p AS (SELECT l.line_id, k.product_code, l.invoice_date, l.mrp_per_pack,
             (SELECT arg_max(c.ceiling_per_pack, (c.effective_from, c.ceiling_id)) FROM price_ceilings c
              WHERE c.product_code = k.product_code AND c.effective_from <= l.invoice_date) AS ceiling_per_pack
      FROM lines l JOIN k ON {_OF_CATALOG})
SELECT *, CAST(mrp_per_pack - ceiling_per_pack AS DECIMAL(28,2)) AS excess FROM p WHERE mrp_per_pack > ceiling_per_pack"""

OPEN_BALANCES_TODAY_SQL = _WITH_CURRENT + f""",
i AS (SELECT l.invoice_no, {party_id('l.supplier_gst_no')} AS gstin, arg_min(l.invoice_date, l.line_id) AS invoice_date,
             {money('l.total_invoice_amt')} AS billed
      FROM lines l JOIN cur USING (line_id) WHERE cur.invoice_no <> '' GROUP BY 1, 2),
b AS (SELECT *, (SELECT {money('credit_amount')} FROM credit_notes c
                 WHERE c.invoice_no = i.invoice_no AND {_GSTIN} = i.gstin AND issued_on <= current_date) AS credited,
             (SELECT {money('amount')} FROM supplier_payments p
                 WHERE p.invoice_no = i.invoice_no AND {_GSTIN} = i.gstin AND paid_on <= current_date) AS paid FROM i)
SELECT invoice_no, gstin, invoice_date, billed, credited, paid, CAST(billed - credited - paid AS DECIMAL(28,2)) AS balance,
       CAST(current_date - invoice_date AS INTEGER) AS age_days
FROM b WHERE billed - credited - paid <> 0 AND (invoice_date IS NULL OR invoice_date <= current_date)"""


def _party_sql(role: str) -> str:
    register = f"FROM trade_parties t WHERE t.role = '{role}' AND"
    return f"""coalesce((SELECT min(party_id) {register} {party_id('t.gstin')} <> '' AND {party_id('t.gstin')} = {party_id(f'l.{role}_gst_no')}),
                (SELECT min(party_id) {register} t.dl_no = l.{role}_dl_no)) AS {role}_party_id"""


CONFORMED_LINES_SQL = _WITH_CURRENT + f""", k AS ({_CATALOG})
SELECT l.line_id, l.invoice_no, d.invoice_date, d.expiry_date, {_party_sql('supplier')}, {_party_sql('buyer')}, k.product_code,
       CASE WHEN k.product_code IS NULL THEN l.drug_schedule ELSE c.drug_schedule END AS drug_schedule,
       l.qty_packs, l.free_qty, l.taxable_amount, l.total_invoice_amt
FROM cur l JOIN lines d USING (line_id) LEFT JOIN k ON {_OF_CATALOG} LEFT JOIN drug_catalog c ON c.product_code = k.product_code"""

NARCOTIC_MONTHS_SQL = _WITH_CURRENT + f""",
m AS (SELECT buyer_dl_no, CAST(date_trunc('month', invoice_date) AS DATE) AS month, CAST(sum({_PACKS}) AS BIGINT) AS packs
      FROM lines WHERE invoice_date IS NOT NULL AND upper(narcotic_schedule) = 'YES' GROUP BY 1, 2),
e AS (SELECT *, (SELECT sum(b.packs) / CAST(date_diff('month', min(b.month), m.month) AS DOUBLE)
                 FROM m b WHERE b.buyer_dl_no = m.buyer_dl_no AND b.month < m.month) AS earlier_mean FROM m)
SELECT *, CASE WHEN earlier_mean <> 0 THEN packs / earlier_mean END AS ratio FROM e"""

PAYMENT_TERMS_SQL = f"""
WITH lines AS (SELECT l.*, {_GSTIN} AS gstin FROM ({CLEAN_LINES_SQL}) l),
i AS (SELECT r.invoice_no, l.gstin, arg_min(l.invoice_date, l.line_id) AS invoice_date
      FROM lines l JOIN invoice_lines r USING (line_id) WHERE l.invoice_date IS NOT NULL AND r.invoice_no <> '' AND l.gstin <> '' GROUP BY 1, 2),
p AS (SELECT i.*, p.amount, p.paid_on - i.invoice_date AS days
      FROM supplier_payments p JOIN i ON p.invoice_no = i.invoice_no AND {party_id('p.supplier_gst_no')} = i.gstin
      WHERE p.paid_on IS NOT NULL AND p.amount IS NOT NULL)
SELECT gstin, count(*) AS payments, count(DISTINCT invoice_no) AS invoices, {money('amount')} AS paid_amount,
       CASE WHEN sum(amount) <> 0 THEN CAST(sum(amount * days) AS DOUBLE) / CAST(sum(amount) AS DOUBLE) END AS mean_days,
       CAST(max(days) AS INTEGER) AS longest_days
FROM p GROUP BY gstin"""

NET_SPEND_SQL = _WITH_CURRENT + f""",
b AS (SELECT {_GSTIN} AS gstin, {_PRODUCT} AS product, {count0('qty_packs')} AS packs, {money('total_invoice_amt')} AS spend FROM cur GROUP BY 1, 2),
c AS (SELECT {_GSTIN} AS gstin, {_PRODUCT} AS product, {count0('qty_returned')} AS packs, {money('credit_amount')} AS credited
      FROM credit_notes GROUP BY 1, 2)
SELECT gstin, product, coalesce(b.packs, 0) AS packs_bought, coalesce(c.packs, 0) AS packs_returned, coalesce(spend, 0) AS spend,
       coalesce(credited, 0) AS credited, CAST(coalesce(spend, 0) - coalesce(credited, 0) AS DECIMAL(28,2)) AS net_spend
FROM b FULL JOIN c USING (gstin, product)"""

SUPPLIER_COSTS_SQL = _WITH_CURRENT + f""", k AS ({_CATALOG}),
s AS (SELECT k.product_code, {party_id('l.supplier_gst_no')} AS gstin, CAST(sum({_PACKS}) AS BIGINT) AS packs, {money('taxable_amount')} AS spend
      FROM cur l JOIN k ON {_OF_CATALOG} WHERE qty_packs IS NOT NULL AND taxable_amount IS NOT NULL GROUP BY 1, 2),
u AS (SELECT *, CAST(spend AS DOUBLE) / packs AS unit_cost FROM s WHERE gstin <> '' AND packs > 0 AND spend > 0)
SELECT *, unit_cost / min(unit_cost) OVER (PARTITION BY product_code) AS cost_index FROM u"""

REPEATED_PAYMENTS_SQL = f"""
WITH p AS (SELECT payment_id, {_GSTIN} AS gstin, invoice_no, amount, paid_on, lag(payment_id) OVER w AS earlier_payment_id, lag(paid_on) OVER w AS earlier
           FROM supplier_payments WHERE paid_on IS NOT NULL AND amount IS NOT NULL AND invoice_no <> ''
           WINDOW w AS (PARTITION BY {_GSTIN}, invoice_no, amount ORDER BY paid_on, payment_id))
SELECT payment_id, earlier_payment_id, gstin, invoice_no, amount, CAST(paid_on - earlier AS INTEGER) AS days_apart
FROM p WHERE paid_on - earlier <= 3"""

MISSPELLED_PRODUCTS_SQL = f"""
WITH k AS ({_CATALOG}),
m AS (SELECT coalesce({name_key('l.product_name')}, '') AS product, coalesce({name_key('l.manufacturer_name')}, '') AS manufacturer, count(*) AS lines
      FROM invoice_lines l LEFT JOIN k ON {_OF_CATALOG} WHERE k.product_code IS NULL GROUP BY 1, 2),
d AS (SELECT m.*, k.product_code, levenshtein(product, pk) + levenshtein(manufacturer, mk) AS distance FROM m JOIN k
      ON regexp_replace(product, '[^0-9]', '', 'g') = regexp_replace(pk, '[^0-9]', '', 'g') AND abs(length(product) - length(pk)) <= 3)
SELECT m.*, b.product_code, CAST(b.distance AS INTEGER) AS distance FROM m LEFT JOIN (
  SELECT product, manufacturer, arg_min(product_code, (distance, product_code)) AS product_code, min(distance) AS distance
  FROM d WHERE distance <= 3 GROUP BY 1, 2) b USING (product, manufacturer)"""

ACCOUNT_STATEMENT_SQL = _WITH_CURRENT + f""",
e AS (SELECT {_GSTIN} AS gstin, coalesce(invoice_date, CAST(timezone('UTC', loaded_at) AS DATE)) AS day,
             total_invoice_amt AS billed, NULL AS credited, NULL AS paid FROM lines
      UNION ALL SELECT {_GSTIN}, issued_on, NULL, credit_amount, NULL FROM credit_notes
      UNION ALL SELECT {_GSTIN}, paid_on, NULL, NULL, amount FROM supplier_payments),
m AS (SELECT gstin, CAST(date_trunc('month', day) AS DATE) AS month, {money('billed')} AS billed, {money('credited')} AS credited, {money('paid')} AS paid
      FROM e GROUP BY 1, 2),
s AS (SELECT *, sum(billed - credited - paid) OVER (PARTITION BY gstin, month IS NULL ORDER BY month) AS closing FROM m)
SELECT gstin, month, CAST(closing - billed + credited + paid AS DECIMAL(28,2)) AS opening, billed, credited, paid,
       CAST(closing AS DECIMAL(28,2)) AS closing FROM s"""

EXCESSIVE_CREDITS_SQL = _WITH_CURRENT + f""",
c AS (SELECT {_GSTIN} AS gstin, coalesce(invoice_no, '') AS invoice_no, {_PRODUCT} AS product, coalesce(batch_no, '') AS batch_no,
             {count0('qty_returned')} AS packs_returned, {money('credit_amount')} AS credited FROM credit_notes GROUP BY 1, 2, 3, 4),
b AS (SELECT {_GSTIN} AS gstin, coalesce(invoice_no, '') AS invoice_no, {_PRODUCT} AS product, coalesce(batch_no, '') AS batch_no,
             count(*) AS lines, {count0(_PACKS)} AS packs_bought, {money('total_invoice_amt')} AS billed FROM cur GROUP BY 1, 2, 3, 4)
SELECT * FROM (SELECT gstin, invoice_no, product, batch_no, coalesce(lines, 0) AS lines, coalesce(packs_bought, 0) AS packs_bought, packs_returned,
                      coalesce(billed, 0) AS billed, credited FROM c LEFT JOIN b USING (gstin, invoice_no, product, batch_no))
WHERE packs_returned > packs_bought OR credited > billed"""

RELABELLED_BATCHES_SQL = _WITH_CURRENT + f""",
b AS (SELECT {_PRODUCT} AS product, replace(coalesce({name_key('manufacturer_name')}, ''), '.', '') AS manufacturer, {party_id('batch_no')} AS batch,
             expiry_date, count(*) AS lines, CAST(sum({_PACKS}) AS BIGINT) AS packs, count(DISTINCT nullif({_GSTIN}, '')) AS suppliers
      FROM lines WHERE expiry_date IS NOT NULL AND {party_id('batch_no')} <> '' GROUP BY 1, 2, 3, 4)
SELECT * FROM b QUALIFY count(*) OVER (PARTITION BY product, manufacturer, batch) > 1"""
