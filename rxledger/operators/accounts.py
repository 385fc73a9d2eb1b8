"""What is owed to suppliers: invoices, credit notes and payments brought together.

The three tables have different rows for the same invoice, supplier or product, and each
may hold keys that the others lack. Their rows are therefore never joined to each other:
they become entries of one ledger, with an amount in the column of their kind, and are
added up by key. So no amount is counted twice, and none is lost.

Invoices count in their current version (``operators.deliveries.current_invoices``). A supplier
is known by its tax id, trimmed and upper-cased, with null as ''.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxledger.functions.aggregates import first_non_null_by_line, money_sum, sum0
from rxledger.functions.dates import month_start, parse_iso_date, utc_date
from rxledger.functions.text import name_key, party_id
from rxledger.operators.expiry import as_of_column
from rxledger.operators.sequence import with_previous, with_running
from rxledger.schema import MONEY_SUM

GSTIN = "supplier_gst_no"


def _ledger(*parts: tuple[DataFrame, dict[str, Column]]) -> DataFrame:
    """The named columns of several tables under each other; a table has nulls in the columns of others."""
    entries = [df.select(*[c.alias(name) for name, c in columns.items()]) for df, columns in parts]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), entries)


def _has_invoice_no() -> Column:
    return F.col("invoice_no").isNotNull() & (F.col("invoice_no") != "")


def open_invoice_balances(current: DataFrame, payments: DataFrame, credits: DataFrame,
                          as_of: dt.date | str | None = None) -> DataFrame:
    """Every invoice not settled on a date (today by default): billed, credited, paid, the balance and its age.

    ``current`` holds the current raw invoice lines. Credits and payments count up to ``as_of``
    and invoices dated later are left out; undated invoices stay, with a null age. A negative
    balance means overpaid.
    """
    as_of = as_of_column(as_of)
    key = {"invoice_no": F.col("invoice_no"), "gstin": party_id(GSTIN)}
    ledger = _ledger(
        (current.filter(_has_invoice_no()), key | {"line_id": F.col("line_id"), "date": parse_iso_date("invoice_date"),
                                                  "billed": F.col("total_invoice_amt")}),
        (credits.filter(_has_invoice_no() & (F.col("issued_on") <= as_of)), key | {"credited": F.col("credit_amount")}),
        (payments.filter(_has_invoice_no() & (F.col("paid_on") <= as_of)), key | {"paid": F.col("amount")}),
    )
    sums = ledger.groupBy("invoice_no", "gstin").agg(
        F.count("line_id").alias("lines"), first_non_null_by_line("date").alias("invoice_date"),
        *[money_sum(a).alias(a) for a in ("billed", "credited", "paid")])
    balance = (F.col("billed") - F.col("credited") - F.col("paid")).cast(MONEY_SUM)
    return (sums.withColumn("balance", balance)
            .filter((F.col("lines") > 0) & (F.col("balance") != 0) & F.coalesce(F.col("invoice_date") <= as_of, F.lit(True)))
            .select("invoice_no", "gstin", "invoice_date", "billed", "credited", "paid", "balance",
                    F.datediff(as_of, "invoice_date").alias("age_days")))


def supplier_account_statement(current: DataFrame, payments: DataFrame, credits: DataFrame) -> DataFrame:
    """Monthly statement per supplier: opening balance, billed, credited, paid and closing balance.

    An invoice line without a date is booked in the month it was loaded. Undated payments are
    shown in a row of their own, with a null month, that opens at 0 and is carried nowhere.
    """
    booked = F.coalesce(parse_iso_date("invoice_date"), utc_date("loaded_at"))
    ledger = _ledger(
        (current, {"gstin": party_id(GSTIN), "month": month_start(booked), "billed": F.col("total_invoice_amt")}),
        (credits, {"gstin": party_id(GSTIN), "month": month_start("issued_on"), "credited": F.col("credit_amount")}),
        (payments, {"gstin": party_id(GSTIN), "month": month_start("paid_on"), "paid": F.col("amount")}),
    )
    months = ledger.groupBy("gstin", "month").agg(*[money_sum(a).alias(a) for a in ("billed", "credited", "paid")])
    # A supplier has one row a month here, so its window stays small.
    dated = Window.partitionBy("gstin", F.col("month").isNull()).orderBy("month")
    change = F.col("billed") - F.col("credited") - F.col("paid")
    closing = F.sum(change).over(dated.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast(MONEY_SUM)
    return months.withColumn("closing", closing).select(
        "gstin", "month", (F.col("closing") - change).cast(MONEY_SUM).alias("opening"), "billed", "credited", "paid", "closing")


def supplier_payment_terms(raw: DataFrame, payments: DataFrame) -> DataFrame:
    """How long suppliers wait for their money, in days from invoice to payment.

    Days are negative for advances, and their mean is weighted by amount. Payments count if
    they have a date and an amount and name an invoice with a date; part payments count each.
    """
    key = ["invoice_no", "gstin"]
    named = _has_invoice_no() & (F.col("gstin") != "")
    invoices = (raw.select("line_id", "invoice_no", party_id(GSTIN).alias("gstin"), parse_iso_date("invoice_date").alias("date"))
                .filter(named & F.col("date").isNotNull())
                .groupBy(*key).agg(F.min_by("date", "line_id").alias("date")))
    # Payments of an invoice are added up by day first, so invoices join to few rows.
    paid = (payments.select("invoice_no", party_id(GSTIN).alias("gstin"), "paid_on", "amount")
            .filter(named & F.col("paid_on").isNotNull() & F.col("amount").isNotNull())
            .groupBy(*key, "paid_on").agg(F.count("*").alias("payments"), money_sum("amount").alias("amount")))
    days = F.datediff("paid_on", "date")
    per_invoice = paid.join(invoices, key).groupBy(*key).agg(
        F.sum("payments").alias("payments"), F.sum("amount").alias("amount"),
        F.sum(F.col("amount") * days).alias("amount_days"), F.max(days).alias("longest"))
    amount = money_sum("amount")
    return per_invoice.groupBy("gstin").agg(
        F.sum("payments").alias("payments"), F.count("*").alias("invoices"), amount.alias("paid_amount"),
        F.when(amount != 0, F.sum("amount_days").cast("double") / amount.cast("double")).alias("mean_days"),
        F.max("longest").alias("longest_days"))


def net_spend_after_returns(current: DataFrame, credits: DataFrame) -> DataFrame:
    """Spend per supplier and product less its credit notes; either may be missing."""
    key = {"gstin": party_id(GSTIN), "product": F.coalesce(name_key("product_name"), F.lit(""))}
    ledger = _ledger(
        (current, key | {"bought": F.col("qty_packs"), "spend": F.col("total_invoice_amt")}),
        (credits, key | {"returned": F.col("qty_returned"), "credited": F.col("credit_amount")}),
    )
    return ledger.groupBy("gstin", "product").agg(
        sum0("bought").alias("packs_bought"), sum0("returned").alias("packs_returned"),
        money_sum("spend").alias("spend"), money_sum("credited").alias("credited")) \
        .withColumn("net_spend", (F.col("spend") - F.col("credited")).cast(MONEY_SUM))


def credit_note_audit(current: DataFrame, credits: DataFrame) -> DataFrame:
    """Credit notes that together return more packs or claim more money than their invoice line.

    They are judged per supplier, invoice, product and batch. Claims without a line were
    bought and billed at 0.
    """
    text = {c: F.coalesce(F.col(c), F.lit("")) for c in ("invoice_no", "batch_no")}
    key = {"gstin": party_id(GSTIN), "invoice_no": text["invoice_no"],
           "product": F.coalesce(name_key("product_name"), F.lit("")), "batch_no": text["batch_no"]}
    packs = F.coalesce("qty_packs", F.lit(0)) + F.coalesce("free_qty", F.lit(0))
    ledger = _ledger(
        (current, key | {"line_id": F.col("line_id"), "bought": packs, "billed": F.col("total_invoice_amt")}),
        (credits, key | {"credit_id": F.col("credit_id"), "returned": F.col("qty_returned"), "credited": F.col("credit_amount")}),
    )
    claims = ledger.groupBy(*key).agg(
        F.count("credit_id").alias("notes"), F.count("line_id").alias("lines"),
        sum0("bought").alias("packs_bought"), sum0("returned").alias("packs_returned"),
        money_sum("billed").alias("billed"), money_sum("credited").alias("credited"))
    excess = (F.col("packs_returned") > F.col("packs_bought")) | (F.col("credited") > F.col("billed"))
    return claims.filter((F.col("notes") > 0) & excess).drop("notes")


def payments_booked_twice(payments: DataFrame, days: int = 3) -> DataFrame:
    """Payments made at most ``days`` days after an equal one for the same invoice.

    Equal means the same supplier, invoice and amount; the mode does not matter. Payments
    without a date, an amount or an invoice are left out.
    """
    alike = ["gstin", "invoice_no", "amount"]
    rows = (payments.filter(_has_invoice_no() & F.col("paid_on").isNotNull() & F.col("amount").isNotNull())
            .select("payment_id", party_id(GSTIN).alias("gstin"), "invoice_no", "amount", "paid_on"))
    before = with_previous(rows, alike, [F.col("paid_on"), F.col("payment_id")], ["payment_id", "paid_on"])
    apart = F.datediff("paid_on", "prev_paid_on")
    return before.filter(F.col("prev_exists") & (apart <= days)).select(
        "payment_id", F.col("prev_payment_id").alias("earlier_payment_id"), *alike, apart.alias("days_apart"))


def settle_payments_on_account(balances: DataFrame, payments: DataFrame,
                               as_of: dt.date | str | None = None) -> DataFrame:
    """Payments that name no invoice, used up on the supplier's open invoices, oldest first.

    ``balances`` are those of ``open_invoice_balances`` at ``as_of``. Payments are taken by date and
    payment_id, invoices by date (undated last) and number. There is one row per payment and
    invoice it settles in full or in part, and one with a null invoice_no for what is left of a payment.

    Laid end to end, a supplier's balances and its payments cut the same line of rupees into
    stretches, and a payment settles the invoices whose stretch it overlaps. Every overlap begins
    where one of the two begins, so it is found by looking, at each beginning, at the latest
    invoice and the latest payment: one sorted pass, whatever their numbers.
    """
    def stretches(df: DataFrame, order: list[Column], amount: str) -> DataFrame:
        run = with_running(df, ["gstin"], order, {"upto": (F.sum, amount)})
        return run.withColumns({"upto": F.col("upto").cast(MONEY_SUM), "at": (F.col("upto") - F.col(amount)).cast(MONEY_SUM)})

    undated = F.col("invoice_date").isNull()
    owed = stretches(balances.filter("balance > 0").select("gstin", "invoice_no", "invoice_date", "balance"),
                     [undated, F.col("invoice_date"), F.col("invoice_no")], "balance")
    paid = stretches(payments.filter(~F.coalesce(_has_invoice_no(), F.lit(False)) & (F.col("amount") > 0)
                                     & (F.col("paid_on") <= as_of_column(as_of)))
                     .select("payment_id", party_id(GSTIN).alias("gstin"), "paid_on", "amount"),
                     [F.col("paid_on"), F.col("payment_id")], "amount")
    starts = (owed.select("gstin", "at", F.struct("at", "upto", "invoice_no").alias("invoice"))
              .unionByName(paid.select("gstin", "at", F.struct("at", "upto", "payment_id").alias("payment")), allowMissingColumns=True))
    latest = with_running(starts, ["gstin"], [F.col("at"), F.col("payment.payment_id"), F.col("invoice.upto")],
                          {"owing": (F.max, "invoice"), "paying": (F.max, "payment")})
    settled = latest.select("gstin", F.col("paying.payment_id").alias("payment_id"), F.col("owing.invoice_no").alias("invoice_no"),
                            (F.least("owing.upto", "paying.upto") - F.col("at")).cast(MONEY_SUM).alias("settled"))
    total = balances.filter("balance > 0").groupBy("gstin").agg(money_sum("balance").alias("total"))
    left = paid.join(total, "gstin", "left").select(
        "payment_id", "gstin", F.lit(None).cast("string").alias("invoice_no"),
        (F.col("upto") - F.greatest("at", F.coalesce("total", F.lit(0)))).cast(MONEY_SUM).alias("settled"))
    return settled.filter(F.col("payment_id").isNotNull() & F.col("invoice_no").isNotNull()) \
        .select("payment_id", "gstin", "invoice_no", "settled").unionByName(left).filter("settled > 0")
