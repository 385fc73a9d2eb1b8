"""Balances, payments, ceilings and product matches on hand-made rows and against plain re-computations."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rxledger.operators import accounts, conformed, handling
from rxledger.operators.deliveries import current_invoices
from rxledger.operators.sequence import with_running
from rxledger.schema import RAW_LINE_SCHEMA
from rxledger.sources.tables import clean_lines

PAYMENTS = "payment_id long, paid_on date, supplier_gst_no string, invoice_no string, amount decimal(18,2), mode string"
CREDITS = ("credit_id long, issued_on date, supplier_gst_no string, invoice_no string, product_name string, batch_no string, "
           "qty_returned long, credit_amount decimal(18,2), reason string")
CATALOG = ("product_code long, product_name string, manufacturer_name string, drug_schedule string, cold_chain boolean, "
           "narcotic boolean, mrp_per_pack decimal(18,2), gst_pct decimal(5,2)")
S = "27AAAAA0000A1Z5"


def day(text):
    return dt.date.fromisoformat(text) if text else None


def lines(spark, *rows):
    """Invoice lines with the given columns; the others are null."""
    base = {"src_file": "a.csv", "loaded_at": dt.datetime(2024, 6, 1)}
    full = [{"line_id": n, **base, **r} for n, r in enumerate(rows)]
    return spark.createDataFrame([tuple(r.get(c) for c in RAW_LINE_SCHEMA.names) for r in full], RAW_LINE_SCHEMA)


def products(spark, *names):
    return spark.createDataFrame([(n, p, m, "Schedule H", False, False, Decimal(10), Decimal(12)) for n, (p, m) in enumerate(names)], CATALOG)


def test_balances_count_each_amount_once_and_stop_at_the_date(spark):
    def line(no, date, amount, **other):
        return {"invoice_no": no, "invoice_date": date, "supplier_gst_no": S, "total_invoice_amt": Decimal(amount)} | other

    raw = lines(spark, line("A", "2024-05-01", 60, src_file="old.csv"), line("A", "2024-05-01", 50), line("A", None, 50, supplier_gst_no=f" {S.lower()}"),
                line("settled", "2024-05-01", 10), line("over", "2024-05-01", 10), line("undated", "x", 5), line("later", "2024-06-02", 5),
                line(None, "2024-05-01", 7), line("", "2024-05-01", 7))
    credits = [("A", "2024-05-20", 10), ("A", "2024-06-02", 10), ("settled", "2024-05-20", 4), ("no such invoice", "2024-05-20", 4)]
    paid = [("A", "2024-05-10", 20), ("A", "2024-05-11", 20), ("A", None, 1), ("A", "2024-06-02", 1), ("settled", "2024-05-10", 6), ("over", "2024-04-30", 12)]
    got = accounts.open_invoice_balances(
        current_invoices(raw), spark.createDataFrame([(n, day(d), f"{S.lower()} ", i, Decimal(a), "upi") for n, (i, d, a) in enumerate(paid)], PAYMENTS),
        spark.createDataFrame([(n, day(d), S, i, None, None, 1, Decimal(a), "expiry") for n, (i, d, a) in enumerate(credits)], CREDITS), "2024-06-01")
    assert {r.invoice_no: (*map(int, (r.billed, r.credited, r.paid, r.balance)), r.age_days) for r in got.collect()} == {
        "A": (100, 10, 40, 50, 31), "over": (10, 0, 12, -2, 31), "undated": (5, 0, 0, 5, None)}


@pytest.mark.parametrize("seed", [1, 2])
def test_payments_on_account_settle_the_oldest_invoices_first(spark, seed):
    rng = random.Random(seed)
    as_of = dt.date(2024, 6, 1)
    owed = [(rng.choice("ABBBBB"), f"I{n}", rng.choice([None, as_of - dt.timedelta(rng.randint(0, 60))]), Decimal(rng.randint(-20, 90)) + Decimal("0.5"))
            for n in range(120)]
    paid = [(n, as_of - dt.timedelta(rng.randint(-5, 60)), rng.choice("ABBBC"), rng.choice([None, "", "I1"]), Decimal(rng.randint(0, 150)), "upi") for n in range(60)]
    expected = []
    for gstin in "ABC":
        rest = [[i, b] for g, i, d, b in sorted(owed, key=lambda r: (r[2] is None, r[2] or as_of, r[1])) if g == gstin and b > 0]
        for payment_id, on, g, invoice_no, amount, _ in sorted(paid, key=lambda r: (r[1], r[0])):
            if g == gstin and not invoice_no and on <= as_of and amount > 0:
                while amount and rest:
                    used = min(amount, rest[0][1])
                    expected.append((payment_id, gstin, rest[0][0], used))
                    amount, rest[0][1] = amount - used, rest[0][1] - used
                    if not rest[0][1]:
                        rest.pop(0)
                if amount:
                    expected.append((payment_id, gstin, None, amount))
    balances = spark.createDataFrame([(i, g, d, b) for g, i, d, b in owed], "invoice_no string, gstin string, invoice_date date, balance decimal(28,2)")
    got = accounts.settle_payments_on_account(balances, spark.createDataFrame(paid, PAYMENTS), as_of)
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(str((p, g, i, u.quantize(Decimal("0.01")))) for p, g, i, u in expected)


def test_running_totals_of_a_hot_key_spread_over_partitions(spark):
    rng = random.Random(3)
    rows = [(None if n % 50 == 0 else "hot" if n % 10 else str(n % 7), n, rng.choice([None, rng.randint(-9, 9)])) for n in range(2000)]
    df = spark.createDataFrame(rows, "k string, at long, v long").repartition(5)
    got = with_running(df, ["k"], [F.col("at")], {"total": (F.sum, "v"), "most": (F.max, "v")}, num_partitions=6)
    seen = defaultdict(list)
    expected = set()
    for k, at, v in rows:
        seen[k] += [] if v is None else [v]
        expected.add((k, at, v, sum(seen[k]) if seen[k] else None, max(seen[k], default=None)))
    assert {tuple(r) for r in got.collect()} == expected


def test_parties_are_found_by_tax_id_then_by_licence(spark):
    parties = spark.createDataFrame(
        [(5, "supplier", S, "L1"), (4, "supplier", f"{S.lower()} ", "L9"), (1, "buyer", S, "L1"), (7, "supplier", None, "L2"), (6, "supplier", "", "L2")],
        "party_id long, role string, gstin string, dl_no string")
    cases = [(f" {S}", "L2", 4), (None, "L2", 6), ("", "L1", 5), ("other", "L1", 5), ("other", "l1", None), (None, None, None)]
    raw = lines(spark, *[{"supplier_gst_no": g, "supplier_dl_no": d} for g, d, _ in cases])
    got = conformed.with_party(raw, parties, "supplier").select("line_id", "supplier_party_id").collect()
    assert {r.line_id: r.supplier_party_id for r in got} == {n: p for n, (_, _, p) in enumerate(cases)} and len(got) == len(cases)


def test_months_without_orders_lower_the_mean(spark):
    def order(date, packs, free=0, flag="yes", buyer="B"):
        return {"invoice_date": date, "qty_packs": packs, "free_qty": free, "narcotic_schedule": flag, "buyer_dl_no": buyer}

    raw = lines(spark, order("2024-01-05", 6), order("2024-01-09", 3, None), order("2024-04-01", 9), order("2024-05-01", None, 9), order("2024-03-01", 9, flag=" yes"),
                order("x", 9), order("2024-02-01", 5, buyer=None), order("2024-03-01", 4, buyer="NA"), order("2024-01-01", 0, buyer="Z"), order("2024-02-01", 1, buyer="Z"))
    got = {(r.buyer_dl_no, r.month.month): (r.packs, r.earlier_mean, r.ratio) for r in handling.narcotic_order_monitoring(clean_lines(raw)).collect()}
    assert got == {("B", 1): (9, None, None), ("B", 4): (9, 3.0, 3.0), ("B", 5): (9, 4.5, 2.0), ("", 2): (5, None, None), ("", 3): (4, 5.0, 0.8),
                   ("Z", 1): (0, None, None), ("Z", 2): (1, 0.0, None)}
