"""Column functions on small hand-built values, odd ones included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rxledger.functions.dates import parse_iso_date, parse_month_year
from rxledger.functions.text import blank_if_missing, gstin_well_formed, name_key, party_id, strip_ws


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"x {dtype}").select(expr(F.col("x")).alias("y")).first().y


def test_trimming_and_keys(spark):
    assert _one(spark, strip_ws, "  27abc \t") == "27abc"
    assert _one(spark, party_id, " 27abcde1234f1z5 ") == "27ABCDE1234F1Z5"
    assert _one(spark, party_id, None) == ""
    assert _one(spark, name_key, "  Ganesh  Medical\tStore ") == "ganesh medical store"
    assert _one(spark, blank_if_missing, "N/A") == "" and _one(spark, blank_if_missing, "n.a.") == "n.a."


def test_gstin_format(spark):
    assert _one(spark, gstin_well_formed, "27ABCDE1234F1Z5") is True
    for bad in ("27abcde1234f1z5", "27ABCDE1234F1Z55", " 27ABCDE1234F1Z5", "27ABCDE1234F1X5", "", None):
        assert _one(spark, gstin_well_formed, bad) is False, bad


def test_month_and_date_parsing(spark):
    cases = {"Feb-69": dt.date(1969, 2, 1), "feb-68": dt.date(2068, 2, 1), "DEC-00": dt.date(2000, 12, 1),
             "Fbx-20": None, "Mar-2026": None, "2026-03": None, " Mar-26": None, None: None}
    for text, want in cases.items():
        assert _one(spark, parse_month_year, text) == want, text
    assert _one(spark, parse_iso_date, "2024-02-29") == dt.date(2024, 2, 29)
    for bad in ("2023-02-29", "2024-2-29", "29-02-2024", "2024-02-29 ", ""):
        assert _one(spark, parse_iso_date, bad) is None, bad
