"""Values that only look right are not accepted: text with a final line break, and 'NA' as a schedule."""

from __future__ import annotations

from pyspark.sql import functions as F

from rxledger.functions.dates import parse_iso_date, parse_month_year
from rxledger.functions.text import gstin_well_formed
from rxledger.operators.approx import approx_distinct_buyers_per_supplier
from rxledger.operators.learning import schedule_classifier


def test_a_final_line_break_is_not_ignored(spark):
    d = spark.createDataFrame([("Mar-26\n", "2024-03-05\n", "27ABCDE1234F1Z5\n"), ("Mar-26", "2024-03-05", "27ABCDE1234F1Z5")],
                              "month string, day string, gstin string")
    bad, good = d.select(parse_month_year("month"), parse_iso_date("day"), gstin_well_formed("gstin")).collect()
    assert tuple(bad) == (None, None, False) and None not in tuple(good) and good[2]


def test_only_empty_schedules_are_predicted(spark):
    rows = [(1, "Schedule H"), (2, "NA"), (3, None), (4, " ")]
    d = spark.createDataFrame(rows, "line_id long, drug_schedule string").withColumns(
        {c: F.lit("x") for c in ("product_name", "manufacturer_name", "hsn_code", "narcotic_schedule")})
    assert {(r.line_id, r.predicted) for r in schedule_classifier(d).collect()} == {(3, "Schedule H"), (4, "Schedule H")}


def test_large_suppliers_are_counted_within_five_percent(spark):
    d = spark.range(120_000).select((F.col("id") % 3).cast("string").alias("supplier_gst_no"),
                                    F.concat(F.lit("b"), F.col("id") % 60_000).alias("buyer_gst_no"))
    assert all(abs(r.approx_buyers - 20_000) <= 1000 for r in approx_distinct_buyers_per_supplier(d).collect())
