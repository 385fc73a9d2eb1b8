"""Data-set profile and distinct values, the context a free-form question is answered in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.schema import BUSINESS_COLUMNS

DIMENSIONS = [("supplier", "supplier_name"), ("buyer", "buyer_name"),
              ("product", "product_name"), ("schedule", "drug_schedule")]


def dataset_profile(lines: DataFrame) -> DataFrame:
    """One row: line count, business column names and the invoice date range."""
    return lines.agg(F.count(F.lit(1)).alias("total_rows"),
                     F.lit(",".join(BUSINESS_COLUMNS)).alias("columns"),
                     F.min("invoice_date").alias("date_from"),
                     F.max("invoice_date").alias("date_to"))


def distinct_values(lines: DataFrame) -> DataFrame:
    """Distinct suppliers, buyers, products and schedules with the line they first appear on.

    The four columns are unpivoted into (dimension, value) pairs and reduced with a
    partial min aggregate, so a hot value is combined map-side before the shuffle.
    Results stay rows, never driver-side lists.
    """
    pairs = lines.select("line_id", F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(c).alias("value")) for d, c in DIMENSIONS
    ])).alias("p")).select("p.dimension", "p.value", "line_id")
    return pairs.groupBy("dimension", "value").agg(F.min("line_id").alias("first_line_id"))
