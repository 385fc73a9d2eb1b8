"""Table-writing pipelines: incremental merges equal the all-at-once result and are idempotent."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from rxledger.operators.deliveries import current_invoices
from rxledger.operators.history import merge_supplier_history, supplier_history
from rxledger.sources.storage import checkpoint_root
from rxledger.sources.tables import clean_lines, read_invoice_lines


def _fresh(spark, name):
    return f"{checkpoint_root(spark)}/test-{name}-{uuid.uuid4().hex[:8]}"


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def _in_place(lines, place):
    """Whether every place holds the lines of one stretch of 100, so that they were not dealt out anew."""
    held = lines.filter("line_id < 400").groupBy(place.alias("at")).agg(F.count_distinct(F.floor(F.col("line_id") / 100)).alias("n"))
    return all(r.n == 1 for r in held.collect())


def test_only_invoices_sent_again_are_moved(spark, delivered_lines):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")      # as if the tables were large
    try:
        current = current_invoices(delivered_lines).select("line_id", F.spark_partition_id().alias("at")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert sorted(r.line_id for r in current) == [*range(5, 400), 1000, 1001]
    assert _in_place(spark.createDataFrame(current), F.col("at"))


def test_supplier_history_merge_equals_rebuild(spark, odd_dir):
    lines = clean_lines(read_invoice_lines(spark, odd_dir))
    # Split the lines into two interleaved halves, so the second half lands
    # inside runs that the first half already turned into versions.
    first = lines.filter(F.col("line_id") % 2 == 0)
    history = supplier_history(first)
    merged = merge_supplier_history(history, lines, lines.filter(F.col("line_id") % 2 == 1))
    assert _sorted(merged) == _sorted(supplier_history(lines))


def test_supplier_history_one_current_version_per_id(spark, sf0001):
    h = supplier_history(clean_lines(read_invoice_lines(spark, sf0001)), num_partitions=5)
    per_id = h.groupBy("gstin").agg(F.sum(F.col("is_current").cast("int")).alias("c")).collect()
    assert all(r.c == 1 for r in per_id)
    bad = h.filter(F.col("valid_to").isNotNull() & (F.col("valid_to") < F.col("valid_from"))).count()
    assert bad == 0


def test_supplier_history_merge_of_recent_and_late_lines(spark, odd_dir):
    lines = clean_lines(read_invoice_lines(spark, odd_dir))
    cut = lines.agg(F.percentile_approx("line_id", 0.8)).first()[0]
    old, new = lines.filter(F.col("line_id") <= cut), lines.filter(F.col("line_id") > cut)
    merged = merge_supplier_history(supplier_history(old), lines, new)
    assert _sorted(merged) == _sorted(supplier_history(lines))
