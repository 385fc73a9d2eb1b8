"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[8]")
               .appName("rxledger-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture
def delivered_lines(spark):
    """400 invented lines of 80 invoices in four partitions, the first invoice sent again and one line copied."""
    from pyspark.sql import functions as F

    from rxledger.schema import RAW_LINE_SCHEMA

    given = {"line_id": F.col("id"), "src_file": F.concat(F.lit("f"), F.floor(F.col("id") / 10).cast("string")),
             "loaded_at": F.timestamp_seconds(F.col("id") + 1_700_000_000), "qty_packs": F.col("id"),
             "invoice_no": F.format_string("INV/2024-25/%09d", F.floor(F.col("id") / 5).cast("bigint"))}
    lines = spark.range(0, 400, 1, 4).select(*[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in RAW_LINE_SCHEMA.fields])
    again = lines.filter("line_id in (0, 1)").withColumns({
        "qty_packs": F.when(F.col("line_id") == 0, 1000).otherwise(F.col("qty_packs")), "line_id": F.col("line_id") + 1000,
        "src_file": F.lit("late"), "loaded_at": F.col("loaded_at") + F.expr("interval 1 day")})
    return lines.unionByName(again.coalesce(1))
