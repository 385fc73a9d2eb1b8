"""Spark settings the jobs are designed for.

Adaptive execution re-plans each stage from runtime sizes: it coalesces small
shuffle partitions, turns a shuffle join into a broadcast when one side proves
small at runtime, and splits skewed join partitions. The shuffle partition
count should be sized so a partition holds roughly 128-256 MB at the largest
stage; adaptive coalescing then shrinks it for the small stages.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def recommended_conf(shuffle_partitions: int = 200) -> dict[str, str]:
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.streaming.noDataMicroBatches.enabled": "true",
        # The cleaning projection over all 37 columns compiles to one large method;
        # HotSpot does not JIT methods above 8000 bytes of bytecode, so such a
        # stage is better run without whole-stage code generation.
        "spark.sql.codegen.hugeMethodLimit": "8000",
    }


def build_session(app_name: str = "rxledger", master: str | None = None,
                  shuffle_partitions: int = 200, extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings (and any overrides in ``extra``)."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**recommended_conf(shuffle_partitions), **(extra or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()
