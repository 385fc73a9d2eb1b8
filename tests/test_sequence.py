"""The range-partitioned previous-row lookup agrees with a window lag, also when
one key fills many partitions."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from rxledger.operators.sequence import with_previous


def test_previous_row_matches_window_lag_with_a_hot_key(spark):
    rng = random.Random(3)
    # Invented rows: key 'hot' holds most rows, so it spans many range partitions.
    rows = [("hot" if rng.random() < 0.7 else f"k{rng.randint(0, 9)}", rng.randint(0, 50), i,
             rng.choice([None, 1, 2, 3])) for i in range(3000)]
    df = spark.createDataFrame(rows, "key string, day int, id long, v int")
    got = with_previous(df, ["key"], [F.col("day"), F.col("id")], ["v"], num_partitions=13)
    w = Window.partitionBy("key").orderBy("day", "id")
    want = df.select("id", F.lag("v").over(w).alias("pv"), (F.row_number().over(w) > 1).alias("ex"))
    g = {r.id: (r.prev_v, r.prev_exists) for r in got.collect()}
    assert all(g[r.id] == (r.pv, r.ex) for r in want.collect())


def test_previous_row_with_empty_partitions(spark):
    df = spark.createDataFrame([("a", 1, 1, 10), ("a", 2, 2, 20), ("b", 1, 3, 30)],
                               "key string, day int, id long, v int")
    got = {r.id: (r.prev_v, r.prev_exists) for r in
           with_previous(df, ["key"], [F.col("day"), F.col("id")], ["v"], num_partitions=16).collect()}
    assert got == {1: (None, False), 2: (10, True), 3: (None, False)}


def test_a_hot_key_is_spread_over_partitions(spark):
    from rxledger.operators.sequence import range_partitioned

    # Invented rows: one key holds 70% of them.
    rows = [("hot" if i % 10 < 7 else f"k{i % 97}", i) for i in range(20000)]
    df = spark.createDataFrame(rows, "key string, id long")
    sizes = [r["count"] for r in range_partitioned(df, ["key"], [F.col("id")], 16)
             .groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) >= 12
    assert max(sizes) < 0.2 * len(rows)      # the hot key alone is 70% of the rows


def test_previous_row_does_not_depend_on_a_reused_shuffle(spark):
    # Made-up rows with a column that is neither key, order nor value.
    df = spark.range(200_000).select(F.when(F.col("id") % 10 < 7, "hot").otherwise(F.concat(F.lit("k"), F.col("id") % 97)).alias("key"),
                                     F.xxhash64("id").alias("day"), "id", (F.col("id") % 5).alias("v"), F.lit("x").alias("extra"))
    w = Window.partitionBy("key").orderBy("day", "id")
    want = df.select("id", F.lag("v").over(w).alias("want"))
    reuse = spark.conf.get("spark.sql.exchange.reuse")
    try:
        for setting in ("true", "false"):
            spark.conf.set("spark.sql.exchange.reuse", setting)
            got = with_previous(df, ["key"], [F.col("day"), F.col("id")], ["v"], num_partitions=13)
            assert got.count() == 200_000
            assert got.join(want, "id").filter(~F.col("prev_v").eqNullSafe(F.col("want"))).count() == 0
    finally:
        spark.conf.set("spark.sql.exchange.reuse", reuse)
