"""Previous rows and running totals in ordered groups that stay balanced when one group is huge.

A window ``lag`` partitioned by a key puts every row of a key into one task,
so a distributor with a third of all lines would become one straggler task.
Here the rows are range-partitioned on (key, order) instead, which splits a hot
key across many partitions while keeping the global order. Each task then walks
its sorted rows once and puts the previous row's values beside each row. The result
is written with its partition numbers, so that everything after this reads one and
the same partitioning. Only the first row of each partition is left without a
predecessor; it gets the last row of the partition before, from a table of one row
per partition. Running totals work alike: each partition adds up its own rows, and gets the
total of the partitions before it from a table of one row per partition and key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxledger.sources.storage import materialize


def range_partitioned(df: DataFrame, keys: list[str], order: list[Column], num_partitions: int) -> DataFrame:
    """Rows range-partitioned on (keys, order).

    Range bounds come from a sample of the sort keys, so a key holding most rows
    is cut into many consecutive partitions instead of landing in one.
    """
    return df.repartitionByRange(num_partitions, *[F.col(k) for k in keys], *order)


def _beside_previous(names: list[str]):
    """Adds, to sorted batches of one partition, each named column moved down by a row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last = TaskContext.get().partitionId(), None
        for batch in batches:
            n = len(batch)
            if not n:
                continue
            columns = [batch.column(batch.schema.get_field_index(c)) for c in names]
            above = last or [pa.nulls(1, c.type) for c in columns]
            moved = [pa.concat_arrays([a, c.slice(0, n - 1)]) for a, c in zip(above, columns)]
            first = pa.array([last is None] + [False] * (n - 1))
            last = [c.slice(n - 1, 1) for c in columns]
            yield pa.record_batch([*batch.columns, *moved, pa.array([part] * n, pa.int32()), first],
                                  [*batch.schema.names, *(f"_above_{c}" for c in names), "_pid", "_first"])

    return run


def with_previous(df: DataFrame, keys: list[str], order: list[Column], values: list[str],
                  prefix: str = "prev_", num_partitions: int | None = None) -> DataFrame:
    """Add ``prefix + v`` for each value column: its value on the preceding row of the
    same key in the given order, null on a key's first row. Also adds
    ``prefix + 'exists'`` (true when there is a preceding row of the same key).

    ``order`` must make rows unique within a key (end it with a unique column).
    """
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    sort_cols = [F.col(k) for k in keys] + list(order)
    names = list(dict.fromkeys([*keys, *values]))
    schema = df.select("*", *[F.col(c).alias(f"_above_{c}") for c in names],
                       F.lit(0).alias("_pid"), F.lit(True).alias("_first")).schema
    for field in schema:
        field.nullable = True
    rows = materialize(range_partitioned(df, keys, order, n).sortWithinPartitions(*sort_cols)
                       .mapInArrow(_beside_previous(names), schema), "sequence")
    # One row per partition: its last row, moved on to the next partition with rows.
    last = F.max_by(F.struct(*names), F.struct(*sort_cols))
    carry = (rows.groupBy("_pid").agg(last.alias("_last"))
             .select("_pid", F.lag("_last").over(Window.orderBy("_pid")).alias("_carry")))
    joined = rows.join(F.broadcast(carry), "_pid", "left")
    same = (~F.col("_first")) | F.col("_carry").isNotNull()
    above = {c: F.when(F.col("_first"), F.col("_carry")[c]).otherwise(F.col(f"_above_{c}")) for c in names}
    for k in keys:
        same = same & above[k].eqNullSafe(F.col(k))
    joined = joined.withColumn(f"{prefix}exists", same)
    return joined.select(*df.columns, f"{prefix}exists",
                         *[F.when(F.col(f"{prefix}exists"), above[v]).alias(f"{prefix}{v}") for v in values])


def with_running(df: DataFrame, keys: list[str], order: list[Column], totals: dict[str, tuple[Callable[[Column], Column], str]],
                 num_partitions: int | None = None) -> DataFrame:
    """Add each named total over a row and all rows before it with the same keys.

    ``totals`` maps a new column to a function and a column: ``{"upto": (F.sum, "amount")}``.
    The function is ``F.sum``, ``F.min`` or ``F.max``; nulls are skipped. ``order`` must make rows unique within a key.
    """
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    rows = materialize(range_partitioned(df, keys, order, n).withColumn("_pid", F.spark_partition_id()), "sequence")
    inside = Window.partitionBy("_pid", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("_pid", *keys).agg(*[f(c).alias(name) for name, (f, c) in totals.items()])
    carry = parts.select("_pid", *keys, *[f(name).over(before).alias(f"_before_{name}") for name, (f, _) in totals.items()]) \
        .withColumnsRenamed({k: f"_of_{k}" for k in keys}).withColumnRenamed("_pid", "_of_pid")
    same = F.col("_pid") == F.col("_of_pid")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_of_{k}"))
    summed = rows.withColumns({f"_inside_{name}": f(c).over(inside) for name, (f, c) in totals.items()}).join(carry, same)

    def both(name: str, f: Callable[[Column], Column]) -> Column:
        a, b = F.col(f"_before_{name}"), F.col(f"_inside_{name}")
        joined = {F.sum: a + b, F.max: F.greatest(a, b), F.min: F.least(a, b)}[f]
        return F.coalesce(joined, a, b).alias(name)

    return summed.select(*df.columns, *[both(name, f) for name, (f, _) in totals.items()])
