"""Reading purchase lines exported as CSV by distributors.

Exports have a header row whose names match the purchase-line columns in any
case (``Invoice_No`` or ``invoice_no``). Every field is read as text and typed
here, so a malformed number becomes null instead of failing the load, and
columns are bound by header name, never by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxledger.schema import BUSINESS_COLUMNS, RAW_TYPES


def read_purchases_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Raw purchase lines from headed CSV files, typed like the ``invoice_lines`` table.

    Quotes are escaped by doubling (``""``). ``multi_line=True`` allows line breaks
    inside quoted fields, at the cost of reading each file in one task.

    ``line_id`` numbers the rows in file order: files in path order, rows in order
    within a file. It is computed from per-split row counts (a small table of one
    row per input split), never with a window over all rows.
    ``src_file`` is the file path and ``loaded_at`` the file's modification time.
    """
    raw = (spark.read.option("header", True).option("escape", '"')
           .option("multiLine", multi_line).option("inferSchema", False)
           .csv(path)
           .select("*", F.col("_metadata.file_path").alias("_file"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.col("_metadata.file_modification_time").alias("_mtime")))
    by_lower = {c.lower(): c for c in raw.columns}
    missing = [c for c in BUSINESS_COLUMNS if c not in by_lower]
    if missing:
        raise ValueError(f"CSV is missing columns: {missing}")
    staged = raw.withColumn("_mid", F.monotonically_increasing_id())
    splits = (staged.groupBy("_file", "_block")
              .agg(F.min("_mid").alias("_min_mid"), F.count(F.lit(1)).alias("_n")))
    w = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    # One row per input split; Spark broadcasts it if it is small.
    numbered = staged.join(offsets.select("_file", "_block", "_min_mid", "_offset"),
                           ["_file", "_block"])
    cols = [(F.col("_offset") + F.col("_mid") - F.col("_min_mid") + 1).alias("line_id"),
            F.col("_file").alias("src_file"), F.col("_mtime").alias("loaded_at")]
    for c in BUSINESS_COLUMNS:
        src = F.col(f"`{by_lower[c]}`")
        t = RAW_TYPES.get(c, T.StringType())
        if isinstance(t, T.LongType):
            # '50.0' is a valid count; read through a decimal so it is not lost.
            cols.append(F.trim(src).try_cast("decimal(38,6)").cast("bigint").alias(c))
        elif isinstance(t, T.DecimalType):
            cols.append(F.trim(src).try_cast(t).alias(c))
        else:
            cols.append(src.alias(c))
    return numbered.select(*cols)
