"""JSON record export: the shape in which rows are handed to clients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Keeps microseconds, which the default form cuts off.
_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def to_records(lines: DataFrame, max_rows: int | None = 100) -> DataFrame:
    """The ``max_rows`` lines with the smallest line_id, dates as yyyy-MM-dd text.

    A null date becomes ''; other nulls stay null. ``max_rows=None`` keeps every
    line. The limit is applied before formatting, and Spark plans the ordered
    limit as a top-k rather than a full sort.
    """
    if max_rows is not None and max_rows < 0:
        raise ValueError(f"max_rows must not be negative, got {max_rows}")
    cols = [F.coalesce(F.date_format(f.name, "yyyy-MM-dd"), F.lit("")).alias(f.name)
            if isinstance(f.dataType, T.DateType) else F.col(f.name) for f in lines.schema.fields]
    ordered = lines.orderBy("line_id")
    if max_rows is not None:
        ordered = ordered.limit(max_rows)
    return ordered.select(*cols)


def write_records_json(records: DataFrame, path: str) -> None:
    """Write one JSON object per line, keeping null fields as JSON nulls."""
    records.write.mode("errorifexists").options(ignoreNullFields="false", timestampFormat=_TIMESTAMP).json(path)


def read_records_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Records written by ``write_records_json``."""
    return spark.read.schema(schema).option("timestampFormat", _TIMESTAMP).json(path)
