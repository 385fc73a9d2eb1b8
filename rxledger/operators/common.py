"""Small helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEARCH_SCOPES = {
    "product": ["product_name"],
    "manufacturer": ["manufacturer_name"],
    "supplier": ["supplier_name"],
    "buyer": ["buyer_name"],
    "all": ["product_name", "manufacturer_name", "supplier_name", "buyer_name"],
}

# Bits in which keys are marked, in words of 64: a table of half a million rows at most.
MARKS = 1 << 25


def check_limit(n: int | None, name: str) -> None:
    if n is not None and n < 0:
        raise ValueError(f"{name} must not be negative, got {n}")


def newest_first(df: DataFrame) -> DataFrame:
    """Newest invoices first, undated lines last, ties in file order."""
    return df.orderBy(F.col("invoice_date").desc_nulls_last(), F.col("line_id").asc())


def schedule_equals(schedule: str) -> Column:
    """drug_schedule equal to the argument ignoring case only: no trimming, no prefix match."""
    return F.lower(F.col("drug_schedule")) == F.lit(schedule.lower())


def ranked_head(df: DataFrame, n: int | None, *order: Column) -> DataFrame:
    """Sort and cut; Spark plans this as a top-k (TakeOrderedAndProject), not a full sort."""
    check_limit(n, "top_n")
    out = df.orderBy(*order)
    return out if n is None else out.limit(n)


def parted(rows: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``key`` may be among ``keys``, and the others, whose key surely is not.

    ``key`` is a 64-bit hash in both tables. Each key sets one of ``MARKS`` bits, which are small
    enough to broadcast however many keys there are, so wide rows are told apart without a shuffle.
    If few rows have such a key, an exact join or aggregate over the first part alone moves few rows.
    """
    mark = F.pmod(F.col(key), F.lit(MARKS))
    bit = (mark % 64).cast("int")
    words = (keys.groupBy(F.shiftright(mark, 6).alias("_word"))
             .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).alias("_bits")))
    marked = (F.shiftright(mark, 6) == F.col("_word")) & (F.getbit("_bits", bit) == 1)
    return rows.join(F.broadcast(words), marked, "left_semi"), rows.join(F.broadcast(words), marked, "left_anti")
