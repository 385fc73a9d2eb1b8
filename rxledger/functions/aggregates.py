"""Aggregate expressions with the ledger's conventions.

* Money sums are exact decimals, so totals do not depend on partitioning.
* A sum over no values is 0, not null.
* "First" means the value on the smallest ``line_id`` (file order); Spark's
  ``first()`` depends on partition order and is never used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxledger.schema import MONEY_SUM


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_sum(c: str | Column) -> Column:
    """Sum of a decimal(18,2) amount as decimal(28,2); 0 when nothing is summed."""
    return F.coalesce(F.sum(_col(c)), F.lit(0)).cast(MONEY_SUM)


def sum0(c: str | Column) -> Column:
    """Sum of a count column as bigint; 0 when nothing is summed."""
    return F.coalesce(F.sum(_col(c)), F.lit(0)).cast("bigint")


def total_gst(cgst: str = "cgst_amt", sgst: str = "sgst_amt", igst: str = "igst_amt") -> Column:
    """All three taxes, each summed separately so a null component drops only itself."""
    return (money_sum(cgst) + money_sum(sgst) + money_sum(igst)).cast(MONEY_SUM)


def first_by_line(c: str | Column, order: str = "line_id") -> Column:
    """The value on the smallest line_id of the group."""
    return F.min_by(_col(c), F.col(order))


def first_non_null_by_line(c: str | Column, order: str = "line_id") -> Column:
    """The value on the smallest line_id whose value is not null."""
    c = _col(c)
    return F.min_by(c, F.when(c.isNotNull(), F.col(order)))


def mean_double(c: str | Column) -> Column:
    """Unweighted mean of non-null values as a double, null if there are none.

    The decimal sum is exact, and one division gives the same double as a
    SQL engine summing the same decimals.
    """
    c = _col(c)
    return F.sum(c).cast("double") / F.count(c)
