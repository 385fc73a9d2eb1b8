"""Current state of re-sent invoices: a later delivery of an invoice replaces it whole."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.functions.text import party_id
from rxledger.operators.common import parted


def invoice_key() -> list[Column]:
    """(invoice number, supplier tax id trimmed and upper-cased, null as '')."""
    return [F.col("invoice_no").alias("_inv"), party_id("supplier_gst_no").alias("_sup")]


def _same_key(left: DataFrame, right: DataFrame, extra: tuple[str, ...] = ()) -> Column:
    cond = left["_inv"].eqNullSafe(right["_inv"]) & (left["_sup"] == right["_sup"])
    for c in extra:
        cond = cond & (left[c] == right[c])
    return cond


def current_invoices(raw: DataFrame) -> DataFrame:
    """Keep, for each invoice key, exactly the rows of the file holding its greatest line_id.

    Most invoices come in one file only, and their rows are kept where they are. Only rows of
    invoices sent in several files are compared: the winning file per key comes from a partial
    aggregate (``max_by``), and the semi join back is keyed on (key, file), where adaptive
    execution splits any skewed key. A null invoice number is a key of its own (null-safe equality).
    """
    cols = raw.columns
    keyed = raw.select("*", *invoice_key()).withColumn("_key", F.xxhash64("_inv", "_sup"))
    file = F.xxhash64("src_file")
    resent = (keyed.groupBy("_key").agg(F.min(file).alias("a"), F.max(file).alias("b"), F.max(F.col("src_file").isNull()).alias("unnamed"))
              .filter((F.col("a") != F.col("b")) | F.col("unnamed")).select("_key"))
    several, single = parted(keyed, resent, "_key")
    winners = (several.groupBy("_inv", "_sup").agg(F.max_by("src_file", "line_id").alias("_win"))
               .withColumnRenamed("_win", "src_file"))
    latest = several.join(winners, _same_key(several, winners, ("src_file",)), "left_semi")
    return single.select(*cols).unionByName(latest.select(*cols))


# Invoice numbers look like INV/2024-25/000004707: fiscal year, then serial.
_INVOICE_NO = "^INV/([0-9]{4}-[0-9]{2})/([0-9]+)$"
# Serials per slice of a table of deliveries.
SERIALS_PER_SLICE = 100_000
# Slices for all invoice numbers of another form.
OTHER_SLICES = 64


def invoice_slice(invoice_no: str = "invoice_no") -> Column:
    """The slice of a table of deliveries an invoice lives in: its fiscal year and
    serial block, or one of 64 slices by hash for numbers of another form. Every line of
    an invoice key falls in one slice, and re-sent invoices are recent, so a delivery touches
    few slices."""
    c = F.col(invoice_no)
    serial = F.regexp_extract(c, _INVOICE_NO, 2).cast("decimal(38,0)")
    block = F.floor(serial / SERIALS_PER_SLICE).cast("string")
    return F.when(F.coalesce(c.rlike(_INVOICE_NO), F.lit(False)),
                  F.concat(F.regexp_extract(c, _INVOICE_NO, 1), F.lit("-"), F.lpad(block, 6, "0"))
                  ).otherwise(F.concat(F.lit("other-"), F.lpad(F.pmod(F.xxhash64(c), F.lit(OTHER_SLICES)).cast("string"), 2, "0")))
