"""Type-2 history of the names and licences each supplier tax id has used."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.functions.text import party_id
from rxledger.operators.sequence import with_previous


def _dated_supplier_lines(lines: DataFrame) -> DataFrame:
    return (lines.select(party_id("supplier_gst_no").alias("gstin"), "line_id", "invoice_date",
                         "supplier_name", "supplier_dl_no")
            .filter((F.col("gstin") != "") & F.col("invoice_date").isNotNull()))


def supplier_history(lines: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """One row per version: a maximal run of a tax id's lines (by invoice date, then
    line) with the same supplier name and licence.

    ``valid_to`` is the next version's ``valid_from`` (null for the current one).
    Both steps use the range-partitioned previous-row lookup, so one tax id
    with a large share of the lines is still spread over many tasks.
    """
    return _versions(_dated_supplier_lines(lines), num_partitions)


def _versions(base: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Versions of (gstin, line_id, invoice_date, supplier_name, supplier_dl_no) rows."""
    seq = with_previous(base, ["gstin"], [F.col("invoice_date"), F.col("line_id")],
                        ["supplier_name", "supplier_dl_no"], num_partitions=num_partitions)
    changed = (~F.col("prev_exists")
               | ~F.col("prev_supplier_name").eqNullSafe(F.col("supplier_name"))
               | ~F.col("prev_supplier_dl_no").eqNullSafe(F.col("supplier_dl_no")))
    versions = (seq.filter(changed)
                .select("gstin", F.col("line_id").alias("first_line_id"), "supplier_name",
                        "supplier_dl_no", F.col("invoice_date").alias("valid_from")))
    vseq = with_previous(versions, ["gstin"], [F.col("valid_from"), F.col("first_line_id")],
                         ["first_line_id"], num_partitions=num_partitions)
    closing = (vseq.filter(F.col("prev_exists"))
               .select("gstin", F.col("prev_first_line_id").alias("first_line_id"),
                       F.col("valid_from").alias("valid_to")))
    return (versions.join(closing, ["gstin", "first_line_id"], "left")
            .select("gstin", "first_line_id", "supplier_name", "supplier_dl_no", "valid_from",
                    "valid_to", F.col("valid_to").isNull().alias("is_current")))


def merge_supplier_history(history: DataFrame, lines: DataFrame, new_lines: DataFrame,
                           num_partitions: int | None = None) -> DataFrame:
    """Merge newly arrived lines into an existing history.

    ``lines`` holds every line so far, the new ones included. For each tax id in
    ``new_lines``, only the part of its history from the version in force at its
    earliest new line (by invoice date, then line) onwards is rebuilt: earlier
    versions cannot change, because a version is a run of consecutive lines and
    nothing was inserted before it. A late line can fall inside an old run and
    split it; that run is the anchor and is rebuilt with everything after it.
    The previous current version is closed by the rebuild. Other ids keep their
    rows. The work is a few aggregates and joins keyed by tax id, plus a rebuild
    of the recent lines only.
    """
    new = _dated_supplier_lines(new_lines)
    earliest = new.groupBy("gstin").agg(F.min(F.struct("invoice_date", "line_id")).alias("_new"))
    starts = history.select("gstin", F.struct(F.col("valid_from").alias("invoice_date"),
                                              F.col("first_line_id").alias("line_id")).alias("_start"))
    # The anchor of an id: its latest version starting at or before the earliest new line.
    anchor = (starts.join(earliest, "gstin")
              .filter(F.col("_start") <= F.col("_new"))
              .groupBy("gstin").agg(F.max("_start").alias("_anchor")))
    # Ids with new lines but no version before them are rebuilt from their first line.
    bounds = earliest.join(anchor, "gstin", "left").select(
        "gstin", F.coalesce("_anchor", "_new").alias("_from"))
    keep = (history.join(bounds, "gstin", "left")
            .filter(F.col("_from").isNull()
                    | (F.struct(F.col("valid_from").alias("invoice_date"),
                                F.col("first_line_id").alias("line_id")) < F.col("_from")))
            .drop("_from"))
    tail = (_dated_supplier_lines(lines).join(bounds, "gstin")
            .filter(F.struct("invoice_date", "line_id") >= F.col("_from")).drop("_from"))
    # The rebuilt part starts at the anchor's first line, which still begins a run,
    # so the last kept version keeps its end date.
    return keep.unionByName(_versions(tail, num_partitions))
