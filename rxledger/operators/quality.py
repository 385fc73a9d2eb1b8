"""Feed quality checks: rule failures, malformed tax ids, header conflicts,
re-deliveries, late lines, manifest reconciliation and unknown parties."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.functions.dates import parse_iso_date, parse_month_year, utc_date
from rxledger.functions.text import gstin_well_formed, party_id, strip_ws
from rxledger.schema import AMOUNT_COLUMNS, BUSINESS_COLUMNS


def validate_purchase_lines(raw: DataFrame) -> DataFrame:
    """One row per (line_id, rule) that a raw line fails; passing lines yield nothing.

    The rules are evaluated together in one pass; the failures of a line form an
    array that is exploded, so validation never rescans the table per rule.
    """
    amounts = [F.col(c) for c in AMOUNT_COLUMNS]
    any_null = F.lit(False)
    for a in amounts:
        any_null = any_null | a.isNull()
    tx, cg, sg, ig, tot = amounts
    s_bad = (F.col("supplier_gst_no") != "") & ~gstin_well_formed("supplier_gst_no")
    b_bad = (F.col("buyer_gst_no") != "") & ~gstin_well_formed("buyer_gst_no")
    s_bad = F.coalesce(s_bad, F.lit(False))
    b_bad = F.coalesce(b_bad, F.lit(False))
    fail = lambda rule, value: F.struct(F.lit(rule).alias("rule"), value.cast("string").alias("value"))
    no_value = F.lit(None).cast("string")
    rules = F.array(
        F.when(parse_iso_date("invoice_date").isNull(), fail("invoice_date", F.col("invoice_date"))),
        F.when(parse_month_year("expiry_date").isNull(), fail("expiry_date", F.col("expiry_date"))),
        F.when(any_null, fail("amount_missing", no_value)),
        F.when(~any_null & (tot != tx + cg + sg + ig), fail("total_mismatch", no_value)),
        F.when(F.coalesce(F.col("qty_packs") <= 0, F.lit(True)), fail("quantity", no_value)),
        F.when(s_bad | b_bad,
               fail("gstin", F.when(s_bad, F.col("supplier_gst_no")).otherwise(F.col("buyer_gst_no")))),
    )
    return (raw.select("line_id", F.explode(F.filter(rules, lambda x: x.isNotNull())).alias("f"))
            .select("line_id", "f.rule", "f.value"))


def gstin_format_check(raw: DataFrame) -> DataFrame:
    """Malformed tax ids per side, with line counts and whether trimming and
    upper-casing would fix them."""
    sides = raw.select(F.explode(F.array(
        F.struct(F.lit("supplier").alias("side"), F.col("supplier_gst_no").alias("value")),
        F.struct(F.lit("buyer").alias("side"), F.col("buyer_gst_no").alias("value")),
    )).alias("s")).select("s.*")
    bad = sides.filter(F.col("value").isNotNull() & (F.col("value") != "")
                       & ~gstin_well_formed("value"))
    return (bad.groupBy("side", "value").agg(F.count(F.lit(1)).alias("lines"))
            .withColumn("fixable", gstin_well_formed(F.upper(strip_ws("value")))))


def invoice_header_conflicts(lines: DataFrame) -> DataFrame:
    """Invoice numbers whose lines disagree on date, supplier or buyer tax id, or buyer name."""
    dates = (F.count_distinct("invoice_date")
             + F.max(F.col("invoice_date").isNull().cast("int"))).cast("bigint")
    return (lines.groupBy("invoice_no")
            .agg(F.count(F.lit(1)).alias("lines"), dates.alias("dates"),
                 F.count_distinct("supplier_gst_no").alias("supplier_gstins"),
                 F.count_distinct("buyer_gst_no").alias("buyer_gstins"),
                 F.count_distinct("buyer_name").alias("buyer_names"))
            .filter((F.col("dates") > 1) | (F.col("supplier_gstins") > 1)
                    | (F.col("buyer_gstins") > 1) | (F.col("buyer_names") > 1)))


def content_key(cols: list[str] = BUSINESS_COLUMNS) -> F.Column:
    """A 256-bit digest of the business columns, null-aware.

    Copies are grouped by this 32-byte key instead of ~34 wide columns, which
    keeps the shuffle narrow. Nulls are encoded by the JSON form (a null field
    is absent, and every row has the same field set), so null equals null and
    differs from ''.
    """
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols])), 256)


def duplicate_deliveries(raw: DataFrame) -> DataFrame:
    """One row per set of two or more identical lines (ignoring feed columns)."""
    return (raw.select("line_id", "src_file", "invoice_no", content_key().alias("k"))
            .groupBy("k")
            .agg(F.min("line_id").alias("first_line_id"), F.max("line_id").alias("last_line_id"),
                 F.min_by("invoice_no", "line_id").alias("invoice_no"),
                 F.count(F.lit(1)).alias("copies"), F.count_distinct("src_file").alias("files"))
            .filter(F.col("copies") >= 2)
            .select("first_line_id", "last_line_id", "invoice_no", "copies", "files"))


def late_arrivals(lines: DataFrame, days: int = 30) -> DataFrame:
    """Lines that landed more than ``days`` whole days after their invoice date (UTC)."""
    lag = F.datediff(utc_date("loaded_at"), F.col("invoice_date")).cast("int")
    return (lines.filter(F.col("invoice_date").isNotNull())
            .select("line_id", "invoice_no", "src_file", "invoice_date", "loaded_at",
                    lag.alias("lag_days"))
            .filter(F.col("lag_days") > days))


def feed_completeness_check(files: DataFrame, raw: DataFrame) -> DataFrame:
    """Reconcile the manifest with the lines received, per export file.

    Both sides are aggregated to one row per file before a full outer join, so
    the join only moves per-file summaries, never lines.
    """
    manifest = (files.groupBy("src_file")
                .agg(F.min("file_id").alias("file_id"), F.count(F.lit(1)).alias("manifest_entries"),
                     F.max("declared_rows").alias("declared_rows")))
    received = raw.groupBy("src_file").agg(F.count(F.lit(1)).alias("actual_rows"))
    j = manifest.join(received, "src_file", "full_outer")
    entries = F.coalesce(F.col("manifest_entries"), F.lit(0)).cast("bigint")
    actual = F.coalesce(F.col("actual_rows"), F.lit(0)).cast("bigint")
    status = (F.when(entries == 0, F.lit("unlisted"))
              .when(actual == 0, F.lit("missing"))
              .when(actual < F.col("declared_rows"), F.lit("short"))
              .when(actual > F.col("declared_rows"), F.lit("over"))
              .when(entries > 1, F.lit("listed_twice"))
              .otherwise(F.lit("ok")))
    return j.select("src_file", "file_id", entries.alias("manifest_entries"), "declared_rows",
                    actual.alias("actual_rows"), status.alias("status"))


def unknown_parties(raw: DataFrame, parties: DataFrame) -> DataFrame:
    """Tax ids on lines that are not in the register for their role, or not active there.

    Lines are reduced to (side, id) counts first; the register is reduced to
    (role, id, any active). The join then moves only distinct ids.
    """
    seen = (raw.select(F.explode(F.array(
        F.struct(F.lit("supplier").alias("side"), party_id("supplier_gst_no").alias("gstin")),
        F.struct(F.lit("buyer").alias("side"), party_id("buyer_gst_no").alias("gstin")),
    )).alias("s")).select("s.*")
        .filter(F.col("gstin") != "")
        .groupBy("side", "gstin").agg(F.count(F.lit(1)).alias("lines")))
    register = (parties.select(F.col("role").alias("side"), party_id("gstin").alias("gstin"),
                               (F.col("status") == "active").alias("active"))
                .filter(F.col("gstin") != "")
                .groupBy("side", "gstin").agg(F.max(F.col("active").cast("int")).alias("active")))
    j = seen.join(register, ["side", "gstin"], "left")
    status = (F.when(F.col("active").isNull(), F.lit("unregistered"))
              .when(F.col("active") == 0, F.lit("inactive")))
    return (j.select("side", "gstin", "lines", status.alias("status"))
            .filter(F.col("status").isNotNull()))
