"""Readers for the purchase tables and the cleaning step every report starts from.

A table lives at ``<base_dir>/<name>.parquet`` (a file or a directory of parts).
Columns are always selected by name, so extra or reordered columns in a
delivery never shift data into the wrong field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.functions.dates import parse_iso_date, parse_month_year
from rxledger.functions.text import blank_if_missing
from rxledger.schema import DATE_COLUMNS, LINE_COLUMNS, RAW_LINE_SCHEMA, TEXT_COLUMNS
from rxledger.sources.storage import path_exists


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_invoice_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw invoice lines as delivered, typed as the feed declares them."""
    df = spark.read.parquet(table_path(base_dir, "invoice_lines"))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_LINE_SCHEMA.fields])


def read_feed_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Manifest of delivered export files."""
    return spark.read.parquet(table_path(base_dir, "feed_files")).select(
        "file_id", "src_file", "supplier_party_id", "delivered_at", "declared_rows", "channel")


def read_trade_parties(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register of distributors and buyers."""
    return spark.read.parquet(table_path(base_dir, "trade_parties")).select(
        "party_id", "role", "legal_name", "gstin", "dl_no", "state_code", "city",
        "registered_on", "status")


def read_drug_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product master."""
    return spark.read.parquet(table_path(base_dir, "drug_catalog")).select(
        "product_code", "product_name", "manufacturer_name", "pack_size", "hsn_code",
        "drug_schedule", "cold_chain", "narcotic", "mrp_per_pack", "gst_pct",
        "shelf_life_months", "listed_on")


def read_supplier_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments by buyers for invoices."""
    return spark.read.parquet(table_path(base_dir, "supplier_payments")).select(
        "payment_id", "paid_on", "supplier_gst_no", "invoice_no", "amount", "mode")


def read_credit_notes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credits for returned stock and price differences."""
    return spark.read.parquet(table_path(base_dir, "credit_notes")).select(
        "credit_id", "issued_on", "supplier_gst_no", "invoice_no", "product_name", "batch_no",
        "qty_returned", "credit_amount", "reason")


def read_price_ceilings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Notices of the highest MRP allowed for price-controlled products."""
    return spark.read.parquet(table_path(base_dir, "price_ceilings")).select(
        "ceiling_id", "product_code", "effective_from", "ceiling_per_pack")


def read_assistant_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages of the chats in which an assistant answers staff by calling reports."""
    return spark.read.parquet(table_path(base_dir, "assistant_messages")).select(
        "message_id", "chat_id", "sent_at", "role", "content", "tool_calls", "tool_call_id")


def parse_invoice_dates(raw: DataFrame, fmt: str = "yyyy-MM-dd") -> DataFrame:
    """``invoice_date`` text to a date; text that is not a valid date in ``fmt`` becomes null.

    With the default format the text must be exactly ``yyyy-MM-dd`` (four-digit
    year, two-digit month and day); other formats are read with ``try_to_date``.
    """
    c = F.col("invoice_date")
    parsed = parse_iso_date(c) if fmt == "yyyy-MM-dd" else F.try_to_date(c, fmt)
    return raw.withColumn("invoice_date", parsed)


def parse_month_dates(raw: DataFrame) -> DataFrame:
    """``mfg_date`` and ``expiry_date`` such as ``Mar-26`` to the first day of the month."""
    return raw.withColumns({c: parse_month_year(c) for c in ("mfg_date", "expiry_date")})


def fill_missing_text(raw: DataFrame) -> DataFrame:
    """Null and missing-value tokens become '' in every text column; numbers and dates stay null."""
    return raw.withColumns({c: blank_if_missing(c) for c in TEXT_COLUMNS if c in raw.columns})


def clean_lines(raw: DataFrame, invoice_date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Typed, cleaned purchase lines: one output row per input row.

    * ``invoice_date`` becomes a date when it is exactly a valid yyyy-MM-dd date.
    * ``mfg_date`` and ``expiry_date`` become the first of the month for text such
      as ``Mar-26``.
    * Every other text column turns null and missing-value tokens into ''.
    * Numbers keep their values and nulls; ``line_id``, ``src_file`` and
      ``loaded_at`` pass through.

    The steps are narrow projections that Catalyst collapses into one, so they
    fuse into whatever scan and stage follows.
    """
    out = fill_missing_text(parse_month_dates(parse_invoice_dates(raw, invoice_date_format)))
    return out.select(*LINE_COLUMNS)


def ingested_lines(spark: SparkSession, base_dir: str) -> DataFrame | None:
    """The cleaned lines of ``<base_dir>/purchase_lines.parquet``, or None if there is no such table."""
    path = table_path(base_dir, "purchase_lines")
    return spark.read.parquet(path).select(*LINE_COLUMNS) if path_exists(spark, path) else None


def purchase_lines(spark: SparkSession, base_dir: str, where: Column | None = None) -> DataFrame:
    """Cleaned purchase lines: those ingested to ``purchase_lines.parquet``, or else the raw lines, cleaned while read.

    ``where`` is tested before the cleaning, on text as delivered or on the typed columns of
    the ingested table, so that it reaches the scan of either.
    """
    ingested = ingested_lines(spark, base_dir)
    lines = read_invoice_lines(spark, base_dir) if ingested is None else ingested
    lines = lines if where is None else lines.filter(where)
    return clean_lines(lines) if ingested is None else lines


# Expected-result SQL (DuckDB) for the cleaning step, over a view named ``invoice_lines``.
# Report SQL wraps it as ``WITH lines AS (...)``; it is the same definition as
# ``clean_lines`` written independently, so the two can be compared.
_MISSING = "('NA', 'N/A', 'n/a', 'null', 'NULL', 'None', 'nan', 'NaN')"


def _sql_text(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR {c} IN {_MISSING} THEN '' ELSE {c} END AS {c}"


def _sql_month(c: str) -> str:
    pos = (f"list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], "
           f"lower(substr({c}, 1, 3)))")
    yy = f"CAST(substr({c}, 5, 2) AS INTEGER)"
    return (f"CASE WHEN regexp_full_match({c}, '[A-Za-z]{{3}}-[0-9]{{2}}') AND {pos} IS NOT NULL "
            f"THEN make_date(CASE WHEN {yy} < 69 THEN 2000 + {yy} ELSE 1900 + {yy} END, {pos}, 1) END AS {c}")


def _sql_clean_column(c: str) -> str:
    if c == "invoice_date":
        return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                f"THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END AS {c}")
    if c in DATE_COLUMNS:
        return _sql_month(c)
    if c in TEXT_COLUMNS:
        return _sql_text(c)
    return c


CLEAN_LINES_SQL = "SELECT " + ", ".join(_sql_clean_column(c) for c in LINE_COLUMNS) + " FROM invoice_lines"
