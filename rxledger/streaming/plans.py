"""Streaming jobs of ``(spark, base_dir)``: each runs its stream over the invoice
lines under ``base_dir`` until every available file is processed, in a fresh
checkpoint folder, and returns the resulting table.

In production the same ``start_*`` functions run continuously
(``available_now=False``) against the landing folder of the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxledger.schema import BUSINESS_COLUMNS
from rxledger.sources.storage import fresh_work_dir
from rxledger.sqlref import party_id
from rxledger.sources.tables import table_path
from rxledger.streaming import jobs
from rxledger.streaming.jobs import StreamRun


def _source(spark: SparkSession, base_dir: str) -> DataFrame:
    # A glob so the stream accepts the table whether it is one file or a folder of parts.
    return jobs.read_line_stream(spark, table_path(base_dir, "invoice_lines") + "*")


def _new_run(spark: SparkSession, name: str) -> StreamRun:
    root = fresh_work_dir(spark, name)
    return StreamRun(checkpoint=f"{root}/checkpoint", sink=f"{root}/out")


def stream_ingest_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines ingested from the stream with exact re-deliveries removed."""
    run = _new_run(spark, "stream_ingest_lines")
    jobs.start_ingest_lines(_source(spark, base_dir), run).awaitTermination()
    return jobs.read_ingested_lines(spark, run.sink)


def stream_hourly_load_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-hour line, file and amount totals of the arriving lines."""
    run = _new_run(spark, "stream_hourly_load_totals")
    jobs.start_hourly_load_totals(_source(spark, base_dir), run).awaitTermination()
    return jobs.read_hourly_load_totals(spark, run.sink)


def stream_late_line_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One alert per line arriving more than 30 days after its invoice date."""
    run = _new_run(spark, "stream_late_line_alerts")
    jobs.start_file_sink(jobs.late_line_alerts(_source(spark, base_dir)), run).awaitTermination()
    return spark.read.parquet(run.sink)


def stream_narcotic_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One alert per arriving narcotic-flagged or Schedule X line."""
    run = _new_run(spark, "stream_narcotic_alerts")
    jobs.start_file_sink(jobs.narcotic_alerts(_source(spark, base_dir)), run).awaitTermination()
    return spark.read.parquet(run.sink)


def stream_buyer_running_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running totals per buyer tax id after every available line has arrived."""
    run = _new_run(spark, "stream_buyer_running_spend")
    jobs.start_buyer_running_spend(_source(spark, base_dir), run).awaitTermination()
    return jobs.read_buyer_running_spend(spark, run.sink)


def stream_daily_gst_watermarked(spark: SparkSession, base_dir: str, lateness: str = "3 days") -> DataFrame:
    """Closed days of GST totals by invoice date, late lines dropped by the watermark.

    Postdated lines are written to a table of their own beside the totals.
    """
    run = _new_run(spark, "stream_daily_gst_watermarked")
    jobs.start_file_sink(jobs.daily_gst_watermarked(_source(spark, base_dir), lateness), run).awaitTermination()
    aside = StreamRun(checkpoint=f"{run.checkpoint}-postdated", sink=f"{run.sink}-postdated")
    jobs.start_file_sink(jobs.postdated_lines(_source(spark, base_dir)), aside).awaitTermination()
    return spark.read.parquet(run.sink)


# Expected-result SQL (DuckDB): the final tables once every line has arrived ---------------------

FIRST_COPIES_SQL = f"""
SELECT * EXCLUDE (k) FROM (
  SELECT *, row_number() OVER (PARTITION BY {", ".join(BUSINESS_COLUMNS)} ORDER BY loaded_at, line_id) AS k
  FROM invoice_lines) WHERE k = 1"""

HOURLY_LOAD_TOTALS_SQL = """
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', loaded_at))) AS hour_start,
       CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT src_file) AS BIGINT) AS files,
       CAST(coalesce(sum(taxable_amount), 0) AS DECIMAL(28,2)) AS taxable_amount,
       CAST(coalesce(sum(total_invoice_amt), 0) AS DECIMAL(28,2)) AS total_invoice
FROM invoice_lines GROUP BY 1"""

NARCOTIC_ALERTS_SQL = """
SELECT line_id, loaded_at, coalesce(invoice_no, '') AS invoice_no, coalesce(buyer_dl_no, '') AS buyer_dl_no,
       coalesce(product_name, '') AS product_name, qty_packs,
       CASE WHEN upper(narcotic_schedule) = 'YES' THEN 'flag' ELSE 'schedule' END AS reason
FROM invoice_lines
WHERE coalesce(upper(narcotic_schedule) = 'YES', false)
   OR upper(regexp_replace(drug_schedule, '^[\\s\\x{00A0}]+|[\\s\\x{00A0}]+$', '', 'g')) = 'SCHEDULE X'"""

BUYER_RUNNING_TOTALS_SQL = f"""
SELECT {party_id('buyer_gst_no')} AS gstin, CAST(count(*) AS BIGINT) AS lines,
       CAST(coalesce(sum(total_invoice_amt), 0) AS DECIMAL(28,2)) AS spend,
       CAST(coalesce(sum(qty_packs), 0) AS BIGINT) AS packs, max(loaded_at) AS last_loaded_at
FROM invoice_lines GROUP BY 1"""
