"""Streaming jobs: ingest with re-delivery removal, hourly load totals, alerts,
running buyer totals and watermarked daily GST."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rxledger.functions.dates import parse_iso_date, utc_date, utc_hour
from rxledger.functions.text import blank_if_missing, is_yes, party_id, strip_ws
from rxledger.operators.common import parted
from rxledger.operators.deliveries import invoice_slice
from rxledger.operators.quality import content_key
from rxledger.schema import BUSINESS_COLUMNS, LINE_COLUMNS, MONEY_SUM, RAW_LINE_SCHEMA
from rxledger.sources.storage import materialize, path_exists


def read_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Invoice lines as a stream of arriving Parquet files under ``path`` (a folder or glob).

    Files are taken oldest first, so lines arrive in delivery order.
    """
    reader = spark.readStream.schema(RAW_LINE_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


@dataclass
class StreamRun:
    """Where a streaming job keeps its checkpoint and its output."""

    checkpoint: str
    sink: str


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
    return query


def _batch_writer(sink: str, transform):
    """A foreachBatch function that writes ``transform(batch, batch_id)`` once per attempt.

    Each attempt writes a new folder ``sink/batch_id=<id>/attempt=<a...>`` and then a
    commit record under ``sink/_commits``; nothing is ever overwritten. Readers use
    ``committed_rows``, which keeps one committed attempt per batch, so a batch
    replayed after a failure is counted once.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        write_attempt(transform(batch, batch_id), sink, batch_id)

    return write


def write_attempt(out: DataFrame, sink: str, batch_id: int) -> None:
    spark = out.sparkSession
    attempt = "a" + uuid.uuid4().hex
    out.write.parquet(f"{sink}/batch_id={batch_id}/attempt={attempt}")
    (spark.createDataFrame([(batch_id, attempt)], "batch_id long, attempt string")
     .write.parquet(f"{sink}/_commits/{batch_id}-{attempt}"))


def committed_rows(spark: SparkSession, sink: str) -> DataFrame:
    """The rows of a batch-attempt sink: for each batch, only its first committed attempt."""
    commits = (spark.read.option("recursiveFileLookup", "true").parquet(f"{sink}/_commits").groupBy("batch_id")
               .agg(F.min("attempt").alias("attempt")))
    data = spark.read.parquet(sink)
    # One commit row per batch: small, but it grows with the stream's age, so the
    # join strategy is left to adaptive execution's runtime sizes.
    return data.join(commits, ["batch_id", "attempt"], "left_semi")


def _start(stream: DataFrame, run: StreamRun, writer=None, fmt: str = "parquet",
           output_mode: str = "append", available_now: bool = True) -> StreamingQuery:
    w = stream.writeStream.option("checkpointLocation", run.checkpoint).outputMode(output_mode)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    if writer is not None:
        return w.foreachBatch(writer).start()
    return w.format(fmt).start(run.sink)


# Ingest with re-delivery removal ------------------------------------------------------------

def start_ingest_lines(stream: DataFrame, run: StreamRun, available_now: bool = True) -> StreamingQuery:
    """Append arriving lines to ``run.sink``, dropping exact re-deliveries.

    Two lines are copies when every business column is equal (null equal to
    null). Of each set of copies only the earliest survives (smallest loaded_at,
    then line_id). Most lines have no copy: a 64-bit hash that occurs once, in the
    batch and among earlier lines, shows that, and they are written where they are. Only
    the others are shuffled: one aggregate on the content digest keeps the earliest copy,
    and an anti join on the digests of earlier batches removes what those have kept.
    """
    spark = stream.sparkSession
    sink = run.sink

    def write(batch: DataFrame, batch_id: int) -> None:
        lines = batch.select(*LINE_COLUMNS, F.xxhash64(*BUSINESS_COLUMNS).alias("content_hash"), invoice_slice().alias("invoice_slice"))
        hashes, seen = lines.select("content_hash"), None
        if path_exists(spark, f"{sink}/_commits"):
            # Copies share their invoice number, hence their slice. Lines arrive roughly by
            # invoice number, so most files of the history hold none of this batch's slices.
            touched = [r.invoice_slice for r in lines.select("invoice_slice").distinct().collect()]
            seen = (committed_rows(spark, sink)
                    .filter((F.col("batch_id") < batch_id) & F.col("invoice_slice").isin(touched)))
            hashes = hashes.unionByName(seen.select("content_hash"))
        # Written first, as a stream's batches run without adaptive execution and a broadcast has a time limit.
        repeated = materialize(hashes.groupBy("content_hash").count().filter("count > 1").select("content_hash"), "repeated-lines")
        some, single = parted(lines.withColumn("content_key", content_key()), repeated, "content_hash")
        row = F.struct(*[F.col(c) for c in lines.columns])
        first = (some.groupBy("content_key").agg(F.min_by(row, F.struct("loaded_at", "line_id")).alias("_first"))
                 .select("_first.*", "content_key"))
        if seen is not None:
            first = first.join(seen.select("content_key"), "content_key", "left_anti")
        write_attempt(single.unionByName(first), sink, batch_id)

    return _start(stream, run, write, available_now=available_now)


def read_ingested_lines(spark: SparkSession, sink: str) -> DataFrame:
    return committed_rows(spark, sink).select(*LINE_COLUMNS)


# Hourly load totals ------------------------------------------------------------------------

def start_hourly_load_totals(stream: DataFrame, run: StreamRun, available_now: bool = True) -> StreamingQuery:
    """Per batch, totals per (hour of loaded_at, file); no line is ever dropped as late.

    Files are counted distinctly per hour when the totals are read, so the sink
    holds one small row per (hour, file, batch).
    """
    def transform(batch: DataFrame, batch_id: int) -> DataFrame:
        return (batch.groupBy(utc_hour("loaded_at").alias("hour_start"), "src_file")
                .agg(F.count(F.lit(1)).alias("lines"),
                     F.coalesce(F.sum("taxable_amount"), F.lit(0)).cast(MONEY_SUM).alias("taxable_amount"),
                     F.coalesce(F.sum("total_invoice_amt"), F.lit(0)).cast(MONEY_SUM).alias("total_invoice")))

    return _start(stream, run, _batch_writer(run.sink, transform), available_now=available_now)


def read_hourly_load_totals(spark: SparkSession, sink: str) -> DataFrame:
    return (committed_rows(spark, sink).groupBy("hour_start")
            .agg(F.sum("lines").cast("bigint").alias("lines"),
                 F.count_distinct("src_file").alias("files"),
                 F.sum("taxable_amount").cast(MONEY_SUM).alias("taxable_amount"),
                 F.sum("total_invoice").cast(MONEY_SUM).alias("total_invoice")))


# Alerts --------------------------------------------------------------------------------------

def late_line_alerts(stream: DataFrame, days: int = 30) -> DataFrame:
    """Lines whose invoice date is more than ``days`` whole days before their UTC arrival date."""
    inv = parse_iso_date("invoice_date")
    lag = F.datediff(utc_date("loaded_at"), inv).cast("int")
    return (stream.select("line_id", blank_if_missing("invoice_no").alias("invoice_no"), "src_file",
                          inv.alias("invoice_date"), "loaded_at", lag.alias("lag_days"))
            .filter(F.col("invoice_date").isNotNull() & (F.col("lag_days") > days)))


def narcotic_alerts(stream: DataFrame) -> DataFrame:
    """Lines of narcotic-flagged products, or else of Schedule X, with buyer licence and
    quantity; text is as stored, with null as ''."""
    reason = (F.when(is_yes("narcotic_schedule"), F.lit("flag"))
              .when(F.upper(strip_ws("drug_schedule")) == "SCHEDULE X", F.lit("schedule")))
    as_stored = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    return (stream.select("line_id", "loaded_at", as_stored("invoice_no"), as_stored("buyer_dl_no"),
                          as_stored("product_name"), "qty_packs", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def start_file_sink(rows: DataFrame, run: StreamRun, available_now: bool = True) -> StreamingQuery:
    """Append a stream's rows with Spark's file sink: each row is committed exactly once."""
    return _start(rows, run, available_now=available_now)


# Running buyer totals ------------------------------------------------------------------------

def start_buyer_running_spend(stream: DataFrame, run: StreamRun, available_now: bool = True) -> StreamingQuery:
    """Running lines, spend, packs and last arrival per buyer tax id.

    The totals live in the streaming state store (restored from the checkpoint
    after a restart); each batch writes the rows it updated, and the current
    total of a buyer is its row from the latest batch.
    """
    totals = (stream.groupBy(party_id("buyer_gst_no").alias("gstin"))
              .agg(F.count(F.lit(1)).alias("lines"),
                   F.coalesce(F.sum("total_invoice_amt"), F.lit(0)).cast(MONEY_SUM).alias("spend"),
                   F.coalesce(F.sum("qty_packs"), F.lit(0)).cast("bigint").alias("packs"),
                   F.max("loaded_at").alias("last_loaded_at")))
    writer = _batch_writer(run.sink, lambda b, i: b)
    return _start(totals, run, writer, output_mode="update", available_now=available_now)


def read_buyer_running_spend(spark: SparkSession, sink: str) -> DataFrame:
    latest = F.max_by(F.struct("lines", "spend", "packs", "last_loaded_at"), "batch_id")
    return (committed_rows(spark, sink).groupBy("gstin").agg(latest.alias("t"))
            .select("gstin", "t.lines", "t.spend", "t.packs", "t.last_loaded_at"))


# Watermarked daily GST -----------------------------------------------------------------------

def _postdated():
    return F.coalesce(parse_iso_date("invoice_date") > F.date_add(utc_date("loaded_at"), 1), F.lit(False))


def postdated_lines(stream: DataFrame) -> DataFrame:
    """Lines dated more than a day after their UTC arrival date, as they came: keying errors to be corrected.

    The day allows for invoices written where the date is ahead of UTC.
    """
    return stream.select(*LINE_COLUMNS).filter(_postdated())


def daily_gst_watermarked(stream: DataFrame, lateness: str = "3 days") -> DataFrame:
    """Daily GST totals by invoice date, each day closed once the watermark passes it.

    The event time is the invoice date. Lines whose day is already closed (older
    than the latest invoice date seen minus ``lateness``) are dropped, and a
    day's row is emitted once, when it closes. ``postdated_lines`` are left out, as
    one of them would close every day before it.
    """
    day = F.to_timestamp(parse_iso_date("invoice_date"))
    return (stream.withColumn("event_time", day).filter(F.col("event_time").isNotNull() & ~_postdated())
            .withWatermark("event_time", lateness)
            .groupBy(F.window("event_time", "1 day").alias("w"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.coalesce(F.sum("taxable_amount"), F.lit(0)).cast(MONEY_SUM).alias("taxable_amount"),
                 F.coalesce(F.sum("cgst_amt"), F.lit(0)).cast(MONEY_SUM).alias("cgst_amount"),
                 F.coalesce(F.sum("sgst_amt"), F.lit(0)).cast(MONEY_SUM).alias("sgst_amount"),
                 F.coalesce(F.sum("igst_amt"), F.lit(0)).cast(MONEY_SUM).alias("igst_amount"),
                 F.coalesce(F.sum("total_invoice_amt"), F.lit(0)).cast(MONEY_SUM).alias("total_invoice"))
            .select(F.to_date(F.col("w.start")).alias("invoice_day"), "lines", "taxable_amount",
                    "cgst_amount", "sgst_amount", "igst_amount",
                    (F.col("cgst_amount") + F.col("sgst_amount") + F.col("igst_amount"))
                    .cast(MONEY_SUM).alias("total_gst"), "total_invoice"))
