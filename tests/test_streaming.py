"""Streaming jobs survive a stop and restart: feeding the files in two runs on one
checkpoint gives the same final tables as the batch definitions."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from compare import assert_same_rows
from rxledger.streaming import jobs
from rxledger.streaming import plans as streams
from rxledger.streaming.jobs import StreamRun


def _split_source(base_dir: str, parts: int) -> tuple[str, list[str]]:
    """Write the lines as several Parquet files in delivery order; return the folder
    and the file names, so a test can let them arrive one by one."""
    table = pq.read_table(os.path.join(base_dir, "invoice_lines.parquet")).sort_by("line_id")
    folder = tempfile.mkdtemp(prefix="run-stream-src-", dir="/tmp")
    staged = tempfile.mkdtemp(prefix="run-stream-staged-", dir="/tmp")
    names = []
    step = -(-table.num_rows // parts)
    for i in range(parts):
        name = f"part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), os.path.join(staged, name))
        names.append(name)
    return folder, [os.path.join(staged, n) for n in names]


def _arrive(folder: str, path: str) -> None:
    os.link(path, os.path.join(folder, os.path.basename(path)))


def _run_in_two_goes(spark, base_dir, start, name):
    folder, files = _split_source(base_dir, 3)
    root = tempfile.mkdtemp(prefix=f"run-{name}-", dir="/tmp")
    run = StreamRun(checkpoint=f"{root}/checkpoint", sink=f"{root}/out")
    _arrive(folder, files[0])
    start(jobs.read_line_stream(spark, folder, max_files_per_trigger=1), run).awaitTermination()
    for f in files[1:]:
        _arrive(folder, f)
    start(jobs.read_line_stream(spark, folder, max_files_per_trigger=1), run).awaitTermination()
    # A third start with nothing new must not change the result.
    start(jobs.read_line_stream(spark, folder, max_files_per_trigger=1), run).awaitTermination()
    return run


def test_ingest_survives_restart(spark, odd_dir):
    run = _run_in_two_goes(spark, odd_dir, jobs.start_ingest_lines, "ingest")
    assert_same_rows(jobs.read_ingested_lines(spark, run.sink), odd_dir, streams.FIRST_COPIES_SQL)


def test_ingest_moves_only_lines_with_copies(spark, delivered_lines):
    folder = tempfile.mkdtemp(prefix="run-place-", dir="/tmp")
    delivered_lines.write.parquet(f"{folder}/in")
    run = StreamRun(checkpoint=f"{folder}/checkpoint", sink=f"{folder}/out")
    jobs.start_ingest_lines(jobs.read_line_stream(spark, f"{folder}/in"), run).awaitTermination()
    kept = spark.read.parquet(f"{run.sink}/batch_id=0").select("line_id", F.input_file_name().alias("at")).collect()
    assert sorted(r.line_id for r in kept) == [*range(400), 1000]      # 1001 is a copy of 1
    stretches = {}
    for r in kept:
        if r.line_id not in (1, 1000):
            stretches.setdefault(r.at, set()).add(r.line_id // 100)
    assert all(len(s) == 1 for s in stretches.values())


def test_hourly_totals_survive_restart(spark, odd_dir):
    run = _run_in_two_goes(spark, odd_dir, jobs.start_hourly_load_totals, "hourly")
    assert_same_rows(jobs.read_hourly_load_totals(spark, run.sink), odd_dir, streams.HOURLY_LOAD_TOTALS_SQL)


def test_buyer_totals_survive_restart(spark, odd_dir):
    run = _run_in_two_goes(spark, odd_dir, jobs.start_buyer_running_spend, "buyers")
    assert_same_rows(jobs.read_buyer_running_spend(spark, run.sink), odd_dir, streams.BUYER_RUNNING_TOTALS_SQL)


def test_watermark_closes_days_and_drops_late_lines(spark, sf0001):
    run = _run_in_two_goes(spark, sf0001,
                           lambda s, r: jobs.start_file_sink(jobs.daily_gst_watermarked(s, "2 days"), r), "daily")
    days = spark.read.parquet(run.sink)
    rows = days.collect()
    assert len(rows) == len({r.invoice_day for r in rows})       # each day emitted once
    assert all(r.total_gst == r.cgst_amount + r.sgst_amount + r.igst_amount for r in rows)


def test_a_replayed_batch_counts_once(spark):
    sink = tempfile.mkdtemp(prefix="run-replay-", dir="/tmp") + "/out"
    rows = spark.createDataFrame([("g1", 1), ("g2", 2)], "gstin string, lines long")
    jobs.write_attempt(rows, sink, 0)
    jobs.write_attempt(rows, sink, 0)          # the same batch written again after a restart
    jobs.write_attempt(rows.limit(1), sink, 1)
    got = jobs.committed_rows(spark, sink).groupBy("batch_id").count().orderBy("batch_id").collect()
    assert [(r.batch_id, r["count"]) for r in got] == [(0, 2), (1, 1)]


def test_watermark_drops_lines_for_closed_days(spark):
    from rxledger.schema import RAW_LINE_SCHEMA
    import datetime as dt

    fields = [f.name for f in RAW_LINE_SCHEMA.fields]

    def line(i, day, amount):
        # Invented lines: only the fields the daily totals use are filled.
        r = dict.fromkeys(fields)
        r.update(line_id=i, src_file=f"f{i}", loaded_at=dt.datetime(2024, 6, 1), invoice_date=day,
                 taxable_amount=amount, cgst_amt=amount, sgst_amt=amount, igst_amt=amount,
                 total_invoice_amt=amount)
        return tuple(r[c] for c in fields)

    import decimal
    D = decimal.Decimal
    folder = tempfile.mkdtemp(prefix="run-wm-src-", dir="/tmp")
    root = tempfile.mkdtemp(prefix="run-wm-", dir="/tmp")
    run = StreamRun(checkpoint=f"{root}/checkpoint", sink=f"{root}/out")
    batches = [[line(1, "2024-05-01", D("1.00")), line(2, "2024-05-10", D("2.00")),
                line(6, "2052-05-10", D("32.00"))],    # mistyped year: set aside, closes no day
               [line(3, "2024-05-02", D("4.00")),     # day closed: watermark is 05-10 minus 2 days
                line(4, "2024-05-09", D("8.00")),     # within the allowance: still counted
                line(5, "2024-05-20", D("16.00"))]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, RAW_LINE_SCHEMA).coalesce(1).write.parquet(f"{folder}/b{i}")
        src = jobs.read_line_stream(spark, f"{folder}/b*")
        jobs.start_file_sink(jobs.daily_gst_watermarked(src, "2 days"), run).awaitTermination()
    days = {str(r.invoice_day): r.taxable_amount for r in spark.read.parquet(run.sink).collect()}
    assert days == {"2024-05-01": D("1.00"), "2024-05-09": D("8.00"), "2024-05-10": D("2.00")}
    aside = jobs.postdated_lines(spark.read.schema(RAW_LINE_SCHEMA).parquet(f"{folder}/b*"))
    assert [r.line_id for r in aside.collect()] == [6]
