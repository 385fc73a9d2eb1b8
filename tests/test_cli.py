"""The command-line runner finds jobs and converts parameters."""

from __future__ import annotations

import pytest

from rxledger.__main__ import find_job, list_jobs, parse_value
from rxledger.plans import reports


def test_parameters_are_typed():
    assert parse_value("10") == 10 and parse_value("0.5") == 0.5
    assert parse_value("TRUE") is True and parse_value("none") is None
    assert parse_value("2024-04-01") == "2024-04-01"


def test_jobs_are_found_by_name():
    assert find_job("gst_breakdown") is reports.gst_breakdown
    assert any(line.startswith("stream_ingest_lines") for line in list_jobs())
    with pytest.raises(SystemExit):
        find_job("no_such_job")
