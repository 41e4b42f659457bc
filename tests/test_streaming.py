"""Streaming jobs against plain-Python results, including a restart between two arrivals."""

from __future__ import annotations

import collections
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from eventlens import jobs
from eventlens.streaming import lines as stream_lines
from tests.conftest import data_root
from tests.lines_oracle import judge

IDENTITY = stream_lines.IDENTITY


@pytest.fixture(scope="module")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


def _ident(obj):
    vals = [obj.get(c) for c in IDENTITY]
    return None if any(v is None for v in vals) else tuple(str(v) for v in vals)


def _session(obj):
    user = obj.get("user_pseudo_id")
    sid = None
    for p in obj.get("event_params") or []:
        if p.get("key") == "ga_session_id":
            sid = (p.get("value") or {}).get("int_value")
            break
    return None if user is None or sid is None else f"{user}{sid}"


def test_a_job_run_again_counts_nothing_twice(spark, small_dir):
    first, again = (sorted(map(str, jobs.live_daily_counts(spark, small_dir).collect())) for _ in range(2))
    assert first == again


def test_a_larger_micro_batch_is_spread_over_more_tasks(spark, monkeypatch):
    lines = spark.range(400).select(F.col("id").alias("line_id"), F.lit("x" * 100).alias("line"))
    assert stream_lines.spread_stream(lines).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    monkeypatch.setattr(stream_lines, "TASK_CHARS", 1000)
    spread = stream_lines.spread_stream(lines)
    assert spread.rdd.getNumPartitions() == 40 and spread.count() == 400


def test_session_funnel_does_not_depend_on_the_number_of_tasks(spark, small_dir, tmp_path, monkeypatch):
    found, spread, tasks = [], stream_lines.spread_stream, set()

    def watched(lines):
        out = spread(lines)
        if not lines.isStreaming:
            tasks.add(out.rdd.getNumPartitions())
        return out

    monkeypatch.setattr(stream_lines, "spread_stream", watched)
    for chars in (1 << 40, 20_000):
        monkeypatch.setattr(stream_lines, "TASK_CHARS", chars)
        stream = stream_lines.read_line_stream(spark, stream_lines.export_lines_path(small_dir), base_path=small_dir)
        found.append(sorted(map(str, stream_lines.session_funnel(stream, str(tmp_path / str(chars))).collect())))
    assert found[0] == found[1] and len(tasks) == 2
