"""Inferred columns, published tables and the written layout, on lines and events made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from eventlens import jobs
from eventlens.sources import files
from eventlens.sources.tables import table_path

LINE = "line_id long, file_name string, line_no long, delivered_at timestamp, line string"


def _lines(spark, *texts):
    return spark.createDataFrame([(i, "f", i, dt.datetime(2024, 1, 5), t) for i, t in enumerate(texts)], LINE)


def test_lines_are_numbered_where_they_are_read(spark, tmp_path):
    (tmp_path / "a.jsonl").write_text("1\n2\n")
    (tmp_path / "b.jsonl").write_text("")
    lines = files.read_jsonl(spark, str(tmp_path))
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
    assert [(r.line_no, r.line) for r in lines.collect()] == [(1, "1"), (2, "2")]
    assert files.read_jsonl(spark, str(tmp_path / "b.jsonl")).count() == 0


def test_sampled_funnel_keeps_its_bounds(spark, sf_dir):
    exact = {r.step: r for r in jobs.period_funnel(spark, sf_dir).collect()}
    for row in jobs.sampled_period_funnel(spark, sf_dir).collect():
        for period in ("normal_period_sessions", "anomaly_period_sessions"):
            n = exact[row.step][period]
            assert row[period] % 10 == 0 and row[period] <= 10 * n
            assert n < 100 or abs(row[period] - n) <= 16 * n ** 0.5  # far outside chance


def test_anomaly_diagnosis_lists_both_faults(spark, sf_dir):
    found = {(r.finding, r.subject) for r in jobs.anomaly_diagnosis(spark, sf_dir).collect()}
    assert ("step_outage", "mobile") in found and ("attribution_shift", "searchco-cpc") in found
