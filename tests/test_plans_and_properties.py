"""Plan shape of the headline reports, and properties that must hold for any input order."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventlens import jobs
from eventlens.plans import funnels, reports
from eventlens.sources.tables import read_table
from tests.conftest import rows_match

HEADLINE = ["daily_trend", "medium_share", "period_funnel", "device_funnel",
            "daily_segment_facts"]


@pytest.fixture(scope="module")
def events(spark, sf_dir):
    return read_table(spark, sf_dir, "ga_events")


@pytest.mark.parametrize("name", HEADLINE)
def test_headline_plan_scans_once_pruned_without_python(spark, sf_dir, name):
    plan = getattr(jobs, name)(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    assert "EvalPython" not in plan
    read_schema = plan.split("ReadSchema:")[1].split("\n")[0]
    assert "items" not in read_schema and "user_properties" not in read_schema
    assert "geo" not in read_schema


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_repeating_events_leaves_the_funnel_unchanged(events):
    once = _rows(funnels.period_funnel(events))
    twice = _rows(funnels.period_funnel(events.unionByName(events)))
    assert rows_match(twice, once) is None


def test_medium_shares_add_up_to_100(events):
    df = reports.medium_share(events)
    for r in df.groupBy("period").agg(F.sum("pct_session_share").alias("s"),
                                      F.count(F.lit(1)).alias("n")).collect():
        assert abs(r.s - 100.0) <= 0.005 * r.n + 1e-9


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(parts=st.integers(min_value=1, max_value=11))
def test_segment_facts_do_not_depend_on_partitioning(events, parts):
    base = _rows(reports.daily_segment_facts(events))
    shuffled = _rows(reports.daily_segment_facts(events.repartition(parts)))
    assert rows_match(shuffled, base) is None


def test_child_counts_equal_summed_array_sizes(spark, sf_dir, events):
    counts = {r.table_name: r.row_count for r in jobs.child_table_counts(spark, sf_dir).collect()}
    for a in ("event_params", "items", "user_properties"):
        total = events.select(F.explode_outer(a).alias("e")).where(
            F.col("e").isNotNull()).count()
        assert counts[f"ga_events__{a}"] == total


def test_row_ids_are_unique_and_stable(spark, sf_dir):
    ids = jobs.assign_row_ids(spark, sf_dir).select("_row_id")
    first = sorted(r[0] for r in ids.collect())
    assert len(first) == len(set(first))
    again = sorted(r[0] for r in jobs.assign_row_ids(spark, sf_dir).repartition(5)
                   .select("_row_id").collect())
    assert again == first


def test_clustered_write_keeps_every_row(spark, sf_dir):
    table = jobs.write_partitioned_clustered(spark, sf_dir)
    src = jobs.scan_events(spark, sf_dir)
    assert table.count() == src.count()
    assert dict(table.dtypes)["event_date"] == "date"
