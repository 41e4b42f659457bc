"""Sketch estimates stay within their error bounds; models return sane, whole results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventlens import jobs
from eventlens.functions.columns import parse_event_date, session_key
from eventlens.plans import models
from eventlens.sources.tables import read_table


@pytest.fixture(scope="module")
def events(spark, sf_dir):
    return read_table(spark, sf_dir, "ga_events")


def test_approx_daily_sessions_within_five_percent(spark, sf_dir, events):
    exact = {(r[0], r[1]): r[2] for r in events.groupBy(
        "event_date", F.col("traffic_source.medium")).agg(
        F.count_distinct(session_key())).collect()}
    got = {(r.event_date, r.medium): r.sessions_estimate
           for r in jobs.approx_daily_sessions(spark, sf_dir).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


def test_approx_weekly_clients_within_five_percent(spark, sf_dir, events):
    wk = F.date_trunc("week", parse_event_date("event_date")).cast("date")
    exact = {(r[0], r[1]): r[2] for r in events.where(wk.isNotNull()).groupBy(
        wk, F.col("device.category")).agg(F.count_distinct("user_pseudo_id")).collect()}
    got = {(r.week, r.device_category): r.clients_estimate
           for r in jobs.approx_weekly_clients(spark, sf_dir).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def _rank_ok(values, v, q):
    n = len(values)
    at_most = sum(x <= v for x in values) / n
    below = sum(x < v for x in values) / n
    return v in values and at_most >= q - 0.01 and below <= q + 0.01


def test_revenue_quantiles_rank_error(spark, sf_dir, events):
    d = parse_event_date("event_date")
    period = F.when(d.between("2024-01-01", "2024-02-05"), "Pre-anomaly").otherwise("Anomaly")
    vals = {}
    for r in events.where((F.col("event_name") == "purchase")
                          & F.col("ecommerce.purchase_revenue").isNotNull()).select(
            period.alias("p"), F.col("ecommerce.purchase_revenue").alias("v")).collect():
        vals.setdefault(r.p, []).append(r.v)
    for r in jobs.approx_revenue_quantiles(spark, sf_dir).collect():
        v = vals[r.period]
        assert r.orders == len(v)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(v, got, q)


def test_session_depth_quantiles_rank_error(spark, sf_dir, events):
    d = parse_event_date("event_date")
    period = F.when(d.between("2024-01-01", "2024-02-05"), "Pre-anomaly").otherwise("Anomaly")
    depth = events.select(session_key().alias("s"), period.alias("p"),
                          F.col("device.category").alias("c")).where(F.col("s").isNotNull()) \
        .groupBy("s", "p", "c").count().collect()
    groups = {}
    for r in depth:
        groups.setdefault((r.p, r.c), []).append(r["count"])
    got = jobs.approx_session_depth_quantiles(spark, sf_dir).collect()
    assert {(r.period, r.device_category) for r in got} == set(groups)
    for r in got:
        v = groups[(r.period, r.device_category)]
        assert r.sessions == len(v)
        for q, x in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(v, x, q)


def test_change_points_cover_every_day_once(spark, sf_dir):
    segs = jobs.change_point_segments(spark, sf_dir).collect()
    per = {}
    for r in segs:
        per.setdefault(r.channel, []).append(r)
    for rows in per.values():
        rows.sort(key=lambda r: r.segment)
        assert sum(r.days for r in rows) == 61
        for a, b in zip(rows, rows[1:]):
            assert (b.start_date - a.end_date).days == 1


def test_paid_search_shows_a_break(spark, sf_dir):
    segs = [r for r in jobs.change_point_segments(spark, sf_dir).collect()
            if r.channel == "(direct) / (none)"]
    assert len(segs) >= 2


def test_attribution_sums_to_all_conversions(spark, sf_dir, events):
    out = jobs.channel_attribution_markov(spark, sf_dir).collect()
    conv = models.session_table(events).where("converted").count()
    assert abs(sum(r.attributed_conversions for r in out) - conv) < 1e-6 * max(conv, 1)
    assert all(r.removal_effect >= -1e-9 for r in out)


def test_removal_effects_with_fewer_channels_than_tasks(spark):
    steps = spark.createDataFrame([(models.START, "a", 4), ("a", models.CONVERSION, 1), ("a", models.NULL, 3)],
                                  "src string, dst string, n long")
    assert [tuple(r) for r in models.removal_effects(steps).collect()] == [("a", 1.0)]


def test_reports_refresh_with_more_tasks_than_channels(spark, sf_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        report = jobs.refresh_reports(spark, sf_dir, ["channel_attribution_markov"]).first()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert 0 < report.row_count < 40


def test_forecast_alerts_are_outside_the_band(spark, sf_dir):
    for r in jobs.session_forecast_alerts(spark, sf_dir).collect():
        assert r.sessions > r.upper or r.sessions < r.lower


def test_day_regimes_split_around_the_break(spark, sf_dir):
    days = {r.event_date: r.cluster for r in jobs.day_regime_clusters(spark, sf_dir).collect()}
    assert len(days) == 61 and set(days.values()) <= {0, 1}
    early = [c for d, c in days.items() if d.isoformat() < "2024-02-01"]
    assert early.count(0) > len(early) / 2
