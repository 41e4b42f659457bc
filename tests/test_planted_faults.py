"""The diagnoses find both faults in the stored data and stay quiet on a steady series.

From 2024-02-05 mobile sessions record no add-to-cart, and most paid-search
sessions arrive labelled as direct.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from eventlens import jobs
from eventlens.plans import diagnose


def test_mobile_add_to_cart_outage(spark, sf_dir):
    runs = [r for r in jobs.step_outages(spark, sf_dir).collect()
            if r.device_category == "mobile"]
    assert any(r.start_date <= dt.date(2024, 2, 6) and r.days >= 20 for r in runs)
    alerts = {r.event_date for r in jobs.step_rate_alerts(spark, sf_dir).collect()
              if r.device_category == "mobile"}
    assert dt.date(2024, 2, 10) in alerts and dt.date(2024, 1, 15) not in alerts


def test_paid_search_turns_direct(spark, sf_dir):
    shift = {r.source_medium: r.pct_change_per_day
             for r in jobs.attribution_shift(spark, sf_dir).collect()}
    assert shift["searchco-cpc"] < -50
    assert shift["(direct)-(none)"] > 50
    onset = {r.medium: r.onset_date for r in jobs.anomaly_onset(spark, sf_dir).collect()}
    assert abs((onset["cpc"] - dt.date(2024, 2, 5)).days) <= 2


def test_quiet_on_a_steady_series(spark):
    # Made-up events for the test: one session a day per device, each adding to cart.
    rows = []
    day = dt.date(2024, 1, 1)
    while day <= dt.date(2024, 3, 1):
        for i, device in enumerate(("mobile", "desktop")):
            for name in ("session_start", "add_to_cart"):
                rows.append((day.strftime("%Y%m%d"), name, f"u{i}",
                             [("ga_session_id", (None, day.strftime("%Y%m%d"), None, None))],
                             (device,), ("shop", "cpc", None)))
        day += dt.timedelta(days=1)
    schema = ("event_date string, event_name string, user_pseudo_id string, "
              "event_params array<struct<key: string, value: struct<string_value: string, "
              "int_value: string, float_value: double, double_value: double>>>, "
              "device struct<category: string>, "
              "traffic_source struct<source: string, medium: string, name: string>")
    events = spark.createDataFrame(rows, schema)
    assert diagnose.step_outages(events).count() == 0
    assert diagnose.step_rate_alerts(events).count() == 0
    assert diagnose.weekly_shift_alerts(events).count() == 0
    assert diagnose.anomaly_onset(events).where(F.col("drop_pct") > 0).count() == 0


def test_refresh_writes_each_report(spark, sf_dir):
    names = ("daily_trend", "period_funnel", "step_outages")
    manifest = {r.report: r for r in jobs.refresh_reports(spark, sf_dir, names).collect()}
    assert set(manifest) == set(names)
    for name, r in manifest.items():
        assert spark.read.parquet(r.path).count() == r.row_count
        assert r.row_count == getattr(jobs, name)(spark, sf_dir).count()
