"""Runnable jobs: each takes a SparkSession and the folder holding the stored tables.

``data_dir`` holds one Parquet table per name (``ga_events.parquet``,
``export_lines.parquet`` ...). Every job reads whole tables and returns a lazy
DataFrame; jobs that must leave tables behind write them under the session's
shared working folder (``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from eventlens.plans import approx, clients, diagnose, funnels, loads, merge, models, quality, reports, slices
from eventlens.sources import exports, layout
from eventlens.streaming import lines as stream_lines
from eventlens.sources.tables import (
    job_dir, new_output_dir, read_export_lines, read_table, spread, stored, table_path, work_root,
)


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ga_events")


# Reports ---------------------------------------------------------------------------------

def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_trend(_events(spark, data_dir))


def medium_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.medium_share(_events(spark, data_dir))


def medium_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.medium_daily_trend(_events(spark, data_dir))


def daily_segment_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_segment_facts(_events(spark, data_dir))


def segment_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.segment_rates(_events(spark, data_dir))


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.executive_summary(_events(spark, data_dir))


def period_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.period_kpis(_events(spark, data_dir))


def device_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.device_share(_events(spark, data_dir))


def country_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.country_conversion(_events(spark, data_dir))


def top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_pages(_events(spark, data_dir))


def top_clients_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_clients_daily(_events(spark, data_dir))


def item_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.item_performance(_events(spark, data_dir))


def transaction_revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.transaction_revenue_daily(_events(spark, data_dir))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_active_users(_events(spark, data_dir))


def event_volume_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.event_volume_by_name(_events(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.session_summary(_events(spark, data_dir))


def new_vs_returning_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.new_vs_returning_sessions(_events(spark, data_dir))


# Funnels ---------------------------------------------------------------------------------

def period_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnels.period_funnel(_events(spark, data_dir))


def device_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnels.device_funnel(_events(spark, data_dir))


def worst_funnel_step(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnels.worst_funnel_step(_events(spark, data_dir))


def checkout_rate_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnels.checkout_rate_by_device(_events(spark, data_dir))


def daily_device_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnels.daily_device_funnel(_events(spark, data_dir))


def funnel_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnels.funnel_by_channel(_events(spark, data_dir))


def mobile_cart_by_os_browser(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnels.mobile_cart_by_os_browser(_events(spark, data_dir))


def sampled_period_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnels.sampled_period_funnel(_events(spark, data_dir))


# Diagnosis -------------------------------------------------------------------------------

def medium_shift_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnose.medium_shift_ranking(_events(spark, data_dir))


def anomaly_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnose.anomaly_onset(_events(spark, data_dir))


def step_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnose.step_outages(_events(spark, data_dir))


def attribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnose.attribution_shift(_events(spark, data_dir))


def attribution_shift_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnose.attribution_shift_by_segment(_events(spark, data_dir))


def revenue_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnose.revenue_impact(_events(spark, data_dir))


def weekly_shift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnose.weekly_shift_alerts(_events(spark, data_dir))


def step_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnose.step_rate_alerts(_events(spark, data_dir))


def step_rate_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnose.step_rate_zscores(_events(spark, data_dir))


def revenue_loss_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnose.revenue_loss_drivers(_events(spark, data_dir))


def anomaly_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """All diagnoses over one checkpointed narrow projection of the event table."""
    work_root(spark)
    narrow = diagnose.diagnosis_projection(_events(spark, data_dir)).checkpoint(eager=True)
    return diagnose.anomaly_diagnosis(narrow)


def broken_slice_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return slices.broken_slices(_events(spark, data_dir))


# Clients -------------------------------------------------------------------------------------

def last_nondirect_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return clients.last_nondirect_attribution(_events(spark, data_dir))


def update_client_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime profiles of the stored clients after the re-delivered batch has come in."""
    return clients.update_client_profiles(_events(spark, data_dir), read_table(spark, data_dir, "ga_resent_events"))


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return clients.visitor_retention(_events(spark, data_dir))


# Loads and the normalized layout ----------------------------------------------------------

def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_export_lines(spark, data_dir))


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenient load of the export lines; returns the quarantine table it wrote."""
    root = new_output_dir(spark, "lenient_load")
    return loads.lenient_load(_lines(spark, data_dir), f"{root}/ga_events",
                              f"{root}/quarantine")


def load_inferred_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scripted load of the export lines into the normalized layout; returns row counts."""
    return loads.scripted_load(_lines(spark, data_dir), new_output_dir(spark, "scripted_load"))


def schema_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.schema_drift(_lines(spark, data_dir))


def export_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.export_file_manifest(_lines(spark, data_dir))


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.late_event_report(_lines(spark, data_dir))


def scan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored nested event table as it is."""
    return _events(spark, data_dir)


def read_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared load of the export lines; fails on any bad line, writing nothing."""
    return loads.declared_load(_lines(spark, data_dir),
                               f"{new_output_dir(spark, 'declared_load')}/ga_events")


def normalize_event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored events with ``event_date`` as a date (either export format)."""
    return loads.normalize_event_date(_events(spark, data_dir))


def assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored events with a stable ``_row_id`` per row, repeats included."""
    return layout.with_row_ids(_events(spark, data_dir))


def write_partitioned_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrites the stored events partitioned by date and clustered by name and platform."""
    target = f"{new_output_dir(spark, 'events_by_date')}/ga_events"
    events = loads.normalize_event_date(layout.with_row_ids(_events(spark, data_dir)))
    return layout.write_partitioned_clustered(events, target)


def infer_export_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the export lines without a declared schema; returns the fields found and their types."""
    return loads.infer_export_columns(_lines(spark, data_dir), new_output_dir(spark, "inferred_columns"))


def publish_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the stored events under a lasting name; returns them as read by that name."""
    return loads.event_sizes(loads.publish_event_table(_events(spark, data_dir), "event_table"))


def clean_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the event table without exact repeats, with typed and tidied columns; returns it."""
    return stored(quality.clean_events(_events(spark, data_dir)), "clean_events")


def merge_resent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the event table merged with the re-delivered batch; returns each event's version."""
    merged = merge.merge_resent(_events(spark, data_dir), read_table(spark, data_dir, "ga_resent_events"))
    return merge.merged_versions(stored(merged, "merged_events"))


def flatten_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the flat event table and returns it."""
    return loads.flatten_events(_events(spark, data_dir), new_output_dir(spark, "flat_events"))


def join_child_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return loads.join_child_rows(_events(spark, data_dir))


def page_view_params(spark: SparkSession, data_dir: str) -> DataFrame:
    return loads.page_view_params(_events(spark, data_dir))


def child_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return loads.child_table_counts(_events(spark, data_dir))


def items_child_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.items_child_rows(_events(spark, data_dir))


def event_param_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.event_param_columns(_events(spark, data_dir))


# Data quality ------------------------------------------------------------------------------

def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validate_events(_events(spark, data_dir))


def purchase_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.purchase_consistency_check(_events(spark, data_dir))


def tracking_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.tracking_gap_report(_events(spark, data_dir))


def bag_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.bag_key_profile(_events(spark, data_dir))


def campaign_tagging_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.campaign_tagging_audit(_events(spark, data_dir))


def strict_param_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.strict_param_conflicts(_events(spark, data_dir))


# Approximate dashboards --------------------------------------------------------------------

def approx_daily_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_daily_sessions(_events(spark, data_dir))


def approx_weekly_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_weekly_clients(_events(spark, data_dir))


def approx_session_depth_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_session_depth_quantiles(_events(spark, data_dir))


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_revenue_quantiles(_events(spark, data_dir))


# Streaming -----------------------------------------------------------------------------------

def _line_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_lines.read_line_stream(spark, stream_lines.export_lines_path(data_dir),
                                         base_path=data_dir)


def stream_dedupe_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the export lines, keeping each event identity once; returns the kept lines."""
    work = job_dir(spark, "stream_dedupe", data_dir)
    kept = stream_lines.dedupe_lines(_line_stream(spark, data_dir), f"{work}/kept",
                                     f"{work}/checkpoint")
    return kept.select("line_id", "file_name", *stream_lines.IDENTITY)


def stream_session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_lines.session_funnel(_line_stream(spark, data_dir),
                                       job_dir(spark, "stream_session_funnel", data_dir))


def live_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_lines.live_daily_counts(_line_stream(spark, data_dir),
                                          job_dir(spark, "live_daily_counts", data_dir))


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the export files into a date-partitioned event table; returns the table."""
    work = job_dir(spark, "incremental_ingest", data_dir)
    return stream_lines.incremental_ingest(_line_stream(spark, data_dir), f"{work}/ga_events",
                                           f"{work}/checkpoint", f"{work}/quarantine")


def hourly_step_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_lines.hourly_step_counts(_line_stream(spark, data_dir),
                                           job_dir(spark, "hourly_step_counts", data_dir))


def session_window_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_lines.session_window_funnel(_line_stream(spark, data_dir),
                                              job_dir(spark, "session_window_funnel", data_dir))


# Models -------------------------------------------------------------------------------------

def channel_attribution_markov(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.channel_attribution_markov(_events(spark, data_dir))


def change_point_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.change_point_segments(_events(spark, data_dir))


def session_forecast_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.session_forecast_alerts(_events(spark, data_dir))


def day_regime_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.day_regime_clusters(_events(spark, data_dir))


# Refresh ------------------------------------------------------------------------------------

# Reports and alert tables rebuilt after each ingest: those that read the shared report columns ...
SHARED_REPORTS = (
    "daily_trend", "medium_share", "medium_daily_trend", "daily_segment_facts", "segment_rates",
    "executive_summary", "period_kpis", "device_share", "country_conversion", "top_pages", "top_clients_daily",
    "transaction_revenue_daily", "daily_active_users", "event_volume_by_name", "session_summary",
    "new_vs_returning_sessions", "period_funnel", "device_funnel", "worst_funnel_step",
    "checkout_rate_by_device", "daily_device_funnel", "funnel_by_channel", "mobile_cart_by_os_browser",
    "medium_shift_ranking", "anomaly_onset", "step_outages", "attribution_shift",
    "attribution_shift_by_segment", "revenue_impact", "revenue_loss_drivers", "weekly_shift_alerts",
    "step_rate_alerts", "step_rate_zscores", "session_forecast_alerts", "anomaly_diagnosis",
    "campaign_tagging_audit", "tracking_gap_report", "channel_attribution_markov", "change_point_segments",
    "day_regime_clusters",
)
# ... and those that read whole events or export lines.
WHOLE_REPORTS = (
    "item_performance", "validate_events", "purchase_consistency_check", "bag_key_profile",
    "strict_param_conflicts", "export_file_manifest", "late_event_report", "schema_drift_check",
    "last_nondirect_attribution", "broken_slice_search", "visitor_retention",
)
REPORTS_AT_ONCE = 6


def refresh_reports(spark: SparkSession, data_dir: str, names: Sequence[str] = SHARED_REPORTS + WHOLE_REPORTS) -> DataFrame:
    """Rebuild every report and alert table, or those named, and write each to its own folder.

    The columns that most reports share are stored once and read from there. Each report is
    then published as ``report_<name>``, in place of that of the run before.
    Returns one row per report: its name, folder and row count.
    """
    shared = new_output_dir(spark, "report_columns")
    reports.report_columns(_events(spark, data_dir)).write.parquet(table_path(shared, "ga_events"))

    def rebuild(name: str) -> tuple[str, str, int]:
        path = new_output_dir(spark, f"reports/{name}")
        report = globals()[name](spark, shared if name in SHARED_REPORTS else data_dir)
        report.write.parquet(path)
        table = spark.read.schema(report.schema).parquet(path)
        layout.publish(spark, f"report_{name}", table, path)
        return name, path, table.count()

    with ThreadPoolExecutor(REPORTS_AT_ONCE) as pool:  # small reports share the cluster
        done = list(pool.map(inheritable_thread_target(spark)(rebuild), names))
    return spark.createDataFrame(done, "report string, path string, row_count long")
