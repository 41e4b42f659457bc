"""Anomaly diagnosis: when a metric dropped, where it dropped and what it cost.

Absence is the signal here: a channel that vanishes has no rows at all. Date and
week spines are therefore built per series from a calendar ``sequence`` over the
analysed range (bounded by the number of days, not by the data), never by a
cross join with the data.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.columns import ANOMALY, BASELINE, rounded_pct, session_id, source_medium
from eventlens.operators.funnel import reached, session_step_flags
from eventlens.plans.common import (
    DEFAULT_SPLIT, PeriodSplit, device_col, medium_col, revenue_col, with_session,
)
from eventlens.plans.reports import period_medium_sessions
from eventlens.sources.tables import stored


def _pivot_periods(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """(keys, period, value) -> keys, pre_<value>, anomaly_<value>; absent periods give 0."""
    return df.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(F.col("period") == BASELINE, F.col(value))), F.lit(0))
        .cast("long").alias("pre"),
        F.coalesce(F.sum(F.when(F.col("period") == ANOMALY, F.col(value))), F.lit(0))
        .cast("long").alias("anomaly"))


def medium_shift_ranking(events: DataFrame, split: PeriodSplit = DEFAULT_SPLIT) -> DataFrame:
    """Media ranked by the absolute and relative change of their sessions between periods.

    Equal values share a rank and the next rank skips. The ranking windows run
    over one row per medium.
    """
    wide = _pivot_periods(period_medium_sessions(events, split), ["medium"], "sessions")
    wide = wide.select("medium", F.col("pre").alias("pre_sessions"),
                       F.col("anomaly").alias("anomaly_sessions"),
                       (F.col("anomaly") - F.col("pre")).alias("abs_change"))
    wide = wide.withColumn("pct_change", rounded_pct("abs_change", "pre_sessions"))
    return wide.select(
        "medium", "pre_sessions", "anomaly_sessions", "abs_change", "pct_change",
        F.rank().over(Window.orderBy(F.abs("abs_change").desc())).cast("int").alias("abs_rank"),
        F.rank().over(Window.orderBy(F.abs("pct_change").desc_nulls_last())).cast("int")
        .alias("pct_rank"))


def daily_spine(daily: DataFrame, series: Sequence[str], date_col: str, value: str,
                start, end, step: str = "1 day") -> DataFrame:
    """Fill every date (or week) of ``[start, end]`` per series, 0 where absent.

    Each series is gathered into one map of at most (end - start)/step entries,
    then expanded against a calendar ``sequence``; ``pos`` numbers the dates.
    """
    in_range = daily.where(F.col(date_col).between(F.lit(start), F.lit(end)))
    maps = in_range.groupBy(*series).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(date_col), F.col(value)))).alias("m"))
    cal = F.sequence(F.lit(start), F.lit(end), F.expr(f"INTERVAL {step}"))
    return maps.select(*series, F.posexplode(cal).alias("pos", date_col), "m").select(
        *series, "pos", date_col,
        F.coalesce(F.try_element_at("m", F.col(date_col)), F.lit(0)).cast("long").alias(value))


def anomaly_onset(events: DataFrame, split: PeriodSplit = DEFAULT_SPLIT, days: int = 7
                  ) -> DataFrame:
    """Per medium, the date its daily sessions dropped most: next-``days`` mean vs previous.

    Both frames must be full and inside the analysed range; the earliest date
    wins ties, and only media whose largest drop is positive are reported.
    """
    base = with_session(events, medium_col().alias("medium"), split=split, date_text=False)
    daily = (base.where(F.col("medium").isNotNull() & F.col("dt").isNotNull())
             .groupBy("dt", "medium").agg(F.count_distinct("session_key").alias("sessions")))
    spine = daily_spine(daily, ["medium"], "dt", "sessions", split.start, split.end)
    n_days = (split.end - split.start).days + 1
    w = Window.partitionBy("medium").orderBy("pos")
    framed = spine.select(
        "medium", "pos", "dt",
        F.sum("sessions").over(w.rowsBetween(-days, -1)).alias("before"),
        F.sum("sessions").over(w.rowsBetween(0, days - 1)).alias("after")
    ).where((F.col("pos") >= days) & (F.col("pos") <= n_days - days))
    framed = framed.withColumn("drop", F.col("before") - F.col("after"))
    best = framed.withColumn("rn", F.row_number().over(
        Window.partitionBy("medium").orderBy(F.col("drop").desc(), F.col("dt").asc())))
    return best.where((F.col("rn") == 1) & (F.col("drop") > 0)).select(
        "medium", F.col("dt").alias("onset_date"),
        (F.col("before") / F.lit(float(days))).alias("before_mean"),
        (F.col("after") / F.lit(float(days))).alias("after_mean"),
        rounded_pct("drop", "before").alias("drop_pct"))


def step_outages(events: DataFrame, step: str = "add_to_cart", min_days: int = 3) -> DataFrame:
    """Runs of consecutive days on which a device has sessions but no event of ``step``.

    Gaps and islands: among outage days, ``date - row_number`` is constant within
    a run of consecutive calendar days.
    """
    base = with_session(events, device_col().alias("device_category"), F.col("event_name"),
                        split=DEFAULT_SPLIT, date_text=False)
    daily = (base.where(F.col("device_category").isNotNull() & F.col("dt").isNotNull())
             .groupBy("device_category", "dt")
             .agg(F.count("session_key").alias("keyed"),
                  F.count_if(F.col("event_name") == F.lit(step)).alias("hits")))
    out_days = daily.where((F.col("keyed") > 0) & (F.col("hits") == 0))
    rn = F.row_number().over(Window.partitionBy("device_category").orderBy("dt"))
    runs = (out_days.withColumn("grp", F.date_sub(F.col("dt"), rn))
            .groupBy("device_category", "grp")
            .agg(F.min("dt").alias("start_date"), F.max("dt").alias("end_date")))
    runs = runs.withColumn("days", (F.datediff("end_date", "start_date") + 1).cast("int"))
    return runs.where(F.col("days") >= min_days).select(
        "device_category", "start_date", "end_date", "days")


def attribution_shift(events: DataFrame, split: PeriodSplit = DEFAULT_SPLIT) -> DataFrame:
    """Sessions per source-medium in each period, in total and per day, and their change.

    Per-day values divide by the fixed period lengths; the per-day change is
    computed exactly as ``(a*Lb - p*La) / (p*La)``.
    """
    base = with_session(events, source_medium().alias("source_medium"), split=split,
                        date_text=False)
    per = base.groupBy("period", "source_medium").agg(
        F.count_distinct("session_key").alias("sessions"))
    wide = _pivot_periods(per, ["source_medium"], "sessions")
    lb, la = split.baseline_days, split.anomaly_days
    p, a = F.col("pre"), F.col("anomaly")
    return wide.select(
        "source_medium", p.alias("pre_sessions"), a.alias("anomaly_sessions"),
        (p / F.lit(float(lb))).alias("pre_per_day"),
        (a / F.lit(float(la))).alias("anomaly_per_day"),
        rounded_pct(a - p, p).alias("pct_change_total"),
        rounded_pct(a * F.lit(lb) - p * F.lit(la), p * F.lit(la)).alias("pct_change_per_day"))


def attribution_shift_by_segment(events: DataFrame, split: PeriodSplit = DEFAULT_SPLIT,
                                 channel: str = "searchco-cpc",
                                 dims: Sequence[tuple[str, str]] = (
                                     ("device", "device.category"),
                                     ("os", "device.operating_system"))) -> DataFrame:
    """One channel's session change per segment of each dimension, beside its total.

    Each event of the channel is expanded into one row per dimension (like
    grouping sets) after the channel filter, so only that channel is multiplied.
    """
    segs = [F.struct(F.lit("all").alias("dimension"), F.lit(None).cast("string").alias("segment"))]
    segs += [F.struct(F.lit(name).alias("dimension"), F.col(path).alias("segment"))
             for name, path in dims]
    base = with_session(events, source_medium().alias("sm"), F.array(*segs).alias("segs"),
                        split=split, date_text=False).where(F.col("sm") == F.lit(channel))
    per = (base.select("session_key", "period", F.inline("segs"))
           .groupBy("dimension", "segment", "period")
           .agg(F.count_distinct("session_key").alias("sessions")))
    wide = _pivot_periods(per, ["dimension", "segment"], "sessions")
    return wide.select("dimension", "segment", F.col("pre").alias("pre_sessions"),
                       F.col("anomaly").alias("anomaly_sessions"),
                       rounded_pct(F.col("anomaly") - F.col("pre"), F.col("pre"))
                       .alias("pct_change"))


def revenue_impact(events: DataFrame, split: PeriodSplit = DEFAULT_SPLIT) -> DataFrame:
    """Lost revenue: baseline revenue per session times anomaly sessions, minus actual."""
    base = with_session(events, revenue_col().alias("revenue"), split=split, date_text=False)
    per = base.groupBy("period").agg(
        F.count_distinct("session_key").alias("sessions"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))

    def pick(c: str, p: str) -> Column:
        return F.max(F.when(F.col("period") == p, F.col(c)))

    one = per.agg(pick("sessions", BASELINE).alias("ps"), pick("revenue", BASELINE).alias("pr"),
                  F.coalesce(pick("sessions", ANOMALY), F.lit(0)).alias("anomaly_sessions"),
                  F.coalesce(pick("revenue", ANOMALY), F.lit(0.0)).alias("actual_revenue"))
    rps = F.try_divide(F.col("pr"), F.col("ps").cast("double"))
    expected = rps * F.col("anomaly_sessions")
    return one.select(rps.alias("baseline_revenue_per_session"), "anomaly_sessions",
                      expected.alias("expected_revenue"), "actual_revenue",
                      (expected - F.col("actual_revenue")).alias("lost_revenue"))


def weekly_shift_alerts(events: DataFrame, split: PeriodSplit = DEFAULT_SPLIT,
                        threshold: float = 50) -> DataFrame:
    """Source-mediums whose weekly sessions move more than ``threshold`` percent.

    Weeks start on Monday; only weeks wholly inside the analysed range count, a
    missing week counts 0, and a rise from 0 always alerts.
    """
    base = with_session(events, source_medium().alias("source_medium"), split=split,
                        date_text=False)
    weekly = (base.where(F.col("source_medium").isNotNull() & F.col("dt").isNotNull())
              .select("source_medium", "session_key",
                      F.date_trunc("week", F.col("dt")).cast("date").alias("week_start"))
              .groupBy("source_medium", "week_start")
              .agg(F.count_distinct("session_key").alias("sessions")))
    first = split.start + _dt.timedelta(days=(7 - split.start.weekday()) % 7)
    last = split.end - _dt.timedelta(days=6)
    last = last - _dt.timedelta(days=last.weekday())
    spine = daily_spine(weekly, ["source_medium"], "week_start", "sessions", first, last,
                        step="7 days")
    w = Window.partitionBy("source_medium").orderBy("pos")
    cmp = spine.withColumn("prev_sessions", F.lag("sessions").over(w)).where(
        F.col("prev_sessions").isNotNull())
    s, prev = F.col("sessions"), F.col("prev_sessions")
    alert = (((prev > 0) & (F.abs(s - prev) * F.lit(100) > F.lit(threshold) * prev))
             | ((prev == 0) & (s > 0)))
    return cmp.where(alert).select(
        "source_medium", "week_start", "prev_sessions", "sessions",
        rounded_pct(s - prev, prev).alias("pct_change"),
        F.when(s > prev, "up").otherwise("down").alias("direction"))


def daily_step_rates(events: DataFrame, split: PeriodSplit, step: str) -> DataFrame:
    """Per device and parsed date: keyed sessions and sessions reaching ``step``."""
    base = with_session(events, device_col().alias("device_category"), F.col("event_name"),
                        split=split, date_text=False).where(
        F.col("session_key").isNotNull() & F.col("device_category").isNotNull())
    flags = session_step_flags(base, ["dt", "device_category", "period"], [step])
    return flags.groupBy("device_category", "dt", "period").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum(reached(step)).cast("long").alias("step_sessions"))


def step_rate_alerts(events: DataFrame, split: PeriodSplit = DEFAULT_SPLIT,
                     step: str = "add_to_cart", ratio: float = 0.5) -> DataFrame:
    """Days when a device's step session rate falls below ``ratio`` times its baseline rate."""
    daily = daily_step_rates(events, split, step)
    w = Window.partitionBy("device_category")
    base_s = F.sum(F.when(F.col("period") == BASELINE, F.col("sessions"))).over(w)
    base_k = F.sum(F.when(F.col("period") == BASELINE, F.col("step_sessions"))).over(w)
    d = daily.select("*", base_s.alias("bs"), base_k.alias("bk"))
    low = (F.col("step_sessions") * F.col("bs")).cast("double") < (
        F.lit(float(ratio)) * F.col("bk") * F.col("sessions"))
    return d.where((F.col("sessions") > 0) & (F.col("bk") > 0) & low).select(
        "device_category", F.col("dt").alias("event_date"), "sessions", "step_sessions",
        rounded_pct("step_sessions", "sessions").alias("rate_pct"),
        rounded_pct("bk", "bs").alias("baseline_pct"))


def step_rate_zscores(events: DataFrame, split: PeriodSplit = DEFAULT_SPLIT,
                      step: str = "add_to_cart") -> DataFrame:
    """Daily step session rate per device with its z-score against baseline daily rates."""
    daily = daily_step_rates(events, split, step).withColumn(
        "rate", F.col("step_sessions") / F.col("sessions"))
    w = Window.partitionBy("device_category")
    in_base = F.col("period") == BASELINE
    mean = F.avg(F.when(in_base, F.col("rate"))).over(w)
    sd = F.stddev_samp(F.when(in_base, F.col("rate"))).over(w)
    d = daily.select("*", mean.alias("m"), sd.alias("sd"))
    z = F.when(F.col("sd") != 0, (F.col("rate") - F.col("m")) / F.col("sd"))
    return d.select("device_category", F.col("dt").alias("event_date"), "sessions", "rate",
                    z.alias("z"))


def revenue_loss_drivers(events: DataFrame, split: PeriodSplit = DEFAULT_SPLIT) -> DataFrame:
    """Lost revenue per device and medium, split into its two causes.

    ``rate_loss`` is what the segment's anomaly sessions would have earned at its baseline
    revenue per session, less what they did earn. ``mix_loss`` values the sessions that the
    segment lost against its baseline share of all sessions. Both are negative for a gain
    and null if there was no baseline session at all; over all segments they add up to the
    whole loss.
    """
    base = with_session(events, device_col().alias("device_category"), medium_col().alias("medium"),
                        revenue_col().alias("revenue"), split=split, date_text=False)
    pre = F.col("period") == BASELINE
    per_session = (base.where(F.col("session_key").isNotNull())
                   .groupBy("device_category", "medium", "session_key")
                   .agg(F.max(pre).alias("pre"), F.max(~pre).alias("post"),
                        F.sum(F.when(pre, F.col("revenue"))).alias("pre_revenue"),
                        F.sum(F.when(~pre, F.col("revenue"))).alias("anomaly_revenue")))
    segments = stored(per_session.groupBy("device_category", "medium").agg(
        F.count_if("pre").alias("pre_sessions"), F.count_if("post").alias("anomaly_sessions"),
        *(F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("pre_revenue", "anomaly_revenue"))), "revenue_segments")
    pre_total, anomaly_total = (segments.agg(F.sum(c)).scalar() for c in ("pre_sessions", "anomaly_sessions"))
    per_pre_session = F.coalesce(F.try_divide("pre_revenue", "pre_sessions"), F.lit(0.0))
    known = pre_total > 0
    return segments.select(
        "*", F.when(known, per_pre_session * F.col("anomaly_sessions") - F.col("anomaly_revenue")).alias("rate_loss"),
        F.when(known, per_pre_session * (F.try_divide(anomaly_total * F.col("pre_sessions"), pre_total)
                                         - F.col("anomaly_sessions"))).alias("mix_loss"))


def anomaly_diagnosis(events: DataFrame, split: PeriodSplit = DEFAULT_SPLIT,
                      shift_threshold: float = 50.0) -> DataFrame:
    """One findings table assembled from every diagnosis.

    Rows: ``finding`` kind, ``subject`` (medium, device, channel or step), the
    dates it covers, a headline ``value`` (percent or days) and a short
    ``detail``. Call it on a narrow persisted projection of the events (see
    :func:`diagnosis_projection`) so the six diagnoses do not each rescan the
    wide table.
    """
    parts = []
    on = anomaly_onset(events, split)
    parts.append(on.select(
        F.lit("traffic_drop_onset").alias("finding"), F.col("medium").alias("subject"),
        F.col("onset_date").alias("start_date"), F.lit(None).cast("date").alias("end_date"),
        F.col("drop_pct").alias("value"),
        F.format_string("daily sessions %.2f -> %.2f", "before_mean", "after_mean")
        .alias("detail")))
    so = step_outages(events)
    parts.append(so.select(
        F.lit("step_outage").alias("finding"), F.col("device_category").alias("subject"),
        "start_date", "end_date", F.col("days").cast("double").alias("value"),
        F.lit("sessions without add_to_cart").alias("detail")))
    sh = attribution_shift(events, split).where(
        F.col("pct_change_per_day").isNull()  # a channel without baseline sessions
        | (F.abs("pct_change_per_day") >= F.lit(shift_threshold)))
    parts.append(sh.select(
        F.lit("attribution_shift").alias("finding"), F.col("source_medium").alias("subject"),
        F.lit(split.baseline_end + _dt.timedelta(days=1)).alias("start_date"),
        F.lit(split.end).alias("end_date"), F.col("pct_change_per_day").alias("value"),
        F.format_string("sessions/day %.2f -> %.2f", "pre_per_day", "anomaly_per_day")
        .alias("detail")))
    wk = weekly_shift_alerts(events, split)
    parts.append(wk.select(
        F.lit("weekly_shift_alert").alias("finding"), F.col("source_medium").alias("subject"),
        F.col("week_start").alias("start_date"), F.date_add("week_start", 6).alias("end_date"),
        F.col("pct_change").alias("value"),
        F.format_string("%s: %d -> %d sessions", "direction", "prev_sessions", "sessions")
        .alias("detail")))
    sr = step_rate_alerts(events, split)
    parts.append(sr.select(
        F.lit("step_rate_alert").alias("finding"), F.col("device_category").alias("subject"),
        F.col("event_date").alias("start_date"), F.col("event_date").alias("end_date"),
        F.col("rate_pct").alias("value"),
        F.format_string("add_to_cart rate %.2f%% vs baseline %.2f%%", "rate_pct",
                        "baseline_pct").alias("detail")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def diagnosis_projection(events: DataFrame) -> DataFrame:
    """The few nested leaves the diagnoses read, in the stored nested shape.

    Writing this once (a checkpoint) lets several diagnoses share one scan of
    the wide table; the report functions run on it unchanged.
    """
    return events.select(
        "event_date", "event_name", "user_pseudo_id",
        F.array(F.struct(F.lit("ga_session_id").alias("key"),
                         F.struct(session_id().alias("int_value")).alias("value"))).alias("event_params"),
        F.struct(F.col("device.category").alias("category"),
                 F.col("device.operating_system").alias("operating_system")).alias("device"),
        F.struct(F.col("traffic_source.medium").alias("medium"),
                 F.col("traffic_source.source").alias("source")).alias("traffic_source"),
        F.struct(F.col("ecommerce.purchase_revenue").alias("purchase_revenue"),
                 F.col("ecommerce.transaction_id").alias("transaction_id")).alias("ecommerce"))
