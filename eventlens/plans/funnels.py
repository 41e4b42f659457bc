"""Session funnels: side-by-side periods, device splits, channels and daily grains.

The session-keyed aggregation is the only stage whose size grows with the data;
everything after it works on a handful of rows per period and segment.
"""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.columns import FUNNEL_STEPS, rounded_pct, source_medium
from eventlens.operators.funnel import funnel_counts, reached, session_step_flags, side_by_side
from eventlens.plans.common import (
    DEFAULT_SPLIT, PeriodSplit, device_col, with_session,
)



def period_funnel(events: DataFrame, split: PeriodSplit = DEFAULT_SPLIT,
                  steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """Funnel sessions for both periods, drop-off per step and its relative change.

    The first step counts every session key; later steps count sessions with an
    event of that name, the NULL-key group included. Drop-offs are rounded
    before their relative change is taken. Always one row per step.
    """
    base = with_session(events, F.col("event_name"), split=split, date_text=False)
    counts = funnel_counts(session_step_flags(base, ["period"], steps), ["period"], steps)
    out = side_by_side(counts, steps)
    return out.orderBy("pos").drop("pos", "segment")


def device_funnel(events: DataFrame, split: PeriodSplit = DEFAULT_SPLIT,
                  steps: Sequence[str] = FUNNEL_STEPS,
                  values: Sequence[str] = ("mobile", "desktop")) -> DataFrame:
    """The period funnel per device for the listed categories, without the change column.

    Rows are ordered by device, then step name alphabetically.
    """
    base = with_session(events, F.col("event_name"), device_col().alias("device"),
                        split=split, date_text=False).where(F.col("device").isin(*values))
    flags = session_step_flags(base, ["period", "device"], steps)
    counts = funnel_counts(flags, ["period", "device"], steps)
    out = side_by_side(counts, steps, segments=[("device", v) for v in values],
                       with_change=False)
    return out.select("step", F.col("segment").alias("device"), "normal_period_sessions",
                      "anomaly_period_sessions", "normal_dropoff_pct", "anomaly_dropoff_pct"
                      ).orderBy("device", "step")


def worst_funnel_step(events: DataFrame, split: PeriodSplit = DEFAULT_SPLIT,
                      steps: Sequence[str] = FUNNEL_STEPS, k: int = 1) -> DataFrame:
    """The step whose drop-off changed most between periods; ties go to the earlier step."""
    base = with_session(events, F.col("event_name"), split=split, date_text=False)
    counts = funnel_counts(session_step_flags(base, ["period"], steps), ["period"], steps)
    out = side_by_side(counts, steps).where(F.col("pct_change_in_dropoff").isNotNull())
    return (out.orderBy(F.abs("pct_change_in_dropoff").desc(), F.col("pos").asc()).limit(k)
            .select("step", "normal_dropoff_pct", "anomaly_dropoff_pct", "pct_change_in_dropoff"))


def _keyed_flags(events: DataFrame, group: list, steps: Sequence[str],
                 split: PeriodSplit | None = None, where=None) -> DataFrame:
    base = with_session(events, F.col("event_name"), *group, split=split, date_text=False)
    base = base.where(F.col("session_key").isNotNull())
    if where is not None:
        base = base.where(where)
    names = [c for c in base.columns if c not in ("session_key", "event_name", "dt")]
    if split is None and "dt" in base.columns:
        names.append("dt")
    return session_step_flags(base, names, steps)


def checkout_rate_by_device(events: DataFrame, split: PeriodSplit = DEFAULT_SPLIT,
                            from_step: str = "begin_checkout", to_step: str = "purchase"
                            ) -> DataFrame:
    """Purchase sessions over checkout sessions per device category and period."""
    flags = _keyed_flags(events, [device_col().alias("device_category")], [from_step, to_step], split)
    out = flags.groupBy("device_category", "period").agg(
        F.sum(reached(from_step)).cast("long").alias("checkout_sessions"),
        F.sum(reached(to_step)).cast("long").alias("purchase_sessions"))
    return out.withColumn("checkout_to_purchase_pct",
                          rounded_pct("purchase_sessions", "checkout_sessions"))


def daily_device_funnel(events: DataFrame, steps: Sequence[str] = FUNNEL_STEPS[1:]) -> DataFrame:
    """Funnel session counts per parsed date and device category."""
    base = with_session(events, F.col("event_name"), device_col().alias("device_category"),
                        split=DEFAULT_SPLIT, date_text=False).where(
        F.col("session_key").isNotNull())
    flags = session_step_flags(base, ["dt", "device_category"], steps)
    out = flags.groupBy(F.col("dt").alias("event_date"), "device_category").agg(
        F.count(F.lit(1)).alias("sessions"),
        *[F.sum(reached(s)).cast("long").alias(f"{s}_sessions") for s in steps])
    return out


def funnel_by_channel(events: DataFrame, split: PeriodSplit = DEFAULT_SPLIT,
                      steps: Sequence[str] = FUNNEL_STEPS[1:]) -> DataFrame:
    """Session funnel per source-medium and period, with session conversion."""
    flags = _keyed_flags(events, [source_medium().alias("source_medium")], steps, split)
    out = flags.groupBy("period", "source_medium").agg(
        F.count(F.lit(1)).alias("sessions"),
        *[F.sum(reached(s)).cast("long").alias(f"{s}_sessions") for s in steps])
    return out.withColumn("conversion_pct", rounded_pct(f"{steps[-1]}_sessions", "sessions"))


def mobile_cart_by_os_browser(events: DataFrame, split: PeriodSplit = DEFAULT_SPLIT,
                              step: str = "add_to_cart", device: str = "mobile") -> DataFrame:
    """Add-to-cart session rate per OS, OS version and browser of one device category."""
    flags = _keyed_flags(
        events, [F.col("device.operating_system").alias("operating_system"),
                 F.col("device.operating_system_version").alias("os_version"),
                 F.col("device.web_info.browser").alias("browser"),
                 device_col().alias("device")], [step], split,
        where=F.col("device") == F.lit(device))
    out = flags.groupBy("period", "operating_system", "os_version", "browser").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum(reached(step)).cast("long").alias("cart_sessions"))
    return out.withColumn("cart_rate_pct", rounded_pct("cart_sessions", "sessions"))


def sampled_period_funnel(events: DataFrame, split: PeriodSplit = DEFAULT_SPLIT,
                          steps: Sequence[str] = FUNNEL_STEPS, fraction: float = 0.1,
                          seed: int | None = None) -> DataFrame:
    """The period funnel estimated from a hash sample of session keys.

    Each key is kept with probability ``fraction`` by hashing it with ``seed``, a fresh one for
    each run unless given, so all events of a session are kept or dropped together and the
    choice does not depend on their content. Counts are scaled by ``1/fraction``.
    """
    seed = secrets.randbits(62) if seed is None else seed
    buckets = 1_000_000
    keep = F.pmod(F.xxhash64(F.lit(seed), F.col("session_key")), F.lit(buckets)) < F.lit(
        int(round(fraction * buckets)))
    base = with_session(events, F.col("event_name"), split=split, date_text=False).where(
        F.col("session_key").isNotNull() & keep)
    counts = funnel_counts(session_step_flags(base, ["period"], steps), ["period"], steps)
    out = side_by_side(counts, steps, with_change=False)
    scale = 1.0 / fraction
    return out.orderBy("pos").select(
        "step",
        F.round(F.col("normal_period_sessions") * scale).cast("long").alias(
            "normal_period_sessions"),
        F.round(F.col("anomaly_period_sessions") * scale).cast("long").alias(
            "anomaly_period_sessions"))
