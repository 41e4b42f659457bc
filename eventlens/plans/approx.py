"""Approximate dashboards: sketch aggregates whose state is fixed-size per group.

DataSketches HLL (``hll_sketch_agg``) and the Greenwald-Khanna summary behind
``percentile_approx`` merge partial states across tasks, so neither a hot group
nor a large one is ever gathered in one place. The HLL sketch keeps a list of
26-bit coupons while a group is small, so small groups come out practically
exact; large ones get the register estimate. Group keys and exact counts stay
exact; only the estimate columns are approximate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.plans.common import DEFAULT_SPLIT, PeriodSplit, device_col, revenue_col, with_session
from eventlens.functions.columns import parse_event_date

# log2 of the HLL register count: 2^14 registers give a relative standard error
# near 0.8%, so a 5% bound is about six standard errors.
HLL_LG_K = 14

# Accuracy of the quantile summaries: rank error at most 1/ACCURACY.
QUANTILE_ACCURACY = 10_000

QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct(c: str, lg_k: int = HLL_LG_K) -> F.Column:
    """Estimated number of distinct non-null values of ``c`` (a mergeable sketch)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k))


def approx_daily_sessions(events: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct sessions per event date (text) and medium."""
    base = with_session(events, F.col("traffic_source.medium").alias("medium"))
    return base.groupBy("event_date", "medium").agg(
        approx_distinct("session_key", lg_k).alias("sessions_estimate"))


def approx_weekly_clients(events: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct clients per Monday-start week and device category."""
    d = parse_event_date("event_date")
    base = events.select(F.date_trunc("week", d).cast("date").alias("week"),
                         device_col().alias("device_category"), "user_pseudo_id")
    return base.where(F.col("week").isNotNull()).groupBy("week", "device_category").agg(
        approx_distinct("user_pseudo_id", lg_k).alias("clients_estimate"))


def approx_session_depth_quantiles(events: DataFrame, split: PeriodSplit = DEFAULT_SPLIT,
                                   accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of events per session, per period and device.

    Depth is first counted exactly per (session, period, device); only the
    quantiles over those depths are summarized.
    """
    base = with_session(events, device_col().alias("device_category"), split=split,
                        date_text=False).where(F.col("session_key").isNotNull())
    depth = base.groupBy("session_key", "period", "device_category").agg(
        F.count(F.lit(1)).alias("depth"))
    q = F.percentile_approx("depth", list(QUANTILES), accuracy)
    return depth.groupBy("period", "device_category").agg(
        F.count(F.lit(1)).alias("sessions"), q.alias("q")).select(
        "period", "device_category", "sessions",
        *[F.col("q")[i].cast("long").alias(f"p{round(p * 100)}")
          for i, p in enumerate(QUANTILES)])


def approx_revenue_quantiles(events: DataFrame, split: PeriodSplit = DEFAULT_SPLIT,
                             accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Order-value percentiles per period over purchase events with a revenue."""
    d = parse_event_date("event_date")
    base = events.where(F.col("event_name") == "purchase").select(
        split.label(d).alias("period"), revenue_col().alias("revenue")).where(
        F.col("revenue").isNotNull())
    q = F.percentile_approx("revenue", list(QUANTILES), accuracy)
    return base.groupBy("period").agg(F.count(F.lit(1)).alias("orders"), q.alias("q")).select(
        "period", "orders",
        *[F.col("q")[i].cast("double").alias(f"p{round(p * 100)}")
          for i, p in enumerate(QUANTILES)])
