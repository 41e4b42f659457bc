"""Session, revenue and channel reports over the nested event table.

Every function takes the stored event DataFrame (nested export layout) and
returns a lazy DataFrame. Sessions are distinct non-NULL session keys counted at
the grain each report names, so totals differ between reports on purpose.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.columns import (
    FUNNEL_STEPS, bag_value, micros_to_timestamp, parse_event_date, ratio, rounded_pct,
    session_id, source_medium, step_flag,
)
from eventlens.operators.metrics import rolling_average, share_of_total, step_event_counts
from eventlens.plans.common import (
    DEFAULT_SPLIT, PeriodSplit, device_col, medium_col, revenue_col, txn_col, with_session,
)



def daily_trend(events: DataFrame, preceding: int = 7) -> DataFrame:
    """Sessions, distinct transactions, revenue and conversion per date, with rolling means.

    The rolling means cover the row and ``preceding`` rows before it (8 rows by
    default), counting rows rather than calendar days. The window runs after the
    aggregation to dates, so its single partition holds one row per date.
    """
    base = with_session(events, txn_col().alias("transaction_id"), revenue_col().alias("revenue"))
    daily = base.groupBy("event_date").agg(
        F.count_distinct("session_key").alias("sessions"),
        F.count_distinct("transaction_id").alias("purchases"),
        F.sum("revenue").alias("purchase_revenue"))
    daily = daily.withColumn("cvr_pct", rounded_pct("purchases", "sessions"))
    daily = rolling_average(daily, {"rolling_7d_sessions": "sessions",
                                    "rolling_7d_purchase_revenue": "purchase_revenue"},
                            order=[F.col("event_date").asc_nulls_first()], preceding=preceding)
    return daily.select("event_date", "sessions", "purchases", "purchase_revenue", "cvr_pct",
                        "rolling_7d_sessions", "rolling_7d_purchase_revenue"
                        ).orderBy(F.col("event_date").asc_nulls_first())


def daily_medium_sessions(events: DataFrame, split: PeriodSplit | None = None) -> DataFrame:
    """Distinct sessions per (event_date text, medium); a session counts on each date."""
    base = with_session(events, medium_col().alias("medium"))
    daily = base.groupBy("event_date", "medium").agg(
        F.count_distinct("session_key").alias("sessions"))
    if split is not None:
        daily = daily.withColumn("period", split.label(parse_event_date("event_date")))
    return daily


def period_medium_sessions(events: DataFrame, split: PeriodSplit = DEFAULT_SPLIT) -> DataFrame:
    """Daily distinct sessions per medium summed up to (period, medium)."""
    return (daily_medium_sessions(events, split).groupBy("period", "medium")
            .agg(F.sum("sessions").cast("long").alias("sessions")))


def medium_share(events: DataFrame, split: PeriodSplit = DEFAULT_SPLIT) -> DataFrame:
    """Sessions per medium and period, and each medium's share of its period."""
    per = share_of_total(period_medium_sessions(events, split), "sessions", ["period"],
                         "pct_session_share")
    return per.select("period", "medium", "sessions", "pct_session_share").orderBy(
        F.col("medium").asc_nulls_first(), F.col("period").desc())


def medium_daily_trend(events: DataFrame, preceding: int = 7) -> DataFrame:
    """Daily sessions per medium with a rolling mean over the medium's previous rows."""
    daily = daily_medium_sessions(events)
    daily = rolling_average(daily, {"rolling_7d_sessions": "sessions"},
                            order=[F.col("event_date").asc_nulls_first()],
                            preceding=preceding, partition=["medium"])
    return daily.select("event_date", "medium", "sessions", "rolling_7d_sessions")


def daily_segment_facts(events: DataFrame, split: PeriodSplit = DEFAULT_SPLIT) -> DataFrame:
    """Per date, source-medium, device and period: sessions, step events and revenue.

    Step columns count events, not sessions; revenue is 0.0 when no event has any.
    """
    base = with_session(events, source_medium().alias("source_medium"),
                        device_col().alias("device_category"), F.col("event_name"),
                        revenue_col().alias("revenue"), split=split, date_text=False)
    steps = FUNNEL_STEPS[1:]
    out = base.groupBy(F.col("dt").alias("event_date"), "source_medium", "device_category",
                       "period").agg(
        F.count_distinct("session_key").alias("sessions"),
        *step_event_counts("event_name", steps),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("purchase_revenue"))
    return out


def segment_rates(events: DataFrame, split: PeriodSplit = DEFAULT_SPLIT,
                  by: tuple[str, ...] = ("period", "device_category")) -> DataFrame:
    """Step-to-step event ratios and revenue per session at a coarser grain of the facts.

    Sessions are the facts' per-cell counts summed as they are.
    """
    facts = daily_segment_facts(events, split)
    sums = facts.groupBy(*by).agg(
        *[F.sum(c).cast("long").alias(c) for c in
          ("sessions", "view_item", "add_to_cart", "begin_checkout", "purchase")],
        F.sum("purchase_revenue").alias("purchase_revenue"))
    return sums.select(
        *by, "sessions", "view_item", "add_to_cart", "begin_checkout", "purchase",
        "purchase_revenue",
        rounded_pct("add_to_cart", "view_item").alias("view_to_cart_pct"),
        rounded_pct("begin_checkout", "add_to_cart").alias("cart_to_checkout_pct"),
        rounded_pct("purchase", "begin_checkout").alias("checkout_to_purchase_pct"),
        ratio("purchase_revenue", "sessions").alias("revenue_per_session"))


def executive_summary(events: DataFrame) -> DataFrame:
    """One row per date: sessions, purchases, conversion, dominant medium, mobile purchases.

    The dominant medium has the most distinct sessions that date; ties go to the
    smallest text. Both aggregates are at date grain, so their join is small.
    """
    base = with_session(events, txn_col().alias("transaction_id"), medium_col().alias("medium"),
                        device_col().alias("device")).where(F.col("event_date").isNotNull())
    daily = base.groupBy("event_date").agg(
        F.count_distinct("session_key").alias("sessions"),
        F.count_distinct("transaction_id").alias("purchases"),
        F.count_distinct(F.when(F.col("device") == "mobile", F.col("transaction_id"))
                         ).alias("mobile_purchases"))
    per_medium = (base.where(F.col("medium").isNotNull())
                  .groupBy("event_date", "medium")
                  .agg(F.count_distinct("session_key").alias("s")))
    dominant = per_medium.groupBy("event_date").agg(
        F.min_by("medium", F.struct((-F.col("s")).alias("neg"), F.col("medium"))
                 ).alias("dominant_medium"))
    return (daily.join(dominant, "event_date", "left")
            .select("event_date", "sessions", "purchases",
                    rounded_pct("purchases", "sessions").alias("cvr_pct"),
                    "dominant_medium", "mobile_purchases")
            .orderBy("event_date"))


def period_kpis(events: DataFrame, split: PeriodSplit = DEFAULT_SPLIT) -> DataFrame:
    """Days, sessions, transactions, conversion, revenue and revenue per session per period."""
    base = with_session(events, txn_col().alias("transaction_id"), revenue_col().alias("revenue"),
                        split=split)
    out = base.groupBy("period").agg(
        F.count_distinct("event_date").alias("days"),
        F.count_distinct("session_key").alias("sessions"),
        F.count_distinct("transaction_id").alias("transactions"),
        F.sum("revenue").alias("revenue"))
    return out.select("period", "days", "sessions", "transactions",
                      rounded_pct("transactions", "sessions").alias("cvr_pct"), "revenue",
                      ratio("revenue", "sessions").alias("revenue_per_session"))


def device_share(events: DataFrame, split: PeriodSplit = DEFAULT_SPLIT) -> DataFrame:
    """Each device category's share of distinct sessions per period."""
    base = with_session(events, device_col().alias("device_category"), split=split)
    per = base.groupBy("period", "device_category").agg(
        F.count_distinct("session_key").alias("sessions"))
    return share_of_total(per, "sessions", ["period"], "pct_share").select(
        "period", "device_category", "sessions", "pct_share")


def country_conversion(events: DataFrame, split: PeriodSplit = DEFAULT_SPLIT) -> DataFrame:
    """Sessions, purchasing sessions, conversion and revenue per country and period.

    Sessions come from events with a session key; revenue covers every event of
    the pair. One pass: group by (session, period, country) with the NULL-key
    group kept for its revenue, then roll up.
    """
    base = with_session(events, F.col("geo.country").alias("country"), F.col("event_name"),
                        revenue_col().alias("revenue"), split=split)
    per_session = base.groupBy("session_key", "period", "country").agg(
        F.max(step_flag("event_name", "purchase")).alias("bought"),
        F.sum("revenue").alias("revenue"))
    out = per_session.groupBy("period", "country").agg(
        F.count("session_key").alias("sessions"),
        F.count(F.when(F.col("session_key").isNotNull() & (F.col("bought") == 1), 1)
                ).alias("purchase_sessions"),
        F.sum("revenue").alias("revenue"))
    return out.select("period", "country", "sessions", "purchase_sessions",
                      rounded_pct("purchase_sessions", "sessions").alias("cvr_pct"), "revenue")


def _top_k(df: DataFrame, partition: list[str], order: list, k: int) -> DataFrame:
    """Rows ranked 1..k per partition.

    ``row_number`` followed by a ``<= k`` filter lets Spark insert a partial
    group limit before the shuffle, so each task forwards at most k rows per
    partition key instead of the whole group.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_pages(events: DataFrame, split: PeriodSplit = DEFAULT_SPLIT, k: int = 10) -> DataFrame:
    """The ``k`` most viewed page locations per period; ties by location text."""
    d = parse_event_date("event_date")
    views = (events.where(F.col("event_name") == "page_view")
             .select(split.label(d).alias("period"),
                     bag_value("event_params", "page_location", "string_value")
                     .alias("page_location"))
             .where(F.col("page_location").isNotNull())
             .groupBy("period", "page_location").agg(F.count(F.lit(1)).alias("page_views")))
    top = _top_k(views, ["period"], [F.col("page_views").desc(), F.col("page_location").asc()], k)
    return top.select("period", F.col("rank").cast("int"), "page_location", "page_views")


def top_clients_daily(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` clients with the most events per date, with sessions and page-view share."""
    base = with_session(events, F.col("user_pseudo_id"), F.col("event_name")).where(
        F.col("user_pseudo_id").isNotNull())
    per = base.groupBy("event_date", "user_pseudo_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("session_key").alias("sessions"),
        F.count_if(F.col("event_name") == "page_view").alias("page_views"))
    top = _top_k(per, ["event_date"], [F.col("events").desc(), F.col("user_pseudo_id").asc()], k)
    return top.select("event_date", F.col("rank").cast("int"), "user_pseudo_id", "events",
                      "sessions", ratio("page_views", "events").alias("page_view_share"))


def item_performance(events: DataFrame, split: PeriodSplit = DEFAULT_SPLIT) -> DataFrame:
    """List views, cart adds, purchased quantity and item revenue per product and period."""
    d = parse_event_date("event_date")
    elems = events.select(
        F.col("event_name"), split.label(d).alias("period"),
        F.inline(F.arrays_zip(F.col("items.item_id").alias("item_id"),
                              F.col("items.quantity").alias("quantity"),
                              F.col("items.item_revenue").alias("item_revenue"))))
    bought = F.col("event_name") == "purchase"
    out = elems.groupBy("item_id", "period").agg(
        F.count_if(F.col("event_name") == "view_item").alias("item_views"),
        F.count_if(F.col("event_name") == "add_to_cart").alias("cart_adds"),
        F.coalesce(F.sum(F.when(bought, F.col("quantity"))), F.lit(0)).cast("long")
        .alias("purchased_quantity"),
        F.sum(F.when(bought, F.col("item_revenue"))).alias("item_revenue"))
    return out


def transaction_revenue_daily(events: DataFrame) -> DataFrame:
    """Daily purchase revenue counted once per transaction, beside the raw sum.

    A transaction belongs to the earliest date it occurs on and contributes the
    largest revenue seen for it. Both sides are aggregated before their join on
    date, so the join is small.
    """
    p = events.where(F.col("event_name") == "purchase").select(
        parse_event_date("event_date").alias("event_date"), txn_col().alias("transaction_id"),
        revenue_col().alias("revenue"))
    raw = p.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("purchase_events"),
        F.sum("revenue").alias("raw_revenue"),
        F.count_if(F.col("transaction_id").isNull()).alias("untracked_events"))
    per_txn = (p.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id")
               .agg(F.min("event_date").alias("first_date"), F.max("revenue").alias("top")))
    txn_daily = per_txn.groupBy("first_date").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("top").alias("dedup_revenue"))
    j = raw.join(txn_daily, raw["event_date"].eqNullSafe(txn_daily["first_date"]), "left")
    return j.select(raw["event_date"], "purchase_events",
                    F.coalesce(F.col("transactions"), F.lit(0)).alias("transactions"),
                    "raw_revenue", "dedup_revenue", "untracked_events")


def daily_active_users(events: DataFrame) -> DataFrame:
    """Active, new (``first_visit``) and signed-in clients per date and device."""
    base = events.select(parse_event_date("event_date").alias("event_date"),
                         device_col().alias("device_category"), "user_pseudo_id", "user_id",
                         "event_name")
    return base.groupBy("event_date", "device_category").agg(
        F.count_distinct("user_pseudo_id").alias("users"),
        F.count_distinct(F.when(F.col("event_name") == "first_visit", F.col("user_pseudo_id"))
                         ).alias("new_users"),
        F.count_distinct("user_id").alias("signed_in_users"))


def event_volume_by_name(events: DataFrame) -> DataFrame:
    """Events and distinct clients per (event_date text, event_name), for tag monitoring."""
    return events.groupBy("event_date", "event_name").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_pseudo_id").alias("users"))


def session_summary(events: DataFrame) -> DataFrame:
    """One row per session: span, counts, funnel steps reached, transactions, revenue.

    Device and medium come from the earliest event, the smallest non-NULL value
    winning among events that share that time.
    """
    ts = micros_to_timestamp("event_timestamp")
    base = with_session(events, F.col("user_pseudo_id"),
                        session_id().alias("sid"), ts.alias("ts"), F.col("event_name"),
                        device_col().alias("device"), medium_col().alias("medium"),
                        txn_col().alias("transaction_id"), revenue_col().alias("revenue"),
                        date_text=False).where(F.col("session_key").isNotNull())

    def earliest(c: str):
        return F.min_by(F.col(c), F.struct(F.col("ts").isNull(), F.col("ts"),
                                            F.col(c).isNull(), F.col(c)))

    later = FUNNEL_STEPS[1:]
    out = base.groupBy("session_key").agg(
        earliest("user_pseudo_id").alias("user_pseudo_id"),
        F.min_by(F.col("sid"), F.struct(F.col("ts").isNull(), F.col("ts"), F.col("sid"))
                 ).alias("ga_session_id"),
        F.min("ts").alias("first_event"), F.max("ts").alias("last_event"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_name") == "page_view").alias("page_views"),
        *[F.max(step_flag("event_name", s)).alias(f"r_{s}") for s in later],
        F.count_distinct("transaction_id").alias("transactions"),
        F.sum("revenue").alias("revenue"),
        earliest("device").alias("device_category"),
        earliest("medium").alias("medium"))
    steps = sum((F.col(f"r_{s}") for s in later[1:]), F.col(f"r_{later[0]}"))
    return out.select("session_key", "user_pseudo_id", "ga_session_id", "first_event",
                      "last_event", "events", "page_views", steps.cast("int").alias("steps_reached"),
                      "transactions", "revenue", "device_category", "medium")


def new_vs_returning_sessions(events: DataFrame) -> DataFrame:
    """Daily sessions per device split into new, returning and unknown by session number.

    A session's number on a date is the smallest whole number in its
    ``ga_session_number`` parameter that date. Events are first reduced to one
    row per (date, session, device); a window over (date, session) then carries
    the session's number to each device row.
    """
    num = bag_value("event_params", "ga_session_number", "int_value").try_cast("long")
    base = with_session(events, device_col().alias("device_category"), num.alias("num")).where(
        F.col("session_key").isNotNull())
    per = base.groupBy("event_date", "session_key", "device_category").agg(
        F.min("num").alias("num"))
    n = F.min("num").over(Window.partitionBy("event_date", "session_key"))
    kind = F.when(n == 1, "new").when(n > 1, "returning").otherwise("unknown")
    return (per.select("event_date", "device_category", kind.alias("kind"))
            .groupBy("event_date", "device_category", "kind")
            .agg(F.count(F.lit(1)).alias("sessions")))


def report_columns(events: DataFrame) -> DataFrame:
    """What the reports read of the events, in the stored nested shape.

    Stored once, it spares each report a pass over the wide table and the search of the
    parameter bags, of which three entries remain.
    """
    params = F.array(*(F.struct(F.lit(key).alias("key"), F.struct(
        *(bag_value("event_params", key, slot).alias(slot) for slot in ("string_value", "int_value"))).alias("value"))
        for key in ("ga_session_id", "ga_session_number", "page_location")))
    return events.select(
        "event_date", "event_timestamp", "event_name", "user_id", "user_pseudo_id", params.alias("event_params"),
        F.struct("device.category", "device.operating_system", "device.operating_system_version",
                 F.struct("device.web_info.browser").alias("web_info")).alias("device"),
        F.struct("geo.country").alias("geo"), "traffic_source",
        F.struct("ecommerce.purchase_revenue", "ecommerce.transaction_id").alias("ecommerce"))
