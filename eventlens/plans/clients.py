"""Reports that follow clients over time: credited channels, lifetime profiles and weekly cohorts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.columns import micros_to_timestamp, parse_event_date, session_id
from eventlens.plans.common import medium_col, revenue_col, txn_col
from eventlens.plans.merge import IDENTITY
from eventlens.sources.tables import stored

SESSION = ("user_pseudo_id", "ga_session_id")


def last_nondirect_attribution(events: DataFrame) -> DataFrame:
    """Each session with its own channel and the one it is credited to.

    A direct session is credited to its client's latest earlier session that is not direct.
    Sessions are compared within a client's day first, and only each day's last known channel
    is carried on to later days, so a client with very many sessions is spread over its days.
    """
    source = F.col("traffic_source.source")
    micros = F.col("event_timestamp").try_cast("long")
    known = source.isNotNull() & medium_col().isNotNull()
    channel = F.struct(F.col("first.source").alias("source"), F.col("first.medium").alias("medium"))
    sessions = stored(
        events.select("user_pseudo_id", session_id().alias("ga_session_id"), micros.alias("micros"),
                      F.when(known & micros.isNotNull(), F.struct(micros.alias("at"), source.alias("source"),
                                                                  medium_col().alias("medium"))).alias("seen"))
        .dropna(subset=[*SESSION, "micros"])
        .groupBy(*SESSION).agg(F.timestamp_micros(F.min("micros")).alias("session_start"), F.min("seen").alias("first"))
        .select(*SESSION, "session_start", F.to_date("session_start").alias("day"), channel.alias("own")), "sessions")
    direct = F.col("own.source").isNull() | ((F.col("own.source") == "(direct)") & (F.col("own.medium") == "(none)"))
    found = F.when(~direct, F.col("own"))
    earlier = (Window.partitionBy("user_pseudo_id", "day").orderBy("session_start", "ga_session_id")
               .rowsBetween(Window.unboundedPreceding, -1))
    earlier_days = Window.partitionBy("user_pseudo_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (sessions.groupBy("user_pseudo_id", "day")
            .agg(F.max_by("own", F.when(~direct, F.struct("session_start", "ga_session_id"))).alias("last"))
            .select("user_pseudo_id", "day", F.last("last", ignorenulls=True).over(earlier_days).alias("before")))
    credited = F.coalesce(found, F.last(found, ignorenulls=True).over(earlier), F.col("before"), F.col("own"))
    return (sessions.join(days, ["user_pseudo_id", "day"]).withColumn("credited", credited)
            .select(*SESSION, "session_start", "own.source", "own.medium",
                    F.col("credited.source").alias("credited_source"), F.col("credited.medium").alias("credited_medium")))


def _versions(events: DataFrame, resent: Column) -> DataFrame:
    """The columns of events that decide which version of an event counts, and for what."""
    complete = reduce(lambda a, b: a & b, (F.col(c).isNotNull() for c in IDENTITY))
    return events.where(complete).select(
        *IDENTITY, resent.alias("resent"), "event_date", F.col("traffic_source.source").alias("source"),
        medium_col().alias("medium"), revenue_col().alias("revenue"), txn_col().alias("transaction_id"))


def client_profiles(versions: DataFrame) -> DataFrame:
    """One lifetime row per client. An event counts once, in its re-delivered version if it has one."""
    order = ("event_date", "source", "medium", "revenue", "transaction_id")
    rank = F.struct(~F.col("resent"), *(x for c in order for x in (F.col(c).isNull(), F.col(c))))
    once = versions.groupBy(*IDENTITY).agg(F.min_by(F.struct("revenue", "transaction_id"), rank).alias("v"))
    at = micros_to_timestamp("event_timestamp")
    return once.groupBy("user_pseudo_id").agg(
        F.count(F.lit(1)).alias("events"), F.min(at).alias("first_event"), F.max(at).alias("last_event"),
        F.count_distinct("v.transaction_id").alias("orders"), F.sum("v.revenue").alias("revenue"))


def update_client_profiles(events: DataFrame, resent: DataFrame) -> DataFrame:
    """Stores the profiles of ``events``, then recomputes those of the clients in ``resent``."""
    profiles = stored(client_profiles(_versions(events, F.lit(False))), "client_profiles")
    batch = _versions(resent, F.lit(True))
    clients = stored(batch.select("user_pseudo_id").distinct(), "resent_clients")
    touched = _versions(events, F.lit(False)).join(clients, "user_pseudo_id", "left_semi").unionByName(batch)
    kept = profiles.join(clients, "user_pseudo_id", "left_anti")
    return (kept.withColumn("refreshed", F.lit(False))
            .unionByName(client_profiles(touched).withColumn("refreshed", F.lit(True))))


def visitor_retention(events: DataFrame) -> DataFrame:
    """Weekly cohorts of new clients, and how many of each are active and buy in every later week."""
    day = parse_event_date("event_date")
    week = F.date_trunc("week", day).cast("date")
    name = F.col("event_name")
    weeks = (events.select("user_pseudo_id", week.alias("week"), name).dropna(subset=["user_pseudo_id", "week"])
             .groupBy("user_pseudo_id", "week")
             .agg(F.coalesce(F.max(name == "purchase"), F.lit(False)).alias("bought"),
                  F.min(F.when(name == "first_visit", F.col("week"))).alias("visit")))
    own = F.min("visit").over(Window.partitionBy("user_pseudo_id"))  # a client has one row a week
    weeks = stored(weeks.withColumn("cohort_week", own), "client_weeks")
    calendar = [r.week for r in weeks.select("week").distinct().collect()]  # one row a week
    if not calendar:
        return weeks.select("cohort_week", F.lit(0).alias("week_number"), *(
            F.lit(0).cast("long").alias(c) for c in ("cohort_clients", "active_clients", "buying_clients")))
    members = weeks.where("cohort_week IS NOT NULL")
    active = members.groupBy("cohort_week", "week").agg(
        F.count(F.lit(1)).alias("active_clients"), F.count_if("bought").alias("buying_clients"))
    cohorts = members.where("week = cohort_week").groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_clients"))
    grid = cohorts.withColumn("week", F.explode(F.array(*map(F.lit, calendar)))).where("week >= cohort_week")
    return grid.join(active, ["cohort_week", "week"], "left").select(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_number"), "cohort_clients",
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("active_clients", "buying_clients")))
