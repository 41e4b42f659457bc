"""Models over the session series: attribution, change points, forecasts and day regimes.

The heavy work (sessions, paths, daily series, transitions) is grouped by Spark.
What reaches a model is already bounded by the calendar or by the number of
channels, never by the number of events:

* the Markov attribution solves an absorbing chain whose states are channels, with the
  channels to remove dealt over tasks;
* change points and forecasts work per series on one value per day
  (``applyInPandas`` per channel, or built-in aggregates);
* day regimes cluster one feature vector per day with Spark ML k-means.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.plans.common import DEFAULT_SPLIT, PeriodSplit, device_col, with_session
from eventlens.plans.diagnose import daily_spine
from eventlens.sources.tables import stored

START, CONVERSION, NULL = "(start)", "(conversion)", "(null)"


def channel_col() -> Column:
    """Source-medium with case and surrounding blanks removed; ``(unknown)`` when absent."""
    s = F.lower(F.trim(F.col("traffic_source.source")))
    m = F.lower(F.trim(F.col("traffic_source.medium")))
    return F.coalesce(F.concat(s, F.lit(" / "), m), F.lit("(unknown)"))


def session_table(events: DataFrame) -> DataFrame:
    """One row per session: client, start time, entry channel and whether it purchased.

    The entry channel is the channel of the session's earliest event.
    """
    ts = F.col("event_timestamp").try_cast("long")
    base = with_session(events, "user_pseudo_id", ts.alias("ts"), channel_col().alias("channel"),
                        F.col("event_name"), date_text=False).where(
        F.col("session_key").isNotNull() & F.col("ts").isNotNull())
    return base.groupBy("user_pseudo_id", "session_key").agg(
        F.min("ts").alias("start_ts"),
        F.min_by("channel", "ts").alias("channel"),
        F.max(F.coalesce(F.col("event_name") == "purchase", F.lit(False))).alias("converted"))


def transition_counts(sessions: DataFrame) -> DataFrame:
    """Counts of channel-to-channel steps along each client's journey.

    A journey starts at ``(start)``, visits the entry channel of each session in
    time order and ends at ``(conversion)`` right after a purchasing session
    (the next session starts a new journey) or at ``(null)``.

    Neighbours are found within each client's UTC day; a second window over one row per
    client and day links the days. A client with very many sessions is thus spread over days.
    """
    s = sessions.withColumn("day", F.call_function("div", F.col("start_ts"), F.lit(86_400_000_000)))
    order = F.struct("start_ts", "session_key")
    by_client = Window.partitionBy("user_pseudo_id").orderBy("day")
    days = s.groupBy("user_pseudo_id", "day").agg(
        F.min_by("channel", order).alias("first_channel"), F.max_by("converted", order).alias("last_converted"))
    days = days.select("user_pseudo_id", "day", F.lag("last_converted").over(by_client).alias("day_before_converted"),
                       F.lead("first_channel").over(by_client).alias("next_day_channel"))
    within = Window.partitionBy("user_pseudo_id", "day").orderBy("start_ts", "session_key")
    s = (s.withColumn("prev_converted", F.lag("converted").over(within))
         .withColumn("next_channel", F.lead("channel").over(within))
         .join(days, ["user_pseudo_id", "day"]))
    new_journey = F.coalesce("prev_converted", "day_before_converted", F.lit(True))
    after = F.when(F.col("converted"), F.lit(CONVERSION)).otherwise(
        F.coalesce("next_channel", "next_day_channel", F.lit(NULL)))
    steps = F.array(F.when(new_journey, F.struct(F.lit(START).alias("src"), F.col("channel").alias("dst"))),
                    F.struct(F.col("channel").alias("src"), after.alias("dst")))
    return (s.select(F.explode(steps).alias("step")).where("step IS NOT NULL")
            .groupBy("step.src", "step.dst").agg(F.count(F.lit(1)).alias("n")))


def conversion_without(steps: pd.DataFrame, removed: list[str], tolerance: float = 1e-12) -> np.ndarray:
    """Probability that a journey converts if a channel of ``removed`` leads nowhere, for each.

    ``steps`` has src, dst and n for every step ever taken. The probabilities are iterated
    over the steps alone (no matrix of all channels), for some removed channels at a time.
    """
    between = steps[steps["dst"].ne(NULL)].sort_values("src", kind="stable")
    names = pd.Index(pd.unique(pd.concat([steps["src"], steps["dst"]])))
    src, dst = names.get_indexer(between["src"]), names.get_indexer(between["dst"])
    total = steps.groupby("src")["n"].sum().reindex(names, fill_value=1).to_numpy(float)
    weight = between["n"].to_numpy(float) / total[src]
    stays = np.zeros(len(names))  # a step to the same channel is solved for, which spares many rounds
    stays[src[src == dst]] = weight[src == dst]
    src, dst, weight = (x[src != dst] for x in (src, dst, weight))
    weight = (weight / (1 - stays[src]))[:, None]
    firsts = np.flatnonzero(np.r_[True, src[1:] != src[:-1]]) if len(src) else np.zeros(0, int)
    done = names.get_indexer([CONVERSION])[0]
    out = np.zeros(len(removed))
    for i in range(0, len(removed), 64) if done >= 0 else ():
        gone = names.get_indexer(removed[i:i + 64])
        x = np.zeros((len(names), len(gone)))
        x[done] = 1
        change = 1.0
        while change > tolerance:
            new = np.add.reduceat(weight * x[dst], firsts)
            before = x[src[firsts]]
            x[src[firsts]] = new
            x[gone, np.arange(len(gone))] = 0
            change = np.abs(x[src[firsts]] - before).max()
        out[i:i + 64] = x[names.get_indexer([START])[0]]
    return out


def removal_effects(steps: DataFrame) -> DataFrame:
    """(channel, removal_effect): by how much of itself the share of converting journeys
    drops if the channel leads nowhere.

    The channels are dealt over tasks. Each task reads all distinct steps, one row per two
    channels that ever followed each other, and removes its own channels in turn.
    """
    tasks = int(steps.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def solve(key: tuple[int], found: pd.DataFrame) -> pd.DataFrame:
        channels = np.sort(found.loc[found["src"].ne(START), "src"].unique())[key[0]::tasks].tolist()
        converting = found.loc[found["dst"].eq(CONVERSION), "n"].sum() / found.loc[found["src"].eq(START), "n"].sum()
        left = conversion_without(found, channels)
        effect = 1 - left / converting if converting else np.zeros(len(channels))
        names = pd.Series(channels, dtype=object)  # text also where a task has no channel
        return pd.DataFrame({"channel": names, "removal_effect": effect})

    dealt = steps.withColumn("task", F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))))
    return dealt.groupBy("task").applyInPandas(solve, "channel string, removal_effect double")


def channel_attribution_markov(events: DataFrame) -> DataFrame:
    """Conversions attributed to channels by their removal effect in a first-order chain.

    Columns: channel, sessions, removal_effect (relative drop of the conversion
    probability when the channel is removed), attributed_conversions (all
    conversions split in proportion to the removal effects).
    """
    sessions = stored(session_table(events), "attribution_sessions")
    per_channel = sessions.groupBy("channel").agg(F.count(F.lit(1)).alias("sessions"),
                                                  F.count_if("converted").alias("conversions"))
    effects = stored(removal_effects(transition_counts(sessions)).join(per_channel, "channel"), "removal_effects")
    total, conversions = effects.agg(F.sum("removal_effect"), F.sum("conversions")).first()
    share = F.col("removal_effect") / F.lit(total) if total else F.lit(0.0)
    return effects.select("channel", "sessions", "removal_effect",
                          (share * F.lit(conversions or 0)).alias("attributed_conversions"))


def daily_channel_sessions(events: DataFrame, split: PeriodSplit = DEFAULT_SPLIT) -> DataFrame:
    """Distinct sessions per channel and parsed date, 0 on days without any."""
    base = with_session(events, channel_col().alias("channel"), split=split, date_text=False)
    daily = (base.where(F.col("dt").isNotNull()).groupBy("channel", "dt")
             .agg(F.count_distinct("session_key").alias("sessions")))
    return daily_spine(daily, ["channel"], "dt", "sessions", split.start, split.end)


def _segments(pdf: pd.DataFrame, min_size: int, penalty: float) -> pd.DataFrame:
    """Binary segmentation of one series by the largest drop in squared error."""
    pdf = pdf.sort_values("pos")
    y = pdf["sessions"].to_numpy(dtype=float)
    dates = pdf["dt"].to_numpy()
    scale = max(float(np.var(y)), 1.0)

    def cost(a: int, b: int) -> float:
        seg = y[a:b]
        return float(((seg - seg.mean()) ** 2).sum()) if b > a else 0.0

    bounds, todo = [0, len(y)], [(0, len(y))]
    while todo:
        a, b = todo.pop()
        best, gain = None, penalty * scale
        whole = cost(a, b)
        for k in range(a + min_size, b - min_size + 1):
            g = whole - cost(a, k) - cost(k, b)
            if g > gain:
                best, gain = k, g
        if best is not None:
            bounds.append(best)
            todo += [(a, best), (best, b)]
    bounds = sorted(bounds)
    rows = [(pdf["channel"].iloc[0], i + 1, dates[a], dates[b - 1], b - a, float(y[a:b].mean()))
            for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:]))]
    return pd.DataFrame(rows, columns=["channel", "segment", "start_date", "end_date", "days",
                                       "mean_sessions"])


def change_point_segments(events: DataFrame, split: PeriodSplit = DEFAULT_SPLIT,
                          min_size: int = 5, penalty: float = 8.0) -> DataFrame:
    """Each channel's daily sessions cut into segments of stable level.

    A segment is split where that lowers the squared error by more than
    ``penalty`` times the series variance, with at least ``min_size`` days per
    side; splitting repeats on both halves. One ``applyInPandas`` call per
    channel works on one value per calendar day.
    """
    daily = daily_channel_sessions(events, split)
    return daily.groupBy("channel").applyInPandas(
        lambda pdf: _segments(pdf, min_size, penalty),
        "channel string, segment int, start_date date, end_date date, days int, "
        "mean_sessions double")


def session_forecast_alerts(events: DataFrame, split: PeriodSplit = DEFAULT_SPLIT,
                            z: float = 3.0, min_sd: float = 1.0) -> DataFrame:
    """Days of the anomaly period whose sessions fall far outside the baseline forecast.

    Per (channel, device) series the forecast for a day is the baseline mean of
    its weekday; the band is ``z`` baseline standard deviations (of the
    weekday-adjusted residuals, at least ``min_sd``). Every day of the anomaly
    period is compared, days without sessions included.
    """
    base = with_session(events, channel_col().alias("channel"), device_col().alias("device"),
                        split=split, date_text=False)
    daily = (base.where(F.col("dt").isNotNull())
             .groupBy("channel", "device", "dt")
             .agg(F.count_distinct("session_key").alias("sessions")))
    spine = daily_spine(daily, ["channel", "device"], "dt", "sessions", split.start, split.end)
    full = spine.withColumn("dow", F.dayofweek("dt")).withColumn(
        "in_base", F.col("dt") <= F.lit(split.baseline_end))
    by_dow = Window.partitionBy("channel", "device", "dow")
    by_series = Window.partitionBy("channel", "device")
    fit = full.withColumn("forecast", F.avg(F.when(F.col("in_base"), F.col("sessions")))
                          .over(by_dow))
    fit = fit.withColumn("resid", F.col("sessions") - F.col("forecast"))
    fit = fit.withColumn("sd", F.greatest(
        F.coalesce(F.stddev_samp(F.when(F.col("in_base"), F.col("resid"))).over(by_series),
                   F.lit(0.0)), F.lit(min_sd)))
    out = fit.where(~F.col("in_base") & F.col("forecast").isNotNull()).select(
        "channel", "device", F.col("dt").alias("event_date"), "sessions",
        F.round("forecast", 4).alias("forecast"),
        F.round(F.col("forecast") - F.lit(z) * F.col("sd"), 4).alias("lower"),
        F.round(F.col("forecast") + F.lit(z) * F.col("sd"), 4).alias("upper"),
        F.round(F.col("resid") / F.col("sd"), 4).alias("z_score"))
    return out.where(F.abs("z_score") > F.lit(z)).withColumn(
        "direction", F.when(F.col("z_score") > 0, "above").otherwise("below"))


# Width of the hashed channel and device mix; unlike values rarely share a place.
MIX_WIDTH = 256


def day_features(events: DataFrame, split: PeriodSplit = DEFAULT_SPLIT) -> DataFrame:
    """Per parsed date: sessions, the share that reached add-to-cart (cart_share), and ``mix``,
    the share of sessions per medium and per device, each value hashed to one of MIX_WIDTH places."""
    medium = F.lower(F.trim(F.col("traffic_source.medium")))
    base = with_session(events, medium.alias("medium"), device_col().alias("device"),
                        F.col("event_name"), split=split, date_text=False).where(
        F.col("dt").isNotNull() & F.col("session_key").isNotNull())
    per_session = base.groupBy("dt", "session_key").agg(
        F.min("medium").alias("medium"), F.min("device").alias("device"),
        F.coalesce(F.max(F.col("event_name") == "add_to_cart"), F.lit(False)).cast("int").alias("cart"))
    kinds = F.array(*(F.when(F.col(c).isNotNull(), F.pmod(F.xxhash64(F.lit(c), c), F.lit(MIX_WIDTH)))
                      for c in ("medium", "device")), F.lit(-1))
    places = (per_session.select("dt", "cart", F.explode(kinds).alias("place")).where("place IS NOT NULL")
              .groupBy("dt", "place").agg(F.count(F.lit(1)).alias("n"), F.sum("cart").alias("carts")))
    per_day = places.groupBy("dt").agg(  # MIX_WIDTH + 1 entries a day at most; place -1 has all sessions
        F.max(F.when(F.col("place") == -1, F.col("n"))).alias("sessions"),
        F.max(F.when(F.col("place") == -1, F.col("carts"))).alias("carts"),
        F.map_from_entries(F.collect_list(F.struct("place", "n"))).alias("found"))
    mix = F.transform(F.sequence(F.lit(0), F.lit(MIX_WIDTH - 1)), lambda i: F.coalesce(
        F.try_element_at("found", i.cast("long")), F.lit(0)) / F.col("sessions"))
    return per_day.select("dt", "sessions", (F.col("carts") / F.col("sessions")).alias("cart_share"), mix.alias("mix"))


def day_regime_clusters(events: DataFrame, split: PeriodSplit = DEFAULT_SPLIT, k: int = 2,
                        seed: int = 7) -> DataFrame:
    """Days clustered by channel and device mix with k-means; no break date is given.

    Output: event_date, cluster (0 is the cluster of the earliest day, so it
    reads as the normal regime), sessions and cart_share.
    """
    feats = stored(day_features(events, split), "day_features")
    if feats.isEmpty():
        return feats.select(F.col("dt").alias("event_date"), F.lit(0).alias("cluster"), "sessions", "cart_share")
    vec = feats.withColumn("features", array_to_vector(F.array_append("mix", F.col("cart_share"))))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="raw").fit(vec)
    pred = model.transform(vec)
    first = pred.orderBy("dt").select("raw").first()[0]
    raw = F.col("raw")
    cluster = F.when(raw == F.lit(first), F.lit(0)).when(raw < F.lit(first), raw + 1).otherwise(raw)
    return pred.select(F.col("dt").alias("event_date"), cluster.cast("int").alias("cluster"),
                       "sessions", "cart_share")
