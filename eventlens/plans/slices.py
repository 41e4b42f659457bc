"""Search for the broadest slices of traffic in which a funnel step collapsed."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.columns import BASELINE
from eventlens.plans.common import DEFAULT_SPLIT, PeriodSplit, device_col, medium_col, with_session
from eventlens.sources.tables import stored

DIMENSIONS = ("device", "system", "browser", "country", "medium")
COUNTS = ("pre_sessions", "pre_carts", "anomaly_sessions", "anomaly_carts")


def _slice(fixed: tuple[str, ...]) -> Column:
    """The slice that fixes these dimensions to the row's values; the others are null."""
    return F.struct(F.lit(",".join(fixed)).alias("dimensions"),
                    *((F.col(d) if d in fixed else F.lit(None).cast("string")).alias(d) for d in DIMENSIONS))


def _slices() -> Column:
    return F.array(*(_slice(c) for n in range(1, len(DIMENSIONS) + 1) for c in combinations(DIMENSIONS, n)))


def _counted(rows: DataFrame, sessions: Column, carts: Column) -> DataFrame:
    return rows.groupBy("slice").agg(*(
        F.coalesce(F.sum(F.when(F.col("pre") == pre, n)), F.lit(0)).alias(name)
        for (pre, n), name in zip(((True, sessions), (True, carts), (False, sessions), (False, carts)), COUNTS)))


def broken_slices(events: DataFrame, split: PeriodSplit = DEFAULT_SPLIT, step: str = "add_to_cart") -> DataFrame:
    """Slices of traffic whose share of sessions reaching ``step`` fell to half or less, without
    those that lie within another one.

    Nearly every session has one value in each dimension. Such sessions are counted by their five
    values first, and only these counts are spread over the 31 slices they belong to; the few
    sessions with several values are told apart in each slice.
    """
    base = with_session(events, device_col().alias("device"), F.col("device.operating_system").alias("system"),
                        F.col("device.web_info.browser").alias("browser"), F.col("geo.country").alias("country"),
                        medium_col().alias("medium"), (F.col("event_name") == step).alias("cart"),
                        split=split, date_text=False).where("session_key IS NOT NULL")
    values = F.struct(*DIMENSIONS)
    seen = stored(base.groupBy((F.col("period") == BASELINE).alias("pre"), "session_key", *DIMENSIONS)
                  .agg(F.coalesce(F.max("cart"), F.lit(False)).alias("cart")), "session_values")
    sessions = seen.groupBy("pre", "session_key").agg(F.min(values).alias("v"), F.max(values).alias("w"), F.max("cart").alias("cart"))
    alike = F.col("v").eqNullSafe(F.col("w"))
    plain = (sessions.where(alike).groupBy("pre", "v").agg(F.count(F.lit(1)).alias("n"), F.count_if("cart").alias("carts"))
             .select("pre", "v.*", "n", "carts").select("pre", "n", "carts", F.explode(_slices()).alias("slice")))
    mixed = (seen.join(sessions.where(~alike).select("pre", "session_key"), ["pre", "session_key"], "left_semi")
             .select("pre", "session_key", "cart", F.explode(_slices()).alias("slice"))
             .groupBy("pre", "session_key", "slice").agg(F.max("cart").alias("cart")))
    both = _counted(plain, F.col("n"), F.col("carts")).unionByName(_counted(mixed, F.lit(1), F.col("cart").cast("int")))
    whole = [F.col(c).cast("decimal(19,0)") for c in COUNTS]
    broken = stored(both.groupBy("slice").agg(*(F.sum(c).alias(c) for c in COUNTS))
                    .where((F.col("pre_carts") > 0) & (F.col("anomaly_sessions") > 0)
                           & (2 * whole[3] * whole[0] <= whole[1] * whole[2])), "broken_slices")
    within = F.filter(_slices(), lambda s: (s["dimensions"] != F.col("dimensions")) & F.forall(
        F.split(s["dimensions"], ","), lambda d: F.array_contains(F.split("dimensions", ","), d)))
    inner = (broken.select("slice", "slice.*").select("slice", F.explode(within).alias("outer"))
             .join(broken.select(F.col("slice").alias("outer")), "outer", "left_semi").select("slice"))
    lost = F.col("pre_carts") / F.col("pre_sessions") * F.col("anomaly_sessions") - F.col("anomaly_carts")
    return broken.join(inner, "slice", "left_anti").select("slice.*", *COUNTS, lost.alias("lost_carts"))
