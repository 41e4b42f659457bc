"""Session funnel: step flags per session, counts per segment, side-by-side periods.

A session reaches a step when any of its events has that name; event order and
earlier steps are not required, so drop-offs may be negative. The first step
always counts every non-NULL session key, while later steps count every group
that reached them, the NULL-key group included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.columns import (
    ANOMALY, BASELINE, FUNNEL_STEPS, hundredths_change, pct_hundredths, step_flag,
)


def reached(step: str) -> str:
    return f"reached_{step}"


def session_step_flags(events: DataFrame, by: Sequence[str], steps: Sequence[str] = FUNNEL_STEPS,
                       key: str = "session_key", name: str = "event_name") -> DataFrame:
    """One row per (session key, *by) with a 0/1 flag per step.

    Integer ``max`` keeps a hash aggregate with a map-side partial step, so a
    heavy session (or the NULL-key group) is reduced in every task first.
    """
    return events.groupBy(key, *by).agg(
        *[F.max(step_flag(name, s)).alias(reached(s)) for s in steps])


def funnel_counts(flags: DataFrame, by: Sequence[str], steps: Sequence[str] = FUNNEL_STEPS,
                  key: str = "session_key", first_counts_keys: bool = True) -> DataFrame:
    """Per group: sessions at each step.

    With ``first_counts_keys`` the first step is the number of non-NULL keys
    (every session), as in the stored period funnel; otherwise it is the number
    of groups reaching it.
    """
    first = (F.count(F.col(key)) if first_counts_keys
             else F.sum(F.col(reached(steps[0]))).cast("long"))
    aggs = [first.alias(steps[0])] + [
        F.sum(F.col(reached(s))).cast("long").alias(s) for s in steps[1:]]
    return flags.groupBy(*by).agg(*aggs)


def side_by_side(counts: DataFrame, steps: Sequence[str], period_col: str = "period",
                 segments: Sequence[tuple[str, str]] = (("", ""),),
                 periods: tuple[str, str] = (BASELINE, ANOMALY),
                 with_change: bool = True) -> DataFrame:
    """Turn per-(period, segment) step counts into one row per (step, segment).

    ``segments`` lists ``(column, value)`` pairs; ``("", "")`` means no segment.
    An ungrouped conditional ``max`` always yields exactly one row, so a missing
    period or segment (or empty input) still gives every step, with NULL counts.
    The input is at most periods x segments rows, so this stage is tiny.
    """
    cells = {}
    aggs = []
    for si, (seg_col, seg_val) in enumerate(segments):
        for pi, p in enumerate(periods):
            cond = F.col(period_col) == F.lit(p)
            if seg_col:
                cond = cond & (F.col(seg_col) == F.lit(seg_val))
            for k, s in enumerate(steps):
                alias = f"c_{si}_{pi}_{k}"
                cells[(si, pi, k)] = alias
                aggs.append(F.max(F.when(cond, F.col(s))).alias(alias))
    wide = counts.agg(*aggs)

    rows: list[Column] = []
    for si, (seg_col, seg_val) in enumerate(segments):
        for k, s in enumerate(steps):
            fields = [F.lit(k).alias("pos"), F.lit(s).alias("step"),
                      F.lit(seg_val if seg_col else None).cast("string").alias("segment")]
            for pi in range(len(periods)):
                fields.append(F.col(cells[(si, pi, k)]).cast("long").alias(f"n{pi}"))
                prev = F.col(cells[(si, pi, k - 1)]) if k else F.lit(None)
                fields.append(prev.cast("long").alias(f"p{pi}"))
            rows.append(F.struct(*fields))
    long = wide.select(F.inline(F.array(*rows)))
    long = long.select("*", *[pct_hundredths(F.col(f"p{pi}") - F.col(f"n{pi}"), F.col(f"p{pi}"))
                              .alias(f"d{pi}") for pi in range(len(periods))])
    return long.select(
        "pos", "step", "segment",
        F.col("n0").alias("normal_period_sessions"),
        F.col("n1").alias("anomaly_period_sessions"),
        (F.col("d0") / F.lit(100.0)).alias("normal_dropoff_pct"),
        (F.col("d1") / F.lit(100.0)).alias("anomaly_dropoff_pct"),
        *([hundredths_change("d0", "d1").alias("pct_change_in_dropoff")] if with_change else []))
