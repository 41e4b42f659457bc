"""Aggregation and window building blocks shared by the reports.

All of them are plain DataFrame operators: Spark plans the partial (map-side)
aggregation, so a hot grouping key is pre-aggregated in every task before the
shuffle and never lands whole on one reducer.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.columns import _col, rounded_pct


def rolling_average(df: DataFrame, cols: Mapping[str, str], order: Sequence[str | Column],
                    preceding: int = 7, partition: Sequence[str] = ()) -> DataFrame:
    """Mean of each row and the ``preceding`` rows before it (rows, not days).

    Early frames are shorter and NULLs are skipped. Without ``partition`` the
    window runs in one task, so call it only on data already aggregated to a
    bounded grain such as dates.
    """
    w = Window.partitionBy(*partition).orderBy(*order).rowsBetween(-preceding, 0)
    return df.withColumns({alias: F.avg(F.col(src)).over(w) for alias, src in cols.items()})


def share_of_total(df: DataFrame, value: str, within: Sequence[str], alias: str) -> DataFrame:
    """Each row's ``value`` as a rounded percentage of its ``within`` group's total."""
    w = Window.partitionBy(*within)
    return df.withColumn(alias, rounded_pct(F.col(value), F.sum(F.col(value)).over(w)))


def step_event_counts(name: str | Column, steps: Sequence[str]) -> list[Column]:
    """Event (not session) counts per step: ``count_if(name == step)``."""
    return [F.count_if(_col(name) == F.lit(s)).alias(s) for s in steps]
