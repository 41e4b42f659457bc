"""Settings and the narrow projection shared by the report plans."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.columns import parse_event_date, period_label, session_key


@dataclass(frozen=True)
class PeriodSplit:
    """The analysed date range and where its baseline ends (both bounds inclusive).

    ``start..baseline_end`` is the baseline (``Pre-anomaly``); everything else,
    NULL and unparseable dates included, is ``Anomaly``. ``end`` bounds the date
    and week spines of the alerting reports.
    """

    start: _dt.date = _dt.date(2024, 1, 1)
    baseline_end: _dt.date = _dt.date(2024, 2, 5)
    end: _dt.date = _dt.date(2024, 3, 1)

    @property
    def baseline_days(self) -> int:
        return (self.baseline_end - self.start).days + 1

    @property
    def anomaly_days(self) -> int:
        return (self.end - self.baseline_end).days

    def label(self, date_col: Column) -> Column:
        return period_label(date_col, self.start, self.baseline_end)


# The shop's export: 2024-01-01 to 2024-03-01, baseline through 2024-02-05.
DEFAULT_SPLIT = PeriodSplit()


def with_session(events: DataFrame, *cols: str | Column, split: PeriodSplit | None = None,
                 date_text: bool = True) -> DataFrame:
    """Project the few columns a report needs, plus ``session_key``.

    Adds ``dt`` (parsed date) and ``period`` when ``split`` is given. Selecting
    narrowly first lets the scan read only the referenced nested leaves.
    """
    out = [*cols, session_key().alias("session_key")]
    if date_text:
        out.append(F.col("event_date"))
    if split is not None:
        d = parse_event_date("event_date")
        out += [d.alias("dt"), split.label(d).alias("period")]
    return events.select(*out)


def medium_col() -> Column:
    return F.col("traffic_source.medium")


def device_col() -> Column:
    return F.col("device.category")


def txn_col() -> Column:
    return F.col("ecommerce.transaction_id")


def revenue_col() -> Column:
    return F.col("ecommerce.purchase_revenue")
