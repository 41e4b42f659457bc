"""Column helpers shared by every report.

Each helper returns a lazy ``Column`` built only from Spark's built-in
expressions, so it stays inside whole-stage code generation and lets the
Parquet scan prune nested fields down to the leaves it touches.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Names the two periods carry in every report.
BASELINE = "Pre-anomaly"
ANOMALY = "Anomaly"

# The funnel steps, in funnel order.
FUNNEL_STEPS = ("session_start", "view_item", "add_to_cart", "begin_checkout", "purchase")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bag_value(bag: str | Column, key: str, slot: str, strict: bool = False) -> Column:
    """One value slot of the first bag element whose key equals ``key`` exactly.

    A NULL or empty bag, or a bag without the key, gives NULL; later elements
    with the same key are ignored, or fail the query if ``strict`` (see
    ``strict_param_conflicts`` for the events that would). ``array_position`` over the key array reads
    only the ``key`` leaf and the requested slot, so the scan stays pruned
    (a lambda such as ``filter`` would force every slot to be read).
    """
    b = _col(bag)
    pos = F.array_position(b.getField("key"), F.lit(key))
    found = F.get(b.getField("value").getField(slot), (pos - 1).cast("int"))
    if not strict:
        return found
    return F.when(bag_key_count(b, key) > 1, F.raise_error(F.lit(f"parameter {key} occurs more than once"))
                  ).otherwise(found)


def bag_key_count(bag: str | Column, key: str) -> Column:
    """How many elements of the bag carry ``key`` exactly (0 for a NULL bag)."""
    keys = _col(bag).getField("key")
    return F.coalesce(F.size(F.filter(keys, lambda k: k == F.lit(key))), F.lit(0))


def session_id(bag: str | Column = "event_params") -> Column:
    """The ``ga_session_id`` parameter as stored in its integer slot (text)."""
    return bag_value(bag, "ga_session_id", "int_value")


def session_key(user: str | Column = "user_pseudo_id", bag: str | Column = "event_params",
                sep: str = "") -> Column:
    """Client id directly followed by the session id; NULL if either part is NULL.

    ``concat`` (not ``concat_ws``) keeps the NULL rule. With the default empty
    separator two different pairs can collide, as in the stored reports; pass
    ``sep`` to keep the parts apart.
    """
    parts = [_col(user)] + ([F.lit(sep)] if sep else []) + [session_id(bag)]
    return F.concat(*parts)


def parse_event_date(c: str | Column = "event_date") -> Column:
    """``yyyyMMdd`` text as a date; NULL for NULL or invalid text."""
    return F.try_to_date(_col(c), "yyyyMMdd")


def flexible_event_date(c: str | Column = "event_date") -> Column:
    """Eight-character text read as ``yyyyMMdd``, anything else as ``yyyy-MM-dd``.

    Invalid text gives NULL. Used by the loaders, where exports write both forms.
    """
    c = _col(c)
    return F.when(F.length(c) == 8, F.try_to_date(c, "yyyyMMdd")).otherwise(
        F.try_to_date(c, "yyyy-MM-dd"))


def as_date(d: str | _dt.date) -> _dt.date:
    return d if isinstance(d, _dt.date) else _dt.date.fromisoformat(d)


def period_label(date_col: Column, start: str | _dt.date, end: str | _dt.date,
                 inside: str = BASELINE, outside: str = ANOMALY) -> Column:
    """``inside`` when the date lies in ``[start, end]``, otherwise ``outside``.

    NULL and unparseable dates fall to ``outside``, as the stored reports do.
    """
    return F.when(date_col.between(F.lit(as_date(start)), F.lit(as_date(end))),
                  F.lit(inside)).otherwise(F.lit(outside))


def source_medium(source: str | Column = "traffic_source.source",
                  medium: str | Column = "traffic_source.medium") -> Column:
    """``source-medium``; NULL if either part is NULL."""
    return F.concat(_col(source), F.lit("-"), _col(medium))


def step_flag(name: str | Column, step: str) -> Column:
    """1 when the event name equals ``step`` exactly, else 0 (NULL names give 0)."""
    return F.when(_col(name) == F.lit(step), F.lit(1)).otherwise(F.lit(0))


def pct_hundredths(n: str | Column, d: str | Column) -> Column:
    """``100*n/d`` in whole hundredths, rounded half away from zero; NULL if ``d`` is 0.

    Exact integer arithmetic: floating ``round`` disagrees between engines on
    ties such as 1.005, while ``(20000|n| + |d|) div 2|d|`` never does.
    """
    n = _col(n).cast("long")
    d = F.nullif(_col(d).cast("long"), F.lit(0))
    q = F.call_function("div", F.abs(n) * F.lit(20000) + F.abs(d), F.abs(d) * F.lit(2))
    return F.when((n < 0) != (d < 0), -q).otherwise(q)


def rounded_pct(n: str | Column, d: str | Column) -> Column:
    """``100*n/d`` rounded half away from zero to two decimals, as a double."""
    return pct_hundredths(n, d) / F.lit(100.0)


def hundredths_change(old_h: str | Column, new_h: str | Column) -> Column:
    """Relative change ``100*(new-old)/old`` of two values held in hundredths, rounded."""
    return rounded_pct(_col(new_h) - _col(old_h), _col(old_h))


def ratio(n: str | Column, d: str | Column) -> Column:
    """Unrounded ``n/d`` as a double; NULL when ``d`` is 0 or NULL."""
    return F.try_divide(_col(n).cast("double"), _col(d).cast("double"))


def micros_to_timestamp(c: str | Column) -> Column:
    """Epoch-microsecond text as a timestamp; NULL for text that is not a whole number."""
    return F.timestamp_micros(_col(c).try_cast("long"))
