"""A plain-Python statement of how an export line is judged, for comparison with the Spark jobs."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql.types import ArrayType, StringType, StructType


def kind(v) -> str:
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, dict):
        return "object"
    if isinstance(v, list):
        return "array"
    if isinstance(v, str):
        return "string"
    return "number"


def _ok(k: str, t) -> bool:
    if isinstance(t, StructType):
        return k == "object"
    if isinstance(t, ArrayType):
        return k == "array"
    if isinstance(t, StringType):
        return k not in ("object", "array")
    return k == "number"


def issues(v, t, path: str, out: set) -> None:
    k = kind(v)
    if k == "null":
        return
    if not _ok(k, t):
        out.add((path, "wrong_type"))
        return
    if isinstance(t, StructType):
        names = set(t.fieldNames())
        for key, val in v.items():
            if key not in names:
                out.add((f"{path}.{key}" if path else key, "unknown_field"))
        for f in t.fields:
            if f.name in v:
                issues(v[f.name], f.dataType, f"{path}.{f.name}" if path else f.name, out)
    elif isinstance(t, ArrayType):
        for e in v:
            issues(e, t.elementType, path, out)


def parse_date(s):
    if s is None:
        return None
    for fmt, n in (("%Y%m%d", 8), ("%Y-%m-%d", 10)):
        if (len(s) == 8) == (n == 8):
            try:
                return dt.datetime.strptime(s, fmt).date() if len(s) == n else None
            except ValueError:
                return None
    return None


def judge(line: str | None, schema: StructType):
    """(outcome, reason, issues, parsed object or None, event date)."""
    if line is None or line.strip() == "":
        return "blank", None, set(), None, None
    try:
        v = json.loads(line)
    except ValueError:
        return "bad", "not_json", set(), None, None
    if not isinstance(v, dict):
        return "bad", "not_json", set(), None, None
    found: set = set()
    issues(v, schema, "", found)
    if any(i == "wrong_type" for _, i in found):
        return "bad", "type_mismatch", found, v, None
    raw = v.get("event_date")
    raw = None if raw is None else str(raw)
    d = parse_date(raw)
    if raw is not None and d is None:
        return "bad", "bad_date", found, v, None
    return "good", None, found, v, d
