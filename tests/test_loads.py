"""Export files loaded into named tables, and inferred names that need quoting."""

from __future__ import annotations

import datetime as dt
import gzip

import pytest
from eventlens.sources import files


def _write(path, names):  # made-up events for the test
    with gzip.open(path, "wt") as f:
        f.writelines(f'{{"event_date": "20240105", "event_name": "{n}"}}\n' for n in names)


def test_lines_are_numbered_within_their_file(spark, tmp_path):
    (tmp_path / "a.jsonl").write_text("".join(f"{i}\n" for i in range(1, 2001)))
    (tmp_path / "b.jsonl").write_text("1\n\n3")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        rows = files.read_jsonl(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 2003 and len({r.line_id for r in rows}) == 2003
    assert all(r.line == str(r.line_no) for r in rows if r.line)
    assert [r.line_no for r in rows if not r.line] == [2]
