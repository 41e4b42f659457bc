"""Every query that has reference SQL returns the same rows as DuckDB running it."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import duckdb
import pytest

from eventlens import jobs
from eventlens.plans import sql as reference_sql
from tests.conftest import rows_match

NAMES = reference_sql.names()


def _plain(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.fixture(scope="module")
def duck(sf_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for p in Path(sf_dir).glob("*.parquet"):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    return con


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(name, spark, sf_dir, duck):
    df = getattr(jobs, name)(spark, sf_dir)
    actual = [tuple(_plain(v) for v in r) for r in df.collect()]
    res = duck.execute(reference_sql.load(name))
    expected = [tuple(_plain(v) for v in r) for r in res.fetchall()]
    cols = [d[0] for d in res.description]
    assert df.columns == cols
    problem = rows_match(actual, expected)
    assert problem is None, problem
