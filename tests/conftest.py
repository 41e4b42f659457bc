"""Shared fixtures: one local Spark session and the folder of stored test tables."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="eventlens-tests-")
    session = (SparkSession.builder.master("local[4]")
               .appName("eventlens-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None)
            or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(scratch)
    yield session


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(data_root(), "sf0.01")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 4)) if isinstance(v, float)
                 else (1, str(v)) for v in row)


def rows_match(actual: list[tuple], expected: list[tuple], rel: float = 1e-9,
               abs_tol: float = 1e-6) -> str | None:
    """None when both row multisets agree (floats within tolerance), else a message."""
    if len(actual) != len(expected):
        return f"row count {len(actual)} != {len(expected)}"
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    for ra, re in zip(a, e):
        for va, ve in zip(ra, re):
            if isinstance(va, float) or isinstance(ve, float):
                if va is None or ve is None:
                    if va is not ve:
                        return f"{ra} != {re}"
                elif not math.isclose(float(va), float(ve), rel_tol=rel, abs_tol=abs_tol):
                    return f"{ra} != {re}"
            elif str(va) != str(ve):
                return f"{ra} != {re}"
    return None
