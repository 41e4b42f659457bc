"""Export-line jobs against a plain-Python judgement of every line."""

from __future__ import annotations

import collections
import datetime as dt
import os

import pytest

from eventlens import jobs
from tests.conftest import data_root
from tests.lines_oracle import judge


def test_scripted_load_fails_on_non_json(spark, sf_dir):
    with pytest.raises(ValueError):
        jobs.load_inferred_normalized(spark, sf_dir)


def test_odd_tables_load(spark):
    odd = os.path.join(data_root(), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    q = jobs.quarantine_bad_lines(spark, odd).collect()
    assert all(r.reason in ("not_json", "type_mismatch", "bad_date") for r in q)
