"""Attribution against the closed form of the chain, with many channels and across midnight."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from eventlens.functions.columns import bag_value
from eventlens.plans import models

DAY = 86_400_000_000
SESSIONS = "user_pseudo_id string, session_key string, start_ts long, channel string, converted boolean"


def test_removal_matches_the_closed_form():
    rng = np.random.default_rng(5)
    names = [models.START, *"abcdef"]
    n = rng.integers(1, 9, (7, 8)).astype(float)  # steps to a..f, then to conversion and to null
    n[0, 6:] = 0
    steps = pd.DataFrame([(names[i], [*names[1:], models.CONVERSION, models.NULL][j], n[i, j])
                          for i in range(7) for j in range(8) if n[i, j]], columns=["src", "dst", "n"])
    p = n / n.sum(axis=1, keepdims=True)
    q = np.hstack([np.zeros((7, 1)), p[:, :6]])
    visits = np.linalg.inv(np.eye(7) - q)
    converts = visits @ p[:, 6]
    want = [converts[0] - visits[0, c] / visits[c, c] * converts[c] for c in range(1, 7)]
    assert np.allclose(models.conversion_without(steps, names[1:]), want, atol=1e-9)


def test_journeys_cross_midnight_and_end_at_a_purchase(spark):
    rows = [("u", "1", 5, "a", False), ("u", "2", DAY + 1, "b", True), ("u", "3", DAY + 2, "c", False),
            ("u", "4", 9 * DAY, "a", False)]
    got = {(r.src, r.dst): r.n for r in models.transition_counts(spark.createDataFrame(rows, SESSIONS)).collect()}
    assert got == {(models.START, "a"): 1, ("a", "b"): 1, ("b", models.CONVERSION): 1, (models.START, "c"): 1,
                   ("c", "a"): 1, ("a", models.NULL): 1}


def test_thousands_of_channels(spark):
    rows = spark.range(12_000).select(
        (F.col("id") % 6000).cast("string").alias("user_pseudo_id"), F.col("id").cast("string").alias("session_key"),
        F.col("id").alias("start_ts"), (F.col("id") * 7 % 6000).cast("string").alias("channel"),
        (F.col("id") % 3 == 0).alias("converted"))
    effects = models.removal_effects(models.transition_counts(rows))
    assert effects.agg(F.count("*"), F.min("removal_effect")).first()[0] == 6000


def test_strict_lookup_fails_on_a_repeated_key(spark):
    bag = "array(struct('k' AS key, struct('1' AS int_value) AS value), struct('{}' AS key, struct('2' AS int_value) AS value))"
    one, two = (spark.range(1).select(F.expr(bag.format(k)).alias("bag")) for k in "jk")
    assert one.select(bag_value("bag", "k", "int_value", strict=True)).first()[0] == "1"
    with pytest.raises(PySparkException):
        two.select(bag_value("bag", "k", "int_value", strict=True)).collect()
