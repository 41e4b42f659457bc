"""Rows made up for the edges of single jobs: exact repeats, days' mixes and channels without a baseline."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventlens.plans import models
from eventlens.sources import tables


@pytest.fixture(scope="module")
def events(spark, sf_dir):
    return tables.scan_events(spark, tables.table_path(sf_dir, "ga_events"))


def test_many_media_make_a_day_mix(events):
    many = events.withColumn("traffic_source", F.col("traffic_source").withField(
        "medium", F.concat(F.lit("m"), F.pmod(F.xxhash64("user_pseudo_id"), F.lit(300)).cast("string"))))
    clusters = models.day_regime_clusters(many).agg(F.count("*"), F.count_distinct("cluster")).first()
    assert tuple(clusters)[1] == 2 and clusters[0] >= 60
