"""Results do not depend on partition count, session time zone or row order."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from compare import normalise
from hiremart.functions.timecalc import wall_clock
from hiremart.plans import reports
from hiremart.plans.marts import MART_PLANS
from hiremart.sources.tenant import sources


def _rows(df):
    return normalise(tuple(r) for r in df.collect())


@pytest.mark.parametrize("mart", ["qualified_apls", "position"])
def test_marts_ignore_partitions_and_time_zone(spark, data_dir, mart):
    root = os.path.join(data_dir, "odd")
    baseline = _rows(MART_PLANS[mart](sources(spark, root)))
    previous = (spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.session.timeZone"))
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert _rows(MART_PLANS[mart](sources(spark, root))) == baseline
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        assert _rows(MART_PLANS[mart](sources(spark, root))) == baseline
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous[0])
        spark.conf.set("spark.sql.session.timeZone", previous[1])


def test_cut_offs_are_wall_clock_times(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    baseline = [_rows(report(spark, root)) for report in (reports.requisition_time_to_fill, reports.stalled_applications)]
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert [_rows(report(spark, root)) for report in (reports.requisition_time_to_fill, reports.stalled_applications)] == baseline
        assert spark.range(1).select(wall_clock(dt.datetime(2026, 7, 1)).cast("string")).first()[0] == "2026-07-01 00:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_sample_does_not_depend_on_partitioning(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    baseline = _rows(reports.sample_applications_per_opening(spark, root, seed=3))
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "5")
        assert _rows(reports.sample_applications_per_opening(spark, root, seed=3)) == baseline
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
