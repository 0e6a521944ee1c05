"""Physical-plan properties that matter at scale."""

from __future__ import annotations

import os

import pytest

from hiremart.plans import reports
from hiremart.plans.marts import MART_PLANS
from hiremart.sources.tenant import sources

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.mark.parametrize("mart", sorted(MART_PLANS))
def test_marts_stay_in_the_jvm_without_cartesian_products(spark, root, mart):
    plan = _plan(MART_PLANS[mart](sources(spark, root)))
    assert not [word for word in FORBIDDEN if word in plan]


def test_scope_filters_reach_the_scan(spark, root):
    plan = _plan(MART_PLANS["qualified_apls"](sources(spark, root)))
    assert "PushedFilters: [In(status_id, [3,4,5]), EqualNullSafe(confidential,false)" in plan


def test_survey_mart_reads_only_needed_columns(spark, root):
    plan = _plan(MART_PLANS["nps"](sources(spark, root)))
    assert "app_meta_data" not in plan and "offer_released_date" not in plan


def test_sampling_limits_each_group_before_the_shuffle(spark, root):
    plan = _plan(reports.sample_applications_per_opening(spark, root))
    assert plan.count("WindowGroupLimit") >= 2


def test_checked_broadcast_falls_back_to_shuffle_beyond_its_bound(spark, root):
    src = sources(spark, root)
    openings = src.opening.select("opening_id")
    assert src.small_derived(openings, "opening", max_rows=1) is openings
    hinted = src.small_derived(openings, "opening", max_rows=10_000_000)
    assert hinted is not openings
    joined = src.application.join(hinted, "opening_id", "left_semi")
    assert "BroadcastHashJoin" in _plan(joined)
