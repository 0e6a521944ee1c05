"""One requisition holding a third of all applications, with skew handling forced on."""

from __future__ import annotations

from importlib import resources

import pytest

from compare import assert_same, duck_connection
from hiremart.plans import blocks, reports
from tenant_builder import codes, day, write_tenant

SQL = resources.files("hiremart.plans").joinpath("sql")

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture(scope="module")
def skewed_tenant(spark, tmp_path_factory):
    tables = codes()
    tables["opening"] = [(o, 3 + o % 3, o % 7 != 0, 1, 1, 1, 1, 2, "Full-time", None) for o in range(1, 31)]
    tables["opening"][0] = (1, 3, False, 1, 1, 1, 1, 2, "Full-time", None)
    apps, history, evaluations, attributes = [], [], [], []
    for i in range(3000):
        opening = 1 if i % 3 == 0 else 2 + i % 29
        meta = '{"lastStepReached": %d}' % (701 + i % 3)
        apps.append((i, opening, 10000 + i % 700, 1, 11 + i % 4, 701 + i % 2, meta, day(1 + i % 20, hour=i % 24),
                     None, day(25, minute=i % 60) if i % 4 else None, None, None))
        history.append((i, 701, 702, day(2 + i % 25, second=i % 60), day(27)))
        evaluations.append((i, i, 9001 + i % 3, 701 + i % 3, i % 12 - 1, day(3 + i % 9), day(15), day(16)))
    for a in range(700):
        attributes.append((10000 + a, ["female", "male", None][a % 3], day(1)))
    tables.update({"application": apps, "application_state_history": history, "evaluation": evaluations,
                   "applicant_attributes": attributes,
                   "open_state_hist": [(o, 0, 3, day(5)) for o in range(1, 31)]})
    return write_tenant(spark, str(tmp_path_factory.mktemp("skew") / "tenant"), tables)


@pytest.fixture()
def skew_handling(spark):
    previous = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for key, value in SKEW_CONF.items():
        spark.conf.set(key, value)
    yield
    for key, value in previous.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.mark.parametrize("name,fn", [
    ("funnel_durations_by_opening", reports.funnel_durations_by_opening),
    ("approx_distinct_applicants_per_opening", reports.approx_distinct_applicants_per_opening),
    ("top_hiring_managers", reports.top_hiring_managers),
    ("keys_applications", blocks.keys_applications),
])
def test_skewed_requisition_gives_exact_results(spark, skewed_tenant, skew_handling, name, fn):
    assert_same(fn(spark, skewed_tenant), duck_connection(skewed_tenant), SQL.joinpath(f"{name}.sql").read_text())


def test_skewed_requisition_sample_is_whole(spark, skewed_tenant, skew_handling):
    rows = reports.sample_applications_per_opening(spark, skewed_tenant, k=5).collect()
    per_opening: dict = {}
    for row in rows:
        per_opening[row["opening_id"]] = per_opening.get(row["opening_id"], 0) + 1
    assert per_opening[1] == 5 and len(per_opening) == 30 and all(n == 5 for n in per_opening.values())


def test_applications_are_counted_before_they_meet_their_requisition(spark, skewed_tenant, skew_handling):
    for report in (reports.top_hiring_managers, reports.requisition_time_to_first_join):
        plan = report(spark, skewed_tenant)._jdf.queryExecution().executedPlan().toString()
        scan = plan[:plan.index("application.parquet")].splitlines()
        above = [line for line in scan if "Exchange hashpartitioning(opening_id" in line or "partial_count" in line]
        assert "partial_count" in above[-1]
