"""Reports on a small tenant, with rows worked out by hand."""

from __future__ import annotations

import pytest

from hiremart.plans import blocks, quality, reports
from tenant_builder import codes, day, write_tenant


@pytest.fixture(scope="module")
def tenant(spark, tmp_path_factory):
    """Requisition 1 is public and active, 2 confidential, 3 on hold; office 9 does not exist."""
    tables = codes()
    tables["opening"] = [(1, 3, False, 1, 1, 1, 1, 2, "Full-time", None), (2, 4, True, 1, 1, 1, 3, None, None, None),
                         (3, 6, False, 1, 1, 1, 1, 2, None, None)]
    tables["req_positions"] = [(11, 1, 1, 3, None, None), (12, 1, 1, 3, None, "closed"), (13, 2, 1, 3, None, None),
                               (14, 3, 1, 3, None, None), (15, 1, 9, 3, None, None)]
    tables["open_state_hist"] = [(1, 0, 3, day(1)), (1, 11, 3, day(2)), (1, 11, 3, day(2)), (2, 13, 3, None)]
    meta = '{"lastStepReached": 702}'
    tables["application"] = [
        (100, 1, 500, 1, 12, 702, meta, day(2), None, day(8), day(9), day(20)), (101, 1, 501, 1, 13, 701, "{}", day(3), None, None, None, None),
        (102, 1, 502, 1, 11, 701, meta, day(1), None, None, None, None), (103, 2, 500, 1, 13, 701, meta, day(4), None, None, None, None),
        (104, 3, 500, 1, 13, 701, meta, day(4), None, None, None, None)]
    moves = [(100, 701, 702, day(3)), (100, 702, 703, day(5)), (102, 701, 702, None)]
    tables["application_state_history"] = [(*m, day(6)) for m in moves] + [(*moves[0], day(7)), (*moves[1], day(8))]
    tables["evaluation"] = [(1, 100, 9002, 701, 9, day(4), day(5), day(6)), (2, 104, 9002, 701, 9, day(4), day(5), day(6))]
    tables["application_exit"] = [(101, 701, "\tRJ-SAL\n", " Salary\t"), (101, 701, "\tRJ-SAL\n", " Salary\t")]
    tables["applicant_attributes"] = [(500, "\tFemale\n", day(1)), (501, " \n", day(1))]
    return write_tenant(spark, str(tmp_path_factory.mktemp("reports") / "tenant"), tables)


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=str)


def test_positions_by_unit_and_region(spark, tenant):
    found = rows(reports.open_positions_by_org(spark, tenant),
                 "org_unit_name", "location_group", "positions", "approved_positions", "closed_positions")
    assert found == [("Platform", "EMEA", 2, 1, 1)]


def test_people_of_a_requisition(spark, tenant):
    found = {r["opening_id"]: r.asDict() for r in blocks.opening_people(spark, tenant).collect()}
    assert "Ana Silva" in found[1].values() and " Lee" in found[1].values()


def test_organisation_of_every_known_position(spark, tenant):
    """Position 15 has an unknown office."""
    found = rows(blocks.position_org_details(spark, tenant),
                 "pid", "rid", "org_unit_name", "location_group", "location", "jl_name", "cs_name")
    names = ("Platform", "EMEA", "Lisbon", "L1", "IC")
    assert found == [(11, 1, *names), (12, 1, *names), (13, 2, *names), (14, 3, *names)]


def test_coverage_counts_dropped_keys(spark, tenant):
    """Position 13 has no coordinator and 15 no office, application 101 no last step, 102 no attributes and both no row in its mart."""
    found = rows(quality.scope_coverage_report(spark, tenant), "mart", "scoped_keys", "mart_rows", "dropped_keys")
    assert found == [("nps", 1, 1, 0), ("position", 4, 2, 2), ("qualified_apls", 3, 1, 2), ("rejected_apls", 2, 1, 1)]


def test_genders_and_reasons_lose_white_space(spark, tenant):
    found = rows(reports.gender_funnel(spark, tenant), "gender", "applications")
    assert found == [("female", 1), ("unknown", 2)]
    assert "salary" in {v for r in reports.rejection_reasons_by_step(spark, tenant).collect() for v in r}
    assert "RJ-SAL" in {v for r in reports.approx_top_exit_codes(spark, tenant).collect() for v in r}


def test_a_redelivered_transition_changes_no_stay(spark, tenant):
    assert rows(reports.time_in_step(spark, tenant), "step", "entries", "exits", "avg_hours") == [(702, 1, 1, 48.0), (703, 1, 0, None)]


def test_days_to_the_first_join(spark, tenant):
    found = rows(reports.requisition_time_to_first_join(spark, tenant), "opening_id", "hires", "days_to_first_join")
    assert found == [(1, 1, 19)]


def test_coordinators_carry_active_requisitions(spark, tenant):
    found = rows(reports.coordinator_workload(spark, tenant), "employee_id", "requisitions", "open_positions", "in_progress_applications")
    assert found == [(2, 1, 2, 1)]


def test_survey_scores_by_month(spark, tenant):
    assert rows(reports.monthly_survey_scores(spark, tenant), "respondents", "promoters", "nps_score") == [(1, 1, 100.0)]
