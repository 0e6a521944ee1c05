"""The marts on small tenants written by the tests, with hand-computed results."""

from __future__ import annotations

import datetime as dt

import pytest

from hiremart.plans.marts import nps_mart, position_mart, qualified_apls_mart, rejected_apls_mart
from hiremart.sources.tenant import sources
from tenant_builder import codes, day, write_tenant


def _by_key(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


@pytest.fixture(scope="module")
def funnel_tenant(spark, tmp_path_factory):
    tables = codes()
    tables.update({
        "opening": [(1, 3, False, 1, 1, 1, 1, 2, "Full-time", "Eng")],
        "req_positions": [(11, 1, 1, 3, 100, None), (12, 1, 1, 3, None, "filled elsewhere")],
        "open_state_hist": [(1, 0, 3, day(10)), (1, 11, 3, day(5)), (1, 11, 4, day(1)), (1, 11, 3, day(5))],
        "application": [(100, 1, 500, 1, 11, 701, '{"lastStepReached": 702}', day(8), None,
                         day(15), day(17), day(16, 2))],
        "application_state_history": [(100, 701, 702, day(11), day(11)), (100, 701, 702, day(12), day(12)),
                                      (100, 701, 702, day(12), day(12))],
        "evaluation": [(1, 100, 9001, 701, 9, day(9), day(13), day(13)),
                       (2, 100, 9003, 701, None, day(1), day(14), day(14))],
        "applicant_attributes": [(500, "female", day(1))],
    })
    return write_tenant(spark, str(tmp_path_factory.mktemp("funnel") / "tenant"), tables)


def test_position_first_approvals(spark, funnel_tenant):
    rows = _by_key(position_mart(sources(spark, funnel_tenant)), "pid")
    assert rows[11]["req_approved_on"] == dt.date(2024, 1, 5)
    assert rows[11]["pos_approved_on"] == dt.date(2024, 1, 5)
    assert rows[12]["pos_approved_on"] is None and rows[12]["closure_reason"] == "filled elsewhere"
    assert rows[11]["hm_name"] == "Ana Silva" and rows[11]["ta_spoc_name"] == " Lee"
    assert rows[11]["closure_reason"] is None


def test_funnel_durations(spark, funnel_tenant):
    row = _by_key(qualified_apls_mart(sources(spark, funnel_tenant)), "apl_id")[100]
    assert (row["tts"], row["ttq"], row["tte"], row["tto"], row["ttob"], row["ttj"]) == (
        172800000, 345600000, 259200000, 86400000, 172800000, 2592000000)
    assert row["pid"] == 11 and row["gender"] == "female" and row["last_step_name"] == "Qualified"
    assert row["joining_date"] == dt.date(2024, 2, 16)


@pytest.fixture(scope="module")
def scope_tenant(spark, tmp_path_factory):
    tables = codes()
    # Openings: (status, confidential) = (3, false), (3, true), (3, NULL), (6, false).
    flags = [(1, 3, False), (2, 3, True), (3, 3, None), (4, 6, False)]
    tables["opening"] = [(o, s, c, 1, 1, 1, 1, 2, "Full-time", "Eng") for o, s, c in flags]
    tables["req_positions"] = [(10 + o, o, 1, 3, None, None) for o, _, _ in flags]
    tables["application"] = [(100 + o, o, 500, 1, 13, 701, '{"lastStepReached": 701}', day(2),
                              day(20), None, None, None) for o, _, _ in flags]
    tables["application_exit"] = [(100 + o, 703, "EX1", "skills") for o, _, _ in flags]
    tables["evaluation"] = [(o, 100 + o, 9002, 701, 9, day(3), day(4), day(4)) for o, _, _ in flags]
    tables["applicant_attributes"] = [(500, "male", day(1))]
    return write_tenant(spark, str(tmp_path_factory.mktemp("scope") / "tenant"), tables)


def test_each_mart_has_its_own_scope(spark, scope_tenant):
    src = sources(spark, scope_tenant)
    assert sorted(_by_key(position_mart(src), "pid")) == [11, 12, 13]
    assert sorted(_by_key(qualified_apls_mart(src), "apl_id")) == [101]
    assert sorted(_by_key(rejected_apls_mart(src), "apl_id")) == [101, 104]
    assert sorted(_by_key(nps_mart(src), "eval_id")) == [1]


@pytest.fixture(scope="module")
def odd_tenant(spark, tmp_path_factory):
    tables = codes()
    tables["opening"] = [(1, 3, False, 1, 1, 1, 1, 3, "Full-time", None),
                         (2, 3, False, 1, 1, 1, 1, None, None, None),   # no coordinator
                         (3, 3, False, 1, 1, 1, 4, 4, None, None)]
    tables["req_positions"] = [(21, 1, 1, 3, None, None), (22, 1, 99, 3, None, None),  # unknown office
                               (23, 2, 1, 3, None, None), (24, 3, 1, 713, None, None)]
    tables["application"] = [
        (201, 1, 600, 1, 13, 701, '{"lastStepReached": 701.5}', day(2), day(9, hour=23), None, None, None),
        (202, 1, 601, 1, 13, 701, '{"lastStepReached": "702"}', day(2), None, None, None, None),
        (203, 1, 602, 1, 11, 701, '{"lastStepReached": 702', day(2), None, None, None, None),
        (204, 1, 603, 1, 11, 701, '{"lastStepReached": 703}', day(2), None, None, None, None)]
    tables["application_exit"] = [(201, 703, "EX1", "skills"), (201, 703, "EX2", None),
                                  (202, 999, "EX3", "salary")]
    tables["applicant_attributes"] = [(600, "female", day(1)), (600, None, day(2)), (602, "male", day(1))]
    tables["evaluation"] = [(1, 201, 9001, 701, 9, day(3), day(4), day(4)),
                            (2, 201, 9001, 701, 0, day(3), day(4), day(4)),
                            (3, 201, 9001, 701, -1, day(3), day(4), day(4)),
                            (4, 201, 9001, 701, None, day(3), day(4), day(4)),
                            (5, None, 9001, 701, 5, day(3), day(4), day(4))]
    return write_tenant(spark, str(tmp_path_factory.mktemp("odd") / "tenant"), tables)


def test_required_lookups_drop_rows_and_defaults_fill(spark, odd_tenant):
    src = sources(spark, odd_tenant)
    positions = _by_key(position_mart(src), "pid")
    assert sorted(positions) == [21, 24]
    assert positions[21]["ta_spoc_name"] == "Sam " and positions[21]["skill_family"] == ""
    assert positions[24]["pos_current_step"] == "" and positions[24]["hm_name"] == " "


def test_json_step_and_attributes_gate_applications(spark, odd_tenant):
    rows = _by_key(qualified_apls_mart(sources(spark, odd_tenant)), "apl_id")
    # 201: 701.5 rounds to 702; 202: quoted string; 203: malformed; 204: no attributes row.
    assert sorted(rows) == [201]
    assert rows[201]["last_step_name"] == "Qualified" and rows[201]["gender"] == "female"


def test_rejection_keeps_one_exit_row(spark, odd_tenant):
    rows = _by_key(rejected_apls_mart(sources(spark, odd_tenant)), "apl_id")
    assert sorted(rows) == [201]
    assert (rows[201]["from_step"], rows[201]["rejection_code"], rows[201]["rejection_reason"]) == (
        "Screen", "EX2", "")
    assert rows[201]["rejected_on"] == dt.date(2024, 1, 9)


def test_survey_answers(spark, odd_tenant):
    rows = _by_key(nps_mart(sources(spark, odd_tenant)), "eval_id")
    assert sorted(rows) == [1, 2, 3, 4]
    assert [(rows[i]["nps"], rows[i]["filled"]) for i in (1, 2, 3, 4)] == [(9, True), (0, False), (-1, False),
                                                                         (0, False)]
    assert rows[1]["submitted_on"] == dt.date(2024, 1, 4) and rows[2]["submitted_on"] is None
