"""Taking in the source's next delivery, comparing versions, purging what is public no more."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import normalise
from hiremart.jobs import refresh
from hiremart.sinks.versioned import ExpiredVersion, upsert
from hiremart.sources.tenant import TenantError
from tenant_builder import codes, day, write_delivery, write_tenant

META = '{"lastStepReached": 702}'


def _rows(df):
    return normalise(tuple(r) for r in df.collect())


def _opening(number, status=3, confidential=False):
    return (number, status, confidential, 1, 1, 1, 1, 2, None, None)


def _application(number, opening, status=11):
    return (number, opening, 500 + number, 1, status, 701, META, day(2), day(5), None, None, None)


@pytest.fixture()
def tenant(spark, tmp_path):
    """Requisition 1 stays public, 2 becomes confidential, 3 is closed but public."""
    tables = codes()
    tables["opening"] = [_opening(1), _opening(2), _opening(3)]
    tables["application"] = [_application(10, 1), _application(11, 1, 13), _application(20, 2), _application(21, 2, 13), _application(30, 3)]
    tables["evaluation"] = [(100, 10, 9002, 701, 9, day(3), day(4), day(4)), (200, 20, 9002, 701, 9, day(3), day(4), day(4))]
    tables["application_exit"] = [(11, 701, "A", "salary"), (21, 701, "B", "skill")]
    tables["applicant_attributes"] = [(500 + n, "female", day(1)) for n in (10, 11, 12, 20, 21, 30)]
    root = write_tenant(spark, str(tmp_path / "src"), tables)
    write_delivery(spark, root, {
        "opening": [_opening(2, confidential=True), _opening(3, status=7)],
        "application": [_application(12, 1), _application(12, 1), _application(11, 1, 13)],
        "evaluation": [(100, 10, 9002, 701, 3, day(3), day(4), day(5))]})
    return root


def test_unaffected_rows_are_not_recomputed(spark, tenant, tmp_path):
    dest = refresh.create_tenant(spark, str(tmp_path / "dest")).path
    with pytest.raises(TenantError):
        refresh.refresh_changed(spark, tenant, dest)
    refresh.refresh_mart(spark, tenant, dest, "qualified_apls")
    # A mark in every published row shows which ones are written anew.
    table = refresh.mart_table(spark, dest, "qualified_apls")
    upsert(table, refresh.read_mart(spark, dest, "qualified_apls").withColumn("src", F.lit("before")), "apl_id")
    result = refresh.refresh_changed(spark, tenant, dest)
    once = {r["apl_id"]: r["src"] for r in refresh.read_mart(spark, dest, "qualified_apls").collect()}
    # 20, 21 and 30 left the scope and keep their rows.
    assert once == {10: "Careers Site", 11: "Careers Site", 12: "Careers Site", 20: "before", 21: "before", 30: "before"}
    assert result.loaded_rows == 3 and result.selected_keys == 6
    rows = _rows(refresh.read_mart(spark, dest, "qualified_apls"))
    refresh.refresh_changed(spark, tenant, dest)
    assert _rows(refresh.read_mart(spark, dest, "qualified_apls")) == rows


def test_only_touched_applications_are_selected(spark, tenant, tmp_path):
    write_delivery(spark, tenant, {"opening": [], "application": [], "evaluation": [(100, 20, 9002, 701, 3, day(3), day(4), day(5))]})
    dest = refresh.create_tenant(spark, str(tmp_path / "dest")).path
    refresh.refresh_mart(spark, tenant, dest, "qualified_apls")
    assert refresh.refresh_changed(spark, tenant, dest).selected_keys == 2  # the evaluation moved from 10 to 20


def test_purged_rows_are_in_no_readable_version(spark, tenant, tmp_path):
    dest = refresh.create_tenant(spark, str(tmp_path / "dest")).path
    refresh.refresh_tenant(spark, tenant, dest)
    refresh.refresh_tenant(spark, tenant, dest, delivered=True)
    purged = refresh.purge_confidential(spark, tenant, dest, delivered=True)
    assert _rows(purged) == [("nps", 200, 2, 20), ("qualified_apls", 20, 2, 20), ("qualified_apls", 21, 2, 21), ("rejected_apls", 21, 2, 21)]
    for mart in refresh.PUBLIC_MARTS:
        table = refresh.mart_table(spark, dest, mart)
        assert len(table.versions()) == 1 and 2 not in {r["rid"] for r in table.read().collect()}
        assert 1 in {r["rid"] for r in table.read().collect()}
        with pytest.raises(ExpiredVersion):
            table.read(1)
    assert [r["apl_id"] for r in refresh.read_mart(spark, dest, "qualified_apls").where("rid = 3").collect()] == [30]
    assert len(refresh.mart_table(spark, dest, "position").versions()) == 2
    assert refresh.purge_confidential(spark, tenant, dest, delivered=True).count() == 0
