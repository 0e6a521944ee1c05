"""Refresh jobs: validation, idempotent upserts, stale rows, audit and resumable loads."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from compare import normalise
from hiremart.jobs.refresh import (MARTS, RefreshFailed, audit_table, create_tenant, read_mart, refresh_mart,
                                   refresh_tenant, refresh_tenants)
from hiremart.plans.marts import MART_SOURCES
from hiremart.sources.tenant import TenantError, sources
from tenant_builder import codes, day, write_tenant


def _rows(df):
    return normalise(tuple(r) for r in df.collect())


@pytest.fixture()
def small_source(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_refresh_is_idempotent(spark, small_source, tmp_path):
    dest = create_tenant(spark, str(tmp_path / "dest")).path
    first = refresh_mart(spark, small_source, dest, "nps")
    before = _rows(read_mart(spark, dest, "nps"))
    second = refresh_mart(spark, small_source, dest, "nps")
    assert first.status == second.status == "Success" and second.version == first.version + 1
    assert _rows(read_mart(spark, dest, "nps")) == before
    assert first.loaded_rows == len(before) == first.selected_keys


def test_rows_leaving_scope_stay(spark, tmp_path):
    tables = codes()
    tables["opening"] = [(1, 3, False, 1, 1, 1, 1, 2, None, None)]
    tables["application"] = [(7, 1, 5, 1, 11, 701, None, day(2), None, None, None, None)]
    tables["evaluation"] = [(70, 7, 9002, 701, 10, day(3), day(4), day(4))]
    source = write_tenant(spark, str(tmp_path / "src"), tables)
    dest = create_tenant(spark, str(tmp_path / "dest")).path
    refresh_mart(spark, source, dest, "nps")
    tables["opening"] = [(1, 3, True, 1, 1, 1, 1, 2, None, None)]  # the opening turns confidential
    tables["evaluation"] = [(70, 7, 9002, 701, 10, day(3), day(4), day(4)),
                            (71, 7, 9002, 701, 3, day(3), day(4), day(4))]
    source = write_tenant(spark, str(tmp_path / "src"), tables)
    result = refresh_mart(spark, source, dest, "nps")
    assert result.selected_keys == 0 and result.loaded_rows == 0
    assert [r["eval_id"] for r in read_mart(spark, dest, "nps").collect()] == [70]


def test_tenant_refresh_reports_each_mart(spark, small_source, tmp_path):
    dest = create_tenant(spark, str(tmp_path / "dest")).path
    report = {r["mart"]: r for r in refresh_tenant(spark, small_source, dest).collect()}
    assert sorted(report) == ["nps", "position", "qualified_apls", "rejected_apls"]
    for mart, row in report.items():
        assert row["status"] == "Success" and row["error"] is None
        assert row["loaded_rows"] == read_mart(spark, dest, mart).count()
    assert audit_table(spark, dest).count() == 4


def test_missing_tenant_fails_every_mart_before_reading(spark, small_source, tmp_path):
    dest = create_tenant(spark, str(tmp_path / "dest")).path
    with pytest.raises(RefreshFailed) as failure:
        refresh_tenant(spark, str(tmp_path / "nowhere"), dest)
    rows = failure.value.report.collect()
    assert len(rows) == 4 and all(r["status"] == "Failed" and r["error"] for r in rows)
    assert not os.path.exists(os.path.join(dest, "position"))
    with pytest.raises(RefreshFailed):
        refresh_tenant(spark, small_source, str(tmp_path / "absent"))
    with pytest.raises(TenantError):
        sources(spark, str(tmp_path / "bad;name"), "application")


@pytest.mark.parametrize("mart,key", [("qualified_apls", "apl_id"), ("rejected_apls", "apl_id"),
                                      ("nps", "eval_id"), ("position", "pid")])
def test_key_range_restriction_equals_filtering_the_whole_mart(spark, data_dir, mart, key):
    from hiremart.jobs.refresh import mart_rows
    root = os.path.join(data_dir, "odd")
    whole = mart_rows(spark, root, mart)
    bounds = whole.agg(F.min(key), F.max(key)).first()
    lo = bounds[0] + (bounds[1] - bounds[0]) // 3
    hi = bounds[0] + 2 * (bounds[1] - bounds[0]) // 3
    narrowed = mart_rows(spark, root, mart, key_range=(lo, hi))
    assert _rows(narrowed) == _rows(whole.where(F.col(key).between(lo, hi)))


def test_audit_time_does_not_depend_on_the_session_time_zone(spark, small_source, tmp_path):
    import datetime as dt
    dest = create_tenant(spark, str(tmp_path / "dest")).path
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        refresh_tenant(spark, small_source, dest, marts=("position",))
        finished = audit_table(spark, dest).select(F.unix_micros("finished_at")).first()[0] / 1e6
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert abs(finished - dt.datetime.now(dt.timezone.utc).timestamp()) < 600


def test_one_tenants_broken_source_stops_no_other(spark, data_dir, tmp_path):
    good = os.path.join(data_dir, "sf0.001")
    partial = str(tmp_path / "partial")
    for table in set(MART_SOURCES["position"]) | set(MART_SOURCES["rejected_apls"]):
        spark.read.parquet(f"{good}/{table}.parquet").write.parquet(f"{partial}/{table}.parquet")
    base = str(tmp_path / "marts")
    report = refresh_tenants(spark, [partial, str(tmp_path / "nowhere"), str(tmp_path / "bad name"), good], base)
    rows = {(r["tenant"], r["mart"]): r for r in report.collect()}
    assert len(rows) == 16
    failed = {k for k, r in rows.items() if r["status"] == "Failed"}
    assert failed == {("partial", "qualified_apls"), ("partial", "nps"), *((t, m) for t in ("nowhere", "bad name") for m in MARTS)}
    assert all(rows[k]["loaded_rows"] == 0 and rows[k]["error"] for k in failed)
    assert "evaluation" in rows["partial", "nps"]["error"]
    for tenant, mart in rows.keys() - failed:
        assert rows[tenant, mart]["error"] is None
        assert rows[tenant, mart]["loaded_rows"] == read_mart(spark, f"{base}/{tenant}", mart).count() > 0
    assert audit_table(spark, f"{base}/partial").count() == 4
    with pytest.raises(TenantError):
        refresh_tenants(spark, [good, good + "/"], base)
