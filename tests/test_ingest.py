"""Landing jobs: quarantine of malformed metadata and removal of re-delivered rows."""

from __future__ import annotations

from hiremart.plans.ingest import (APPLICATION_META_SCHEMA, HISTORY_SCHEMA, coerce_survey_text,
                                   land_applications, land_state_history)
from tenant_builder import day, write_tenant


def test_malformed_metadata_goes_to_quarantine(spark, tmp_path):
    # Made-up metadata texts for the test: valid, malformed, missing and NULL.
    metas = ['{"lastStepReached": 702}', '{"lastStepReached": 7', '{}', None, '{"lastStepReached": "x"}']
    apps = [(i, 1, 1, 1, 11, 701, m, day(1), None, None, None, None) for i, m in enumerate(metas)]
    root = write_tenant(spark, str(tmp_path / "src"), {"application": apps})
    clean, quarantine = land_applications(spark, root, str(tmp_path / "out"))
    read = spark.read.schema(APPLICATION_META_SCHEMA).parquet
    assert sorted((r[0], r[1], r[2]) for r in read(clean).collect()) == [
        (0, "ok", 702), (2, "no_field", None), (3, "null", None), (4, "not_number", None)]
    assert [(r[0], r[1]) for r in read(quarantine).collect()] == [(1, "malformed")]


def test_history_copies_collapse_with_first_arrival(spark, tmp_path):
    rows = [(1, 701, 702, day(3), day(5)), (1, 701, 702, day(3), day(4)), (1, 701, 702, None, day(6)),
            (1, 701, 702, None, day(7)), (2, 702, 701, day(3), day(3))]
    root = write_tenant(spark, str(tmp_path / "src"), {"application_state_history": rows})
    table = spark.read.schema(HISTORY_SCHEMA).parquet(land_state_history(spark, root, str(tmp_path / "out")))
    got = sorted((r[0], r[3] is None, r[4], r[5]) for r in table.collect())
    assert got == [(1, False, day(4), 2), (1, True, day(6), 2), (2, False, day(3), 1)]


def test_survey_text_is_coerced_without_defaults(spark):
    rows = [(1, "TRUE", "2025-1-5"), (2, "False", "2025-01-05 10:00"), (3, "yes", None), (4, None, "2025-2-30")]
    df = spark.createDataFrame(rows, "eval_id bigint, filled_text string, day_text string")
    got = sorted(tuple(r) for r in coerce_survey_text(df).collect())
    assert [(r[0], r[1]) for r in got] == [(1, True), (2, False), (3, None), (4, None)]
    assert str(got[0][2]) == "2025-01-05" and [r[2] for r in got[1:]] == [None, None, None]
