"""History tables: every version of a row with its period of validity."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from compare import normalise
from hiremart.sinks.periods import PERIOD_SCHEMA, record_period
from hiremart.sinks.versioned import VersionedTable

ROWS = "id bigint, name string, place string"
MAY, JUNE, JULY = (dt.date(2024, month, 1) for month in (5, 6, 7))


def _rows(df):
    return normalise(tuple(r) for r in df.collect())


@pytest.fixture()
def history(spark, tmp_path):
    # Two rows to a bucket, so that most recordings leave some buckets alone.
    return VersionedTable(spark, str(tmp_path / "history"), f"{ROWS}, {PERIOD_SCHEMA}", rows_per_bucket=2)


def test_versions_follow_each_other(spark, history):
    def record(day, *rows):
        return record_period(history, spark.createDataFrame(rows, ROWS), "id", day)

    record(MAY, (1, "a", None), (2, "b", "x"), (3, None, None), (4, "d", "x"))
    assert record(JUNE, (1, "a", None), (2, "b", "x"), (3, None, None), (4, "d", "x")) is None
    record(JUNE, (1, "A", None), (2, "b", None), (3, None, None), (5, "e", "y"))
    record(JULY, (1, "a", None), (2, "b", None))
    assert _rows(history.read()) == normalise([
        (1, "a", None, MAY, JUNE), (1, "A", None, JUNE, JULY), (1, "a", None, JULY, None),
        (2, "b", "x", MAY, JUNE), (2, "b", None, JUNE, None), (3, None, None, MAY, None),
        (4, "d", "x", MAY, None), (5, "e", "y", JUNE, None)])
    # The same day again, with other rows: they replace that day's version.
    record(JULY, (1, "z", None))
    assert _rows(history.read().where("id = 1")) == normalise([
        (1, "a", None, MAY, JUNE), (1, "A", None, JUNE, JULY), (1, "z", None, JULY, None)])
    with pytest.raises(ValueError):
        record(JUNE, (1, "late", None))


def test_an_empty_table_starts_an_empty_history(spark, history):
    empty = spark.createDataFrame([], ROWS)
    record_period(history, empty, "id", MAY)
    assert record_period(history, empty, "id", JUNE) is None
    record_period(history, spark.createDataFrame([(1, "a", "b")], ROWS), "id", JULY)
    assert _rows(history.read()) == normalise([(1, "a", "b", JULY, None)])
