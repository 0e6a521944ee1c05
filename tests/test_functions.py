"""Column functions on small hand-made rows, including odd values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hiremart.functions.coerce import coerce
from hiremart.functions.text import full_name, normalised_code, normalised_label
from hiremart.functions.timecalc import (clamped_millis_between, clamped_rounded_endpoints,
                                         day_of, week_start, whole_hours_between)

T = dt.datetime


def _values(spark, rows, schema, expr):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr).collect()]


def test_full_name_keeps_one_space(spark):
    rows = [(None, "Lee"), ("Sam", None), (None, None), (" Ana", "Silva-Ruiz")]
    got = _values(spark, rows, "f string, l string", full_name(F.col("f"), F.col("l")))
    assert got == [" Lee", "Sam ", " ", " Ana Silva-Ruiz"]


def test_labels_are_trimmed_and_cased(spark):
    rows = [(" Salary ",), ("",), (None,), ("   ",)]
    assert _values(spark, rows, "t string", normalised_label(F.col("t"))) == ["salary", None, None, None]
    assert _values(spark, rows, "t string", normalised_code(F.col("t"))) == ["SALARY", None, None, None]


def test_differences_round_half_away_and_clamp(spark):
    rows = [(T(2024, 1, 1, 0, 0, 0, 400), T(2024, 1, 1, 0, 0, 0, 600)),   # 0.2 ms
            (T(2024, 1, 1, 0, 0, 0, 400), T(2024, 1, 1, 0, 0, 0, 2900)),  # 2.5 ms, a tie
            (T(2024, 1, 8), T(2024, 1, 10)),
            (T(2024, 1, 10), T(2024, 1, 8)),                              # end first
            (None, T(2024, 1, 8)),
            (T(2024, 1, 17), T(2024, 2, 16))]                             # beyond 32 bits
    schema = "s timestamp_ntz, e timestamp_ntz"
    diff = _values(spark, rows, schema, clamped_millis_between(F.col("s"), F.col("e")))
    assert diff == [0, 3, 172800000, 0, 0, 2592000000]
    ends = _values(spark, rows, schema, clamped_rounded_endpoints(F.col("s"), F.col("e")))
    assert ends == [1, 3, 172800000, 0, 0, 2592000000]


def test_rounding_before_1970_is_half_away_from_zero(spark):
    rows = [(T(1969, 12, 31, 23, 59, 59, 998500), T(1970, 1, 1))]
    got = _values(spark, rows, "s timestamp_ntz, e timestamp_ntz",
                  clamped_rounded_endpoints(F.col("s"), F.col("e")))
    assert got == [2]


def test_day_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        got = _values(spark, [(T(2024, 12, 30, 23, 59, 59, 999999),)], "t timestamp_ntz", day_of(F.col("t")))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.date(2024, 12, 30)]


def test_week_start_is_monday(spark):
    rows = [(dt.date(2024, 12, 29),), (dt.date(2024, 12, 30),), (dt.date(2025, 1, 4),)]
    got = _values(spark, rows, "d date", week_start(F.col("d")))
    assert got == [dt.date(2024, 12, 23), dt.date(2024, 12, 30), dt.date(2024, 12, 30)]


def test_whole_hours_round_toward_zero(spark):
    rows = [(T(2024, 1, 1), T(2024, 1, 1, 5, 59, 59)), (T(2024, 1, 1, 5, 59, 59), T(2024, 1, 1))]
    got = _values(spark, rows, "s timestamp_ntz, e timestamp_ntz", whole_hours_between(F.col("s"), F.col("e")))
    assert got == [5, -5]


# Made-up metadata texts for the test, covering each kind of malformed value.
JSON_CASES = [
    ('{"lastStepReached": 702}', "ok", 702),
    ('{"lastStepReached": 701.5}', "ok", 702),
    ('{"lastStepReached": -701.5}', "ok", -702),
    ('{"lastStepReached": 701, "lastStepReached": 703}', "ok", 703),
    ('  {"lastStepReached": 704}  ', "ok", 704),
    ('{"lastStepReached": "702"}', "not_number", None),
    ('{"lastStepReached": null}', "not_number", None),
    ('{"lastStepReached": true}', "not_number", None),
    ('{"lastStepReached": [702]}', "not_number", None),
    ('{"other": 1}', "no_field", None),
    ("{}", "no_field", None),
    ('{"lastStepReached": 701, "chan', "malformed", None),
    ("[702]", "malformed", None),
    ('{"lastStepReached": 702} trailing', "malformed", None),
    ("", "malformed", None),
    (None, "null", None),
    ('{"lastStepReached": 702}\n', "ok", 702),
    ('\t {"lastStepReached": 702}\t', "ok", 702),
    ('{"lastStepReached": 702}}', "malformed", None),
    ('{"lastStepReached": 702} {"lastStepReached": 703}', "malformed", None),
    ('{"lastStepReached": 702}, {"lastStepReached": 703}', "malformed", None),
    ('{"lastStepReached": 702}]', "malformed", None),
    ('{"lastStepReached": 702}]garbage', "malformed", None),
    ('{"lastStepReached": 702}],[{"a":1}', "malformed", None),
    ("{'lastStepReached': 702}", "malformed", None),
    ('{"lastStepReached": 702.4999999}', "ok", 702),
    ('{"lastStepReached": 702.49999999999999999999999}', "ok", 702),
    ('{"lastStepReached": -702.5}', "ok", -703),
    ('{"lastStepReached": 7.025e2}', "ok", 703),
    ('{"lastStepReached": 1e20}', "ok", None),
    ('{"lastStepReached": 1e40}', "ok", None),
]


def test_boolean_text(spark):
    rows = [("TRUE",), ("False",), ("yes",), ("1",), (None,)]
    assert _values(spark, rows, "t string", coerce(F.col("t"), "boolean")) == [True, False, None, None, None]


def test_date_text(spark):
    rows = [("2024-01-05",), ("2024-1-5",), ("2024-02-30",), ("2024-01-05 10:00",), ("",), ("2024",), (None,)]
    got = _values(spark, rows, "t string", coerce(F.col("t"), "date"))
    assert got == [dt.date(2024, 1, 5), dt.date(2024, 1, 5), None, None, None, None, None]


def test_int_coercion_truncates_numbers_and_rejects_text(spark):
    assert _values(spark, [(7.9,)], "x double", coerce(F.col("x"), "int")) == [7]
    assert _values(spark, [("12",)], "x string", coerce(F.col("x"), "int")) == [12]
    with pytest.raises(Exception):
        _values(spark, [("1.5",)], "x string", coerce(F.col("x"), "int"))


def test_unknown_type_tag_is_rejected(spark):
    with pytest.raises(ValueError):
        coerce(F.lit(1), "decimal")


def test_labels_lose_all_surrounding_white_space(spark):
    from hiremart.functions.text import normalised_code, normalised_label
    rows = [("\t Salary \n",), (" \r\n",), (None,)]
    assert _values(spark, rows, "t string", normalised_label(F.col("t"))) == ["salary", None, None]
    assert _values(spark, rows, "t string", normalised_code(F.col("t"))) == ["SALARY", None, None]
