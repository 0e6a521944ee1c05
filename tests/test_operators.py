"""Operators on small hand-made rows: de-duplication, merges, contracts, batches, upserts."""

from __future__ import annotations

import pathlib

import pytest
from hiremart.operators.conform import conform, conform_records, contract
from hiremart.operators.dedupe import dedupe_by_anchor, keep_greatest
from hiremart.operators.graph import reachable_pairs
from hiremart.operators.merge import merge_extracts
from hiremart.sinks.versioned import ExpiredVersion, VersionedTable, remove, upsert


def _rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_dedupe_drops_null_anchor_keeps_zero(spark):
    df = spark.createDataFrame([(None, "a"), (0, "b"), (0, "c"), (1, None), (1, "d")], "k int, v string")
    assert _rows(dedupe_by_anchor(df, "k"), "k") == [(0, "c"), (1, "d")]


def test_keep_greatest_never_mixes_rows(spark):
    exits = spark.createDataFrame([(1, "Screen", "EX1", "skills"), (1, "Screen", "EX2", None),
                                   (1, "Screen", "EX2", None)],
                                  "app int, step string, code string, reason string")
    got = _rows(keep_greatest(exits, ["app"], ["step", "code", "reason"], count_as="n"), "app")
    assert got == [(1, "Screen", "EX2", None, 3)]


def test_merge_later_extract_wins_even_with_null(spark):
    first = spark.createDataFrame([(1, "x", 5), (2, "y", 6)], "k int, a string, b int")
    second = spark.createDataFrame([(1, None), (3, 7)], "k int, b int")
    got = _rows(merge_extracts("k", [first, second]), "k")
    assert got == [(1, "x", None), (2, "y", 6), (3, None, 7)]


def test_conform_fills_then_coerces(spark):
    spec = contract("k", ("k", "int", 0), ("name", "str", ""), ("flag", "boolean", False),
                    ("day", "date", None), ("missing", "str", ""))
    df = spark.createDataFrame([(1, None, None, "2024-1-5"), (2, "", "TRUE", "bad")],
                               "k int, name string, flag string, day string")
    got = _rows(conform(df, spec), "k")
    assert [r[:3] for r in got] == [(1, "", False), (2, "", True)]
    assert got[1][3] is None and str(got[0][3]) == "2024-01-05"
    assert [r[4] for r in got] == ["", ""]


def test_conform_reads_values_by_their_own_type(spark):
    spec = contract("k", ("k", "int", 0), ("flag", "boolean", False), ("code", "str", ""))
    df = spark.createDataFrame([(1, "yes", 7), (2, "maybe", None), (3, None, 8), (4, "TRUE", 9)], "k int, flag string, code int")
    assert _rows(conform(df, spec), "k") == [(1, None, "7"), (2, None, ""), (3, False, "8"), (4, True, "9")]


def test_conform_records_merges_fills_and_coerces(spark):
    spec = contract("k", ("k", "int", 0), ("n", "int", 0), ("flag", "boolean", False), ("absent", "str", "-"))
    first = spark.createDataFrame([(1, "5", "true"), (2, "6", "no")], "k int, n string, flag string")
    second = spark.createDataFrame([(1, None, "late"), (3, "7", "late")], "k int, n string, note string")
    assert _rows(conform_records(spec, [first, second]), "k") == [(1, 0, True, "-"), (2, 6, None, "-"), (3, 7, False, "-")]


def test_reachability_fewest_hops_with_cycle(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, 4), (1, 2)], "from_step int, to_step int")
    got = {(r[0], r[1]): r[2] for r in reachable_pairs(edges).collect()}
    assert got[(1, 2)] == 1 and got[(1, 3)] == 2 and got[(1, 4)] == 3
    assert got[(1, 1)] == 3 and got[(4, 4)] if (4, 4) in got else True
    assert (4, 1) not in got and len(got) == 12


def test_upsert_overwrites_whole_rows_and_keeps_the_rest(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"), "k int, v string")
    table.publish(spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"))
    incoming = spark.createDataFrame([(2, None), (3, "c")], "k int, v string")
    upsert(table, incoming, "k")
    first = _rows(table.read(), "k")
    upsert(table, incoming, "k")
    assert first == [(1, "a"), (2, None), (3, "c")]
    assert _rows(table.read(), "k") == first and table.versions() == [1, 2, 3]


def test_uncommitted_version_is_invisible(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"), "k int")
    table.publish(spark.createDataFrame([(1,)], "k int"))
    # A folder from a write that never committed.
    spark.createDataFrame([(9,)], "k int").write.parquet(table.version_path(2))
    assert table.current() == 1 and _rows(table.read(), "k") == [(1,)]
    assert table.publish(spark.createDataFrame([(5,)], "k int")) == 3


def _files(table, version):
    return sorted(str(p) for p in pathlib.Path(table.version_path(version)).rglob("*.parquet"))


def test_a_small_upsert_rewrites_only_its_buckets(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"), "k bigint, v string", rows_per_bucket=10)
    upsert(table, spark.range(100).selectExpr("id as k", "'old' as v"), "k")
    assert table.layout(1).buckets == 10 and len(_files(table, 1)) == 10
    before = _files(table, 1)
    upsert(table, spark.createDataFrame([(7, "new")], "k bigint, v string"), "k")
    assert _files(table, 1) == before and len(_files(table, 2)) == 1
    assert len(set(table.read().inputFiles()) - set(table.read(1).inputFiles())) == 1
    rows = dict(_rows(table.read(), "k"))
    assert len(rows) == 100 and rows[7] == "new" and set(rows.values()) == {"old", "new"}


def test_a_grown_table_gets_more_buckets(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"), "k bigint", rows_per_bucket=10)
    upsert(table, spark.range(5).toDF("k"), "k")
    upsert(table, spark.range(100).toDF("k"), "k")
    assert table.layout(2).buckets == 1
    upsert(table, spark.range(101).toDF("k"), "k")
    assert table.layout(3).buckets == 11 and table.read().count() == 101


def test_removed_rows_are_gone_from_every_readable_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"), "k bigint", rows_per_bucket=10)
    upsert(table, spark.range(40).toDF("k"), "k")
    remove(table, spark.createDataFrame([(3,), (3,), (99,)], "k bigint"), "k")
    assert table.read(1).count() == 40 and table.unused_folders() == []
    assert table.expire() == [1] and table.versions() == [2]
    with pytest.raises(ExpiredVersion):
        table.read(1)
    assert [r[0] for r in table.read().orderBy("k").collect()] == [k for k in range(40) if k != 3]
    # Untouched buckets of the expired version are still in use.
    unused = table.unused_folders()
    assert unused and not any(f.startswith("file:" + folder) or folder in f for folder in unused for f in table.read().inputFiles())
    remove(table, table.read(), "k")
    assert table.read().count() == 0
    upsert(table, spark.range(2).toDF("k"), "k", keep_versions=1)
    assert table.read().count() == 2 and table.versions() == [4]


def test_jdbc_merge_statements_quote_names():
    from hiremart.sinks.jdbc import merge_statement
    from hiremart.sources.jdbc import quote_identifier, search_path_statement
    pg = merge_statement("tenant_a", "nps", "nps_stage", ["eval_id", "nps"], "eval_id")
    assert pg == ('INSERT INTO "tenant_a"."nps" ("eval_id", "nps") SELECT "eval_id", "nps" FROM '
                  '"tenant_a"."nps_stage" ON CONFLICT ("eval_id") DO UPDATE SET "nps" = EXCLUDED."nps"')
    assert merge_statement("t", "nps", "s", ["eval_id", "nps"], "eval_id", "ansi").startswith('MERGE INTO "t"."nps"')
    assert search_path_statement("tenant_a") == 'SET search_path TO "tenant_a"'
    with pytest.raises(ValueError):
        quote_identifier("x; drop table y")


def test_change_log_folds_latest_rows_once(spark, tmp_path):
    from hiremart.sinks.versioned import ChangeLog
    table = VersionedTable(spark, str(tmp_path / "t"), "k int, v string")
    table.publish(spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"))
    log = ChangeLog(table, "k")
    log.append(spark.createDataFrame([(2, "x"), (3, "y")], "k int, v string"), 0)
    log.append(spark.createDataFrame([(3, None)], "k int, v string"), 1)
    log.append(spark.createDataFrame([(3, None)], "k int, v string"), 1)   # a replayed epoch
    assert log.compact() == 2 and log.compact() is None
    assert _rows(table.read(), "k") == [(1, "a"), (2, "x"), (3, None)]
    log.append(spark.createDataFrame([(1, "z")], "k int, v string"), 2)
    log.compact()
    assert _rows(table.read(), "k") == [(1, "z"), (2, "x"), (3, None)] and log.folded_through() == 2


def test_extract_by_keys_never_repeats_rows(spark):
    from hiremart.operators.scope import extract_by_keys
    detail = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (3, "d")], "k int, v string")
    keys = spark.createDataFrame([(2,), (2,), (3,), (9,)], "id int")
    assert _rows(extract_by_keys(detail, keys, "k", "id"), "k", "v") == [(2, "b"), (2, "c"), (3, "d")]
