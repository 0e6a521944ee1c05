"""Approximate and random queries against brute-force answers over the same rows."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from hiremart.operators.durations import duration_ttq
from hiremart.plans import reports
from hiremart.sources.tenant import sources
from tenant_builder import day, write_tenant


def test_distinct_applicants_within_five_percent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    approx = {r["opening_id"]: r for r in reports.approx_distinct_applicants_per_opening(spark, root).collect()}
    exact = (sources(spark, root).application.groupBy("opening_id")
             .agg(F.count("*").alias("n"), F.countDistinct("applicant_id").alias("d")).collect())
    assert len(approx) == len(exact)
    for row in exact:
        got = approx[row["opening_id"]]
        assert got["applications"] == row["n"]
        assert abs(got["approx_applicants"] - row["d"]) <= 0.05 * row["d"]


def test_duration_quantiles_within_one_percent_of_rank(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = {r["org_unit_name"]: r for r in reports.approx_duration_quantiles(spark, root).collect()}
    src = sources(spark, root)
    ttq = {r["app_id"]: r["ttq"] for r in duration_ttq(src.application, src.application_state_history).collect()}
    units = {r["opening_id"]: r["name"] for r in src.opening.join(
        src.lookup_codes.where("code_set = 'business_unit'").select(
            F.col("code_id").alias("bu_id"), F.col("code_name").alias("name")), "bu_id", "left").collect()}
    groups: dict = {}
    for r in src.application.select("app_id", "opening_id").collect():
        if r["app_id"] in ttq:
            groups.setdefault(units.get(r["opening_id"]), []).append(ttq[r["app_id"]])
    assert set(groups) == set(got)
    for unit, values in groups.items():
        values.sort()
        n = len(values)
        assert got[unit]["applications"] == n
        for q, col in ((0.5, "p50_ttq"), (0.9, "p90_ttq")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[unit][col]]
            assert ranks and min(abs(rank - target) for rank in ranks) <= max(1, 0.01 * n)


def test_top_exit_codes_hold_one_percent(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    got = {r["code"]: r["approx_rows"] for r in reports.approx_top_exit_codes(spark, root).collect()}
    codes = [(r[0] or "").strip().upper() for r in sources(spark, root).application_exit.select("exit_code").collect()]
    codes = [c for c in codes if c]
    counts = {c: codes.count(c) for c in set(codes)}
    frequent = {c for c, n in counts.items() if n >= 0.01 * len(codes)}
    assert frequent <= set(got)
    for code, n in got.items():
        assert counts[code] >= 0.009 * len(codes) and abs(n - counts[code]) <= 0.001 * len(codes)


def test_sample_sizes_membership_and_seed(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    first = reports.sample_applications_per_opening(spark, root, k=5, seed=11)
    again = reports.sample_applications_per_opening(spark, root, k=5, seed=11)
    other = reports.sample_applications_per_opening(spark, root, k=5, seed=12)
    rows = [(r["app_id"], r["opening_id"]) for r in first.collect()]
    apps = {r["app_id"]: r["opening_id"] for r in sources(spark, root).application.collect()}
    sizes: dict = {}
    for opening in apps.values():
        sizes[opening] = sizes.get(opening, 0) + 1
    picked: dict = {}
    for app, opening in rows:
        assert apps[app] == opening
        picked[opening] = picked.get(opening, 0) + 1
    assert len({a for a, _ in rows}) == len(rows)
    assert picked == {o: min(5, n) for o, n in sizes.items()}
    assert sorted(rows) == sorted((r[0], r[1]) for r in again.collect())
    assert sorted(rows) != sorted((r[0], r[1]) for r in other.collect())


def test_sample_is_close_to_uniform(spark, tmp_path):
    # 20 openings with 10 applications each; over 200 seeds every application
    # should be drawn about half the time (k = 5 of 10).
    apps = [(o * 100 + i, o, i, 1, 11, 701, None, day(1), None, None, None, None)
            for o in range(20) for i in range(10)]
    root = write_tenant(spark, str(tmp_path / "tenant"), {"application": apps})
    hits: dict = {}
    for seed in range(200):
        for r in reports.sample_applications_per_opening(spark, root, k=5, seed=seed).collect():
            hits[r["app_id"]] = hits.get(r["app_id"], 0) + 1
    assert len(hits) == 200
    assert all(60 <= n <= 140 for n in hits.values())
