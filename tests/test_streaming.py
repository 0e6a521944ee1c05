"""Streaming jobs over files written by the test in arrival order, stopped and restarted."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import normalise
from hiremart.sources.schemas import SOURCE_SCHEMAS
from hiremart.sources.tenant import sources
from hiremart.streaming.jobs import (run_late_arrivals_daily, run_nps_upsert,
                                     run_qualifying_transitions_daily)
from hiremart.streaming.qualifying import run_time_to_qualify
from hiremart.plans.marts import nps_mart
from tenant_builder import day


def _land(spark, df, landing, start, stop, parts=6):
    ordered = df.withColumn("_part", F.ntile(parts).over(Window.orderBy("ingested_at", *df.columns)))
    for index in range(start, stop):
        ordered.where(F.col("_part") == index + 1).drop("_part").coalesce(1) \
            .write.parquet(os.path.join(landing, f"c{index:04d}"))


def _rows(df):
    return normalise(tuple(r) for r in df.collect())


def test_transition_streams_survive_a_restart(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "odd")
    history = sources(spark, root).application_state_history
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    _land(spark, history, landing, 0, 3)
    run_qualifying_transitions_daily(spark, landing, out, 2)
    run_late_arrivals_daily(spark, landing, out, 2)
    _land(spark, history, landing, 3, 6)
    daily = run_qualifying_transitions_daily(spark, landing, out, 2)
    late = run_late_arrivals_daily(spark, landing, out, 2)
    expected = (history.where("from_step = 701 and to_step = 702 and state_change_date is not null")
                .select("app_id", "from_step", "to_step", "state_change_date").distinct()
                .groupBy(F.to_date("state_change_date").alias("day")).agg(F.count("*").alias("n")))
    assert _rows(daily) == _rows(expected)
    arrived = history.groupBy(F.to_date("ingested_at").alias("day")).agg(
        F.count("*"), F.count(F.when(F.col("ingested_at") > F.col("state_change_date") + F.expr("INTERVAL 24 HOURS"), 1)),
        F.count(F.when(F.col("state_change_date").isNull(), 1)))
    assert _rows(late) == _rows(arrived)


def test_nps_stream_ends_like_the_batch_mart(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    evaluation = spark.read.schema(SOURCE_SCHEMAS["evaluation"]).parquet(os.path.join(root, "evaluation.parquet"))
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    _land(spark, evaluation, landing, 0, 2, parts=4)
    run_nps_upsert(spark, landing, root, out, 1)
    _land(spark, evaluation, landing, 2, 4, parts=4)
    result = run_nps_upsert(spark, landing, root, out, 1)
    assert _rows(result) == _rows(nps_mart(sources(spark, root)))


def test_redelivered_evaluations_keep_one_row(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    evaluation = spark.read.schema(SOURCE_SCHEMAS["evaluation"]).parquet(os.path.join(root, "evaluation.parquet"))
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    # Every evaluation delivered twice in the same file, the copy arriving later.
    copies = evaluation.unionByName(evaluation.withColumn("ingested_at", F.col("ingested_at") + F.expr("INTERVAL 1 HOUR")))
    copies.coalesce(1).write.parquet(os.path.join(landing, "c0000"))
    result = run_nps_upsert(spark, landing, root, out, 1)
    assert result.count() == result.select("eval_id").distinct().count()
    assert _rows(result) == _rows(nps_mart(sources(spark, root)))


def test_overdue_applications_are_reported_in_time_and_corrected_later(spark, tmp_path):
    landing, out = {t: str(tmp_path / t) for t in ("application", "application_state_history")}, str(tmp_path / "out")

    def arrive(number, applications, transitions):
        rows = {"application": [(n, 1, 1, 1, 11, 701, None, created, None, None, None, None) for n, created in applications],
                "application_state_history": transitions}
        for table, own in rows.items():
            if own:
                spark.createDataFrame(own, SOURCE_SCHEMAS[table]).coalesce(1).write.parquet(f"{landing[table]}/c{number}")

    def outcomes():
        report = run_time_to_qualify(spark, landing["application"], landing["application_state_history"], out)
        return {r["app_id"]: (r["ttq"], r["outcome"]) for r in report.collect()}

    # A transition may arrive before its application; until then it shows nowhere.
    arrive(0, [(1, day(1)), (2, day(3)), (3, day(1))], [(3, 701, 702, day(2), day(2)), (9, 701, 702, day(5), day(5))])
    assert outcomes() == {1: (None, "waiting"), 2: (None, "waiting"), 3: (86_400_000, "qualified")}
    # Exactly 30 days after the creation of 2, news of others only.
    arrive(1, [(9, day(4))], [(3, 702, 703, day(2, 2), day(2, 2))])
    assert outcomes() == {1: (None, "overdue"), 2: (None, "waiting"), 3: (86_400_000, "qualified"), 9: (86_400_000, "qualified")}
    # A late transition corrects 1, one without a date qualifies 2 at once, and repeats change nothing.
    arrive(2, [(4, day(1)), (1, day(1))], [(1, 701, 702, day(3), day(3, 2)), (2, 701, 702, None, day(3, 2)), (1, 701, 702, day(3), day(3, 2))])
    assert outcomes() == {1: (172_800_000, "qualified"), 2: (0, "qualified"), 3: (86_400_000, "qualified"),
                          4: (None, "overdue"), 9: (86_400_000, "qualified")}
    assert outcomes()[4] == (None, "overdue")
