"""Reports that set points and periods in time against each other."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hiremart.functions.timecalc import micros_between, wall_clock, whole_days_between
from hiremart.operators import scope
from hiremart.operators.history import EVALUATION_STARTS, WHOLE_REQUISITION, is_qualifying
from hiremart.sources.tenant import REQUISITION_BROADCAST_MAX_ROWS, sources

IN_PROGRESS_APPLICATION_STATUS = 11
BIN_DAYS = 32
_BIN_MICROS = BIN_DAYS * 86_400_000_000


def requisition_status_at_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """The status that each evaluation's requisition had when the evaluation began.

    A requisition's own status changes are few, so they travel as one array per
    requisition and each evaluation picks the last one before its start.  No
    window gathers the evaluations of a busy requisition in one task.
    """
    src = sources(spark, root, "evaluation", "application", "open_state_hist", "opening")
    changes = (src.open_state_hist.where((F.col("position_id") == WHOLE_REQUISITION) & F.col("state_enter_date").isNotNull())
               .groupBy("opening_id").agg(F.collect_set(F.struct("state_enter_date", "status_id")).alias("changes")))
    changes = src.small_derived(changes, "opening", "open_state_hist", max_rows=REQUISITION_BROADCAST_MAX_ROWS)
    started = src.evaluation.where(F.col("eval_start_time").isNotNull()).select("eval_id", "application_id", "eval_start_time")
    applications = src.application.select(F.col("app_id").alias("application_id"), "opening_id")
    last = F.array_max(F.filter("changes", lambda c: c["state_enter_date"] <= F.col("eval_start_time")))
    return (started.join(applications, "application_id").join(changes, "opening_id", "left").withColumn("last", last)
            .select("eval_id", "opening_id", F.col("last.status_id").alias("status_at_start"), F.col("last.state_enter_date").alias("status_since"),
                    F.coalesce(F.col("last.status_id").isin(*scope.ACTIVE_OPENING_STATUSES), F.lit(False)).alias("active")))


def overlapping_evaluations(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of scheduled or completed evaluations of one applicant whose periods overlap.

    Of two overlapping periods the one that starts later starts within the other.
    So each period is listed in every time bin that it covers and met by those
    that start in the bin: each pair once, however long the periods are.
    """
    src = sources(spark, root, "evaluation", "application")
    applicants = src.application.select(F.col("app_id").alias("application_id"), "applicant_id")
    periods = (src.evaluation.where(F.col("status_id").isin(*EVALUATION_STARTS) & (F.col("eval_start_time") < F.col("eval_by_time")))
               .join(applicants, "application_id").select("eval_id", "applicant_id", F.col("eval_start_time").alias("from"), F.col("eval_by_time").alias("until")))

    def time_bin(moment: str):
        micros = micros_between(F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), F.col(moment))
        return F.floor(micros / F.lit(_BIN_MICROS))

    covering = periods.withColumn("bin", F.explode(F.sequence(time_bin("from"), time_bin("until"))))
    starting = periods.select(F.col("eval_id").alias("later_id"), "applicant_id", F.col("from").alias("later_from"),
                              F.col("until").alias("later_until"), time_bin("from").alias("bin"))
    first = (F.col("from") < F.col("later_from")) | ((F.col("from") == F.col("later_from")) & (F.col("eval_id") < F.col("later_id")))
    return (covering.join(starting, ["applicant_id", "bin"]).where(first & (F.col("later_from") < F.col("until")))
            .select(F.least("eval_id", "later_id").alias("eval_id_1"), F.greatest("eval_id", "later_id").alias("eval_id_2"), "applicant_id",
                    F.col("later_from").alias("overlap_from"), F.least("until", "later_until").alias("overlap_until")))


def unqualified_share_by_day(spark: SparkSession, root: str, as_of: dt.datetime = dt.datetime(2026, 7, 1)) -> DataFrame:
    """Estimated share of applications still unqualified after each number of days (Kaplan-Meier).

    Applications that have not qualified count for as long as they were
    watched: until ``as_of``, or until they ended.  Applications are summed up by day
    first, so the running totals go over one small row per day.
    """
    src = sources(spark, root, "application", "opening", "application_state_history")
    cut_off = wall_clock(as_of)
    qualified = (src.application_state_history.where(is_qualifying() & (F.col("state_change_date") <= cut_off))
                 .groupBy("app_id").agg(F.min("state_change_date").alias("qualified_at")))
    ended = F.when(F.col("status_id") != IN_PROGRESS_APPLICATION_STATUS, F.coalesce("last_status_change_date", "created_date"))
    watched = F.coalesce("qualified_at", F.least(cut_off, ended))
    days = (scope.applications_in_scope(src.application, src.opening).where(F.col("created_date") <= cut_off).join(qualified, "app_id", "left")
            .select(F.greatest(whole_days_between(F.col("created_date"), watched), F.lit(0).cast("long")).alias("day"), "qualified_at")
            .groupBy("day").agg(F.count("*").alias("left"), F.count("qualified_at").alias("qualified")))
    later, so_far = Window.orderBy(F.desc("day")), Window.orderBy("day")
    staying = days.withColumn("at_risk", F.sum("left").over(later)).where("qualified > 0")
    # Once everyone at risk has qualified no day follows.
    share = F.when(F.col("qualified") < F.col("at_risk"), F.exp(F.sum(F.log1p(-F.col("qualified") / F.col("at_risk"))).over(so_far))).otherwise(0.0)
    return staying.select("day", "at_risk", "qualified", share.alias("unqualified_share"))
