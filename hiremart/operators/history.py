"""Aggregates over status histories and evaluations.

Each aggregate reduces a keyless history table to one row per parent key
before any join, so joins never fan out and each history table is
scanned and shuffled once (partial aggregation runs map-side).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremart.functions.timecalc import day_of

APPROVED_OPENING_STATUS = 3
PENDING_OPENING_STATUS = 2
WHOLE_REQUISITION = 0
QUALIFYING_FROM_STEP = 701
QUALIFYING_TO_STEP = 702
EVALUATION_STARTS = (9001, 9002)
SCHEDULED, COMPLETED, CANCELLED = 9001, 9002, 9003


def opening_first_approval(open_state_hist: DataFrame,
                           approved: int = APPROVED_OPENING_STATUS) -> DataFrame:
    """Earliest approval per requisition, counting position-level rows too."""
    return (open_state_hist
            .where((F.col("status_id") == approved) & F.col("state_enter_date").isNotNull())
            .groupBy("opening_id")
            .agg(F.min("state_enter_date").alias("first_approved_at"))
            .withColumn("req_approved_on", day_of(F.col("first_approved_at"))))


def position_first_approval(open_state_hist: DataFrame,
                            approved: int = APPROVED_OPENING_STATUS) -> DataFrame:
    """Earliest approval per (requisition, position); position 0 is the requisition."""
    return (open_state_hist
            .where((F.col("status_id") == approved) & F.col("state_enter_date").isNotNull())
            .groupBy("opening_id", "position_id")
            .agg(F.min("state_enter_date").alias("first_approved_at"))
            .withColumn("pos_approved_on", day_of(F.col("first_approved_at"))))


def requisition_level_first_status(open_state_hist: DataFrame, status: int,
                                   alias: str) -> DataFrame:
    """Earliest date a requisition (position 0 rows only) entered ``status``."""
    return (open_state_hist
            .where((F.col("status_id") == status) & (F.col("position_id") == WHOLE_REQUISITION)
                   & F.col("state_enter_date").isNotNull())
            .groupBy("opening_id")
            .agg(F.min("state_enter_date").alias(alias)))


def first_eval_start(evaluation: DataFrame, statuses: Sequence[int] = EVALUATION_STARTS) -> DataFrame:
    """Earliest start of a scheduled or completed evaluation per application."""
    return (evaluation
            .where(F.col("application_id").isNotNull() & F.col("status_id").isin(list(statuses))
                   & F.col("eval_start_time").isNotNull())
            .groupBy("application_id")
            .agg(F.min("eval_start_time").alias("first_eval_start")))


def last_eval_time(evaluation: DataFrame) -> DataFrame:
    """Latest evaluation deadline per application, any status (NULL if all NULL)."""
    return (evaluation.where(F.col("application_id").isNotNull())
            .groupBy("application_id")
            .agg(F.max("eval_by_time").alias("last_eval_by")))


def evaluation_marks(evaluation: DataFrame, statuses: Sequence[int] = EVALUATION_STARTS) -> DataFrame:
    """Both evaluation aggregates in one pass: (app_id, first_eval_start, last_eval_by).

    One row per application with any evaluation; ``first_eval_start`` is
    NULL when no scheduled or completed evaluation has a start time.
    """
    start = F.when(F.col("status_id").isin(list(statuses)), F.col("eval_start_time"))
    return (evaluation.where(F.col("application_id").isNotNull())
            .groupBy(F.col("application_id").alias("app_id"))
            .agg(F.min(start).alias("first_eval_start"), F.max("eval_by_time").alias("last_eval_by")))


def is_qualifying(from_step: int = QUALIFYING_FROM_STEP, to_step: int = QUALIFYING_TO_STEP):
    return (F.col("from_step") == from_step) & (F.col("to_step") == to_step)


def latest_qualifying_change(history: DataFrame, from_step: int = QUALIFYING_FROM_STEP,
                             to_step: int = QUALIFYING_TO_STEP) -> DataFrame:
    """(app_id, qualified_at): one row per application with a qualifying transition.

    ``qualified_at`` is the latest non-NULL change date, NULL when every
    qualifying row lacks a date.
    """
    return (history.where(is_qualifying(from_step, to_step))
            .groupBy("app_id")
            .agg(F.max("state_change_date").alias("qualified_at")))


def qualified_applications(history: DataFrame) -> DataFrame:
    """Distinct app ids with at least one qualifying transition."""
    return history.where(is_qualifying()).select("app_id").distinct()


def latest_gender(applicant_attributes: DataFrame) -> DataFrame:
    """(applicant_id, gender, attribute_rows), preferring the latest rows.

    Among rows with the latest ``updated_at``, the greatest non-NULL gender
    by binary order; NULL only if all of those are NULL.
    """
    latest = F.struct(F.col("updated_at"), F.col("gender"))
    return (applicant_attributes.groupBy("applicant_id")
            .agg(F.max(latest).alias("best"), F.count(F.lit(1)).alias("attribute_rows"))
            .select("applicant_id", F.col("best.gender").alias("gender"), "attribute_rows"))


def greatest_gender(applicant_attributes: DataFrame) -> DataFrame:
    """(applicant_id, gender): one attribute row's gender per applicant, the greatest."""
    return applicant_attributes.groupBy("applicant_id").agg(F.max("gender").alias("gender"))


def positions_by_application(req_positions: DataFrame) -> DataFrame:
    """(app_id, pid): the greatest pos_no each application fills."""
    return (req_positions.where(F.col("application_id").isNotNull())
            .groupBy(F.col("application_id").alias("app_id"))
            .agg(F.max("pos_no").alias("pid")))
