"""Building-block queries: each intermediate of the marts as its own result.

Every function takes a session and a source tenant folder and returns a
lazy DataFrame.  They expose the pieces the marts are made of (scopes,
first approvals, evaluation marks, lookups, durations, de-duplicated exits)
so each can be inspected, tested and reused on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.functions.jsonmeta import with_json_field
from hiremart.functions.text import full_name
from hiremart.operators import durations, history, lookups, scope
from hiremart.operators.batches import assign_key_batches as rank_into_batches
from hiremart.operators.dedupe import keep_greatest
from hiremart.operators.merge import merge_extracts
from hiremart.plans.marts import LAST_STEP_FIELD
from hiremart.sources.schemas import BUSINESS_UNIT, CAREER_STREAM, JOB_LEVEL
from hiremart.sources.tenant import REQUISITION_BROADCAST_MAX_ROWS, sources


def opening_first_approval(spark: SparkSession, root: str) -> DataFrame:
    """First approval time and day per requisition, position-level rows included."""
    return history.opening_first_approval(sources(spark, root, "open_state_hist").open_state_hist)


def position_first_approval(spark: SparkSession, root: str) -> DataFrame:
    """First approval time and day per (requisition, position)."""
    return history.position_first_approval(sources(spark, root, "open_state_hist").open_state_hist)


def first_eval_start(spark: SparkSession, root: str) -> DataFrame:
    """Earliest scheduled or completed evaluation start per application."""
    return history.first_eval_start(sources(spark, root, "evaluation").evaluation)


def last_eval_time(spark: SparkSession, root: str) -> DataFrame:
    """Latest evaluation deadline per application, any status."""
    return history.last_eval_time(sources(spark, root, "evaluation").evaluation)


def dedupe_application_exits(spark: SparkSession, root: str) -> DataFrame:
    """One whole exit row per application (the greatest) and its row count."""
    exits = sources(spark, root, "application_exit").application_exit
    return keep_greatest(exits, ["application_id"],
                         ["from_step", "exit_code", "exit_reason_category"], count_as="exit_rows")


def merge_extracts_by_anchor(spark: SparkSession, root: str) -> DataFrame:
    """Current step and last change per application, merged from two extracts.

    Extract 1 is the application row (step and last status change); extract
    2 is the latest step-history change.  The history wins for
    ``last_change`` wherever it has the application, even with NULL.
    """
    src = sources(spark, root, "application", "application_state_history")
    first = src.application.select("app_id", F.col("step_id").alias("current_step"),
                                   F.col("last_status_change_date").alias("last_change"))
    second = (src.application_state_history.groupBy("app_id")
              .agg(F.max("state_change_date").alias("last_change")))
    return merge_extracts("app_id", [first, second]).select("app_id", "current_step", "last_change")


def keys_positions(spark: SparkSession, root: str) -> DataFrame:
    src = sources(spark, root, "opening", "req_positions")
    return scope.keys_positions(src.req_positions, src.opening)


def keys_applications(spark: SparkSession, root: str) -> DataFrame:
    src = sources(spark, root, "application", "opening")
    return scope.keys_applications(src.application, src.opening)


def keys_rejected(spark: SparkSession, root: str) -> DataFrame:
    src = sources(spark, root, "application", "opening")
    return scope.keys_rejected(src.application, src.opening)


def keys_evaluations(spark: SparkSession, root: str) -> DataFrame:
    src = sources(spark, root, "evaluation", "application", "opening")
    return scope.keys_evaluations(src.evaluation, src.application, src.opening)


def assign_key_batches(spark: SparkSession, root: str, batch_size: int = 500) -> DataFrame:
    """In-scope application keys ranked ascending and cut into batches."""
    return rank_into_batches(keys_applications(spark, root), "apl_id", batch_size)


def position_org_details(spark: SparkSession, root: str) -> DataFrame:
    """Organisation names of every position, any scope; unmatched positions absent."""
    src = sources(spark, root, "req_positions", "opening", "lookup_codes", "office_location")
    codes = src.lookup_codes
    openings = src.opening.select(F.col("opening_id").alias("req_id"), "bu_id", "jl_id", "cr_stream_id")
    office = src.office_location.select("location_id", "location_group", F.col("office").alias("location"))
    return (src.req_positions.select("pos_no", "req_id", "location_id")
            .join(openings, "req_id", "inner")
            .join(lookups.code_names(codes, BUSINESS_UNIT, "bu_id", "org_unit_name"), "bu_id", "inner")
            .join(office, "location_id", "inner")
            .join(lookups.code_names(codes, JOB_LEVEL, "jl_id", "jl_name"), "jl_id", "inner")
            .join(lookups.code_names(codes, CAREER_STREAM, "cr_stream_id", "cs_name"),
                  "cr_stream_id", "inner")
            .select(F.col("pos_no").alias("pid"), F.col("req_id").alias("rid"), "org_unit_name",
                    "location_group", "location", "jl_name", "cs_name"))


def opening_people(spark: SparkSession, root: str) -> DataFrame:
    """Hiring manager and coordinator names per requisition."""
    src = sources(spark, root, "opening", "employee")
    return lookups.opening_people(src.opening, src.employee)


def application_source(spark: SparkSession, root: str) -> DataFrame:
    """Source and source category name per application (two-level lookup)."""
    src = sources(spark, root, "application", "lookup_codes")
    return (src.application.select("app_id", "source_id")
            .join(lookups.source_categories(src.lookup_codes), "source_id", "inner")
            .select("app_id", "src", "src_cat"))


def application_last_step(spark: SparkSession, root: str) -> DataFrame:
    """Furthest step reached, read from the JSON metadata, with its name."""
    src = sources(spark, root, "application", "step_status")
    steps = src.step_status.select(F.col("status_id").cast("long").alias("last_step_id"),
                                   F.col("status_name").alias("last_step_name"))
    return (with_json_field(src.application.select("app_id", "app_meta_data"), "app_meta_data",
                            LAST_STEP_FIELD, None, "last_step_id")
            .where(F.col("last_step_id").isNotNull())
            .join(steps, "last_step_id", "inner")
            .select("app_id", "last_step_id", "last_step_name"))


def application_positions(spark: SparkSession, root: str) -> DataFrame:
    """Positions each application fills, as a sorted list without repeats."""
    src = sources(spark, root, "req_positions", "application")
    filled = (src.req_positions.where(F.col("application_id").isNotNull())
              .select(F.col("application_id").alias("app_id"), "pos_no").distinct()
              .groupBy("app_id").agg(F.sort_array(F.collect_list("pos_no")).alias("pos_nos")))
    return (filled.join(src.application.select("app_id"), "app_id", "left_semi")
            .select("app_id", "pos_nos", F.size("pos_nos").cast("long").alias("position_count")))


def applicant_latest_gender(spark: SparkSession, root: str) -> DataFrame:
    """One gender per applicant, from the latest attribute rows."""
    return history.latest_gender(sources(spark, root, "applicant_attributes").applicant_attributes)


def employee_full_names(spark: SparkSession, root: str) -> DataFrame:
    """Display name per employee: first, one space, last (NULL parts empty)."""
    employee = sources(spark, root, "employee").employee
    return employee.select("employee_id", full_name(F.col("first_name"), F.col("last_name"))
                           .alias("full_name"))


def duration_tts(spark: SparkSession, root: str) -> DataFrame:
    src = sources(spark, root, "application", "open_state_hist", "opening")
    approvals = history.requisition_level_first_status(src.open_state_hist, history.APPROVED_OPENING_STATUS,
                                                       "req_approved_at")
    # One row per requisition: broadcast behind the requisition count check, so
    # the evergreen requisition's applications never meet in one task.
    return durations.tts_from(src.application,
                              src.small_derived(approvals, "opening", max_rows=REQUISITION_BROADCAST_MAX_ROWS))


def duration_ttq(spark: SparkSession, root: str) -> DataFrame:
    src = sources(spark, root, "application", "application_state_history")
    return durations.duration_ttq(src.application, src.application_state_history)


def duration_tte(spark: SparkSession, root: str) -> DataFrame:
    src = sources(spark, root, "application", "application_state_history", "evaluation")
    return durations.duration_tte(src.application, src.application_state_history, src.evaluation)


def duration_tto(spark: SparkSession, root: str) -> DataFrame:
    src = sources(spark, root, "application", "evaluation")
    return durations.duration_tto(src.application, src.evaluation)


def duration_ttob(spark: SparkSession, root: str) -> DataFrame:
    return durations.duration_ttob(sources(spark, root, "application").application)


def duration_ttj(spark: SparkSession, root: str) -> DataFrame:
    return durations.duration_ttj(sources(spark, root, "application").application)
