"""Funnel, sourcing, survey and workload reports.

Every report is one DataFrame plan over a source tenant.  Aggregations are
partial (map-side) before their shuffle, so the evergreen requisition that
holds a large share of all applications is combined inside each task rather
than in one reducer.  Per-application facts come from the same one-row-per-
key aggregates the marts use.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hiremart.functions.text import normalised_code, normalised_label
from hiremart.functions.timecalc import (clamped_millis_between, day_of, wall_clock, week_start,
                                         whole_days_between, whole_days_toward_zero,
                                         whole_hours_between)
from hiremart.operators import history, lookups, scope
from hiremart.operators.graph import reachable_pairs
from hiremart.operators.history import (CANCELLED, COMPLETED, PENDING_OPENING_STATUS,
                                        APPROVED_OPENING_STATUS, SCHEDULED, WHOLE_REQUISITION)
from hiremart.plans.marts import nps_mart, position_mart
from hiremart.sources.schemas import BUSINESS_UNIT, JOB_LEVEL
from hiremart.sources.tenant import REQUISITION_BROADCAST_MAX_ROWS, sources

HIRED_APPLICATION_STATUS = 12
IN_PROGRESS_APPLICATION_STATUS = 11
FIRST_STEP = 701  # of an application without any transition


def _rate(numerator, denominator):
    return F.when(denominator > 0, numerator.cast("double") / denominator)


def _count_if(condition):
    return F.count(F.when(condition, F.lit(1))).cast("long")


def funnel_durations_by_opening(spark: SparkSession, root: str) -> DataFrame:
    """Per active public requisition: applications, qualified ones, mean ttq and tto."""
    src = sources(spark, root, "application", "opening", "application_state_history", "evaluation")
    apps = scope.applications_in_scope(src.application, src.opening)
    rows = (apps.select("app_id", "opening_id", "created_date", "offer_released_date")
            .join(history.latest_qualifying_change(src.application_state_history)
                  .withColumn("qualified", F.lit(True)), "app_id", "left")
            .join(history.evaluation_marks(src.evaluation).withColumn("evaluated", F.lit(True)),
                  "app_id", "left"))
    ttq = F.when(F.col("qualified"), F.coalesce(
        clamped_millis_between(F.col("created_date"), F.col("qualified_at")), F.lit(0)))
    tto = F.when(F.col("evaluated"), F.coalesce(
        clamped_millis_between(F.col("last_eval_by"), F.col("offer_released_date")), F.lit(0)))
    return (rows.groupBy("opening_id")
            .agg(F.count(F.lit(1)).alias("applications"),
                 _count_if(F.col("qualified")).alias("qualified_applications"),
                 F.avg(ttq).alias("avg_ttq_ms"), F.avg(tto).alias("avg_tto_ms")))


def rejection_reasons_by_step(spark: SparkSession, root: str) -> DataFrame:
    """Rejected applications per exit step and normalised reason category."""
    src = sources(spark, root, "application", "opening", "application_exit")
    rejected = scope.rejections_in_scope(src.application, src.opening).select(
        F.col("app_id").alias("application_id"))
    exits = (src.application_exit.join(rejected, "application_id", "left_semi")
             .select("from_step", normalised_label(F.col("exit_reason_category")).alias("reason"),
                     "application_id")
             .distinct())
    return (exits.groupBy("from_step", "reason")
            .agg(F.count(F.lit(1)).alias("rejected_applications")))


def survey_score_by_step(spark: SparkSession, root: str) -> DataFrame:
    """Response rate and net promoter score of the candidate survey per step."""
    src = sources(spark, root, "evaluation", "application", "opening", "step_status")
    rows = nps_mart(src)
    grouped = rows.groupBy("associated_step").agg(
        F.count(F.lit(1)).alias("evaluations"),
        _count_if(F.col("filled")).alias("respondents"),
        _count_if(F.col("nps").isin(9, 10)).alias("promoters"),
        _count_if(F.col("nps").between(1, 6)).alias("detractors"))
    return grouped.select(
        "associated_step", "evaluations", "respondents", "promoters", "detractors",
        _rate(F.col("respondents"), F.col("evaluations")).alias("response_rate"),
        F.when(F.col("respondents") > 0, F.lit(100.0) * (F.col("promoters") - F.col("detractors"))
               / F.col("respondents")).alias("nps_score"))


def _funnel_counts(rows: DataFrame, group: str) -> DataFrame:
    return rows.groupBy(group).agg(
        F.count(F.lit(1)).alias("applications"),
        _count_if(F.col("qualified")).alias("qualified"),
        _count_if(F.col("offer_released_date").isNotNull()).alias("offered"),
        _count_if(F.col("status_id") == HIRED_APPLICATION_STATUS).alias("hired"))


def _with_qualified(apps: DataFrame, history_df: DataFrame) -> DataFrame:
    flags = history.qualified_applications(history_df).withColumn("qualified", F.lit(True))
    return apps.join(flags, "app_id", "left")


def source_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Per sourcing category: in-scope applications, qualified, offered, hired."""
    src = sources(spark, root, "application", "opening", "application_state_history", "lookup_codes")
    apps = (scope.applications_in_scope(src.application, src.opening)
            .select("app_id", "source_id", "status_id", "offer_released_date")
            .join(lookups.source_categories(src.lookup_codes).select("source_id", "src_cat"),
                  "source_id", "left"))
    return _funnel_counts(_with_qualified(apps, src.application_state_history), "src_cat")


def gender_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per normalised self-reported gender: in-scope applications, qualified, offered, hired."""
    src = sources(spark, root, "application", "opening", "application_state_history",
                  "applicant_attributes")
    genders = history.latest_gender(src.applicant_attributes).select("applicant_id", "gender")
    apps = (scope.applications_in_scope(src.application, src.opening)
            .select("app_id", "applicant_id", "status_id", "offer_released_date")
            .join(genders, "applicant_id", "left")
            .withColumn("gender", F.coalesce(normalised_label(F.col("gender")), F.lit("unknown"))))
    return _funnel_counts(_with_qualified(apps, src.application_state_history), "gender")


def open_positions_by_org(spark: SparkSession, root: str) -> DataFrame:
    """Mart positions per business unit and office region, with approved and closed counts."""
    src = sources(spark, root, "opening", "req_positions", "open_state_hist", "employee",
                  "step_status", "lookup_codes", "office_location")
    return (position_mart(src).groupBy("org_unit_name", "location_group")
            .agg(F.count(F.lit(1)).alias("positions"),
                 F.count("pos_approved_on").alias("approved_positions"),
                 F.count("closure_reason").alias("closed_positions")))


def top_hiring_managers(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """The hiring managers whose active public requisitions drew the most applications."""
    src = sources(spark, root, "application", "opening", "employee")
    managers = src.opening.select("opening_id", "hiring_manager_emp_id")
    people = lookups.employee_names(src.employee, "hiring_manager_emp_id", "hm_name")
    # Counted before the scope is applied, so that no requisition's applications gather in one task.
    applied = src.application.groupBy("opening_id").agg(F.count(F.lit(1)).alias("n"))
    counts = (scope.applications_in_scope(applied, src.opening)
              .join(managers, "opening_id", "inner")
              .groupBy("hiring_manager_emp_id")
              .agg(F.sum("n").cast("long").alias("applications"),
                   F.count(F.lit(1)).cast("long").alias("openings"))
              .join(people, "hiring_manager_emp_id", "inner"))
    # A top-k: Spark keeps the best rows per task and merges them (TakeOrderedAndProject).
    best = counts.orderBy(F.col("applications").desc(), F.col("hiring_manager_emp_id").asc()).limit(top)
    ranked = Window.orderBy(F.col("applications").desc(), F.col("hiring_manager_emp_id").asc())
    return best.select(F.row_number().over(ranked).alias("rank"),
                       F.col("hiring_manager_emp_id").alias("employee_id"), "hm_name", "openings",
                       "applications")


def offer_acceptance_by_level(spark: SparkSession, root: str) -> DataFrame:
    """Per job level: offers released, accepted and the acceptance rate (all applications)."""
    src = sources(spark, root, "application", "opening", "lookup_codes")
    levels = (src.opening.select("opening_id", "jl_id")
              .join(lookups.code_names(src.lookup_codes, JOB_LEVEL, "jl_id", "jl_name"), "jl_id", "left")
              .select("opening_id", "jl_name"))
    offers = (src.application.where(F.col("offer_released_date").isNotNull())
              .select("opening_id", "offer_acceptance_date")
              .groupBy("opening_id")
              .agg(F.count(F.lit(1)).alias("offers"), F.count("offer_acceptance_date").alias("accepted"))
              .join(levels, "opening_id", "left")
              .groupBy("jl_name")
              .agg(F.sum("offers").cast("long").alias("offers"),
                   F.sum("accepted").cast("long").alias("accepted")))
    return offers.select("jl_name", "offers", "accepted",
                         (F.col("accepted") / F.col("offers")).alias("acceptance_rate"))


def daily_applications_rolling(spark: SparkSession, root: str) -> DataFrame:
    """Applications per calendar day with a trailing seven-day total, gaps filled.

    The day-level table has one row per calendar day between the first and
    last application, so its size is bounded by the date span, not by the
    number of applications; the trailing sum is a window over those rows.
    """
    src = sources(spark, root, "application")
    daily = (src.application.select(day_of(F.col("created_date")).alias("day"))
             .groupBy("day").agg(F.count(F.lit(1)).alias("applications")))
    calendar = (daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
                .where(F.col("lo").isNotNull())
                .select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day")))
    filled = (calendar.join(daily, "day", "left")
              .select("day", F.coalesce("applications", F.lit(0)).cast("long").alias("applications")))
    trailing = Window.orderBy("day").rowsBetween(-6, 0)
    return filled.select("day", "applications",
                         F.sum("applications").over(trailing).cast("long").alias("rolling_7d"))


AS_OF_DEFAULT = dt.datetime(2026, 7, 1)


def stalled_applications(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF_DEFAULT,
                         idle_days: int = 30) -> DataFrame:
    """In-progress applications idle for more than ``idle_days`` before ``as_of``."""
    src = sources(spark, root, "application", "application_state_history")
    cutoff = wall_clock(as_of)
    changes = (src.application_state_history
               .where(F.col("state_change_date") <= cutoff)
               .groupBy("app_id").agg(F.max("state_change_date").alias("last_change")))
    apps = (src.application
            .where((F.col("status_id") == IN_PROGRESS_APPLICATION_STATUS) & (F.col("created_date") <= cutoff))
            .select("app_id", "opening_id", "created_date",
                    F.when(F.col("last_status_change_date") <= cutoff,
                           F.col("last_status_change_date")).alias("status_change")))
    rows = (apps.join(changes, "app_id", "left")
            .withColumn("last_activity", F.greatest("created_date", "status_change", "last_change")))
    threshold = cutoff - F.make_dt_interval(F.lit(idle_days))
    return (rows.where(F.col("last_activity") < threshold)
            .select("app_id", "opening_id", "last_activity",
                    whole_days_between(F.col("last_activity"), cutoff).alias("idle_days")))


def reapplying_applicants(spark: SparkSession, root: str) -> DataFrame:
    """Applicants with applications to two or more different requisitions."""
    src = sources(spark, root, "application")
    per_opening = (src.application.groupBy("applicant_id", "opening_id")
                   .agg(F.count(F.lit(1)).alias("n"), F.min("created_date").alias("first"),
                        F.max("created_date").alias("last")))
    return (per_opening.groupBy("applicant_id")
            .agg(F.sum("n").cast("long").alias("applications"),
                 F.count(F.lit(1)).cast("long").alias("openings"),
                 F.min("first").alias("first_applied"), F.max("last").alias("last_applied"))
            .where(F.col("openings") >= 2))


def requisition_approval_lag(spark: SparkSession, root: str) -> DataFrame:
    """Whole hours from first pending approval to first approval, requisition level."""
    src = sources(spark, root, "open_state_hist")
    rows = src.open_state_hist.where((F.col("position_id") == WHOLE_REQUISITION)
                                     & F.col("state_enter_date").isNotNull())
    firsts = rows.groupBy("opening_id").agg(
        F.min(F.when(F.col("status_id") == PENDING_OPENING_STATUS, F.col("state_enter_date"))).alias("pending_at"),
        F.min(F.when(F.col("status_id") == APPROVED_OPENING_STATUS, F.col("state_enter_date"))).alias("approved_at"))
    return (firsts.where(F.col("pending_at").isNotNull() & F.col("approved_at").isNotNull())
            .select("opening_id", "pending_at", "approved_at",
                    whole_hours_between(F.col("pending_at"), F.col("approved_at")).alias("lag_hours")))


def weekly_evaluation_load(spark: SparkSession, root: str) -> DataFrame:
    """Evaluations per starting week (Monday), by status."""
    src = sources(spark, root, "evaluation")
    rows = src.evaluation.where(F.col("eval_start_time").isNotNull()).select(
        week_start(day_of(F.col("eval_start_time"))).alias("week_start"), "status_id")
    return rows.groupBy("week_start").agg(
        _count_if(F.col("status_id") == SCHEDULED).alias("scheduled"),
        _count_if(F.col("status_id") == COMPLETED).alias("completed"),
        _count_if(F.col("status_id") == CANCELLED).alias("cancelled"),
        F.count(F.lit(1)).alias("total"))


def status_path_per_application(spark: SparkSession, root: str) -> DataFrame:
    """Ordered list of steps each application moved to, from its dated history.

    Exact repeated rows count once: each application's rows are gathered as
    a set of whole rows (duplicates drop map-side, in the same shuffle),
    then sorted by change date, from step and to step.
    """
    src = sources(spark, root, "application_state_history")
    history_rows = src.application_state_history.where(F.col("state_change_date").isNotNull())
    moves = (history_rows.groupBy("app_id")
             .agg(F.array_sort(F.collect_set(F.struct("state_change_date", "from_step", "to_step",
                                                      "ingested_at"))).alias("moves")))
    return moves.select("app_id", F.transform("moves", lambda m: m["to_step"]).alias("steps"),
                        F.size("moves").cast("long").alias("transitions"),
                        F.col("moves")[0]["state_change_date"].alias("first_change"),
                        F.element_at("moves", -1)["state_change_date"].alias("last_change"))


def approx_distinct_applicants_per_opening(spark: SparkSession, root: str, method: str = "pairs",
                                           relative_error: float = 0.01) -> DataFrame:
    """Applications and distinct applicants per requisition.

    The default ``pairs`` method counts distinct (requisition, applicant)
    pairs in two aggregation steps.  The first shuffle is keyed by both
    columns, so the evergreen requisition spreads over all tasks, and the
    second is a map-side combined count: the figure is exact, and its
    shuffle is smaller than per-requisition sketches whenever requisitions
    are small.  ``sketch`` uses HyperLogLog++ instead (fixed memory per
    requisition, ``relative_error`` standard error); a sketch cannot keep a
    5% bound on requisitions with a handful of applicants, where one
    register collision already costs one applicant.
    """
    src = sources(spark, root, "application")
    apps = src.application.select("opening_id", "applicant_id")
    if method == "sketch":
        return (apps.groupBy("opening_id")
                .agg(F.count(F.lit(1)).alias("applications"),
                     F.approx_count_distinct("applicant_id", relative_error).cast("double")
                     .alias("approx_applicants")))
    if method != "pairs":
        raise ValueError(f"unknown method {method!r}")
    pairs = apps.groupBy("opening_id", "applicant_id").agg(F.count(F.lit(1)).alias("n"))
    return (pairs.groupBy("opening_id")
            .agg(F.sum("n").cast("long").alias("applications"),
                 F.count("applicant_id").cast("double").alias("approx_applicants")))


def approx_duration_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of time to qualify per business unit."""
    src = sources(spark, root, "application", "application_state_history", "opening", "lookup_codes")
    units = src.small_derived(
        src.opening.select("opening_id", "bu_id")
        .join(lookups.code_names(src.lookup_codes, BUSINESS_UNIT, "bu_id", "org_unit_name"), "bu_id", "left")
        .select("opening_id", "org_unit_name"),
        "opening", max_rows=REQUISITION_BROADCAST_MAX_ROWS)
    ttq = (src.application.select("app_id", "opening_id", "created_date")
           .join(history.latest_qualifying_change(src.application_state_history), "app_id", "inner")
           .select("opening_id", F.coalesce(clamped_millis_between(F.col("created_date"),
                                                                   F.col("qualified_at")),
                                            F.lit(0)).alias("ttq"))
           .join(units, "opening_id", "left"))
    quantiles = F.percentile_approx("ttq", [0.5, 0.9], accuracy)
    return (ttq.groupBy("org_unit_name")
            .agg(F.count(F.lit(1)).alias("applications"), quantiles.alias("q"))
            .select("org_unit_name", "applications", F.col("q")[0].cast("long").alias("p50_ttq"),
                    F.col("q")[1].cast("long").alias("p90_ttq")))


def approx_top_exit_codes(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Exit codes holding at least ``share`` of exit rows that have a code.

    Counts are exact (a partial aggregate per code); the total is a scalar
    subquery, so no row set passes through the driver.
    """
    src = sources(spark, root, "application_exit")
    codes = (src.application_exit.select(normalised_code(F.col("exit_code")).alias("code"))
             .where(F.col("code").isNotNull()))
    counted = codes.groupBy("code").agg(F.count(F.lit(1)).alias("approx_rows"))
    total = counted.select(F.sum("approx_rows")).scalar()
    return counted.where(F.col("approx_rows") >= total * F.lit(share))


def sample_applications_per_opening(spark: SparkSession, root: str, k: int = 5,
                                    seed: int = 7) -> DataFrame:
    """Up to ``k`` applications per requisition, uniformly at random, reproducible by seed.

    Each application gets a seeded 64-bit hash as its random draw; the k
    smallest draws per requisition are a uniform sample without
    replacement.  The ``row_number() <= k`` filter lets Spark keep only the
    k best rows per requisition in each task before the shuffle
    (WindowGroupLimit), so the evergreen requisition never reaches one task
    whole.
    """
    src = sources(spark, root, "application")
    draws = src.application.select("app_id", "opening_id",
                                   F.xxhash64(F.lit(seed), F.col("app_id")).alias("draw"))
    order = Window.partitionBy("opening_id").orderBy("draw", "app_id")
    return (draws.withColumn("pick", F.row_number().over(order))
            .where(F.col("pick") <= k).select("app_id", "opening_id"))


def step_reachability(spark: SparkSession, root: str) -> DataFrame:
    """Step pairs joined by observed transitions, directly or via other steps, fewest hops."""
    src = sources(spark, root, "application_state_history")
    pairs = reachable_pairs(src.application_state_history.select("from_step", "to_step"))
    return pairs.select("from_step", "to_step", F.col("min_hops").cast("int").alias("min_hops"))


def requisition_time_to_first_join(spark: SparkSession, root: str) -> DataFrame:
    """Per active public requisition with a joined hire: hires and days from approval to first join.

    Hires are in-scope applications with status hired (12); the first join is
    their earliest joined_date.  The approval is the requisition's first
    requisition-level approval (position 0); without one, the days are NULL.
    Days are whole days rounded toward zero, negative when the join came first.
    """
    src = sources(spark, root, "application", "opening", "open_state_hist")
    joined = (src.application
              .where((F.col("status_id") == HIRED_APPLICATION_STATUS) & F.col("joined_date").isNotNull())
              .groupBy("opening_id")
              .agg(F.count(F.lit(1)).alias("hires"), F.min("joined_date").alias("first_joined_at")))
    hires = scope.applications_in_scope(joined, src.opening)
    approvals = history.requisition_level_first_status(src.open_state_hist, APPROVED_OPENING_STATUS,
                                                       "approved_at")
    return (hires.join(approvals, "opening_id", "left")
            .select("opening_id", "hires", "approved_at", "first_joined_at",
                    whole_days_toward_zero(F.col("approved_at"), F.col("first_joined_at"))
                    .alias("days_to_first_join")))


def monthly_survey_scores(spark: SparkSession, root: str) -> DataFrame:
    """Candidate survey per month of submission: respondents, promoters, passives, detractors, NPS.

    Rows are the filled rows of the survey mart; promoters answer 9 or 10,
    passives 7 or 8, detractors 1 to 6.
    """
    src = sources(spark, root, "evaluation", "application", "opening", "step_status")
    filled = nps_mart(src).where(F.col("filled"))
    grouped = (filled.groupBy(F.trunc("submitted_on", "month").alias("month"))
               .agg(F.count(F.lit(1)).alias("respondents"),
                    _count_if(F.col("nps").isin(9, 10)).alias("promoters"),
                    _count_if(F.col("nps").isin(7, 8)).alias("passives"),
                    _count_if(F.col("nps").between(1, 6)).alias("detractors")))
    return grouped.select("month", "respondents", "promoters", "passives", "detractors",
                          (F.lit(100.0) * (F.col("promoters") - F.col("detractors")) / F.col("respondents"))
                          .alias("nps_score"))


def coordinator_workload(spark: SparkSession, root: str) -> DataFrame:
    """Per coordinator of active requisitions: requisitions, open positions, in-progress applications.

    Requisitions are active (status 3, 4 or 5) with a coordinator that exists
    in the employee table; open positions have no closure reason; in-progress
    applications have status 11.  Counts are per requisition first, so the
    evergreen requisition is one row before the coordinator join.
    """
    src = sources(spark, root, "opening", "req_positions", "application", "employee")
    requisitions = (src.opening.where(scope.status_in("status_id", scope.ACTIVE_OPENING_STATUSES)
                                      & F.col("coordinator_employee_id").isNotNull())
                    .select("opening_id", F.col("coordinator_employee_id").alias("employee_id")))
    positions = (src.req_positions.where(F.col("archival_reason").isNull())
                 .groupBy(F.col("req_id").alias("opening_id")).agg(F.count(F.lit(1)).alias("open_positions")))
    applications = (src.application.where(F.col("status_id") == IN_PROGRESS_APPLICATION_STATUS)
                    .groupBy("opening_id").agg(F.count(F.lit(1)).alias("in_progress")))
    people = lookups.employee_names(src.employee, "employee_id", "coordinator_name")
    return (requisitions.join(positions, "opening_id", "left").join(applications, "opening_id", "left")
            .join(people, "employee_id", "inner")
            .groupBy("employee_id", "coordinator_name")
            .agg(F.count(F.lit(1)).alias("requisitions"),
                 F.coalesce(F.sum("open_positions"), F.lit(0)).cast("long").alias("open_positions"),
                 F.coalesce(F.sum("in_progress"), F.lit(0)).cast("long").alias("in_progress_applications")))


def time_in_step(spark: SparkSession, root: str) -> DataFrame:
    """Per workflow step: entries, exits and mean hours spent before the next transition.

    Each dated transition enters its ``to_step`` at its change date, once
    however often it was delivered; the application's next one, ordered by
    date, from step and to step, leaves it.  The window is partitioned by
    application, whose history is small, never by step.
    """
    src = sources(spark, root, "application_state_history")
    columns = ["app_id", "state_change_date", "from_step", "to_step"]
    # One shuffle by application serves both windows: the exact-copy window is
    # keyed by a superset of app_id, the ordering window by app_id itself.
    rows = (src.application_state_history.where(F.col("state_change_date").isNotNull())
            .select(*columns).repartition("app_id"))
    copies = Window.partitionBy(*columns).orderBy("app_id")
    distinct_rows = rows.withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") == 1)
    order = Window.partitionBy("app_id").orderBy("state_change_date", "from_step", "to_step")
    stays = distinct_rows.select("to_step", "state_change_date",
                                 F.lead("state_change_date").over(order).alias("left_at"))
    millis = clamped_millis_between(F.col("state_change_date"), F.col("left_at"))
    return (stays.groupBy(F.col("to_step").alias("step"))
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.count("left_at").alias("exits"),
                 (F.avg(F.when(F.col("left_at").isNotNull(), millis)) / F.lit(3600000.0)).alias("avg_hours")))


def requisition_time_to_fill(spark: SparkSession, root: str,
                             as_of: dt.datetime = dt.datetime(2026, 7, 1)) -> DataFrame:
    """Per requisition approved by ``as_of``: days from its first approval to its first hire, or its age so far.

    A hire is an application with status hired (12) whose offer was accepted
    by ``as_of``.  Requisitions without one are open while active, and their
    days run to ``as_of``; the others have ended and have none.  Days are whole
    24-hour periods, 0 when the hire came before the approval.
    """
    src = sources(spark, root, "opening", "open_state_hist", "application")
    cut_off = wall_clock(as_of)
    approvals = (history.opening_first_approval(src.open_state_hist).where(F.col("first_approved_at") <= cut_off)
                 .select("opening_id", "first_approved_at"))
    hires = (src.application.where((F.col("status_id") == HIRED_APPLICATION_STATUS)
                                   & (F.col("offer_acceptance_date") <= cut_off))
             .groupBy("opening_id").agg(F.min("offer_acceptance_date").alias("first_hired_at")))
    active = F.coalesce(scope.status_in("status_id", scope.ACTIVE_OPENING_STATUSES), F.lit(False))
    state = F.when(F.col("first_hired_at").isNotNull(), "filled").when(active, "open").otherwise("ended")
    until = F.when(state == "filled", F.col("first_hired_at")).when(state == "open", cut_off)
    days = F.greatest(whole_days_toward_zero(F.col("first_approved_at"), until), F.lit(0))
    return (src.opening.select("opening_id", "status_id").join(approvals, "opening_id", "inner")
            .join(hires, "opening_id", "left")
            .select("opening_id", "first_approved_at", "first_hired_at", state.alias("state"),
                    F.when(until.isNotNull(), days).cast("long").alias("days")))


def applications_by_step_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Applications that stood at each workflow step at every month's end, rebuilt from the history.

    An application enters a step's count in the month of its last transition
    there and leaves it with the next month that has one, or in the month it
    ended.  Only these changes are summed, and running totals over the few
    (step, month) sums give the counts, so no application is repeated per month.
    """
    src = sources(spark, root, "application", "application_state_history", "step_status")

    def month(column):
        return (F.year(column) * 12 + F.month(column) - 1).cast("int")

    last_month = src.application.agg(F.max(month("created_date"))).first()[0]
    ended = F.when(~F.col("status_id").eqNullSafe(IN_PROGRESS_APPLICATION_STATUS),
                   month(F.coalesce("last_status_change_date", "created_date")))
    stays = (src.application.where(F.col("created_date").isNotNull())
             .select("app_id", month("created_date").alias("created"),
                     F.coalesce(ended, F.lit(last_month) + 1).alias("gone")).distinct().where("created < gone"))
    moves = (src.application_state_history.where(F.col("state_change_date").isNotNull())
             .groupBy("app_id", month("state_change_date").alias("moved"))
             .agg(F.max(F.struct("state_change_date", "to_step")).alias("last")))
    first = stays.select("app_id", F.col("created").alias("month"), "gone",
                         F.struct(F.lit(None).cast("timestamp_ntz").alias("state_change_date"),
                                  F.lit(FIRST_STEP).cast("int").alias("to_step")).alias("last"))
    later = stays.join(moves, "app_id").select("app_id", F.greatest("created", "moved").alias("month"), "gone", "last")
    order = Window.partitionBy("app_id").orderBy("month")
    steps = (first.union(later).where("month < gone").groupBy("app_id", "gone", "month").agg(F.max("last").alias("last"))
             .select(F.col("last.to_step").alias("step_id"), "month",
                     F.coalesce(F.lead("month").over(order), "gone").alias("until")))
    changes = (steps.select("step_id", F.explode(F.array(F.struct(F.col("month"), F.lit(1).alias("n")),
                                                         F.struct(F.col("until").alias("month"), F.lit(-1).alias("n")))).alias("c"))
               .groupBy("step_id", "c.month").agg(F.sum("c.n").alias("n")))
    by_step = Window.partitionBy("step_id").orderBy("month")
    totals = (changes.withColumn("applications", F.sum("n").over(by_step))
              .withColumn("through", F.least(F.coalesce(F.lead("month").over(by_step) - 1, F.lit(last_month)), F.lit(last_month)))
              .where("applications > 0 and month <= through")
              .select("step_id", "applications", F.explode(F.sequence("month", "through")).alias("month")))
    names = src.step_status.select(F.col("status_id").alias("step_id"), F.col("status_name").alias("step_name"))
    day = F.last_day(F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1)))
    return totals.join(names, "step_id", "left").select(day.alias("month_end"), "step_id", "step_name", "applications")
