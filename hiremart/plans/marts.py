"""The four reporting marts as single DataFrame plans.

* ``position``       - one row per position of an active requisition
* ``qualified_apls`` - one row per application of an active, public requisition
* ``rejected_apls``  - one row per rejected application of a public requisition
* ``nps``            - one row per evaluation under an active, public requisition

Each plan applies its scope through the parent that defines it (a semi join,
or an inner join with the scoped parent when the parent's columns are needed
anyway), joins required lookups as inner joins (an unmatched lookup drops
the row, exactly as in the operational reports these marts replace),
pre-aggregates every repeating child table to one row per key before joining
it, and finally conforms the result to the mart's column contract (defaults
for NULLs, declared types).  Because every joined side is unique on its join
key, the result holds each mart key once without a final de-duplication
shuffle.  Fixed code lists are broadcast after a row-count check
(``Sources.small``).

Where a child repeats and the mart needs one of its rows (several exits,
positions, transitions or attribute rows), the row kept is the greatest by
the mart's column order, each column descending with NULL lowest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremart.functions.jsonmeta import with_json_field
from hiremart.functions.timecalc import clamped_millis_between, day_of
from hiremart.operators.conform import Contract, conform, contract
from hiremart.operators.durations import ttj_column, ttob_column
from hiremart.operators.history import (APPROVED_OPENING_STATUS, evaluation_marks,
                                        greatest_gender, latest_qualifying_change,
                                        opening_first_approval, position_first_approval,
                                        positions_by_application,
                                        requisition_level_first_status)
from hiremart.operators.lookups import (code_names, employee_names, source_categories,
                                        status_names)
from hiremart.operators.scope import (ACTIVE_OPENING_STATUSES, active_public_openings,
                                      applications_in_scope, rejections_in_scope, status_in)
from hiremart.sources.schemas import BUSINESS_UNIT, CAREER_STREAM, JOB_LEVEL
from hiremart.sources.tenant import REQUISITION_BROADCAST_MAX_ROWS, Sources

POSITION = contract(
    "pid",
    ("pid", "int", 0), ("rid", "int", 0), ("org_unit_name", "str", ""),
    ("location_group", "str", ""), ("location", "str", ""), ("employment_type", "str", ""),
    ("jl_name", "str", ""), ("cs_name", "str", ""), ("skill_family", "str", ""),
    ("hm_name", "str", ""), ("ta_spoc_name", "str", ""), ("req_approved_on", "date", None),
    ("pos_approved_on", "date", None), ("req_current_step", "str", ""),
    ("pos_current_step", "str", ""), ("closure_reason", "str", None),
)

QUALIFIED_APLS = contract(
    "apl_id",
    ("rid", "int", 0), ("pid", "int", 0), ("apl_id", "int", 0), ("src", "str", ""),
    ("src_cat", "str", ""), ("last_step_name", "str", ""), ("current_step_name", "str", ""),
    ("joining_date", "date", None), ("tts", "int", 0), ("ttq", "int", 0), ("tte", "int", 0),
    ("tto", "int", 0), ("ttob", "int", 0), ("ttj", "int", 0), ("gender", "str", None),
)

REJECTED_APLS = contract(
    "apl_id",
    ("rid", "int", 0), ("apl_id", "int", 0), ("from_step", "str", ""),
    ("rejection_code", "str", ""), ("rejection_reason", "str", ""), ("rejected_on", "date", None),
)

NPS = contract(
    "eval_id",
    ("eval_id", "int", 0), ("rid", "int", 0), ("apl_id", "int", 0),
    ("associated_step", "str", ""), ("nps", "int", 0), ("filled", "boolean", False),
    ("submitted_on", "date", None),
)

CONTRACTS: dict[str, Contract] = {
    "position": POSITION,
    "qualified_apls": QUALIFIED_APLS,
    "rejected_apls": REJECTED_APLS,
    "nps": NPS,
}

# Source tables each mart reads.
MART_SOURCES: dict[str, tuple[str, ...]] = {
    "position": ("opening", "req_positions", "open_state_hist", "employee", "step_status",
                 "lookup_codes", "office_location"),
    "qualified_apls": ("application", "opening", "open_state_hist", "application_state_history",
                       "evaluation", "req_positions", "applicant_attributes", "lookup_codes",
                       "step_status"),
    "rejected_apls": ("application", "opening", "application_exit", "step_status"),
    "nps": ("evaluation", "application", "opening", "step_status"),
}

LAST_STEP_FIELD = "lastStepReached"

# Per mart: the source columns holding the mart key.  Restricting all of them
# to a key range (``key_range_filters``) yields exactly the mart rows of that
# range, with every child table filtered at its scan.
MART_KEY_COLUMNS: dict[str, dict[str, str]] = {
    "position": {"req_positions": "pos_no"},
    "qualified_apls": {"application": "app_id", "application_state_history": "app_id",
                       "evaluation": "application_id", "req_positions": "application_id"},
    "rejected_apls": {"application": "app_id", "application_exit": "application_id"},
    "nps": {"evaluation": "eval_id"},
}


# Tables reached from a table that holds the mart key: table -> (that table, its column, the own column).
MART_COMPANIONS: dict[str, dict[str, tuple[str, str, str]]] = {
    "position": {},
    "qualified_apls": {"applicant_attributes": ("application", "applicant_id", "applicant_id")},
    "rejected_apls": {},
    "nps": {"application": ("evaluation", "application_id", "app_id")},
}


def key_range_filters(mart: str, lo: int, hi: int) -> dict:
    """Scan predicates restricting ``mart``'s sources to keys in [lo, hi]."""
    return {table: F.col(column).between(F.lit(lo), F.lit(hi))
            for table, column in MART_KEY_COLUMNS[mart].items()}


def position_mart(src: Sources) -> DataFrame:
    """Positions of active requisitions with organisation, people, steps and approvals.

    Everything that depends only on the requisition (organisation names,
    both people, current step, first approval) is joined at requisition
    level first; positions then meet that table once, by requisition, and
    the position-level lookups (office, position step, position approval).
    """
    codes = src.small("lookup_codes")
    steps = src.small("step_status")
    office = src.small("office_location").select("location_id", "location_group",
                                                 F.col("office").alias("location"))
    req_approval = opening_first_approval(src.open_state_hist).select("opening_id", "req_approved_on")
    pos_approval = (position_first_approval(src.open_state_hist)
                    .select(F.col("opening_id").alias("req_id"), F.col("position_id").alias("pos_no"),
                            "pos_approved_on"))
    requisitions = (src.opening.where(status_in("status_id", ACTIVE_OPENING_STATUSES))
                    .select("opening_id", "status_id", "bu_id", "jl_id", "cr_stream_id",
                            "hiring_manager_emp_id", "coordinator_employee_id", "employment_type",
                            "skill_family")
                    .join(code_names(codes, BUSINESS_UNIT, "bu_id", "org_unit_name"), "bu_id", "inner")
                    .join(code_names(codes, JOB_LEVEL, "jl_id", "jl_name"), "jl_id", "inner")
                    .join(code_names(codes, CAREER_STREAM, "cr_stream_id", "cs_name"), "cr_stream_id", "inner")
                    .join(employee_names(src.employee, "hiring_manager_emp_id", "hm_name"),
                          "hiring_manager_emp_id", "inner")
                    .join(employee_names(src.employee, "coordinator_employee_id", "ta_spoc_name"),
                          "coordinator_employee_id", "inner")
                    .join(status_names(steps, "status_id", "req_current_step"), "status_id", "inner")
                    .join(req_approval, "opening_id", "left")
                    .select(F.col("opening_id").alias("req_id"), "org_unit_name", "employment_type",
                            "jl_name", "cs_name", "skill_family", "hm_name", "ta_spoc_name",
                            "req_current_step", "req_approved_on"))
    # The inner join with active requisitions is also the position scope.  The
    # requisition table (one row per requisition, a few names) is broadcast
    # only when the requisition count is checked to be small.
    requisitions = src.small_derived(requisitions, "opening")
    rows = (src.req_positions.select("pos_no", "req_id", "location_id", "approved_status", "archival_reason")
            .join(requisitions, "req_id", "inner")
            .join(office, "location_id", "inner")
            .join(status_names(steps, "approved_status", "pos_current_step"), "approved_status", "inner")
            .join(pos_approval, ["req_id", "pos_no"], "left"))
    shaped = rows.select(F.col("pos_no").alias("pid"), F.col("req_id").alias("rid"), "org_unit_name",
                         "location_group", "location", "employment_type", "jl_name", "cs_name",
                         "skill_family", "hm_name", "ta_spoc_name", "req_approved_on",
                         "pos_approved_on", "req_current_step", "pos_current_step",
                         F.col("archival_reason").alias("closure_reason"))
    return conform(shaped, POSITION)


def qualified_apls_mart(src: Sources) -> DataFrame:
    """Applications of active public requisitions with source, steps and durations."""
    # Requisition-level facts in one opening-keyed table: the scope (active,
    # public) and the first requisition-level approval.  Joining it inner
    # applies the scope and attaches the approval with one shuffle of the
    # applications by opening_id (AQE splits the evergreen requisition).
    req_approval = requisition_level_first_status(src.open_state_hist, APPROVED_OPENING_STATUS,
                                                  "req_approved_at")
    # One narrow row per requisition: broadcast when the requisition count is
    # checked to be bounded, so the evergreen requisition needs no shuffle
    # at all; beyond the bound it joins by shuffle (AQE skew handling).
    openings = src.small_derived(active_public_openings(src.opening).join(req_approval, "opening_id", "left"),
                                 "opening", max_rows=REQUISITION_BROADCAST_MAX_ROWS)
    apps = (with_json_field(src.application.select(
                "app_id", "opening_id", "applicant_id", "source_id", "step_id", "app_meta_data",
                "created_date", "offer_released_date", "offer_acceptance_date", "joined_date"),
                "app_meta_data", LAST_STEP_FIELD, None, "last_step_id")
            .drop("app_meta_data")
            .where(F.col("last_step_id").isNotNull())
            .join(openings, "opening_id", "inner"))
    # Per-application aggregates of the repeating children, one row per app_id.
    qualified = latest_qualifying_change(src.application_state_history)
    marks = evaluation_marks(src.evaluation)
    positions = positions_by_application(src.req_positions)
    genders = greatest_gender(src.applicant_attributes)
    steps = src.small("step_status")
    rows = (apps
            .join(src.small_derived(source_categories(src.small("lookup_codes")), "lookup_codes"),
                  "source_id", "inner")
            .join(status_names(steps, "step_id", "current_step_name"), "step_id", "inner")
            .join(status_names(steps, "last_step_id", "last_step_name")
                  .withColumn("last_step_id", F.col("last_step_id").cast("long")),
                  "last_step_id", "inner")
            .join(qualified, "app_id", "left")
            .join(marks, "app_id", "left")
            .join(positions, "app_id", "left")
            .join(genders, "applicant_id", "inner"))
    shaped = rows.select(
        F.col("opening_id").alias("rid"), "pid", F.col("app_id").alias("apl_id"), "src", "src_cat",
        "last_step_name", "current_step_name", day_of(F.col("joined_date")).alias("joining_date"),
        clamped_millis_between(F.col("created_date"), F.col("req_approved_at")).alias("tts"),
        # ttq and tte both come from the latest qualifying transition.
        clamped_millis_between(F.col("created_date"), F.col("qualified_at")).alias("ttq"),
        clamped_millis_between(F.col("first_eval_start"), F.col("qualified_at")).alias("tte"),
        clamped_millis_between(F.col("last_eval_by"), F.col("offer_released_date")).alias("tto"),
        ttob_column().alias("ttob"), ttj_column().alias("ttj"), "gender")
    return conform(shaped, QUALIFIED_APLS)


def rejected_apls_mart(src: Sources) -> DataFrame:
    """Rejected applications of public requisitions with one exit's step, code and reason."""
    exits = (src.application_exit
             .join(status_names(src.small("step_status"), "from_step", "from_step_name"), "from_step", "inner")
             .groupBy("application_id")
             .agg(F.max(F.struct("from_step_name", "exit_code", "exit_reason_category")).alias("exit")))
    rows = (rejections_in_scope(src.application, src.opening)
            .select("app_id", "opening_id", "last_status_change_date")
            .join(exits.withColumnRenamed("application_id", "app_id"), "app_id", "inner"))
    shaped = rows.select(F.col("opening_id").alias("rid"), F.col("app_id").alias("apl_id"),
                         F.col("exit.from_step_name").alias("from_step"),
                         F.col("exit.exit_code").alias("rejection_code"),
                         F.col("exit.exit_reason_category").alias("rejection_reason"),
                         day_of(F.col("last_status_change_date")).alias("rejected_on"))
    return conform(shaped, REJECTED_APLS)


def survey_columns():
    """The survey answer, its filled flag and the submission day shown only when filled."""
    filled = F.coalesce(F.col("applicant_nps") > 0, F.lit(False))
    return [F.col("applicant_nps").alias("nps"), filled.alias("filled"),
            F.when(filled, day_of(F.col("eval_by_time"))).alias("submitted_on")]


def shape_nps(evaluations: DataFrame, application: DataFrame, step_status: DataFrame) -> DataFrame:
    """Join evaluations to their application and step name and conform to the nps mart."""
    apps = application.select(F.col("app_id").alias("application_id"), "opening_id")
    rows = (evaluations.select("eval_id", "application_id", "associated_step_id", "applicant_nps",
                               "eval_by_time")
            .join(apps, "application_id", "inner")
            .join(status_names(step_status, "associated_step_id", "associated_step"),
                  "associated_step_id", "inner"))
    shaped = rows.select("eval_id", F.col("opening_id").alias("rid"),
                         F.col("application_id").alias("apl_id"), "associated_step", *survey_columns())
    return conform(shaped, NPS)


def nps_mart(src: Sources) -> DataFrame:
    """Evaluations under active public requisitions with the survey answer.

    Joining evaluations to the in-scope applications both applies the scope
    and attaches the requisition, in one join (application ids are unique).
    """
    scoped_apps = applications_in_scope(src.application, src.opening)
    return shape_nps(src.evaluation, scoped_apps, src.small("step_status"))


MART_PLANS = {
    "position": position_mart,
    "qualified_apls": qualified_apls_mart,
    "rejected_apls": rejected_apls_mart,
    "nps": nps_mart,
}
