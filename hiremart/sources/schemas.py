"""Declared schemas of the applicant-tracking source tables.

Sources are always read with these schemas, never inferred, so a drifted
export fails at the scan instead of silently changing a mart.  Timestamps
are zone-less (``TIMESTAMP_NTZ``): the source system stores wall-clock
times, and no session time zone may shift them.
"""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


BIGINT, INT, STR, BOOL, TS = LongType(), IntegerType(), StringType(), BooleanType(), TimestampNTZType()
DOUBLE = DoubleType()

SOURCE_SCHEMAS: dict[str, StructType] = {
    "step_status": _schema(("status_id", INT), ("status_name", STR)),
    "lookup_codes": _schema(("code_set", STR), ("code_id", INT), ("code_name", STR),
                            ("parent_code_id", INT)),
    "office_location": _schema(("location_id", INT), ("location_group", STR), ("office", STR)),
    "employee": _schema(("employee_id", BIGINT), ("first_name", STR), ("last_name", STR)),
    "opening": _schema(("opening_id", BIGINT), ("status_id", INT), ("confidential", BOOL),
                       ("bu_id", INT), ("jl_id", INT), ("cr_stream_id", INT),
                       ("hiring_manager_emp_id", BIGINT), ("coordinator_employee_id", BIGINT),
                       ("employment_type", STR), ("skill_family", STR)),
    "req_positions": _schema(("pos_no", BIGINT), ("req_id", BIGINT), ("location_id", INT),
                             ("approved_status", INT), ("application_id", BIGINT),
                             ("archival_reason", STR)),
    "open_state_hist": _schema(("opening_id", BIGINT), ("position_id", BIGINT),
                               ("status_id", INT), ("state_enter_date", TS)),
    "application": _schema(("app_id", BIGINT), ("opening_id", BIGINT), ("applicant_id", BIGINT),
                           ("source_id", INT), ("status_id", INT), ("step_id", INT),
                           ("app_meta_data", STR), ("created_date", TS),
                           ("last_status_change_date", TS), ("offer_released_date", TS),
                           ("offer_acceptance_date", TS), ("joined_date", TS)),
    "application_state_history": _schema(("app_id", BIGINT), ("from_step", INT), ("to_step", INT),
                                         ("state_change_date", TS), ("ingested_at", TS)),
    "evaluation": _schema(("eval_id", BIGINT), ("application_id", BIGINT), ("status_id", INT),
                          ("associated_step_id", INT), ("applicant_nps", INT),
                          ("eval_start_time", TS), ("eval_by_time", TS), ("ingested_at", TS)),
    "application_exit": _schema(("application_id", BIGINT), ("from_step", INT),
                                ("exit_code", STR), ("exit_reason_category", STR)),
    "job_offer": _schema(("offer_id", BIGINT), ("application_id", BIGINT), ("round_no", INT), ("released_at", TS),
                         ("salary_offered", DOUBLE), ("salary_expected", DOUBLE), ("competing_offers", INT),
                         ("notice_days", INT), ("must_relocate", BOOL), ("outcome", STR), ("decided_at", TS)),
    "applicant_attributes": _schema(("applicant_id", BIGINT), ("gender", STR), ("updated_at", TS)),
}

# Code sets held in ``lookup_codes``.
BUSINESS_UNIT = "business_unit"
JOB_LEVEL = "job_level"
CAREER_STREAM = "career_stream"
APPLICANT_SOURCE = "applicant_source"
APPLICANT_SOURCE_CATEGORY = "applicant_source_category"
