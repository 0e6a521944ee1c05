"""The six funnel durations, in whole milliseconds.

Each is max(round(E(end) - E(start)), 0) with exact millisecond times E and
ties rounded away from zero (see ``hiremart.functions.timecalc``), except
``ttob`` and ``ttj``, which round each endpoint before subtracting.  A
duration whose endpoint is missing is 0; 0 therefore means unknown,
negative or instant.

* tts  - application created -> requisition first approved (position 0 rows)
* ttq  - application created -> latest 701->702 step transition
* tte  - first scheduled/completed evaluation start -> that transition
* tto  - latest evaluation deadline (any status) -> offer released
* ttob - offer released -> offer accepted (endpoints rounded)
* ttj  - offer accepted -> joined (endpoints rounded)

Every function returns (app_id, <name>) with one row per application that
has the inputs the duration needs; the aggregated side is always reduced to
one row per key before it meets the application table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremart.functions.timecalc import clamped_millis_between, clamped_rounded_endpoints
from hiremart.operators.history import (APPROVED_OPENING_STATUS, evaluation_marks,
                                        latest_qualifying_change,
                                        requisition_level_first_status)

DURATIONS = ("tts", "ttq", "tte", "tto", "ttob", "ttj")


def _zero_if_null(column):
    return F.coalesce(column, F.lit(0).cast("long"))


def tts_from(apps: DataFrame, req_approval: DataFrame) -> DataFrame:
    return (apps.select("app_id", "opening_id", "created_date")
            .join(req_approval, "opening_id", "inner")
            .select("app_id", clamped_millis_between(F.col("created_date"),
                                                     F.col("req_approved_at")).alias("tts")))


def duration_tts(application: DataFrame, open_state_hist: DataFrame) -> DataFrame:
    """Creation to the requisition's first approval at requisition level."""
    req = requisition_level_first_status(open_state_hist, APPROVED_OPENING_STATUS, "req_approved_at")
    return tts_from(application, req)


def duration_ttq(application: DataFrame, history: DataFrame) -> DataFrame:
    """Creation to the latest qualifying transition (0 if its date is NULL)."""
    latest = latest_qualifying_change(history)
    return (application.select("app_id", "created_date").join(latest, "app_id", "inner")
            .select("app_id", _zero_if_null(clamped_millis_between(
                F.col("created_date"), F.col("qualified_at"))).alias("ttq")))


def duration_tte(application: DataFrame, history: DataFrame, evaluation: DataFrame) -> DataFrame:
    """First scheduled/completed evaluation start to the latest qualifying transition."""
    latest = latest_qualifying_change(history)
    marks = evaluation_marks(evaluation).where(F.col("first_eval_start").isNotNull())
    return (application.select("app_id").join(latest, "app_id", "inner")
            .join(marks, "app_id", "inner")
            .select("app_id", _zero_if_null(clamped_millis_between(
                F.col("first_eval_start"), F.col("qualified_at"))).alias("tte")))


def duration_tto(application: DataFrame, evaluation: DataFrame) -> DataFrame:
    """Latest evaluation deadline to the offer release."""
    marks = evaluation_marks(evaluation)
    return (application.select("app_id", "offer_released_date").join(marks, "app_id", "inner")
            .select("app_id", _zero_if_null(clamped_millis_between(
                F.col("last_eval_by"), F.col("offer_released_date"))).alias("tto")))


def ttob_column():
    return _zero_if_null(clamped_rounded_endpoints(F.col("offer_released_date"),
                                                   F.col("offer_acceptance_date")))


def ttj_column():
    return _zero_if_null(clamped_rounded_endpoints(F.col("offer_acceptance_date"),
                                                   F.col("joined_date")))


def duration_ttob(application: DataFrame) -> DataFrame:
    """Offer release to acceptance, each endpoint rounded to whole ms first."""
    return application.select("app_id", ttob_column().alias("ttob"))


def duration_ttj(application: DataFrame) -> DataFrame:
    """Offer acceptance to joining, each endpoint rounded; joining first gives 0."""
    return application.select("app_id", ttj_column().alias("ttj"))
