"""Which keys each mart covers.

The four marts have four different scopes; they are deliberately not one
shared "active" filter:

* positions: every position of an active requisition, confidential or not;
* applications: any application of an active, non-confidential requisition;
* rejections: rejected applications of a non-confidential requisition,
  whatever that requisition's status;
* evaluations: every evaluation of an application in the application scope.

``confidential`` must be false; NULL counts as not false.  Scopes are
semi joins against the filtered parent, so a child row is never repeated
and the parent's columns never travel through the shuffle.  Keys are the
sources' unique ids, so the semi join yields each key once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACTIVE_OPENING_STATUSES = (3, 4, 5)
REJECTED_APPLICATION_STATUS = 13


def status_in(column: str, codes: Sequence[int]) -> Column:
    return F.col(column).isin(list(codes))


def is_false(column: str) -> Column:
    """True only for false; NULL and true are excluded."""
    return F.col(column).eqNullSafe(F.lit(False))


def active_openings(opening: DataFrame, active: Sequence[int] = ACTIVE_OPENING_STATUSES) -> DataFrame:
    return opening.where(status_in("status_id", active)).select("opening_id")


def public_openings(opening: DataFrame) -> DataFrame:
    return opening.where(is_false("confidential")).select("opening_id")


def active_public_openings(opening: DataFrame,
                           active: Sequence[int] = ACTIVE_OPENING_STATUSES) -> DataFrame:
    return opening.where(status_in("status_id", active) & is_false("confidential")).select("opening_id")


def positions_in_scope(req_positions: DataFrame, opening: DataFrame,
                       active: Sequence[int] = ACTIVE_OPENING_STATUSES) -> DataFrame:
    """Position rows whose requisition is active (confidential included)."""
    parents = active_openings(opening, active).withColumnRenamed("opening_id", "req_id")
    return req_positions.join(parents, "req_id", "left_semi")


def applications_in_scope(application: DataFrame, opening: DataFrame,
                          active: Sequence[int] = ACTIVE_OPENING_STATUSES) -> DataFrame:
    """Application rows of an active, non-confidential requisition, any status."""
    return application.join(active_public_openings(opening, active), "opening_id", "left_semi")


def rejections_in_scope(application: DataFrame, opening: DataFrame,
                        rejected: int = REJECTED_APPLICATION_STATUS) -> DataFrame:
    """Rejected application rows of a non-confidential requisition, any status."""
    return (application.where(F.col("status_id") == rejected)
            .join(public_openings(opening), "opening_id", "left_semi"))


def evaluations_in_scope(evaluation: DataFrame, application: DataFrame, opening: DataFrame,
                         active: Sequence[int] = ACTIVE_OPENING_STATUSES) -> DataFrame:
    """Evaluation rows whose application is in the application scope."""
    apps = (applications_in_scope(application, opening, active)
            .select(F.col("app_id").alias("application_id")))
    return evaluation.join(apps, "application_id", "left_semi")


def keys_positions(req_positions: DataFrame, opening: DataFrame) -> DataFrame:
    return positions_in_scope(req_positions, opening).select(F.col("pos_no").alias("pid"))


def keys_applications(application: DataFrame, opening: DataFrame) -> DataFrame:
    return applications_in_scope(application, opening).select(F.col("app_id").alias("apl_id"))


def keys_rejected(application: DataFrame, opening: DataFrame) -> DataFrame:
    return rejections_in_scope(application, opening).select(F.col("app_id").alias("apl_id"))


def keys_evaluations(evaluation: DataFrame, application: DataFrame, opening: DataFrame) -> DataFrame:
    return evaluations_in_scope(evaluation, application, opening).select("eval_id")


def extract_by_keys(detail: DataFrame, keys: DataFrame, column: str, key: str | None = None) -> DataFrame:
    """Rows of ``detail`` whose ``column`` is one of the selected keys.

    A semi join: a key listed twice does not repeat rows, and the key
    table's columns never travel with the detail rows.
    """
    selected = keys.select(F.col(key or keys.columns[0]).alias(column))
    return detail.join(selected, column, "left_semi")
