"""Dimension lookups: code names, people, statuses and sourcing.

Code lists (``lookup_codes``, ``step_status``, ``office_location``) are small
fixed tables; Spark broadcasts them from file statistics below
``spark.sql.autoBroadcastJoinThreshold``, and AQE does the same at run time
from measured sizes, so no hint forces a broadcast whose size is unknown.
Employees grow with the tenant and join by key like any other table.

One dimension may play several roles (the employee table as hiring manager
and as coordinator, the status table as current and last step); each role is
a renamed projection of the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremart.functions.text import full_name
from hiremart.sources.schemas import APPLICANT_SOURCE, APPLICANT_SOURCE_CATEGORY


def code_names(lookup_codes: DataFrame, code_set: str, id_col: str, name_col: str) -> DataFrame:
    """(id_col, name_col) pairs of one code set."""
    return (lookup_codes.where(F.col("code_set") == code_set)
            .select(F.col("code_id").alias(id_col), F.col("code_name").alias(name_col)))


def status_names(step_status: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """One role of the status table: (id_col, name_col)."""
    return step_status.select(F.col("status_id").alias(id_col), F.col("status_name").alias(name_col))


def employee_names(employee: DataFrame, id_col: str = "employee_id",
                   name_col: str = "full_name") -> DataFrame:
    """One role of the employee table with the display name."""
    return employee.select(F.col("employee_id").alias(id_col),
                           full_name(F.col("first_name"), F.col("last_name")).alias(name_col))


def source_categories(lookup_codes: DataFrame) -> DataFrame:
    """(source_id, src, src_cat): each source joined to its parent category.

    Two-level lookup resolved on the small code table first, so the fact
    table joins once.  Sources whose category does not exist are absent.
    """
    sources = (lookup_codes.where(F.col("code_set") == APPLICANT_SOURCE)
               .select(F.col("code_id").alias("source_id"), F.col("code_name").alias("src"),
                       F.col("parent_code_id").alias("category_id")))
    categories = code_names(lookup_codes, APPLICANT_SOURCE_CATEGORY, "category_id", "src_cat")
    return sources.join(categories, "category_id", "inner").select("source_id", "src", "src_cat")


def opening_people(opening: DataFrame, employee: DataFrame) -> DataFrame:
    """(opening_id, hm_name, ta_spoc_name) for openings whose both people exist."""
    managers = employee_names(employee, "hiring_manager_emp_id", "hm_name")
    coordinators = employee_names(employee, "coordinator_employee_id", "ta_spoc_name")
    return (opening.select("opening_id", "hiring_manager_emp_id", "coordinator_employee_id")
            .join(managers, "hiring_manager_emp_id", "inner")
            .join(coordinators, "coordinator_employee_id", "inner")
            .select("opening_id", "hm_name", "ta_spoc_name"))
