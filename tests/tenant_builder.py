"""Build small source tenants from rows written in a test."""

from __future__ import annotations

import datetime as dt
import os

from hiremart.sources.schemas import SOURCE_SCHEMAS

EMPTY_TABLES = tuple(SOURCE_SCHEMAS)


def day(d: int, month: int = 1, hour: int = 0, minute: int = 0, second: int = 0, micro: int = 0):
    """A 2024 timestamp: day ``d`` of ``month``."""
    return dt.datetime(2024, month, d, hour, minute, second, micro)


def write_tenant(spark, root: str, tables: dict[str, list[tuple]]) -> str:
    """Write every source table (empty unless given) under ``root``; returns the folder."""
    os.makedirs(root, exist_ok=True)
    for name, schema in SOURCE_SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(root, f"{name}.parquet"))
    return root


def write_delivery(spark, root: str, tables: dict[str, list[tuple]]) -> None:
    """Write the changed rows of some tables beside them."""
    for name, rows in tables.items():
        spark.createDataFrame(rows, SOURCE_SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(root, f"{name}_change.parquet"))


def codes():
    """A complete set of code lists for small tenants."""
    return {
        "step_status": [(3, "Approved"), (4, "Sourcing"), (6, "On Hold"), (11, "In Progress"),
                        (13, "Rejected"), (701, "Review"), (702, "Qualified"), (703, "Screen"),
                        (713, None)],
        "lookup_codes": [("business_unit", 1, "Platform", None), ("job_level", 1, "L1", None),
                         ("career_stream", 1, "IC", None), ("applicant_source_category", 1, "Direct", None),
                         ("applicant_source", 1, "Careers Site", 1)],
        "office_location": [(1, "EMEA", "Lisbon")],
        "employee": [(1, "Ana", "Silva"), (2, None, "Lee"), (3, "Sam", None), (4, None, None)],
    }
