"""Data-quality reports run before the marts are built.

* re-delivery: exact repeated rows in the keyless history tables;
* dangling references: foreign keys that match no parent, which inner joins
  would silently drop;
* scope coverage: in-scope keys against the rows that reach each mart.

Each check reduces a table to a few aggregate rows; references are first
counted per distinct value (map-side), so a value held by a large share of
rows costs one partial count per task before it meets the parent keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.operators import scope
from hiremart.plans.marts import MART_PLANS
from hiremart.sources.schemas import APPLICANT_SOURCE, BUSINESS_UNIT
from hiremart.sources.tenant import Sources, sources

KEYLESS_TABLES = ("open_state_hist", "application_state_history", "application_exit",
                  "applicant_attributes")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def duplicate_row_report(spark: SparkSession, root: str) -> DataFrame:
    """Total, distinct and repeated rows of each keyless source table."""
    src = sources(spark, root, *KEYLESS_TABLES)
    frames = []
    for name in KEYLESS_TABLES:
        table = src.table(name)
        copies = table.groupBy(*table.columns).agg(F.count(F.lit(1)).alias("_n"))
        frames.append(copies.agg(F.sum("_n").cast("long").alias("total_rows"),
                                 F.count(F.lit(1)).cast("long").alias("distinct_rows"))
                      .select(F.lit(name).alias("table_name"), "total_rows", "distinct_rows"))
    return _union(frames).select("table_name", F.coalesce("total_rows", F.lit(0)).alias("total_rows"),
                                 "distinct_rows",
                                 (F.coalesce("total_rows", F.lit(0)) - F.col("distinct_rows"))
                                 .alias("repeated_rows"))


def _reference_values(child: DataFrame, references: list[tuple[str, str]]) -> DataFrame:
    """(reference, value, rows) for several foreign-key columns of one child table, one scan.

    The columns are unpivoted into (reference, value) pairs and counted per
    pair, map-side first, so a value held by many rows is one partial count.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(name).alias("reference"),
                                         F.col(column).cast("long").alias("value"))
                                for name, column in references])).alias("pair")
    return (child.select(pairs).select("pair.reference", "pair.value")
            .where(F.col("value").isNotNull())
            .groupBy("reference", "value").agg(F.count(F.lit(1)).alias("rows")))


def _parent_keys(parent: DataFrame, column: str, references: list[str]) -> DataFrame:
    keys = parent.select(F.col(column).cast("long").alias("value")).distinct()
    return keys.select(F.explode(F.array(*[F.lit(r) for r in references])).alias("reference"), "value")


def dangling_reference_report(spark: SparkSession, root: str) -> DataFrame:
    """Non-NULL and unmatched rows per foreign-key column.

    Each child table is scanned once for all of its references and each
    parent once for its keys; one join on (reference, value) matches them.
    """
    src = sources(spark, root, "application", "evaluation", "application_exit", "req_positions",
                  "opening", "employee", "step_status", "office_location", "lookup_codes")
    codes = src.lookup_codes
    children = [
        (src.application, [("application.opening_id", "opening_id"), ("application.source_id", "source_id"),
                           ("application.step_id", "step_id")]),
        (src.evaluation, [("evaluation.associated_step_id", "associated_step_id"),
                          ("evaluation.application_id", "application_id")]),
        (src.application_exit, [("application_exit.from_step", "from_step"),
                                ("application_exit.application_id", "application_id")]),
        (src.req_positions, [("req_positions.req_id", "req_id"), ("req_positions.location_id", "location_id")]),
        (src.opening, [("opening.hiring_manager_emp_id", "hiring_manager_emp_id"),
                       ("opening.coordinator_employee_id", "coordinator_employee_id"),
                       ("opening.bu_id", "bu_id")]),
    ]
    parents = [
        (src.opening, "opening_id", ["application.opening_id", "req_positions.req_id"]),
        (codes.where(F.col("code_set") == APPLICANT_SOURCE), "code_id", ["application.source_id"]),
        (src.step_status, "status_id", ["application.step_id", "evaluation.associated_step_id",
                                        "application_exit.from_step"]),
        (src.application, "app_id", ["evaluation.application_id", "application_exit.application_id"]),
        (src.office_location, "location_id", ["req_positions.location_id"]),
        (src.employee, "employee_id", ["opening.hiring_manager_emp_id", "opening.coordinator_employee_id"]),
        (codes.where(F.col("code_set") == BUSINESS_UNIT), "code_id", ["opening.bu_id"]),
    ]
    values = _union([_reference_values(child, refs) for child, refs in children])
    keys = _union([_parent_keys(parent, column, refs) for parent, column, refs in parents]) \
        .withColumn("matched", F.lit(True))
    counted = (values.join(keys, ["reference", "value"], "left")
               .groupBy("reference")
               .agg(F.sum("rows").cast("long").alias("non_null_rows"),
                    F.sum(F.when(F.col("matched").isNull(), F.col("rows"))).cast("long").alias("dangling_rows")))
    names = spark.createDataFrame([(name,) for _, refs in children for name, _ in refs], "reference string")
    return (names.join(counted, "reference", "left")
            .select("reference", F.coalesce("non_null_rows", F.lit(0)).cast("long").alias("non_null_rows"),
                    F.coalesce("dangling_rows", F.lit(0)).cast("long").alias("dangling_rows")))


def _coverage(name: str, keys: DataFrame, rows: DataFrame) -> DataFrame:
    # One aggregate over both inputs: each key contributes to scoped_keys,
    # each mart row to mart_rows.
    tagged = (keys.distinct().select(F.lit(1).alias("_k"), F.lit(0).alias("_r"))
              .unionByName(rows.select(F.lit(0).alias("_k"), F.lit(1).alias("_r"))))
    counts = tagged.agg(F.sum("_k").cast("long").alias("scoped_keys"),
                        F.sum("_r").cast("long").alias("mart_rows"))
    return counts.select(F.lit(name).alias("mart"),
                         F.coalesce("scoped_keys", F.lit(0)).alias("scoped_keys"),
                         F.coalesce("mart_rows", F.lit(0)).alias("mart_rows"),
                         (F.coalesce("scoped_keys", F.lit(0)) - F.coalesce("mart_rows", F.lit(0)))
                         .alias("dropped_keys"))


def scope_coverage_report(spark: SparkSession, root: str) -> DataFrame:
    """In-scope keys, mart rows and the difference, per mart."""
    src: Sources = sources(spark, root, "application", "opening", "req_positions", "open_state_hist",
                           "application_state_history", "evaluation", "application_exit",
                           "applicant_attributes", "employee", "step_status", "lookup_codes",
                           "office_location")
    frames = [
        _coverage("position", scope.keys_positions(src.req_positions, src.opening),
                  MART_PLANS["position"](src)),
        _coverage("qualified_apls", scope.keys_applications(src.application, src.opening),
                  MART_PLANS["qualified_apls"](src)),
        _coverage("rejected_apls", scope.keys_rejected(src.application, src.opening),
                  MART_PLANS["rejected_apls"](src)),
        _coverage("nps", scope.keys_evaluations(src.evaluation, src.application, src.opening),
                  MART_PLANS["nps"](src)),
    ]
    return _union(frames)
