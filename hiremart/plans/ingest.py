"""Landing raw source tables: declared schemas, quarantine and re-delivery removal.

``land_applications`` classifies each application's JSON metadata (null,
malformed, no_field, not_number or ok), extracts ``lastStepReached`` as an
integer where it is a number, and splits the rows: malformed metadata goes
to a quarantine table for repair, everything else to the clean table.

``land_state_history`` collapses re-delivered copies of step transitions into
one row per distinct transition with its first arrival time and copy count,
keeping late and out-of-order rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.functions.jsonmeta import META_MALFORMED, with_json_field
from hiremart.operators.conform import conform, contract
from hiremart.plans.marts import LAST_STEP_FIELD
from hiremart.session import new_run_dir
from hiremart.sources.tenant import path_exists, sources

APPLICATION_META_SCHEMA = "app_id bigint, meta_status string, last_step_reached bigint"
HISTORY_SCHEMA = ("app_id bigint, from_step int, to_step int, state_change_date timestamp_ntz, "
                  "first_ingested_at timestamp_ntz, copies bigint")


def classify_applications(application: DataFrame) -> DataFrame:
    """(app_id, meta_status, last_step_reached) for every application row."""
    rows = with_json_field(application.select("app_id", "app_meta_data"), "app_meta_data", LAST_STEP_FIELD,
                           "meta_status", "last_step_reached")
    return rows.select("app_id", "meta_status", "last_step_reached")


def land_applications(spark: SparkSession, root: str, out_dir: str) -> tuple[str, str]:
    """Write clean and quarantined application metadata in one pass; returns both paths.

    The rows are written once, partitioned by a quarantine flag, so the
    metadata is parsed a single time; the two partition folders are the clean
    and the quarantine table.
    """
    classified = classify_applications(sources(spark, root, "application").application)
    target = f"{out_dir}/application_meta"
    (classified.withColumn("quarantined", F.col("meta_status") == META_MALFORMED)
     .write.mode("errorifexists").partitionBy("quarantined").parquet(target))
    return f"{target}/quarantined=false", f"{target}/quarantined=true"


def dedupe_history(history: DataFrame) -> DataFrame:
    """One row per distinct transition with first arrival and copy count."""
    return (history.groupBy("app_id", "from_step", "to_step", "state_change_date")
            .agg(F.min("ingested_at").alias("first_ingested_at"), F.count(F.lit(1)).alias("copies")))


def land_state_history(spark: SparkSession, root: str, out_dir: str) -> str:
    """Write the de-duplicated step history; returns the table path."""
    target = f"{out_dir}/application_state_history_dedup"
    dedupe_history(sources(spark, root, "application_state_history").application_state_history) \
        .write.mode("errorifexists").parquet(target)
    return target


def ingest_applications(spark: SparkSession, root: str) -> DataFrame:
    """Land applications into a new folder; returns clean and quarantined rows together."""
    clean, quarantine = land_applications(spark, root, new_run_dir(spark, "ingest"))
    reader = spark.read.schema(APPLICATION_META_SCHEMA)
    sides = [reader.parquet(path) for path in (clean, quarantine) if path_exists(spark, path)]
    if not sides:
        return spark.createDataFrame([], APPLICATION_META_SCHEMA)
    return sides[0] if len(sides) == 1 else sides[0].unionByName(sides[1])


def ingest_state_history(spark: SparkSession, root: str) -> DataFrame:
    """Land the de-duplicated step history into a new folder and read it back."""
    return spark.read.schema(HISTORY_SCHEMA).parquet(land_state_history(spark, root,
                                                                        new_run_dir(spark, "ingest")))


# Text export of survey rows: every value arrives as text and is coerced to the
# mart's declared types.  No defaults: text that is not a valid value is NULL.
SURVEY_TEXT = contract("eval_id", ("eval_id", "int", None), ("filled", "boolean", None),
                       ("submitted_on", "date", None))


def coerce_survey_text(text_rows: DataFrame) -> DataFrame:
    """(eval_id, filled, submitted_on) typed from (eval_id, filled_text, day_text) text rows."""
    renamed = text_rows.select("eval_id", F.col("filled_text").alias("filled"),
                               F.col("day_text").alias("submitted_on"))
    return conform(renamed, SURVEY_TEXT)
