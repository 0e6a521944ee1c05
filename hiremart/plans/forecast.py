"""What the applications under way will bring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.operators.history import QUALIFYING_FROM_STEP
from hiremart.operators.scope import ACTIVE_OPENING_STATUSES
from hiremart.sources.tenant import sources

IN_PROGRESS, HIRED = 11, 12
FIRST_STEP = QUALIFYING_FROM_STEP  # every application passes the application review


def step_hire_rates(application: DataFrame, history: DataFrame) -> DataFrame:
    """``step`` and ``rate``: the share hired among ended applications that reached the step."""
    passed = history.groupBy("app_id").agg(F.collect_set("from_step").alias("left"), F.collect_set("to_step").alias("entered"))
    ended = application.where(F.col("status_id") != IN_PROGRESS).select("app_id", "step_id", (F.col("status_id") == HIRED).alias("hired"))
    own = F.array(F.lit(FIRST_STEP), F.col("step_id"))
    none = F.array().cast("array<int>")
    reached = F.array_union(own, F.array_union(F.coalesce("left", none), F.coalesce("entered", none)))
    return (ended.join(passed, "app_id", "left").select("hired", F.explode(reached).alias("step")).where(F.col("step").isNotNull())
            .groupBy("step").agg(F.avg(F.col("hired").cast("int")).alias("rate")))


def hire_forecast_by_opening(spark: SparkSession, root: str) -> DataFrame:
    """Hires to expect per active requisition, and the open positions that they leave unfilled.

    An application under way counts with the hire rate of its step over all
    requisitions.  One without a step, or at a step that no ended application
    reached, counts with the rate of the first step.  Applications are counted by
    requisition and step before they meet the rates, so a requisition with very
    many of them is no burden to any task.
    """
    src = sources(spark, root, "opening", "req_positions", "application", "application_state_history")
    rates = step_hire_rates(src.application, src.application_state_history)
    first = F.coalesce(rates.where(F.col("step") == FIRST_STEP).select("rate").scalar(), F.lit(0.0))
    running = (src.application.where(F.col("status_id") == IN_PROGRESS)
               .groupBy("opening_id", F.col("step_id").alias("step")).agg(F.count("*").alias("applications")))
    expected = (running.join(rates, "step", "left").withColumn("rate", F.coalesce("rate", first))
                .groupBy("opening_id").agg(F.sum("applications").alias("in_progress"),
                                           F.sum(F.col("applications") * F.col("rate")).alias("expected_hires")))
    vacant = (src.req_positions.where(F.col("application_id").isNull() & F.col("archival_reason").isNull())
              .groupBy(F.col("req_id").alias("opening_id")).agg(F.count("*").alias("open_positions")))
    zero = F.lit(0).cast("long")
    return (src.opening.where(F.col("status_id").isin(*ACTIVE_OPENING_STATUSES)).select("opening_id")
            .join(vacant, "opening_id", "left").join(expected, "opening_id", "left")
            .select("opening_id", F.coalesce("open_positions", zero).alias("open_positions"),
                    F.coalesce("in_progress", zero).alias("in_progress"), F.coalesce("expected_hires", F.lit(0.0)).alias("expected_hires"))
            .withColumn("shortfall", F.greatest(F.col("open_positions") - F.col("expected_hires"), F.lit(0.0))))
