"""Backtest of an offer-acceptance model on offers made after a cut-off.

The model learns from offers that were released and decided before the cut-off
and is judged on all decided offers released later.  It sees an offer as it stood
at its release: the terms, the number of the round and the time since the
application.  Outcomes, decision times and whatever happened to the application
afterwards are not among its inputs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.functions.timecalc import micros_between, wall_clock
from hiremart.operators.batches import rank_keys
from hiremart.session import new_run_dir
from hiremart.sources.tenant import Sources, sources

CUT_OFF = dt.datetime(2026, 1, 1)
DECILES = 10
FEATURES = ("pay", "pay_unknown", "rivals", "rivals_unknown", "moves", "moves_unknown", "notice", "notice_unknown",
            "later_round", "weeks")
_WEEK_MICROS = 7 * 86400e6


def offer_terms(src: Sources) -> DataFrame:
    """``offer_id``, ``released_at``, ``decided_at``, ``accepted`` (NULL while undecided) and the features of every offer."""
    created = src.application.select(F.col("app_id").alias("application_id"), "created_date")
    offers = src.job_offer.join(created, "application_id", "left")
    outcome = F.lower(F.trim("outcome"))
    # The offered salary against the expected one, as a logarithm: 0 when both are equal.
    pay = F.when((F.col("salary_expected") > 0) & (F.col("salary_offered") > 0), F.log(F.col("salary_offered") / F.col("salary_expected")))
    known = {"pay": pay, "rivals": F.col("competing_offers").cast("double"), "moves": F.col("must_relocate").cast("double"),
             "notice": F.col("notice_days") / 30.0}
    columns = [F.coalesce(F.nanvl(value, F.lit(0.0)), F.lit(0.0)).alias(name) for name, value in known.items()]
    unknown = [(value.isNull() | F.isnan(value)).cast("double").alias(f"{name}_unknown") for name, value in known.items()]
    weeks = F.least(F.greatest(micros_between(F.col("created_date"), F.col("released_at")) / _WEEK_MICROS, F.lit(0.0)), F.lit(52.0))
    return offers.select(
        "offer_id", "released_at", "decided_at", F.when(outcome == "accepted", 1.0).when(outcome == "declined", 0.0).alias("accepted"),
        *columns, *unknown, (F.col("round_no") > 1).cast("double").alias("later_round"), weeks.alias("weeks"))


def train(offers: DataFrame, cut_off: dt.datetime = CUT_OFF) -> PipelineModel:
    """Fit on the offers released and decided before ``cut_off``."""
    past = offers.where(F.col("accepted").isNotNull() & (F.col("released_at") < wall_clock(cut_off)) & (F.col("decided_at") < wall_clock(cut_off)))
    if past.isEmpty():
        raise ValueError(f"no offer was decided before {cut_off}")
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
                            LogisticRegression(labelCol="accepted", regParam=0.001)]).fit(past)


def score_later_offers(model: PipelineModel, offers: DataFrame, cut_off: dt.datetime = CUT_OFF) -> DataFrame:
    """``offer_id``, ``accepted`` and ``probability`` of every decided offer released at or after ``cut_off``."""
    later = offers.where(F.col("accepted").isNotNull() & (F.col("released_at") >= wall_clock(cut_off)))
    return model.transform(later).select("offer_id", "accepted", vector_to_array("probability")[1].alias("probability"))


def calibration(scored: DataFrame, parts: int = DECILES) -> DataFrame:
    """Predicted and real acceptance in equal parts of the offers, from the least to the most probable ones.

    Sizes differ by one at most, larger parts first.  Equal probabilities are
    ordered by ``offer_id``.  Ranks come from range partitions, so no task sorts
    all offers.
    """
    total = scored.count()
    size, larger = divmod(total, parts)
    order = F.struct("probability", "offer_id")
    ranked = rank_keys(scored.select(order.alias("place")), "place")
    at, in_larger = F.col("key_rank") - 1, larger * (size + 1)
    part = F.when(at < in_larger, F.floor(at / (size + 1))).otherwise(larger + F.floor((at - in_larger) / max(size, 1)))
    parted = ranked.select(F.col("place.offer_id").alias("offer_id"), (part + 1).cast("int").alias("decile"))
    return parted.join(scored, "offer_id").groupBy("decile").agg(
        F.count("*").alias("offers"), F.sum("accepted").cast("long").alias("accepted"), F.avg("probability").alias("mean_predicted"),
        F.avg("accepted").alias("acceptance_rate"))


def backtest(spark: SparkSession, root: str, out: str, cut_off: dt.datetime = CUT_OFF) -> DataFrame:
    """Save the model as ``<out>/model`` and the scored offers as ``<out>/scored_offers``; returns their calibration."""
    offers = offer_terms(sources(spark, root, "job_offer", "application"))
    model = train(offers, cut_off)
    model.save(f"{out}/model")
    score_later_offers(model, offers, cut_off).write.parquet(f"{out}/scored_offers")
    return calibration(spark.read.parquet(f"{out}/scored_offers"))


def offer_acceptance_backtest(spark: SparkSession, root: str) -> DataFrame:
    """The backtest at the default cut-off, with its files in a new run folder."""
    return backtest(spark, root, new_run_dir(spark, "offer-backtest"))
