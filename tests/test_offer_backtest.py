"""The offer backtest: what it may know, equal parts, calibration."""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from hiremart.plans import offer_backtest
from hiremart.sources.tenant import sources


def test_later_outcomes_change_no_prediction(spark, data_dir, tmp_path):
    src = sources(spark, os.path.join(data_dir, "sf0.01"))
    later = F.col("released_at") >= "2026-01-01"
    turned = src.job_offer.withColumn("outcome", F.when(later & (F.lower(F.trim("outcome")) == "accepted"), " Declined").otherwise(F.col("outcome")))
    applied = src.application.withColumn("offer_acceptance_date", F.lit(None).cast("timestamp_ntz")).withColumn("status_id", F.lit(13))
    found = []
    for tenant in (src, src.replaced({"job_offer": turned, "application": applied})):
        offers = offer_backtest.offer_terms(tenant)
        scored = offer_backtest.score_later_offers(offer_backtest.train(offers), offers)
        found.append({r["offer_id"]: round(r["probability"], 9) for r in scored.collect()})
    assert found[0] == found[1] and len(found[0]) > 100


def test_parts_are_equal_and_in_order(spark):
    scored = spark.range(23).select(F.col("id").alias("offer_id"), (F.col("id") % 2).cast("double").alias("accepted"),
                                    (F.floor(F.col("id") / 6) / 4).alias("probability"))
    rows = offer_backtest.calibration(scored).orderBy("decile").collect()
    assert [r["offers"] for r in rows] == [3] * 3 + [2] * 7 and [r["decile"] for r in rows] == list(range(1, 11))
    assert [r["accepted"] for r in rows][:4] == [1, 2, 1, 1] and rows[0]["acceptance_rate"] == 1 / 3
    assert offer_backtest.calibration(scored.limit(4)).count() == 4 and offer_backtest.calibration(scored.limit(0)).count() == 0


def test_the_model_is_calibrated_and_kept(spark, data_dir, tmp_path):
    rows = offer_backtest.backtest(spark, os.path.join(data_dir, "sf0.1"), str(tmp_path)).orderBy("decile").collect()
    assert sum(abs(r["mean_predicted"] - r["acceptance_rate"]) for r in rows) / 10 <= 0.05
    accepted = [r["acceptance_rate"] for r in rows]
    assert sum(accepted[7:]) / 3 - sum(accepted[:3]) / 3 >= 0.45
    scored = spark.read.parquet(str(tmp_path / "scored_offers"))
    assert scored.count() == sum(r["offers"] for r in rows)
    assert PipelineModel.load(str(tmp_path / "model")).stages
