"""Offer-acceptance model: learn from decided offers, score open ones.

Examples are applications whose offer was released and whose outcome is
known: accepted (an acceptance date exists) or closed without acceptance
(hired, rejected or withdrawn).  Open offers are released, not accepted and
still in progress.  Features are built with DataFrame aggregates:

* requisition context: job level, business unit, normalised employment type;
* sourcing: source category;
* pace: days from application to offer, days from the last evaluation
  deadline to the offer;
* interviews: number of evaluations, mean survey answer (and whether any).

A Spark ML pipeline (index, one-hot encode, assemble, logistic regression)
trains on the cluster; nothing is collected.  ``predict_offer_acceptance`` returns
one row per open offer with the predicted probability of acceptance.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.functions.text import normalised_label
from hiremart.functions.timecalc import micros_between
from hiremart.operators import lookups
from hiremart.session import shared_dir
from hiremart.sources.schemas import BUSINESS_UNIT, JOB_LEVEL
from hiremart.sources.tenant import Sources, sources

CATEGORICAL = ("job_level", "business_unit", "employment", "source_category")
NUMERIC = ("days_to_offer", "days_after_last_eval", "evaluations", "mean_answer", "answered")
IN_PROGRESS, CLOSED = 11, (12, 13, 14)
_DAY_MICROS = 86400000000.0


def offer_features(src: Sources) -> DataFrame:
    """(app_id, opening_id, accepted, is_open, features...) for every released offer."""
    app = src.application.where(F.col("offer_released_date").isNotNull())
    openings = (src.opening.select("opening_id", "jl_id", "bu_id", "employment_type")
                .join(lookups.code_names(src.lookup_codes, JOB_LEVEL, "jl_id", "job_level"), "jl_id", "left")
                .join(lookups.code_names(src.lookup_codes, BUSINESS_UNIT, "bu_id", "business_unit"),
                      "bu_id", "left")
                .select("opening_id", "job_level", "business_unit",
                        normalised_label(F.regexp_replace("employment_type", "[_ ]", "-")).alias("employment")))
    evaluations = (src.evaluation.where(F.col("application_id").isNotNull())
                   .groupBy(F.col("application_id").alias("app_id"))
                   .agg(F.count(F.lit(1)).alias("evaluations"), F.avg("applicant_nps").alias("mean_answer"),
                        F.max("eval_by_time").alias("last_eval_by")))
    categories = lookups.source_categories(src.lookup_codes).select("source_id", F.col("src_cat")
                                                                    .alias("source_category"))
    rows = (app.select("app_id", "opening_id", "source_id", "status_id", "created_date", "offer_released_date",
                       "offer_acceptance_date")
            .join(src.small_derived(openings, "opening"), "opening_id", "left")
            .join(categories, "source_id", "left")
            .join(evaluations, "app_id", "left"))
    accepted = F.col("offer_acceptance_date").isNotNull()
    return rows.select(
        "app_id", "opening_id",
        F.when(accepted, 1.0).when(F.col("status_id").isin(*CLOSED), 0.0).alias("accepted"),
        (~accepted & (F.col("status_id") == IN_PROGRESS)).alias("is_open"),
        *[F.coalesce(F.col(c), F.lit("unknown")).alias(c) for c in CATEGORICAL],
        (micros_between(F.col("created_date"), F.col("offer_released_date")) / F.lit(_DAY_MICROS))
        .alias("days_to_offer"),
        F.coalesce(micros_between(F.col("last_eval_by"), F.col("offer_released_date")) / F.lit(_DAY_MICROS),
                   F.lit(0.0)).alias("days_after_last_eval"),
        F.coalesce(F.col("evaluations"), F.lit(0)).cast("double").alias("evaluations"),
        F.coalesce(F.col("mean_answer"), F.lit(0.0)).alias("mean_answer"),
        F.col("mean_answer").isNotNull().cast("double").alias("answered"))


def acceptance_pipeline(reg_param: float = 0.01) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_index", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_index" for c in CATEGORICAL],
                            outputCols=[f"{c}_vector" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vector" for c in CATEGORICAL] + list(NUMERIC),
                                outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="accepted", regParam=reg_param, maxIter=50)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def train(examples: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    return acceptance_pipeline(reg_param).fit(examples.where(F.col("accepted").isNotNull()))


def score(model: PipelineModel, offers: DataFrame) -> DataFrame:
    """(app_id, opening_id, acceptance_probability, predicted_accept)."""
    scored = model.transform(offers)
    probability = vector_to_array("probability")[1]
    return scored.select("app_id", "opening_id", probability.alias("acceptance_probability"),
                         (F.col("prediction") == 1.0).alias("predicted_accept"))


def held_out_quality(examples: DataFrame, seed: int = 17, test_share: float = 0.25) -> dict[str, float]:
    """Accuracy, majority baseline and ROC AUC on a held-out split of decided offers."""
    decided = examples.where(F.col("accepted").isNotNull())
    training, testing = decided.randomSplit([1.0 - test_share, test_share], seed)
    model = train(training)
    predicted = model.transform(testing)
    stats = predicted.agg(F.avg((F.col("prediction") == F.col("accepted")).cast("double")).alias("accuracy"),
                          F.avg("accepted").alias("positive_rate")).first()
    auc = BinaryClassificationEvaluator(labelCol="accepted", rawPredictionCol="rawPrediction").evaluate(predicted)
    rate = stats["positive_rate"]
    return {"accuracy": stats["accuracy"], "baseline": max(rate, 1.0 - rate), "auc": auc}


def predict_offer_acceptance(spark: SparkSession, root: str) -> DataFrame:
    """Train on decided offers of the tenant and score its open offers."""
    src = sources(spark, root, "application", "opening", "evaluation", "lookup_codes")
    shared_dir(spark)
    # Materialised once in the shared folder: training passes and scoring
    # read it instead of recomputing the feature joins.
    examples = offer_features(src).checkpoint()
    model = train(examples)
    return score(model, examples.where(F.col("is_open")))
