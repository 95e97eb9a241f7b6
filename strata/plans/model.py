"""Probability of a positive screening from the respondent profile alone.

A logistic regression over hashed profile attributes (age band, gender,
jaundice, family history, respondent, prior app use, country), trained on tests taken
before a cut-off and applied to tests taken from then on.  Items, score and item sum
are never features: the outcome is read from them, so they would leak it.  NULL is a
category of its own.  Training runs on Spark ML, so it is distributed like the rest.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.common import clean, inputs, with_age_band
from strata.sources.storage import Workspace

FEATURES = ["age_band", "gender", "jaundice", "family_history", "respondent", "used_app_before", "country"]
TRAIN_BEFORE = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
HASHED_FEATURES = 1 << 14
_NULL_TOKEN = "\u0000null"


def _as_category(col: str):
    return F.coalesce(F.col(col).cast("string"), F.lit(_NULL_TOKEN))


def risk_pipeline(features: list[str] = FEATURES, reg: float = 0.01) -> Pipeline:
    """Hash each feature's categories into a vector of fixed width, so no list of values is gathered,
    then fit a regularized logistic regression on ``label``."""
    return Pipeline(stages=[
        FeatureHasher(inputCols=[f"_{c}_cat" for c in features], outputCol="_features", numFeatures=HASHED_FEATURES),
        LogisticRegression(featuresCol="_features", labelCol="label", regParam=reg, maxIter=100),
    ])


def train_and_score(rows: DataFrame, cutoff: dt.datetime = TRAIN_BEFORE,
                    features: list[str] = FEATURES) -> DataFrame:
    """Fit on rows taken before ``cutoff``; return rows taken from then on with ``probability``.

    ``rows`` should be stored or cached: fitting reads it once per pipeline stage.
    """
    prepared = rows.select("taken_at", "is_positive", *features)
    prepared = prepared.withColumns({f"_{c}_cat": _as_category(c) for c in features})
    prepared = prepared.withColumn("label", F.col("is_positive").cast("double"))
    boundary = F.lit(cutoff).cast("timestamp")
    model = risk_pipeline(features).fit(prepared.where(F.col("taken_at") < boundary))
    scored = model.transform(prepared.where(F.col("taken_at") >= boundary))
    return scored.select("taken_at", *features, "is_positive",
                         vector_to_array("probability")[1].alias("probability"))


def positive_risk_model(spark: SparkSession, base: str, ws: Workspace | None = None) -> DataFrame:
    """Learn P(positive) from the profile on earlier tests and score the later ones.

    The labelled profile rows are staged once in the workspace, so the clean plan runs
    once rather than once per pipeline stage; the scored rows are written beside them.
    """
    ws = ws or Workspace.fresh(spark, "risk-model")
    rows = with_age_band(clean(spark, base), inputs(spark, base).age_bands)
    rows = rows.where(F.col("is_positive").isNotNull() & F.col("taken_at").isNotNull())
    staged = ws.write(rows.select("taken_at", "is_positive", *FEATURES), "labelled_profiles")
    return ws.write(train_and_score(staged), "risk_scores")
