"""Simple, interpretable baselines that the gradient-boosted model should outperform."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewcast.features.cohorts import CANCEL, has_label
from renewcast.model.classifier import repartition_deterministically
from renewcast.model.examples import MODEL_INPUTS, as_log_scaled, count_by_label
from renewcast.model.metrics import label_metrics
from renewcast.operators.reshape import constant_rows
from renewcast.operators.statistics import standardize
from renewcast.runtime import materialize

INACTIVE_DAYS = 10

# MLlib halves this, so the penalty is 0.005 times the sum of the squared weights.
_L2_PENALTY = 0.01


def rule_baseline_metrics(
    features: DataFrame, inactive_days: int = INACTIVE_DAYS
) -> DataFrame:
    """Evaluate a rule that predicts cancellation after ``inactive_days`` or more with no order."""
    return label_metrics(features, F.col("no_order_days") >= inactive_days).drop(
        "positives"
    )


def logistic_baseline(examples: DataFrame) -> DataFrame:
    """Fit an L2-regularized logistic regression and return the odds ratios for cancellation.

    Odds ratios are per standard deviation of each feature. Count features are log-scaled, and
    classes aren't rebalanced. Returns no rows if either class is missing.
    """
    spark = examples.sparkSession
    examples = materialize(examples)
    label_counts = count_by_label(examples)
    if not all(label_counts.values()):
        return constant_rows(spark, [{"term": "", "odds_ratio": 1.0}]).limit(0)
    feature_cols = standardize(
        examples, {name: as_log_scaled(name) for name in MODEL_INPUTS}
    )
    train_df = repartition_deterministically(
        examples, sum(label_counts.values())
    ).select(
        array_to_vector(F.array(*feature_cols)).alias("features"),
        has_label(CANCEL).cast("double").alias("label"),
    )
    regression = LogisticRegression(
        regParam=_L2_PENALTY, standardization=False, tol=1e-12, maxIter=200
    )
    model = regression.fit(train_df)
    weights = {
        **dict(zip(MODEL_INPUTS, model.coefficients.toArray())),
        "intercept": model.intercept,
    }
    return constant_rows(
        spark,
        [
            {"term": term, "odds_ratio": math.exp(weight)}
            for term, weight in weights.items()
        ],
    )
