"""Gradient-boosted tree classifier that predicts whether a subscription cancels or renews."""

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewcast.features.cohorts import CANCEL, RENEW, has_label
from renewcast.functions.numbers import null_as_zero, round_tenth
from renewcast.model.examples import MODEL_INPUTS, numeric_sql
from renewcast.runtime import get_shared_folder
from renewcast.settings import ModelSettings
from renewcast.sources.tables import PERIOD_ID

PREDICTION = "predicted_Y"
CANCEL_THRESHOLD = 0.5

# Enough bins for a candidate split between any two ratings rounded to one decimal place.
_SPLIT_BINS = 64
_ROWS_PER_FIT_TASK = 100_000


class MissingLabelError(ValueError):
    """Raised when the training examples don't contain both classes."""


def repartition_deterministically(df: DataFrame, row_count: int) -> DataFrame:
    """Repartition and sort subscriptions by id only, so that training is reproducible.

    MLlib samples and aggregates per partition. With a layout that depends only on the data, the
    same rows and seed give the same model regardless of their source, up to floating-point error.
    """
    n_partitions = max(2, math.ceil(row_count / _ROWS_PER_FIT_TASK))
    return df.repartition(n_partitions, PERIOD_ID).sortWithinPartitions(PERIOD_ID)


class ChurnModel:
    """A fitted pipeline of feature encoding, vector assembly and gradient-boosted trees.

    Scores depend only on a row's eleven input features. Missing ratings are imputed with the
    training set's mean rating, which is saved with the model.
    """

    def __init__(self, pipeline: PipelineModel):
        self.pipeline = pipeline

    @classmethod
    def fit(cls, examples: DataFrame, settings: ModelSettings) -> "ChurnModel":
        """Fit on all the given examples; raises :class:`MissingLabelError` if a label is absent."""
        n_cancels, n_renewals, mean_rating = examples.agg(
            F.count_if(has_label(CANCEL)),
            F.count_if(has_label(RENEW)),
            null_as_zero(round_tenth(F.avg("avg_rating"))),
        ).first()
        if not (n_cancels and n_renewals):
            raise MissingLabelError(
                f"Both '{CANCEL}' and '{RENEW}' must occur among the subscriptions to learn from."
            )
        # Ensure a checkpoint directory is set so GBT can truncate its lineage every few trees.
        get_shared_folder(examples.sparkSession)
        gbt = GBTClassifier(
            featuresCol="_inputs",
            labelCol="_cancels",
            maxIter=settings.trees,
            maxDepth=settings.max_depth,
            stepSize=settings.learning_rate,
            maxBins=_SPLIT_BINS,
            seed=settings.seed,
        )
        assembler = VectorAssembler(
            inputCols=[f"_{name}" for name in MODEL_INPUTS], outputCol="_inputs"
        )
        train_df = repartition_deterministically(
            examples, n_cancels + n_renewals
        ).select(*MODEL_INPUTS, has_label(CANCEL).cast("double").alias("_cancels"))
        return cls(
            Pipeline(stages=[_build_feature_encoder(mean_rating), assembler, gbt]).fit(
                train_df
            )
        )

    @classmethod
    def load(cls, path: str) -> "ChurnModel":
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        self.pipeline.write().overwrite().save(path)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_Y``, ``cancel_prob`` and ``renew_prob``.

        The model is trained on a balanced sample, so probabilities overstate the true churn rate.
        """
        cancel_prob = F.col("cancel_prob")
        return (
            self.pipeline.transform(df)
            .withColumn("cancel_prob", vector_to_array("probability")[1])
            .select(
                *df.columns,
                F.when(cancel_prob >= CANCEL_THRESHOLD, CANCEL)
                .otherwise(RENEW)
                .alias(PREDICTION),
                cancel_prob,
                (1 - cancel_prob).alias("renew_prob"),
            )
        )


def _build_feature_encoder(mean_rating: float) -> SQLTransformer:
    encodings = {name: numeric_sql(name) for name in MODEL_INPUTS}
    encodings["avg_rating"] = f"COALESCE(avg_rating, CAST('{mean_rating}' AS DOUBLE))"
    columns = ", ".join(
        f"{encoding} AS _{name}" for name, encoding in encodings.items()
    )
    return SQLTransformer(statement=f"SELECT *, {columns} FROM __THIS__")
