"""Model explainability: global feature importance and per-subscription risk attribution."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from renewcast.features.cohorts import (
    CANCEL,
    LABEL,
    NEW_SUBSCRIPTION_TYPE,
    RENEW,
    has_label,
)
from renewcast.model.classifier import ChurnModel
from renewcast.model.examples import INPUT_TYPES, MODEL_INPUTS, as_numeric
from renewcast.model.risk import in_outreach_window
from renewcast.operators.reshape import constant_rows
from renewcast.operators.sampling import with_random_position
from renewcast.operators.statistics import area_under_curve
from renewcast.sources.tables import PERIOD_ID

# Sentinel for the baseline variant, in which no input is replaced. Sorts before all input names.
_BASELINE_FEATURE = ""


def feature_importance(model: ChurnModel, test_df: DataFrame, seed: int) -> DataFrame:
    """Compute permutation importance: the drop in ROC AUC on ``test_df`` per permuted input.

    Rows are ordered randomly and values are cyclically shifted by one position. This gives an exact
    permutation with a one-to-one join, and all 11 permuted variants are scored in a single pass.
    """
    test_count = test_df.count()
    inputs = test_df.select(PERIOD_ID, LABEL, *MODEL_INPUTS)
    indexed_df = with_random_position(inputs, PERIOD_ID, seed, "seat")
    shifted_df = indexed_df.select(
        (F.col("seat") % max(test_count, 1) + 1).alias("seat"),
        F.struct(*MODEL_INPUTS).alias("neighbour"),
    )
    permuted_inputs = {name: F.col("neighbour")[name] for name in MODEL_INPUTS}
    counts = (
        model.score(
            _explode_feature_replacements(
                indexed_df.join(shifted_df, "seat"), permuted_inputs
            )
        )
        .groupBy("feature", F.col("cancel_prob").alias("value"))
        .agg(
            F.count_if(has_label(CANCEL)).alias("positives"),
            F.count_if(has_label(RENEW)).alias("negatives"),
        )
    )
    variants = constant_rows(
        test_df.sparkSession,
        [{"feature": name} for name in (_BASELINE_FEATURE, *MODEL_INPUTS)],
    )
    is_baseline = F.col("feature") == _BASELINE_FEATURE
    global_window = Window.partitionBy()  # Only 12 rows, so a single partition is safe.
    importance_rank = F.row_number().over(
        global_window.orderBy(F.desc("importance"), "feature")
    )
    return (
        variants.join(area_under_curve(counts, "feature"), "feature", "left")
        .withColumn(
            "base_auc", F.max(F.when(is_baseline, F.col("auc"))).over(global_window)
        )
        .filter(~is_baseline)
        .select(
            "feature",
            F.lit(test_count).cast("long").alias("test_rows"),
            "base_auc",
            F.col("auc").alias("shuffled_auc"),
            (F.col("base_auc") - F.col("auc")).alias("importance"),
        )
        .withColumn("position", importance_rank)
    )


def risk_reasons(
    model: ChurnModel, features: DataFrame, max_reasons: int = 3
) -> DataFrame:
    """Return the inputs that add the most risk for each subscription in the outreach window.

    ``risk_added`` is the drop in ``cancel_prob`` when that input alone is replaced with its
    ``typical_value``, the median of the active cohort. Values are numeric, with true and ``renew``
    encoded as 1. If no input adds risk, the subscription gets a single row with a null feature.
    """
    medians = features.agg(
        *[
            F.percentile_approx(as_numeric(name), 0.5).alias(name)
            for name in MODEL_INPUTS
        ]
    ).first()
    median_cols = {name: F.lit(medians[name]).cast("double") for name in MODEL_INPUTS}
    replacements = {
        name: median_cols[name].cast(dtype) for name, dtype in INPUT_TYPES.items()
    }
    replacements["subscription_type"] = F.lit(
        RENEW if medians["subscription_type"] else NEW_SUBSCRIPTION_TYPE
    )

    outreach_df = features.filter(in_outreach_window()).select(
        PERIOD_ID,
        "remaining_days_sub",
        *MODEL_INPUTS,
        _to_map_column({name: as_numeric(name) for name in MODEL_INPUTS}).alias(
            "own_values"
        ),
    )
    # Each partition has 12 rows: the baseline plus one per replaced input.
    period_window = Window.partitionBy(PERIOD_ID)
    feature = F.nullif("feature", F.lit(_BASELINE_FEATURE))
    baseline_prob = F.max(F.when(feature.isNull(), F.col("cancel_prob"))).over(
        period_window
    )
    reason_rank = F.row_number().over(
        period_window.orderBy(F.desc("risk_added"), "feature")
    )
    is_top_reason = (F.col("risk_added") > 0) & (F.col("reason_no") <= max_reasons)
    return (
        model.score(_explode_feature_replacements(outreach_df, replacements))
        .withColumns(
            {
                "value": F.try_element_at("own_values", "feature"),
                "own_prob": baseline_prob,
            }
        )
        .withColumn("risk_added", F.col("own_prob") - F.col("cancel_prob"))
        .withColumn("reason_no", reason_rank)
        .filter(is_top_reason | (F.col("reason_no") == 1))
        .select(
            PERIOD_ID,
            "remaining_days_sub",
            F.col("own_prob").alias("cancel_prob"),
            "reason_no",
            feature.alias("feature"),
            "value",
            F.try_element_at(_to_map_column(median_cols), feature).alias(
                "typical_value"
            ),
            "risk_added",
        )
    )


def _to_map_column(columns: Mapping[str, Column]) -> Column:
    return F.map_from_arrays(F.lit(list(columns)), F.array(*columns.values()))


def _explode_feature_replacements(
    df: DataFrame, replacements: Mapping[str, Column]
) -> DataFrame:
    """Explode each row into a baseline plus one copy per replaced input, named in ``feature``."""
    variants = df.withColumn(
        "feature", F.explode(F.lit([_BASELINE_FEATURE, *replacements]))
    )
    return variants.withColumns(
        {
            name: F.when(F.col("feature") == name, value).otherwise(F.col(name))
            for name, value in replacements.items()
        }
    )
