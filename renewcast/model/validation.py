"""Classifier validation: out-of-time evaluation, monthly backtests and hyperparameter tuning."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta
from itertools import product

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from renewcast.features.cohorts import CANCEL, LABEL, RENEW, has_label
from renewcast.functions.numbers import floor_div, percent, safe_divide
from renewcast.functions.times import timestamp_ntz_literal, truncate_to_month
from renewcast.model.classifier import PREDICTION, ChurnModel, MissingLabelError
from renewcast.model.examples import (
    balanced_sample,
    model_examples,
    discretize_features,
)
from renewcast.model.metrics import confusion_counts, metric_columns, predicts_cancel
from renewcast.model.risk import rank_by_risk
from renewcast.operators.reshape import union_all
from renewcast.operators.sampling import with_random_position
from renewcast.runtime import map_concurrently, materialize
from renewcast.settings import TRAINING_RULES, ModelSettings
from renewcast.sources.tables import PERIOD_ID

# (max_depth, learning_rate) pairs.
TUNING_GRID = ((3, 0.1), (3, 0.3), (6, 0.1), (6, 0.3))
THRESHOLD_PERCENTS = range(0, 101, 5)

# Counted back from the end of the training window, including its last month.
HOLDOUT_MONTHS = 3
CALIBRATED_MONTHS = 2
BACKTEST_MONTHS = 5

_CALIBRATION_BINS = 1_000


def is_label_mature(cutoff: date | datetime) -> Column:
    """Return whether the period's label lookahead window ends on or before ``cutoff``."""
    return F.col("end_date") <= timestamp_ntz_literal(
        cutoff - timedelta(days=TRAINING_RULES.lookahead_days)
    )


def fit_on_history(
    features: DataFrame, cutoff: datetime, settings: ModelSettings
) -> ChurnModel:
    """Fit a model on merged, class-balanced examples whose labels are mature at ``cutoff``."""
    return ChurnModel.fit(
        _balanced_examples_before(features, cutoff, settings.seed), settings
    )


def out_of_time_scores(
    features: DataFrame, cutoff: datetime, settings: ModelSettings
) -> DataFrame:
    """Train on labels mature at ``cutoff`` and score subscriptions starting on or after it.

    ``features`` are dated training features. The scored rows keep their original class balance.
    """
    model = fit_on_history(features, cutoff, settings)
    holdout_df = discretize_features(
        features.filter(F.col("start_date") >= timestamp_ntz_literal(cutoff))
    )
    return model.score(holdout_df).select(
        PERIOD_ID, "start_date", LABEL, "cancel_prob", PREDICTION
    )


def risk_decile_lift(scores: DataFrame) -> DataFrame:
    """Compute cancellations, lift and cumulative capture rate for each risk decile."""
    ranked = rank_by_risk(scores)
    decile = 1 + floor_div(10 * (F.col("risk_rank") - 1), max(scores.count(), 1))
    deciles = ranked.groupBy(decile.cast("int").alias("decile")).agg(
        F.count("*").alias("subscription_count"),
        F.count_if(has_label(CANCEL)).alias("cancelled"),
        F.avg("cancel_prob").alias("mean_prob"),
        F.min("cancel_prob").alias("low"),
        F.max("cancel_prob").alias("high"),
    )
    cumulative_window = Window.orderBy("decile")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    all_cancelled = F.sum("cancelled").over(full_window)
    overall_rate = safe_divide(
        all_cancelled, F.sum("subscription_count").over(full_window)
    )
    return deciles.select(
        "decile",
        "subscription_count",
        all_cancelled.alias("all_cancelled"),
        "cancelled",
        # Clamp the mean: with tied scores, floating-point error can make a later decile look riskier.
        F.least(F.greatest("mean_prob", "low"), "high").alias("mean_prob"),
        safe_divide(safe_divide("cancelled", "subscription_count"), overall_rate).alias(
            "lift"
        ),
        safe_divide(F.sum("cancelled").over(cumulative_window), all_cancelled).alias(
            "captured"
        ),
    )


def threshold_sweep(
    scores: DataFrame, percents: Sequence[int] = THRESHOLD_PERCENTS
) -> DataFrame:
    """Compute metrics per threshold; ``is_best`` marks the lowest threshold with the highest F1."""
    per_threshold = [
        F.struct(
            F.lit(threshold).alias("threshold_percent"),
            *confusion_counts(F.col("cancel_prob") >= threshold / 100),
        )
        for threshold in percents
    ]
    f1_window = Window.orderBy(F.desc("f1"), "threshold_percent")
    return (
        scores.agg(F.array(*per_threshold).alias("counts"))
        .select(F.inline("counts"))
        .select("threshold_percent", *metric_columns())
        .withColumn("is_best", F.row_number().over(f1_window) == 1)
    )


def calibrated_risk(scores: DataFrame, cutoff: datetime) -> DataFrame:
    """Calibrate the scores of periods starting on or after ``cutoff``, fitting on earlier periods.

    Uses isotonic regression. Its solver finishes in a single task, so it is fitted on a thousand
    weighted score bins instead of raw rows. Scores are unchanged if there are no earlier periods.
    """
    is_before_cutoff = F.col("start_date") < timestamp_ntz_literal(cutoff)
    bins = materialize(
        scores.filter(is_before_cutoff)
        .groupBy(F.floor(F.col("cancel_prob") * _CALIBRATION_BINS).alias("bin"))
        .agg(
            F.min("cancel_prob").alias("cancel_prob"),
            F.avg(has_label(CANCEL).cast("double")).alias("cancel_rate"),
            F.count("*").alias("rows"),
        )
    )
    holdout_df = scores.filter(~is_before_cutoff).select(
        PERIOD_ID, LABEL, "cancel_prob"
    )
    if bins.isEmpty():
        return holdout_df.withColumn("calibrated_prob", F.col("cancel_prob"))
    calibrator = IsotonicRegression(
        featuresCol="cancel_prob",
        labelCol="cancel_rate",
        weightCol="rows",
        predictionCol="calibrated_prob",
    )
    return calibrator.fit(bins).transform(holdout_df)


def rolling_backtest(
    features: DataFrame, months: Sequence[date], settings: ModelSettings
) -> DataFrame:
    """For each month, train on labels mature by its first day and test on periods starting in it.

    If a month's training data is missing a class, every row is predicted to renew. Models are
    fitted concurrently.
    """

    def backtest_month(month: date) -> DataFrame:
        test_df = discretize_features(
            features.filter(truncate_to_month("start_date") == month)
        )
        train_df = _balanced_examples_before(features, month, settings.seed)
        history_count = features.agg(F.count_if(is_label_mature(month))).scalar()
        return (
            _fit_and_predict(train_df, test_df, settings)
            .agg(*confusion_counts(predicts_cancel()))
            .select(
                F.lit(month).alias("test_month"),
                history_count.alias("history_rows"),
                *metric_columns(),
            )
        )

    return union_all(map_concurrently(features.sparkSession, backtest_month, months))


def model_tuning(
    train_df: DataFrame,
    settings: ModelSettings,
    grid: Sequence[tuple[int, float]] = TUNING_GRID,
    num_folds: int = 3,
) -> DataFrame:
    """Cross-validate each depth and learning rate in ``grid``; return a row per setting and fold.

    All settings use the same random folds, whose sizes differ by at most one. ``is_best`` marks the
    first setting with the highest mean accuracy. Models are fitted concurrently.
    """
    folds_df = materialize(
        with_random_position(
            train_df, PERIOD_ID, settings.seed, "fold_draw"
        ).withColumn("fold", (F.col("fold_draw") - 1) % num_folds + 1)
    )
    train_count = folds_df.count()

    def run_trial(trial: tuple[int, int]) -> DataFrame:
        setting_no, fold = trial
        max_depth, learning_rate = grid[setting_no - 1]
        is_held_out = F.col("fold") == fold
        trial_settings = replace(
            settings, max_depth=max_depth, learning_rate=learning_rate
        )
        return _fit_and_predict(
            folds_df.filter(~is_held_out), folds_df.filter(is_held_out), trial_settings
        ).agg(
            F.lit(setting_no).alias("setting_no"),
            F.lit(fold).alias("fold"),
            F.lit(max_depth).alias("max_depth"),
            F.lit(learning_rate).alias("learning_rate"),
            (train_count - F.count("*")).alias("fit_rows"),
            F.count("*").alias("fold_rows"),
            F.count_if(F.col(PREDICTION) == F.col(LABEL)).alias("correct"),
        )

    trials = list(product(range(1, len(grid) + 1), range(1, num_folds + 1)))
    mean_accuracy = F.avg("accuracy").over(
        Window.partitionBy("setting_no")
        .orderBy("accuracy")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    best_setting_no = F.first("setting_no").over(
        Window.orderBy(F.desc("mean_accuracy"), "setting_no")
    )
    return (
        union_all(
            map_concurrently(
                train_df.sparkSession, run_trial, trials, threads=len(trials)
            )
        )
        .withColumn("accuracy", percent("correct", "fold_rows"))
        .withColumn("mean_accuracy", mean_accuracy)
        .withColumn("is_best", F.col("setting_no") == best_setting_no)
    )


def _balanced_examples_before(
    features: DataFrame, cutoff: date | datetime, seed: int
) -> DataFrame:
    return balanced_sample(
        model_examples(features.filter(is_label_mature(cutoff))), seed
    ).filter("kept")


def _fit_and_predict(
    train_df: DataFrame, test_df: DataFrame, settings: ModelSettings
) -> DataFrame:
    try:
        return ChurnModel.fit(train_df, settings).score(test_df)
    except MissingLabelError:
        return test_df.withColumn(PREDICTION, F.lit(RENEW))
