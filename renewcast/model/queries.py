"""Model queries over a folder of Parquet tables.

Queries that need a saved model load it from ``model_run``, the folder of a completed run. If it is
omitted, they fit and save a model first. Training is deterministic for the same tables and seed.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from renewcast.features import training
from renewcast.features.cohorts import LABEL
from renewcast.features.scoring import scoring_features, scoring_features_by_day
from renewcast.model import (
    baselines,
    diagnostics,
    examples,
    explanation,
    outreach,
    risk,
    segments,
    validation,
)
from renewcast.model.classifier import PREDICTION, ChurnModel
from renewcast.model.metrics import label_metrics
from renewcast.plans.run_folder import RunFolder
from renewcast.plans.training import fit_and_save
from renewcast.runtime import create_scratch_folder, run_concurrently
from renewcast.settings import QUERY_DATES, ModelSettings, RunDates
from renewcast.sources.tables import PERIOD_ID, Tables


def model_examples(
    spark: SparkSession, folder: str, dates: RunDates = QUERY_DATES
) -> DataFrame:
    """Return deduplicated training examples with the 11 model inputs discretized and encoded."""
    encoded_type = examples.as_numeric("subscription_type").cast("int")
    return _load_examples(spark, folder, dates).withColumn(
        "subscription_type", encoded_type
    )


def balanced_sample(
    spark: SparkSession,
    folder: str,
    dates: RunDates = QUERY_DATES,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Downsample the majority class to exactly the size of the minority class."""
    labels_df = _load_examples(spark, folder, dates).select(PERIOD_ID, LABEL)
    return examples.balanced_sample(labels_df, settings.seed)


def train_test_split(
    spark: SparkSession,
    folder: str,
    dates: RunDates = QUERY_DATES,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Randomly split the balanced examples into exactly 80% training and 20% test rows."""
    labels_df = _load_examples(spark, folder, dates).select(PERIOD_ID, LABEL)
    return examples.train_test_split(labels_df, settings.seed)


def approx_balanced_split(
    spark: SparkSession,
    folder: str,
    dates: RunDates = QUERY_DATES,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Balance and split the examples by Bernoulli sampling, giving approximate sizes."""
    labels_df = _load_examples(spark, folder, dates).select(PERIOD_ID, LABEL)
    return examples.approx_balanced_split(labels_df, settings.seed)


def rule_baseline_metrics(
    spark: SparkSession, folder: str, dates: RunDates = QUERY_DATES
) -> DataFrame:
    """Evaluate a simple inactivity rule as a baseline for the model."""
    features = training.last_training_orders(Tables.from_parquet(spark, folder), dates)
    return baselines.rule_baseline_metrics(features)


def logistic_baseline(
    spark: SparkSession, folder: str, dates: RunDates = QUERY_DATES
) -> DataFrame:
    """Return each input's cancellation odds ratio from an interpretable logistic regression."""
    return baselines.logistic_baseline(_load_examples(spark, folder, dates))


def feature_separation(
    spark: SparkSession, folder: str, dates: RunDates = QUERY_DATES
) -> DataFrame:
    """Measure how well each of the 17 features alone separates cancellations from renewals."""
    return diagnostics.feature_separation(_load_training_features(spark, folder, dates))


def feature_correlations(
    spark: SparkSession, folder: str, dates: RunDates = QUERY_DATES
) -> DataFrame:
    """Compute pairwise correlations of the 17 training features to find redundant ones."""
    return diagnostics.feature_correlations(
        _load_training_features(spark, folder, dates)
    )


def feature_drift(
    spark: SparkSession, folder: str, dates: RunDates = QUERY_DATES
) -> DataFrame:
    """Measure each model input's drift between the training examples and the current cohort."""
    training_df, scoring_df = _load_training_and_scoring_features(
        spark, folder, dates, dates.as_of
    )
    return diagnostics.feature_drift(examples.model_examples(training_df), scoring_df)


def train_score_skew(
    spark: SparkSession, folder: str, dates: RunDates = QUERY_DATES
) -> DataFrame:
    """Compare the same subscriptions' features under the training rules and the scoring rules.

    Scoring features are computed as of the day before the training window's last month begins.
    """
    as_of = dates.training_month(0) - timedelta(days=1)
    return diagnostics.train_score_skew(
        *_load_training_and_scoring_features(spark, folder, dates, as_of)
    )


def cohort_scores(
    spark: SparkSession,
    folder: str,
    dates: RunDates = QUERY_DATES,
    settings: ModelSettings = ModelSettings(),
    model_run: str | None = None,
) -> DataFrame:
    """Score every active subscription with the saved model and rank by cancellation risk."""
    model, features = _load_model_and_cohort(spark, folder, dates, settings, model_run)
    return risk.rank_by_risk(
        model.score(features).select(
            PERIOD_ID,
            "remaining_days_sub",
            LABEL,
            PREDICTION,
            "cancel_prob",
            "renew_prob",
        )
    )


def cohort_metrics(
    spark: SparkSession,
    folder: str,
    dates: RunDates = QUERY_DATES,
    settings: ModelSettings = ModelSettings(),
    model_run: str | None = None,
) -> DataFrame:
    """Evaluate the saved model on the scored cohort, counting open periods as renewals."""
    model, features = _load_model_and_cohort(spark, folder, dates, settings, model_run)
    return label_metrics(model.score(features))


def revenue_at_risk(
    spark: SparkSession,
    folder: str,
    dates: RunDates = QUERY_DATES,
    settings: ModelSettings = ModelSettings(),
    model_run: str | None = None,
) -> DataFrame:
    """Aggregate risk-weighted renewal fees by days remaining in the period."""
    model, features = _load_model_and_cohort(spark, folder, dates, settings, model_run)
    return risk.revenue_at_risk(model.score(features))


def risk_reasons(
    spark: SparkSession,
    folder: str,
    dates: RunDates = QUERY_DATES,
    settings: ModelSettings = ModelSettings(),
    model_run: str | None = None,
) -> DataFrame:
    """Return the three inputs that raise each reported subscription's risk score the most."""
    return explanation.risk_reasons(
        *_load_model_and_cohort(spark, folder, dates, settings, model_run)
    )


def outreach_changes(
    spark: SparkSession,
    folder: str,
    dates: RunDates = QUERY_DATES,
    settings: ModelSettings = ModelSettings(),
    model_run: str | None = None,
) -> DataFrame:
    """Return daily outreach list entries and exits for the month to date, with reasons."""
    first_day, last_day = dates.month_to_date
    date_range = first_day - timedelta(days=1), last_day
    model, features = _load_model_and_cohort(
        spark, folder, dates, settings, model_run, date_range
    )
    return outreach.outreach_changes(model.score(features), first_day, last_day)


def warning_lead_time(
    spark: SparkSession,
    folder: str,
    dates: RunDates = QUERY_DATES,
    settings: ModelSettings = ModelSettings(),
    model_run: str | None = None,
) -> DataFrame:
    """Compute how many days ahead the daily reports flagged each month-to-date cancellation."""
    first_day, last_day = dates.month_to_date
    cancellations = outreach.get_cancellations(
        Tables.from_parquet(spark, folder), first_day, last_day
    )
    date_range = (
        min(outreach.first_reportable_day(cancellations) or last_day, last_day),
        last_day,
    )
    model, features = _load_model_and_cohort(
        spark, folder, dates, settings, model_run, date_range
    )
    return outreach.warning_lead_time(cancellations, model.score(features))


def feature_importance(
    spark: SparkSession,
    folder: str,
    dates: RunDates = QUERY_DATES,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Rank the model inputs by permutation importance on the test split."""
    run = RunFolder(create_scratch_folder(spark, "run"))
    split_df = fit_and_save(
        _load_training_features(spark, folder, dates), run, settings
    )
    test_df = split_df.filter(examples.in_split(examples.TEST))
    return explanation.feature_importance(
        ChurnModel.load(run.model), test_df, settings.seed
    )


def out_of_time_scores(
    spark: SparkSession,
    folder: str,
    dates: RunDates = QUERY_DATES,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Score the training window's last three months with a model fit on earlier months only."""
    cutoff = dates.training_month(validation.HOLDOUT_MONTHS - 1)
    return validation.out_of_time_scores(
        _load_training_features(spark, folder, dates), cutoff, settings
    )


def risk_decile_lift(
    spark: SparkSession,
    folder: str,
    dates: RunDates = QUERY_DATES,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Report the cancellations outreach would capture in each decile of the out-of-time scores."""
    return validation.risk_decile_lift(
        out_of_time_scores(spark, folder, dates, settings)
    )


def threshold_sweep(
    spark: SparkSession,
    folder: str,
    dates: RunDates = QUERY_DATES,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Compare outreach volume with missed cancellations over a grid of risk thresholds."""
    return validation.threshold_sweep(
        out_of_time_scores(spark, folder, dates, settings)
    )


def calibrated_risk(
    spark: SparkSession,
    folder: str,
    dates: RunDates = QUERY_DATES,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Calibrate out-of-time scores into probabilities that match the observed cancellation rate.

    The calibration is fit on the first holdout month and applied to the other two.
    """
    scores = out_of_time_scores(spark, folder, dates, settings)
    cutoff = dates.training_month(validation.CALIBRATED_MONTHS - 1)
    return validation.calibrated_risk(scores, cutoff)


def model_tuning(
    spark: SparkSession,
    folder: str,
    dates: RunDates = QUERY_DATES,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Tune tree depth and learning rate with three-fold cross-validation on the training split."""
    split_df = examples.train_test_split(
        _load_examples(spark, folder, dates), settings.seed
    )
    return validation.model_tuning(
        split_df.filter(examples.in_split(examples.TRAIN)), settings
    )


def rolling_backtest(
    spark: SparkSession,
    folder: str,
    dates: RunDates = QUERY_DATES,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Backtest retraining over the training window's last five months to check model stability."""
    months = sorted(
        dates.training_month(offset).date()
        for offset in range(validation.BACKTEST_MONTHS)
    )
    return validation.rolling_backtest(
        _load_training_features(spark, folder, dates), months, settings
    )


def subscriber_segments(
    spark: SparkSession,
    folder: str,
    dates: RunDates = QUERY_DATES,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Cluster the active subscriptions into five behavioural segments."""
    features = scoring_features(
        Tables.from_parquet(spark, folder), dates.as_of, dates.today
    )
    return segments.subscriber_segments(features, settings.seed)


def _load_training_features(
    spark: SparkSession, folder: str, dates: RunDates
) -> DataFrame:
    return training.training_features_with_dates(
        Tables.from_parquet(spark, folder), dates
    )


def _load_examples(spark: SparkSession, folder: str, dates: RunDates) -> DataFrame:
    return examples.model_examples(_load_training_features(spark, folder, dates))


def _load_training_and_scoring_features(
    spark: SparkSession, folder: str, dates: RunDates, as_of: datetime
) -> list[DataFrame]:
    tables = Tables.from_parquet(spark, folder)
    return run_concurrently(
        spark,
        lambda: training.training_features(tables, dates),
        lambda: scoring_features(tables, as_of, dates.today),
    )


def _load_model_and_cohort(
    spark: SparkSession,
    folder: str,
    dates: RunDates,
    settings: ModelSettings,
    model_run: str | None,
    days: tuple[date, date] | None = None,
) -> tuple[ChurnModel, DataFrame]:
    tables = Tables.from_parquet(spark, folder)

    def load_or_fit_model() -> ChurnModel:
        run = RunFolder(model_run or create_scratch_folder(spark, "run"))
        if not model_run:
            fit_and_save(training.training_features(tables, dates), run, settings)
        return ChurnModel.load(run.model)

    def build_cohort_features() -> DataFrame:
        if days:
            return scoring_features_by_day(tables, *days, dates.today)
        return scoring_features(tables, dates.as_of, dates.today)

    model, features = run_concurrently(spark, load_or_fit_model, build_cohort_features)
    return model, features
