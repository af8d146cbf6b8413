"""Entry points that run each job as a query over a folder of Parquet tables.

Each query runs its upstream steps, writes to ``target`` and returns the written data. ``target``
defaults to a scratch folder that exists for the lifetime of the application.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from renewcast.features import training as features
from renewcast.features.scoring import scoring_features
from renewcast.functions.numbers import null_as_false
from renewcast.functions.times import timestamp_ntz_literal
from renewcast.model.validation import HOLDOUT_MONTHS
from renewcast.plans import reporting, training
from renewcast.plans.daily import DailyRun
from renewcast.plans.incremental import CurrentSubscriptions, StoredOrderFacts
from renewcast.plans.promotion import ModelRegistry
from renewcast.plans.run_folder import RunFolder, store
from renewcast.plans.worklist import publish_worklist
from renewcast.runtime import create_scratch_folder, run_concurrently
from renewcast.settings import (
    QUERY_DATES,
    QUERY_REGION,
    QUERY_RUN_ID,
    ModelSettings,
    OutreachRules,
    RunDates,
)
from renewcast.sources import extracts
from renewcast.sources.tables import Tables

# Months by which the initial incumbent's training cutoff precedes the challenger's.
INCUMBENT_AGE_MONTHS = 6


def training_features(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    dates: RunDates = QUERY_DATES,
) -> DataFrame:
    """Write the 17 features and the label for each historical paid subscription."""
    df = features.training_features(Tables.from_parquet(spark, folder), dates)
    return store(df, target or create_scratch_folder(spark, "training-features"))


def training_table(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    dates: RunDates = QUERY_DATES,
) -> DataFrame:
    """Write the order-level training table used to fit the model."""
    tables = Tables.from_parquet(spark, folder)
    return training.write_training_table(
        tables, _resolve_run_folder(spark, target), dates
    )


def train_model(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    dates: RunDates = QUERY_DATES,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Fit and save the classifier from the stored training table, and evaluate both splits."""
    run = _resolve_run_folder(spark, target)
    training.write_training_table(Tables.from_parquet(spark, folder), run, dates)
    return training.train_model(spark, run, settings)


def risk_report(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    dates: RunDates = QUERY_DATES,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Publish the cancellation risk of the subscriptions that end in 5 to 15 days."""
    tables = Tables.from_parquet(spark, folder)
    run = _resolve_run_folder(spark, target)
    active_features, _ = run_concurrently(
        spark,
        lambda: scoring_features(tables, dates.as_of, dates.today),
        lambda: training.fit_and_save(
            features.training_features(tables, dates), run, settings
        ),
    )
    return reporting.write_risk_report(active_features, run, dates.as_of, dates.now)


def scoring_backfill(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    dates: RunDates = QUERY_DATES,
) -> DataFrame:
    """Backfill daily scoring features for the month to date."""
    tables = Tables.from_parquet(spark, folder)
    run = _resolve_run_folder(spark, target)
    return reporting.backfill_features(tables, run, *dates.month_to_date, dates.now)


def risk_report_backfill(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    dates: RunDates = QUERY_DATES,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Backfill daily risk reports for the month to date, including outcomes observed since."""
    run = _resolve_run_folder(spark, target)
    daily_df = _backfill_features_and_fit(
        Tables.from_parquet(spark, folder), run, dates, settings
    )
    return reporting.backfill_reports(daily_df, run, *dates.month_to_date, dates.now)


def backfill_metrics(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    dates: RunDates = QUERY_DATES,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Backfill the saved model's daily metrics for the month to date."""
    run = _resolve_run_folder(spark, target)
    daily_df = _backfill_features_and_fit(
        Tables.from_parquet(spark, folder), run, dates, settings
    )
    return reporting.backfill_metrics(daily_df, run, *dates.month_to_date)


def outreach_worklist(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    dates: RunDates = QUERY_DATES,
    settings: ModelSettings = ModelSettings(),
    rules: OutreachRules = OutreachRules(),
) -> DataFrame:
    """Build a call list from the risk report, excluding recent contacts and a control group."""
    tables = Tables.from_parquet(spark, folder)
    run = _resolve_run_folder(spark, target)
    report = risk_report(spark, folder, run.path, dates, settings)
    return publish_worklist(report, tables, run.path, dates.as_of, rules)


def model_promotion(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    dates: RunDates = QUERY_DATES,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Retrain, and promote the candidate if it is no worse on the window's last three months.

    An empty registry is first seeded with an incumbent whose training cutoff is six months earlier.
    """
    registry = ModelRegistry(spark, target or create_scratch_folder(spark, "models"))
    history = features.training_features_with_dates(
        Tables.from_parquet(spark, folder), dates
    )
    cutoff = dates.training_month(HOLDOUT_MONTHS - 1)
    if registry.comparisons().isEmpty():
        incumbent_cutoff = dates.training_month(
            HOLDOUT_MONTHS - 1 + INCUMBENT_AGE_MONTHS
        )
        registry.challenge("incumbent", history, incumbent_cutoff, cutoff, settings)
    registry.challenge("candidate", history, cutoff, cutoff, settings)
    return registry.standing()


def daily_refresh(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    dates: RunDates = QUERY_DATES,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Run the daily pipeline end to end and return the archived risk report."""
    source = Tables.from_parquet(spark, folder, whole=True)
    root = target or create_scratch_folder(spark, "daily")
    run = DailyRun(source, root, QUERY_REGION, QUERY_RUN_ID, dates, settings)
    run.execute()
    return run.archived_report()


def subscription_upsert(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Upsert each raw export into the current subscriptions table."""
    table = CurrentSubscriptions(
        spark, target or create_scratch_folder(spark, "subscriptions")
    )
    lines = extracts.read_lines(spark, folder)
    for batch in extracts.ingest_by_run(lines, create_scratch_folder(spark, "exports")):
        table.merge(batch)
    return table.read()


def order_facts_merge(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    dates: RunDates = QUERY_DATES,
) -> DataFrame:
    """Build order facts as of the start of the run's month, then merge newer rows incrementally."""
    tables = Tables.from_parquet(spark, folder)
    month_start, _ = dates.month_to_date
    is_new = null_as_false(F.col("created_at") >= timestamp_ntz_literal(month_start))
    event_tables = ("order_issue", "meal_ratings", "order_histories")
    facts = StoredOrderFacts(
        spark, target or create_scratch_folder(spark, "order-facts")
    )
    facts.build(
        tables.replacing(
            **{name: tables[name].filter(~is_new) for name in event_tables}
        )
    )
    batch = tables.replacing(
        **{name: tables[name].filter(is_new) for name in event_tables}
    )
    facts.update(batch, everything=tables)
    return facts.read()


def _backfill_features_and_fit(
    tables: Tables, run: RunFolder, dates: RunDates, settings: ModelSettings
) -> DataFrame:
    """Backfill and return month-to-date features, fitting and saving the model concurrently."""
    daily_df, _ = run_concurrently(
        tables.spark,
        lambda: reporting.backfill_features(
            tables, run, *dates.month_to_date, dates.now
        ),
        lambda: training.fit_and_save(
            features.training_features(tables, dates), run, settings
        ),
    )
    return daily_df


def _resolve_run_folder(spark: SparkSession, target: str | None) -> RunFolder:
    return RunFolder(target or create_scratch_folder(spark, "run"))
