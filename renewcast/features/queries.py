"""Cohort and feature queries over a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from renewcast.features import (
    behaviour,
    cohorts,
    coverage,
    hindsight,
    point_in_time,
    scoring,
    training,
)
from renewcast.features import order_facts as facts
from renewcast.settings import QUERY_DATES, RunDates
from renewcast.sources.tables import Tables


def subscription_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's billing periods in sequence, with successors, durations and type."""
    return cohorts.subscription_timeline(Tables.from_parquet(spark, folder))


def churn_labels(
    spark: SparkSession, folder: str, dates: RunDates = QUERY_DATES
) -> DataFrame:
    """Label each paid, non-promotional main-plan period as cancelled, renewed or lapsed."""
    return cohorts.churn_labels(Tables.from_parquet(spark, folder), dates.today)


def training_cohort(
    spark: SparkSession, folder: str, dates: RunDates = QUERY_DATES
) -> DataFrame:
    """Return labelled subscriptions in the training window, excluding lapsed and paused ones."""
    cohort = cohorts.training_cohort(Tables.from_parquet(spark, folder), dates)
    return cohort.select(*cohorts.COHORT_COLUMNS, cohorts.LABEL)


def scoring_cohort(
    spark: SparkSession, folder: str, dates: RunDates = QUERY_DATES
) -> DataFrame:
    """Return the labelled main-plan subscriptions that are active on the run date."""
    cohort = cohorts.scoring_cohort(
        Tables.from_parquet(spark, folder), dates.as_of, dates.today
    )
    return cohort.select(*cohorts.COHORT_COLUMNS, cohorts.LABEL)


def label_counts(
    spark: SparkSession, folder: str, dates: RunDates = QUERY_DATES
) -> DataFrame:
    """Return the class balance of cancelled and renewed subscriptions in the training window."""
    return cohorts.label_counts(Tables.from_parquet(spark, folder), dates)


def training_funnel(
    spark: SparkSession, folder: str, dates: RunDates = QUERY_DATES
) -> DataFrame:
    """Count the subscriptions removed by each training filter."""
    return coverage.training_funnel(Tables.from_parquet(spark, folder), dates)


def scoring_exclusions(
    spark: SparkSession, folder: str, dates: RunDates = QUERY_DATES
) -> DataFrame:
    """Show whether each active subscription is in the risk report, with any exclusion reason."""
    return coverage.scoring_exclusions(Tables.from_parquet(spark, folder), dates.as_of)


def top_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's highest-status history row and its delivery offset."""
    return facts.top_status_history(Tables.from_parquet(spark, folder).histories)


def order_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per order with its savings, issues, ratings and punctuality."""
    return facts.order_facts(Tables.from_parquet(spark, folder))


def daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Count cancellations, declines and orders with issues per subscription and delivery date."""
    return behaviour.daily_activity(Tables.from_parquet(spark, folder))


def activity_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Count each subscription's orders and its dates with cancellations, declines or issues."""
    return behaviour.activity_totals(Tables.from_parquet(spark, folder))


def net_saving(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each subscription's savings net of its fee."""
    return behaviour.net_saving(Tables.from_parquet(spark, folder))


def order_saving_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each delivered order's savings alongside its subscription's total."""
    return behaviour.order_saving_totals(Tables.from_parquet(spark, folder))


def average_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each subscription's mean rating, imputing unrated ones with the mean of the rest."""
    return behaviour.average_rating(Tables.from_parquet(spark, folder))


def filled_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return a rating for every order, imputing missing ones with the subscription's mean."""
    return behaviour.filled_ratings(Tables.from_parquet(spark, folder))


def late_rate_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all subscriptions by their share of deliveries outside the on-time tolerance."""
    return behaviour.late_rate_ranking(Tables.from_parquet(spark, folder))


def last_order_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outcome of each subscription's last order and the days of inactivity after it."""
    return behaviour.last_order_features(Tables.from_parquet(spark, folder))


def training_features_unweighted(
    spark: SparkSession, folder: str, dates: RunDates = QUERY_DATES
) -> DataFrame:
    """Compute the training features with every order counted once."""
    return training.training_features_unweighted(
        Tables.from_parquet(spark, folder), dates
    )


def point_in_time_features(
    spark: SparkSession, folder: str, dates: RunDates = QUERY_DATES
) -> DataFrame:
    """Compute training features from the data available ten days before each period ended."""
    return point_in_time.point_in_time_features(
        Tables.from_parquet(spark, folder), dates
    )


def type_leakage(
    spark: SparkSession, folder: str, dates: RunDates = QUERY_DATES
) -> DataFrame:
    """Count training subscriptions that are 'new' only due to leakage, with their cancel rate."""
    return hindsight.type_leakage(Tables.from_parquet(spark, folder), dates)


def feedback_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the lag in days from the delivery date to the arrival of ratings and issues."""
    return hindsight.feedback_lag(Tables.from_parquet(spark, folder))


def scoring_features(
    spark: SparkSession, folder: str, dates: RunDates = QUERY_DATES
) -> DataFrame:
    """Compute the 17 features for every active subscription as of the run date."""
    tables = Tables.from_parquet(spark, folder)
    features = scoring.scoring_features(tables, dates.as_of, dates.today)
    return features.select(*scoring.SCORING_COLUMNS)
