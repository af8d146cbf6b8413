"""Retention, revenue, service and data-quality queries over a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from renewcast.analytics import churn, memberships, quality, revenue, service, uplift
from renewcast.settings import QUERY_DATES, RunDates
from renewcast.sources.tables import Tables


def membership_spells(
    spark: SparkSession, folder: str, dates: RunDates = QUERY_DATES
) -> DataFrame:
    """Merge each user's paid periods into continuous membership spells."""
    return memberships.membership_spells(
        Tables.from_parquet(spark, folder), dates.today
    )


def survival_curve(
    spark: SparkSession, folder: str, dates: RunDates = QUERY_DATES
) -> DataFrame:
    """Compute survival curves for first and repeat memberships, censoring ongoing ones."""
    return memberships.survival_curve(Tables.from_parquet(spark, folder), dates.today)


def cohort_retention(
    spark: SparkSession, folder: str, dates: RunDates = QUERY_DATES
) -> DataFrame:
    """Compute monthly retention for each monthly cohort of new paying users."""
    return memberships.cohort_retention(Tables.from_parquet(spark, folder), dates.today)


def active_subscriptions_daily(
    spark: SparkSession, folder: str, dates: RunDates = QUERY_DATES
) -> DataFrame:
    """Count active paid periods and distinct paying users for each calendar day."""
    return memberships.active_subscriptions_daily(
        Tables.from_parquet(spark, folder), dates.today
    )


def lapsed_subscribers(
    spark: SparkSession, folder: str, dates: RunDates = QUERY_DATES
) -> DataFrame:
    """Return users who stopped renewing without cancelling."""
    return memberships.lapsed_subscribers(
        Tables.from_parquet(spark, folder), dates.today
    )


def monthly_churn(
    spark: SparkSession, folder: str, dates: RunDates = QUERY_DATES
) -> DataFrame:
    """Aggregate cancellations, lapses and lost fees by month and plan."""
    return churn.monthly_churn(Tables.from_parquet(spark, folder), dates.today)


def cancel_timing(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the distribution of days from period start to cancellation."""
    return churn.cancel_timing(Tables.from_parquet(spark, folder))


def trial_conversion(
    spark: SparkSession, folder: str, dates: RunDates = QUERY_DATES
) -> DataFrame:
    """Compute the trial-to-paid conversion rate by month."""
    return churn.trial_conversion(Tables.from_parquet(spark, folder), dates.today)


def promo_renewal(
    spark: SparkSession, folder: str, dates: RunDates = QUERY_DATES
) -> DataFrame:
    """Compare each promotion's renewal rate with the full-price baseline."""
    return churn.promo_renewal(Tables.from_parquet(spark, folder), dates.today)


def outreach_uplift(
    spark: SparkSession, folder: str, dates: RunDates = QUERY_DATES
) -> DataFrame:
    """Compare renewal rates of contacted and uncontacted flagged subscribers, by offer."""
    return uplift.outreach_uplift(Tables.from_parquet(spark, folder), dates.today)


def churn_by_experience(
    spark: SparkSession, folder: str, dates: RunDates = QUERY_DATES
) -> DataFrame:
    """Compute the cancellation rate by subscription type and last-order experience."""
    return churn.churn_by_experience(Tables.from_parquet(spark, folder), dates)


def issue_impact(
    spark: SparkSession, folder: str, dates: RunDates = QUERY_DATES
) -> DataFrame:
    """Compare cancellation rates with and without each type of order issue."""
    return churn.issue_impact(Tables.from_parquet(spark, folder), dates)


def lifetime_value(
    spark: SparkSession, folder: str, dates: RunDates = QUERY_DATES
) -> DataFrame:
    """Compute each user's total fees and savings to date, ranked by fees."""
    return revenue.lifetime_value(Tables.from_parquet(spark, folder), dates.today)


def fee_movements(
    spark: SparkSession, folder: str, dates: RunDates = QUERY_DATES
) -> DataFrame:
    """Break down monthly recurring fee changes into new, reactivated, upgrade, downgrade, lost."""
    return revenue.fee_movements(Tables.from_parquet(spark, folder), dates.today)


def expected_remaining_value(
    spark: SparkSession, folder: str, dates: RunDates = QUERY_DATES
) -> DataFrame:
    """Estimate a subscriber's expected future fees by plan and tenure."""
    return revenue.expected_remaining_value(
        Tables.from_parquet(spark, folder), dates.today
    )


def delivery_punctuality(spark: SparkSession, folder: str) -> DataFrame:
    """Report early, late and on-time deliveries per day, with a rolling 7-day on-time rate."""
    return service.delivery_punctuality(Tables.from_parquet(spark, folder))


def approx_offset_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and tail quantiles of the delivery offset per month."""
    return service.approx_offset_quantiles(Tables.from_parquet(spark, folder))


def rating_by_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate ratings and issue rates by delivery delay."""
    return service.rating_by_delay(Tables.from_parquet(spark, folder))


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the frequency and duration of each order status transition."""
    return service.status_transitions(Tables.from_parquet(spark, folder))


def payment_decline_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find streaks of declined payments and whether the user later received an order."""
    return service.payment_decline_streaks(Tables.from_parquet(spark, folder))


def approx_ordering_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct users who received orders per month, quarter and year."""
    return service.approx_ordering_users(Tables.from_parquet(spark, folder))


def subscription_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five subscriptions as a quick check of a new snapshot."""
    return quality.subscription_preview(Tables.from_parquet(spark, folder))


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit each table for duplicate rows, broken foreign keys and key skew."""
    return quality.source_audit(Tables.from_parquet(spark, folder))


def status_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders whose status is inconsistent with their status history."""
    return quality.status_mismatches(Tables.from_parquet(spark, folder))


def stray_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders excluded from all features, with a suggested matching period."""
    return quality.find_unmatched_orders(Tables.from_parquet(spark, folder))
