"""Churn reports: cancellation timing and breakdowns by plan, promotion, trial and experience."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from renewcast.features import cohorts, measures
from renewcast.features.cohorts import CANCEL, LABEL, LAPSED, RENEW, has_label
from renewcast.features.order_facts import (
    join_orders_to_periods,
    with_issues,
    with_punctuality,
)
from renewcast.features.training import last_training_orders
from renewcast.functions.numbers import null_as_false, to_money, safe_divide
from renewcast.functions.times import days_apart, truncate_to_month, add_days
from renewcast.operators.sequences import Lead, Sequences
from renewcast.operators.skew import find_hot_keys, join_children, join_parent
from renewcast.runtime import materialize
from renewcast.settings import LAPSE_DAYS, WARNING_DAYS, RunDates
from renewcast.sources.tables import PERIOD_ID, Tables

EXPERIENCE_DIMENSIONS = ("subscription_type", *measures.LAST_ORDER_FLAGS)


def monthly_churn(tables: Tables, today: datetime) -> DataFrame:
    """Aggregate outcomes and lost fees of labelled periods by start month and plan.

    Lapses count toward ``lost_fees`` but are excluded from ``churn_rate``. ``previous_rate`` is the
    churn rate of the immediately preceding calendar month.
    """
    monthly_outcomes = (
        cohorts.churn_labels(tables, today)
        .filter(F.isnotnull("start_date"))
        .groupBy(
            truncate_to_month("start_date").alias("start_month"), "subscription_id"
        )
        .agg(
            F.count_if(has_label(CANCEL)).alias("cancelled"),
            F.count_if(has_label(RENEW)).alias("renewed"),
            F.count_if(has_label(LAPSED)).alias("lapsed"),
            to_money(F.sum(F.when(~has_label(RENEW), F.col("fee")))).alias("lost_fees"),
        )
    )
    churn_rate = safe_divide("cancelled", F.col("cancelled") + F.col("renewed"))
    plan_window = Window.partitionBy("subscription_id").orderBy("start_month")
    is_consecutive = F.lag("start_month").over(plan_window) == F.add_months(
        "start_month", -1
    )
    return monthly_outcomes.select(
        "start_month",
        "subscription_id",
        "cancelled",
        "renewed",
        "lapsed",
        churn_rate.alias("churn_rate"),
        F.when(is_consecutive, F.lag(churn_rate).over(plan_window)).alias(
            "previous_rate"
        ),
        "lost_fees",
    )


def cancel_timing(tables: Tables) -> DataFrame:
    """Count paid-period cancellations by plan and whole days between start and cancellation.

    ``before_warning`` counts cancellations more than ``WARNING_DAYS`` before the period's end,
    which is too early for a churn warning to help.
    """
    cancelled_at = F.col("cancelled_at")
    daily_counts = (
        tables.periods.filter(cohorts.is_paid())
        .dropna(subset=["subscription_id", "start_date", "cancelled_at"])
        .groupBy(
            "subscription_id",
            days_apart("start_date", cancelled_at).alias("canceldays"),
        )
        .agg(
            F.count("*").alias("cancellations"),
            F.count_if(cancelled_at < F.col("start_date")).alias("before_start"),
            F.count_if(cancelled_at < add_days("end_date", -WARNING_DAYS)).alias(
                "before_warning"
            ),
        )
    )
    plan_window = Window.partitionBy("subscription_id")
    running_total = F.sum("cancellations").over(plan_window.orderBy("canceldays"))
    return daily_counts.withColumn(
        "cumulative_share",
        safe_divide(running_total, F.sum("cancellations").over(plan_window)),
    )


def trial_conversion(tables: Tables, today: datetime) -> DataFrame:
    """Compute monthly conversion rates for users whose first trial is past its renewal window.

    A trial converts if a paid period starts during it or less than 11 days after it.
    """
    first_trials = (
        tables.periods.filter((F.col("is_trial") == 1) & cohorts.has_valid_dates())
        .groupBy("user_id")
        .agg(F.min(F.struct("start_date", PERIOD_ID, "end_date")).alias("trial"))
        .filter(cohorts.is_past_renewal_window(today, end="trial.end_date"))
    )
    paid_start = F.col("start_date")
    conversions = join_parent(
        tables.periods.filter(cohorts.is_paid()),
        first_trials,
        tables.busy_users,
        spread_by=[PERIOD_ID],
    ).filter(
        (paid_start >= F.col("trial.start_date"))
        & (paid_start < add_days("trial.end_date", LAPSE_DAYS))
    )
    trial_month = truncate_to_month("trial.start_date").alias("trial_month")
    trial_counts = first_trials.groupBy(trial_month).agg(
        F.count("*").alias("trial_users")
    )
    conversion_counts = conversions.groupBy(trial_month).agg(
        F.count_distinct("user_id").alias("converted_users")
    )
    return (
        trial_counts.join(conversion_counts, "trial_month", "left")
        .fillna(0)
        .withColumn("conversion_rate", safe_divide("converted_users", "trial_users"))
    )


def closed_periods(tables: Tables, today: datetime) -> DataFrame:
    """Return paid periods that are past their renewal window.

    ``continued`` is true if the user's next paid period started before that window closed.
    """
    is_continued = null_as_false(F.col("next_start") < add_days("end_date", LAPSE_DAYS))
    return (
        Sequences.by_key(cohorts.get_paid_periods(tables), tables.busy_users)
        .scan(cohorts.start_date_ordering(), next_start=Lead("start_date"))
        .rows()
        .filter(cohorts.is_past_renewal_window(today))
        .withColumn("continued", is_continued)
    )


def promo_renewal(tables: Tables, today: datetime) -> DataFrame:
    """Compare each promotion's renewal rate on closed paid periods with the full-price baseline."""
    renewal_rates = materialize(
        closed_periods(tables, today)
        .groupBy("promo_id")
        .agg(
            F.count("*").alias("period_count"),
            F.count("cancelled_at").alias("cancelled_periods"),
            F.count_if("continued").alias("continued_periods"),
        )
        .withColumn("renewal_rate", safe_divide("continued_periods", "period_count"))
    )
    baseline_rate = (
        renewal_rates.filter(cohorts.is_unpromoted()).select("renewal_rate").scalar()
    )
    return renewal_rates.filter(~cohorts.is_unpromoted()).withColumn(
        "baseline_rate", baseline_rate
    )


def churn_by_experience(tables: Tables, dates: RunDates) -> DataFrame:
    """Compute the cancellation rate by subscription type and last-order flags, with all subtotals.

    ``all`` marks a rolled-up dimension. ``lift`` is the ratio to the overall cancellation rate.
    """
    tables = cohorts.filter_tables_for_training(tables, dates)
    # The cube expands each input row 16 times, so pre-aggregate to the 16 finest-grain groups.
    base_counts = materialize(
        last_training_orders(tables, dates)
        .transform(with_issues, tables.issues)
        .transform(with_punctuality, tables.histories)
        .withColumns(measures.last_order_flags())
        .groupBy(*EXPERIENCE_DIMENSIONS)
        .agg(
            F.count("*").alias("periods"),
            F.count_if(has_label(CANCEL)).alias("cancels"),
        )
    )
    cancel_rate = safe_divide(F.sum("cancels"), F.sum("periods"))
    return (
        base_counts.cube(*EXPERIENCE_DIMENSIONS)
        .agg(
            F.sum("periods").alias("subscription_count"),
            F.sum("cancels").alias("cancelled"),
            cancel_rate.alias("cancel_rate"),
        )
        .withColumns(
            {
                name: F.coalesce(F.col(name).cast("string"), F.lit("all"))
                for name in EXPERIENCE_DIMENSIONS
            }
        )
        .withColumn(
            "lift", safe_divide("cancel_rate", base_counts.agg(cancel_rate).scalar())
        )
    )


def issue_impact(tables: Tables, dates: RunDates) -> DataFrame:
    """Compare cancellation rates of training subscriptions with and without each issue type."""
    tables = cohorts.filter_tables_for_training(tables, dates)
    order_issues = tables.issues.select("order_id", "issue_id").dropna()
    hot_keys = find_hot_keys(order_issues, "order_id", distinct=True)
    orders = join_children(
        tables.orders, order_issues.distinct(), hot_keys, spread_by=["issue_id"]
    )
    period_issue_counts = materialize(
        join_orders_to_periods(
            orders, cohorts.training_cohort(tables, dates), tables.busy_periods
        )
        .groupBy(PERIOD_ID, LABEL, "issue_id")
        .count()
    )
    outcome_aggs = [
        F.count("*").alias("subscription_count"),
        F.count_if(has_label(CANCEL)).alias("cancelled"),
    ]
    totals = (
        period_issue_counts.select(PERIOD_ID, LABEL)
        .distinct()
        .agg(F.struct(*outcome_aggs))
        .scalar()
    )
    return (
        period_issue_counts.filter(F.isnotnull("issue_id"))
        .groupBy("issue_id")
        .agg(F.sum("count").alias("order_count"), *outcome_aggs)
        .withColumns(
            {
                "cancel_rate": safe_divide("cancelled", "subscription_count"),
                "others_cancel_rate": safe_divide(
                    totals["cancelled"] - F.col("cancelled"),
                    totals["subscription_count"] - F.col("subscription_count"),
                ),
            }
        )
    )
