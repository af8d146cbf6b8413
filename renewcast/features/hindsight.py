"""Measure data leakage: information in the training features that live scoring doesn't have."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from renewcast.features import cohorts
from renewcast.functions.numbers import safe_divide
from renewcast.functions.orders import valid_rating
from renewcast.operators.reshape import union_all
from renewcast.settings import TRAINING_RULES, RunDates
from renewcast.sources.tables import Tables


def type_leakage(tables: Tables, dates: RunDates) -> DataFrame:
    """Return the training cohort's size and cancellation rate by subscription type ``basis``.

    A ``first_period`` is known to be new when it starts. A period ``before_long_gap`` is new only
    because of when the user returned, which leaks the label. The more its rate differs from that
    of the ``continuing`` periods, the more held-out accuracy overstates the model's performance.
    """
    basis = (
        F.when(F.col("position") == 1, "first_period")
        .when(
            F.col("subscription_type") == cohorts.NEW_SUBSCRIPTION_TYPE,
            "before_long_gap",
        )
        .otherwise("continuing")
    )
    return (
        cohorts.build_labelled_periods(tables, dates.today, TRAINING_RULES)
        .filter(cohorts.is_in_training_cohort(dates))
        .groupBy(basis.alias("basis"), "subscription_type")
        .agg(
            F.count("*").alias("subscription_count"),
            F.count_if(cohorts.has_label(cohorts.CANCEL)).alias("cancelled"),
        )
        .withColumn("cancel_rate", safe_divide("cancelled", "subscription_count"))
    )


def feedback_lag(tables: Tables) -> DataFrame:
    """Count orders by the calendar days from their delivery date to their first rating or issue.

    Training uses all feedback, but scoring only what has arrived so far. ``cumulative_share`` shows
    how complete the feedback is for an order of that age. Orders and feedback without a timestamp
    are excluded, as are "not rated" ratings and issues with a null ``issue_id``.
    """
    feedback_by_kind = {
        "rating": tables.ratings.filter(F.isnotnull(valid_rating())),
        "issue": tables.issues.filter(F.isnotnull("issue_id")),
    }
    feedback = union_all(
        df.select(F.lit(kind).alias("kind"), "order_id", "created_at")
        for kind, df in feedback_by_kind.items()
    )
    lag_counts = (
        feedback.groupBy("kind", "order_id")
        .agg(F.min("created_at").alias("first_given"))
        .join(tables.orders, "order_id")
        .select("kind", F.datediff("first_given", "schedule_on").alias("lag_days"))
        .dropna()
        .groupBy("kind", "lag_days")
        .agg(F.count("*").alias("order_count"))
    )
    # Window partitions stay small: each holds one row per distinct lag.
    kind_window = Window.partitionBy("kind")
    cumulative_count = F.sum("order_count").over(kind_window.orderBy("lag_days"))
    return lag_counts.withColumn(
        "cumulative_share",
        safe_divide(cumulative_count, F.sum("order_count").over(kind_window)),
    )
