"""Point-in-time training features that use only data available at the churn warning cutoff."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewcast.features import measures
from renewcast.features.behaviour import filter_delivery_log
from renewcast.features.cohorts import (
    LABEL,
    filter_tables_for_training,
    training_cohort,
)
from renewcast.features.order_facts import join_orders_to_periods
from renewcast.functions.numbers import null_as_false, safe_divide
from renewcast.functions.orders import is_delivered, is_off_time, valid_rating
from renewcast.functions.rows import nulls_last_sort_keys
from renewcast.functions.times import floor_days, minutes_between, add_days
from renewcast.operators.skew import find_hot_keys, join_children
from renewcast.settings import WARNING_DAYS, RunDates
from renewcast.sources.tables import PERIOD_ID, Tables


def point_in_time_features(
    tables: Tables, dates: RunDates, warning_days: int = WARNING_DAYS
) -> DataFrame:
    """Compute training features as of each ``cutoff``, ``warning_days`` before the period ends.

    Includes orders scheduled through the cutoff, and only the issues, ratings and history rows
    created by then. Subscriptions that were already cancelled or had no orders yet are excluded.
    Unrated subscriptions keep a null rating.

    Although the cutoff varies by order, the child tables are still aggregated before the join:
    each fact carries the timestamp at which it first became true.
    """
    tables = filter_tables_for_training(tables, dates)
    cohort = (
        training_cohort(tables, dates)
        .withColumn("cutoff", add_days("end_date", -warning_days))
        .filter(~_is_known_at_cutoff("cancelled_at"))
        .select(PERIOD_ID, "start_date", "cutoff", LABEL)
    )
    orders = (
        join_orders_to_periods(
            tables.orders, cohort, tables.busy_periods, until="cutoff"
        )
        .transform(_with_ratings_at_cutoff, tables.ratings)
        .join(_get_first_issues(tables.issues), "order_id", "left")
        .join(_get_first_deliveries(filter_delivery_log(tables)), "order_id", "left")
    )
    is_off_time_at_cutoff = (
        _is_known_at_cutoff("delivery.created_at")
        & ~_is_known_at_cutoff("superseded_at")
        & is_off_time(minutes_between("delivery.created_at", "delivery.expected_time"))
    )
    return orders.groupBy(PERIOD_ID, "cutoff", LABEL).agg(
        *measures.sum_amounts(measures.status_amounts()),
        F.count_if(_is_known_at_cutoff("issue_at")).alias("total_order_issues"),
        safe_divide(F.sum("rating_sum"), F.sum("valid_ratings")).alias("avg_rating"),
        safe_divide(F.count_if(is_off_time_at_cutoff), F.count("*")).alias("otif_late"),
        floor_days(F.max("schedule_on"), "cutoff").alias("no_order_days"),
    )


def _is_known_at_cutoff(timestamp_col: str) -> Column:
    return null_as_false(F.col(timestamp_col) <= F.col("cutoff"))


def _with_ratings_at_cutoff(orders: DataFrame, ratings: DataFrame) -> DataFrame:
    earliest_ratings = (
        ratings.filter(valid_rating().isNotNull())
        .groupBy("order_id", "rating")
        .agg(F.min("created_at").alias("rated_at"))
    )
    hot_keys = find_hot_keys(
        ratings.select("order_id", "rating"), "order_id", distinct=True
    )
    rating = F.when(_is_known_at_cutoff("rated_at"), F.col("rating"))
    return (
        join_children(orders, earliest_ratings, hot_keys, spread_by=["rating"])
        .groupBy(*orders.columns)
        .agg(F.sum(rating).alias("rating_sum"), F.count(rating).alias("valid_ratings"))
    )


def _get_first_issues(issues: DataFrame) -> DataFrame:
    reported_issues = issues.filter(F.isnotnull("issue_id"))
    return reported_issues.groupBy("order_id").agg(
        F.min("created_at").alias("issue_at")
    )


def _get_first_deliveries(delivery_log: DataFrame) -> DataFrame:
    """Return each order's first delivery and the time a higher status superseded it, if any."""
    delivery = F.struct(*nulls_last_sort_keys("created_at", "expected_time"))
    return delivery_log.groupBy("order_id").agg(
        F.min(F.when(is_delivered(), delivery)).alias("delivery"),
        F.min(F.when(~is_delivered(), F.col("created_at"))).alias("superseded_at"),
    )
