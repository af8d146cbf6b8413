"""Service-quality reports: punctuality, status transitions, payment declines and ordering users."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from renewcast.features.behaviour import filter_delivery_log
from renewcast.features.order_facts import (
    filter_orders_in_period,
    top_status_history,
    with_issues,
    with_ratings,
)
from renewcast.functions.numbers import null_as_false, safe_divide
from renewcast.functions.orders import (
    is_declined,
    is_delivered,
    is_received,
    is_too_early,
    is_too_late,
)
from renewcast.functions.times import minutes_between, truncate_to_month
from renewcast.operators.reshape import explode_records
from renewcast.operators.sequences import Lead, RunningSum, Sequences, GroupSum
from renewcast.operators.skew import find_hot_keys, join_parent
from renewcast.operators.statistics import exact_median
from renewcast.runtime import bounded_tasks, materialize
from renewcast.sources.tables import PERIOD_ID, Tables

DELAY_BUCKET_MINUTES = 5
OFFSET_QUANTILES = {"p01": 0.01, "p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# Bounds the quantile rank error at 1/2000 of the row count.
_QUANTILE_ACCURACY = 2_000
# 2**14 registers give a standard error below 1%.
_HLL_LG_CONFIG_K = 14


def get_timed_deliveries(tables: Tables) -> DataFrame:
    """Return orders whose highest logged status is a delivery with expected and actual times.

    Order ids that are missing from the orders table are included.
    """
    top_statuses = top_status_history(filter_delivery_log(tables))
    return top_statuses.filter(is_delivered("history_status") & F.isnotnull("diff"))


def delivery_punctuality(tables: Tables) -> DataFrame:
    """Report early, late and on-time deliveries per expected date, with a rolling 7-day rate."""
    daily_stats = (
        get_timed_deliveries(tables)
        .groupBy(F.to_date("expected_time").alias("delivery_date"))
        .agg(
            F.count("*").alias("deliveries"),
            F.count_if(is_too_early("diff")).alias("too_early"),
            F.count_if(is_too_late("diff")).alias("too_late"),
            F.avg(F.abs("diff")).alias("mean_abs_minutes"),
        )
    )
    on_time_count = F.col("deliveries") - F.col("too_early") - F.col("too_late")
    # An unpartitioned window is safe here because there is only one row per date.
    window_7d = Window.orderBy(F.unix_date("delivery_date")).rangeBetween(-6, 0)
    return daily_stats.select(
        "delivery_date",
        "deliveries",
        "too_early",
        "too_late",
        safe_divide(on_time_count, "deliveries").alias("on_time_rate"),
        "mean_abs_minutes",
        safe_divide(
            F.sum(on_time_count).over(window_7d), F.sum("deliveries").over(window_7d)
        ).alias("on_time_rate_7d"),
    )


def approx_offset_quantiles(tables: Tables) -> DataFrame:
    """Estimate monthly quantiles of the delivery offset in minutes; positive means early."""
    quantiles = F.percentile_approx(
        "diff", list(OFFSET_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        get_timed_deliveries(tables)
        .groupBy(truncate_to_month("expected_time").alias("delivery_month"))
        .agg(F.count("*").alias("deliveries"), quantiles.alias("quantiles"))
        .withColumns(
            {name: F.col("quantiles")[i] for i, name in enumerate(OFFSET_QUANTILES)}
        )
        .drop("quantiles")
    )


def rating_by_delay(tables: Tables) -> DataFrame:
    """Aggregate ratings and issue rates by five-minute delay bucket; positive means late."""
    delay_bucket = F.floor(-F.col("diff") / DELAY_BUCKET_MINUTES) * DELAY_BUCKET_MINUTES
    return (
        get_timed_deliveries(tables)
        .join(tables.orders.select("order_id"), "order_id")
        .transform(with_issues, tables.issues)
        .transform(with_ratings, tables.ratings)
        .groupBy(delay_bucket.alias("delay_from"))
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(F.col("valid_ratings") > 0).alias("rated_orders"),
            safe_divide(F.sum("rating_sum"), F.sum("valid_ratings")).alias(
                "mean_rating"
            ),
            safe_divide(F.count("issue_id"), F.count("*")).alias("issue_share"),
        )
    )


def status_transitions(tables: Tables) -> DataFrame:
    """Count order status transitions, with the exact median and maximum duration of each.

    History rows are deduplicated. Rows with the same timestamp are ordered by status.
    """
    with bounded_tasks(tables.spark, tables.histories.count()):
        return materialize(_compute_status_transitions(tables))


def _compute_status_transitions(tables: Tables) -> DataFrame:
    status_history = tables.histories.select(
        "order_id", "status", "created_at"
    ).dropna()
    transitions = materialize(
        Sequences.by_key(status_history, find_hot_keys(tables.histories, "order_id"))
        .distinct()
        .scan(
            ["created_at", "status"],
            to_status=Lead("status"),
            left_at=Lead("created_at"),
        )
        .rows()
        .filter(F.isnotnull("to_status"))
        .select(
            F.col("status").alias("from_status"),
            "to_status",
            "order_id",
            minutes_between("created_at", "left_at").alias("minutes"),
        )
    )
    group_cols = ["from_status", "to_status"]
    transition_stats = transitions.groupBy(*group_cols).agg(
        F.count("*").alias("transitions"),
        F.count_distinct("order_id").alias("order_count"),
        F.max("minutes").alias("max_minutes"),
    )
    return transition_stats.join(
        exact_median(transitions, group_cols, "minutes"), group_cols
    ).select(
        *group_cols,
        "transitions",
        "order_count",
        F.col("median").alias("median_minutes"),
        "max_minutes",
    )


def payment_decline_streaks(tables: Tables) -> DataFrame:
    """Find streaks of two or more consecutive declined orders across a user's subscriptions.

    ``recovered`` is true if the user received an order at any time after the streak.
    """
    period_users = tables.periods.select(PERIOD_ID, "user_id")
    dated_orders = tables.orders.filter(F.isnotnull("schedule_on"))
    orders = materialize(
        join_parent(
            dated_orders, period_users, tables.busy_periods, spread_by=["order_id"]
        ).drop(PERIOD_ID)
    )
    received_flag = is_received().cast("long")
    return (
        Sequences.by_key(orders, find_hot_keys(orders, "user_id"))
        .scan(
            ["schedule_on", "order_id"],
            other_orders=RunningSum((~null_as_false(is_declined())).cast("long")),
            meals_so_far=RunningSum(received_flag),
            meals=GroupSum(received_flag),
        )
        .rows()
        .filter(is_declined())
        .groupBy("user_id", "other_orders")
        .agg(
            F.min(F.struct("schedule_on", "order_id")).alias("first"),
            F.count("*").alias("declined_orders"),
            F.max("schedule_on").alias("last_declined"),
            F.bool_or(F.col("meals") > F.col("meals_so_far")).alias("recovered"),
        )
        .filter("declined_orders >= 2")
        .select(
            F.col("first.order_id").alias("first_order_id"),
            "user_id",
            "declined_orders",
            F.col("first.schedule_on").alias("first_declined"),
            "last_declined",
            "recovered",
        )
    )


def approx_ordering_users(tables: Tables) -> DataFrame:
    """Count received orders and estimate their distinct users by month, quarter, year and overall.

    One HyperLogLog sketch is built per month, and coarser grains merge the monthly sketches.
    """
    monthly_sketches = (
        filter_orders_in_period(tables.orders.filter(is_received()), tables)
        .groupBy(truncate_to_month("schedule_on").alias("month"))
        .agg(
            F.count("*").alias("orders"),
            F.hll_sketch_agg("user_id", _HLL_LG_CONFIG_K).alias("users"),
        )
    )
    year = F.year("month")
    labels_by_grain = {
        "month": F.format_string("%04d-%02d", year, F.month("month")),
        "quarter": F.format_string("%04d-Q%d", year, F.quarter("month")),
        "year": F.format_string("%04d", year),
        "all": "all",
    }
    exploded_labels = explode_records(
        {"grain": grain, "span_label": label}
        for grain, label in labels_by_grain.items()
    )
    return (
        monthly_sketches.select(exploded_labels, "orders", "users")
        .groupBy("grain", "span_label")
        .agg(
            F.sum("orders").alias("order_count"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
        )
    )
