"""Expressions for aggregating orders into subscription-level measures.

Each measure is defined as a per-order amount. Feature tables, individual reports and streaming
counters all sum the same expressions, which keeps their results consistent.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewcast.functions.numbers import ColumnOrName, null_as_false, safe_divide
from renewcast.functions.orders import (
    is_cancelled,
    is_declined,
    is_delivered,
    is_off_time,
    is_received,
)
from renewcast.functions.times import floor_days
from renewcast.runtime import materialize

Amounts = Mapping[str, Column]

# Maps each distinct delivery time count to the order count that must be positive for that time.
DISTINCT_TIME_COUNTS = {
    "order_cancel": "total_cancel",
    "payment_fail": "payment_declined_orders",
    "issue_count": "total_order_issues",
}
LAST_ORDER_FLAGS = ("last_failed_order", "last_order_OTIF", "last_order_issue")


def amount_if(condition: Column, weight: Column | int = 1) -> Column:
    return F.when(condition, weight).otherwise(0)


def at_least_one(count_col: str) -> Column:
    return F.greatest(count_col, F.lit(1))


def status_amounts(weight: Column | int = 1) -> Amounts:
    return {
        "order_count": F.lit(1),
        "delivered_orders": amount_if(is_received(), weight),
        "total_cancel": amount_if(is_cancelled(), weight),
        "payment_declined_orders": amount_if(is_declined(), weight),
    }


def activity_amounts_with_issues(weight: Column | int = 1) -> Amounts:
    """Return the status amounts plus an issue amount; multiple issues on an order count once."""
    issue_amount = amount_if(F.isnotnull("issue_id"), weight)
    return {**status_amounts(weight), "total_order_issues": issue_amount}


def rating_amounts(weight: Column | int = 1) -> Amounts:
    return {
        "rating_total": F.col("rating_sum") * weight,
        "rating_count": F.col("valid_ratings") * weight,
    }


def sum_amounts(amounts: Amounts) -> list[Column]:
    return [F.sum(amount).alias(name) for name, amount in amounts.items()]


def aggregate_with_distinct_times(
    orders: DataFrame, keys: Sequence[str], amounts: Amounts, **max_columns: Column
) -> DataFrame:
    """Sum ``amounts`` and count distinct delivery times with a cancellation, decline or issue.

    ``amounts`` must include the activity amounts. Three distinct counts in one aggregation would
    expand every order into four rows. Grouping first by delivery time, for problem orders only,
    yields all three counts and pre-aggregates the remaining orders in the same step.
    """
    has_problem = (
        F.greatest(*[amounts[count_col] for count_col in DISTINCT_TIME_COUNTS.values()])
        > 0
    )
    return (
        orders.groupBy(*keys, F.when(has_problem, F.col("schedule_on")))
        .agg(
            *sum_amounts(amounts),
            *[F.max(value).alias(name) for name, value in max_columns.items()],
        )
        .groupBy(*keys)
        .agg(
            *[F.sum(name).alias(name) for name in amounts],
            *[
                F.count_if(F.col(count_col) > 0).alias(name)
                for name, count_col in DISTINCT_TIME_COUNTS.items()
            ],
            *[F.max(name).alias(name) for name in max_columns],
        )
    )


def last_order_flags() -> dict[str, Column]:
    """Return the three outcome flags used as features for a subscription's last order.

    Unlike the late rate, these flags treat an order without an expected time as not on time, and
    use the delivery offset regardless of the order's highest status.
    """
    return {
        "last_failed_order": ~null_as_false(is_delivered("history_status")),
        "last_order_OTIF": F.isnotnull("expected_time") & ~is_off_time("top_diff"),
        "last_order_issue": F.isnotnull("issue_id"),
    }


def last_order_struct() -> Column:
    """Build a struct of order facts that sorts by date, then ID, so ``max`` is the last order."""
    facts = {**last_order_flags(), **rating_amounts(weight=at_least_one("issue_rows"))}
    fields = [value.alias(name) for name, value in facts.items()]
    return F.struct("schedule_on", "order_id", "low_rating", *fields)


def last_order_columns(silent_until: ColumnOrName) -> dict[str, Column]:
    """Return the features derived from the ``last_order`` column, excluding its rating."""
    flags = {name: F.col("last_order")[name] for name in LAST_ORDER_FLAGS}
    return {
        "no_order_days": floor_days("last_order.schedule_on", silent_until),
        **flags,
    }


def subscription_mean_rating() -> Column:
    """Compute a subscription's mean rating from its summed rating amounts, or null if unrated."""
    return safe_divide("rating_total", "rating_count")


def average_rating_imputation() -> tuple[Column, Column]:
    """Impute unrated subscriptions with the unweighted mean of the rated subscriptions' means."""
    return subscription_mean_rating(), F.avg(subscription_mean_rating())


def last_rating_imputation() -> tuple[Column, Column]:
    """Impute unrated last orders with the mean of all last-order ratings, weighted by issues."""
    weighted_mean = safe_divide(
        F.sum("last_order.rating_total"), F.sum("last_order.rating_count")
    )
    return F.col("last_order.low_rating"), weighted_mean


def with_imputed_columns(
    df: DataFrame, per_day: str | None = None, **imputations: tuple[Column, Column]
) -> DataFrame:
    """Add a column for each ``(value, aggregate)`` pair, filling null values with the aggregate.

    The aggregate is computed over all rows, or separately for each day in the ``per_day`` column.
    The caller's date range bounds the number of days, and therefore the broadcast size.
    """
    df = materialize(df)
    means = F.struct(
        *[mean.alias(name) for name, (_, mean) in imputations.items()]
    ).alias("_means")
    if per_day:
        df = df.join(F.broadcast(df.groupBy(per_day).agg(means)), per_day)
    else:
        df = df.withColumn("_means", df.agg(means).scalar())
    imputed_columns = {
        name: F.coalesce(value, f"_means.{name}")
        for name, (value, _) in imputations.items()
    }
    return df.withColumns(imputed_columns).drop("_means")
