"""Order-level facts aggregated from order details, issues, ratings and status history.

Each child table is aggregated to one row per order before it is joined. Joins therefore never fan
out, and an order with millions of child rows is pre-aggregated on the map side. Child rows are
deduplicated by value, using null-safe equality and exact string comparison.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewcast.functions.numbers import (
    ColumnOrName,
    to_column,
    from_cents,
    null_as_zero,
    to_cents,
)
from renewcast.functions.orders import (
    delivery_offset,
    is_delivered,
    is_off_time,
    valid_rating,
)
from renewcast.functions.rows import nulls_last_sort_keys
from renewcast.operators.skew import HotKeys, join_parent
from renewcast.sources.tables import PERIOD_ID, Tables

ORDER_FACT_COLUMNS = (
    "order_id",
    PERIOD_ID,
    "schedule_on",
    "status",
    "detail_rows",
    "order_saving",
    "issue_rows",
    "issue_id",
    "rating_rows",
    "valid_ratings",
    "rating_sum",
    "low_rating",
    "diff",
    "otif",
)


def join_orders_to_periods(
    orders: DataFrame,
    periods: DataFrame,
    hot_keys: HotKeys,
    until: ColumnOrName = "end_date",
) -> DataFrame:
    """Join orders to ``periods``, keeping those scheduled from the period start through ``until``.

    Add order facts before calling this. The join co-locates each period's orders, so downstream
    aggregations can combine them locally instead of shuffling every order again.
    """
    joined = join_parent(orders, periods, hot_keys, spread_by=["order_id"])
    return joined.filter(
        F.col("schedule_on").between(F.col("start_date"), to_column(until))
    )


def filter_orders_in_period(orders: DataFrame, tables: Tables) -> DataFrame:
    """Keep orders scheduled within the subscription period they reference, whatever its type."""
    return join_orders_to_periods(orders, tables.periods, tables.busy_periods)


def top_status_agg() -> Column:
    """Return an aggregate selecting the history row with the highest status code.

    This is not necessarily the latest row. Ties are broken by the earliest ``created_at``, then
    the earliest ``expected_time``, with nulls last.
    """
    descending_status = F.bitwise_not("status").alias("descending_status")
    return F.min(
        F.struct(
            F.isnull("status").alias("no_status"),
            descending_status,
            *nulls_last_sort_keys("created_at", "expected_time"),
        )
    )


def top_status_columns(top_status: Column) -> list[Column]:
    """Unpack the struct returned by :func:`top_status_agg` into columns."""
    return [
        F.bitwise_not(top_status["descending_status"]).alias("history_status"),
        top_status["expected_time"].alias("expected_time"),
        top_status["created_at"].alias("created_at"),
    ]


def top_status_history(histories: DataFrame) -> DataFrame:
    """Return each order's highest-status history row, with ``diff`` as minutes early."""
    return (
        histories.groupBy("order_id")
        .agg(top_status_agg().alias("top"))
        .select("order_id", *top_status_columns(F.col("top")))
        .withColumn("diff", delivery_offset())
    )


def with_savings(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Add ``detail_rows``, ``order_saving`` (also as ``saving_cents``) and the min detail row."""
    detail_stats = (
        details.select("order_id", "user_delivery_time", "total_saving")
        .distinct()
        .groupBy("order_id")
        .agg(
            F.count("*").alias("detail_rows"),
            F.sum(to_cents("total_saving")).alias("saving_cents"),
            F.min(
                F.struct(*nulls_last_sort_keys("user_delivery_time", "total_saving"))
            ).alias("first_detail"),
        )
    )
    return (
        orders.join(detail_stats, "order_id", "left")
        .fillna(0, ["detail_rows", "saving_cents"])
        .withColumn("order_saving", from_cents("saving_cents"))
    )


def with_issues(orders: DataFrame, issues: DataFrame) -> DataFrame:
    """Add ``issue_rows``, which also counts a null issue ID, and the minimum ``issue_id``."""
    issue_stats = (
        issues.select("order_id", "issue_id")
        .distinct()
        .groupBy("order_id")
        .agg(F.count("*").alias("issue_rows"), F.min("issue_id").alias("issue_id"))
    )
    return orders.join(issue_stats, "order_id", "left").fillna(0, ["issue_rows"])


def with_ratings(orders: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add ``rating_rows`` (valid or not) and the count, sum and minimum of the valid ratings."""
    valid_rating_col = valid_rating()
    rating_stats = (
        ratings.select("order_id", "rating")
        .distinct()
        .groupBy("order_id")
        .agg(
            F.count("*").alias("rating_rows"),
            F.count(valid_rating_col).alias("valid_ratings"),
            F.sum(valid_rating_col).alias("rating_sum"),
            F.min(valid_rating_col).alias("low_rating"),
        )
    )
    return orders.join(rating_stats, "order_id", "left").withColumns(
        {
            name: null_as_zero(name)
            for name in ("rating_rows", "valid_ratings", "rating_sum")
        }
    )


def with_punctuality(orders: DataFrame, histories: DataFrame) -> DataFrame:
    """Add the highest-status history row, its offset ``top_diff``, ``diff`` and ``otif``.

    ``diff`` is set only for delivered orders. ``otif`` ("on time in full") is false only for a
    delivery known to be outside the tolerance.
    """
    top_statuses = top_status_history(histories).withColumnRenamed("diff", "top_diff")
    diff = F.when(is_delivered("history_status"), F.col("top_diff"))
    return orders.join(top_statuses, "order_id", "left").withColumns(
        {"diff": diff, "otif": ~is_off_time(diff)}
    )


def with_all_facts(orders: DataFrame, tables: Tables) -> DataFrame:
    """Add facts from all four child tables. The joins share one partitioning on ``order_id``."""
    return (
        orders.transform(with_issues, tables.issues)
        .transform(with_ratings, tables.ratings)
        .transform(with_savings, tables.details)
        .transform(with_punctuality, tables.histories)
    )


def order_facts(tables: Tables) -> DataFrame:
    """Return savings, issues, ratings and punctuality per order, with or without a subscription."""
    return with_all_facts(tables.orders, tables).select(*ORDER_FACT_COLUMNS)
