"""Data-quality checks for snapshot problems that would silently distort the features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewcast.functions.numbers import null_as_zero
from renewcast.operators.intervals import find_latest_covering_interval
from renewcast.operators.reshape import union_all
from renewcast.operators.skew import find_hot_keys, join_parent
from renewcast.runtime import materialize
from renewcast.sources.schemas import SOURCE_TABLES
from renewcast.sources.tables import PERIOD_ID, Tables

# Maps each child table to its foreign key column and the parent table whose ``id`` it references.
FOREIGN_KEYS = {
    "user_subscriptions": ("subscription_id", "subscriptions"),
    "meal_orders": (PERIOD_ID, "user_subscriptions"),
    "order_details": ("order_id", "meal_orders"),
    "order_issue": ("order_id", "meal_orders"),
    "meal_ratings": ("order_id", "meal_orders"),
    "order_histories": ("order_id", "meal_orders"),
}


def subscription_preview(tables: Tables, num_rows: int = 5) -> DataFrame:
    """Return the subscriptions with the lowest ids as a preview of the snapshot."""
    return tables["user_subscriptions"].orderBy("id").limit(num_rows)


def source_audit(tables: Tables) -> DataFrame:
    """Audit each table for duplicates, null and orphaned foreign keys, unused parents and skew."""
    return union_all(
        _audit_single_table(tables, table_name) for table_name in SOURCE_TABLES
    )


def _audit_single_table(tables: Tables, table_name: str) -> DataFrame:
    row_frequencies = tables[table_name].groupBy(*tables[table_name].columns).count()
    count_aggs = [
        F.sum("count").alias("rows"),
        F.sum(F.col("count") - 1).alias("repeats"),
    ]
    row_count = F.col("rows")
    has_key = F.isnotnull("key")
    has_parent = F.isnotnull("id")
    key_metrics = {
        "null_refs": F.sum(F.when(~has_key, row_count)),
        "orphan_refs": F.sum(F.when(has_key & ~has_parent, row_count)),
        "childless_parents": F.count_if(has_parent & ~has_key),
        "max_rows_per_ref": F.max(F.when(has_key, row_count)),
    }
    if table_name in FOREIGN_KEYS:
        foreign_key, parent_table = FOREIGN_KEYS[table_name]
        key_counts = row_frequencies.groupBy(F.col(foreign_key).alias("key")).agg(
            *count_aggs
        )
        counts = key_counts.join(
            tables[parent_table].select("id"), F.col("key") == F.col("id"), "full"
        )
        metric_cols = [
            null_as_zero(metric).alias(name) for name, metric in key_metrics.items()
        ]
    else:
        counts = row_frequencies.agg(*count_aggs)
        metric_cols = [F.lit(None).cast("long").alias(name) for name in key_metrics]
    return counts.agg(
        F.lit(table_name).alias("table_name"),
        null_as_zero(F.sum("rows")).alias("row_count"),
        null_as_zero(F.sum("repeats")).alias("repeated_rows"),
        *metric_cols,
    )


def status_mismatches(tables: Tables) -> DataFrame:
    """Find orders with no history, or whose status differs from the highest or latest logged."""
    history_summary = tables.histories.groupBy("order_id").agg(
        F.max("status").alias("history_status"),
        F.max(F.struct("created_at", "status"))["status"].alias("latest_status"),
        F.count("*").alias("history_rows"),
    )
    status_matches = F.equal_null("status", "history_status") & F.equal_null(
        "status", "latest_status"
    )
    return (
        tables.orders.select("order_id", "status")
        .join(history_summary, "order_id", "left")
        .filter(F.isnull("history_rows") | ~status_matches)
        .fillna(0, ["history_rows"])
    )


def find_unmatched_orders(tables: Tables) -> DataFrame:
    """Return the orders excluded from all features, with the reason for each.

    ``covering_id`` suggests a matching period: among the same user's periods that cover the order
    date, the one with the latest start, with ties broken by highest id.
    """
    periods = tables.periods.select(PERIOD_ID, "user_id", "start_date", "end_date")
    orders = tables.orders.select(
        "order_id", PERIOD_ID, F.col("schedule_on").alias("time")
    )
    order_time = F.col("time")
    reason = (
        F.when(F.isnull(PERIOD_ID), "no_subscription")
        .when(F.isnull("user_id"), "unknown_subscription")
        .when(
            order_time.isNull() | F.isnull("start_date") | F.isnull("end_date"),
            "missing_date",
        )
        .when(order_time < F.col("start_date"), "before_start")
        .when(order_time > F.col("end_date"), "after_end")
    )
    unmatched_orders = materialize(
        join_parent(
            orders, periods, find_hot_keys(orders, PERIOD_ID), ["order_id"], how="left"
        )
        .select(*orders.columns, "user_id", reason.alias("reason"))
        .filter(F.isnotnull("reason"))
    )
    candidate_periods = periods.toDF("id", "user_id", "start", "end")
    covering_periods = find_latest_covering_interval(
        unmatched_orders, candidate_periods, key="user_id"
    )
    hot_keys = find_hot_keys(unmatched_orders, "user_id", "time")
    return join_parent(
        unmatched_orders, covering_periods, hot_keys, ["order_id"], how="left"
    ).select(
        "order_id",
        PERIOD_ID,
        order_time.alias("schedule_on"),
        "reason",
        F.col("id").alias("covering_id"),
    )
