"""Labelled features of historical subscriptions for model training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewcast.features import measures
from renewcast.features.assembly import (
    FEATURES,
    TRAINING_COUNTING,
    UNWEIGHTED_COUNTING,
    OrderCountingPolicy,
    build_cohort_facts,
    aggregate_feature_totals,
    with_features,
)
from renewcast.features.cohorts import (
    LABEL,
    LAPSED,
    filter_tables_for_training,
    training_cohort,
)
from renewcast.features.order_facts import join_orders_to_periods, with_all_facts
from renewcast.functions.orders import is_delivered
from renewcast.functions.times import floor_days
from renewcast.operators.pruning import build_key_filter
from renewcast.runtime import bounded_tasks, materialize, run_concurrently
from renewcast.settings import RunDates
from renewcast.sources.tables import PERIOD_ID, Tables

TRAINING_COLUMNS = (PERIOD_ID, *FEATURES, LABEL)

_PERIOD_COLUMNS = (
    PERIOD_ID,
    "start_date",
    "end_date",
    "fee",
    "subscription_type",
    LABEL,
)


def training_features_with_dates(
    tables: Tables,
    dates: RunDates,
    counting_policy: OrderCountingPolicy = TRAINING_COUNTING,
) -> DataFrame:
    """Return :func:`training_features` plus each period's dates and the underlying totals."""
    with bounded_tasks(tables.spark, tables.order_count):
        facts = _build_cohort_facts(filter_tables_for_training(tables, dates), dates)
        return _with_training_features(
            aggregate_feature_totals(facts, _PERIOD_COLUMNS, counting_policy)
        )


def training_features(tables: Tables, dates: RunDates) -> DataFrame:
    """Return the 17 unrounded features and the label for each cohort subscription with a delivery.

    Includes orders from the period's start through its end, weighted by their child row counts.
    """
    return training_features_with_dates(tables, dates).select(*TRAINING_COLUMNS)


def training_features_unweighted(tables: Tables, dates: RunDates) -> DataFrame:
    """Compute the training features with every order counted once, as in scoring.

    ``has_fanout`` flags the subscriptions whose features are affected by weighting.
    """
    return training_features_with_dates(tables, dates, UNWEIGHTED_COUNTING).select(
        *TRAINING_COLUMNS, (F.col("fanout_orders") > 0).alias("has_fanout")
    )


def last_training_orders(tables: Tables, dates: RunDates) -> DataFrame:
    """Return the last order and ``no_order_days`` per subscription in :func:`training_features`.

    Use this when only the last order is needed, as it avoids reading the order child tables.
    """
    tables = filter_tables_for_training(tables, dates)
    return (
        join_orders_to_periods(
            tables.orders, training_cohort(tables, dates), tables.busy_periods
        )
        .groupBy(PERIOD_ID, "end_date", "subscription_type", LABEL)
        .agg(
            F.max(F.struct("schedule_on", "order_id")).alias("last"),
            F.bool_or(is_delivered()).alias("has_delivery"),
        )
        .filter("has_delivery")
        .select(
            PERIOD_ID,
            "subscription_type",
            LABEL,
            "last.order_id",
            floor_days("last.schedule_on", "end_date").alias("no_order_days"),
        )
    )


def training_table(tables: Tables, dates: RunDates) -> DataFrame:
    """Return one row per in-period training order, denormalized with its subscription's features.

    If an order has multiple child rows, the minimum is used. Missing ratings are imputed with the
    subscription's own mean rating. The history columns are populated only if the order's highest
    status is delivered.
    """
    period_columns = (*_PERIOD_COLUMNS, "user_id", "cancelled_at", "lapsed")
    tables = filter_tables_for_training(tables, dates)
    cohort, hot_keys = run_concurrently(
        tables.spark,
        lambda: materialize(training_cohort(tables, dates).select(*period_columns)),
        lambda: tables.busy_periods,
    )
    orders = build_key_filter(cohort.select(PERIOD_ID), exact=False)(tables.orders)
    # Materialize the facts before joining to periods, so only the last join shuffles them in full.
    facts = materialize(with_all_facts(orders, tables).drop("order_saving"))
    totals = aggregate_feature_totals(
        join_orders_to_periods(facts, cohort, hot_keys),
        period_columns,
        TRAINING_COUNTING,
    )
    return join_orders_to_periods(
        facts, _with_training_features(totals), hot_keys
    ).select(
        *TRAINING_COLUMNS,
        "user_id",
        "start_date",
        "end_date",
        "cancelled_at",
        # Always null because the cohort excludes promotional periods.
        F.lit(None).cast("long").alias("promo_id"),
        "fee",
        F.when(F.col("lapsed"), LAPSED).alias("no_renew"),
        "order_id",
        "schedule_on",
        "status",
        F.col("last_order.schedule_on").alias("last_order_sub"),
        "first_detail.user_delivery_time",
        "first_detail.total_saving",
        "issue_id",
        F.coalesce("low_rating", measures.subscription_mean_rating()).alias("rating"),
        *[
            F.when(is_delivered("history_status"), F.col(name)).alias(name)
            for name in ("history_status", "expected_time", "created_at")
        ],
        "diff",
        "otif",
    )


def _build_cohort_facts(tables: Tables, dates: RunDates) -> DataFrame:
    """Build the cohort's order facts, pruning other orders at scan time before facts are added."""
    cohort = materialize(training_cohort(tables, dates).select(*_PERIOD_COLUMNS))
    orders = build_key_filter(cohort.select(PERIOD_ID), exact=False)(
        tables["meal_orders"]
    )
    return build_cohort_facts(tables.replacing(meal_orders=orders), lambda: cohort)


def _with_training_features(totals: DataFrame) -> DataFrame:
    features = with_features(totals, silent_until=F.col("end_date"))
    return features.withColumn("remaining_days_sub", F.col("no_order_days"))
