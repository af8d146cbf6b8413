"""Standalone behavioural metrics for every subscription, including trials and all plans.

Each metric covers a subscription's in-period orders (those scheduled from its start through its
end) and excludes subscriptions that have none. Each reads only the tables it needs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewcast.features import measures
from renewcast.features.order_facts import (
    join_orders_to_periods,
    filter_orders_in_period,
    with_issues,
    with_punctuality,
    with_ratings,
    with_savings,
)
from renewcast.functions.numbers import from_cents, to_money, safe_divide
from renewcast.functions.orders import STATUS_DELIVERED, is_delivered, valid_rating
from renewcast.operators.sequences import RowNumber, Sequences, with_row_number
from renewcast.operators.skew import (
    find_hot_keys,
    join_children,
    join_lookup,
    join_parent,
)
from renewcast.runtime import materialize
from renewcast.sources.tables import PERIOD_ID, Tables


def filter_delivery_log(tables: Tables) -> DataFrame:
    """Keep the status log rows that determine whether an order's highest status is a delivery.

    The predicate can be pushed down to the scan.
    """
    return tables.histories.filter(F.col("status") >= STATUS_DELIVERED)


def daily_activity(tables: Tables) -> DataFrame:
    """Count cancellations, declines and issues per subscription and exact delivery timestamp."""
    amounts = measures.activity_amounts_with_issues()
    agg_exprs = []
    for flag_col, count_col in measures.DISTINCT_TIME_COUNTS.items():
        total = F.sum(amounts[count_col])
        agg_exprs += [total.alias(count_col), (total > 0).alias(flag_col)]
    orders = filter_orders_in_period(with_issues(tables.orders, tables.issues), tables)
    return orders.groupBy(PERIOD_ID, "schedule_on").agg(*agg_exprs)


def activity_totals(tables: Tables) -> DataFrame:
    """Count orders, and distinct timestamps with cancellations, declines or issues, per period."""
    orders = filter_orders_in_period(with_issues(tables.orders, tables.issues), tables)
    return measures.aggregate_with_distinct_times(
        orders, [PERIOD_ID], measures.activity_amounts_with_issues()
    )


def get_delivered_order_savings(tables: Tables, periods: DataFrame) -> DataFrame:
    """Return the delivered in-period orders of ``periods``, each with its saving."""
    deliveries = with_savings(tables.orders.filter(is_delivered()), tables.details)
    return join_orders_to_periods(deliveries, periods, tables.busy_periods)


def with_fee(periods: DataFrame, tables: Tables, how: str = "inner") -> DataFrame:
    """Add the plan's ``fee``; an inner join drops periods on unknown plans."""
    return join_lookup(periods, tables.plans, ["subscription_id"], [PERIOD_ID], how)


def net_saving(tables: Tables) -> DataFrame:
    """Sum the savings on deliveries per subscription on a known plan, gross and net of its fee."""
    return (
        get_delivered_order_savings(tables, with_fee(tables.periods, tables))
        .groupBy(PERIOD_ID, "fee")
        .agg(from_cents(F.sum("saving_cents")).alias("gross_saving"))
        .select(
            PERIOD_ID,
            "gross_saving",
            "fee",
            to_money(F.col("gross_saving") - F.col("fee")).alias("saving"),
        )
    )


def order_saving_totals(tables: Tables) -> DataFrame:
    """Return each delivered order's saving and its share of the subscription total ``ac``."""
    orders = materialize(
        get_delivered_order_savings(tables, tables.periods).select(
            "order_id", PERIOD_ID, "saving_cents"
        )
    )
    totals = orders.groupBy(PERIOD_ID).agg(F.sum("saving_cents").alias("total_cents"))
    return join_parent(
        orders, totals, tables.busy_periods, spread_by=["order_id"]
    ).select(
        "order_id",
        PERIOD_ID,
        from_cents("saving_cents").alias("order_saving"),
        from_cents("total_cents").alias("ac"),
        safe_divide("saving_cents", "total_cents").alias("share"),
    )


def average_rating(tables: Tables) -> DataFrame:
    """Average each subscription's distinct valid ratings; unrated subscriptions are ``imputed``."""
    totals = (
        filter_orders_in_period(with_ratings(tables.orders, tables.ratings), tables)
        .groupBy(PERIOD_ID)
        .agg(*measures.sum_amounts(measures.rating_amounts()))
    )
    return measures.with_imputed_columns(
        totals, avg_rating=measures.average_rating_imputation()
    ).select(
        PERIOD_ID,
        "rating_count",
        "avg_rating",
        (F.col("rating_count") == 0).alias("imputed"),
    )


def filled_ratings(tables: Tables) -> DataFrame:
    """Return one row per order and distinct rating, imputing invalid ones with the period's mean.

    An order without ratings has one row. ``rating_no`` numbers an order's ratings, nulls last.
    """
    ratings = tables.ratings.select("order_id", F.col("rating").alias("given_rating"))
    hot_keys = find_hot_keys(ratings, "order_id")
    numbered_ratings = (
        Sequences.by_key(ratings, hot_keys)
        .distinct()
        .scan([F.asc_nulls_last("given_rating")], rating_no=RowNumber())
        .rows()
    )
    order_ratings = materialize(
        filter_orders_in_period(
            join_children(tables.orders, numbered_ratings, hot_keys, ["rating_no"]),
            tables,
        )
        .select("order_id", "rating_no", PERIOD_ID, "given_rating")
        .fillna(1, ["rating_no"])
    )
    cleaned_rating = valid_rating("given_rating")
    mean_ratings = order_ratings.groupBy(PERIOD_ID).agg(
        F.avg(cleaned_rating).alias("mean")
    )
    return join_parent(
        order_ratings, mean_ratings, tables.busy_periods, ["order_id", "rating_no"]
    ).select(
        *order_ratings.columns,
        F.coalesce(cleaned_rating, "mean").alias("rating"),
        (cleaned_rating.isNull() & F.isnotnull("mean")).alias("filled"),
    )


def late_rate_ranking(tables: Tables) -> DataFrame:
    """Rank all subscriptions by late-delivery rate, lowest first.

    Deliveries that are too early count as late. Undelivered orders and orders with missing
    timestamps count as on time.
    """
    late_rates = (
        filter_orders_in_period(
            with_punctuality(tables.orders, filter_delivery_log(tables)), tables
        )
        .groupBy(PERIOD_ID)
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(~F.col("otif")).alias("late_orders"),
        )
        .withColumn("otif_late", safe_divide("late_orders", "order_count"))
    )
    return with_row_number(late_rates, ["otif_late", PERIOD_ID], "position")


def last_order_features(tables: Tables) -> DataFrame:
    """Return each subscription's last-order outcome and the days of inactivity until its end."""
    last_orders = (
        filter_orders_in_period(tables.orders, tables)
        .groupBy(PERIOD_ID, "end_date")
        .agg(F.max(F.struct("schedule_on", "order_id")).alias("last"))
        .select(PERIOD_ID, "end_date", "last.*")
        .transform(with_issues, tables.issues)
        .transform(with_ratings, tables.ratings)
        .transform(with_punctuality, tables.histories)
        .select(PERIOD_ID, "end_date", measures.last_order_struct().alias("last_order"))
    )
    feature_columns = measures.last_order_columns(silent_until="end_date")
    return (
        measures.with_imputed_columns(
            last_orders, last_order_rating=measures.last_rating_imputation()
        )
        .withColumns(feature_columns)
        .select(PERIOD_ID, "last_order.order_id", *feature_columns, "last_order_rating")
    )
