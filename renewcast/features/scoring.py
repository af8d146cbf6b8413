"""Scoring features for active subscriptions, as of a single day or each day in a range.

The ``as_of`` cutoff applies only to orders. Ratings, issues, history rows and cancellations are
included regardless of when they were recorded, so a backdated run can leak later data.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from renewcast.features.assembly import (
    FEATURES,
    SCORING_COUNTING,
    aggregate_feature_totals,
    with_features,
)
from renewcast.features.cohorts import LABEL, filter_tables_for_scoring, scoring_cohort
from renewcast.features.order_facts import join_orders_to_periods, with_all_facts
from renewcast.functions.numbers import round_tenth
from renewcast.functions.times import floor_days, timestamp_ntz_literal, add_days
from renewcast.runtime import bounded_tasks, materialize, run_concurrently
from renewcast.settings import midnight
from renewcast.sources.tables import PERIOD_ID, Tables

SCORING_COLUMNS = (PERIOD_ID, *FEATURES, LABEL, "cancelled_at")

_PERIOD_COLUMNS = (
    PERIOD_ID,
    "end_date",
    "cancelled_at",
    "fee",
    "subscription_type",
    LABEL,
)


def scoring_features(tables: Tables, as_of: datetime, today: datetime) -> DataFrame:
    """Return features and ``fee`` for cohort subscriptions with a delivery that has detail rows.

    Each order from the period start through ``as_of`` is counted once. The late rate is a
    percentage. The late rate, savings and both ratings are rounded to one decimal place.
    """
    with bounded_tasks(tables.spark, tables.order_count):
        facts = _build_cohort_facts(tables, as_of, as_of, today)
        totals = aggregate_feature_totals(facts, _PERIOD_COLUMNS, SCORING_COUNTING)
        return _with_scoring_features(totals, timestamp_ntz_literal(as_of)).select(
            *SCORING_COLUMNS, "fee"
        )


def scoring_features_by_day(
    tables: Tables, first_day: date, last_day: date, today: datetime
) -> DataFrame:
    """Compute :func:`scoring_features` at each midnight in the range, with the date as ``as_of``.

    The tables are read once regardless of the range length. Orders are aggregated under the first
    day that includes them, and running totals carry them forward to subsequent days.
    """
    if last_day < first_day:
        raise ValueError(
            f"The range ends on {last_day}, before its first day {first_day}."
        )
    with bounded_tasks(tables.spark, tables.order_count):
        return _build_features_by_day(tables, first_day, last_day, today)


def _build_features_by_day(
    tables: Tables, first_day: date, last_day: date, today: datetime
) -> DataFrame:
    keys = (*_PERIOD_COLUMNS, "scored_until")
    facts = _build_cohort_facts(tables, midnight(first_day), midnight(last_day), today)
    day_offset = F.greatest(
        -floor_days("schedule_on", timestamp_ntz_literal(first_day)), F.lit(0)
    )
    daily_deltas = aggregate_feature_totals(
        facts.withColumn("day", day_offset), (*keys, "day"), SCORING_COUNTING
    )

    # Window partitions are bounded: each subscription has at most one row per day in the range.
    period_window = Window.partitionBy(PERIOD_ID).orderBy("day")
    sum_columns = [
        name
        for name in daily_deltas.columns
        if name not in (*keys, "day", "last_order")
    ]
    valid_through = F.least(
        F.lead("day").over(period_window) - 1,
        floor_days(timestamp_ntz_literal(first_day), "scored_until"),
        F.lit((last_day - first_day).days),
    )
    totals = (
        daily_deltas.withColumns(
            {
                **{name: F.sum(name).over(period_window) for name in sum_columns},
                "last_order": F.max("last_order").over(period_window),
                "through": valid_through,
            }
        )
        .filter("day <= through")
        .withColumn("day", F.explode(F.sequence("day", "through")))
    )
    as_of = add_days(timestamp_ntz_literal(first_day), F.col("day"))
    features = _with_scoring_features(totals, as_of, per_day="day")
    return features.select(F.to_date(as_of).alias("as_of"), *SCORING_COLUMNS)


def _build_cohort_facts(
    tables: Tables, first_as_of: datetime, last_as_of: datetime, today: datetime
) -> DataFrame:
    """Build order facts through ``last_as_of`` for the cohort as of ``first_as_of``.

    Only a subset of the orders in that date range belongs to the cohort, so orders are filtered
    before any child table is read.
    """
    scoring_tables = filter_tables_for_scoring(tables, first_as_of, last_as_of)
    cohort, hot_keys = run_concurrently(
        tables.spark,
        lambda: scoring_cohort(scoring_tables, first_as_of, today),
        lambda: scoring_tables.busy_periods,
    )
    cohort_orders = join_orders_to_periods(
        scoring_tables.orders, cohort, hot_keys, until=timestamp_ntz_literal(last_as_of)
    )
    orders = materialize(
        cohort_orders.select(
            "order_id", "schedule_on", "status", *_PERIOD_COLUMNS, "scored_until"
        )
    )
    return with_all_facts(orders, tables.near_orders(orders))


def _with_scoring_features(
    totals: DataFrame, as_of: Column, per_day: str | None = None
) -> DataFrame:
    return with_features(totals, silent_until=as_of, per_day=per_day).withColumns(
        {
            "remaining_days_sub": floor_days(as_of, "end_date"),
            "otif_late": round_tenth(F.col("otif_late") * 100),
            **{
                name: round_tenth(name)
                for name in ("saving", "avg_rating", "last_order_rating")
            },
        }
    )
