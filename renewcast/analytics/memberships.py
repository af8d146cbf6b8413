"""Retention reports: membership spells, survival curves, monthly cohorts and daily active counts.

Window functions here run on rows pre-aggregated by day or month, so partition size is bounded by
the date range regardless of the number of periods.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from renewcast.features.cohorts import (
    is_past_renewal_window,
    is_paid,
    get_paid_periods,
    start_date_ordering,
)
from renewcast.functions.numbers import safe_divide
from renewcast.functions.orders import is_received
from renewcast.functions.rows import nulls_last_sort_keys
from renewcast.functions.times import (
    floor_days,
    timestamp_ntz_literal,
    truncate_to_month,
    month_sequence,
    add_days,
)
from renewcast.operators.intervals import chain_intervals
from renewcast.operators.reshape import explode_records
from renewcast.operators.sequences import Sequences
from renewcast.runtime import materialize
from renewcast.settings import LAPSE_DAYS
from renewcast.sources.tables import PERIOD_ID, Tables


def membership_spells(tables: Tables, today: datetime) -> DataFrame:
    """Merge each user's paid periods into continuous spells, split on gaps of 11 days or more.

    ``overlapping_periods`` counts periods that start before all earlier ones have ended.
    ``gap_days`` is the gap since the previous spell. ``ended`` is true if at least 11 days have
    passed between the end of the spell and ``today``.
    """
    periods = get_paid_periods(tables).select(
        "user_id", PERIOD_ID, "start_date", "end_date"
    )
    chained_periods = chain_intervals(
        Sequences.by_key(periods, tables.busy_users),
        order=start_date_ordering(),
        end="end_date",
        breaks=lambda max_prior_end: F.col("start_date")
        >= add_days(max_prior_end, LAPSE_DAYS),
    )
    gap_days = F.when(F.col("opens_chain"), floor_days("reach", "start_date"))
    return (
        chained_periods.groupBy("user_id", F.col("chain_no").alias("spell_no"))
        .agg(
            F.min("start_date").alias("spell_start"),
            F.max("end_date").alias("spell_end"),
            F.count("*").alias("period_count"),
            F.count_if(F.col("start_date") < F.col("reach")).alias(
                "overlapping_periods"
            ),
            F.max(gap_days).alias("gap_days"),
        )
        .withColumn("ended", is_past_renewal_window(today, end="spell_end"))
    )


def survival_curve(tables: Tables, today: datetime) -> DataFrame:
    """Compute Kaplan-Meier curves for first and repeat spells.

    Ongoing spells are right-censored at ``today``.
    """
    duration_counts = (
        membership_spells(tables, today)
        .filter(F.col("spell_start") <= timestamp_ntz_literal(today))
        .groupBy(
            F.when(F.col("spell_no") == 1, "first")
            .otherwise("comeback")
            .alias("spell_kind"),
            floor_days(
                "spell_start", F.least("spell_end", timestamp_ntz_literal(today))
            ).alias("duration_days"),
        )
        .agg(F.count("*").alias("spells"), F.count_if("ended").alias("ended_spells"))
    )
    kind_window = Window.partitionBy("spell_kind")
    conditional_survival = 1 - safe_divide("ended_spells", "at_risk")
    return duration_counts.withColumn(
        "at_risk", F.sum("spells").over(kind_window.orderBy(F.desc("duration_days")))
    ).select(
        "spell_kind",
        "duration_days",
        "at_risk",
        "ended_spells",
        (F.col("spells") - F.col("ended_spells")).alias("censored_spells"),
        F.product(conditional_survival)
        .over(kind_window.orderBy("duration_days"))
        .alias("survival"),
    )


def cohort_retention(tables: Tables, today: datetime) -> DataFrame:
    """Compute monthly retention for user cohorts defined by their first paid month."""
    current_month = truncate_to_month(timestamp_ntz_literal(today))
    covered_months = month_sequence(
        truncate_to_month("start_date"),
        F.least(truncate_to_month("end_date"), current_month),
    )
    active_counts = (
        get_paid_periods(tables)
        .filter(F.col("start_date") <= timestamp_ntz_literal(today))
        .select("user_id", F.explode(covered_months).alias("month"))
        .distinct()
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
        .groupBy("cohort_month", "month")
        .count()
    )
    users_by_month = F.map_from_entries(F.collect_list(F.struct("month", "count")))
    return (
        active_counts.groupBy("cohort_month")
        .agg(users_by_month.alias("users"))
        .select(
            "*",
            F.posexplode(month_sequence("cohort_month", current_month)).alias(
                "no", "month"
            ),
        )
        .select(
            "cohort_month",
            F.col("no").alias("month_no"),
            F.col("users")[F.col("cohort_month")].alias("cohort_users"),
            F.coalesce(F.try_element_at("users", "month"), F.lit(0)).alias(
                "active_users"
            ),
        )
        .withColumn("retention", safe_divide("active_users", "cohort_users"))
    )


def active_subscriptions_daily(tables: Tables, today: datetime) -> DataFrame:
    """Count active paid periods and their exact distinct users for each date through ``today``.

    Each period is exploded into three events rather than one row per day. A user is added to the
    count when their number of active periods rises above 0 and removed when it returns to 0.
    """
    first_day = F.to_date("start_date")
    last_day = F.to_date("end_date")
    events = explode_records(
        [
            {"active_date": first_day, "starting": 1, "ending": 0, "change": 1},
            {"active_date": last_day, "starting": 0, "ending": 1, "change": 0},
            {
                "active_date": F.date_add(last_day, 1),
                "starting": 0,
                "ending": 0,
                "change": -1,
            },
        ]
    )
    event_aggs = [F.sum(name).alias(name) for name in ("starting", "ending", "change")]
    active_periods = F.sum("change").over(
        Window.partitionBy("user_id").orderBy("active_date")
    )
    user_change = (active_periods > 0).cast("int") - (
        active_periods > F.col("change")
    ).cast("int")
    daily_changes = materialize(
        get_paid_periods(tables)
        .select("user_id", events)
        .filter(F.col("active_date") <= today.date())
        .groupBy("user_id", "active_date")
        .agg(*event_aggs)
        .withColumn("user_change", user_change)
        .groupBy("active_date")
        .agg(*event_aggs, F.sum("user_change").alias("user_change"))
    )
    date_spine = daily_changes.agg(F.min("active_date").alias("first")).select(
        F.explode(F.sequence("first", F.lit(today.date()))).alias("active_date")
    )
    cumulative_window = Window.orderBy("active_date")
    return (
        date_spine.join(daily_changes, "active_date", "left")
        .fillna(0)
        .select(
            "active_date",
            F.sum("change").over(cumulative_window).alias("active_periods"),
            F.sum("user_change").over(cumulative_window).alias("active_users"),
            F.col("starting").alias("starting_periods"),
            F.col("ending").alias("ending_periods"),
        )
    )


def lapsed_subscribers(tables: Tables, today: datetime) -> DataFrame:
    """Return users whose latest paid period is past its renewal window and was not cancelled.

    These win-back candidates are never seen by the model. ``last_delivery`` is the user's latest
    received order across all paid periods.
    """
    last_deliveries = (
        tables.orders.filter(is_received())
        .groupBy(PERIOD_ID)
        .agg(F.max("schedule_on").alias("last_delivery"))
    )
    period_sort_key = F.struct(
        *nulls_last_sort_keys("start_date"), PERIOD_ID, "end_date", "cancelled_at"
    )
    return (
        tables.periods.filter(is_paid())
        .join(last_deliveries, PERIOD_ID, "left")
        .groupBy("user_id")
        .agg(
            F.max(period_sort_key).alias("last"),
            F.count("*").alias("paid_periods"),
            F.max("last_delivery").alias("last_delivery"),
        )
        .filter(
            F.isnull("last.cancelled_at")
            & is_past_renewal_window(today, end="last.end_date")
        )
        .select(
            "user_id",
            f"last.{PERIOD_ID}",
            "last.end_date",
            floor_days("last.end_date", timestamp_ntz_literal(today)).alias(
                "days_lapsed"
            ),
            "paid_periods",
            "last_delivery",
        )
    )
