"""Report which subscriptions are excluded from training and scoring, and why."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewcast.features import cohorts
from renewcast.features.order_facts import join_orders_to_periods
from renewcast.functions.numbers import null_as_false, null_as_zero
from renewcast.functions.orders import is_delivered
from renewcast.functions.times import floor_days, timestamp_ntz_literal
from renewcast.operators.reshape import explode_records, union_all
from renewcast.runtime import materialize
from renewcast.settings import OUTREACH_DAYS, SCORING_RULES, CohortRules, RunDates
from renewcast.sources.tables import PERIOD_ID, Tables

FUNNEL_STEPS = (
    "all",
    "no_promo",
    "paid",
    "on_plan",
    "not_lapsed",
    "in_window",
    "not_paused",
    "has_order",
    "has_delivery",
)


def training_funnel(tables: Tables, dates: RunDates) -> DataFrame:
    """Count the subscriptions and users remaining after each filter of the training pipeline."""
    tables = cohorts.filter_tables_for_training(tables, dates)
    labelled_periods = materialize(cohorts.churn_labels(tables, dates.today))
    in_cohort = cohorts.is_in_training_cohort(dates)
    periods_with_orders = (
        join_orders_to_periods(
            tables.orders, labelled_periods.filter(in_cohort), tables.busy_periods
        )
        .groupBy(PERIOD_ID, "user_id")
        .agg(F.bool_or(is_delivered()).alias("delivered"))
    )
    always_true = F.lit(True)
    is_unpromoted = cohorts.is_unpromoted()
    step_flags = union_all(
        df.select(
            "user_id",
            *[conditions.get(step, ~always_true).alias(step) for step in FUNNEL_STEPS],
        )
        for df, conditions in [
            (
                tables.periods,
                {
                    "all": always_true,
                    "no_promo": is_unpromoted,
                    "paid": is_unpromoted & cohorts.is_paid(),
                },
            ),
            (
                labelled_periods,
                {
                    "on_plan": always_true,
                    "not_lapsed": ~cohorts.has_label(cohorts.LAPSED),
                    "in_window": cohorts.is_decided_in_window(dates),
                    "not_paused": in_cohort,
                },
            ),
            (
                periods_with_orders,
                {"has_order": always_true, "has_delivery": F.col("delivered")},
            ),
        ]
    )
    totals = (
        step_flags.groupBy("user_id")
        .agg(*[F.count_if(step).alias(step) for step in FUNNEL_STEPS])
        .agg(
            *[null_as_zero(F.sum(step)).alias(step) for step in FUNNEL_STEPS],
            *[
                F.count_if(F.col(step) > 0).alias(f"{step}_users")
                for step in FUNNEL_STEPS
            ],
        )
    )
    return totals.select(
        explode_records(
            {
                "step_no": index + 1,
                "step": step,
                "remaining": F.col(step),
                "user_count": F.col(f"{step}_users"),
                "dropped": F.col(FUNNEL_STEPS[max(index - 1, 0)]) - F.col(step),
            }
            for index, step in enumerate(FUNNEL_STEPS)
        )
    )


def cohort_exclusion_reason() -> Column:
    """Return the reason a period is never scored, or null if there is none.

    Expects periods left-joined to the scored plans' ``fee``. Further reasons can be chained with
    ``when``.
    """
    return (
        F.when(~null_as_false(cohorts.is_paid()), "not_paid")
        .when(F.isnull("fee"), "other_plan")
        .when(cohorts.is_cancelled_early(), "early_cancel")
        .when(cohorts.is_paused(), "paused")
    )


def scoring_exclusions(
    tables: Tables, as_of: datetime, rules: CohortRules = SCORING_RULES
) -> DataFrame:
    """Tag each active subscription as ``reported`` or with its first exclusion reason."""
    tables = cohorts.filter_tables_for_scoring(tables, as_of, as_of)
    active_periods = tables.periods.filter(cohorts.is_active(as_of))
    orders_with_details = (
        tables.details.select("order_id").distinct().withColumn("detailed", F.lit(True))
    )
    periods_with_orders = (
        join_orders_to_periods(
            tables.orders,
            active_periods,
            tables.busy_periods,
            until=timestamp_ntz_literal(as_of),
        )
        .join(orders_with_details, "order_id", "left")
        .groupBy(PERIOD_ID)
        .agg(
            F.bool_or(null_as_false(is_delivered() & F.col("detailed"))).alias(
                "delivered"
            )
        )
    )
    remaining_days = floor_days(timestamp_ntz_literal(as_of), "end_date")
    outcome = (
        cohort_exclusion_reason()
        .when(F.isnull("delivered"), "no_orders")
        .when(~F.col("delivered"), "no_delivery")
        .when(~remaining_days.between(*OUTREACH_DAYS), "outside_window")
        .otherwise("reported")
    )
    return (
        active_periods.join(
            cohorts.get_plan_fees(tables, rules.plan_ids), "subscription_id", "left"
        )
        .join(periods_with_orders, PERIOD_ID, "left")
        .select(
            PERIOD_ID,
            "user_id",
            remaining_days.alias("remaining_days_sub"),
            outcome.alias("outcome"),
        )
    )
