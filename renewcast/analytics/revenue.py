"""Revenue reports: lifetime value, recurring fee movements and expected remaining value."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from renewcast.features.behaviour import get_delivered_order_savings, with_fee
from renewcast.features.cohorts import (
    is_past_renewal_window,
    is_paid,
    get_paid_periods,
    start_date_ordering,
)
from renewcast.functions.numbers import (
    from_cents,
    null_as_false,
    to_money,
    null_as_zero,
    safe_divide,
)
from renewcast.functions.times import (
    timestamp_ntz_literal,
    truncate_to_month,
    month_sequence,
    add_days,
)
from renewcast.operators import linear
from renewcast.operators.reshape import union_all
from renewcast.operators.sequences import Lead, RowNumber, Sequences
from renewcast.operators.statistics import with_descending_rank
from renewcast.runtime import materialize, materialize_as_parquet
from renewcast.settings import LAPSE_DAYS
from renewcast.sources.tables import Tables

MAX_TENURE = 12
DISCOUNT_PER_PERIOD = 0.99


def lifetime_value(tables: Tables, today: datetime) -> DataFrame:
    """Sum each user's fees and savings over paid periods started by ``today``, ranked by fees.

    A period on an unknown plan counts toward ``period_count`` but adds neither fees nor savings.
    """
    started_periods = tables.periods.filter(
        is_paid() & (F.col("start_date") <= timestamp_ntz_literal(today))
    )
    periods = with_fee(started_periods, tables, how="left")
    savings = (
        get_delivered_order_savings(tables, periods.filter(F.isnotnull("fee")))
        .groupBy("user_id")
        .agg(F.sum("saving_cents").alias("total_saving"))
    )
    user_totals = (
        periods.groupBy("user_id")
        .agg(
            F.count("*").alias("period_count"),
            F.count("cancelled_at").alias("cancelled_periods"),
            F.min("start_date").alias("first_start"),
            to_money(F.sum("fee")).alias("total_fees"),
        )
        .join(savings, "user_id", "left")
        .withColumn("total_saving", from_cents("total_saving"))
    )
    ranked_users = with_descending_rank(
        user_totals, "total_fees", "user_id", name="value_rank"
    )
    return ranked_users.select(*user_totals.columns, "value_rank")


def fee_movements(tables: Tables, today: datetime) -> DataFrame:
    """Compute the monthly recurring revenue (MRR) bridge, measured on the first day of each month.

    A user's fee is the highest among their paid periods that cover the day. Closing fees equal
    opening fees plus new, returned and upgrade fees, minus downgrade and lost fees.
    """
    current_month = truncate_to_month(timestamp_ntz_literal(today))
    first_covered_month = F.add_months(truncate_to_month(add_days("start_date", -1)), 1)
    covered_months = month_sequence(
        first_covered_month, F.least(truncate_to_month("end_date"), current_month)
    )
    user_monthly_fees = (
        with_fee(get_paid_periods(tables), tables)
        .select("user_id", "fee", F.explode(covered_months).alias("month_start"))
        .groupBy("user_id", "month_start")
        .agg(F.max("fee").alias("fee"))
    )
    # With one row per user and month, window partitions stay small even for company accounts.
    previous_row = F.lag(F.struct("month_start", "fee")).over(
        Window.partitionBy("user_id").orderBy("month_start")
    )
    is_retained = F.col("before.month_start") == F.add_months("month_start", -1)
    fee = F.col("fee")
    fee_delta = F.col("fee") - F.col("before.fee")
    amounts = {
        "new_fees": F.when(F.isnull("before"), fee),
        "returned_fees": F.when(~is_retained, fee),
        "upgrade_fees": F.when(is_retained & (fee_delta > 0), fee_delta),
        "downgrade_fees": F.when(is_retained & (fee_delta < 0), -fee_delta),
        "kept_fees": F.when(is_retained, F.col("before.fee")),
        "closing_fees": fee,
    }
    monthly_totals = materialize(
        user_monthly_fees.withColumn("before", previous_row)
        .groupBy("month_start")
        .agg(*[F.sum(amount).alias(name) for name, amount in amounts.items()])
    )
    month_spine = monthly_totals.agg(F.min("month_start").alias("first")).select(
        F.explode(month_sequence("first", current_month)).alias("month_start")
    )
    opening_fees = monthly_totals.select(
        F.add_months("month_start", 1).alias("month_start"),
        F.col("closing_fees").alias("opening_fees"),
    )
    return (
        month_spine.join(monthly_totals, "month_start", "left")
        .join(opening_fees, "month_start", "left")
        .select(
            "month_start",
            to_money("opening_fees").alias("opening_fees"),
            to_money("new_fees").alias("new_fees"),
            to_money("returned_fees").alias("returned_fees"),
            to_money("upgrade_fees").alias("upgrade_fees"),
            to_money("downgrade_fees").alias("downgrade_fees"),
            to_money(to_money("opening_fees") - to_money("kept_fees")).alias(
                "lost_fees"
            ),
            to_money("closing_fees").alias("closing_fees"),
        )
    )


def expected_remaining_value(tables: Tables, today: datetime) -> DataFrame:
    """Estimate a subscriber's discounted future fees by plan and tenure.

    Renewals are modelled as a Markov chain over (plan, tenure) states, where tenure is the user's
    period number capped at 12. A closed period transitions to the next period's state if that
    starts before the renewal window closes, and otherwise exits the chain. Tenure never decreases,
    so only the states at maximum tenure depend on each other. They are solved first, and earlier
    tenures follow by back-substitution.
    """
    is_renewed = F.col("next.start_date") < add_days("end_date", LAPSE_DAYS)
    is_closed = is_past_renewal_window(today)
    periods = with_fee(get_paid_periods(tables), tables)
    transitions = materialize_as_parquet(
        Sequences.by_key(periods, tables.busy_users)
        .scan(
            start_date_ordering(),
            no=RowNumber(),
            next=Lead(F.struct("start_date", "subscription_id")),
        )
        .rows()
        .groupBy(
            "subscription_id",
            F.least("no", F.lit(MAX_TENURE)).cast("int").alias("tenure"),
            "fee",
            F.when(
                is_closed & null_as_false(is_renewed), F.col("next.subscription_id")
            ).alias("next_plan"),
        )
        .agg(F.count_if(is_closed).alias("periods")),
        "moves",
    )
    state_cols = ["subscription_id", "tenure"]
    renewed_count = F.sum(F.when(F.isnotnull("next_plan"), F.col("periods")))
    return (
        transitions.groupBy(*state_cols)
        .agg(
            F.sum("periods").alias("closed_periods"),
            null_as_zero(safe_divide(renewed_count, F.sum("periods"))).alias(
                "stay_rate"
            ),
        )
        .join(_solve_state_values(transitions), state_cols)
    )


def _solve_state_values(transitions: DataFrame) -> DataFrame:
    """Solve ``v = fee + discount * P v`` for every observed (plan, tenure) state."""
    closed_count = F.sum("periods").over(
        Window.partitionBy("subscription_id", "tenure")
    )
    plan = F.col("subscription_id")
    weight = DISCOUNT_PER_PERIOD * safe_divide("periods", closed_count)
    transition_terms = transitions.select(
        "tenure", plan, "next_plan", weight.alias("weight")
    ).dropna()
    fee_terms = transitions.select(
        "tenure", plan, F.lit(None), F.col("fee").cast("double")
    ).distinct()
    terms = materialize_as_parquet(
        transition_terms.union(fee_terms).toDF("tenure", "state", "next", "weight"),
        "terms",
    )

    def get_terms(tenure: int) -> DataFrame:
        return terms.filter(F.col("tenure") == tenure).drop("tenure")

    solutions = {MAX_TENURE: linear.solve(get_terms(MAX_TENURE))}
    for tenure in reversed(range(1, MAX_TENURE)):
        solutions[tenure] = materialize_as_parquet(
            linear.substitute_terms(get_terms(tenure), solutions[tenure + 1]), "values"
        )
    return union_all(
        solution.select("state", F.lit(tenure).alias("tenure"), "weight")
        for tenure, solution in solutions.items()
    ).toDF("subscription_id", "tenure", "expected_fees")
