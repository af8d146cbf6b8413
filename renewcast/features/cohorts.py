"""Billing period timelines, churn labels, and the training and scoring cohorts.

A period's type and label depend on the user's adjacent periods, so whether a filter runs before or
after the ordered scans below is part of the definition. Comparisons with null are treated as false
throughout.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewcast.functions.numbers import null_as_false, safe_divide
from renewcast.functions.times import (
    days_apart,
    floor_days,
    floor_months,
    timestamp_ntz_literal,
    add_days,
)
from renewcast.operators.reshape import explode_records
from renewcast.operators.sequences import PrecedingMax, Lead, RowNumber, Sequences
from renewcast.settings import (
    EARLY_CANCEL_DAYS,
    LAPSE_DAYS,
    NEW_AFTER_GAP_MONTHS,
    PAUSE_DAYS,
    SCORING_RULES,
    TRAINING_RULES,
    CohortRules,
    RunDates,
)
from renewcast.sources.tables import PERIOD_ID, Tables

LABEL = "actual_Y"
CANCEL, RENEW, LAPSED = "cancel", "renew", "other"
NEW_SUBSCRIPTION_TYPE = "new"

COHORT_COLUMNS = (
    PERIOD_ID,
    "user_id",
    "subscription_id",
    "start_date",
    "end_date",
    "cancelled_at",
    "fee",
    "subscription_type",
)


def is_paid() -> Column:
    return F.col("is_trial") == 0


def is_unpromoted() -> Column:
    return F.isnull("promo_id")


def has_valid_dates() -> Column:
    return F.col("start_date") <= F.col("end_date")


def is_paused() -> Column:
    """True if the period was extended beyond a month, to at least ``PAUSE_DAYS`` days."""
    return null_as_false(F.col("end_date") >= add_days("start_date", PAUSE_DAYS))


def is_cancelled_early() -> Column:
    """True if cancelled too close to the start, before or after, for behaviour to be the cause."""
    return null_as_false(days_apart("start_date", "cancelled_at") < EARLY_CANCEL_DAYS)


def is_active(as_of: datetime) -> Column:
    """True if the period ends at or after ``as_of``, including cancelled and future periods."""
    return F.col("end_date") >= timestamp_ntz_literal(as_of)


def is_past_renewal_window(today: datetime, end: str = "end_date") -> Column:
    """True if the period ended at least ``LAPSE_DAYS`` days ago, so no renewal is expected."""
    return null_as_false(
        F.col(end) <= timestamp_ntz_literal(today - timedelta(days=LAPSE_DAYS))
    )


def has_label(label: str) -> Column:
    return F.col(LABEL) == label


def is_decided_in_window(dates: RunDates) -> Column:
    """True if a labelled period started in the training window and was cancelled or renewed."""
    in_window = F.col("start_date").between(
        timestamp_ntz_literal(dates.train_start), timestamp_ntz_literal(dates.train_end)
    )
    return in_window & ~has_label(LAPSED)


def is_in_training_cohort(dates: RunDates) -> Column:
    return is_decided_in_window(dates) & ~is_paused()


def start_date_ordering() -> list[Column]:
    return [F.asc_nulls_last("start_date"), F.asc(PERIOD_ID)]


def get_paid_periods(tables: Tables) -> DataFrame:
    """Return the non-trial periods, on any plan, that don't end before they start."""
    return tables.periods.filter(is_paid() & has_valid_dates())


def get_plan_fees(tables: Tables, plan_ids: Sequence[int]) -> DataFrame:
    """Return the given plans' fees. Plan ids are unique, so the list bounds the broadcast size."""
    return F.broadcast(tables.plans.filter(F.col("subscription_id").isin(*plan_ids)))


def subscription_timeline(tables: Tables) -> DataFrame:
    """Return every period with its position in the user's history, next period and durations.

    ``next_sub`` is the next start by start date; ``next_cancelled_at`` is the cancellation, if
    any, of the next period by end date.
    """
    periods = Sequences.by_key(tables.periods, tables.busy_users)
    timeline = _with_next_cancellation(_with_subscription_type(periods)).rows()
    return timeline.select(
        PERIOD_ID,
        "user_id",
        "position",
        (F.col("position") == 1).alias("is_first"),
        "is_last",
        "next_sub",
        "months_to_next",
        "subscription_type",
        "next_cancelled_at",
        floor_days("start_date", "end_date").alias("period_days"),
        days_apart("start_date", "cancelled_at").alias("canceldays"),
    )


def churn_labels(
    tables: Tables, today: datetime, rules: CohortRules = TRAINING_RULES
) -> DataFrame:
    """Label the paid, unpromoted periods on the plans in ``rules``, ignoring all other periods.

    ``cancel``: the period was cancelled, or the next one was within the lookahead window.
    ``other``: the user's last period is past the renewal window and was never cancelled
    (``lapsed``). ``renew``: all remaining periods.
    """
    return build_labelled_periods(tables, today, rules).select(
        *COHORT_COLUMNS, "lapsed", LABEL
    )


def build_labelled_periods(
    tables: Tables, today: datetime, rules: CohortRules
) -> DataFrame:
    """Build :func:`churn_labels` with position and next-period columns over the same periods."""
    eligible = tables.periods.filter(is_unpromoted() & is_paid()).join(
        get_plan_fees(tables, rules.plan_ids), "subscription_id"
    )
    periods = _with_next_cancellation(
        _with_subscription_type(Sequences.by_key(eligible, tables.busy_users))
    )
    is_lapsed = (
        F.col("is_last") & F.isnull("cancelled_at") & is_past_renewal_window(today)
    )
    label = (
        F.when(_ends_in_cancellation(rules), CANCEL)
        .when(is_lapsed, LAPSED)
        .otherwise(RENEW)
    )
    return periods.rows().withColumns({"lapsed": is_lapsed, LABEL: label})


def training_cohort(
    tables: Tables, dates: RunDates, rules: CohortRules = TRAINING_RULES
) -> DataFrame:
    """Return the labelled periods that start in the training window and aren't lapsed or paused.

    Labels are computed from each user's full history, so moving the window never changes them.
    """
    return churn_labels(tables, dates.today, rules).filter(is_in_training_cohort(dates))


def filter_tables_for_training(tables: Tables, dates: RunDates) -> Tables:
    """Prune orders that can't belong to an unpaused period starting in the training window."""
    return tables.for_orders_between(
        dates.train_start, dates.train_end + timedelta(PAUSE_DAYS)
    )


def filter_tables_for_scoring(
    tables: Tables, first_as_of: datetime, last_as_of: datetime
) -> Tables:
    """Prune orders that can't count towards an unpaused period active in the given date range."""
    return tables.for_orders_between(first_as_of - timedelta(PAUSE_DAYS), last_as_of)


def label_counts(
    tables: Tables, dates: RunDates, rules: CohortRules = TRAINING_RULES
) -> DataFrame:
    """Return the count and share of each label in the training window, including paused periods."""
    labels = (CANCEL, RENEW)
    labelled_periods = churn_labels(tables, dates.today, rules).filter(
        is_decided_in_window(dates)
    )
    counts = labelled_periods.agg(
        F.count("*").alias("total"),
        *[F.count_if(has_label(label)).alias(label) for label in labels],
    )
    per_label = explode_records(
        {
            LABEL: label,
            "subscription_count": F.col(label),
            "share": safe_divide(label, "total"),
        }
        for label in labels
    )
    return counts.select(per_label).filter("subscription_count > 0")


def scoring_cohort(
    tables: Tables, as_of: datetime, today: datetime, rules: CohortRules = SCORING_RULES
) -> DataFrame:
    """Return the paid periods on the plans in ``rules`` that are active at ``as_of``, with labels.

    Unlike in training, promotional periods are kept, the type is derived from all paid periods and
    the label from active periods only. Early cancellations are excluded, as are paused and lapsed
    periods.

    As ``as_of`` advances, periods can only leave the cohort and labels don't change, so each row
    can be reused for any later day up to its ``scored_until``.
    """
    plans = get_plan_fees(tables, rules.plan_ids)
    paid_periods = _with_subscription_type(
        Sequences.by_key(tables.periods.filter(is_paid()), tables.busy_users)
    )
    active_periods = _with_next_cancellation(
        paid_periods.transform(
            lambda df: df.filter(is_active(as_of)).join(plans, "subscription_id")
        )
    )
    is_cancelled = _ends_in_cancellation(rules)
    scored_until = F.col("end_date")
    if today - as_of >= timedelta(days=LAPSE_DAYS):
        # A period past its renewal window as of today lapses once its user has no later active one.
        latest_first = [F.desc_nulls_first("start_date"), F.desc(PERIOD_ID)]
        active_periods = active_periods.scan(
            latest_first, later_end=PrecedingMax("end_date")
        )
        lapse_cutoff = F.when(
            F.isnotnull("later_end"), F.least("end_date", "later_end")
        )
        scored_until = F.when(
            is_cancelled | ~is_past_renewal_window(today), scored_until
        ).otherwise(lapse_cutoff)
    return (
        active_periods.rows()
        .filter(scored_until.isNotNull() & ~is_cancelled_early() & ~is_paused())
        .select(
            *COHORT_COLUMNS,
            F.when(is_cancelled, CANCEL).otherwise(RENEW).alias(LABEL),
            scored_until.alias("scored_until"),
        )
    )


def _with_subscription_type(periods: Sequences) -> Sequences:
    """Add ``subscription_type``: ``new`` for a user's first period or the last before a long gap."""
    months_to_next = floor_months("start_date", "next_sub")
    is_new = (F.col("position") == 1) | (months_to_next > NEW_AFTER_GAP_MONTHS)
    derived_columns = {
        "is_last": F.isnull("next_id"),
        "months_to_next": months_to_next,
        "subscription_type": F.when(is_new, NEW_SUBSCRIPTION_TYPE).otherwise(RENEW),
    }
    return periods.scan(
        start_date_ordering(),
        position=RowNumber(),
        next_sub=Lead("start_date"),
        next_id=Lead(PERIOD_ID),
    ).transform(lambda df: df.withColumns(derived_columns))


def _with_next_cancellation(periods: Sequences) -> Sequences:
    end_date_ordering = [F.asc_nulls_last("end_date"), *start_date_ordering()]
    return periods.scan(end_date_ordering, next_cancelled_at=Lead("cancelled_at"))


def _ends_in_cancellation(rules: CohortRules) -> Column:
    next_cancelled_in_lookahead = F.col("next_cancelled_at") < add_days(
        "end_date", rules.lookahead_days
    )
    return F.isnotnull("cancelled_at") | null_as_false(next_cancelled_in_lookahead)
