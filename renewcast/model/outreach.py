"""Outreach list reports: daily membership changes and warning lead time.

Both take daily scored features. A subscription is on a day's list if it is in the outreach window,
predicted to cancel, and not yet cancelled at the start of that day.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from renewcast.features.cohorts import get_plan_fees
from renewcast.features.coverage import cohort_exclusion_reason
from renewcast.functions.numbers import null_as_false, null_as_zero
from renewcast.functions.times import timestamp_ntz_literal
from renewcast.model.metrics import predicts_cancel
from renewcast.model.risk import in_outreach_window
from renewcast.operators.reshape import explode_records
from renewcast.settings import OUTREACH_DAYS, SCORING_RULES
from renewcast.sources.tables import PERIOD_ID, Tables

_FLAGGED = "flagged"


def outreach_changes(
    scored_df: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return a row each time a subscription enters or exits the list within the date range.

    ``scored_df`` must start one day before ``first_day`` so that day's changes can be detected. A
    subscription stays in the report for up to 11 days, but staff only need the changes.
    ``change`` is ``flagged`` on entry, or else the exit reason: ``cancelled``, ``left_window``,
    ``risk_fell``, or ``not_scored`` if there is no score for that day.
    """
    # Each subscription has at most one row per day and no date gaps, so lag/lead are adjacent days.
    period_window = Window.partitionBy(PERIOD_ID).orderBy("as_of")
    status = F.col("standing")
    next_day = F.col("tomorrow")
    is_entry = ~null_as_false(F.col("yesterday") == _FLAGGED)
    is_exit = ~null_as_false(next_day["standing"] == _FLAGGED) & (
        F.col("as_of") < last_day
    )
    changes = explode_records(
        [
            {
                "as_of": F.col("as_of"),
                "change": F.when(is_entry, status),
                "cancel_prob": F.col("cancel_prob"),
            },
            {
                "as_of": F.date_add("as_of", 1),
                "change": F.when(
                    is_exit, F.coalesce(next_day["standing"], F.lit("not_scored"))
                ),
                "cancel_prob": next_day["cancel_prob"],
            },
        ]
    )
    return (
        scored_df.withColumn("standing", _outreach_status())
        .withColumns(
            {
                "yesterday": F.lag(status).over(period_window),
                "tomorrow": F.lead(F.struct(status, "cancel_prob")).over(period_window),
            }
        )
        .filter(status == _FLAGGED)
        .select(PERIOD_ID, changes)
        .filter(F.isnotnull("change") & (F.col("as_of") >= first_day))
    )


def get_cancellations(tables: Tables, first_day: date, last_day: date) -> DataFrame:
    """Return periods cancelled in the date range, with any scoring ``exclusion`` reason."""
    cancelled_at = F.col("cancelled_at")
    end_exclusive = last_day + timedelta(days=1)
    return (
        tables.periods.filter(
            (cancelled_at >= timestamp_ntz_literal(first_day))
            & (cancelled_at < timestamp_ntz_literal(end_exclusive))
        )
        .join(get_plan_fees(tables, SCORING_RULES.plan_ids), "subscription_id", "left")
        .select(
            PERIOD_ID,
            "cancelled_at",
            "end_date",
            cohort_exclusion_reason().alias("exclusion"),
        )
    )


def first_reportable_day(cancellations: DataFrame) -> date | None:
    """Return the earliest outreach start date of the non-excluded :func:`get_cancellations` rows."""
    return (
        cancellations.filter(F.isnull("exclusion"))
        .agg(F.min(_outreach_start_date()))
        .first()[0]
    )


def warning_lead_time(cancellations: DataFrame, scored_df: DataFrame) -> DataFrame:
    """Return each :func:`get_cancellations` row with the day it was first flagged in advance.

    ``scored_df`` must go back to :func:`first_reportable_day`. ``reported_days`` counts the days in
    the outreach window before the cancellation, and ``lead_days`` the days from the first flag to
    the cancellation. ``outcome`` is ``warned`` if the period was flagged. Otherwise ``lead_days``
    is null and ``outcome`` gives the reason: ``low_risk``, ``not_paid``, ``other_plan``,
    ``early_cancel``, ``paused``, ``before_window``, or ``not_scored`` if the period had no score
    yet, usually because it had no delivery.

    Backfilled scores leak ratings and issues that arrived later, so lead times are slightly
    optimistic.
    """
    warning_stats = (
        scored_df.filter(F.isnotnull("cancelled_at") & ~_is_already_cancelled())
        .groupBy(PERIOD_ID)
        .agg(
            F.count_if(in_outreach_window()).alias("reported_days"),
            F.min(F.when(_outreach_status() == _FLAGGED, F.col("as_of"))).alias(
                "first_flagged"
            ),
        )
    )
    outcome = (
        F.when(F.isnotnull("first_flagged"), "warned")
        .when(F.col("reported_days") > 0, "low_risk")
        .when(F.isnotnull("exclusion"), F.col("exclusion"))
        .when(
            F.col("cancelled_at") <= _outreach_start_date().cast("timestamp_ntz"),
            "before_window",
        )
        .otherwise("not_scored")
    )
    return cancellations.join(warning_stats, PERIOD_ID, "left").select(
        PERIOD_ID,
        "cancelled_at",
        null_as_zero("reported_days").alias("reported_days"),
        "first_flagged",
        F.datediff("cancelled_at", "first_flagged").alias("lead_days"),
        outcome.alias("outcome"),
    )


def _outreach_start_date() -> Column:
    return F.date_sub(F.to_date("end_date"), max(OUTREACH_DAYS))


def _is_already_cancelled() -> Column:
    return null_as_false(F.col("cancelled_at") <= F.col("as_of").cast("timestamp_ntz"))


def _outreach_status() -> Column:
    return (
        F.when(_is_already_cancelled(), "cancelled")
        .when(~in_outreach_window(), "left_window")
        .when(~predicts_cancel(), "risk_fell")
        .otherwise(_FLAGGED)
    )
