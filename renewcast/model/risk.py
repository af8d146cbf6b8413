"""Outputs built from the scored cohort: the outreach report, risk ranking and revenue at risk."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewcast.features.cohorts import LABEL, RENEW, has_label
from renewcast.functions.numbers import to_money, null_as_zero
from renewcast.functions.times import (
    format_unpadded_date,
    timestamp_ntz_literal,
    add_days,
)
from renewcast.model.classifier import PREDICTION
from renewcast.model.metrics import predicts_cancel
from renewcast.operators.sequences import with_row_number
from renewcast.settings import OUTREACH_DAYS
from renewcast.sources.schemas import Schema
from renewcast.sources.tables import PERIOD_ID

IN_PROGRESS = "InProgress"

REPORT_SCHEMA: Schema = {
    PERIOD_ID: "bigint",
    "remaining_days_sub": "bigint",
    "date": "string",
    "cancelled_at": "timestamp_ntz",
    LABEL: "string",
    PREDICTION: "string",
    "cancel_prob": "double",
    "renew_prob": "double",
}


def in_outreach_window() -> Column:
    """Check whether the period is close to ending but still leaves enough time for outreach."""
    return F.col("remaining_days_sub").between(*OUTREACH_DAYS)


def build_report_rows(scored_df: DataFrame, as_of: Column, now: datetime) -> DataFrame:
    """Filter scored rows to the outreach window and add a ``date`` column from ``as_of``.

    A period that is still running at ``now`` has not renewed yet and is labelled ``InProgress``.
    """
    is_in_progress = timestamp_ntz_literal(now) < add_days(
        as_of, F.col("remaining_days_sub")
    )
    outcome = F.when(has_label(RENEW) & is_in_progress, IN_PROGRESS).otherwise(
        F.col(LABEL)
    )
    return scored_df.filter(in_outreach_window()).withColumns(
        {"date": format_unpadded_date(as_of), LABEL: outcome}
    )


def rank_by_risk(scored_df: DataFrame) -> DataFrame:
    """Add a 1-based ``risk_rank`` by descending ``cancel_prob``, breaking ties by ascending id."""
    return with_row_number(scored_df, [F.desc("cancel_prob"), PERIOD_ID], "risk_rank")


def revenue_at_risk(scored_df: DataFrame) -> DataFrame:
    """Aggregate fees due, cancelled and at risk by days remaining in the period.

    ``fees_at_risk`` weights each non-cancelled period's fee by its uncalibrated ``cancel_prob``.
    """
    fee = F.col("fee")
    is_open = F.isnull("cancelled_at")
    return scored_df.groupBy("remaining_days_sub").agg(
        F.count("*").alias("subscription_count"),
        to_money(F.sum(fee)).alias("fees_due"),
        to_money(F.sum(F.when(~is_open, fee))).alias("fees_cancelled"),
        F.count_if(is_open & predicts_cancel()).alias("flagged"),
        null_as_zero(F.sum(F.when(is_open, fee * F.col("cancel_prob")))).alias(
            "fees_at_risk"
        ),
    )
