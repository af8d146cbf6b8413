"""Retention uplift from contacting flagged subscribers."""

import string
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewcast.analytics.churn import closed_periods
from renewcast.functions.numbers import null_as_false, null_as_zero, safe_divide
from renewcast.functions.rows import nulls_last_sort_keys
from renewcast.operators.skew import find_hot_keys, join_lookup, join_parent
from renewcast.runtime import materialize
from renewcast.sources.tables import PERIOD_ID, Tables


def outreach_uplift(tables: Tables, today: datetime) -> DataFrame:
    """Compute the renewal rate and lift of contacted flagged periods, by first offer and in total.

    Staff contact urgent cases more often, so ``baseline_rate``, the rate of all uncontacted
    periods, is a biased comparison. ``expected_rate`` is the rate of uncontacted periods with the
    same priority mix, and ``lift`` is measured against it.
    """
    segment_counts = materialize(
        _get_flagged_periods_with_offer(tables, today)
        # Wrap priority in a struct so that the join on it is null-safe.
        .groupBy(F.struct("priority").alias("priority"), "offer").agg(
            F.count("*").alias("periods"), F.count_if("continued").alias("renewed")
        )
    )
    uncontacted = segment_counts.filter(F.isnull("offer"))
    period_count = null_as_zero(F.sum("periods"))
    renewal_rate = safe_divide(F.sum("renewed"), F.sum("periods"))
    peer_rates = uncontacted.select(
        "priority", safe_divide("renewed", "periods").alias("peer_rate")
    )
    contacted = segment_counts.filter(F.isnotnull("offer"))
    contacted_with_peers = join_lookup(
        contacted, peer_rates, ["priority"], ["offer"], "left"
    )

    uncontacted_count, baseline_value = uncontacted.agg(
        period_count, renewal_rate
    ).first()
    baseline_rate = F.lit(baseline_value).cast("double")
    expected_rate = safe_divide(
        F.sum(F.col("periods") * F.coalesce("peer_rate", baseline_rate)), period_count
    )
    metrics = [
        period_count.alias("contacted"),
        renewal_rate.alias("renewal_rate"),
        F.lit(uncontacted_count).cast("long").alias("uncontacted"),
        baseline_rate.alias("baseline_rate"),
        expected_rate.alias("expected_rate"),
        safe_divide(renewal_rate, expected_rate).alias("lift"),
    ]
    total = contacted_with_peers.agg(
        F.lit(True).alias("is_total"), F.lit("all").alias("offer"), *metrics
    )
    return total.unionByName(
        contacted_with_peers.groupBy("offer").agg(
            F.lit(False).alias("is_total"), *metrics
        )
    )


def _get_flagged_periods_with_offer(tables: Tables, today: datetime) -> DataFrame:
    """Return closed periods flagged before any cancellation; ``offer`` is null if uncontacted."""
    first_flags = (
        tables["outreach_flags"]
        .filter(F.isnotnull("flagged_on"))
        .groupBy(PERIOD_ID)
        .agg(
            F.min(F.struct("flagged_on", *nulls_last_sort_keys("priority"))).alias(
                "flag"
            )
        )
        .select(PERIOD_ID, "flag.flagged_on", "flag.priority")
    )
    flagged_periods = materialize(
        closed_periods(tables, today)
        .join(first_flags, PERIOD_ID)
        .filter(~null_as_false(F.col("cancelled_at") <= F.col("flagged_on")))
        .select(PERIOD_ID, "flagged_on", "end_date", "priority", "continued")
    )
    contacts = tables["outreach_contacts"]
    hot_keys = find_hot_keys(contacts, PERIOD_ID)
    first_offers = (
        join_parent(
            contacts, flagged_periods, hot_keys, spread_by=["contacted_at", "offer"]
        )
        .filter(F.col("contacted_at").between(F.col("flagged_on"), F.col("end_date")))
        .groupBy(PERIOD_ID)
        .agg(
            F.min(F.struct("contacted_at", _normalize_offer().alias("offer")))[
                "offer"
            ].alias("offer")
        )
    )
    return flagged_periods.join(first_offers, PERIOD_ID, "left")


def _normalize_offer() -> Column:
    """Trim the offer and lowercase its ASCII letters; null or empty values become ``none``."""
    normalized = F.translate(
        F.trim("offer"), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.when(normalized != "", normalized).otherwise("none")
