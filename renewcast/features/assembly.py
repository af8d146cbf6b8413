"""Feature pipeline that builds the 17 features, shared by training and scoring.

Order-level facts are summed per subscription in a single aggregation. Missing ratings are then
imputed with cohort means. Subscriptions without a delivery are dropped only after imputation, so
they still contribute to the means.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewcast.features import measures
from renewcast.features.measures import amount_if, at_least_one
from renewcast.features.order_facts import join_orders_to_periods, with_all_facts
from renewcast.functions.numbers import ColumnOrName, safe_divide, to_cents
from renewcast.functions.orders import is_delivered
from renewcast.runtime import run_concurrently
from renewcast.sources.tables import Tables

# The names of the 17 features, in the column order of every feature table.
FEATURES = (
    "last_order_rating",
    "last_failed_order",
    "last_order_OTIF",
    "last_order_issue",
    "subscription_type",
    "saving",
    "delivered_orders",
    "avg_rating",
    "total_order_issues",
    "payment_declined_orders",
    "total_cancel",
    "no_order_days",
    "remaining_days_sub",
    "otif_late",
    "order_cancel",
    "payment_fail",
    "issue_count",
)


@dataclass(frozen=True)
class OrderCountingPolicy:
    """Controls how orders are counted in the features.

    With ``weighted``, an order counts once per distinct detail row, and in the late rate once per
    pair of a detail row and a rating row. With ``needs_details``, a delivery only qualifies its
    subscription if it has a detail row.
    """

    weighted: bool
    needs_details: bool


TRAINING_COUNTING = OrderCountingPolicy(weighted=True, needs_details=False)
UNWEIGHTED_COUNTING = OrderCountingPolicy(weighted=False, needs_details=False)
SCORING_COUNTING = OrderCountingPolicy(weighted=False, needs_details=True)


def build_cohort_facts(
    tables: Tables,
    build_cohort: Callable[[], DataFrame],
    until: ColumnOrName = "end_date",
) -> DataFrame:
    """Build the order-level facts for a cohort, from each period's start through ``until``."""
    # Run concurrently: each step triggers a small Spark job to find an id range or hot keys.
    facts, cohort, hot_keys = run_concurrently(
        tables.spark,
        lambda: with_all_facts(tables.orders, tables),
        build_cohort,
        lambda: tables.busy_periods,
    )
    return join_orders_to_periods(facts, cohort, hot_keys, until)


def aggregate_feature_totals(
    facts: DataFrame, keys: Sequence[str], policy: OrderCountingPolicy
) -> DataFrame:
    """Aggregate facts by ``keys`` into ``last_order`` and the sums the features derive from."""
    weight = at_least_one("detail_rows") if policy.weighted else F.lit(1)
    late_weight = weight * at_least_one("rating_rows") if policy.weighted else weight
    is_qualifying = is_delivered()
    if policy.needs_details:
        is_qualifying &= F.col("detail_rows") > 0
    amounts = {
        **measures.activity_amounts_with_issues(weight),
        **measures.rating_amounts(weight),
        "saving_cents": amount_if(is_delivered(), F.col("saving_cents")),
        "late_orders": amount_if(~F.col("otif"), late_weight),
        "timed_orders": late_weight,
        "qualifying_orders": amount_if(is_qualifying),
        "fanout_orders": amount_if(F.greatest("detail_rows", "rating_rows") > 1),
    }
    return measures.aggregate_with_distinct_times(
        facts, keys, amounts, last_order=measures.last_order_struct()
    )


def with_features(
    totals: DataFrame, silent_until: Column, per_day: str | None = None
) -> DataFrame:
    """Derive all features except ``remaining_days_sub`` from :func:`aggregate_feature_totals`.

    Values are not rounded.
    """
    imputed = measures.with_imputed_columns(
        totals,
        per_day,
        avg_rating=measures.average_rating_imputation(),
        last_order_rating=measures.last_rating_imputation(),
    )
    return imputed.filter("qualifying_orders > 0").withColumns(
        {
            **measures.last_order_columns(silent_until),
            "saving": (F.col("saving_cents") - to_cents("fee")) / 100,
            "otif_late": safe_divide("late_orders", "timed_orders"),
        }
    )
