"""Test reports on small synthetic inputs against hand-computed values and invariants."""

import math
from datetime import date, datetime
from decimal import Decimal
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from renewcast.catalog import QUERIES
from renewcast.model.diagnostics import feature_drift
from renewcast.model.examples import INPUT_TYPES
from tests import made_up
from tests.comparing import assert_same_rows

PLANS = [(1, Decimal(10)), (2, Decimal(40)), (6, Decimal(70))]


def parse_timestamp(month_day: str | None) -> datetime | None:
    return month_day and datetime.fromisoformat(f"2024-{month_day}")


def make_period(id_, user, start, end, cancelled=None, plan=2, trial=0) -> tuple:
    return (
        id_,
        user,
        parse_timestamp(start),
        parse_timestamp(end),
        parse_timestamp(cancelled),
        trial,
        plan,
        None,
    )


@pytest.fixture
def ask(spark, tmp_path_factory):
    def run_query(name: str, **tables) -> list:
        folder = tmp_path_factory.mktemp(name)
        made_up.write_tables(folder, {"subscriptions": PLANS, **tables})
        return QUERIES[name](spark, str(folder)).collect()

    return run_query


def test_fee_movements(ask):
    periods = [
        make_period(1, 1, "02-01 18:00", "03-01"),
        make_period(2, 1, "03-01", "03-31", plan=6),
        make_period(3, 1, "03-20", "04-19", plan=1),
        make_period(4, 2, "01-15", "02-14"),
        make_period(5, 2, "05-20", "06-19", plan=6),
        make_period(6, 3, "04-20", "05-19", trial=1),
        make_period(7, 3, "04-20", "05-19", plan=99),
        make_period(8, 3, "05-02", "05-31"),
    ]
    # Columns: month, then opening, new, returned, upgrade, downgrade, lost and closing fees.
    assert sorted(ask("fee_movements", user_subscriptions=periods)) == [
        (date(2024, 2, 1), 0, 80, 0, 0, 0, 0, 80),
        (date(2024, 3, 1), 80, 0, 0, 30, 0, 40, 70),
        (date(2024, 4, 1), 70, 0, 0, 0, 60, 0, 10),
        (date(2024, 5, 1), 10, 0, 0, 0, 0, 10, 0),
        (date(2024, 6, 1), 0, 0, 70, 0, 0, 0, 70),
    ]


def test_fee_movements_reconcile_opening_and_closing_fees(spark, awkward_folder):
    months = sorted(QUERIES["fee_movements"](spark, awkward_folder).collect())
    assert len(months) > 12
    assert all(
        previous.closing_fees == current.opening_fees
        for previous, current in pairwise(months)
    )
    for _, opening, new, returned, upgrade, downgrade, lost, closing in months:
        assert closing == opening + new + returned + upgrade - downgrade - lost


def test_survival_curve(ask):
    periods = [
        make_period(1, 1, "01-01", "01-11"),
        make_period(2, 1, "01-22", "01-27"),
        make_period(3, 2, "01-01", "01-11"),
        make_period(4, 2, "01-21 23:59", "01-31"),
        make_period(5, 3, "06-20", "07-20"),
        make_period(6, 4, "06-10", "07-10"),
        make_period(7, 5, "07-01", "07-31"),
    ]
    assert_same_rows(
        ask("survival_curve", user_subscriptions=periods),
        [
            ("first", 10, 4, 1, 1, 0.75),
            ("first", 20, 2, 0, 1, 0.75),
            ("first", 30, 1, 1, 0, 0.0),
            ("comeback", 5, 1, 1, 0, 0.0),
        ],
    )


def test_feature_drift(spark):
    def make_features(ratings: list):
        constant_columns = {
            name: F.lit(0).cast(dtype) for name, dtype in INPUT_TYPES.items()
        }
        ratings_df = spark.createDataFrame(
            [(rating,) for rating in ratings], "value double"
        )
        return ratings_df.withColumns(
            {**constant_columns, "avg_rating": F.col("value")}
        )

    drift_df = feature_drift(
        make_features([1.0] * 6 + [2.0] * 4), make_features([0.5, 1.5, 2.0, 9.0, None])
    )
    actual = {row.feature: row[1:] for row in drift_df.collect()}
    # Bins: <= 1, (1, 2], > 2 and null. Additive smoothing adds 0.5 to each bin count.
    shares = zip(
        [6.5 / 12, 4.5 / 12, 0.5 / 12, 0.5 / 12], [1.5 / 7, 2.5 / 7, 1.5 / 7, 1.5 / 7]
    )
    psi = sum(
        (scoring - training) * math.log(scoring / training)
        for training, scoring in shares
    )
    assert actual.pop("avg_rating") == (4, 10, 5, pytest.approx(psi))
    assert set(actual.values()) == {(1, 10, 5, 0.0)} and len(actual) == 10


def test_point_in_time_features_ignore_records_after_cutoff(ask):
    base_tables = {
        "user_subscriptions": [
            make_period(1, 1, "03-01", "03-31", cancelled="03-21 00:01"),
            make_period(2, 2, "03-01", "03-31", cancelled="03-21"),
        ],
        "meal_orders": [
            (1, parse_timestamp("03-02"), 5, 1),
            (2, parse_timestamp("03-10"), 5, 1),
            (3, parse_timestamp("03-12"), 6, 1),
            (4, parse_timestamp("03-17 12:00"), 8, 1),
            (9, parse_timestamp("03-02"), 5, 2),
        ],
        "order_issue": [
            (1, 3, parse_timestamp("03-21"), None),
            (1, 4, parse_timestamp("03-03"), None),
        ],
        "meal_ratings": [
            (1, 2.0, parse_timestamp("03-03"), None),
            (2, 5.0, parse_timestamp("03-21"), None),
        ],
        "order_histories": [
            (1, 5, parse_timestamp("03-02 12:00"), parse_timestamp("03-02 12:16"))
        ],
    }
    future_rows = {
        "meal_orders": [(5, parse_timestamp("03-21 00:01"), 5, 1)],
        "order_issue": [
            (2, 3, parse_timestamp("03-21 00:01"), None),
            (3, 3, None, None),
        ],
        "meal_ratings": [(1, 1.0, parse_timestamp("03-22"), None)],
        "order_histories": [
            (1, 9, None, parse_timestamp("03-25")),
            (2, 5, parse_timestamp("03-10"), parse_timestamp("03-22")),
        ],
    }
    full_tables = {
        name: rows + future_rows.get(name, []) for name, rows in base_tables.items()
    }
    for tables in (base_tables, full_tables):
        actual = ask("point_in_time_features", **tables)
        assert actual == [
            (1, parse_timestamp("03-21"), "cancel", 4, 2, 1, 1, 1, 3.5, 0.25, 3)
        ]


def test_type_leakage(ask):
    periods = [
        make_period(1, 1, "01-01", "01-31"),
        make_period(2, 1, "02-01", "03-02", cancelled="02-20"),
        make_period(3, 1, "05-03", "06-02"),
        make_period(4, 1, "06-03", "07-03"),
        make_period(5, 2, "01-01", "01-31", cancelled="01-20"),
        make_period(6, 2, "02-01", "03-02"),
        make_period(7, 2, "05-02", "06-01", cancelled="05-20"),
    ]
    # User 1 resubscribes after 92 days, which counts as a long gap; user 2 after only 91.
    assert_same_rows(
        ask("type_leakage", user_subscriptions=periods),
        [
            ("first_period", "new", 2, 1, 1 / 2),
            ("before_long_gap", "new", 1, 1, 1.0),
            ("continuing", "renew", 3, 1, 1 / 3),
        ],
    )


def test_feedback_lag_uses_first_valid_rating_or_issue(ask):
    actual = ask(
        "feedback_lag",
        meal_orders=[
            (order_id, parse_timestamp("06-01 23:00"), 5, None)
            for order_id in range(1, 5)
        ],
        meal_ratings=[
            (1, -1.0, parse_timestamp("06-01 23:30"), None),
            (1, 4.0, parse_timestamp("06-04"), None),
            (1, 5.0, parse_timestamp("06-09"), None),
            (2, 0.0, parse_timestamp("06-02"), None),
            (3, None, parse_timestamp("06-02"), None),
            (4, -1.0, parse_timestamp("06-02"), None),
        ],
        order_issue=[
            (1, None, parse_timestamp("06-02"), None),
            (1, 7, parse_timestamp("06-03"), None),
            (2, 7, None, None),
        ],
    )
    assert_same_rows(
        actual, [("rating", 1, 1, 0.5), ("rating", 3, 1, 1.0), ("issue", 2, 1, 1.0)]
    )
