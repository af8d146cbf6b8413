import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from renewcast.analytics.queries import outreach_uplift
from renewcast.model import outreach, queries
from renewcast.model.classifier import ChurnModel
from renewcast.plans.worklist import publish_worklist, build_worklist
from renewcast.settings import QUERY_DATES, OutreachRules
from renewcast.sources.csv_files import read_text_columns
from renewcast.sources.tables import Tables
from tests import made_up
from tests.comparing import assert_same_rows

REPORT_SCHEMA = (
    "user_subscription_id long, cancelled_at timestamp_ntz, cancel_prob double"
)


def june_date(day: int) -> date:
    return date(2024, 6, day)


def parse_timestamp(day: str | None) -> datetime | None:
    return day and datetime.fromisoformat(f"2024-{day}")


def make_period(
    id_: int, end: str, cancelled: str | None = None, user=None, trial=0, plan=2
) -> tuple:
    return (
        id_,
        user or id_,
        parse_timestamp(end) - timedelta(days=30),
        parse_timestamp(end),
        parse_timestamp(cancelled),
        trial,
        plan,
        None,
    )


class StubChurnModel:
    """Stub for the saved model that predicts cancellation for every subscription except ID 7."""

    def score(self, df):
        at_risk = F.col("user_subscription_id") != 7
        prediction = F.when(at_risk, "cancel").otherwise("renew")
        return df.withColumns(
            {"predicted_Y": prediction, "cancel_prob": at_risk.cast("double")}
        )


@pytest.fixture
def around_the_first(tmp_path, monkeypatch) -> str:
    monkeypatch.setattr(ChurnModel, "load", lambda path: StubChurnModel())
    periods = [
        make_period(1, "06-10"),
        make_period(2, "06-05"),
        make_period(3, "06-16"),
        make_period(4, "06-08", cancelled="06-03 09:00"),
        make_period(5, "06-20", cancelled="06-18"),
        make_period(6, "07-10", cancelled="07-01"),
        make_period(7, "06-25", cancelled="06-12 10:00"),
        make_period(8, "07-20", cancelled="06-30 23:59"),
        make_period(9, "06-20", cancelled="06-01", trial=1),
        make_period(10, "06-20", cancelled="06-02", plan=6),
        make_period(11, "06-12", cancelled="05-31 23:00"),
    ]
    # Renew periods 1-3 so they don't count as lapsed. Period 5 has no delivery.
    renewals = [make_period(100 + user, "07-25", user=user) for user in (1, 2, 3)]
    orders = [(row[0], row[2], 5, row[0]) for row in periods if row[0] != 5]
    tables = {
        "subscriptions": [(2, Decimal(40)), (6, Decimal(70))],
        "user_subscriptions": periods + renewals,
        "meal_orders": orders,
        "order_details": [(order[0], None, Decimal(1)) for order in orders],
    }
    return made_up.write_tables(tmp_path, tables)


@pytest.fixture(scope="module")
def scored(spark):
    """Return daily churn scores per subscription, starting on June 1.

    Each history is (remaining days on June 1, cancellation time, daily scores).
    """
    histories = {
        1: (16, None, [0.9, 0.9, 0.2, 0.6]),
        2: (6, None, [0.7, 0.7, 0.7, 0.7]),
        3: (12, datetime(2024, 6, 3, 9), [0.1, 0.8, 0.8, 0.8]),
        4: (12, None, [0.5, 0.5]),
        5: (12, datetime(2024, 6, 2), [0.4, 0.9, 0.9, 0.9]),
        6: (28, datetime(2024, 6, 9), [0.9, 0.9, 0.9, 0.9]),
        7: (12, datetime(2024, 5, 30), [0.9, 0.9, 0.9, 0.9]),
    }
    rows = [
        (
            june_date(1 + day),
            period_id,
            remaining_days - day,
            cancelled_at,
            "cancel" if prob >= 0.5 else "renew",
            prob,
        )
        for period_id, (remaining_days, cancelled_at, scores) in histories.items()
        for day, prob in enumerate(scores)
    ]
    return spark.createDataFrame(
        rows,
        "as_of date, user_subscription_id long, remaining_days_sub long,"
        " cancelled_at timestamp_ntz, predicted_Y string, cancel_prob double",
    )


def test_outreach_changes_returns_one_row_per_change_with_reason(scored):
    assert_same_rows(
        outreach.outreach_changes(
            scored, first_day=june_date(2), last_day=june_date(4)
        ).collect(),
        [
            (1, june_date(2), "flagged", 0.9),
            (1, june_date(3), "risk_fell", 0.2),
            (1, june_date(4), "flagged", 0.6),
            (2, june_date(3), "left_window", 0.7),
            (3, june_date(2), "flagged", 0.8),
            (3, june_date(4), "cancelled", 0.8),
            (4, june_date(3), "not_scored", None),
        ],
    )


def test_outreach_changes_compares_first_of_month_with_previous_day(
    spark, around_the_first
):
    assert_same_rows(
        queries.outreach_changes(
            spark, around_the_first, model_run="stand-in"
        ).collect(),
        [
            (1, june_date(6), "left_window", 1.0),
            (2, june_date(1), "left_window", 1.0),
            (3, june_date(1), "flagged", 1.0),
            (3, june_date(12), "left_window", 1.0),
            (4, june_date(4), "cancelled", 1.0),
            (6, june_date(25), "flagged", 1.0),
            (11, june_date(1), "cancelled", 1.0),
        ],
    )


def test_every_cancellation_in_month_has_lead_time_or_reason(spark, around_the_first):
    lead_times_df = queries.warning_lead_time(
        spark, around_the_first, model_run="stand-in"
    )
    assert_same_rows(
        lead_times_df.drop("cancelled_at").collect(),
        [
            (4, 11, date(2024, 5, 24), 10, "warned"),
            (5, 0, None, None, "not_scored"),
            (7, 3, None, None, "low_risk"),
            (8, 0, None, None, "before_window"),
            (9, 0, None, None, "not_paid"),
            (10, 0, None, None, "other_plan"),
        ],
    )


def test_only_flags_before_cancellation_count_as_warnings(scored):
    cancelled_df = scored.filter(
        "as_of = '2024-06-01' AND cancelled_at >= as_of"
    ).selectExpr(
        "user_subscription_id",
        "cancelled_at",
        "as_of + int(remaining_days_sub) AS end_date",
        "string(NULL) AS exclusion",
    )
    assert_same_rows(
        outreach.warning_lead_time(cancelled_df, scored)
        .drop("cancelled_at", "outcome")
        .collect(),
        [(3, 3, june_date(2), 1), (5, 1, None, None), (6, 0, None, None)],
    )


def test_uplift_compares_contacted_and_uncontacted_periods_by_priority(spark, tmp_path):
    priorities = {1: 1, 2: 1, 3: 2, 4: 1, 5: 2, 6: 3, 7: 1}
    periods = [
        make_period(id_, "04-30", cancelled="04-20" if id_ == 7 else None)
        for id_ in priorities
    ]
    tables = {
        "user_subscriptions": periods
        + [make_period(100 + n, "05-31", user=n) for n in (1, 3, 4, 6)],
        "outreach_flags": [
            (id_, parse_timestamp("04-20"), priority)
            for id_, priority in priorities.items()
        ]
        + [
            (5, parse_timestamp("04-21"), 1),
            (5, None, 1),
            (5, parse_timestamp("04-20"), None),
        ],
        "outreach_contacts": [
            (1, parse_timestamp("04-19"), "too early"),
            (2, parse_timestamp("05-01"), "too late"),
            (4, parse_timestamp("04-20"), " Gift "),
            (4, parse_timestamp("04-21"), "a later one"),
            (5, parse_timestamp("04-30"), "voucher"),
            (5, parse_timestamp("04-30"), "gift"),
            (6, parse_timestamp("04-25"), ""),
            (7, parse_timestamp("04-25"), "gift"),
        ],
    }
    assert_same_rows(
        outreach_uplift(spark, made_up.write_tables(tmp_path, tables)).collect(),
        [
            (True, "all", 3, 2 / 3, 3, 2 / 3, 13 / 18, 12 / 13),
            (False, "gift", 2, 1 / 2, 3, 2 / 3, 3 / 4, 2 / 3),
            (False, "none", 1, 1.0, 3, 2 / 3, 2 / 3, 3 / 2),
        ],
    )


def test_worklist_has_one_row_per_user(spark, tmp_path):
    user_by_period = {1: 10, 2: 10, 3: 10, 4: 20, 5: 20, 6: 30, 7: 40, 8: 50, 9: 60}
    source_rows = {
        "user_subscriptions": [
            make_period(id_, "07-10", user=user) for id_, user in user_by_period.items()
        ],
        "outreach_contacts": [
            (5, parse_timestamp("06-19 00:00:01"), None),
            (6, parse_timestamp("06-19"), None),
            (6, parse_timestamp("06-30 00:00:01"), None),
            (7, None, None),
        ],
    }
    tables = Tables.from_parquet(
        spark, made_up.write_tables(tmp_path / "tables", source_rows)
    )
    scores = {1: 0.99, 3: 0.7, 2: 0.7, 4: 0.9, 6: 0.7, 7: 0.49, 8: 0.8, 9: 0.5}
    cancelled_at = {1: parse_timestamp("06-30"), 8: parse_timestamp("06-30 00:00:01")}
    report_df = spark.createDataFrame(
        [(n, cancelled_at.get(n), p) for n, p in scores.items()], REPORT_SCHEMA
    )

    def publish(day: str, control_share: float):
        rules = OutreachRules(control_share=control_share)
        return publish_worklist(
            report_df, tables, str(tmp_path), parse_timestamp(day), rules
        )

    publish("06-01", control_share=1)
    publish("06-30", control_share=1)
    assert_same_rows(
        publish("06-30", control_share=0).collect(),
        [
            (10, 2, 2, 0.7, None, "call", 2),
            (
                20,
                1,
                4,
                0.9,
                parse_timestamp("06-19 00:00:01"),
                "recently_contacted",
                None,
            ),
            (30, 1, 6, 0.7, parse_timestamp("06-19"), "call", 3),
            (40, 1, 7, 0.49, None, "low_risk", None),
            (50, 1, 8, 0.8, None, "call", 1),
            (60, 1, 9, 0.5, None, "call", 4),
        ],
    )
    calls_df = read_text_columns(spark, str(tmp_path / "calls"))
    assert [row.user_id for row in calls_df.orderBy("position").collect()] == [
        "50",
        "10",
        "30",
        "60",
    ]
    control_df = spark.read.parquet(str(tmp_path / "control"))
    assert control_df.groupBy("as_of").count().collect() == [(june_date(1), 5)]


def test_control_group_is_ten_percent_and_stable_across_days(spark, tmp_path):
    source_rows = {
        "user_subscriptions": [
            make_period(n, "07-10", user=1 + n % 2_000) for n in range(4_000)
        ]
    }
    tables = Tables.from_parquet(spark, made_up.write_tables(tmp_path, source_rows))

    def get_control_group(
        period_ids: range, as_of: datetime, seed: int = 7
    ) -> set[int]:
        report_df = spark.createDataFrame(
            [(id_, None, 0.9) for id_ in period_ids], REPORT_SCHEMA
        )
        worklist_df = build_worklist(report_df, tables, as_of, OutreachRules(seed=seed))
        return {
            row.user_id for row in worklist_df.filter("action = 'control'").collect()
        }

    control_ids = get_control_group(range(2_000), QUERY_DATES.as_of)
    assert abs(len(control_ids) - 200) <= math.sqrt(2_000)
    assert get_control_group(range(2_000, 3_000), parse_timestamp("07-05")) == {
        u for u in control_ids if u <= 1_000
    }
    assert get_control_group(range(2_000), QUERY_DATES.as_of, seed=8) != control_ids
