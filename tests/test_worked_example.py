"""Test features for 12 synthetic subscriptions against hand-calculated expected values."""

from datetime import datetime

import pytest

from renewcast.features.coverage import scoring_exclusions
from renewcast.features.scoring import scoring_features
from renewcast.features.training import training_features
from renewcast.settings import RunDates
from renewcast.sources.schemas import FEATURE_SOURCES
from renewcast.sources.tables import PERIOD_ID, Tables

TODAY = datetime(2024, 6, 30)
RUN_DATES = RunDates(
    datetime(2024, 1, 1), datetime(2024, 5, 15), as_of=TODAY, now=TODAY
)

# Mimic a raw export: one CSV per table, "orders" under its source name, a float-formatted ID (1.0).
SOURCE_CSV_DATA = {
    "subscriptions": "id,fee | 1,29 | 2,39 | 6,79",
    "user_subscriptions": """
        id,user_id,start_date,end_date,cancelled_at,is_trial,subscription_id,promo_id
        1,10,2024-01-01,2024-01-31,,0,2,
        2,10,2024-02-01,2024-03-02,2024-02-09 10:00:00,0,2,
        3,10,2024-05-03,2024-06-02,,0,2,
        4,20,2024-02-01,2024-03-03,,0,6,
        5,20,2024-03-11,2024-04-10,,0,2,
        6,20,2024-06-10,2024-07-10,,0,2,
        7,30,2024-06-05,2024-07-05,2024-06-09 00:00:00,0,2,1.0
        8,40,2024-06-15,2024-07-15,2024-06-18 23:00:00,0,2,
        9,50,2024-06-16,2024-07-16,,0,2,
        10,60,2024-03-01,2024-04-02,2024-03-20 00:00:00,0,2,
        11,70,2024-06-10,2024-07-10,,1,2,
        12,80,2024-03-01,2024-03-31,2024-03-20 00:00:00,0,99,""",
    "orders": """
        id,schedule_on,status,user_subscription_id
        101,2024-01-01,5,1 | 102,2024-01-10,8,1 | 103,2024-01-10,8,1 | 104,2024-01-31,5,1
        105,2024-02-01,5,1 | 201,2024-02-03,5,2 | 202,2024-02-05,6,2 | 301,2024-05-10,5,3
        401,2024-02-10,10,4 | 501,2024-03-20,5,5 | 502,2024-03-25,7,5 | 601,2024-06-12,5,6
        602,2024-06-20,10,6 | 603,2024-06-28,5,6 | 604,2024-07-02,5,6 | 701,2024-06-06,5,7
        801,2024-06-16,5,8 | 901,2024-06-30,5,9 | 1001,2024-03-05,5,10 | 1101,2024-06-12,5,11
        1201,2024-03-05,5,12""",
    "order_details": """
        order_id,user_delivery_time,total_saving
        101,12:00,10.00 | 101,13:00,10.00 | 104,12:00,25.50 | 104,12:00,25.50 | 501,12:00,50.00
        601,12:00,20.00 | 603,12:00,30.25 | 701,12:00,5.00 | 801,12:00,5.00 | 901,12:00,
        1101,12:00,5.00""",
    "order_issue": "order_id,issue_id | 102,3 | 104,1 | 104,2 | 603,1",
    "meal_ratings": """
        order_id,rating
        101,5 | 101,3 | 104,2 | 202,-1 | 401,5 | 501,4 | 601,4 | 603,4 | 603,5 | 901,3""",
    "order_histories": """
        order_id,status,expected_time,created_at
        101,1,2024-01-01 12:00:00,2024-01-01 08:00:00
        101,5,2024-01-01 12:00:00,2024-01-01 12:16:00
        104,5,2024-01-31 12:00:00,2024-01-31 12:15:00
        201,5,2024-02-03 12:00:00,2024-02-03 11:40:00
        501,5,2024-03-20 12:00:00,2024-03-20 13:00:00
        501,10,2024-03-20 12:00:00,2024-03-20 12:50:00
        502,7,2024-03-25 12:00:00,2024-03-25 12:00:00
        601,5,2024-06-12 12:00:00,2024-06-12 12:30:00
        603,5,,2024-06-28 12:00:00
        701,5,2024-06-06 12:00:00,""",
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    export_dir = tmp_path_factory.mktemp("export")
    for table_name, csv_text in SOURCE_CSV_DATA.items():
        lines = [
            line.strip() for line in csv_text.replace("|", "\n").strip().splitlines()
        ]
        (export_dir / f"{table_name}.csv").write_text("\n".join(lines) + "\n")
    return Tables.from_csv(spark, str(export_dir), FEATURE_SOURCES)


def collect_columns(df, columns):
    rows = df.orderBy(PERIOD_ID).collect()
    return {column: [row[column] for row in rows] for column in columns}


def test_training_features(tables):
    expected = {
        # Excluded periods: 3 (lapsed), 10 (paused), 12 (no matching plan) and 4 (no delivered
        # orders). Period 4 still contributes to both means used to impute missing ratings.
        PERIOD_ID: [1, 2, 5],
        # Period 1 is labelled "cancel": the next period is cancelled nine days after it ends.
        "actual_Y": ["cancel", "cancel", "renew"],
        # The gap to the next start date is 92 days for period 2 and 91 days for period 5.
        "subscription_type": ["new", "new", "renew"],
        # Order 101 has two detail rows and two ratings, so the joins fan out.
        "delivered_orders": [3, 1, 1],
        "otif_late": pytest.approx([4 / 7, 1 / 2, 0]),
        "avg_rating": pytest.approx([3.6, (3.6 + 5 + 4) / 3, 4]),
        "last_order_rating": [2, (2 + 2 + 5) / 3, (2 + 2 + 5) / 3],
        "total_cancel": [2, 0, 0],
        "order_cancel": [1, 0, 0],
        "payment_declined_orders": [0, 1, 1],
        "payment_fail": [0, 1, 1],
        "total_order_issues": [2, 0, 0],
        "issue_count": [2, 0, 0],
        "saving": [6.5, -39, 11],
        "last_failed_order": [False, True, True],
        "last_order_OTIF": [True, False, True],
        "last_order_issue": [True, False, False],
        "no_order_days": [0, 26, 16],
        "remaining_days_sub": [0, 26, 16],
    }
    assert collect_columns(training_features(tables, RUN_DATES), expected) == expected


def test_scoring_features(tables):
    expected = {
        PERIOD_ID: [6, 7, 9],
        "actual_Y": ["renew", "cancel", "renew"],
        "subscription_type": ["renew", "new", "new"],
        "delivered_orders": [3, 1, 1],
        "total_order_issues": [1, 0, 0],
        "issue_count": [1, 0, 0],
        # Half-even rounding converts 11.25 to 11.2.
        "saving": [11.2, -34.0, -39.0],
        "avg_rating": [4.3, 3.7, 3.0],
        "otif_late": [33.3, 0.0, 0.0],
        "last_order_rating": [4.0, 4.0, 3.0],
        "last_failed_order": [False, False, True],
        "last_order_OTIF": [False, True, False],
        "last_order_issue": [True, False, False],
        "no_order_days": [2, 24, 0],
        "remaining_days_sub": [10, 5, 16],
    }
    assert collect_columns(scoring_features(tables, TODAY, TODAY), expected) == expected


def test_scoring_exclusions(tables):
    expected = {
        PERIOD_ID: [6, 7, 8, 9, 11],
        "outcome": [
            "reported",
            "reported",
            "early_cancel",
            "outside_window",
            "not_paid",
        ],
    }
    assert collect_columns(scoring_exclusions(tables, TODAY), expected) == expected
