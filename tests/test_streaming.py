"""Test that streaming tables match a brute-force reference after a simulated crash and restart."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from renewcast.sources.tables import Tables
from renewcast.streaming.alerts import LateDeliveryAlerts
from renewcast.streaming.base import Pace, read_stream
from renewcast.streaming.status_log import (
    HourlyPunctuality,
    PaymentRetrySessions,
    TopStatus,
)
from renewcast.streaming.subscriptions import ActivityCounters, RatingAverages
from tests import made_up
from tests.comparing import assert_same_rows

pytestmark = pytest.mark.usefixtures("as_if_large")

SOURCE_ROWS = made_up.generate_edge_case_tables(seed=1)
ORDER_HISTORY_ROWS = SOURCE_ROWS["order_histories"]
QUARTER_HOUR = timedelta(minutes=15)


@pytest.fixture
def feed(spark, tmp_path):
    """Run a job on two micro-batches, delete the last checkpoint commit, and resume with a third."""

    def run(make_job, *table_names):
        def write_and_process(job, *batch_ids):
            for name in table_names:
                for batch_id in batch_ids:
                    path = tmp_path / name / f"{batch_id}.parquet"
                    made_up.write_table(path, name, SOURCE_ROWS[name][batch_id::3])
            streams = [
                read_stream(spark, str(tmp_path / name), name, 1)
                for name in table_names
            ]
            job.start(*streams, pace=Pace(state_partitions=2)).awaitTermination()

        table_path = tmp_path / "table"
        write_and_process(make_job(str(table_path)), 0, 1)
        for commit_file in ("1", ".1.crc"):
            (table_path / "checkpoint" / "commits" / commit_file).unlink()
        resumed_job = make_job(str(table_path))
        write_and_process(resumed_job, 2)
        return resumed_job.read().collect()

    return run


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups.items()


def iter_in_period_orders():
    period_bounds = {
        id_: (start, end)
        for id_, _, start, end, *_ in SOURCE_ROWS["user_subscriptions"]
    }
    for order in SOURCE_ROWS["meal_orders"]:
        start, end = period_bounds.get(order[3], (None, None))
        if start and end and order[1] and start <= order[1] <= end:
            yield order


def test_top_status(spark, feed):
    def sort_key(row):
        _, status, promised, created = row
        status_desc = math.inf if status is None else -status
        return status_desc, created or datetime.max, promised or datetime.max

    expected = [
        (*min(rows, key=sort_key), len(rows))
        for _, rows in group_by_key((r[0], r) for r in ORDER_HISTORY_ROWS)
    ]
    assert_same_rows(
        feed(lambda path: TopStatus(spark, path), "order_histories"), expected
    )


def test_hourly_punctuality(spark, feed):
    def classify_delivery(promised, created):
        if promised is None:
            return "none"
        if abs(promised - created) <= QUARTER_HOUR:
            return "on time"
        return "early" if created < promised else "late"

    labels_by_hour = group_by_key(
        (
            created.replace(minute=0, second=0, microsecond=0),
            classify_delivery(promised, created),
        )
        for _, status, promised, created in set(ORDER_HISTORY_ROWS)
        if status == 5 and created
    )
    expected = [
        (
            hour,
            len(labels),
            *[Counter(labels)[label] for label in ("none", "early", "late", "on time")],
        )
        for hour, labels in labels_by_hour
    ]
    assert_same_rows(
        feed(lambda path: HourlyPunctuality(spark, path), "order_histories"), expected
    )


def test_payment_retry_sessions(spark, feed):
    attempts = {
        (order_id, ts, status)
        for order_id, status, _, ts in ORDER_HISTORY_ROWS
        if status in (6, 7) and ts
    }
    sessions = []
    for order_id, ts, _ in sorted(attempts):
        if (
            sessions
            and sessions[-1][0] == order_id
            and ts - sessions[-1][2] <= 2 * QUARTER_HOUR
        ):
            sessions[-1][2:] = ts, sessions[-1][3] + 1
        else:
            sessions.append([order_id, ts, ts, 1])
    actual = feed(lambda path: PaymentRetrySessions(spark, path), "order_histories")
    assert_same_rows(actual, sessions)


def test_late_arriving_attempt_merges_two_sessions(spark, tmp_path):
    noon = datetime(2024, 6, 1, 12)
    landing_dir = tmp_path / "landing"
    job = PaymentRetrySessions(spark, str(tmp_path / "sessions"))
    for batch_id, (minute_offsets, expected_count) in enumerate(
        [((0, 60), 2), ((30,), 1)]
    ):
        rows = [
            (1, 6, None, noon + timedelta(minutes=offset)) for offset in minute_offsets
        ]
        made_up.write_table(
            landing_dir / f"{batch_id}.parquet", "order_histories", rows
        )
        job.start(
            read_stream(spark, str(landing_dir), "order_histories")
        ).awaitTermination()
        assert job.read().count() == expected_count
    assert job.read().collect() == [(1, noon, noon + timedelta(hours=1), 3)]


def test_activity_counters(spark, feed, awkward_folder):
    expected = []
    for period_id, orders in group_by_key(
        (order[3], order) for order in iter_in_period_orders()
    ):
        status_counts = Counter(order[2] for order in orders)
        latest_order = max(orders, key=lambda order: (order[1], order[0]))
        counts = (
            len(orders),
            status_counts[5] + status_counts[10],
            status_counts[8],
            status_counts[6] + status_counts[7],
        )
        expected.append((period_id, *counts, *latest_order[:2]))
    static_tables = Tables.from_parquet(spark, awkward_folder)
    assert_same_rows(
        feed(lambda path: ActivityCounters(static_tables, path), "meal_orders"),
        expected,
    )


def test_rating_averages(spark, feed, awkward_folder):
    period_by_order = {order[0]: order[3] for order in iter_in_period_orders()}
    ratings_by_period = group_by_key(
        (period_by_order[order_id], rating)
        for order_id, rating in {row[:2] for row in SOURCE_ROWS["meal_ratings"]}
        if order_id in period_by_order
        and rating not in (None, -1)
        and not math.isnan(rating)
    )
    expected = [
        (period_id, len(ratings), sum(ratings) / len(ratings), min(ratings))
        for period_id, ratings in ratings_by_period
    ]
    static_tables = Tables.from_parquet(spark, awkward_folder)
    assert_same_rows(
        feed(lambda path: RatingAverages(static_tables, path), "meal_ratings"), expected
    )


def test_late_delivery_alerts(spark, feed):
    issues_by_order = dict(
        group_by_key(
            (row[0], row[1:3])
            for row in SOURCE_ROWS["order_issue"]
            if row[1] and row[2]
        )
    )
    expected = {
        (
            order_id,
            delivered,
            issue_type,
            reported,
            (reported - delivered) / timedelta(minutes=1),
        )
        for order_id, status, promised, delivered in set(ORDER_HISTORY_ROWS)
        if status == 5
        and promised
        and delivered
        and abs(promised - delivered) > QUARTER_HOUR
        for issue_type, reported in issues_by_order.get(order_id, [])
        if delivered <= reported <= delivered + timedelta(hours=24)
    }
    actual = feed(
        lambda path: LateDeliveryAlerts(spark, path), "order_histories", "order_issue"
    )
    assert expected
    assert_same_rows(actual, expected)
