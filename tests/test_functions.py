from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from renewcast.functions import numbers, orders, times
from renewcast.settings import QUERY_DATES

pytestmark = pytest.mark.usefixtures("as_if_large")

# This timestamp falls in the daylight saving time gap of the session time zone.
START = datetime(2024, 3, 10, 2, 30)


def evaluate(spark, *expressions):
    return list(spark.range(1).select(*expressions).first())


def spans(diff_fn, *durations):
    return [
        diff_fn(
            times.timestamp_ntz_literal(START),
            times.timestamp_ntz_literal(START + duration),
        )
        for duration in durations
    ]


def test_days_are_floored(spark):
    hour, day = timedelta(hours=1), timedelta(days=1)
    durations = (-hour, -day, day - timedelta(microseconds=1), day)
    assert evaluate(spark, *spans(times.floor_days, *durations)) == [-1, -1, 0, 1]
    assert evaluate(spark, *spans(times.days_apart, *durations)) == [0, 1, 0, 1]


def test_floor_months_reaches_three_at_92_days(spark):
    assert evaluate(
        spark, *spans(times.floor_months, timedelta(91), timedelta(92))
    ) == [2, 3]


def test_calendar_functions_ignore_session_time_zone(spark):
    start = times.timestamp_ntz_literal(START)
    assert evaluate(
        spark,
        times.truncate_to_hour(start),
        times.truncate_to_month(start),
        times.format_unpadded_date(start),
        times.add_days(start, -1),
    ) == [
        datetime(2024, 3, 10, 2),
        date(2024, 3, 1),
        "2024-3-10",
        datetime(2024, 3, 9, 2, 30),
    ]


def test_training_month_crosses_year_boundary():
    months = [QUERY_DATES.training_month(months_back) for months_back in (0, 2, 5)]
    assert months == [datetime(2024, 5, 1), datetime(2024, 3, 1), datetime(2023, 12, 1)]


def test_rounding_is_half_to_even_in_double_arithmetic(spark):
    rounded_df = spark.range(-2_000, 2_000).select(
        numbers.round_tenth(F.col("id") / 100)
    )
    assert [row[0] for row in rounded_df.collect()] == list(
        (np.arange(-2_000, 2_000) / 100).round(1)
    )


def test_cents_round_trip_is_exact_up_to_max_amount(spark):
    ids_df = spark.range(-5_000, 5_000)
    cents_df = ids_df.union(ids_df.select(10**12 - 5_001 - F.col("id")))
    amount = numbers.from_cents("id").cast("decimal(12,2)")
    assert cents_df.filter(numbers.to_cents(amount) != F.col("id")).isEmpty()


def test_exactly_fifteen_minutes_is_on_time(spark):
    offsets = [F.lit(value).cast("double") for value in (15, -15, 15.01, -15.01, None)]
    assert evaluate(spark, *map(orders.is_off_time, offsets)) == [
        False,
        False,
        True,
        True,
        False,
    ]


def test_valid_rating_is_null_for_negative_nan_and_null(spark):
    ratings = [
        F.lit(value).cast("double") for value in (0, 4.5, -1, float("nan"), None)
    ]
    assert evaluate(spark, *map(orders.valid_rating, ratings)) == [
        0,
        4.5,
        None,
        None,
        None,
    ]
