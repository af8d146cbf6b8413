"""Business rules for order statuses, ratings and delivery times."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from renewcast.functions.numbers import ColumnOrName, to_column, null_as_false
from renewcast.functions.times import minutes_between
from renewcast.settings import ON_TIME_MINUTES

# Status codes shared by orders and their status history. All received orders reached the user, but
# only delivered ones count towards savings and punctuality.
STATUS_DELIVERED = 5
RECEIVED_STATUSES = (5, 10)
DECLINED_STATUSES = (6, 7)
STATUS_CANCELLED = 8

# Sentinel value for "not rated".
NOT_RATED = -1


def is_delivered(status: ColumnOrName = "status") -> Column:
    return to_column(status) == STATUS_DELIVERED


def is_received(status: ColumnOrName = "status") -> Column:
    return to_column(status).isin(*RECEIVED_STATUSES)


def is_declined(status: ColumnOrName = "status") -> Column:
    return to_column(status).isin(*DECLINED_STATUSES)


def is_cancelled(status: ColumnOrName = "status") -> Column:
    return to_column(status) == STATUS_CANCELLED


def valid_rating(rating: ColumnOrName = "rating") -> Column:
    """Return the rating, or null if it is missing, NaN or the ``NOT_RATED`` sentinel."""
    rating = to_column(rating)
    return F.when(~F.isnan(rating) & (rating != NOT_RATED), rating)


def delivery_offset() -> Column:
    """Return the minutes by which a history row preceded its expected time; negative means late."""
    return minutes_between("created_at", "expected_time")


def is_too_early(offset: ColumnOrName) -> Column:
    return to_column(offset) > ON_TIME_MINUTES


def is_too_late(offset: ColumnOrName) -> Column:
    return to_column(offset) < -ON_TIME_MINUTES


def is_off_time(offset: ColumnOrName) -> Column:
    """Check whether the offset exceeds the tolerance in either direction. Null counts as on time."""
    return null_as_false(F.abs(offset) > ON_TIME_MINUTES)
