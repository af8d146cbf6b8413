"""Numeric expressions with the null and rounding behaviour that the reports rely on."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

MONEY_TYPE = "decimal(22,2)"


def to_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false, so that its negation keeps rows with nulls."""
    return F.coalesce(condition, F.lit(False))


def null_as_zero(value: ColumnOrName) -> Column:
    return F.coalesce(to_column(value), F.lit(0))


def to_money(amount: ColumnOrName) -> Column:
    """Cast an amount to a decimal with cent precision, treating null as 0."""
    return null_as_zero(amount).cast(MONEY_TYPE)


def to_cents(amount: ColumnOrName) -> Column:
    """A ``decimal(12,2)`` as whole cents, exactly. These sum far faster than wide decimals."""
    return F.rint(to_column(amount).cast("double") * 100).cast("long")


def from_cents(cents: ColumnOrName) -> Column:
    return to_money(to_column(cents) * F.lit(Decimal("0.01")))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide in double precision, returning null if ``denominator`` is 0."""
    return F.try_divide(
        to_column(numerator).cast("double"), to_column(denominator).cast("double")
    )


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio as a percentage, or 0 if ``denominator`` is 0."""
    return null_as_zero(safe_divide(to_column(numerator) * 100.0, denominator))


def floor_div(dividend: ColumnOrName, divisor: int | Column) -> Column:
    """Perform exact integer division by a positive divisor, rounding towards negative infinity."""
    dividend = to_column(dividend)
    divisor = F.lit(divisor)
    floor_adjustment = (dividend % divisor < 0).cast("long")
    return F.call_function("div", dividend, divisor) - floor_adjustment


def round_tenth(value: ColumnOrName) -> Column:
    """Round half to even to one decimal place, using double arithmetic.

    ``round`` and ``bround`` operate on the decimal representation and break some ties differently.
    """
    return F.rint(to_column(value) * 10) / 10
