"""Sum and division helpers that behave the same with and without ANSI mode."""

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanloom.layouts import MONEY_TOTAL


def sum_money(amount: Column | str) -> Column:
    """Aggregate non-null amounts into an exact sum, or 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL)


def sum_counts(count: Column | str) -> Column:
    """Aggregate partial counts into a total, or 0 if there are none."""
    return F.coalesce(F.sum(count), F.lit(0))


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(add, columns)


def null_cells(columns: Iterable[str]) -> Column:
    """Count the nulls in each row across the given columns."""
    return sum_columns(F.col(name).isNull().cast("int") for name in columns)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def truncating_divide(numerator: Column, denominator: Column | int) -> Column:
    """Return the exact quotient, truncated towards zero."""
    return F.call_function("div", numerator, F.lit(denominator))


def ceil_divide(numerator: Column, denominator: Column | int) -> Column:
    """Return the exact quotient of two positive integers, rounded up."""
    return truncating_divide(numerator + denominator - 1, denominator)


def percentage(part: Column, total: Column) -> Column:
    """Return 100 * part / total, rounded half away from zero to two decimals; null if total is 0.

    Double and decimal division both round, which can push a value across a rounding boundary.
    Truncating the quotient to three decimals avoids double rounding, so the result is exact.
    """
    thousandths = truncating_divide(
        part.cast("decimal(30,2)") * 100_000, F.nullifzero(total)
    )
    return F.round(thousandths, -1) / 1000
