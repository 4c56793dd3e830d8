"""Aggregation and rounding for monetary amounts stored as doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint

from tillwise.functions.columns import nan_to_null


def money_sum(amount: Column | str) -> Column:
    """Sum the amounts in a group, ignoring null and NaN and returning 0 if none remain.

    The sum is rounded to nine decimal places, so a charge and its refunds cancel to exactly 0
    regardless of summation order.
    """
    return coalesce(rint(F.sum(nan_to_null(amount)) * 1e9) / 1e9 + 0.0, lit(0.0))


def round_cents(amount: Column) -> Column:
    """Round to two decimal places using half-even (banker's) rounding.

    1.15 * 2.5 is 2.8749999999999996 in floating point. Veltkamp splitting drops the last four of the
    53 significand bits so that such values are treated as exact ties.
    """
    cents = amount.cast("double") * 100
    scaled = cents * (2**4 + 1)
    return rint(scaled - (scaled - cents)) / 100 + 0.0
