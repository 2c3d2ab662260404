"""Exact money arithmetic.

Amounts are decimals throughout, so totals don't depend on summation order. Spark silently reduces
the scale when a result's precision would exceed 38 digits; an amount times a rate needs exactly 38.
Casts round half away from zero.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from saldo.functions import ColumnOrName, zero_if_null

MONEY_TYPE = "decimal(23,8)"
TOTAL_TYPE = "decimal(38,8)"
RATE_TYPE = "decimal(14,6)"


def money_sum(amount: ColumnOrName) -> Column:
    """Sum a group's amounts as ``MONEY_TYPE``; return 0 if all are null."""
    return zero_if_null(F.sum(amount)).cast(MONEY_TYPE)


def total_sum(amount: ColumnOrName) -> Column:
    """Sum a group's amounts as the wider ``TOTAL_TYPE``; return 0 if all are null."""
    return zero_if_null(F.sum(amount)).cast(TOTAL_TYPE)


def rate_or_par(rate: ColumnOrName) -> Column:
    """Return the exchange rate, defaulting to 1 if it is null."""
    return F.coalesce(rate, F.lit(1).cast(RATE_TYPE))


def signed_log(amount: str) -> Column:
    """Return ``sign(x) * log1p(abs(x))`` as a double, defined for zero and negative amounts too."""
    value = F.col(amount).cast("double")
    return F.signum(value) * F.log1p(F.abs(value))


def convert_to_rubles(amount: str, rate: str) -> Column:
    """Convert an amount to rubles, rounding once. A null rate is treated as 1."""
    converted = (F.col(amount) * F.col(rate)).cast(MONEY_TYPE)
    return F.when(F.isnull(rate), F.col(amount)).otherwise(converted)


def convert_total_to_rubles(total: str, rate: Column) -> Column:
    """Convert a total to rubles, rounding once.

    Direct multiplication would need more than 38 digits, so the integer and fractional parts are
    converted separately. Both have the total's sign, and only the fractional product needs rounding.
    """
    amount = F.col(total).cast("decimal(36,8)")
    fraction = (amount % 1).cast("decimal(9,8)")
    integer_part = (amount - fraction).cast("decimal(28,0)")
    return (
        (integer_part * rate).cast("decimal(37,8)") + (fraction * rate).cast(MONEY_TYPE)
    ).cast(TOTAL_TYPE)
