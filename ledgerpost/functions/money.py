"""Decimal arithmetic and formatting for monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerpost.schemas import MONEY


def to_money(amount: Column) -> Column:
    """Cast to the decimal type used for output amounts."""
    return amount.cast(MONEY)


def to_money_or_zero(amount: Column) -> Column:
    return to_money(F.coalesce(amount, F.lit(0)))


def sum_where(condition: Column, amount: Column) -> Column:
    """Sum ``amount`` over the rows matching ``condition``, returning 0 if none match."""
    return to_money_or_zero(F.sum(F.when(condition, amount)))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double; decimal division would keep only six decimal places."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def exact_text(amount: Column) -> Column:
    """Format with all four decimal places and no thousands separators, e.g. ``12.5000``."""
    return to_money(amount).cast("string")


def dollar_text(amount: Column) -> Column:
    """Format as dollars and cents with half-even rounding and no thousands separators, e.g. ``$1234.50``."""
    return F.concat(F.lit("$"), F.bround(amount, 2).cast("string"))
