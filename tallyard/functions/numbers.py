"""Helpers for monetary amounts, numeric string parsing and exact rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, replace, try_divide, when

from tallyard.functions import ColumnOrName, column

MONEY_TYPE = "decimal(12,2)"


def to_money(amount: ColumnOrName) -> Column:
    """Round half up to cents, returning null for NaN, infinity or ``MONEY_TYPE`` overflow."""
    return column(amount).try_cast(MONEY_TYPE)


def parse_grouped_number(text: ColumnOrName, data_type: str) -> Column:
    """Parse a number with comma thousands separators, returning null for invalid input."""
    return replace(text, lit(","), lit("")).try_cast(data_type)


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, places: int = 2
) -> Column:
    """Divide two integers and round half up, returning null if the denominator is 0.

    Uses decimal division because a floating-point quotient such as 201 / 200 falls just below
    the exact midpoint and would round down.
    """
    quotient = try_divide(
        column(numerator).cast("decimal(20,0)"),
        column(denominator).cast("decimal(20,0)"),
    )
    return F.round(quotient, places).cast("double")


def sum_where(condition: Column, amount: ColumnOrName) -> Column:
    """Sum ``amount`` over rows matching ``condition``, returning 0 if none match."""
    return coalesce(F.sum(when(condition, column(amount))), lit(0))
