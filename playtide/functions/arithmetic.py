"""Exact integer arithmetic, for results that must not depend on floating-point rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncating_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding towards zero."""
    return F.call_function(
        "div", dividend.cast("bigint"), F.lit(divisor).cast("bigint")
    )


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide by a positive integer, rounding towards negative infinity."""
    return truncating_div(dividend - F.pmod(dividend, F.lit(divisor)), divisor)


def sum_columns(*col_names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return [F.sum(name).alias(name) for name in col_names]
