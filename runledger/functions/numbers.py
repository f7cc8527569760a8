"""Exact arithmetic and number formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding toward negative infinity, without converting to floating point."""
    return F.call_function("div", value - F.pmod(value, divisor), F.lit(divisor))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite doubles with null."""
    return F.when(F.abs(value) < float("inf"), value)


def rounded_mean(total: Column, count: Column) -> Column:
    """Compute the mean of scale-2 decimals, rounded once to two places with ties away from zero.

    ``round(avg(x), 2)`` rounds twice, because ``avg`` first rounds to six places. The result is null
    when ``count`` is zero.
    """
    hundredths = F.call_function(
        "div", F.abs(total) * 200 + count, F.nullif(count * 2, F.lit(0))
    )
    signed = F.when(total < 0, -hundredths).otherwise(hundredths)
    return (signed.cast("decimal(14,0)") / 100).cast("decimal(12,2)")


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or 0 if the denominator is zero or either is null."""
    return F.coalesce(F.try_divide(numerator, denominator) * 100, F.lit(0.0))


def format_percentage(rate: Column) -> Column:
    """Format with one decimal place and a percent sign. The double's exact value is rounded half to even."""
    return F.concat(F.format_number(rate, 1), F.lit("%"))
