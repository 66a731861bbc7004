"""Arithmetic on integer currency amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Return the quotient truncated toward zero, or null if the divisor is 0."""
    return F.call_function("div", dividend, F.nullifzero(F.lit(divisor)))


def truncated_avg(values: Column | str) -> Column:
    """Aggregate: return the mean truncated toward zero, or null if there are no values."""
    return int_div(F.sum(values), F.count(values))


def mean_ratio_in_tenths(dividend: Column, divisor: Column) -> Column:
    """Aggregate: return the mean ratio in integer tenths, rounded once, half away from zero.

    Rows with a null operand or a zero divisor are ignored. Integer parts are summed exactly,
    and fractional parts to 18 decimal places. The maximum truncation error is added back
    before rounding, so 1/3 + 1/3 + 1/3 counts as 1.
    """
    return finalize_mean_in_tenths(**ratio_partial_sums(dividend, divisor))


def ratio_partial_sums(dividend: Column, divisor: Column) -> dict[str, Column]:
    """Return named aggregates, additive across groups, for ``finalize_mean_in_tenths``."""
    integer_part = int_div(dividend, divisor)
    fractional_part = int_div(
        F.nullifzero(F.try_mod(dividend, divisor)).cast("int") * _fixed_point_scale(),
        divisor,
    )
    return {
        "quotients": F.count(integer_part),
        "wholes": F.sum(integer_part),
        "fractions": sum_or_zero(fractional_part.cast("decimal(18, 0)")),
    }


def finalize_mean_in_tenths(
    quotients: Column, wholes: Column, fractions: Column
) -> Column:
    """Compute ``mean_ratio_in_tenths`` from the output of ``ratio_partial_sums``."""
    count = quotients.cast("decimal(15, 0)")
    scaled_total = wholes.cast("decimal(19, 0)") * _fixed_point_scale() + fractions
    tenths = int_div(F.abs(scaled_total) + count * (5 * 10**16 + 1), count * 10**17)
    return F.when(scaled_total < 0, -tenths).otherwise(tenths)


def sum_or_zero(values: Column | str) -> Column:
    """Aggregate: return the sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(values), F.lit(0))


def _fixed_point_scale() -> Column:
    return F.lit(10**18).cast("decimal(19, 0)")
