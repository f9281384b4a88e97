"""Medians, ratios and sums that are safe against overflow and empty input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    coalesce,
    col,
    concat,
    get,
    lit,
    pmod,
    shiftright,
    sort_array,
    try_divide,
)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total(value: Column | str) -> Column:
    """Return the sum of a group, or 0 if it has no non-null values."""
    return coalesce_zero(F.sum(value))


def decimal_product(left: Column | str, right: Column | str) -> Column:
    """Return the exact product of two BIGINT values as DECIMAL(38,0)."""
    return _to_column(left).cast("decimal(19,0)") * _to_column(right).cast(
        "decimal(19,0)"
    )


def decimal_square(value: Column | str) -> Column:
    """Return the exact square of a BIGINT as DECIMAL(38,0). Squaring in BIGINT overflows for inputs near 3 billion."""
    return decimal_product(value, value)


def n_choose_2(count: Column | str) -> Column:
    """Return the number of unordered pairs of ``count`` items."""
    return shiftright(_to_column(count) * (_to_column(count) - 1), 1)


def n_choose_3(count: Column | str, wide: bool = False) -> Column:
    """Return the number of unordered triples of ``count`` items as BIGINT, or as DECIMAL(38,0) if ``wide`` is set."""
    numerator = decimal_product(n_choose_2(count), _to_column(count) - 2)
    return (
        (numerator / 3).cast("decimal(38,0)")
        if wide
        else call_function("div", numerator, lit(3))
    )


def floor_div(value: Column | str, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return call_function("div", _to_column(value) - pmod(value, divisor), lit(divisor))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as DOUBLE, or null if the denominator is 0."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def normalized_f2(f2: Column | str, occurrences: Column | str) -> Column:
    """Return the second frequency moment divided by the squared occurrence count, or null if that count is 0."""
    return safe_divide(f2, decimal_square(occurrences))


def relative_error(exact: Column | str, estimate: Column | str) -> Column:
    """Return ``|exact - estimate| / exact``, or null if the exact value is 0."""
    return safe_divide(
        F.abs(_to_column(exact).cast("decimal(20,0)") - _to_column(estimate)), exact
    )


def upper_median(values: Column, count: int | Column) -> Column:
    """Return the element at index ``count // 2`` of ``count`` sorted values, without interpolation.

    ``values`` is an array and is zero-padded to length ``count``, because a grouped count omits runs
    with no matches.
    """
    padded = F.slice(concat(values, array_repeat(lit(0), count)), 1, count)
    return get(sort_array(padded), shiftright(lit(count), 1))
