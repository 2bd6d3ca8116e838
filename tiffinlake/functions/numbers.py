"""Safe numeric parsing, rounding and percentage calculations."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tiffinlake.functions import ColumnOrName, as_column, isolate_codegen
from tiffinlake.functions.text import strip

_PLAIN_NUMBER_PATTERN = r"^\d{1,18}+(?:\.\d*+)?\z"
_DECIMAL_PATTERN = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def parse_number(text: ColumnOrName) -> Column:
    """Parse decimal or scientific notation as a finite double, returning null for invalid input.

    A plain cast would also accept `180d`, `0x1p3` and `inf`.
    """
    text, trimmed = as_column(text), strip(text)
    value = trimmed.try_cast("double")
    is_number = trimmed.rlike(_DECIMAL_PATTERN) & (F.abs(value) < math.inf)
    return isolate_codegen(
        F.when(text.rlike(_PLAIN_NUMBER_PATTERN), text.try_cast("double")).when(
            is_number, value
        )
    )


def to_integer_string(number: ColumnOrName) -> Column:
    """Truncate a code exported as a float to an integer string, or null if over 18 digits."""
    number = as_column(number)
    return F.when(F.abs(number) < 1e18, number.try_cast("bigint").cast("string"))


def round_scaled(number: ColumnOrName, decimals: int) -> Column:
    """Round like NumPy: scale the double, round half to even, then scale back.

    Spark's `round` and `bround` use the decimal representation and differ on 6.25 and 1.015.
    """
    scale = 10**decimals
    return F.rint(as_column(number) * scale) / scale


def round_to_cents(mean: ColumnOrName) -> Column:
    """Round a mean to two decimals so that summation order cannot affect half-cent ties."""
    return F.rint(F.round(as_column(mean) * 100, 6)) / 100


def percent(
    numerator: ColumnOrName, denominator: ColumnOrName, decimals: int
) -> Column:
    """Compute a rounded percentage, returning null if the denominator is zero."""
    return round_scaled(F.try_divide(numerator, denominator) * 100, decimals)


def percent_or_zero(
    numerator: ColumnOrName, denominator: ColumnOrName, decimals: int
) -> Column:
    """Compute a rounded percentage, returning zero for a zero denominator or null input."""
    return zero_if_null(percent(numerator, denominator, decimals))


def percent_with_min_denominator(
    numerator: ColumnOrName, denominator: ColumnOrName, decimals: int
) -> Column:
    """Compute a rounded percentage with the denominator clamped to at least one."""
    return percent(numerator, F.greatest(denominator, F.lit(1)), decimals)


def zero_if_null(number: ColumnOrName) -> Column:
    """Replace null with zero."""
    return F.coalesce(number, F.lit(0))


def total(number: ColumnOrName) -> Column:
    """Sum the non-null values in a group, returning zero if there are none."""
    return zero_if_null(F.sum(number))


def count_flags(flag: ColumnOrName) -> Column:
    """Count the rows in a group where a boolean or 0/1 flag is set."""
    return F.count_if(as_column(flag).cast("boolean"))
