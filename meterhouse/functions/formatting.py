"""Format integers as report strings, with exact, locale-independent half-even rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    concat,
    concat_ws,
    format_number,
    least,
    length,
    lit,
    ltrim,
    substring,
    when,
)

from meterhouse.functions.arithmetic import divide_half_even

# Suffixes for thousands, millions and billions.
_SUFFIXES = "KMB"


def format_thousands(count: Column) -> Column:
    """Format a count with thousands separators, e.g. ``12,345``."""
    return format_number(count, 0)


def format_money(amount: Column, decimals: int) -> Column:
    """Format a fixed-point amount with scale ``decimals``, e.g. ``$1,234.50`` or ``$-5.00``."""
    dollars = bround(_shift_decimal_left(F.abs(amount), lit(decimals)), 2)
    return concat(lit("$"), _sign(amount), format_number(dollars, 2))


def format_percent(numerator: Column, denominator: Column) -> Column:
    """Format a ratio as e.g. ``-12.3%``, or ``0.0%`` if ``denominator`` is not positive."""
    tenths = divide_half_even(F.abs(numerator) * 1000, denominator)
    formatted = concat(_sign(numerator), _format_one_decimal(tenths, lit(1)), lit("%"))
    return when(denominator > 0, formatted).otherwise("0.0%")


def format_abbreviated(count: Column) -> Column:
    """Abbreviate a count, e.g. ``999``, ``1.0K``, ``2.3M`` or ``7.7B``.

    The suffix is chosen before rounding, so 999,999 is formatted as ``1000.0K``.
    """
    count_str = count.cast("string")
    n_digits = length(ltrim(count_str, lit("-")))
    magnitude = least(((n_digits - 1) / 3).cast("int"), lit(len(_SUFFIXES)))
    suffix = substring(lit(_SUFFIXES), magnitude, 1)
    abbreviated = concat(_format_one_decimal(count_str, 3 * magnitude), suffix)
    return when(n_digits > 3, abbreviated).otherwise(count_str)


def _shift_decimal_left(value: Column, places: Column) -> Column:
    """Move the decimal point left by up to twelve places; a division would keep only six."""
    return concat_ws("e-", value, places).cast("decimal(38,12)")


def _format_one_decimal(value: Column, places: Column) -> Column:
    return bround(_shift_decimal_left(value, places), 1).cast("string")


def _sign(value: Column) -> Column:
    """Return the sign prefix. Pass the unrounded value so small negatives keep their sign."""
    return when(value < 0, "-").otherwise("")
