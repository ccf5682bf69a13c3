"""Exact arithmetic, for results that must not depend on floating-point error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, greatest, least, lit, signum, when


def to_wide_decimal(value: Column) -> Column:
    """Cast to ``decimal(38,0)``. At this precision, products are exact only with a scale of zero."""
    return value.cast("decimal(38,0)")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, truncating toward zero."""
    return call_function("div", dividend, lit(divisor))


def divide_half_even(dividend: Column, divisor: Column) -> Column:
    """Divide two integers and round the exact quotient to the nearest integer, with ties to even.

    The divisor must be positive. Spark's division keeps six decimal places and rounds ties away
    from zero, so the estimate can only overshoot. The exact error determines when to correct it.
    """
    dividend = to_wide_decimal(dividend)
    divisor = to_wide_decimal(divisor)
    estimate = to_wide_decimal(dividend / divisor)
    doubled_error = F.abs(estimate * divisor - dividend) * 2
    needs_correction = (doubled_error > divisor) | (
        (doubled_error == divisor) & (estimate % 2 != 0)
    )
    return estimate - when(needs_correction, signum(dividend).cast("int")).otherwise(0)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return when(value.isNotNull(), greatest(lit(low), least(lit(high), value)))
