"""Safe arithmetic: missing or undefined results are null, never NaN, infinity or an error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint, signum, try_divide, when


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinities with null. Relies on Spark ordering NaN above infinity."""
    value = col(value) if isinstance(value, str) else value
    return when(F.abs(value) < math.inf, value)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient, or null on division by zero or overflow."""
    return finite_or_null(try_divide(numerator, denominator))


def relative_change(value: Column | str, base: Column | str) -> Column:
    """Return the fractional change from `base` to `value`."""
    return safe_divide(value, base) - 1


def flag(condition: Column) -> Column:
    """Return 1 where `condition` is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def quantize(value: Column, decimals: int) -> Column:
    """Round `value` half away from zero, avoiding the decimal conversion in `F.round`."""
    scale = 10.0**decimals
    scaled = value * scale
    rounded = rint(scaled)
    is_tie = F.abs(scaled - rounded) == 0.5
    return when(is_tie, scaled + signum(scaled) / 2).otherwise(rounded) / scale
