"""Guards against NaN and infinite values in numeric fields from upstream producers."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, pmod, when


def is_finite(value: Column) -> Column:
    """Return false for infinities and NaN (which Spark sorts above infinity), and null for null."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    return when(is_finite(value), value)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide and round towards negative infinity. Exact for all 64-bit integers."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))
