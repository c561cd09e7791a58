"""Numeric helpers for finiteness checks, integer division, rounding and formatting."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from pairsim.functions.columns import ColumnOrName, to_column


def is_finite(value: ColumnOrName) -> Column:
    """Return true for finite values, false for NaN (which Spark sorts last) and infinity, and null for null."""
    return F.abs(value) < math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), to_column(value))


def div(value: ColumnOrName, divisor: int) -> Column:
    """Perform integer division that is exact over the full 64-bit range."""
    return F.call_function("div", to_column(value), F.lit(divisor))


def round_score(score: ColumnOrName, digits: int = 1) -> Column:
    """Round a score for submission: cast to float32, round half to even and normalize -0.0, without clamping.

    A float32 times a power of ten up to 10^12 is exact in float64, so scaling introduces no false ties for
    `rint`: 0.25 rounds to 0.2, while 0.35, stored just below the midpoint, rounds to 0.3.
    """
    if not 0 <= digits <= 12:
        raise ValueError(f"digits must be from 0 to 12, not {digits}")
    scale = 10.0**digits
    return F.rint(to_column(score).cast("float").cast("double") * scale) / scale + 0.0


def format_plain_decimal(value: ColumnOrName) -> Column:
    """Format a finite number as its shortest lossless plain decimal. Pair files do not allow scientific notation."""
    text = to_column(value).cast("string")
    # Failed casts incur exception overhead, so only cast values that have an exponent.
    exponent = F.when(text.contains("E"), F.substring_index(text, "E", -1)).try_cast(
        "int"
    )
    sign = F.when(text.startswith("-"), "-").otherwise("")
    digits = F.translate(F.substring_index(text, "E", 1), "-.", "")
    padded_digits = F.concat(
        digits, F.repeat(F.lit("0"), exponent + 2 - F.length(digits))
    )
    return (
        F.when(
            exponent < 0,
            F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits),
        )
        .when(
            exponent > 0,
            F.concat(sign, F.overlay(padded_digits, F.lit("."), exponent + 2, 0)),
        )
        .otherwise(text)
    )


def round_metric(metric: ColumnOrName) -> Column:
    """Round a metric to nine decimal places so that floating-point noise does not affect rankings."""
    return F.round(metric, 9)
