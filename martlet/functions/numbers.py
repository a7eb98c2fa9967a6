"""Floating-point helpers and exact decimal arithmetic for monetary amounts."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide, when

# Differences below this are floating-point noise and must not affect a label or trigger an alert.
ROUNDING_DIGITS = 9
FLOAT_TOLERANCE = 10.0**-ROUNDING_DIGITS


def finite(value: Column) -> Column:
    """Replace NaN and infinities with null. Spark orders NaN above every number."""
    return when(F.abs(value) < math.inf, value)


def round_float_noise(value: Column) -> Column:
    """Round off floating-point noise so that ``value`` can be compared with a threshold."""
    return F.round(value, ROUNDING_DIGITS)


def snap_to_target(value: Column, target: Column) -> Column:
    """Replace ``value`` with ``target`` if it is within a relative tolerance of 1e-14."""
    return when(F.abs(value - target) <= F.abs(target) * 1e-14, target).otherwise(value)


def percent_change(value: Column, previous: Column) -> Column:
    """Return the percent change from ``previous``; null if ``previous`` is null or zero."""
    return try_divide(value - previous, previous) * 100


def percent_of(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``; null if ``total`` is zero."""
    return try_divide(part * 100.0, total)


def money(value: Column) -> Column:
    """Cast an amount or rate to ``decimal(12,2)`` with HALF_UP rounding; null on overflow."""
    return value.try_cast("decimal(12,2)")


def negative_discount_amount(price: Column, discount: Column, scale: int = 2) -> Column:
    """Return the discount on ``price`` as a negative amount (not the net price).

    Pass decimal columns: multiplying doubles is off by a cent on about one row in a thousand.
    """
    return (-price * discount).try_cast(f"decimal(16,{scale})")
