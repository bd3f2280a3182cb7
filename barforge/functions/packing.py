"""Bars in less room, for storage and for the way from task to task.

A time is sent as its minute and the rest, as little changes from one bar to the next then. Prices and volumes are decimals of few digits. Counted in steps of their last digit they are
whole numbers that take half the room of doubles, which hardly compress. A bar with a value that
such a count doesn't give back exactly keeps its doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barforge.functions.times import floor_div
from barforge.schema import MINUTE_US, VALUES

PRICES, PRICE_STEPS, VOLUME_STEPS = VALUES[:4], 100_000, 100  # steps in a unit
PACKED = ("minute", "rest", "prices", "traded", "doubles")


def _count(value: Column, steps: int) -> tuple[Column, Column]:
    """A value as a number of steps, and whether that gives it back exactly."""
    count = F.when(F.abs(value) < (2**31 - 1) / steps, F.rint(value * steps))
    negative_zero = (value == 0) & (value.cast("string") == "-0.0")
    return count.cast("int"), value.isNull() | (F.coalesce(count / steps == value, F.lit(False)) & ~negative_zero)


def pack(prefix: str = "") -> list[Column]:
    """The columns PACKED in place of the time ``t`` and the values, which are named ``prefix``
    and their column."""
    prices = [_count(F.col(prefix + c), PRICE_STEPS) for c in PRICES]
    traded, exact = _count(F.col(f"{prefix}volume"), VOLUME_STEPS)
    for _, same in prices:
        exact = exact & same
    return [
        floor_div(F.col("t"), MINUTE_US).alias("minute"), F.pmod(F.col("t"), F.lit(MINUTE_US)).alias("rest"),
        F.when(exact, F.array(*[count for count, _ in prices])).alias("prices"), F.when(exact, traded).alias("traded"),
        F.when(~exact, F.array(*[F.col(prefix + c) for c in VALUES])).alias("doubles"),
    ]


def unpack(prefix: str = "") -> list[Column]:
    """``t`` and the values as they were before ``pack``."""
    counts = [*[F.get("prices", F.lit(i)) / F.lit(PRICE_STEPS) for i in range(len(PRICES))], F.col("traded") / F.lit(VOLUME_STEPS)]
    values = [F.coalesce(count, F.get("doubles", F.lit(i))).alias(prefix + c) for i, (c, count) in enumerate(zip(VALUES, counts))]
    return [(F.col("minute") * MINUTE_US + F.col("rest")).alias("t"), *values]
