"""Threshold calculations using exact arithmetic.

Floating-point error drops itemsets that are exactly at a threshold: 100 * 0.07 is 7.000000000000001. To avoid
this, thresholds are parsed from their decimal representation and ratios are compared by cross-multiplying.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import array, call_function, col, greatest, lit, struct

FractionLike = float | str | Decimal | Fraction
CountLike = Column | str | int


def to_fraction(value: FractionLike) -> Fraction:
    """Convert a number to an exact fraction via its string representation: ``0.07`` becomes 7/100."""
    try:
        return Fraction(str(value))
    except (ValueError, ZeroDivisionError):
        raise ValueError(f"{value!r} is not a number") from None


def checked_support(min_support: FractionLike) -> Fraction:
    """Return the minimum support as a fraction, raising ``ValueError`` if it is outside (0, 1]."""
    if not 0 < to_fraction(min_support) <= 1:
        raise ValueError(f"the minimum support must lie in (0, 1], got {min_support}")
    return to_fraction(min_support)


def validate_confidence(min_confidence: FractionLike) -> Fraction:
    """Return the minimum confidence as a fraction, raising ``ValueError`` if it is outside [0, 1]."""
    if not 0 <= to_fraction(min_confidence) <= 1:
        raise ValueError(
            f"the minimum confidence must lie in [0, 1], got {min_confidence}"
        )
    return to_fraction(min_confidence)


def min_count(total: int, min_support: FractionLike, floor: int = 1) -> int:
    """Return the smallest integer count that is at least ``min_support * total`` and at least ``floor``."""
    return max(floor, math.ceil(total * checked_support(min_support)))


def min_count_column(
    total: CountLike, min_support: FractionLike, floor: int = 1
) -> Column:
    """Return :func:`min_count` as a column expression, for totals that vary by row."""
    support = checked_support(min_support)
    scaled_total = multiply_counts(total, support.numerator) + _to_decimal(
        support.denominator - 1
    )
    return greatest(
        call_function("div", scaled_total, _to_decimal(support.denominator)), lit(floor)
    ).cast("long")


def support_threshold_array(
    total: CountLike, min_supports: Iterable[FractionLike]
) -> Column:
    """Build an array of structs pairing each distinct ``min_support``, as a decimal, with its ``min_count``."""
    thresholds = [
        struct(
            lit(Decimal(support.numerator) / support.denominator).alias("min_support"),
            min_count_column(total, support).alias("min_count"),
        )
        for support in sorted(set(map(checked_support, min_supports)))
    ]
    return array(*thresholds)


def multiply_counts(left: CountLike, right: CountLike) -> Column:
    """Multiply two counts as ``decimal(38,0)`` to avoid overflow."""
    return _to_decimal(left) * _to_decimal(right)


def ratio_at_least(
    numerator: CountLike, denominator: CountLike, bound: FractionLike
) -> Column:
    """Check whether ``numerator / denominator >= bound``. The denominator must be non-negative."""
    return multiply_counts(
        numerator, to_fraction(bound).denominator
    ) >= multiply_counts(denominator, to_fraction(bound).numerator)


def ratio_at_most(
    numerator: CountLike, denominator: CountLike, bound: FractionLike
) -> Column:
    """Check whether ``numerator / denominator <= bound``. The denominator must be non-negative."""
    return multiply_counts(
        numerator, to_fraction(bound).denominator
    ) <= multiply_counts(denominator, to_fraction(bound).numerator)


def _to_decimal(count: CountLike) -> Column:
    if isinstance(count, int):
        count = lit(Decimal(count))
    return (col(count) if isinstance(count, str) else count).cast("decimal(38,0)")
