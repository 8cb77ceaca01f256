"""Tests that thresholds stay exact where floats would lose precision or 64-bit integers would overflow."""

import pytest
from pyspark.sql.functions import lit

from cartloom.functions.thresholds import (
    validate_confidence,
    checked_support,
    min_count,
    min_count_column,
    ratio_at_least,
    ratio_at_most,
    multiply_counts,
)


@pytest.mark.parametrize(
    ("total", "share", "expected"),
    [
        (100, 0.07, 7),
        (25, 0.6, 15),
        (101, 0.07, 8),
        (0, 0.5, 1),
        (9, "1/3", 3),
        (10**18 + 1, 0.003, 3 * 10**15 + 1),
    ],
)
def test_minimum_count(spark, total, share, expected):
    assert min_count(total, share) == expected
    assert (
        spark.range(1).select(min_count_column(lit(total), share)).first()[0]
        == expected
    )


@pytest.mark.parametrize(
    "share", [0, -0.1, 1.1, float("nan"), float("inf"), None, "often"]
)
def test_rejects_invalid_support(share):
    with pytest.raises(ValueError):
        checked_support(share)


def test_confidence_must_be_between_zero_and_one_inclusive():
    assert (validate_confidence(0), validate_confidence(1.0)) == (0, 1)
    for confidence in (-0.01, 1.01):
        with pytest.raises(ValueError):
            validate_confidence(confidence)


def test_ratio_comparisons_are_exact_for_large_count_products(spark):
    n = 10**13
    comparisons = [
        ratio_at_least(multiply_counts(n, n), multiply_counts(2 * n, n), 0.5),
        ratio_at_least(multiply_counts(n + 1, n - 1), multiply_counts(2 * n, n), 0.5),
        ratio_at_most(multiply_counts(n, n), multiply_counts(2 * n + 2, n - 1), 0.5),
    ]
    assert tuple(spark.range(1).select(*comparisons).first()) == (True, False, False)
