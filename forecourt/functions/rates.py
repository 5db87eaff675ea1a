"""Metrics derived from confusion matrix counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, try_divide


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 for null input or a zero denominator, e.g. a class that never occurs."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def f_measure(tp: Column, fp: Column, fn: Column, beta: Column | float) -> Column:
    """Return F-beta: the harmonic mean of precision and recall, weighting recall ``beta`` times as much."""
    beta_sq = beta * beta
    return safe_divide(tp * (beta_sq + 1), tp * (beta_sq + 1) + fn * beta_sq + fp)


def fraction_sort_key(numerator: str, denominator: str) -> Column:
    """Build an exact sort key for count ratios in [0, 1], even those that would tie as doubles.

    Two distinct fractions with denominators under 10^18 differ within 36 decimal places, which
    the key computes in two steps of long division.
    """
    base = 10**18
    scaled = f"CAST({numerator} AS DECIMAL(19, 0)) * {base}BD"
    return expr(
        f"struct({scaled} DIV {denominator} AS high, {scaled} % {denominator} * {base}BD DIV {denominator} AS low)"
    )
