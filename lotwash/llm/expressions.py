"""Helpers for let-bindings in Spark expressions and for exact threshold comparisons."""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    An expression that is only aliased may be inlined into a lambda and evaluated once per element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def threshold_as_fraction(threshold: float) -> Fraction:
    """Convert a similarity threshold to a fraction, so that rounding never puts 4/5 below 0.8."""
    if not 0 < threshold <= 1:
        raise ValueError(f"A threshold must be above 0 and at most 1, not {threshold}.")
    return Fraction(threshold).limit_denominator(1_000_000)
