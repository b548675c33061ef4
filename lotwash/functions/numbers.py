"""SQL fragments for missing and non-finite numbers.

Spark orders NaN above every number, so ``NaN > 2020`` is true. This library treats NaN as missing,
and these fragments convert it to null before any comparison or aggregation.
"""


def without_nan(number: str) -> str:
    """Return SQL that replaces NaN with null in the floating-point expression ``number``."""
    return f"if(isnan({number}), NULL, {number})"


def is_finite(number: str) -> str:
    """Return a predicate that ``number`` is neither NaN nor infinite. Nulls propagate."""
    return f"(abs(double({number})) < double('Infinity'))"


def finite(number: str) -> str:
    """Return SQL that casts ``number`` to double, replacing NaN and infinities with null."""
    return f"if({is_finite(number)}, double({number}), NULL)"


def is_above(number: str, bound: float) -> str:
    """Return a NaN-safe ``number > bound``, keeping the comparison eligible for pushdown."""
    return f"({number} > {bound} AND NOT isnan({number}))"


def is_fractional(number: str) -> str:
    """Return a predicate that ``number`` is a non-missing non-integer, including infinity."""
    return f"(NOT isnan({number}) AND ({number} != rint({number}) OR NOT {is_finite(number)}))"
