"""Column expressions for parsing, comparing and formatting measurements.

Floating-point sums depend on the order in which partitions are merged. Differences below
``TOLERANCE`` are therefore treated as zero, which keeps classifications and ties deterministic.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldbrief.functions.columns import ColumnOrName, as_column, evaluate_once
from fieldbrief.functions.text import SPACE_PATTERN, strip

TOLERANCE = 1e-9

_NUMBER_PATTERN = rf"^{SPACE_PATTERN}*+[+-]?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?{SPACE_PATTERN}*+\z"


def finite_or_null(value: ColumnOrName) -> Column:
    """Return the value, or null if it is NaN or infinite."""
    value = as_column(value)
    return F.when(F.abs(value) < math.inf, value)


def parse_number(text: ColumnOrName) -> Column:
    """Parse a decimal number, ignoring padding. ``31,200``, ``NaN`` and ``12d`` return null."""
    text = as_column(text)
    # The cast already trims ASCII whitespace, so the slower strip fallback is rarely evaluated.
    value = F.coalesce(text.try_cast("double"), strip(text).try_cast("double"))
    return F.when(text.rlike(_NUMBER_PATTERN), finite_or_null(value))


def snap_to_zero(value: ColumnOrName, tolerance: float = TOLERANCE) -> Column:
    """Return zero if the absolute value is below ``tolerance``, otherwise the value."""
    value = as_column(value)
    return F.when(F.abs(value) < tolerance, 0.0).otherwise(value)


def difference_with_tolerance(
    value: ColumnOrName, base: ColumnOrName | float
) -> Column:
    """Return ``value - base``, treating differences below ``TOLERANCE`` as zero."""
    return snap_to_zero(as_column(value) - as_column(base))


def percent_of(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, or null when ``total`` is zero."""
    return F.try_divide(100 * as_column(part), snap_to_zero(total))


def percent_difference(value: ColumnOrName, base: ColumnOrName) -> Column:
    """Return the signed difference ``value - base`` as a percentage of ``base``."""
    return percent_of(difference_with_tolerance(value, base), base)


def format_two_decimals(value: ColumnOrName) -> Column:
    """Format a finite value to two decimals, rounding half away from zero despite float error."""
    adjusted_value = as_column(value) + F.signum(value) * 10 * TOLERANCE
    text = F.regexp_replace(
        F.format_string("%.2f", adjusted_value), r"^-(?=0\.00$)", ""
    )
    return F.when(finite_or_null(value).isNotNull(), text)


def label_by_sign(
    value: ColumnOrName, *, negative: str, zero: str, positive: str
) -> Column:
    """Return the label for the value's sign, or null if the value is null."""
    value = as_column(value)
    return F.when(value < 0, negative).when(value == 0, zero).when(value > 0, positive)


def leader(candidates: ColumnOrName, score_field: str) -> Column:
    """Return the struct with the highest ``score_field`` in a small array; null if none has a score.

    Ties go to the struct that sorts first, so put the tie-breaking fields first.
    """

    def select_top_candidate(items: Column) -> Column:
        return evaluate_once(
            F.array_max(items[score_field]),
            lambda max_score: F.array_min(
                F.filter(
                    items,
                    lambda item: (item[score_field] == max_score)
                    | (max_score - item[score_field] < TOLERANCE),
                )
            ),
        )

    return evaluate_once(candidates, select_top_candidate)
