"""Column expressions for agronomic predicates and classifications."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldbrief.domain import CONTROL_PRODUCT, REDUCED_REGIME
from fieldbrief.functions.columns import ColumnOrName, as_column
from fieldbrief.functions.numeric import label_by_sign, difference_with_tolerance

# Arms or replicates are uniform if their spread is below this percentage of their mean.
UNIFORMITY_THRESHOLD_PCT = 3.0


def is_control(regime: str | None = None) -> Column:
    """Return whether the row is the untreated control, optionally restricted to one regime."""
    is_untreated = F.col("product") == CONTROL_PRODUCT
    return (
        is_untreated if regime is None else is_untreated & (F.col("regime") == regime)
    )


def is_reduced_product() -> Column:
    """Return whether the row is a product under reduced nitrogen, the treatment of interest."""
    return (F.col("product") != CONTROL_PRODUCT) & (F.col("regime") == REDUCED_REGIME)


def control_value(value: ColumnOrName, regime: str | None = None) -> Column:
    """Return an aggregate that selects the control's value from a group with one row per arm."""
    return F.max(F.when(is_control(regime), as_column(value)))


def classify_sufficiency(
    value: ColumnOrName, lower_bound: ColumnOrName, upper_bound: ColumnOrName
) -> Column:
    """Classify a value against its sufficiency range. Both bounds are inclusive."""
    return (
        F.when(F.coalesce(lower_bound, upper_bound).isNull(), "unrated")
        .when(difference_with_tolerance(value, lower_bound) < 0, "deficient")
        .when(difference_with_tolerance(value, upper_bound) > 0, "high")
        .otherwise("sufficient")
    )


def extra_cut(
    full_rate: ColumnOrName, reduced_rate: ColumnOrName, regional_pct: ColumnOrName
) -> Column:
    """Return the nitrogen cut (lb/ac) beyond that implied by the (negative) regional percentage."""
    full_rate = as_column(full_rate)
    return difference_with_tolerance(
        full_rate - as_column(reduced_rate), -full_rate * as_column(regional_pct) / 100
    )


def classify_nitrogen_cut(excess_cut: ColumnOrName) -> Column:
    """Classify a nitrogen cut as aggressive, equal or conservative relative to the region."""
    return label_by_sign(
        excess_cut, positive="aggressive", zero="equal", negative="conservative"
    )
