"""Helpers for composing column expressions."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing other values through unchanged."""
    return F.col(value) if isinstance(value, str) else value


def evaluate_once(value: ColumnOrName, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to an expensive ``value``, evaluating it once however often it is used."""
    return F.transform(F.array(value), func)[0]


def select_non_null(value: Column) -> Column:
    """Select ``value`` and drop the rows where it is null, evaluating it only once.

    A filter would be pushed below the projection and compute the value a second time.
    """
    return F.explode(F.array_compact(F.array(value)))


def translate(value: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Look up a string in a small mapping, returning null for missing keys."""
    if not mapping:
        return F.lit(None).cast("string")
    return F.try_element_at(
        F.map_from_arrays(F.lit([*mapping]), F.lit([*mapping.values()])), value
    )


def record(**fields: ColumnOrName) -> Column:
    """Build a struct with the given field names, in argument order."""
    return F.struct(*(as_column(value).alias(name) for name, value in fields.items()))
