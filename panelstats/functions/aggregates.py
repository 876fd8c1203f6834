"""Aggregates that support map-side partial aggregation, so skewed keys add no extra cost."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    covar_pop,
    min_by,
    sort_array,
    sqrt,
    try_divide,
    when,
)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its mapping key, for use in ``select`` or ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def first_non_null(
    value: Column, order_by: Column, among: Column | None = None
) -> Column:
    """Return the first non-null value by ``order_by``, optionally filtering rows by ``among``."""
    is_eligible = value.isNotNull() if among is None else among & value.isNotNull()
    return min_by(value, when(is_eligible, order_by))


def collect_sorted_set(column: Column) -> Column:
    """Collect a categorical column's distinct non-null values (e.g. teams) in code-point order."""
    return sort_array(collect_set(column))


def has_multiple_values(column: Column | str) -> Column:
    """Check for multiple distinct values in a group, without the rounding error of a variance."""
    return F.min(column) < F.max(column)


def correlation(x: str, y: str) -> Column:
    """Compute Pearson's r over rows that have both values; null if either column is constant."""
    stddev_product = sqrt(covar_pop(x, x) * covar_pop(y, y))
    return when(
        has_multiple_values(x) & has_multiple_values(y),
        try_divide(covar_pop(x, y), stddev_product),
    )
