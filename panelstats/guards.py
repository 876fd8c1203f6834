"""Input validation checks that fail fast with descriptive errors."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count


class InvalidInputError(ValueError):
    """The input exists but is not valid for the job."""


class MissingColumnsError(InvalidInputError):
    """A table is missing required columns."""


class DuplicateKeyError(InvalidInputError):
    """A key that must be unique appears in multiple rows."""


def require_columns(rows: DataFrame, required_cols: Iterable[str], table: str) -> None:
    """Raise a single error listing any required columns missing from the table."""
    missing_cols = sorted(set(required_cols) - set(rows.columns))
    if missing_cols:
        raise MissingColumnsError(
            f"Columns absent from {table}: {', '.join(missing_cols)}"
        )


def require_unique(rows: DataFrame, keys: Sequence[str], table: str) -> None:
    """Raise if any key is duplicated, including one example in the error message."""
    counts_df = rows.groupBy(*keys).agg(count("*").alias("_copies"))
    duplicate = counts_df.filter("_copies > 1").first()
    if duplicate is not None:
        key = ", ".join(f"{name}={duplicate[name]!r}" for name in keys)
        raise DuplicateKeyError(
            f"{duplicate['_copies']} rows of {table} share the key {key}"
        )
