"""Column expressions for classifying raw rows and deriving decades and dates."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    unix_micros,
)

# Team label of a subtotal row: the number of teams it aggregates, followed by "TM".
SUBTOTAL_PATTERN = r"\A[0-9]+TM\z"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def is_subtotal(team_col: str = "team") -> Column:
    """Return true for source subtotal rows and false for detail rows, including null teams."""
    label = col(team_col)
    # Check the suffix first so that nearly all rows skip the regex.
    return label.isNotNull() & label.endswith("TM") & label.rlike(SUBTOTAL_PATTERN)


def decade(season_col: str = "season") -> Column:
    """Round the season down to a multiple of ten."""
    return col(season_col) - pmod(season_col, lit(10))


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_micros(timestamp_col) / MICROS_PER_DAY).cast("int")
    )
