"""Rates and percentages derived from counts."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, try_divide, when

from panelstats.columns import (
    FIRST_THREE_POINT_SEASON,
    RATE_SOURCE_COLUMNS,
    THREE_POINT_COUNTS,
)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient, or null if either operand is null or the denominator is zero."""
    return try_divide(numerator, denominator)


def fill_pre_era_nulls(
    count_cols: Sequence[str] = THREE_POINT_COUNTS,
    first_season: int = FIRST_THREE_POINT_SEASON,
) -> dict[str, Column]:
    """Fill null counts with zero for seasons before the statistic existed."""
    pre_era_default = when(col("season") < first_season, 0.0)
    return {name: coalesce(name, pre_era_default) for name in count_cols}


def per_game_rates(
    count_cols: Sequence[str] = RATE_SOURCE_COLUMNS, games_col: str = "g"
) -> dict[str, Column]:
    """Return an unrounded ``<count>_per_game`` expression for each count column."""
    return {f"{name}_per_game": ratio(name, games_col) for name in count_cols}


def shooting_percentages() -> dict[str, Column]:
    """Compute shots made over shots attempted. Effective FG% weights three-pointers by 1.5."""
    return {
        "fg_percent": ratio("fg", "fga"),
        "x3p_percent": ratio("x3p", "x3pa"),
        "x2p_percent": ratio("x2p", "x2pa"),
        "e_fg_percent": ratio(col("fg") + 0.5 * col("x3p"), "fga"),
        "ft_percent": ratio("ft", "fta"),
    }
