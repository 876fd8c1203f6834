"""Consolidate raw per-club lines into one row per player and season.

A traded player has a detail line for each club and usually a subtotal from the source. Sums use
only the detail lines to avoid double counting, while descriptive values come from the subtotal.
This is a single aggregation with map-side combining, and it supports batch and streaming input.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    asc,
    asc_nulls_last,
    bool_or,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    size,
    struct,
    when,
)

from panelstats.columns import COUNT_COLUMNS, PLAYER_SEASON_KEYS, LEAGUE, ROW_ORDER
from panelstats.functions.aggregates import (
    first_non_null,
    alias_columns,
    collect_sorted_set,
)
from panelstats.functions.lines import is_subtotal
from panelstats.functions.rates import (
    fill_pre_era_nulls,
    per_game_rates,
    shooting_percentages,
)
from panelstats.guards import require_columns

DESCRIPTIVE_COLUMNS = ("player", "age", "pos", "team")


def filter_league(lines: DataFrame, league: str = LEAGUE) -> DataFrame:
    """Return the lines whose league code exactly matches ``league``."""
    return lines.filter(col("lg") == league)


def flag_subtotals(lines: DataFrame) -> DataFrame:
    return lines.withColumn("is_subtotal", is_subtotal())


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``.

    Unlike ``dropna``, this filter supports predicate pushdown.
    """
    return df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def keyed_lines(
    lines: DataFrame, keys: Sequence[str] = PLAYER_SEASON_KEYS, league: str = LEAGUE
) -> DataFrame:
    """Return the league's lines with no null key columns, adding an ``is_subtotal`` flag."""
    return flag_subtotals(drop_missing(filter_league(lines, league), keys))


def filter_detail_lines(
    lines: DataFrame, keys: Sequence[str] = PLAYER_SEASON_KEYS, league: str = LEAGUE
) -> DataFrame:
    return (
        keyed_lines(lines, keys, league).filter("NOT is_subtotal").drop("is_subtotal")
    )


def detail_sum_aggregates(counts: Sequence[str] = COUNT_COLUMNS) -> dict[str, Column]:
    """Build a sum over the detail lines for each count column (null if all values are null)."""
    return {name: expr(f"sum(IF(is_subtotal, NULL, `{name}`))") for name in counts}


def club_aggregates() -> dict[str, Column]:
    """Build club aggregates from the detail lines. Two stints with one club are not a trade."""
    clubs = collect_sorted_set(when(~col("is_subtotal"), col("team")))
    return {
        "teams": array_join(clubs, "|"),
        "team_count": size(clubs).cast("bigint"),
        "traded": size(clubs) > 1,
    }


def descriptive_aggregates(
    order: Sequence[str] = (ROW_ORDER,), league: str = LEAGUE
) -> dict[str, Column]:
    """Build aggregates for a player-season's descriptive columns and source row counts.

    If a key has subtotals, their values take precedence over the detail lines, even when null.
    """
    subtotal_flag = col("is_subtotal")
    has_subtotal = bool_or(subtotal_flag)
    sort_key = struct(*order) if len(order) > 1 else col(order[0])

    def resolve_value(name: str) -> Column:
        subtotal_value = first_non_null(col(name), sort_key, among=subtotal_flag)
        return when(has_subtotal, subtotal_value).otherwise(
            first_non_null(col(name), sort_key)
        )

    return {
        "player": resolve_value("player"),
        "lg": lit(league),
        "age": resolve_value("age"),
        "pos": resolve_value("pos"),
        "team": resolve_value("team"),
        **club_aggregates(),
        "source_rows": count("*"),
        "source_team_rows": count_if(~subtotal_flag),
        "source_total_row_present": has_subtotal,
    }


def with_rates(counts: DataFrame) -> DataFrame:
    """Fill pre-era nulls that represent zero, then add per-game rates and shooting percentages."""
    filled = counts.withColumns(fill_pre_era_nulls())
    return filled.withColumns(per_game_rates() | shooting_percentages())


def consolidate(
    lines: DataFrame,
    keys: Sequence[str] = PLAYER_SEASON_KEYS,
    counts: Sequence[str] = COUNT_COLUMNS,
    order: Sequence[str] = (ROW_ORDER,),
    league: str = LEAGUE,
) -> DataFrame:
    """Aggregate descriptive values and summed counts to one row per key that has a detail line.

    ``order`` lists the columns that define the source row order.
    """
    require_columns(
        lines, [*keys, *order, "lg", *DESCRIPTIVE_COLUMNS, *counts], "the raw totals"
    )
    aggregates = descriptive_aggregates(order, league) | detail_sum_aggregates(counts)
    grouped = (
        keyed_lines(lines, keys, league).groupBy(*keys).agg(*alias_columns(aggregates))
    )
    return grouped.filter("source_team_rows > 0")


def player_seasons(
    totals: DataFrame, order: Sequence[str] = (ROW_ORDER,), league: str = LEAGUE
) -> DataFrame:
    """Build the 58-column player-season table used for profiling and modeling."""
    return with_rates(consolidate(totals, order=order, league=league))


def output_sort_order() -> list[Column]:
    """Return the output sort order: season descending, player name (nulls last), player ID."""
    return [desc("season"), asc_nulls_last("player"), asc("player_id")]
