"""Attaching side tables to player-seasons without losing or multiplying rows."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, min_by, struct

from panelstats.columns import BIO_COLUMNS, PLAYER_SEASON_KEYS, ROW_ORDER
from panelstats.functions.lines import is_subtotal
from panelstats.guards import require_columns
from panelstats.operators.consolidate import drop_missing, filter_league
from panelstats.operators.joins import stored_unique
from panelstats.session import run_concurrently


class SideTable(NamedTuple):
    """An enrichment table whose rows are expected to be unique on the join keys."""

    name: str
    rows: DataFrame
    keys: Sequence[str]


def build_season_side_table(
    name: str, lines: DataFrame, columns: Sequence[str]
) -> SideTable:
    """Deduplicate by player-season, keeping the first subtotal, or the first line if none."""
    require_columns(
        lines, [ROW_ORDER, *PLAYER_SEASON_KEYS, "lg", "team", *columns], name
    )
    sort_key = struct(~is_subtotal(), ROW_ORDER)
    return SideTable(
        name,
        _first_row_per_key(filter_league(lines), PLAYER_SEASON_KEYS, columns, sort_key),
        PLAYER_SEASON_KEYS,
    )


def build_player_side_table(
    name: str, players: DataFrame, columns: Sequence[str] = BIO_COLUMNS
) -> SideTable:
    """Deduplicate by player, keeping the first row in source order."""
    keys = ("player_id",)
    require_columns(players, [ROW_ORDER, *keys, *columns], name)
    return SideTable(
        name, _first_row_per_key(players, keys, columns, col(ROW_ORDER)), keys
    )


def _first_row_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], sort_key: Column
) -> DataFrame:
    first_row = min_by(struct(*columns), sort_key).alias("chosen")
    return (
        drop_missing(df, keys).groupBy(*keys).agg(first_row).select(*keys, "chosen.*")
    )


def join_side_tables(seasons: DataFrame, *side_tables: SideTable) -> DataFrame:
    """Validate that every table has unique keys, then left-join each side table."""
    tables = [
        SideTable("the player-seasons", seasons, PLAYER_SEASON_KEYS),
        *side_tables,
    ]
    checks = {
        i: partial(stored_unique, t.rows, t.keys, t.name) for i, t in enumerate(tables)
    }
    seasons, *side_dfs = run_concurrently(seasons.sparkSession, checks).values()
    for side_table, side_df in zip(side_tables, side_dfs):
        seasons = seasons.join(side_df, list(side_table.keys), "left").select(
            *seasons.columns,
            *(name for name in side_df.columns if name not in side_table.keys)
        )
    return seasons
