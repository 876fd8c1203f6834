"""Preview and search the player-season table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from panelstats.operators.consolidate import output_sort_order
from panelstats.operators.ranking import top_k_rows

# Default columns for previews and player search results.
PREVIEW_COLUMNS = (
    "season",
    "player",
    "age",
    "team",
    "mp_per_game",
    "fga_per_game",
    "pts_per_game",
)
CAREER_COLUMNS = (
    "season",
    "player_id",
    "player",
    "age",
    "pos",
    "team",
    "teams",
    "g",
    "mp_per_game",
    "fga_per_game",
    "fg_percent",
    "fta_per_game",
    "trb_per_game",
    "ast_per_game",
    "pts_per_game",
)


def preview(
    seasons: DataFrame, k: int = 25, columns: Sequence[str] = PREVIEW_COLUMNS
) -> DataFrame:
    """Return the first k rows in output sort order, with their ``position``."""
    return top_k_rows(seasons, output_sort_order(), k, "position").select(
        "position", *columns
    )


def search_players(
    df: DataFrame, text: str, columns: Sequence[str] = CAREER_COLUMNS
) -> DataFrame:
    """Return the rows whose ``player`` contains a case-insensitive match for the regex ``text``.

    Matching is accent-sensitive and names are not trimmed. An empty pattern returns no rows.
    """
    is_match = col("player").rlike(f"(?iu){text}") if text else lit(False)
    return (
        df.filter(is_match)
        .orderBy("player", desc("season"), "player_id")
        .select(*columns)
    )
