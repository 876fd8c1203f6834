"""Column groups and schemas of the basketball tables, used as operator defaults."""

# Keys of a player-season and a raw row, and the column holding the source row order.
PLAYER_SEASON_KEYS = ("season", "player_id")
RAW_ROW_KEYS = ("season", "lg", "player_id", "team")
ROW_ORDER = "row_ord"

# The league analysed, its snapshot date, and the first seasons these stats were recorded.
LEAGUE = "NBA"
SNAPSHOT_DATE = "2026-04-30"
FIRST_THREE_POINT_SEASON = 1980
FIRST_SHOT_LOCATION_SEASON = 1997

# Raw totals columns, in file order.
TOTALS_COLUMNS = (
    "season",
    "lg",
    "player",
    "player_id",
    "age",
    "team",
    "pos",
    "g",
    "gs",
    "mp",
    "fg",
    "fga",
    "fg_percent",
    "x3p",
    "x3pa",
    "x3p_percent",
    "x2p",
    "x2pa",
    "x2p_percent",
    "e_fg_percent",
    "ft",
    "fta",
    "ft_percent",
    "orb",
    "drb",
    "trb",
    "ast",
    "stl",
    "blk",
    "tov",
    "pf",
    "pts",
    "trp_dbl",
)
TEXT_COLUMNS = ("lg", "player", "player_id", "team", "pos")

_COLUMN_TYPES = {"season": "bigint"} | dict.fromkeys(TEXT_COLUMNS, "string")
_RAW_ROW_SCHEMA = ", ".join(
    f"{name} {_COLUMN_TYPES.get(name, 'double')}" for name in TOTALS_COLUMNS
)
TOTALS_SCHEMA = f"{ROW_ORDER} bigint, {_RAW_ROW_SCHEMA}"
FEED_SCHEMA = f"update_id bigint, published_at timestamp, received_at timestamp, op string, {_RAW_ROW_SCHEMA}"

# Counts are additive across teams. Percentages are not, and are recomputed from the sums.
_STAT_COLUMNS = TOTALS_COLUMNS[TOTALS_COLUMNS.index("g") :]
PERCENTAGE_COLUMNS = tuple(name for name in _STAT_COLUMNS if name.endswith("_percent"))
COUNT_COLUMNS = tuple(name for name in _STAT_COLUMNS if name not in PERCENTAGE_COLUMNS)
RATE_SOURCE_COLUMNS = tuple(
    name for name in COUNT_COLUMNS if name not in ("g", "trp_dbl")
)
THREE_POINT_COUNTS = ("x3p", "x3pa")

# The source's per-game table keeps games started as a count and omits triple-doubles.
SOURCE_RATE_COLUMNS = tuple(
    f"{name}_per_game" for name in RATE_SOURCE_COLUMNS if name != "gs"
)
PER_GAME_COLUMNS = tuple(
    f"{name}_per_game" if f"{name}_per_game" in SOURCE_RATE_COLUMNS else name
    for name in TOTALS_COLUMNS
    if name != "trp_dbl"
)

# Model target and feature columns.
TARGET = "pts_per_game"
FEATURES = (
    "age",
    "g",
    "mp_per_game",
    "fga_per_game",
    "fg_percent",
    "x3pa_per_game",
    "x3p_percent",
    "fta_per_game",
    "ft_percent",
    "trb_per_game",
    "ast_per_game",
    "stl_per_game",
    "blk_per_game",
    "tov_per_game",
)
# Features that almost fully determine the target.
DIRECT_SCORING_FEATURES = (
    "fga_per_game",
    "fg_percent",
    "x3pa_per_game",
    "x3p_percent",
    "fta_per_game",
    "ft_percent",
)
PROFILE_COLUMNS = (*FEATURES, TARGET)
CORRELATION_COLUMNS = tuple(
    name for name in PROFILE_COLUMNS if name not in ("age", "g")
)

# Columns of the auxiliary tables.
RATING_COLUMNS = ("per", "ts_percent", "usg_percent", "ws", "bpm", "vorp")
BIO_COLUMNS = ("height_in", "weight_lb", "birth_date", "colleges")
SHOT_LOCATION_COLUMNS = (
    "avg_dist_fga",
    "share_fga_0_3",
    "share_fga_3_10",
    "share_fga_10_16",
    "share_fga_16_3p",
    "share_fga_3p",
)
