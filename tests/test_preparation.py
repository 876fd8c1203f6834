"""Tests for consolidation and data quality checks on synthetic rows, each covering an edge case."""

import pytest

from panelstats.columns import PLAYER_SEASON_KEYS, TARGET
from panelstats.guards import DuplicateKeyError, MissingColumnsError
from panelstats.operators import inspection, quality
from panelstats.operators.consolidate import (
    consolidate,
    flag_subtotals,
    filter_league,
    player_seasons,
)
from panelstats.operators.joins import join_one_to_one
from panelstats.sources.tables import create_small_df
from tests.support import assert_same_rows, collect_sorted, make_totals_df

COLUMNS = "season lg player_id team pos g mp fg fga x3p x3pa ft fta pts".split()
LINES = [
    (2020, "NBA", "plain", "AAA", "PG", 10, 300, 40, 100, 10, 25, 10, 20, 100),
    (2020, "NBA", "traded", "2TM", None, 30, 600, 90, 200, 20, 50, 40, 50, 240),
    (2020, "NBA", "traded", "MMM", "SF", 5, 200, 30, 80, 5, 20, 15, 20, 80),
    (2020, "NBA", "traded", "BBB", "SG", 25, 400, 60, 120, 15, 30, 25, 30, 160),
    (1979, "NBA", "early", "NNN", "C", 4, None, 10, 20, None, None, 0, 0, 20),
    (1980, "NBA", "early", "NNN", "C", 2, 20, 3, 6, None, None, 2, 4, 8),
    (2020, "NBA", "idle", None, "PF", 0, 0, 0, 0, 0, 0, 0, 0, 0),
    (2020, "NBA", "orphan", "3TM", "C", 5, 50, 5, 10, 0, 0, 0, 0, 10),
    (2021, "NBA", "twice", "2TM", "SG", 3, 30, 6, 12, 0, 0, 0, 0, 13),
    (2021, "NBA", "twice", "LLL", "SG", 1, None, 2, 4, 0, 0, 0, 0, 4),
    (2021, "NBA", "twice", "LLL", "SG", 2, 30, 4, 8, 0, 0, 0, 0, 8),
    (1975, "ABA", "elsewhere", "KKK", "C", 8, 80, 8, 16, 0, 0, 0, 0, 16),
    (2020, "NBA", None, "AAA", "PG", 1, 1, 1, 1, 0, 0, 0, 0, 2),
]


@pytest.fixture(scope="module")
def totals(spark):
    return make_totals_df(spark, (dict(zip(COLUMNS, row)) for row in LINES))


def test_subtotals_supply_attributes_but_are_excluded_from_sums(totals):
    columns = (
        *PLAYER_SEASON_KEYS,
        "team",
        "pos",
        "teams",
        "traded",
        "source_rows",
        "pts",
    )
    assert collect_sorted(player_seasons(totals), *columns) == [
        (1979, "early", "NNN", "C", "NNN", False, 1, 20),
        (1980, "early", "NNN", "C", "NNN", False, 1, 8),
        (2020, "idle", None, "PF", "", False, 1, 0),
        (2020, "plain", "AAA", "PG", "AAA", False, 1, 100),
        (2020, "traded", "2TM", None, "BBB|MMM", True, 3, 240),
        (2021, "twice", "2TM", "SG", "LLL", False, 3, 12),
    ]


def test_rates_are_ratios_of_sums(totals):
    columns = (
        *PLAYER_SEASON_KEYS,
        "x3p",
        "mp_per_game",
        TARGET,
        "x3p_percent",
        "e_fg_percent",
        "ft_percent",
    )
    assert collect_sorted(player_seasons(totals), *columns) == [
        (1979, "early", 0, None, 5, None, 0.5, None),
        (1980, "early", None, 10, 4, None, None, 0.5),
        (2020, "idle", 0, None, None, None, None, None),
        (2020, "plain", 10, 30, 10, 0.4, 0.45, 0.5),
        (2020, "traded", 20, 20, 8, 0.4, 0.5, 0.8),
        (2021, "twice", 0, 10, 4, None, 0.5, None),
    ]


def test_attributes_fall_back_to_first_detail_row_without_subtotal(totals):
    seasons_df = player_seasons(
        totals.filter("row_ord IN (3, 4)").orderBy(totals.row_ord.desc())
    )
    assert collect_sorted(seasons_df, "team", "pos", "source_total_row_present") == [
        ("MMM", "SF", False)
    ]


def test_result_is_independent_of_input_partitioning(totals):
    assert_same_rows(
        player_seasons(totals.repartition(5, "team")), player_seasons(totals)
    )


def test_custom_keys_count_columns_and_league(totals):
    careers_df = consolidate(totals, keys=["player_id"], counts=["g"]).filter(
        "player_id = 'early'"
    )
    assert collect_sorted(careers_df, "g") == [(6,)]
    assert collect_sorted(player_seasons(totals, league="ABA"), "lg", TARGET) == [
        ("ABA", 2)
    ]


def test_subtotal_flag_requires_digits_followed_by_tm(spark):
    teams = ["2TM", "12TM", "2tm", "2TM ", "2TM\n", " 2TM", "TM", "TOT", "٢TM", None]
    flagged_df = flag_subtotals(
        make_totals_df(spark, ({"team": team} for team in teams))
    )
    assert collect_sorted(flagged_df.filter("is_subtotal"), "team") == [
        ("12TM",),
        ("2TM",),
    ]
    assert flagged_df.filter("NOT is_subtotal").count() == 8


def test_error_lists_all_missing_columns(totals):
    with pytest.raises(MissingColumnsError, match="raw totals: ast, team$"):
        player_seasons(totals.drop("team", "ast"))


def test_build_summary(totals):
    summary = quality.build_summary(totals, player_seasons(totals))
    assert summary.first()[1:] == (
        13,
        12,
        6,
        1979,
        2021,
        6,
        1,
        1,
        (3, 2, {"pts": 1}, 1),
    )


def test_build_summary_with_empty_input(totals):
    summary = quality.build_summary(totals.limit(0), player_seasons(totals.limit(0)))
    record = quality.flatten_summary(summary).first()
    assert record[1:] == (0, 0, 0, None, None, 0, 0, 0, 0, 0, "", 0)


def test_reconciliation_tolerates_rounding_but_flags_one_sided_nulls(spark):
    subtotal = {"team": "1TM", "mp": 1_000_001, "pts": 1001, "ast": None, "stl": 0}
    detail = {"mp": 1_000_000, "pts": 1000, "ast": 0, "stl": None}
    mismatches_df = quality.subtotal_mismatches(
        make_totals_df(spark, [subtotal, detail])
    )
    assert collect_sorted(mismatches_df, "stat", "supplied", "manual") == [
        ("ast", None, 0),
        ("pts", 1001, 1000),
        ("stl", 0, None),
    ]


def test_deduplication_prefers_subtotal_rows(totals):
    def get_retained_ordinals(df):
        return [
            row_ord
            for (row_ord,) in collect_sorted(
                inspection.prefer_subtotal_rows(df), "row_ord"
            )
        ]

    assert get_retained_ordinals(filter_league(totals)) == [1, 2, 5, 6, 7, 8, 9, 13]
    assert get_retained_ordinals(totals.filter("row_ord IN (3, 4)")) == []
    summary = inspection.summarize_key_duplicates(filter_league(totals)).first()
    assert summary == (12, 1979, 2021, 8, 2, 6, 8, "2TM,3TM")


def test_box_score_rules_skip_nulls_except_pre_1980_three_pointers(spark):
    records = [
        {"season": season, "fg": 3, "ft": 1, "pts": 8} for season in (1979, 1980, None)
    ]
    records += [
        {"pf": -1, "gs": 2, "g": 1},
        {"ft": 2, "fta": 1, "trb": 5, "orb": 1, "drb": 1},
    ]
    assert collect_sorted(
        quality.find_box_score_violations(make_totals_df(spark, records)),
        "row_ord",
        "rule",
    ) == [
        (1, "points_sum"),
        (4, "negative"),
        (4, "starts_over_games"),
        (5, "made_over_attempted"),
        (5, "rebound_sum"),
    ]


def test_one_to_one_join_rejects_duplicate_keys_even_if_unmatched(spark):
    unique_df = create_small_df(spark, [(1, "x")], "key int, a string")
    duplicate_keys_df = create_small_df(
        spark, [(1, "x"), (2, "y"), (2, "z")], "key int, b string"
    )
    with pytest.raises(
        DuplicateKeyError, match="2 rows of the right side share the key key=2"
    ):
        join_one_to_one(unique_df, duplicate_keys_df, ["key"])
    with pytest.raises(DuplicateKeyError, match="left side"):
        join_one_to_one(duplicate_keys_df, unique_df, ["key"])
