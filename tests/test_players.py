"""Searching, ranking and enriching player-seasons. All names are made up."""

import pytest

from panelstats.columns import PLAYER_SEASON_KEYS, TARGET
from panelstats.guards import DuplicateKeyError
from panelstats.operators import careers, enrich, lookup
from panelstats.operators.consolidate import player_seasons
from tests.support import collect_sorted, make_totals_df


def make_seasons_df(spark, records):
    return player_seasons(make_totals_df(spark, records))


def make_named_players_df(spark, names):
    records = ({"player_id": str(n), "player": name} for n, name in enumerate(names))
    return make_seasons_df(spark, records)


def test_search_ignores_case_but_not_accents_or_spaces(spark):
    seasons_df = make_named_players_df(
        spark, ["Vorn", " Vorn", "Ilvaškić", "ILVAŠKIĆ", "Ilvaskic", None]
    )
    matches = lookup.search_players(seasons_df, "^vor|škić", ["player"]).collect()
    assert [row.player for row in matches] == ["ILVAŠKIĆ", "Ilvaškić", "Vorn"]
    assert lookup.search_players(seasons_df, "").isEmpty()


def test_preview_orders_by_code_point_with_nulls_last(spark):
    preview_df = lookup.preview(
        make_named_players_df(spark, [None, "é", "b", "Z", " z"]), columns=["player"]
    )
    assert collect_sorted(preview_df) == list(
        enumerate([" z", "Z", "b", "é", None], start=1)
    )


def test_career_rate_excludes_seasons_with_null_rate(spark):
    records = [
        {"season": 2001, "g": 10, "pts": 100, "player": "Old Name"},
        {"season": 2002, "g": 30, "pts": 60, "player": "New Name"},
        {"season": 2003, "g": 10, "pts": 100},
        {"season": 2004, "g": 50},
    ]
    career_df = careers.career_totals(make_seasons_df(spark, records))
    assert collect_sorted(career_df, "player", "g", TARGET, "best_season") == [
        ("New Name", 100, 5.2, 2001)
    ]


def test_scoring_leaders_include_ties(spark):
    scores = [9, 5, 5, 5, 1, None]
    records = (
        {"player_id": str(n), "g": 1, "pts": pts} for n, pts in enumerate(scores)
    )
    seasons_df = make_seasons_df(spark, records)
    assert collect_sorted(careers.scoring_leaders(seasons_df, k=2), "rank") == [
        (1,),
        (2,),
        (2,),
        (2,),
    ]


def test_z_score_is_null_for_zero_variance(spark):
    seasons_df = make_seasons_df(
        spark, ({"player_id": str(n), "g": 10, "pts": 1} for n in range(7))
    )
    standardized_df = careers.standardize_within_season(seasons_df)
    assert (
        collect_sorted(standardized_df, "z_score", "share_at_or_below")
        == [(None, 1)] * 7
    )


def test_aging_curve_pairs_only_consecutive_seasons(spark):
    records = (
        {"season": 2000 + n, "age": 20 + n, "g": 1, "pts": n * n} for n in (0, 1, 3)
    )
    assert collect_sorted(careers.aging_curve(make_seasons_df(spark, records))) == [
        (21, 1, 1, 1, 1)
    ]


def test_side_table_join_uses_one_source_row_per_key(spark):
    seasons_df = make_seasons_df(spark, [{"player_id": name} for name in "abc"]).select(
        *PLAYER_SEASON_KEYS
    )
    side_df = make_totals_df(
        spark,
        [
            {"player_id": "a", "g": 1, "pts": 1},
            {"player_id": "a", "g": 2, "team": "2TM"},
            {"player_id": "a", "g": 3, "pts": 3, "team": "2TM"},
            {"player_id": "b", "g": 4, "lg": "ABA"},
            {"player_id": "b", "g": 5},
            {"player_id": "stranger", "g": 6},
        ],
    )
    enriched_df = enrich.join_side_tables(
        seasons_df, enrich.build_season_side_table("side", side_df, ["g", "pts"])
    )
    assert collect_sorted(enriched_df.drop("season")) == [
        ("a", 2, None),
        ("b", 5, None),
        ("c", None, None),
    ]
    with pytest.raises(DuplicateKeyError, match="raw lines"):
        enrich.join_side_tables(
            seasons_df, enrich.SideTable("raw lines", side_df, PLAYER_SEASON_KEYS)
        )
