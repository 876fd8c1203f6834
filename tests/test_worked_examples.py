"""Query tests on small synthetic inputs with hand-computed expected results."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.ml.regression import DecisionTreeRegressor

from panelstats.guards import InvalidInputError
from panelstats.operators import csv_files
from panelstats.queries import features, players, profile, quality
from panelstats.sources import download
from tests.support import LINE_DEFAULTS, assert_close, collect_sorted, sample_dir

NO_ID = {"player_id": None}
OTHER_LEAGUE = {"lg": "nba"}
# Points per game are 1, 2 and 6 in 1999; 3 and null in 2000; and null in 2011.
SEASONS = [
    {"season": 1999, "player_id": "a", "g": 1, "pts": 1, "mp": 10, "age": 30},
    {"season": 1999, "player_id": "b", "g": 1, "pts": 1, "mp": 10, "age": 29},
    {"season": 1999, "player_id": "b", "g": 1, "pts": 3, "mp": 30, "team": "BBB"},
    {"season": 1999, "player_id": "B", "g": 1, "pts": 6, "age": 25, "fga": 0},
    {"season": 2000, "player_id": "a", "g": 1, "pts": 3, "mp": 15},
    {"season": 2000, "player_id": "c", "g": 0, "pts": 0},
    {"season": 2011, "player_id": "a", "g": 4},
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on tables given as lists of rows. Omitted fields use defaults."""

    def run_query(query, **tables: list[dict]):
        for table_name, records in tables.items():
            schema = pq.read_schema(
                Path(sample_dir("sf0.001")) / f"{table_name}.parquet"
            )
            rows = [
                {"row_ord": n} | LINE_DEFAULTS | record
                for n, record in enumerate(records, start=1)
            ]
            pq.write_table(
                pa.Table.from_pylist(rows, schema), tmp_path / f"{table_name}.parquet"
            )
        return query(spark, str(tmp_path))

    return run_query


def make_team_stints(player_id: str, *teams: str | None) -> list[dict]:
    return [{"player_id": player_id, "team": team} for team in teams]


def test_finds_duplicate_keys_and_their_rows(run):
    records = [
        {},
        {},
        {"team": "2TM"},
        {"player_id": "A"},
        OTHER_LEAGUE,
        NO_ID,
        NO_ID,
        {"season": 1},
    ]
    assert collect_sorted(
        run(quality.duplicate_key_groups, player_per_game=records)
    ) == [(2020, "a", 3)]
    duplicates_df = run(quality.multi_row_members)
    assert collect_sorted(duplicates_df, "row_ord", "team") == [
        (1, "AAA"),
        (2, "AAA"),
        (3, "2TM"),
    ]


def test_raw_null_counts_include_null_key_rows_and_treat_zero_as_non_null(run):
    records = [
        {"g": 0, "gs": 0},
        NO_ID | {"g": 1},
        {"team": "2TM", "g": 2},
        {"g": 3},
        OTHER_LEAGUE,
    ]
    rows = collect_sorted(run(quality.raw_missingness, player_per_game=records))
    assert len(rows) == 15 and {
        ("g", 0, 0),
        ("gs", 3, 0.75),
        ("mp_per_game", 4, 1),
    } <= set(rows)
    assert ("g", 0, None) in collect_sorted(
        run(quality.raw_missingness, player_per_game=[OTHER_LEAGUE])
    )


def test_distinct_values_are_exact_and_in_code_point_order(run):
    records = [
        {"season": 1990},
        {},
        {"lg": "nba", "season": None},
        {"lg": "NBA ", "team": None},
    ]
    assert collect_sorted(run(quality.distinct_values, player_totals=records)) == [
        ("lg", "NBA", 1, 2, 1990, 2020),
        ("lg", "NBA ", 2, 1, 2020, 2020),
        ("lg", "nba", 3, 1, None, None),
        ("team", "AAA", 1, 3, 1990, 2020),
    ]


def test_source_key_coverage_counts_each_key_once(run):
    coverage_df = run(
        quality.source_key_coverage,
        player_totals=make_team_stints("a", "ONE", "TWO", "TWO", "OWN", "OWN", None),
        player_per_game=make_team_stints("a", "ONE", "TWO", "NEW", None),
        player_season_info=make_team_stints("a", "ONE", "ONE"),
        player_advanced=[{"season": 1999}],
        player_shooting=[],
    )
    assert collect_sorted(coverage_df) == [
        ("player_advanced", 1999, 0, 0, 0, 1),
        ("player_advanced", 2020, 0, 0, 3, 0),
        ("player_per_game", 2020, 1, 1, 1, 1),
        ("player_season_info", 2020, 0, 1, 2, 0),
        ("player_shooting", 2020, 0, 0, 3, 0),
    ]


def test_stat_coverage_uses_only_detail_rows_before_imputation(run):
    early_season = {"season": 1970, "g": 0}
    records = [
        early_season,
        early_season | {"team": "2TM", "x3p": 5},
        {"g": 1, "x3p": 0},
        {"g": 1, "team": None},
    ]
    rows = collect_sorted(
        run(quality.stat_coverage_by_season, player_totals=[*records, NO_ID])
    )
    assert len(rows) == 42 and set(rows) >= {
        (1970, "g", 1, 0, "complete", 1970),
        (1970, "x3p", 1, 1, "absent", 2020),
        (2020, "x3p", 2, 1, "partial", 2020),
        (2020, "blk", 2, 2, "absent", None),
    }


def test_subtotal_label_check_reports_first_violation(run):
    teams_by_player = {
        "fine": ["2TM", "AAA", None],
        "lone": ["AAA"],
        "orphan": ["3TM", "2TM"],
        "twice": ["4TM", "2TM", "AAA"],
        "bare": ["AAA", "2tm"],
        "padded": ["02TM", "AAA", "AAA"],
    }
    records = [
        row
        for player_id, teams in teams_by_player.items()
        for row in make_team_stints(player_id, *teams)
    ]
    assert collect_sorted(run(quality.subtotal_label_check, player_totals=records)) == [
        (2020, "bare", "no_subtotal", None, 2, 0),
        (2020, "orphan", "no_details", "3TM", 0, 2),
        (2020, "padded", "wrong_label", "02TM", 2, 1),
        (2020, "twice", "several_subtotals", "4TM", 1, 2),
    ]


def test_per_game_validation_tolerates_only_rounding_differences(run):
    totals = [
        {"player_id": player_id, "g": 4, "pts": 1, "ast": 4} for player_id in "abc"
    ]
    rates = {"a": 0.3, "b": 0.31, "c": None, "unknown": 9}
    per_game = [
        {"player_id": player_id, "pts_per_game": rate}
        for player_id, rate in rates.items()
    ]
    result_df = run(
        quality.per_game_validation, player_totals=totals, player_per_game=per_game
    )
    assert result_df.count() == 18
    assert_close(
        result_df.filter("stat RLIKE '^(pts|ast|blk)'").collect(),
        [
            ("pts_per_game", 2, 1, 1, 0.06),
            ("ast_per_game", 0, 0, 3, None),
            ("blk_per_game", 0, 0, 0, None),
        ],
    )


def test_duplicate_detection_ignores_age_but_compares_counting_stats(run):
    records = [
        {"pts": 0},
        {"age": 20},
        {"age": 21, "fg_percent": 1},
        NO_ID,
        NO_ID,
        {},
        OTHER_LEAGUE,
    ]
    assert collect_sorted(run(quality.repeated_lines, player_totals=records)) == [
        (3, 2, 3, 2020, "NBA", "a", "AAA"),
        (5, 4, 2, 2020, "NBA", None, "AAA"),
        (6, 2, 3, 2020, "NBA", "a", "AAA"),
    ]


def test_canonical_name_is_most_frequent_with_ties_broken_by_sort_order(run):
    names_by_id = {
        "a": ["kim", "Kim"],
        "b": ["Kim", None],
        "c": ["Al", "Jo", "Jo"],
        "d": ["Al"],
    }
    records = [
        {"player_id": key, "player": name}
        for key in names_by_id
        for name in names_by_id[key]
    ]
    conflicts_df = run(
        quality.player_name_conflicts,
        player_totals=[*records, NO_ID | {"player": "Jo"}],
    )
    assert collect_sorted(conflicts_df) == [
        ("a", "Kim", 2, 1),
        ("b", "Kim", 1, 1),
        ("c", "Jo", 2, 0),
    ]


def test_team_totals_handle_tied_scorers_and_unmatched_teams(run):
    records = [{"pts": 2}, {"pts": 2}, {"player_id": "Z", "pts": 4}, {"player_id": "c"}]
    records += [
        {"team": "2TM", "pts": 9},
        {"team": "NIL", "pts": 0},
        {"team": "NUL"},
        {"team": None},
    ]
    teams = [
        {"abbreviation": "AAA", "team": name, "playoffs": True}
        for name in ("Owls", "OWLS")
    ]
    assert collect_sorted(
        run(players.team_season_totals, player_totals=records, team_abbrev=teams)
    ) == [
        (2020, "AAA", "Owls", True, 3, 8, "Z", 4, 0.5),
        (2020, "NIL", None, None, 1, 0, "a", 0, None),
        (2020, "NUL", None, None, 1, None, None, None, None),
    ]


def test_dataset_overview_metrics(run):
    assert dict(
        collect_sorted(run(profile.dataset_overview, player_totals=SEASONS))
    ) == {
        "player_seasons": 6,
        "unique_players": 4,
        "season_min": 1999,
        "season_max": 2011,
        "season_count": 3,
        "traded_player_seasons": 1,
        "traded_player_season_share": 1 / 6,
        "missing_target_rows": 2,
        "mean_pts_per_game": 3,
        "median_pts_per_game": 2.5,
        "max_pts_per_game": 6,
    }


def test_season_summary_and_highlights(run):
    assert_close(
        run(profile.season_summary, player_totals=SEASONS).collect(),
        [
            (1999, 3, 3, 3, 2, 5.2, 6, 15, 0, 1, 1 / 3),
            (2000, 2, 2, 3, 3, 3, 3, 15, None, 0, 0),
            (2011, 1, 1, None, None, None, None, None, None, 0, 0),
        ],
    )
    highlights = collect_sorted(run(profile.season_highlights))
    assert highlights == [("highest_scoring", 1999, 3, 3), ("latest", 2011, 1, None)]


def test_missing_values_are_ranked_by_count_and_name(run):
    rows = run(profile.missing_values, player_totals=SEASONS).orderBy("rank").collect()
    assert rows[:2] == [("ast_per_game", 6, 1, 1), ("blk_per_game", 6, 1, 2)]
    assert rows[10:] == [
        ("fga_per_game", 5, 5 / 6, 11),
        ("age", 3, 0.5, 12),
        ("mp_per_game", 3, 0.5, 13),
        ("pts_per_game", 2, 1 / 3, 14),
        ("g", 0, 0, 15),
    ]
    assert collect_sorted(run(profile.top_missing)) == sorted(rows[:10])


def test_top_missing_excludes_features_without_nulls(run):
    counts = dict.fromkeys("age g mp fg fga ft fta trb ast stl blk tov pts".split(), 1)
    top_missing_df = run(profile.top_missing, player_totals=[counts | {"season": 1970}])
    assert collect_sorted(top_missing_df) == [("x3p_percent", 1, 1, 1)]


def test_top_correlations_rank_by_absolute_value_with_nulls_last(run):
    rows = (
        run(profile.top_correlations, player_totals=SEASONS).orderBy("rank").collect()
    )
    games_abs_corr = 1 / (14 * 0.75) ** 0.5
    expected = [
        ("age", -1, 1, 1),
        ("mp_per_game", 0.5, 0.5, 2),
        ("g", -games_abs_corr, games_abs_corr, 3),
    ]
    assert_close(rows[:4], [*expected, ("ast_per_game", None, None, 4)])
    assert len(rows) == 8


def test_feature_drift_computes_kolmogorov_smirnov_statistic(run):
    drift_df = run(profile.feature_drift, player_totals=SEASONS)
    assert drift_df.count() == 45
    assert_close(
        drift_df.filter("feature IN ('pts_per_game', 'g')").collect(),
        [
            (1990, "pts_per_game", 3, 0, 3, 1 / 6),
            (2000, "pts_per_game", 1, 0.5, 3, 0.5),
            (2010, "pts_per_game", 0, 1, None, None),
            (1990, "g", 3, 0, 4 / 3, 1 / 6),
            (2000, "g", 2, 0, 0.5, 1 / 3),
            (2010, "g", 1, 0, 4, 5 / 6),
        ],
    )


def test_labelled_union_includes_each_labelled_row_once_and_rounds_holdout_size_up(run):
    union_df = run(features.labelled_union, player_totals=SEASONS)
    assert collect_sorted(union_df, "use") == [("fitted",)] * 3 + [("held_out",)]
    expected = [(1999, "B", 6), (1999, "a", 1), (1999, "b", 2), (2000, "a", 3)]
    assert collect_sorted(union_df.drop("use")) == expected


def test_reloaded_pipeline_imputes_and_scores_with_given_estimator(run):
    records = [{"player_id": f"p{n}", "g": 1, "age": 20, "pts": 5} for n in range(30)]
    records += [{"player_id": f"q{n}", "g": 1, "age": 30, "pts": 9} for n in range(10)]
    records.append({"player_id": "ageless", "g": 1, "pts": 5})
    tree = DecisionTreeRegressor(labelCol="pts_per_game", predictionCol="guess")
    scored_df = run(
        lambda *args: features.feature_pipeline(*args, tree), player_totals=records
    )
    assert (
        collect_sorted(scored_df, "pts_per_game", "guess")
        == [(5, 5)] * 31 + [(9, 9)] * 10
    )


def test_file_inventory_skips_materialization_and_never_silently_drops_files(
    spark, tmp_path, monkeypatch, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "64"})
    monkeypatch.setattr(download, "materialize", None)
    (tmp_path / "a.csv").write_text("x,y,z\n" + "1\n" * 100)
    (tmp_path / "empty.csv").touch()
    lines_df = download.read_download(spark, tmp_path, "*.csv", numbered=False)
    assert collect_sorted(csv_files.build_file_inventory(lines_df)) == [
        ("a.csv", 100, 3),
        ("empty.csv", 0, 0),
    ]
    (tmp_path / "_b.csv").write_text("x\n")
    with pytest.raises(InvalidInputError, match="_b.csv"):
        download.read_download(spark, tmp_path, "*.csv")
