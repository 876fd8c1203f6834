"""Data quality checks for inconsistent or duplicate raw rows and mismatches with source values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    isnull,
    lit,
    map_entries,
    map_from_entries,
    min_by,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from panelstats.columns import (
    COUNT_COLUMNS,
    PLAYER_SEASON_KEYS,
    LEAGUE,
    RAW_ROW_KEYS,
    ROW_ORDER,
    SNAPSHOT_DATE,
    SOURCE_RATE_COLUMNS,
    TARGET,
)
from panelstats.functions.lines import is_subtotal
from panelstats.functions.rates import fill_pre_era_nulls
from panelstats.operators.consolidate import (
    detail_sum_aggregates,
    drop_missing,
    keyed_lines,
)
from panelstats.operators.joins import cross_join_aggregates, with_group_summary
from panelstats.sources.scratch import materialize, materialize_summary

# Allowed difference between a supplied subtotal and the sum of its detail rows.
ABSOLUTE_TOLERANCE = 1e-8
RELATIVE_TOLERANCE = 1e-5
# Maximum error from rounding a rate to one decimal place.
ROUNDING_TOLERANCE = 0.050001

# SQL predicate that flags a violation of each rule. Comparisons with null are not violations.
BOX_SCORE_RULES = {
    "negative": f"least({', '.join(COUNT_COLUMNS)}) < 0",
    "made_over_attempted": "fg > fga OR x3p > x3pa OR x2p > x2pa OR ft > fta",
    "starts_over_games": "gs > g",
    "field_goal_sum": "fg != x2p + x3p OR fga != x2pa + x3pa",
    "rebound_sum": "trb != orb + drb",
    "points_sum": "pts != 2 * fg + x3p + ft",
}


def mismatched_cells(
    supplied: Column, manual: Column, count_cols: Sequence[str] = COUNT_COLUMNS
) -> Column:
    """Return the ``(stat, supplied, manual)`` entries where two arrays of counts differ.

    The comparison is null-safe: two nulls match, but a null and a number do not.
    """

    def is_mismatch(cell: Column) -> Column:
        tolerance = ABSOLUTE_TOLERANCE + RELATIVE_TOLERANCE * F.abs(cell["manual"])
        exceeds_tolerance = F.abs(cell["supplied"] - cell["manual"]) > tolerance
        return coalesce(
            exceeds_tolerance, cell["supplied"].isNull() != cell["manual"].isNull()
        )

    cells = arrays_zip(
        lit(list(count_cols)).alias("stat"),
        supplied.alias("supplied"),
        manual.alias("manual"),
    )
    return F.filter(cells, is_mismatch)


def compare_subtotals(
    totals: DataFrame,
    order_cols: Sequence[str] = (ROW_ORDER,),
    count_cols: Sequence[str] = COUNT_COLUMNS,
) -> DataFrame:
    """Return each subtotal row whose key has detail rows, with an array of its ``mismatches``."""
    aggregates = {
        "manual": array(*detail_sum_aggregates(count_cols).values()),
        "comparable": bool_or("is_subtotal") & ~bool_and("is_subtotal"),
    }
    lines = keyed_lines(totals)
    # Few keys have a subtotal. If they can be broadcast, filter out the rest before aggregating.
    subtotal_keys = materialize_summary(
        lines.filter("is_subtotal").select(*PLAYER_SEASON_KEYS).distinct()
    )
    if subtotal_keys.isLocal():
        lines = lines.join(
            broadcast(subtotal_keys), list(PLAYER_SEASON_KEYS), "left_semi"
        )
    lines = with_group_summary(
        lines,
        PLAYER_SEASON_KEYS,
        aggregates,
        order_cols,
        lambda df: df.filter("comparable"),
    )
    mismatches = mismatched_cells(array(*count_cols), col("manual"), count_cols)
    return lines.filter("is_subtotal").select(
        *order_cols, *PLAYER_SEASON_KEYS, "team", mismatches.alias("mismatches")
    )


def subtotal_mismatches(
    totals: DataFrame, order_cols: Sequence[str] = (ROW_ORDER,)
) -> DataFrame:
    """Return one row per subtotal and stat that differs from the sum of the detail rows."""
    cells = compare_subtotals(totals, order_cols).select("*", inline("mismatches"))
    return cells.select(
        *order_cols, "stat", *PLAYER_SEASON_KEYS, "team", "supplied", "manual"
    )


def build_summary(
    totals: DataFrame,
    seasons: DataFrame,
    order_cols: Sequence[str] = (ROW_ORDER,),
    snapshot_date: str = SNAPSHOT_DATE,
) -> DataFrame:
    """Return a build's one-row audit record, with reconciliation results under ``validation``."""
    in_league = col("lg") == LEAGUE
    input_metrics = totals.agg(
        count("*").alias("raw_rows"),
        count_if(in_league).alias("nba_rows"),
        count_if(in_league & is_subtotal()).alias("supplied"),
    )
    output_metrics = seasons.agg(
        count("*").alias("processed_rows"),
        F.min("season").alias("season_min"),
        F.max("season").alias("season_max"),
        count_distinct(*PLAYER_SEASON_KEYS).alias("unique_player_seasons"),
        count_if("traded").alias("traded_player_seasons"),
        count_if(isnull(TARGET)).alias("rows_with_missing_target"),
    )
    # A subtotal without mismatches still yields one row, with a null index and stat.
    cells = compare_subtotals(totals, order_cols).select(
        posexplode_outer("mismatches.stat").alias("index", "stat")
    )
    per_stat = cells.groupBy("stat").agg(
        count("stat").alias("cells"),
        expr("count_if(coalesce(index, 0) = 0) AS subtotals"),
    )
    entries = collect_list(when(col("cells") > 0, struct("stat", "cells")))
    reconciliation = per_stat.agg(
        zeroifnull(F.sum("subtotals")).alias("manual_total_rows_compared"),
        map_from_entries(sort_array(entries)).alias("counting_stat_mismatch_columns"),
        zeroifnull(F.sum("cells")).alias("counting_stat_mismatch_total"),
    )
    subtotal_count = col("supplied").alias("supplied_multi_team_total_rows")
    return cross_join_aggregates(input_metrics, output_metrics, reconciliation).select(
        lit(snapshot_date).alias("snapshot_date"),
        "raw_rows",
        "nba_rows",
        *output_metrics.columns,
        struct(subtotal_count, *reconciliation.columns).alias("validation"),
    )


def flatten_summary(summary: DataFrame) -> DataFrame:
    """Flatten the audit record, formatting the mismatch counts like ``ast=2,pts=5``."""
    mismatch_col = "counting_stat_mismatch_columns"
    pairs = transform(
        sort_array(map_entries(mismatch_col)),
        lambda e: concat_ws("=", e["key"], e["value"]),
    )
    flat = summary.select("*", "validation.*").drop("validation")
    return flat.withColumn(mismatch_col, array_join(pairs, ","))


def find_subtotal_label_errors(totals: DataFrame) -> DataFrame:
    """Return keys whose subtotal is orphaned, duplicated, missing or has the wrong team count."""
    subtotal_flag = col("is_subtotal")
    groups = (
        keyed_lines(totals)
        .groupBy(*PLAYER_SEASON_KEYS)
        .agg(
            min_by("team", when(subtotal_flag, col(ROW_ORDER))).alias("label"),
            count_if(~subtotal_flag).alias("detail_rows"),
            count_if(subtotal_flag).alias("subtotal_rows"),
        )
    )
    detail_count = col("detail_rows")
    subtotal_count = col("subtotal_rows")
    problem = (
        when(detail_count == 0, "no_details")
        .when(subtotal_count > 1, "several_subtotals")
        .when((subtotal_count == 0) & (detail_count > 1), "no_subtotal")
        .when(col("label") != concat(detail_count, lit("TM")), "wrong_label")
    )
    flagged = groups.select(
        *PLAYER_SEASON_KEYS,
        problem.alias("problem"),
        "label",
        detail_count,
        subtotal_count,
    )
    return flagged.filter("problem IS NOT NULL")


def compare_rates(
    seasons: DataFrame,
    per_game: DataFrame,
    rate_cols: Sequence[str] = SOURCE_RATE_COLUMNS,
) -> DataFrame:
    """Reconcile recomputed rates with the source's rounded values, returning one row per rate.

    A source row represents a full season if it is a subtotal or the only row for its key.
    """
    recomputed = seasons.select(
        *PLAYER_SEASON_KEYS, array(*rate_cols).alias("recomputed")
    )
    supplied = keyed_lines(per_game).withColumn("supplied", array(*rate_cols))
    joined = with_group_summary(
        supplied,
        PLAYER_SEASON_KEYS,
        {"group_rows": count("*")},
        [ROW_ORDER],
        lambda groups: groups.join(recomputed, list(PLAYER_SEASON_KEYS)),
    ).filter("is_subtotal OR group_rows = 1")
    rate_names = lit(list(rate_cols)).alias("stat")
    cells = joined.select(inline(arrays_zip(rate_names, "supplied", "recomputed")))
    # Null placeholders affect no metric, but ensure a row per rate even if the join is empty.
    placeholders = seasons.sparkSession.range(1).select(
        explode(rate_names).alias("stat")
    )
    abs_diff = F.abs(col("supplied") - col("recomputed"))
    return (
        cells.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("stat")
        .agg(
            count(abs_diff).alias("compared"),
            count_if(abs_diff > ROUNDING_TOLERANCE).alias("mismatches"),
            count_if(isnull("supplied") != isnull("recomputed")).alias("one_sided"),
            F.max(abs_diff).alias("max_gap"),
        )
    )


def find_box_score_violations(totals: DataFrame) -> DataFrame:
    """Return one row per input row and box score rule that it violates."""
    violations = array(
        *(when(expr(predicate), rule) for rule, predicate in BOX_SCORE_RULES.items())
    )
    flagged = totals.withColumns(fill_pre_era_nulls()).select(
        ROW_ORDER, explode(violations).alias("rule"), *PLAYER_SEASON_KEYS, "team"
    )
    return flagged.filter("rule IS NOT NULL")


def find_duplicate_lines(
    totals: DataFrame, subset: Sequence[str] = (*RAW_ROW_KEYS, *COUNT_COLUMNS)
) -> DataFrame:
    """Return rows that duplicate an earlier row on ``subset``, using null-safe equality."""
    aggregates = {"first_row_ord": F.min(ROW_ORDER), "copies": count("*")}

    def filter_duplicated(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return with_group_summary(
            df,
            keys,
            aggregates,
            [ROW_ORDER],
            lambda groups: groups.filter("copies > 1"),
        )

    # Prefilter on a compact hash so that only candidate duplicates are compared in full.
    hashed = totals.select(ROW_ORDER, *subset, xxhash64(*subset).alias("fingerprint"))
    candidates = materialize(
        filter_duplicated(hashed, ["fingerprint"]).select(ROW_ORDER, *subset)
    )
    duplicates = filter_duplicated(candidates, subset)
    later_duplicates = duplicates.filter(col(ROW_ORDER) > col("first_row_ord"))
    return later_duplicates.select(ROW_ORDER, "first_row_ord", "copies", *RAW_ROW_KEYS)


def find_name_conflicts(totals: DataFrame) -> DataFrame:
    """Return players who have multiple spellings or share their most frequent name with others."""
    spellings = (
        drop_missing(totals, ["player_id", "player"])
        .groupBy("player_id", "player")
        .count()
    )
    players = spellings.groupBy("player_id").agg(
        min_by("player", struct(-col("count"), "player")).alias("usual_name"),
        count("*").alias("spellings"),
    )
    aggregates = {"namesakes": count("*") - 1}
    with_counts = with_group_summary(players, ["usual_name"], aggregates, ["player_id"])
    return with_counts.filter("spellings > 1 OR namesakes > 0")
