"""Inspect raw lines for duplicate keys, unexpected codes and missing data before cleaning."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, count_if, lit, when

from panelstats.columns import (
    COUNT_COLUMNS,
    PLAYER_SEASON_KEYS,
    RAW_ROW_KEYS,
    PROFILE_COLUMNS,
    ROW_ORDER,
)
from panelstats.functions.aggregates import alias_columns, collect_sorted_set
from panelstats.functions.lines import is_subtotal
from panelstats.operators.consolidate import filter_detail_lines, drop_missing
from panelstats.operators.joins import (
    union_with_label,
    cross_join_aggregates,
    with_group_summary,
)
from panelstats.operators.profile import missing_counts
from panelstats.operators.ranking import with_running_total

CODE_COLUMNS = ("lg", "team", "pos")
RAW_PROFILE_COLUMNS = (
    "g",
    "gs",
    *(name for name in PROFILE_COLUMNS if name not in ("age", "g")),
)


def duplicate_key_groups(
    lines: DataFrame, keys: Sequence[str] = PLAYER_SEASON_KEYS
) -> DataFrame:
    """Return each duplicated non-null key with its ``row_count``."""
    counts = drop_missing(lines, keys).groupBy(*keys).agg(count("*").alias("row_count"))
    return counts.filter("row_count > 1")


def _filter_by_group_size(
    lines: DataFrame, keys: Sequence[str], condition: str
) -> DataFrame:
    """Return the rows whose group size, ``group_rows``, satisfies the SQL condition."""
    aggregates = {"group_rows": count("*")}
    filtered = with_group_summary(
        lines, keys, aggregates, [ROW_ORDER], lambda df: df.filter(condition)
    )
    return filtered.drop("group_rows")


def duplicate_key_rows(
    lines: DataFrame, keys: Sequence[str] = PLAYER_SEASON_KEYS
) -> DataFrame:
    """Return all rows with a duplicated non-null key."""
    return _filter_by_group_size(drop_missing(lines, keys), keys, "group_rows > 1")


def prefer_subtotal_rows(
    lines: DataFrame, keys: Sequence[str] = PLAYER_SEASON_KEYS
) -> DataFrame:
    """Return all subtotals plus detail rows with a unique key, treating null keys as equal.

    This relies on the source's subtotals: a key with multiple detail rows and no subtotal is
    dropped entirely.
    """
    unique_key_rows = _filter_by_group_size(lines, keys, "group_rows = 1")
    return lines.filter(is_subtotal()).unionByName(
        unique_key_rows.filter(~is_subtotal())
    )


def summarize_key_duplicates(
    lines: DataFrame, keys: Sequence[str] = PLAYER_SEASON_KEYS
) -> DataFrame:
    """Return a one-row summary of duplicate keys and the row count after preferring subtotals."""
    groups = lines.groupBy(*keys).agg(
        count("*").alias("size"), count_if(is_subtotal()).alias("subtotals")
    )
    is_duplicate = " AND ".join(["size > 1", *(f"`{key}` IS NOT NULL" for key in keys)])
    metrics = groups.selectExpr(
        "coalesce(sum(size), 0) AS row_count",
        "min(season) AS season_min",
        "max(season) AS season_max",
        "count(*) AS unique_player_seasons",
        f"count_if({is_duplicate}) AS multi_row_player_seasons",
        f"coalesce(sum(size) FILTER (WHERE {is_duplicate}), 0) AS rows_in_multi_row_groups",
        "coalesce(sum(IF(size = 1, 1, subtotals)), 0) AS one_row_after_total_selection",
    )
    labels = lines.filter(is_subtotal()).agg(
        array_join(collect_sorted_set(col("team")), ",").alias("multi_team_labels")
    )
    return cross_join_aggregates(metrics, labels)


def raw_null_counts(
    lines: DataFrame, columns: Sequence[str] = RAW_PROFILE_COLUMNS
) -> DataFrame:
    """Return the count and fraction of nulls in each column."""
    return missing_counts(lines, columns).toDF(
        "column_name", "missing_rows", "missing_share"
    )


def distinct_values(
    lines: DataFrame, columns: Sequence[str] = CODE_COLUMNS
) -> DataFrame:
    """Rank each column's distinct values in code-point order, with row counts and season ranges."""
    unpivoted = lines.unpivot("season", list(columns), "column_name", "value")
    value_counts = (
        unpivoted.filter("value IS NOT NULL")
        .groupBy("column_name", "value")
        .agg(
            count("*").alias("row_count"),
            F.min("season").alias("first_season"),
            F.max("season").alias("last_season"),
        )
    )
    return with_running_total(value_counts, ["column_name"], ["value"], lit(1)).select(
        "column_name",
        "value",
        col("running_total").alias("position"),
        "row_count",
        "first_season",
        "last_season",
    )


def key_coverage(
    totals: DataFrame,
    side_tables: Mapping[str, DataFrame],
    keys: Sequence[str] = RAW_ROW_KEYS,
) -> DataFrame:
    """Count one-to-one, duplicate and unmatched keys against the totals, per side table and season.

    All tables are unioned and counted in one shuffle, so duplicate keys cause no join fan-out.
    """
    tables = {"_totals": totals, **side_tables}
    all_keys = union_with_label(
        {name: df.select(*keys) for name, df in tables.items()}, "source"
    )
    counts = {name: count_if(col("source") == name) for name in tables}
    per_key = drop_missing(all_keys, keys).groupBy(*keys).agg(*alias_columns(counts))
    count_pairs = per_key.unpivot(
        ["season", "_totals"], list(side_tables), "table_name", "_other"
    )
    totals_count = col("_totals")
    side_count = col("_other")
    return (
        count_pairs.filter(totals_count + side_count > 0)
        .groupBy("table_name", "season")
        .agg(
            count_if((totals_count == 1) & (side_count == 1)).alias("one_to_one"),
            count_if(
                (totals_count > 0) & (side_count > 0) & (totals_count + side_count > 2)
            ).alias("repeated"),
            count_if(side_count == 0).alias("only_in_totals"),
            count_if(totals_count == 0).alias("only_in_other"),
        )
    )


def stat_coverage(
    totals: DataFrame, count_columns: Sequence[str] = COUNT_COLUMNS
) -> DataFrame:
    """Classify each count column as complete, partial or absent in each season's detail lines."""
    per_season = (
        filter_detail_lines(totals)
        .groupBy("season")
        .agg(
            count("*").alias("detail_rows"),
            *(count(name).alias(name) for name in count_columns),
        )
    )
    unpivoted = per_season.unpivot(
        ["season", "detail_rows"], list(count_columns), "stat", "recorded"
    )
    non_null_count = col("recorded")
    row_count = col("detail_rows")
    status = (
        when(non_null_count == row_count, "complete")
        .when(non_null_count == 0, "absent")
        .otherwise("partial")
    )
    first_season = F.min(when(non_null_count > 0, col("season"))).over(
        Window.partitionBy("stat")
    )
    return unpivoted.select(
        "season",
        "stat",
        "detail_rows",
        (row_count - non_null_count).alias("missing_rows"),
        status.alias("status"),
        first_season.alias("first_recorded_season"),
    )
