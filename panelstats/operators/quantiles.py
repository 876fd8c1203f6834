"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds every distinct value of a group in one task. This module instead
counts values per bucket to locate the bucket containing each target rank. Only that bucket is
revisited, and it is subdivided until it is small enough to sort. Two scans usually suffice, and
both shuffle only aggregated counts.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from panelstats.operators.joins import join_null_safe
from panelstats.sources.scratch import as_lookup, materialize_summary

SORTABLE_ROWS = 500_000
BUCKETS_PER_DOUBLING = 16
SLICES_PER_BUCKET = 4096

# Log-scale buckets do not require knowing the value range up front. The offset exceeds the
# magnitude of a double's smallest exponent, so positive and negative values never share a bucket.
_BUCKET_SQL = (
    f"nvl(sign(_value) * rint((log2(abs(_value)) + 1100) * {BUCKETS_PER_DOUBLING}), 0)"
)
_LINEAR_SLICE_SQL = f"rint((_value - _low) / (_high - _low) * {SLICES_PER_BUCKET})"


class ScopeMembership(NamedTuple):
    """A small bridge table, ``pairs``, mapping each scope to the cells (e.g. seasons) it covers."""

    pairs: DataFrame
    cell: str
    scope: str


def unpivot_features(
    rows: DataFrame, ids: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot ``columns`` into ``feature`` and a double ``value``, preserving nulls."""
    doubles = rows.selectExpr(
        *ids, *(f"double(`{name}`) AS `{name}`" for name in columns)
    )
    return doubles.unpivot(list(ids), None, "feature", "value")


def exact_quantiles(
    rows: DataFrame,
    group_cols: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    weight: str | None = None,
    members: ScopeMembership | None = None,
) -> DataFrame:
    """Return one row per group with non-null values, and one column per named quantile.

    Quantile p is at position p * (n - 1) of the n sorted non-null values, with linear
    interpolation. ``weight`` names a column of frequency weights. Without grouping columns,
    the result always has one row.

    With ``members``, one grouping column is the scope, and the input has the cell column instead.
    Scopes may overlap: they share bucket counts and are joined only to the buckets they search.
    """
    values = (
        rows.selectExpr(
            *_source_group_keys(group_cols, members),
            f"double(`{value}`) AS _value",
            f"{weight or 1} AS _weight",
        )
        .dropna(subset="_value")
        .selectExpr("*", f"bigint({_BUCKET_SQL}) AS _bucket")
    )
    searches = materialize_summary(
        _init_searches(_buckets(values, group_cols, members), group_cols, quantiles)
    )
    while not searches.filter(f"_low < _high AND _rows > {SORTABLE_ROWS}").isEmpty():
        searches = materialize_summary(
            _narrow_searches(values, searches, group_cols, members, _LINEAR_SLICE_SQL)
        )
    searches = _narrow_searches(values, searches, group_cols, members, "_value")

    def interpolation_sql(name: str) -> str:
        quantile_filter = f"FILTER (WHERE _quantile = '{name}')"
        lower = f"min(_low) {quantile_filter}"
        upper = f"max(_low) {quantile_filter}"
        return f"{lower} + max(_position % 1) {quantile_filter} * ({upper} - {lower}) AS `{name}`"

    return searches.groupBy(*group_cols).agg(
        *(expr(interpolation_sql(name)) for name in quantiles)
    )


class MinMedianMax(NamedTuple):
    """A column's minimum, exact median and maximum; all None if it has no non-null values."""

    low: float | None
    median: float | None
    high: float | None


def compute_min_median_max(rows: DataFrame, column: str) -> MinMedianMax:
    return MinMedianMax(
        *exact_quantiles(rows, [], column, {"low": 0, "median": 0.5, "high": 1}).first()
    )


def _source_group_keys(
    group_cols: Sequence[str], members: ScopeMembership | None
) -> list[str]:
    return [
        members.cell if members and name == members.scope else name
        for name in group_cols
    ]


def _buckets(
    values: DataFrame, group_cols: Sequence[str], members: ScopeMembership | None
) -> DataFrame:
    bucket_stats = _aggregate_buckets(
        values, [*_source_group_keys(group_cols, members), "_bucket"]
    )
    if not members:
        return bucket_stats
    by_scope = bucket_stats.join(members.pairs, members.cell).groupBy(
        *group_cols, "_bucket"
    )
    return by_scope.agg(
        *map(expr, ("sum(_rows) _rows", "min(_low) _low", "max(_high) _high"))
    )


def _init_searches(
    buckets: DataFrame, group_cols: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Create one search per group, quantile and rank (the floor and ceiling of its position).

    Each search looks for the value at ``_rank`` among ``_rows`` values from ``_low`` to ``_high``.
    """
    quantile_entries = ", ".join(
        f"'{name}', {float(prob)!r}D" for name, prob in quantiles.items()
    )
    partition_cols = [*group_cols, "_quantile"]
    position = (
        f"_share * (sum(_rows) OVER (PARTITION BY {', '.join(partition_cols)}) - 1)"
    )
    buckets = (
        buckets.selectExpr(
            "*", f"explode(map({quantile_entries})) AS (_quantile, _share)"
        )
        .selectExpr(
            "* EXCEPT (_share)",
            f"{position} AS _position",
            _rows_below_sql(partition_cols),
        )
        .selectExpr(
            "*", "explode(sequence(floor(_position), ceil(_position))) AS _sought"
        )
    )
    return _select_rank_bucket(buckets.withColumn("_rank", col("_sought")))


def _narrow_searches(
    values: DataFrame,
    searches: DataFrame,
    group_cols: Sequence[str],
    members: ScopeMembership | None,
    slice_sql: str,
) -> DataFrame:
    """Subdivide each unresolved search interval and keep the slice containing the target rank."""
    unresolved = searches.filter("_low < _high")
    unresolved = as_lookup(
        unresolved.join(members.pairs, members.scope) if members else unresolved
    )
    candidates = (
        join_null_safe(
            values, unresolved, [*_source_group_keys(group_cols, members), "_bucket"]
        )
        .filter("_value BETWEEN _low AND _high")
        .selectExpr("*", f"{slice_sql} AS _piece")
    )
    search_keys = [*group_cols, "_bucket", "_quantile", "_position", "_sought", "_rank"]
    slices = _aggregate_buckets(candidates, [*search_keys, "_piece"]).selectExpr(
        "*", _rows_below_sql(search_keys)
    )
    return _select_rank_bucket(slices.drop("_piece")).unionByName(
        searches.filter("_low = _high")
    )


def _aggregate_buckets(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    return values.groupBy(*keys).agg(
        expr("sum(_weight) AS _rows"),
        expr("min(_value) AS _low"),
        expr("max(_value) AS _high"),
    )


def _rows_below_sql(partition_cols: Sequence[str]) -> str:
    return f"sum(_rows) OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY _low) - _rows AS _below"


def _select_rank_bucket(buckets: DataFrame) -> DataFrame:
    """Keep the bucket containing the rank. A first or last rank resolves to its min or max."""
    return (
        buckets.selectExpr("* EXCEPT (_rank, _below)", "_rank - _below AS _rank")
        .filter("_rank >= 0 AND _rank < _rows")
        .selectExpr(
            "* EXCEPT (_low, _high)",
            "IF(_rank = _rows - 1, _high, _low) AS _low",
            "IF(_rank = 0, _low, _high) AS _high",
        )
    )
