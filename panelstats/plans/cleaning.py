"""Cleaning job: quarantine raw rows that fail validation and build the table from the rest."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, max_by, when

from panelstats.columns import PLAYER_SEASON_KEYS, RAW_ROW_KEYS, ROW_ORDER, TARGET
from panelstats.operators import quality
from panelstats.operators.consolidate import player_seasons
from panelstats.operators.joins import union_with_label, with_group_summary
from panelstats.session import run_concurrently
from panelstats.sources.folders import Location, PathLike
from panelstats.sources.scratch import materialize, scratch_scope
from panelstats.sources.store import StoredTable


class CleanFolder:
    """Output tables of the cleaning job, named so that they never overwrite the build's."""

    def __init__(self, spark: SparkSession, path: PathLike):
        folder = Location(spark, path)
        self.quarantine = StoredTable(spark, folder / "quarantined_totals")
        self.kept = StoredTable(spark, folder / "clean_totals")
        self.seasons = StoredTable(spark, folder / "clean_player_seasons")
        self.mismatches = StoredTable(spark, folder / "clean_subtotal_mismatches")


def add_reject_reason(totals: DataFrame) -> DataFrame:
    """Add the first matching reject ``reason`` (missing_key, repeat, contradiction), or null."""
    failures = {
        "repeat": quality.find_duplicate_lines(totals).select(ROW_ORDER),
        "contradiction": quality.find_box_score_violations(totals).select(ROW_ORDER),
    }
    first_reason = max_by("reason", col("reason") == "repeat").alias("reason")
    rejected = union_with_label(failures, "reason").groupBy(ROW_ORDER).agg(first_reason)
    has_null_key = expr("season IS NULL OR lg IS NULL OR player_id IS NULL")
    reason = when(has_null_key, "missing_key").otherwise(col("reason"))
    return totals.join(rejected, ROW_ORDER, "left").withColumn("reason", reason)


def clean_totals(totals: DataFrame, output_dir: PathLike) -> CleanFolder:
    """Store the doubted lines, the others, their player-seasons, and their subtotal mismatches."""
    spark = totals.sparkSession
    clean = CleanFolder(spark, output_dir)
    with scratch_scope():
        flagged = materialize(add_reject_reason(totals))
        valid = flagged.filter("reason IS NULL").drop("reason")
        outputs = {
            clean.quarantine: flagged.filter("reason IS NOT NULL"),
            clean.kept: valid,
            clean.seasons: player_seasons(valid),
            clean.mismatches: quality.subtotal_mismatches(valid),
        }
        run_concurrently(
            spark, {table: partial(table.replace, df) for table, df in outputs.items()}
        )
    return clean


def compute_scoring_impact(clean: CleanFolder, raw_seasons: DataFrame) -> DataFrame:
    """Return each quarantined row with its player-season's scoring before and after cleaning.

    ``lost`` is true if cleaning removed the player-season entirely.
    """
    tables = {"raw": raw_seasons, "clean": clean.seasons.read()}

    def join_scoring(df: DataFrame) -> DataFrame:
        for name, seasons in tables.items():
            exprs = f"{TARGET} AS {name}_{TARGET}", f"true AS in_{name}"
            df = df.join(
                seasons.selectExpr(*PLAYER_SEASON_KEYS, *exprs),
                list(PLAYER_SEASON_KEYS),
                "left",
            )
        return df

    return with_group_summary(
        clean.quarantine.read(), PLAYER_SEASON_KEYS, {}, [ROW_ORDER], join_scoring
    ).selectExpr(
        ROW_ORDER,
        "reason",
        *RAW_ROW_KEYS,
        *(f"{name}_{TARGET}" for name in tables),
        "in_raw IS NOT NULL AND in_clean IS NULL AS lost",
    )
