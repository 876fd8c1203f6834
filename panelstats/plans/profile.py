"""Profiling job: summary tables, chart data and highlights for the player-season table."""

from pyspark.sql import SparkSession

from panelstats.columns import TARGET
from panelstats.operators import binning, profile
from panelstats.operators.quantiles import MinMedianMax
from panelstats.plans.build import load_or_build
from panelstats.plans.reports import Reports
from panelstats.session import run_concurrently
from panelstats.sources.folders import PathLike

PROFILE_TABLES = (
    "dataset_overview",
    "feature_summary",
    "missing_values",
    "target_correlations",
    "season_summary",
)


def profile_dataset(
    spark: SparkSession,
    data_dir: PathLike,
    report_dir: PathLike,
    raw_dir: PathLike | None = None,
) -> Reports:
    """Write all reports from one version of the table, building it from ``raw_dir`` if missing."""
    seasons, _ = load_or_build(spark, data_dir, raw_dir)
    reports = Reports(spark, report_dir)

    def write_summary_reports() -> None:
        reports["feature_summary"].replace(
            profile.feature_summary(seasons).orderBy("feature")
        )
        summary = reports["feature_summary"].read()
        target_summary = summary.filter(summary.feature == TARGET)
        target_stats = MinMedianMax(*target_summary.select("min", "p50", "max").first())
        histogram = binning.histogram(seasons, spread=target_stats)
        reports.publish(
            {
                "dataset_overview": lambda: profile.build_overview(
                    seasons, spread=target_stats
                ),
                "target_histogram": lambda: histogram.orderBy("bin"),
                "missing_values": lambda: profile.rank_missing(summary),
                "top_missing": lambda: profile.top_missing_columns(
                    profile.rank_missing(summary)
                ),
            }
        )

    def write_correlation_reports() -> None:
        correlations = reports["target_correlations"]
        correlations.replace(profile.target_correlations(seasons))
        reports["top_correlations"].replace(
            profile.strongest_correlations(correlations.read())
        )

    independent_reports = {
        "season_summary": lambda: profile.season_summary(seasons).orderBy("season"),
        "correlation_matrix": lambda: profile.correlation_matrix(seasons).orderBy(1, 2),
        "hexbin_density": lambda: binning.hexagon_counts(seasons).orderBy(
            "cell_x", "cell_y"
        ),
        "season_highlights": lambda: profile.season_highlights(seasons).orderBy(
            "highlight"
        ),
    }
    tasks = (
        write_summary_reports,
        write_correlation_reports,
        lambda: reports.publish(independent_reports),
    )
    run_concurrently(spark, dict(enumerate(tasks)))
    return reports
