"""Prepare, profile and model player-season statistics on Spark."""

import argparse
import inspect
import sys
from argparse import Namespace
from collections.abc import Sequence

from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame, SparkSession

from panelstats.columns import FEATURES, FEED_SCHEMA, TOTALS_SCHEMA
from panelstats.guards import InvalidInputError, require_columns
from panelstats.models.catalog import ALL_MODELS, FEATURE_SETS, NO_DIRECT_SCORING, RIDGE
from panelstats.models.comparables import MATCHES
from panelstats.models.evaluation import OVERALL
from panelstats.models.explain import filter_effects
from panelstats.models.intervals import BAND_EDGES, CONFIDENCE_LEVEL
from panelstats.models.store import ModelStore
from panelstats.operators.csv_files import TOTALS_LAYOUT
from panelstats.operators.lookup import search_players
from panelstats.operators.quality import flatten_summary
from panelstats.plans.build import build_dataset, load_or_build
from panelstats.plans.cleaning import clean_totals
from panelstats.plans.comparables import StoredMatches, match_seasons
from panelstats.plans.explore import StoredResults
from panelstats.plans.imputation import impute_dataset
from panelstats.plans.inspection import inspect_download
from panelstats.plans.intervals import calibrate_models
from panelstats.plans.modeling import train_models
from panelstats.plans.profile import profile_dataset
from panelstats.plans.project import STAGES, Project
from panelstats.plans.refresh import refresh_dataset
from panelstats.plans.reports import Reports
from panelstats.plans.retraining import retrain
from panelstats.plans.scoring import score_delivery
from panelstats.queries.index import all_queries
from panelstats.session import start_session
from panelstats.sources.folders import Location
from panelstats.sources.scratch import scratch_scope
from panelstats.sources.store import StoredTable
from panelstats.sources.tables import read_parquet, read_table
from panelstats.streaming import jobs
from panelstats.streaming.runner import StreamRun, read_parquet_stream, read_text_stream

# Job name -> (job factory, schema of its Parquet source). A schema of None means a CSV source.
STREAMING_JOBS = {
    "csv-ingest": (jobs.csv_ingest, None),
    "player-seasons": (jobs.player_seasons, TOTALS_SCHEMA),
    "subtotal-monitor": (jobs.subtotal_monitor, TOTALS_SCHEMA),
    "latest-lines": (jobs.latest_lines, FEED_SCHEMA),
    "update-activity": (jobs.update_activity, FEED_SCHEMA),
    "scoring": (jobs.scoring, FEED_SCHEMA),
    "error-monitor": (jobs.error_monitor, FEED_SCHEMA),
}
STREAMS_REQUIRING_MODEL = ("scoring", "error-monitor")
FEATURE_SET_LABELS = {
    feature_set.key: feature_set.label for feature_set in FEATURE_SETS
}
MODEL_TYPES = {model_type.key: model_type for model_type in ALL_MODELS}


def megabytes(text: str) -> int:
    """Parse a positive size in MB and return it in bytes."""
    if (size := round(float(text) * 2**20)) <= 0:
        raise ValueError(text)
    return size


OPTIONS = {
    "--raw": {"help": "folder of CSV files or Parquet tables, or a packed download"},
    "--data": {"help": "folder of the stored player-season table"},
    "--reports": {"help": "folder of report tables"},
    "--models": {"help": "folder of stored models"},
    "--output": {"help": "folder to write to"},
    "--tables": {"help": "folder of the raw Parquet tables"},
    "--updates": {"help": "Parquet table of update messages"},
    "--inbox": {"help": "folder in which files arrive"},
    "--every": {"help": "keep running and look this often, such as '1 minute'"},
    "--role": {"help": "which stored model to use", "default": OVERALL},
    "--fit": {"help": "a fitted model's key, such as full__ridge_regression"},
    "--only": {"help": "fit only these", "nargs": "+", "choices": list(MODEL_TYPES)},
    "--model": {
        "help": "which model to fit",
        "choices": list(MODEL_TYPES),
        "default": RIDGE.key,
    },
    "--level": {
        "help": "share of targets to cover",
        "type": float,
        "default": CONFIDENCE_LEVEL,
    },
    "--edges": {
        "help": "edges of the bands",
        "type": float,
        "nargs": "*",
        "default": BAND_EDGES,
    },
    "--features": {
        "help": "use these columns instead of the usual features",
        "nargs": "+",
    },
    "--matches": {
        "help": "how many to find per season",
        "type": int,
        "default": MATCHES,
    },
    "--bucket-mb": {
        "help": "size of the buckets that an update rewrites",
        "type": megabytes,
        "dest": "bucket_bytes",
        "metavar": "MB",
    },
    "--stages": {
        "help": "run only these",
        "nargs": "+",
        "choices": STAGES,
        "default": STAGES,
    },
    "--fresh": {
        "help": "build again even if the table is there",
        "action": "store_true",
    },
    "--defer": {
        "help": "leave the published CSV and summary stale",
        "action": "store_true",
    },
    "--feature-set": {
        "help": "show only this set's rows",
        "choices": list(FEATURE_SET_LABELS),
    },
    "--format": {"choices": ["parquet", "csv", "json"], "default": "parquet"},
    "text": {"help": "regular expression to find in names, in any case"},
    "player_id": {"help": "the player whose seasons to show"},
    "report": {"help": "name of a report, such as season_summary"},
    "job": {"choices": list(STREAMING_JOBS)},
    "name": {
        "choices": list(all_queries()),
        "metavar": "name",
        "help": "one of the queries below",
    },
}


def _inspect(spark: SparkSession, args: Namespace) -> DataFrame:
    """List a download's CSV files and summarize its repeated player-seasons."""
    return inspect_download(spark, args.raw, args.reports)["raw_summary"].read()


def _build(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the player-season table and its audit record from raw totals."""
    dataset = build_dataset(spark, args.raw, args.data, bucket_bytes=args.bucket_bytes)
    return flatten_summary(dataset.summary.read())


def _profile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the profile tables and chart data of the player-season table."""
    return profile_dataset(spark, args.data, args.reports, args.raw)[
        "dataset_overview"
    ].read()


def _train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train and compare models, saving predictions, feature effects and the best two models."""
    model_types = [
        model for model in ALL_MODELS if not args.only or model.key in args.only
    ]
    reports = train_models(
        spark, args.data, args.reports, args.models, args.raw, model_types
    )
    return reports["model_performance"].read()


def _run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run build, profile and modeling in order, reusing a completed build."""
    Project(spark, args.output).run(args.raw, args.stages, resume=not args.fresh)
    return _status(spark, args)


def _status(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show which outputs of a run are present."""
    return Project(spark, args.output).status()


def _score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score a new batch of raw totals with a stored model."""
    return score_delivery(spark, args.raw, args.models, args.output, args.role).read()


def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply update messages to the stored table, redoing only the player-seasons they touch."""
    updates_df = read_parquet(spark, args.updates)
    publish = not args.defer
    return refresh_dataset(
        spark, args.raw, args.data, updates_df, publish, args.bucket_bytes
    ).read()


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the files that have arrived since its last run."""
    job_factory, schema = STREAMING_JOBS[args.job]
    output = Location(spark, args.output)
    if args.job in STREAMS_REQUIRING_MODEL:
        job = job_factory(output, ModelStore(spark, args.models).load(args.role))
    else:
        job = job_factory(output)
    if schema:
        stream_df = read_parquet_stream(spark, args.inbox, schema)
    else:
        stream_df = read_text_stream(spark, args.inbox, TOTALS_LAYOUT.pattern)
    run = StreamRun(
        output / f"{args.job}-checkpoint", args.every, bucket_bytes=args.bucket_bytes
    )
    job.start(stream_df, run).awaitTermination()


def _show(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show a stored report."""
    report_df = Reports(spark, args.reports)[args.report].read()
    if not args.feature_set:
        return report_df
    require_columns(report_df, ["feature_set"], args.report)
    return filter_effects(report_df, FEATURE_SET_LABELS[args.feature_set])


def _validate_search_pattern(spark: SparkSession, args: Namespace) -> str:
    """Return the pattern after compiling it in the JVM, so a bad regex fails before any job."""
    try:
        spark._jvm.java.util.regex.Pattern.compile(args.text)
    except IllegalArgumentException as error:
        raise InvalidInputError(f"{args.text!r} is not a regular expression") from error
    return args.text


def _search(spark: SparkSession, args: Namespace) -> DataFrame:
    """Look up the seasons of players by name."""
    seasons_df, _ = load_or_build(spark, args.data)
    return search_players(seasons_df, _validate_search_pattern(spark, args))


def _predictions(spark: SparkSession, args: Namespace) -> DataFrame:
    """Look up a fitted model's stored predictions by player name."""
    return StoredResults(spark, args.reports).search(
        args.fit, _validate_search_pattern(spark, args)
    )


def _top_errors(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the held-out player-seasons that one fit gets most wrong."""
    return StoredResults(spark, args.reports).misses(args.fit, args.rows)


def _clean(spark: SparkSession, args: Namespace) -> DataFrame:
    """Quarantine raw totals with missing keys, duplicates or conflicts, and build from the rest."""
    result = clean_totals(read_table(spark, args.tables, "player_totals"), args.output)
    return result.quarantine.read().groupBy("reason").count()


def _retrain(spark: SparkSession, args: Namespace) -> DataFrame:
    """Retrain the stored models on the current table, and keep the better version of each."""
    return retrain(spark, args.data, args.models)


def _impute(spark: SparkSession, args: Namespace) -> DataFrame:
    """Impute missing values from observed ones, and evaluate against a median baseline."""
    features = args.features or NO_DIRECT_SCORING.features
    return impute_dataset(
        spark, args.data, args.output, args.raw, features
    ).errors.read()


def _calibrate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store a model with calibrated prediction intervals, and report their coverage."""
    paths = args.data, args.reports, args.models, args.raw
    reports = calibrate_models(
        spark, *paths, MODEL_TYPES[args.model], args.level, args.edges
    )
    return reports["interval_coverage"].read()


def _match(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store, for every player-season, the most similar earlier seasons of other players."""
    features = args.features or FEATURES
    return match_seasons(
        spark, args.data, args.reports, args.raw, features, args.matches
    ).read()


def _comparables(spark: SparkSession, args: Namespace) -> DataFrame:
    """Look up one player's stored matches, and what those players scored next."""
    return StoredMatches(spark, args.reports).of_player(args.player_id)


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one named query on a folder of raw Parquet tables."""
    result_df = all_queries()[args.name](spark, args.tables)
    if not args.output:
        return result_df
    table = StoredTable(spark, args.output, args.format)
    table.replace(result_df)
    return table.read()


# Command name -> (handler, required arguments, optional arguments).
COMMANDS = {
    "inspect": (_inspect, "--raw --reports", ""),
    "build": (_build, "--raw --data", "--bucket-mb"),
    "profile": (_profile, "--data --reports", "--raw"),
    "train": (_train, "--data --reports --models", "--raw --only"),
    "run": (_run, "--raw --output", "--stages --fresh"),
    "status": (_status, "--output", ""),
    "score": (_score, "--raw --models --output", "--role"),
    "refresh": (_refresh, "--raw --data --updates", "--defer --bucket-mb"),
    "retrain": (_retrain, "--data --models", ""),
    "clean": (_clean, "--tables --output", ""),
    "impute": (_impute, "--data --output", "--raw --features"),
    "calibrate": (
        _calibrate,
        "--data --reports --models",
        "--raw --model --level --edges",
    ),
    "match": (_match, "--data --reports", "--raw --features --matches"),
    "comparables": (_comparables, "player_id --reports", ""),
    "stream": (_stream, "job --inbox --output", "--every --models --role --bucket-mb"),
    "show": (_show, "report --reports", "--feature-set"),
    "search": (_search, "text --data", ""),
    "predictions": (_predictions, "text --reports --fit", ""),
    "misses": (_top_errors, "--reports --fit", ""),
    "query": (_query, "name --tables", "--output --format"),
}


def parse(argv: Sequence[str] | None = None) -> Namespace:
    parser = argparse.ArgumentParser(prog="panelstats", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, required, optional) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option in required.split():
            subparser.add_argument(option, **OPTIONS[option]).required = True
        for option in optional.split():
            subparser.add_argument(option, **OPTIONS[option])
        subparser.add_argument(
            "--rows", type=int, default=25, help="how many rows to print"
        )

    query_help = (
        f"{name}\n    {inspect.getdoc(query)}" for name, query in all_queries().items()
    )
    subparsers.choices["query"].epilog = "\n".join(query_help)
    subparsers.choices["query"].formatter_class = argparse.RawDescriptionHelpFormatter
    args = parser.parse_args(argv)
    if (
        args.command == "stream"
        and args.job in STREAMS_REQUIRING_MODEL
        and not args.models
    ):
        parser.error(f"the {args.job} stream needs --models")
    return args


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and print its result. Return exit status 1 for missing or malformed input."""
    args = parse(argv)
    spark = start_session()
    try:
        with scratch_scope():
            if (result_df := args.handler(spark, args)) is not None:
                result_df.show(
                    args.rows,
                    truncate=60,
                    vertical=args.command in ("inspect", "build"),
                )
    except (FileNotFoundError, InvalidInputError) as error:
        print(f"panelstats: {error}", file=sys.stderr)
        return 1
    return 0
