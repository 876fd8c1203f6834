"""Streaming transformations of the update feed, whose messages may be duplicated or weeks late.

Late data is never dropped, so these streams have no watermark and keep every message id in state.
Each function also accepts a batch DataFrame, and then returns the stream's final result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    lit,
    spark_partition_id,
    unix_micros,
)

from panelstats.columns import PLAYER_SEASON_KEYS, RAW_ROW_KEYS
from panelstats.functions.lines import MICROS_PER_DAY, MICROS_PER_SECOND, utc_date
from panelstats.functions.rates import ratio
from panelstats.models.evaluation import (
    ACTUAL_COL,
    PREDICTED_COL,
    error_metric_columns,
    with_prediction,
)
from panelstats.models.store import StoredModel
from panelstats.operators.consolidate import drop_missing, filter_league, with_rates
from panelstats.operators.updates import has_line_key, latest_message_struct

ACTIVITY_KEYS = ("published_day", "op")
NUM_DUPLICATE_SALTS = 64


def deduplicate_messages(deliveries: DataFrame) -> DataFrame:
    """Return one row per ``update_id``, regardless of how far apart duplicates arrive."""
    if deliveries.isStreaming:
        # Streaming deduplication runs only after the shuffle, so deduplicate on a salted key
        # first to spread a heavily duplicated message across several tasks.
        salted = deliveries.withColumn(
            "_salt", spark_partition_id() % NUM_DUPLICATE_SALTS
        )
        deliveries = salted.dropDuplicates(["update_id", "_salt"]).drop("_salt")
    return deliveries.dropDuplicates(["update_id"])


def latest_lines(feed: DataFrame) -> DataFrame:
    """Return each stat line's latest version and version count, keeping deletes as tombstones."""
    is_deleted = (col("op") == "delete").alias("deleted")
    output_cols = ("update_id", "published_at", "deleted", "g", "mp", "pts")
    messages = (
        feed.filter(has_line_key())
        .select("*", is_deleted)
        .select(*RAW_ROW_KEYS, *output_cols)
    )
    return (
        deduplicate_messages(messages)
        .groupBy(*RAW_ROW_KEYS)
        .agg(
            latest_message_struct(*output_cols).alias("winner"),
            count("*").alias("versions"),
        )
        .select(*RAW_ROW_KEYS, "winner.*", "versions")
    )


def daily_activity(feed: DataFrame) -> DataFrame:
    """Aggregate deliveries, distinct messages and delays by UTC publication date and operation."""
    delay_micros = unix_micros("received_at") - unix_micros("published_at")
    deliveries = feed.select(
        "update_id",
        utc_date("published_at").alias("published_day"),
        "op",
        delay_micros.alias("delay"),
    )
    # Streaming does not support distinct counts, so union in one flagged row per distinct message.
    is_first = col("first")
    events = deliveries.withColumn("first", lit(False)).unionByName(
        deduplicate_messages(deliveries).withColumn("first", lit(True))
    )
    return events.groupBy(*ACTIVITY_KEYS).agg(
        count_if(~is_first).alias("deliveries"),
        count_if(is_first).alias("messages"),
        count_if(is_first & (col("delay") > MICROS_PER_DAY)).alias("late_messages"),
        floor(F.max("delay") / MICROS_PER_SECOND).alias("max_delay_seconds"),
    )


def score_messages(feed: DataFrame, model: StoredModel) -> DataFrame:
    """Score each distinct message that contains a league stat line, using that line's counts."""
    lines = drop_missing(filter_league(feed), PLAYER_SEASON_KEYS).filter(
        "op != 'delete'"
    )
    scored = with_prediction(with_rates(lines), model.regressor)
    return deduplicate_messages(
        scored.select(
            "update_id",
            "published_at",
            *PLAYER_SEASON_KEYS,
            "team",
            ACTUAL_COL,
            PREDICTED_COL,
            "residual",
        )
    )


def sliding_error(feed: DataFrame, model: StoredModel, days: int = 7) -> DataFrame:
    """Compare model error with test error over sliding windows starting at each UTC midnight."""
    return error_by_window(score_messages(feed, model), model, days)


def error_by_window(scored: DataFrame, model: StoredModel, days: int = 7) -> DataFrame:
    window = F.window("published_at", f"{days} days", "1 day")
    return (
        scored.filter("residual IS NOT NULL")
        .groupBy(window)
        .agg(
            count("*").alias("messages"), *error_metric_columns("mean_residual", "mae")
        )
        .select(
            utc_date("window.start").alias("window_start"),
            "messages",
            "mean_residual",
            "mae",
        )
        .withColumn("mae_ratio", ratio("mae", lit(model.test_mae).cast("double")))
    )
