"""Prediction intervals using split conformal prediction (Vovk et al., 2005).

Margins are calibrated on a model's residuals for held-out rows. Errors are larger for high scorers
than for low scorers, so predictions are bucketed into bands, each with its own margin.
"""

from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit, when

from panelstats.guards import InvalidInputError
from panelstats.models.evaluation import PREDICTED_COL
from panelstats.models.store import StoredModel
from panelstats.operators.ranking import with_running_total

CONFIDENCE_LEVEL = 0.9
BAND_EDGES = (5.0, 10.0, 15.0)


class IntervalMargins(NamedTuple):
    """Calibration row count and margin (None if too few rows) for each band defined by ``edges``."""

    level: float
    edges: list[float]
    rows: list[int]
    margins: list[float | None]

    @classmethod
    def calibrate(
        cls,
        scored: DataFrame,
        level: float = CONFIDENCE_LEVEL,
        edges: Sequence[float] = BAND_EDGES,
    ) -> Self:
        """Set each band's margin to the ceil(level * (n + 1))-th smallest of its n absolute residuals."""
        if not 0 < level < 1:
            raise InvalidInputError(f"The level must lie between 0 and 1, not {level}")
        quantile = Fraction(level).limit_denominator(10_000)
        residual_counts = scored.groupBy(
            _band_index(edges).alias("band"), F.abs("residual").alias("miss")
        ).count()
        ranked = with_running_total(residual_counts, ["band"], ["miss"], col("count"))
        reaches_quantile = f"running_total * {quantile.denominator} >= (group_total + 1) * {quantile.numerator}"
        margin = F.min(when(expr(reaches_quantile), col("miss")))
        row_counts = [0] * (len(edges) + 1)
        margins = [None] * (len(edges) + 1)
        for band, *band_stats in (
            ranked.groupBy("band").agg(F.max("group_total"), margin).collect()
        ):
            row_counts[band], margins[band] = band_stats
        return cls(level, list(edges), row_counts, margins)

    def around(self, scored: DataFrame) -> DataFrame:
        """Add each prediction's ``band``, ``calibration_rows``, ``pts_low`` and ``pts_high``."""
        band = _band_index(self.edges)
        predicted = col(PREDICTED_COL)
        margin = lit(self.margins).cast("array<double>")[band]
        return scored.withColumns(
            {
                "band": band,
                "calibration_rows": lit(self.rows)[band].cast("bigint"),
                "pts_low": predicted - margin,
                "pts_high": predicted + margin,
            }
        )


def with_prediction_intervals(df: DataFrame, model: StoredModel) -> DataFrame:
    """Add a stored model's prediction and prediction interval. The target column is not required."""
    if "margins" not in model.notes:
        raise InvalidInputError(f"The model {model.key} was stored without margins")
    return IntervalMargins(**model.notes).around(
        model.regressor.score(df, PREDICTED_COL)
    )


def coverage(intervals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the coverage rate and mean interval width per band and overall (null ``band``)."""
    return intervals.groupingSets([[*by, "band"], by], *by, "band").agg(
        count("*").alias("test_rows"),
        count("covered").alias("rows_with_range"),
        avg(col("covered").cast("double")).alias("share_covered"),
        avg(col("pts_high") - col("pts_low")).alias("mean_width"),
    )


def _band_index(edges: Sequence[float]) -> Column:
    return sum(
        ((col(PREDICTED_COL) >= edge).cast("bigint") for edge in edges), expr("0L")
    )
