"""Equal-frequency feature binning, which provides the split candidates for tree ensembles."""

from collections.abc import Mapping, Sequence
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, floor, when

from panelstats.models.features import FeatureScaling
from panelstats.operators.quantiles import unpivot_features
from panelstats.operators.ranking import with_running_total

MAX_BINS = 255


class BinEdges:
    """Bin edges for each feature, computed from all rows on first access.

    The edges come from exact ranks rather than a sample, so they do not depend on partitioning.
    A feature with at most ``MAX_BINS`` distinct values gets one bin per value, however rare.
    """

    def __init__(self, rows: DataFrame, features: Sequence[str]):
        self._rows, self._features = rows, features
        self._edges: dict[str, list[float]] | None = None
        self._lock = Lock()

    def __getitem__(self, feature: str) -> list[float]:
        with self._lock:
            if self._edges is None:
                self._edges = self._compute()
        return self._edges[feature]

    def _compute(self) -> dict[str, list[float]]:
        values_df = unpivot_features(self._rows, [], self._features).filter(
            "value IS NOT NULL"
        )
        counts_df = values_df.groupBy("feature", "value").agg(
            F.count("*").alias("ties")
        )
        low_cardinality = [
            name
            for name, count in counts_df.groupBy("feature").count().collect()
            if count <= MAX_BINS
        ]
        counts_df = counts_df.withColumn(
            "ties",
            when(col("feature").isin(low_cardinality), 1).otherwise(counts_df.ties),
        )
        midrank = col("running_total") - col("ties") / 2
        # At most one row per feature and bin is collected to the driver.
        bins = (
            with_running_total(counts_df, ["feature"], ["value"], col("ties"))
            .groupBy("feature", floor(midrank / col("group_total") * MAX_BINS))
            .agg(F.min("value").alias("low"), F.max("value").alias("high"))
            .collect()
        )

        def compute_midpoint_edges(name: str) -> list[float]:
            bin_ranges = sorted(
                (row.low, row.high) for row in bins if row.feature == name
            )
            return [
                (lower[1] + upper[0]) / 2
                for lower, upper in zip(bin_ranges, bin_ranges[1:])
            ]

        return {name: compute_midpoint_edges(name) for name in self._features}


def bin_indices(
    scalings: Mapping[str, FeatureScaling], edges: Sequence[Sequence[float]]
) -> Column:
    """Return an array column of each imputed feature's bin index, by binary search of its edges."""

    @arrow_udf("array<int>")
    def bucketize(*features: pa.Array) -> pa.Array:
        bins = np.column_stack(list(map(np.searchsorted, edges, features))).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            np.arange(len(bins) + 1) * len(edges), bins.ravel()
        )

    return bucketize(
        *(expr(scaling.filled_sql(name)) for name, scaling in scalings.items())
    )
