"""Tests for assigning training rows to the root nodes of a random forest."""

import pytest
from pyspark.sql.functions import col, explode, lit

from panelstats.models import forest
from panelstats.models.descent import AssignmentEncoding
from tests.support import physical_plan, collect_sorted


@pytest.mark.parametrize(("trees", "large_rows"), [(1, 500), (300, 499)])
def test_root_assignments_are_vectorized_and_match_bootstrap_samples(
    spark, trees, large_rows
):
    examples_df = spark.range(500, numPartitions=1).selectExpr(
        "id AS bins", "0 AS target", "xxhash64(id) AS seed"
    )
    encoding = AssignmentEncoding(trees, large_rows)
    assigned_df = examples_df.withColumn(
        "seat", explode(forest._root_assignments(encoding, 500))
    )
    assert "lambdafunction" not in physical_plan(assigned_df)
    samples_df = forest.bootstrap_samples(examples_df, trees).withColumn(
        "is_large", lit(large_rows < 500)
    )
    columns = "bins", "tree", "node", "weight", "is_large"
    expected = collect_sorted(samples_df.withColumn("node", col("tree")), *columns)
    assert (
        collect_sorted(assigned_df.withColumns(encoding.unpacked()), *columns)
        == expected
    )
