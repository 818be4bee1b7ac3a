"""Tests for joins that split hot keys explicitly, run with AQE skew join handling disabled."""

import pytest
from pyspark.sql.functions import spark_partition_id

from cabcompass.operators.graph import connected_components
from cabcompass.operators.joins import lookup_join
from cabcompass.session import temporary_settings
from tests.builders import collect_sorted_rows

NUM_ROWS = 6000


@pytest.fixture(autouse=True)
def without_skew_joins(spark, as_if_large):
    with temporary_settings(spark, {"spark.sql.adaptive.skewJoin.enabled": "false"}):
        yield


@pytest.fixture
def rows(spark):
    """Return skewed rows: a third with key 0, a third with a null key, and the rest with unique keys."""
    return spark.range(NUM_ROWS).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key", "id"
    )


@pytest.fixture
def lookup(spark):
    return spark.range(0, NUM_ROWS, 2).selectExpr("id AS key", "id + 1 AS answer")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_join_matches_standard_join(rows, lookup, how):
    assert collect_sorted_rows(
        lookup_join(rows, lookup, ["key"], "id", how)
    ) == collect_sorted_rows(rows.join(lookup, "key", how))


def test_hot_and_null_keys_are_distributed_across_partitions(rows, lookup):
    joined = lookup_join(rows, lookup, ["key"], "id", "left").withColumn(
        "task", spark_partition_id()
    )
    assert (
        max(row["count"] for row in joined.groupBy("task").count().collect())
        < NUM_ROWS / 4
    )


def test_empty_input_returns_no_rows(rows, lookup):
    assert lookup_join(rows.filter("id < 0"), lookup, ["key"], "id").count() == 0


def test_connected_components_handles_large_star_graphs_with_low_or_high_hub_id(spark):
    edges = spark.range(2, NUM_ROWS).selectExpr(
        "id AS source", f"IF(id % 2 = 0, 0, {NUM_ROWS + 1}) AS target"
    )
    expected = [
        (node, 3 * (node % 2))
        for node in [*range(2, NUM_ROWS), NUM_ROWS + 1]
        if node != 3
    ]
    assert sorted(map(tuple, connected_components(edges).collect())) == expected
