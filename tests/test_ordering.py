import random

import numpy as np
import pytest
from pyspark.sql.functions import (
    array_repeat,
    col,
    desc,
    least,
    lit,
    spark_partition_id,
    struct,
)

from cabcompass.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    broadcast_if_small,
    salted_join,
)
from cabcompass.operators.ordering import (
    get_ordered_page,
    with_row_index,
    with_prefix_sums,
)
from cabcompass.operators.quantiles import exact_quantiles, value_distribution
from cabcompass.session import temporary_settings
from tests.builders import make_df, sort_rows, get_physical_plan, collect_sorted_rows


def test_row_index_continues_across_range_partitions_and_resets_per_group(
    spark, as_if_large
):
    rng = random.Random(0)
    rows = [
        (rng.choice(["hot", "hot", "hot", "cold", None]), value)
        for value in rng.sample(range(10_000), 600)
    ]
    indexed = with_row_index(
        make_df(spark, "key string, value int", rows),
        [desc("value")],
        "position",
        within=["key"],
    )
    expected = [
        (
            key,
            value,
            sum(
                other_key == key and other_value > value
                for other_key, other_value in rows
            ),
        )
        for key, value in rows
    ]
    assert collect_sorted_rows(indexed) == sort_rows(expected)


@pytest.mark.parametrize(
    ("limit", "offset"), [(3, 0), (3, 5), (4, 20_000), (10, 29_995), (0, 20_000)]
)
def test_pagination_applies_limit_and_offset_in_sort_order(spark, limit, offset):
    page = get_ordered_page(spark.range(30_000), ["id"], limit, offset, descending=True)
    assert [row.id for row in page.collect()] == list(range(29_999, -1, -1))[
        offset : offset + limit
    ]


@pytest.mark.parametrize("offset", [0, 25, 95, 200])
def test_pagination_handles_ties_and_nulls(spark, offset):
    rows = [(row_id % 4 or None, row_id) for row_id in range(100)]
    page = get_ordered_page(
        make_df(spark, "tied int, id int", rows), ["tied", "id"], 30, offset
    )
    assert list(map(tuple, page.collect())) == sort_rows(rows)[offset : offset + 30]


def test_prefix_sums_accumulate_across_range_partitions(spark, as_if_large):
    rng = random.Random(2)
    rows = [
        (rng.choice(["hot", "hot", None, str(row_id)]), row_id, rng.randrange(9))
        for row_id in range(500)
    ]
    summed = with_prefix_sums(
        make_df(spark, "key string, id int, n int", rows),
        "key",
        ["id"],
        {"before": col("n")},
    )
    expected = [
        (key, row_id, n, sum(row[2] for row in rows[:row_id] if row[0] == key))
        for key, row_id, n in rows
    ]
    assert collect_sorted_rows(summed) == sort_rows(expected)


def test_quantiles_are_exact_when_groups_span_range_partitions(spark, as_if_large):
    rng = random.Random(1)
    groups = {
        "spread": [rng.gauss(0, 1) for _ in range(901)],
        "tied": [float(rng.randrange(3)) for _ in range(200)],
        "four": [1.0, 2.0, 3.0, 10.0],
        None: [7.0],
    }
    probabilities = {"least": 0.0, "q25": 0.25, "q50": 0.5, "q90": 0.9, "most": 1.0}
    rows = [(key, value) for key, values in groups.items() for value in values]
    df = make_df(spark, "key string, reading double", rows)
    distribution = value_distribution(df, ["key"], col("reading"))
    actual = {
        key: stats
        for key, *stats in exact_quantiles(distribution, probabilities).collect()
    }
    assert actual == {
        key: pytest.approx(
            [
                len(values),
                np.mean(values),
                *np.quantile(values, list(probabilities.values())),
            ]
        )
        for key, values in groups.items()
    }


def test_skewed_group_is_split_across_range_partitions(spark, as_if_large):
    distribution = value_distribution(
        spark.range(8000).withColumn("key", lit("hot")), ["key"], col("id")
    )
    assert (
        max(size for _, size in distribution.groupBy("range").count().collect()) < 2000
    )


def test_lookup_is_broadcast_only_below_size_threshold(spark):
    def get_join_plan(length):
        lookup = spark.range(10).withColumn(
            "texts", array_repeat(struct(lit("x" * 100).alias("text")), length)
        )
        return get_physical_plan(
            spark.range(1000).join(broadcast_if_small(lookup), "id")
        )

    with temporary_settings(spark, {BROADCAST_LIMIT_SETTING: "10000"}):
        assert "BroadcastHashJoin" in get_join_plan(2)
        assert "SortMergeJoin" in get_join_plan(20)


def test_salted_join_distributes_skewed_key_and_matches_unsalted_join(
    spark, as_if_large
):
    left = spark.range(400).select(least("id", lit(5)).alias("key"), "id")
    right = spark.range(21).select(
        (col("id") % 7).alias("key"), col("id").alias("partner")
    )
    joined = salted_join(left, right, ["key"], 10).withColumn(
        "task", spark_partition_id()
    )
    assert collect_sorted_rows(joined.drop("task")) == collect_sorted_rows(
        left.join(right, "key")
    )
    assert len({row.task for row in joined.collect() if row.key == 5}) > 4
