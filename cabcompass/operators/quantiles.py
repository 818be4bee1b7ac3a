"""Exact quantiles of groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    exists,
    floor,
    lit,
    spark_partition_id,
    struct,
    when,
)

from cabcompass.operators.joins import broadcast_if_small
from cabcompass.scratch import stage


def value_distribution(
    df: DataFrame, keys: Sequence[str], value: Column, frequency: Column | int = 1
) -> DataFrame:
    """Compute the `frequency` of each value per group, and stage the result in equal-sized range partitions.

    The result has a `group` struct of the keys, `value`, `frequency` and the partition ID in `range`.
    Each row of `df` is weighted by `frequency`. Values must not be null or NaN.
    """
    counts = df.groupBy(*keys, value.alias("value")).agg(
        F.sum(lit(frequency)).alias("frequency")
    )
    partitioned = counts.repartitionByRange(*keys, "value").select(
        struct(*keys).alias("group"),
        "value",
        "frequency",
        spark_partition_id().alias("range"),
    )
    return stage(partitioned, "distribution")


def exact_quantiles(
    distribution: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute `value_count`, `mean_value` and linearly interpolated quantiles per group of a `value_distribution`.

    Spark's `percentile` collects all of a group's distinct values in one task. Here per-partition
    counts identify the range partitions that contain the target ranks, and only those are sorted.
    """
    value = col("value")
    frequency = col("frequency")

    def quantile_rank(q: float) -> Column:
        return (col("value_count") - 1) * q

    def is_in_range(rank: Column, offset: Column, size: Column) -> Column:
        return (offset <= rank) & (rank < offset + size)

    group_window = Window.partitionBy("group")
    range_stats = (
        distribution.groupBy("group", "range")
        .agg(F.sum(frequency).alias("size"), F.sum(value * frequency).alias("total"))
        .withColumns(
            {
                "before": F.sum("size").over(group_window.orderBy("range"))
                - col("size"),
                "value_count": F.sum("size").over(group_window),
                "total": F.sum("total").over(group_window),
            }
        )
    )
    target_ranks = array(
        [
            round_fn(quantile_rank(q))
            for q in quantiles.values()
            for round_fn in (floor, ceil)
        ]
    )
    range_stats = range_stats.filter(
        exists(target_ranks, lambda rank: is_in_range(rank, col("before"), col("size")))
    )

    range_window = (
        Window.partitionBy("group", "range")
        .orderBy(value)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked = distribution.join(
        broadcast_if_small(range_stats), ["group", "range"]
    ).withColumn(
        "before", col("before") + F.sum(frequency).over(range_window) - frequency
    )

    def interpolate_quantile(q: float) -> Column:
        low, high = (
            F.max(
                when(
                    is_in_range(round_fn(quantile_rank(q)), col("before"), frequency),
                    value,
                )
            )
            for round_fn in (floor, ceil)
        )
        return when(low == high, low).otherwise(
            low + (high - low) * (quantile_rank(q) % 1)
        )

    return (
        ranked.groupBy("group", "value_count")
        .agg(
            (F.max("total") / col("value_count")).alias("mean_value"),
            *(interpolate_quantile(q).alias(name) for name, q in quantiles.items()),
        )
        .select("group.*", "value_count", "mean_value", *quantiles)
    )
