"""Row indexing, prefix sums, pagination and top-k, without sorting a table or a large group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from cabcompass.operators.joins import broadcast_if_small
from cabcompass.scratch import checkpoint, stage


def with_row_index(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a zero-based row index in a total order, restarting for each group defined by `within`.

    Rows are range-partitioned evenly regardless of group size, then sorted and numbered within each
    partition. The result is materialized so that the counts and the rows use the same partition boundaries.
    """
    sort_keys = [*within, *order_by]
    partitioned = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    partitioned = partitioned.withColumns(
        {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
    )
    partitioned = stage(partitioned, "positions").withColumn(
        "_run", struct(*within, "_range")
    )

    run_window = Window.partitionBy(*(col("_run")[key] for key in within)).orderBy(
        "_run._range"
    )
    run_stats = partitioned.groupBy("_run").agg(
        count("*").alias("rows"), F.min("_serial").alias("first")
    )
    offsets = run_stats.select(
        "_run",
        (F.sum("rows").over(run_window) - col("rows") - col("first")).alias("_shift"),
    )
    indexed = partitioned.join(broadcast_if_small(offsets), "_run").withColumn(
        output_col, col("_serial") + col("_shift")
    )
    return indexed.drop("_run", "_range", "_serial", "_shift")


def with_prefix_sums(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add one column per entry in `amounts` with its exclusive prefix sum within each `group_col` group.

    Rows are range-partitioned evenly, so a large group spans many tasks. Each partition computes
    local prefix sums, which are then offset by the group's totals from preceding partitions.
    """
    run_key = struct(col(group_col).alias("group"), spark_partition_id().alias("range"))
    partitioned = stage(
        df.repartitionByRange(group_col, *order_by).withColumn("_run", run_key),
        "prefix-sums",
    )

    run_totals = partitioned.groupBy("_run").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    preceding_runs_window = (
        Window.partitionBy("_run.group")
        .orderBy("_run.range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_totals = struct(
        *(F.sum(name).over(preceding_runs_window).alias(name) for name in amounts)
    )
    offsets = run_totals.select(
        "_run",
        preceding_totals.alias("_carry"),
        count("*").over(preceding_runs_window).alias("_earlier"),
    )
    offsets = broadcast_if_small(offsets.filter(col("_earlier") > 0).drop("_earlier"))

    cumulative_window = (
        Window.partitionBy("_run")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_sums = partitioned.withColumns(
        {
            name: F.sum(amount).over(cumulative_window) - amount
            for name, amount in amounts.items()
        }
    )
    global_sums = {
        name: col(name) + coalesce(col("_carry")[name], lit(0)) for name in amounts
    }
    return (
        local_sums.join(offsets, "_run", "left")
        .withColumns(global_sums)
        .drop("_run", "_carry")
    )


def head(df: DataFrame, n: int, order_by: Sequence[Column | str]) -> DataFrame:
    """Return the first `n` rows in a total order."""
    return df.orderBy(*order_by).limit(n)


def get_ordered_page(
    df: DataFrame,
    order_by: Sequence[str],
    limit: int,
    offset: int = 0,
    descending: bool = False,
) -> DataFrame:
    """Return one page of rows in a total order. Pages of the same table neither repeat nor skip a row.

    Row counts per value of the leading sort column determine the page's lower and upper bounds.
    Only rows within those bounds are read in full and sorted.
    """
    if limit < 0 or offset < 0:
        raise ValueError("limit and offset must not be negative")
    leading_key = col(order_by[0])
    sort_keys = [(desc if descending else asc)(name) for name in order_by]
    counts = df.groupBy(leading_key).agg(
        count("*").alias("_rows"), lit(0).alias("_all")
    )
    key_offsets = with_prefix_sums(
        counts, "_all", sort_keys[:1], {"_before": col("_rows")}
    )
    rows_before = col("_before")
    page_keys = checkpoint(
        key_offsets.filter(
            (rows_before < offset + limit) & (rows_before + col("_rows") > offset)
        )
    )
    bounds = (agg_func(leading_key).cast("string") for agg_func in (F.min, F.max))
    skipped_rows, has_nulls, *bound_strings = page_keys.agg(
        F.min(rows_before), bool_or(leading_key.isNull()), *bounds
    ).first()

    lower_bound, upper_bound = (
        lit(bound).cast(df.schema[order_by[0]].dataType) for bound in bound_strings
    )
    in_bounds = leading_key.between(lower_bound, upper_bound) | (
        leading_key.isNull() & bool(has_nulls)
    )
    candidates = with_row_index(df.filter(in_bounds), sort_keys, "_position")
    start_index = offset - (skipped_rows or 0)
    return (
        candidates.filter(
            col("_position").between(start_index, start_index + limit - 1)
        )
        .orderBy("_position")
        .drop("_position")
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows per key, with a one-based `rank`.

    Spark keeps only `k` rows per key in each task before it shuffles, so a hot key stays small.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)
