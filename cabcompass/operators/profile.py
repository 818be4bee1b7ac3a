"""Table profiling: shape, missing values, summary statistics, distinct counts and frequencies.

Null, NaN and empty strings count as missing and are excluded per column. Unless noted, a profile
has one row per column, identified by `column_name`, even for an empty table.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    posexplode,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType, StructField

from cabcompass.functions.evaluation import evaluate_once
from cabcompass.functions.missing import all_present, is_present, named, value_or_null
from cabcompass.operators.joins import broadcast_if_small
from cabcompass.operators.ordering import with_row_index
from cabcompass.operators.quantiles import exact_quantiles, value_distribution
from cabcompass.scratch import checkpoint_and_measure

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# 2^14 registers: about 8 KB per sketch, with a standard error of 0.8%.
SKETCH_PRECISION = 14


def _aggregate_per_column(
    df: DataFrame, columns: Sequence[str], build_aggs: Callable[[str], list[Column]]
) -> DataFrame:
    """Aggregate all `columns` in a single pass and return one row per column."""
    rows = array(
        [struct(lit(name).alias("column_name"), *build_aggs(name)) for name in columns]
    )
    return df.agg(rows.alias("rows")).select(inline("rows"))


def _unpivot_columns(
    df: DataFrame, columns: Sequence[str], data_type: str
) -> DataFrame:
    """Unpivot to one row per non-missing value, with the `position` of its column in `columns`."""
    values = array([value_or_null(df, name).cast(data_type) for name in columns])
    return df.select(posexplode(values).alias("position", "value")).filter(
        col("value").isNotNull()
    )


def _column_name(columns: Sequence[str]) -> Column:
    return get(lit(list(columns)), "position")


def _reindex_by_column(stats_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace `position` with `column_name`, adding a row of nulls for each column absent from `stats_df`."""
    positions = stats_df.sparkSession.range(len(columns), numPartitions=1).selectExpr(
        "int(id) AS position"
    )
    column_lookup = positions.withColumn("column_name", _column_name(columns))
    return column_lookup.join(stats_df, "position", "left").drop("position")


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def shape(df: DataFrame) -> DataFrame:
    """Return a single row with the row and column counts."""
    return df.agg(
        F.count("*").alias("row_count"), lit(len(df.columns)).alias("column_count")
    )


def column_summary(df: DataFrame) -> DataFrame:
    """Return each column's position, data type and non-missing count, along with the table's shape."""
    data_types = {name: data_type.removesuffix("_ntz") for name, data_type in df.dtypes}
    return _aggregate_per_column(
        df,
        df.columns,
        lambda name: [
            lit(df.columns.index(name)).alias("position"),
            lit(data_types[name]).alias("data_type"),
            count_if(is_present(df, name)).alias("filled_count"),
            F.count("*").alias("row_count"),
            lit(len(data_types)).alias("column_count"),
        ],
    )


def missing_counts(df: DataFrame) -> DataFrame:
    """Count the missing values in each column."""
    return _aggregate_per_column(
        df,
        df.columns,
        lambda name: [count_if(~is_present(df, name)).alias("missing_count")],
    )


def missing_by_step(
    df: DataFrame, steps: Sequence[tuple[Sequence[str], Sequence[str]]]
) -> DataFrame:
    """Count the remaining rows and missing values per column after each cleaning step, in a single pass.

    Each step is a pair: the columns that must not be missing, and the columns retained afterwards.
    """
    step_failures = [
        when(~all_present(df, required), step)
        for step, (required, _) in enumerate(steps)
    ]
    # Avoid count_if: sharing its conditions with the grouping key makes planning exponential in the column count.
    missing_aggs = array(
        [F.count("*") - F.count(value_or_null(df, name)) for name in df.columns]
    )
    by_failed_step = df.groupBy(coalesce(*step_failures).alias("failed_at"))
    counts = by_failed_step.agg(
        F.count("*").alias("rows"), missing_aggs.alias("missing")
    )
    zero_count_row = df.sparkSession.range(1, numPartitions=1).select(
        lit(0).alias("rows")
    )

    positions = lit(
        [[df.columns.index(name) for name in retained] for _, retained in steps]
    )
    passes_step = coalesce(col("failed_at") > col("step"), lit(True))

    def sum_passing(count: Column) -> Column:
        return coalesce(F.sum(when(passes_step, count)), lit(0))

    return (
        counts.unionByName(zero_count_row, allowMissingColumns=True)
        .select("*", posexplode(positions).alias("step", "positions"))
        .withColumn("position", explode("positions"))
        .groupBy("step", _column_name(df.columns).alias("column_name"))
        .agg(
            sum_passing(col("rows")).alias("row_count"),
            sum_passing(get("missing", "position")).alias("missing_count"),
        )
    )


def describe(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of numeric columns."""
    columns = columns or numeric_columns(df)
    distribution = value_distribution(
        _unpivot_columns(df, columns, "double"), ["position"], col("value")
    )
    column_stats = broadcast_if_small(exact_quantiles(distribution, QUARTILES))
    sum_of_squares = F.sum(
        col("frequency") * F.pow(col("value") - col("mean_value"), 2)
    )
    summary = (
        distribution.select("group.position", "value", "frequency")
        .join(column_stats, "position")
        .groupBy(column_stats.columns)
        .agg(
            sqrt(try_divide(sum_of_squares, col("value_count") - 1)).alias("std_dev"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    reindexed = _reindex_by_column(summary, columns).na.fill(0, ["value_count"])
    return reindexed.select(
        "column_name",
        "value_count",
        "mean_value",
        "std_dev",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    quantiles: Mapping[str, float],
    relative_error: float = 0.0005,
) -> DataFrame:
    """Estimate quantiles in a single pass with fixed memory. The rank error is at most `relative_error`."""

    def build_quantile_aggs(name: str) -> list[Column]:
        value = value_or_null(df, name).cast("double")
        estimates = percentile_approx(
            value, list(quantiles.values()), round(1 / relative_error)
        )
        return [F.count(value).alias("value_count"), estimates.alias("found")]

    return _aggregate_per_column(df, columns, build_quantile_aggs).select(
        "column_name",
        "value_count",
        *(get("found", index).alias(name) for index, name in enumerate(quantiles)),
    )


def distinct_counts(df: DataFrame) -> DataFrame:
    """Return the exact distinct count of each column, and the table's `row_count`.

    Multiple distinct counts in one aggregation would shuffle each value in a row as wide as the
    table. Here each shuffled row has only one slot per data type.
    """
    data_types = dict.fromkeys(field.dataType for field in df.schema)
    slots = {f"slot_{index}": data_type for index, data_type in enumerate(data_types)}

    def to_slot_struct(field: StructField) -> Column:
        values = (
            value_or_null(df, field.name) if dtype == field.dataType else lit(None)
            for dtype in slots.values()
        )
        return struct([value.alias(slot) for slot, value in zip(slots, values)])

    counts = (
        df.select(
            posexplode(array([to_slot_struct(field) for field in df.schema])).alias(
                "position", "value"
            )
        )
        .select("position", "value.*")
        .groupBy("position", *slots)
        .agg(F.count("*").alias("rows"))
        .groupBy("position")
        .agg(
            sum(F.count(slot) for slot in slots).alias("distinct_count"),
            F.sum("rows").alias("row_count"),
        )
    )
    return _reindex_by_column(counts, df.columns).na.fill(0)


def _hash_non_null(value: Column) -> Column:
    return when(value.isNotNull(), xxhash64(value))


def distinct_sketch(value: Column) -> Column:
    """Aggregate the non-null values into a mergeable HyperLogLog sketch."""
    return hll_sketch_agg(_hash_non_null(value), SKETCH_PRECISION)


def approx_distinct_counts(df: DataFrame) -> DataFrame:
    """Return each column's non-missing count and approximate distinct count, in a single pass with fixed memory."""
    # Sketch aggregates evaluate their inputs in interpreted mode, so hash beforehand to benefit from codegen.
    hashed_row = struct(
        [_hash_non_null(value_or_null(df, name)).alias(name) for name in df.columns]
    )
    return _aggregate_per_column(
        df.select(evaluate_once(hashed_row).alias("row")).select("row.*"),
        df.columns,
        lambda name: [
            F.count(named(name)).alias("value_count"),
            hll_sketch_estimate(hll_sketch_agg(named(name), SKETCH_PRECISION)).alias(
                "distinct_estimate"
            ),
        ],
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return the `frequency` of each value in `column`, most frequent first."""
    counts = (
        df.filter(is_present(df, column))
        .groupBy(named(column))
        .agg(F.count("*").alias("frequency"))
    )
    return counts.orderBy(desc("frequency"), named(column))


def ranked_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column and `value` (as a string), with its `frequency` and 1-based `rank` in the column."""
    counts = (
        _unpivot_columns(df, columns, "string")
        .groupBy("position", "value")
        .agg(F.count("*").alias("frequency"))
    )
    ranked = with_row_index(
        counts, [desc("frequency"), "value"], "rank", within=["position"]
    )
    rank = (col("rank") + 1).alias("rank")
    return ranked.select(
        _column_name(columns).alias("column_name"), "value", "frequency", rank
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Find value combinations in at least a `min_support` fraction of rows, with `frequency` and `row_count`.

    The first pass finds a bounded set of candidates with no false negatives (Karp, Shenker and
    Papadimitriou, 2003). The second pass computes exact counts for those candidates only.
    """
    fingerprint = xxhash64(*columns)
    candidates = (
        df.select(fingerprint.alias("fingerprint"))
        .freqItems(["fingerprint"], min_support / 2)
        .first()[0]
    )
    is_candidate = fingerprint.isin(candidates)
    candidate_values = [when(is_candidate, col(name)).alias(name) for name in columns]
    counts = df.groupBy(is_candidate.alias("_candidate"), *candidate_values)
    counts, metrics = checkpoint_and_measure(
        counts.agg(F.count("*").alias("frequency")), rows=F.sum("frequency")
    )
    row_count = metrics["rows"] or 0
    frequent = counts.filter(
        col("_candidate") & (col("frequency") / max(row_count, 1) >= min_support)
    )
    return frequent.select(
        *columns, "frequency", lit(row_count).cast("bigint").alias("row_count")
    )
