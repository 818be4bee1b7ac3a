"""Deduplicate rows by key and report on duplicate keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from cabcompass.errors import ReconciliationError
from cabcompass.functions.missing import named
from cabcompass.operators.joins import lookup_join


def dedup_keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row for each key. Rows that tie on `order_by` must be exact duplicates.

    Each task keeps only its first row per key before the shuffle, so a heavily skewed key
    shuffles just one row per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_copy_no", row_number)
        .filter(col("_copy_no") == 1)
        .drop("_copy_no")
    )


def dedup_random(
    df: DataFrame, keys: Sequence[str], row_id: str, seed: int
) -> DataFrame:
    """Sample one row per key uniformly at random, and add the key's row count as `copies`.

    Sampling uses a seeded hash of the unique `row_id`, so the result is independent of row order,
    partitioning and task retries.
    """
    sort_key = struct(xxhash64(lit(seed), row_id), row_id)
    sampled = df.groupBy(*keys).agg(
        min_by(struct("*"), sort_key).alias("row"), count("*").alias("copies")
    )
    return sampled.select("row.*", "copies")


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return keys that occur more than once, with their row count as `copies` and any additional aggregates."""
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("copies"), *aggregates)
        .filter(col("copies") > 1)
    )


def compare_duplicates(df: DataFrame, key: str, sequence_column: str) -> DataFrame:
    """Return the row count, distinct version count and differing columns for each duplicate key."""
    value_columns = sorted(
        name for name in df.columns if name not in (key, sequence_column)
    )
    duplicates = lookup_join(
        df,
        find_duplicate_keys(df, [key]).select(key),
        [key],
        sequence_column,
        "left_semi",
    )
    versions = duplicates.groupBy(key, *map(named, value_columns)).agg(
        count("*").alias("copies"),
        F.min(sequence_column).alias("first_seq"),
        F.max(sequence_column).alias("last_seq"),
    )
    differing_columns = [
        when(F.min(named(name)) != F.max(named(name)), name) for name in value_columns
    ]
    return versions.groupBy(key).agg(
        F.sum("copies").alias("copies"),
        count("*").alias("versions"),
        F.min("first_seq").alias("first_seq"),
        F.max("last_seq").alias("last_seq"),
        concat_ws(",", *differing_columns).alias("differing_columns"),
    )


def check_one_row_per_key(
    source_df: DataFrame, deduped_df: DataFrame, keys: Sequence[str]
) -> None:
    """Raise `ReconciliationError` unless `deduped_df` contains every key of `source_df` exactly once."""
    tagged = source_df.select(*keys, lit(0).alias("kept")).unionByName(
        deduped_df.select(*keys, lit(1).alias("kept"))
    )
    key_counts = tagged.groupBy(*keys).agg(F.sum("kept").alias("kept"))
    missing_count, duplicate_count = key_counts.agg(
        count_if(col("kept") == 0), count_if(col("kept") > 1)
    ).first()
    if missing_count or duplicate_count:
        raise ReconciliationError(
            f"deduplication lost {missing_count} keys and left {duplicate_count} keys more than once"
        )
