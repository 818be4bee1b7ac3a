"""Join strategies: size-based broadcasting, repartitioning and salting of skewed keys."""

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from cabcompass.functions.missing import named
from cabcompass.scratch import checkpoint_and_measure
from cabcompass.session import get_shuffle_partitions

BROADCAST_LIMIT_SETTING = "spark.cabcompass.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
_SLOT_BYTES = 8
_SALT_BUCKETS_PER_TASK = 8


def _size_in_bytes(value: Column, data_type: DataType) -> Column:
    slot_size = lit(_SLOT_BYTES).cast("bigint")
    if isinstance(data_type, (StringType, BinaryType)):
        payload_size = octet_length(value)
    elif isinstance(data_type, ArrayType):
        payload_size = aggregate(
            value,
            slot_size,
            lambda total, item: total + _size_in_bytes(item, data_type.elementType),
        )
    elif isinstance(data_type, StructType):
        payload_size = reduce(
            operator.add,
            (_size_in_bytes(value[field.name], field.dataType) for field in data_type),
        )
    else:
        return slot_size
    return slot_size + coalesce(payload_size, lit(0))


def _materialize_and_check_size(lookup: DataFrame) -> tuple[DataFrame, bool]:
    limit_bytes = int(
        lookup.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
    )
    row_size = reduce(
        operator.add,
        (_size_in_bytes(named(field.name), field.dataType) for field in lookup.schema),
    )
    materialized, metrics = checkpoint_and_measure(
        lookup, size=F.sum(row_size + _SLOT_BYTES)
    )
    return materialized, (metrics["size"] or 0) <= limit_bytes


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Materialize a join side and add a broadcast hint only if its measured size is within the limit.

    Spark's own estimate is unreliable after an aggregation or an explode, and adaptive query execution
    (AQE) learns the real size only after shuffling the large side. A lookup over the limit gets a
    sort-merge join hint, which lets AQE split skewed partitions.
    """
    materialized, is_small = _materialize_and_check_size(lookup)
    return materialized.hint("broadcast" if is_small else "merge")


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition rows that are about to fan out in a join or an explode.

    AQE coalesces partitions by input size, so a small input with a large output would run in a
    single task. An explicit partition count prevents that.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def _salt_join_sides(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame,
    dealt_by: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Add the salt column `_share`: hash left rows into their key's `_shares` buckets and replicate right rows to each.

    A left row with a null join key never matches, so it can go to any partition.
    """
    num_buckets = coalesce("_shares", lit(1))
    row_hash = xxhash64(*map(named, dealt_by))
    has_null_key = reduce(operator.or_, (named(key).isNull() for key in keys))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_keys, list(keys), "left")
            .withColumn("_share", salt)
            .drop("_shares")
        )

    salted_left = with_salt(
        left, when(has_null_key, row_hash).otherwise(pmod(row_hash, num_buckets))
    )
    return salted_left, with_salt(right, explode(sequence(lit(0), num_buckets - 1)))


class SkewJoiner:
    """Handles join skew by salting hot keys, without relying on AQE.

    `counts` holds the join `keys` and a row count column named by `rows`, which sums to `total`. A key is hot
    if it exceeds an eighth of the average rows per task, so fewer than eight keys per task are ever broadcast.
    """

    def __init__(self, counts: DataFrame, keys: Sequence[str], rows: str, total: int):
        rows_per_bucket = max(
            1,
            math.ceil(
                total
                / (get_shuffle_partitions(counts.sparkSession) * _SALT_BUCKETS_PER_TASK)
            ),
        )
        num_buckets = ceil(col(rows) / rows_per_bucket).alias("_shares")
        self._keys = keys
        self._crowded = broadcast(
            counts.filter(col(rows) > rows_per_bucket).select(*keys, num_buckets)
        )

    def join(
        self, rows: DataFrame, lookup: DataFrame, dealt_by: str, how: str = "inner"
    ) -> DataFrame:
        """Run a salted inner or left join. The salt is hashed from `dealt_by`, which should vary within a key."""
        salted_rows, replicated_lookup = _salt_join_sides(
            rows, lookup, self._keys, self._crowded, [dealt_by]
        )
        return salted_rows.join(replicated_lookup, [*self._keys, "_share"], how).drop(
            "_share"
        )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    row_id_col: str,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join, broadcasting the lookup if it is within the limit and salting hot keys otherwise."""
    materialized, is_small = _materialize_and_check_size(lookup)
    if is_small:
        return rows.join(broadcast(materialized), list(keys), how)
    counts = rows.groupBy(*keys).agg(count("*").alias("_rows"))
    counts, metrics = checkpoint_and_measure(counts, total=F.sum("_rows"))
    return SkewJoiner(counts, keys, "_rows", metrics["total"] or 0).join(
        rows, materialized, row_id_col, how
    )


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], pairs_per_bucket: int
) -> DataFrame:
    """Run a many-to-many inner join, salting hot keys to distribute them across tasks.

    AQE detects skew by input bytes, but here the cost depends on the number of output pairs. A hot key's
    left rows are therefore hashed into salt buckets of about `pairs_per_bucket` pairs, and its right rows
    are replicated to every bucket. Other keys are not replicated. Identical left rows get the same salt.
    """
    right_counts = right.groupBy(*keys).agg(count("*").alias("_partners"))
    num_buckets = least(
        "_rows", ceil(col("_rows") / pairs_per_bucket * col("_partners"))
    ).alias("_shares")
    buckets_per_key = (
        left.groupBy(*keys)
        .agg(count("*").alias("_rows"))
        .join(right_counts, list(keys))
        .select(*keys, num_buckets)
    )
    hot_keys = broadcast_if_small(buckets_per_key.filter(col("_shares") > 1))
    salted_left, replicated_right = _salt_join_sides(
        left, right, keys, hot_keys, left.columns
    )
    return (
        salted_left.hint("merge")
        .join(replicated_right, [*keys, "_share"])
        .drop("_share")
    )
