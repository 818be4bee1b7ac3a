"""Bootstrap confidence intervals for paid rates.

Each group's trips are split into blocks. Sampling trips with replacement is equivalent to first sampling
the number of draws per block and then sampling within it, so blocks can be resampled in separate tasks.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    lit,
    percentile,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from cabcompass.functions.rates import PAID_RATE, per_minute, trip_aggregates
from cabcompass.operators.joins import spread
from cabcompass.operators.ordering import with_row_index
from cabcompass.schemas import ID, NUMBER, fields
from cabcompass.shipping import ship_library

_TRIPS_PER_BLOCK = 2048


def _sample_block_counts(
    block_index: int, num_trips: int, group_seed: int, num_resamples: int
) -> np.ndarray:
    """Sample the number of draws allocated to a block in each resample.

    Draws are split binomially between the two halves of the group, recursing into the half that contains
    the block. All blocks under a split use the same seed for it, so their counts sum to the group's trip count.
    """
    draws = np.full(num_resamples, num_trips)
    start = 0
    end = math.ceil(num_trips / _TRIPS_PER_BLOCK)
    while end - start > 1:
        middle = (start + end) // 2
        left_fraction = (middle - start) / (
            min(end, num_trips / _TRIPS_PER_BLOCK) - start
        )
        left_draws = np.random.default_rng([group_seed, start, end]).binomial(
            draws, left_fraction
        )
        draws, start, end = (
            (left_draws, start, middle)
            if block_index < middle
            else (draws - left_draws, middle, end)
        )
    return draws


def paid_rate_intervals(
    trips: DataFrame,
    keys: Sequence[str],
    id_columns: Sequence[str],
    seed: int,
    num_resamples: int = 1000,
    confidence: float = 0.9,
) -> DataFrame:
    """Return each group's `trips` count, paid rate, and bootstrap confidence interval (`low`, `high`).

    Each resample draws as many individual trips as the group contains. Results are reproducible as long
    as `id_columns` uniquely identify the rows within a group.
    """
    keys = list(keys)
    indexed_trips = with_row_index(
        trips.select(*keys, *id_columns, "trip_total", "trip_seconds"),
        id_columns,
        "position",
        keys,
    )
    group_totals = indexed_trips.groupBy(keys).agg(*trip_aggregates())

    def resample_block(block: pa.Table) -> pa.Table:
        [row] = block.to_pylist()
        draws = _sample_block_counts(
            row["block"], row["trips"], row["group_seed"], num_resamples
        )
        rng = np.random.default_rng([row["group_seed"], row["block"], row["block"] + 1])
        sampled_indices = rng.integers(len(row["paid"]), size=draws.sum())
        resample_ids = np.arange(num_resamples)
        sums = (
            block.select(keys)
            .take(np.zeros_like(resample_ids))
            .append_column("resample", [resample_ids])
        )
        for measure in ("paid", "seconds"):
            values = np.nan_to_num(np.array(row[measure], dtype=float))[sampled_indices]
            sums = sums.append_column(
                measure,
                [np.bincount(np.repeat(resample_ids, draws), values, num_resamples)],
            )
        return sums

    sorted_trips = sort_array(
        collect_list(struct("position", "trip_total", "trip_seconds"))
    )
    blocks = (
        indexed_trips.groupBy(
            *keys, floor(col("position") / _TRIPS_PER_BLOCK).alias("block")
        )
        .agg(
            sorted_trips["trip_total"].alias("paid"),
            sorted_trips["trip_seconds"].alias("seconds"),
        )
        .join(group_totals.select(*keys, "trips"), keys)
        .withColumn("group_seed", shiftrightunsigned(xxhash64(lit(seed), *keys), 1))
    )
    ship_library(trips.sparkSession)
    schema = StructType(
        indexed_trips.select(keys).schema.fields
        + fields(resample=ID, paid=NUMBER, seconds=NUMBER)
    )
    block_sums = (
        spread(blocks, *keys, "block")
        .groupBy(*keys, "block")
        .applyInArrow(resample_block, schema)
    )
    rates = block_sums.groupBy(*keys, "resample").agg(
        per_minute(F.sum("paid"), F.sum("seconds")).alias("rate")
    )

    tail_probability = (1 - confidence) / 2
    low = percentile("rate", tail_probability)
    high = percentile("rate", 1 - tail_probability)
    intervals = (
        rates.groupBy(keys)
        .agg(low.alias("low"), high.alias("high"))
        .join(group_totals, keys)
    )
    return intervals.select(
        *keys, "trips", per_minute("paid", "seconds").alias(PAID_RATE), "low", "high"
    )
