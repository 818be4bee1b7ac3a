"""Partition the documents of each bucket into bounded-size tiles without materializing candidate pairs.

Documents are assigned to *blocks*. A *tile* is a pair of blocks that share a bucket, or a block paired
with itself. Each candidate pair therefore belongs to exactly one tile, however many buckets it shares.
The only exception is pairs within a *core*, which are skipped because their result is already known.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    count,
    greatest,
    least,
    pmod,
    struct,
    when,
    xxhash64,
)

from cabcompass.scratch import Workspace

_WORDS_PER_BLOCK = 250_000


def find_shared_buckets(memberships: DataFrame) -> DataFrame:
    """Return the (`bucket`, `doc_id`) rows of multi-document buckets, with the minimum `doc_id` as `leader`.

    Similar documents collide in many bands, so buckets with identical members are deduplicated.
    """
    member_aggs = [
        count("*").alias("size"),
        bit_xor(xxhash64("doc_id")).alias("fingerprint"),
    ]
    buckets = (
        memberships.groupBy("bucket")
        .agg(F.min("doc_id").alias("leader"), *member_aggs)
        .filter(col("size") > 1)
    )
    distinct_buckets = buckets.groupBy("leader", "size", "fingerprint").agg(
        F.min("bucket").alias("bucket")
    )
    return memberships.join(distinct_buckets.select("bucket", "leader"), "bucket")


def find_min_neighbours(members: DataFrame) -> DataFrame:
    """Return `n_words` and the minimum neighbour id (`home`) per `doc_id` in the `find_shared_buckets` output."""
    return members.groupBy("doc_id").agg(
        F.min("leader").alias("home"), F.max("n_words").alias("n_words")
    )


def _assign_blocks(
    min_neighbours: DataFrame, block_size: int, workspace: Workspace
) -> DataFrame:
    """Assign each document a `block`. Documents with the same `home` share blocks, so a bucket spans few blocks."""
    grouped = min_neighbours.withColumn("group", struct("home", "in_core"))
    num_parts = ceil(
        greatest(count("*") / block_size, F.sum("n_words") / _WORDS_PER_BLOCK)
    )
    part = pmod(xxhash64("doc_id"), col("parts")).alias("part")
    with_part_counts = grouped.join(
        workspace.stage(grouped.groupBy("group").agg(num_parts.alias("parts"))), "group"
    )
    return with_part_counts.select("doc_id", struct("group", part).alias("block"))


def _find_block_pairs(bucket_blocks: DataFrame) -> DataFrame:
    """Return the (`block`, `other`) pairs that share a bucket. Cores join via groups to avoid intra-core pairs."""
    others = bucket_blocks.select(
        "bucket", col("block.group").alias("group"), col("block").alias("other")
    )
    groups = others.select("bucket", "group").distinct()
    in_core = col("block.group.in_core")
    cross_group = (
        bucket_blocks.filter(in_core)
        .join(groups, "bucket")
        .filter(col("group") != col("block.group"))
    )
    pairs = (
        bucket_blocks.filter(~in_core)
        .join(others, "bucket")
        .unionByName(cross_group.join(others, ["bucket", "group"]))
    )
    return pairs.select("block", "other").distinct()


def assign_tiles(
    members: DataFrame, min_neighbours: DataFrame, block_size: int, workspace: Workspace
) -> DataFrame:
    """Return one row per (`doc_id`, `tile`) assignment. `side` is -1 or 1, or 0 in a single-block tile.

    `members` is the output of `find_shared_buckets`. `min_neighbours` is the output of
    `find_min_neighbours` with an added `in_core` column.
    """
    blocks = workspace.stage(_assign_blocks(min_neighbours, block_size, workspace))
    block_pairs = _find_block_pairs(
        workspace.stage(
            members.join(blocks, "doc_id").select("bucket", "block").distinct()
        )
    )
    block, other = col("block"), col("other")
    tile = struct(
        least(block, other).alias("low"), greatest(block, other).alias("high")
    )
    side = when(block < other, -1).when(block > other, 1).otherwise(0)
    return blocks.join(block_pairs, "block").select(
        "doc_id", tile.alias("tile"), side.alias("side")
    )


def tile_pair_indices(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the pairs to compare in this tile."""
    side = tile["side"].to_numpy()
    return np.nonzero(np.triu(side[:, None] == -side, 1))
