"""Self-join of documents on the Jaccard similarity of their word n-grams.

MinHash LSH generates candidate pairs, Bayesian pruning drops unlikely ones using only their
signatures, and the rest are verified against their full shingle sets.

A large cluster of near-duplicates is first compared with a single text, its centre. Jaccard distance
satisfies the triangle inequality, so all texts within half the maximum distance of the centre are linked
to each other. Pairwise comparisons within such a *core* can be skipped.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, make_valid_utf8

from cabcompass.llm.arrays import parent_indices
from cabcompass.llm.bayesian_pruning import BayesianPruner, truncate_signatures
from cabcompass.llm.corpus import Columns, map_chunks, dedup_by_id
from cabcompass.llm.minhash import Banding, compute_signatures
from cabcompass.llm.tiles import (
    find_min_neighbours,
    tile_pair_indices,
    assign_tiles,
    find_shared_buckets,
)
from cabcompass.llm.words import Shingles, Words
from cabcompass.operators.graph import connected_components
from cabcompass.operators.joins import broadcast_if_small
from cabcompass.scratch import Workspace

SIGNATURE_SIZE = 256
_SHINGLES_PER_PRODUCT = 8192


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose Jaccard similarity over `shingle_words`-word shingles reaches `threshold`.

    `tolerance` is both the LSH false negative rate for a pair at the threshold, and the posterior
    probability below which a candidate pair is pruned.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    tolerance: float = 1e-6

    def shingles(self, texts: pa.Array) -> Shingles:
        return Words.of(texts).shingles(self.shingle_words, keep_short=True)


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute the content digest, MinHash signature and LSH buckets of each document with at least one word."""
    banding = Banding.for_similarity(config.threshold, config.tolerance, SIGNATURE_SIZE)

    def sketch_chunk(chunk: pa.RecordBatch) -> Columns:
        shingles = config.shingles(chunk["text"])
        sizes = np.diff(shingles.offsets)
        non_empty_indices = np.flatnonzero(sizes)
        signatures = compute_signatures(
            shingles.hashes,
            np.unique(shingles.offsets),
            max(SIGNATURE_SIZE, banding.hashes),
        )
        return (
            chunk["doc_id"].take(non_empty_indices),
            sizes[non_empty_indices],
            [
                xxhash.xxh3_128_digest(shingles.of(text_index))
                for text_index in non_empty_indices
            ],
            [
                row.tobytes()
                for row in truncate_signatures(signatures[:, :SIGNATURE_SIZE])
            ],
            pa.FixedSizeListArray.from_arrays(
                banding.keys(signatures).ravel().view(np.int64), banding.bands
            ),
        )

    schema = "doc_id bigint, n_words bigint, digest binary, signature binary, buckets array<bigint>"
    return map_chunks(docs, sketch_chunk, schema)


def _count_shared_shingles(shingles: Shingles) -> np.ndarray:
    """Return the matrix of pairwise shingle set intersection sizes. The diagonal holds each text's set size."""
    unique_hashes, columns = np.unique(shingles.hashes, return_inverse=True)
    sizes = np.diff(shingles.offsets)
    rows = parent_indices(sizes)
    shared_counts = np.zeros((len(sizes), len(sizes)))
    for start in range(0, len(unique_hashes), _SHINGLES_PER_PRODUCT):
        width = min(_SHINGLES_PER_PRODUCT, len(unique_hashes) - start)
        in_block = (columns >= start) & (columns < start + width)
        incidence = np.zeros((len(sizes), width), dtype=np.float32)
        incidence[rows[in_block], columns[in_block] - start] = 1
        shared_counts += incidence @ incidence.T
    return shared_counts


def _component_min_ids(ids: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    """Return the minimum id in each node's connected component, given an adjacency matrix."""
    while True:
        min_ids = np.where(adjacency, np.minimum.outer(ids, ids), ids[:, None]).min(
            axis=1
        )
        if np.array_equal(min_ids, ids):
            return ids
        ids = min_ids


def _verify_links(
    tile_assignments: DataFrame, docs: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Verify candidate pairs and return each document's link count and minimum reachable id per tile.

    Pairs are never shuffled, and a text is sent only to tiles where one of its pairs survived pruning.
    """
    pruner = BayesianPruner(config.threshold, config.tolerance, SIGNATURE_SIZE)

    def find_candidate_pairs(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        signatures = np.frombuffer(
            b"".join(tile["signature"].to_pylist()), dtype=np.uint8
        )
        return pruner.survivors(
            signatures.reshape(-1, SIGNATURE_SIZE), *tile_pair_indices(tile)
        )

    def prune_tile(tile: pa.Table) -> pa.Table:
        return tile.take(np.union1d(*find_candidate_pairs(tile)))

    def verify_tile(tile: pa.Table) -> pa.Table:
        left, right = find_candidate_pairs(tile)
        shared_counts = _count_shared_shingles(
            config.shingles(tile["text"].combine_chunks())
        )
        intersection_sizes = shared_counts[left, right]
        adjacency = np.zeros(shared_counts.shape, dtype=bool)
        adjacency[left, right] = (
            intersection_sizes
            / (
                shared_counts[left, left]
                + shared_counts[right, right]
                - intersection_sizes
            )
            >= config.threshold
        )
        adjacency |= adjacency.T
        ids = tile["doc_id"].to_numpy()
        edges = {
            "source": ids,
            "target": _component_min_ids(ids, adjacency),
            "links": adjacency @ tile["copies"].to_numpy(),
        }
        return pa.table(edges).filter(adjacency.any(axis=1))

    candidates = (
        tile_assignments.groupBy("tile")
        .applyInArrow(prune_tile, tile_assignments.schema)
        .join(docs, "doc_id")
    )
    return candidates.groupBy("tile").applyInArrow(
        verify_tile, "source bigint, target bigint, links bigint"
    )


def _find_cores(
    min_neighbours: DataFrame,
    docs: DataFrame,
    config: SimilarityConfig,
    core_threshold: float,
    block_size: int,
) -> DataFrame:
    """Find the core members of each `home` group larger than `block_size`.

    A document is in the core if its exact similarity to the centre (the `home` document) exceeds `core_threshold`.
    """

    def filter_core_members(chunk: pa.RecordBatch) -> Columns:
        centres = chunk["centre"].dictionary_encode()
        doc_shingles = config.shingles(chunk["text"])
        centre_shingles = config.shingles(centres.dictionary)
        centre_sets = [
            np.unique(centre_shingles.of(centre_index))
            for centre_index in range(len(centres.dictionary))
        ]

        def is_core_member(text_index: int, centre_index: int) -> bool:
            shingle_set = np.unique(doc_shingles.of(text_index))
            intersection_size = len(
                np.intersect1d(
                    shingle_set, centre_sets[centre_index], assume_unique=True
                )
            )
            return (
                intersection_size
                / (
                    len(shingle_set)
                    + len(centre_sets[centre_index])
                    - intersection_size
                )
                > core_threshold
            )

        in_core = pa.array(
            [is_core_member(*pair) for pair in enumerate(centres.indices.to_pylist())],
            pa.bool_(),
        )
        return chunk["doc_id"].filter(in_core), chunk["home"].filter(in_core)

    large_groups = broadcast_if_small(
        min_neighbours.groupBy("home")
        .count()
        .filter(col("count") > block_size)
        .select("home")
    )
    centres = docs.select(
        col("doc_id").alias("home"), make_valid_utf8("text").alias("centre")
    )
    members = docs.join(
        broadcast_if_small(
            min_neighbours.join(large_groups, "home").select("doc_id", "home")
        ),
        "doc_id",
    )
    members_with_centres = members.join(
        broadcast_if_small(centres.join(large_groups, "home")), "home"
    )
    return map_chunks(
        members_with_centres, filter_core_members, "doc_id bigint, home bigint"
    )


def _intra_core_links(cores: DataFrame) -> DataFrame:
    """Return the links within each core, in the schema of `_verify_links`. Requires a `copies` column."""
    core_sizes = broadcast_if_small(
        cores.groupBy("home").agg(F.sum("copies").alias("size"))
    )
    return cores.join(core_sizes, "home").selectExpr(
        "doc_id AS source", "home AS target", "size - copies AS links"
    )


def _cluster_documents(
    docs: DataFrame, config: SimilarityConfig, block_size: int, count_links: bool
) -> DataFrame:
    """Return the `class_id` of each document with at least one link, plus `n_links` if `count_links` is set.

    When link counts are not needed, a core can include every text that is linked to its centre.
    """
    core_threshold = (1 + config.threshold) / 2 if count_links else config.threshold
    docs = docs.select("doc_id", "text")
    with Workspace(docs.sparkSession, "jaccard") as workspace:
        sketches = workspace.stage(_compute_sketches(docs, config))
        by_digest = sketches.groupBy("digest").agg(
            F.min("doc_id").alias("original"), count("*").alias("copies")
        )
        # Stage the aggregate first: AQE can split a skewed join key only if neither side is an aggregation.
        canonical_mapping = sketches.join(workspace.stage(by_digest), "digest").select(
            "doc_id", "original", "copies"
        )
        canonical_mapping = workspace.stage(canonical_mapping)
        canonical_sketches = sketches.join(
            canonical_mapping.filter(col("doc_id") == col("original")), "doc_id"
        )

        doc_buckets = canonical_sketches.select(
            "doc_id", "n_words", explode("buckets").alias("bucket")
        )
        shared_buckets = workspace.stage(find_shared_buckets(doc_buckets))
        min_neighbours = workspace.stage(find_min_neighbours(shared_buckets))
        cores = workspace.stage(
            _find_cores(min_neighbours, docs, config, core_threshold, block_size).join(
                canonical_mapping, "doc_id"
            )
        )
        min_neighbours = min_neighbours.join(
            cores.select("doc_id", lit(True).alias("in_core")), "doc_id", "left"
        ).fillna(False)
        tile_assignments = assign_tiles(
            shared_buckets, min_neighbours, block_size, workspace
        )
        tile_assignments = tile_assignments.join(
            canonical_sketches.select("doc_id", "copies", "signature"), "doc_id"
        )
        links = workspace.stage(
            _verify_links(tile_assignments, docs, config).unionByName(
                _intra_core_links(cores)
            )
        )

        link_counts = links.groupBy(col("source").alias("original")).agg(
            F.sum("links").alias("links")
        )
        components = connected_components(links.select("source", "target").distinct())
        canonical_clusters = workspace.stage(
            link_counts.join(
                components.withColumnRenamed("node", "original"), "original", "left"
            )
        )
        clusters = canonical_mapping.join(
            canonical_clusters, "original", "left"
        ).select(
            "doc_id",
            coalesce("component", "original").alias("class_id"),
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
        clusters = clusters.filter(col("n_links") > 0)
        return workspace.keep(clusters if count_links else clusters.drop("n_links"))


def jaccard_join(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_size: int = 128,
) -> DataFrame:
    """Cluster near-duplicates and return one row per document with `doc_id`, `class_id` and `n_links`.

    `n_links` counts the other similar documents, including exact duplicates, and `class_id` is the
    minimum id in the connected component. The full text is tokenized on ASCII whitespace, without
    normalization. A text shorter than a shingle links only to its exact duplicates, and a null or
    empty text has no links. The threshold is inclusive. Null and duplicate ids are handled as in
    `dedup_by_id`; other columns are ignored.

    Exact duplicates are collapsed before any comparison. Distinct texts are compared in tiles of about
    `block_size` by `block_size`, which distributes a large cluster's non-core pairs across all tasks.
    """
    docs = dedup_by_id(docs.select("doc_id", "text"))
    clustered = docs.select("doc_id").join(
        _cluster_documents(docs, config, block_size, count_links=True), "doc_id", "left"
    )
    return clustered.withColumn("class_id", coalesce("class_id", "doc_id")).fillna(
        {"n_links": 0}
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_size: int = 128,
) -> DataFrame:
    """Keep the document with the lowest id in each `jaccard_join` cluster, preserving all columns."""
    docs = dedup_by_id(docs)
    duplicates = _cluster_documents(docs, config, block_size, count_links=False).filter(
        col("doc_id") != col("class_id")
    )
    return docs.join(duplicates.select("doc_id"), "doc_id", "left_anti")
