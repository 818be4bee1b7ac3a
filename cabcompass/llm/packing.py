"""Pack documents into training sequences that each follow a target mixture of sources."""

from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    bit_count,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    lit,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cabcompass.llm.arrays import sizes_to_offsets
from cabcompass.llm.corpus import Columns, map_chunks, dedup_by_id
from cabcompass.llm.round_robin import DeficitRoundRobin
from cabcompass.llm.tokenizing import TextEncoder
from cabcompass.operators.ordering import with_prefix_sums
from cabcompass.scratch import stage

ID_TYPE = np.dtype("<u4")
# Without an explicit mixture, this many of the largest sources get a dedicated queue, and the rest share one.
MAX_DEDICATED_QUEUES = 63
_PIECE_SCHEMA = "doc_id bigint, source string, start bigint, length bigint, doc_tokens bigint, position bigint, ids binary"


def _serialize_ids(ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    buffer = ids.tobytes()
    return [
        buffer[start:end] for start, end in pairwise((offsets * ids.itemsize).tolist())
    ]


def _tokenize_documents(
    docs: DataFrame, encoder: TextEncoder, end_id: int, storage_dtype: np.dtype
) -> DataFrame:
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

    def tokenize(chunk: pa.RecordBatch) -> Columns:
        ids, offsets = broadcast_encoder.value.encode(chunk["text"])
        ids = np.insert(ids.astype(storage_dtype), offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        return (
            chunk["doc_id"],
            chunk["source"],
            np.diff(offsets),
            _serialize_ids(ids, offsets),
        )

    return map_chunks(
        docs, tokenize, "doc_id bigint, source string, doc_tokens bigint, ids binary"
    )


def _build_queues(
    tokens: DataFrame, mixture: Mapping[str, float] | None, window: int
) -> tuple[Column, DeficitRoundRobin]:
    """Return the queue assignment column and the schedule. Sources without a dedicated queue share queue 0."""
    size = F.sum("doc_tokens").alias("size")
    if mixture is None:
        by_source = tokens.filter(col("source").isNotNull()).groupBy("source").agg(size)
        sources = [
            row.source
            for row in by_source.orderBy(desc("size"), "source")
            .limit(MAX_DEDICATED_QUEUES)
            .collect()
        ]
    else:
        sources = list(mixture)
    queue = coalesce(
        array_position(lit(sources).cast("array<string>"), col("source")), lit(0)
    )
    size_by_queue = dict(tokens.groupBy(queue).agg(size).collect())
    sizes = [size_by_queue.get(queue_id, 0) for queue_id in range(len(sources) + 1)]
    # The shared queue gets a token per window even if the mixture sums to 1, and is eventually drained.
    weights = (
        sizes
        if mixture is None
        else [max(1 - sum(mixture.values()), 1 / window), *mixture.values()]
    )
    return queue, DeficitRoundRobin(sizes, weights, window)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = 4096,
    mixture: Mapping[str, float] | None = None,
    seed: int = 0,
) -> DataFrame:
    """Tokenize documents, append `end_id` to each, and split them into pieces that fill sequences of `window` tokens.

    Each row is a piece of `length` token ids from `start` in a document (`doc_id`, `source`, `doc_tokens`),
    placed at `offset` in `sequence_id`; `ids` stores them as little-endian 32-bit integers. Every token
    belongs to exactly one piece, and all sequences but the last are full.

    `mixture` maps sources to their fraction of each sequence; unlisted sources, including null, share the
    remainder. When a source is exhausted, its weight is redistributed. By default, sources are weighted
    by token count, so they are exhausted together. Each source's documents are queued in a random order
    determined by `seed`, and the result does not depend on input partitioning.

    Null text is treated as empty. Null and duplicate ids are handled as in `dedup_by_id`; other columns are ignored.
    """
    if window < 1:
        raise ValueError("a window needs at least one token")
    if mixture and (min(mixture.values()) <= 0 or sum(mixture.values()) > 1 + 1e-9):
        raise ValueError(
            "the shares of a mixture must be positive and add up to at most 1"
        )
    encoder = TextEncoder(tokenizer_path)
    storage_dtype = np.min_scalar_type(
        max(encoder.vocabulary_size, end_id)
    ).newbyteorder("<")
    docs = dedup_by_id(docs.select("doc_id", "source", "text"))
    tokens = stage(_tokenize_documents(docs, encoder, end_id, storage_dtype), "tokens")

    queue, schedule = _build_queues(tokens, mixture, window)
    queued = tokens.select("doc_id", "doc_tokens", queue.alias("queue"))
    sort_keys = [xxhash64(lit(seed), "doc_id"), "doc_id"]
    queue_offsets = with_prefix_sums(
        queued, "queue", sort_keys, {"place": col("doc_tokens")}
    ).drop("doc_tokens")

    def split_docs(chunk: pa.RecordBatch) -> Columns:
        pieces = schedule.pieces(
            *(chunk[name].to_numpy() for name in ("queue", "place", "doc_tokens"))
        )
        doc_id, source, doc_tokens = (
            chunk[name].take(pieces.owner)
            for name in ("doc_id", "source", "doc_tokens")
        )
        ids = np.frombuffer(b"".join(chunk["ids"].to_pylist()), storage_dtype).astype(
            ID_TYPE
        )
        serialized_ids = _serialize_ids(ids, sizes_to_offsets(pieces.length))
        return (
            doc_id,
            source,
            pieces.start,
            pieces.length,
            doc_tokens,
            pieces.position,
            serialized_ids,
        )

    pieces = map_chunks(
        tokens.join(queue_offsets, "doc_id"), split_docs, _PIECE_SCHEMA, sized_by="ids"
    )
    position = col("position")
    placement = {
        "sequence_id": call_function("div", position, lit(window)),
        "offset": position % window,
    }
    return pieces.withColumns(placement).drop("position")


def assemble_sequences(
    pieces: DataFrame, window: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id` with its `n_tokens`, the start `offsets` of its pieces, and its `ids`.

    The ids are little-endian 32-bit integers. A sequence is padded to `window`, unless its length is a power of two.
    """
    parts = sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts
    )
    length = col("n_tokens")
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    padded = rpad(
        ids, window * ID_TYPE.itemsize, lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    output_ids = when(bit_count(length) == 1, ids).otherwise(padded)
    return sequences.select(
        "sequence_id",
        length,
        col("parts.offset").alias("offsets"),
        output_ids.alias("ids"),
    )
