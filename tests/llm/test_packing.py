import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cabcompass.llm.packing import assemble_sequences, pack_documents
from cabcompass.llm.round_robin import (
    CREDIT_PER_TOKEN,
    DeficitRoundRobin,
    compute_quanta,
)
from cabcompass.llm.tokenizing import TextEncoder
from cabcompass.llm.vocabularies import WORD_TOKENIZER, get_tokenizer_path
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpora import random_text, with_clashing_columns

SCHEMA = "doc_id bigint, source string, text string"
END = 2
EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "It's",
    "'S",
    "ΟΔΟΣ",
    "İ",
    "e\u0301",
    "\u0301",
    "港",
    "🚕",
    "12",
    "!?",
]
EDGE_CASE_FRAGMENTS += [
    "\0",
    "\x1c",
    "\x85",
    "\xa0",
    " ",
    " ",
    "\t",
    "\n",
    "\x0b",
    "\u2003",
    "\u200b",
    "word",
]


def pack(docs, **options):
    return pack_documents(docs, get_tokenizer_path(WORD_TOKENIZER), END, **options)


def interleave_sequentially(sizes, shares, window_size):
    """Simulate deficit round robin with explicit counters and return the queue index of each output token."""
    remaining = list(sizes)
    deficits = [0] * len(sizes)
    schedule = []
    while any(remaining):
        for queue, quantum in enumerate(
            compute_quanta(np.where(remaining, shares, 0), window_size)
        ):
            deficits[queue] += quantum
            num_tokens = min(deficits[queue] // CREDIT_PER_TOKEN, remaining[queue])
            deficits[queue], remaining[queue] = (
                deficits[queue] - num_tokens * CREDIT_PER_TOKEN,
                remaining[queue] - num_tokens,
            )
            schedule += [queue] * num_tokens
    return schedule


def check_pieces(pieces, texts, window_size):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    tokens_by_doc = defaultdict(list)
    position = 0
    expected = {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, END]
        for doc_id, text in texts.items()
    }
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert divmod(position, window_size) == (piece.sequence_id, piece.offset)
        assert 0 < piece.length <= window_size - piece.offset
        assert (piece.start, piece.doc_tokens) == (
            len(tokens_by_doc[piece.doc_id]),
            len(expected[piece.doc_id]),
        )
        assert len(piece.ids) == 4 * piece.length
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
        position += piece.length
    assert tokens_by_doc == expected


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    rng = random.Random(0)
    path = get_tokenizer_path(name)
    encoder = TextEncoder(path)
    tokenizer = Tokenizer.from_file(path)
    for edge_case in (None, "", "the divider \x01 as a word"):
        texts = [
            edge_case,
            *(
                "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(12)))
                for _ in range(500)
            ),
        ]
        token_ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert pa.ListArray.from_arrays(offsets, token_ids).to_pylist() == expected


@settings(max_examples=150)
@given(
    st.lists(
        st.tuples(st.integers(1, 150), st.floats(0.001, 1)), min_size=1, max_size=5
    ),
    st.integers(1, 40),
)
def test_schedule_matches_sequential_reference(queues, window_size):
    sizes, shares = map(np.array, zip(*queues))
    pieces = DeficitRoundRobin(sizes, shares, window_size).pieces(
        np.arange(len(sizes)), 0 * sizes, sizes
    )
    order = np.argsort(pieces.position)
    assert np.repeat(
        pieces.owner[order], pieces.length[order]
    ).tolist() == interleave_sequentially(sizes, shares, window_size)
    assert np.array_equal(
        pieces.position[order], np.cumsum(pieces.length[order]) - pieces.length[order]
    )


def test_scheduling_cost_of_rare_source_is_independent_of_corpus_size():
    sizes = [30_000_000_000_000, 100_000]
    pieces = DeficitRoundRobin(sizes, sizes, 4096).pieces(
        np.array([1]), np.array([0]), np.array([100_000])
    )
    assert (
        pieces.length.tolist() == [1] * 100_000 and pieces.position[-1] > sizes[0] / 2
    )


def test_windows_match_source_mixture_regardless_of_partitioning(spark, as_if_large):
    rng = random.Random(1)
    shares = {"hot": 0.503, "rare": 0.004, None: 0.493}
    rows = [
        (
            doc_id,
            rng.choice(["hot", "hot", "rare", None]),
            random_text(rng, rng.randrange(60)),
        )
        for doc_id in range(400)
    ]
    docs = make_df(spark, SCHEMA, rows)
    options = {"window": 100, "mixture": {"hot": 0.503, "rare": 0.004}}
    pieces = pack(docs, **options).collect()
    check_pieces(pieces, {doc_id: text for doc_id, _, text in rows}, 100)
    assert sorted(pack(docs.repartition(5), **options).collect()) == sorted(pieces)

    token_counts = Counter()
    for piece in pieces:
        token_counts[piece.source, piece.sequence_id] += piece.length
    for source, share in shares.items():
        window_counts = np.array(
            [token_counts[source, sequence_id] for sequence_id in range(150)]
        )
        assert (
            np.abs(window_counts - 100 * share).max() <= 2
            and np.abs(np.cumsum(window_counts - 100 * share)).max() <= 2
        )


def test_packs_edge_case_documents_from_many_sources_without_truncation(spark):
    rng = random.Random(2)
    texts = dict(
        enumerate(
            [
                None,
                "",
                random_text(rng, 40_000),
                " ".join(EDGE_CASE_FRAGMENTS),
                *["same"] * 100,
            ]
        )
    )
    rows = [(doc_id, f"source {doc_id}", text) for doc_id, text in texts.items()]
    docs = with_clashing_columns(
        make_df(spark, SCHEMA, [*rows, rows[2], (None, None, "no id")]),
        "ids",
        "queue",
        "start",
    )
    check_pieces(pack(docs).collect(), texts, 4096)


def test_empty_input_returns_no_pieces(spark):
    assert pack(make_df(spark, SCHEMA, [])).isEmpty()


def test_pads_sequences_unless_length_is_power_of_two(spark):
    rows = [(0, 2, [7, 8, 9]), (0, 0, [5, 6]), (1, 0, [1, 2, 3, 4])]
    rows = [
        (sequence_id, offset, len(token_ids), np.array(token_ids, "<u4").tobytes())
        for sequence_id, offset, token_ids in rows
    ]
    pieces = make_df(
        spark, "sequence_id bigint, offset bigint, length bigint, ids binary", rows
    )
    actual = [
        (*row[1:3], np.frombuffer(row[3], "<u4").tolist())
        for row in collect_sorted_rows(assemble_sequences(pieces, 8, 300))
    ]
    assert actual == [
        (5, [0, 2], [5, 6, 7, 8, 9, 300, 300, 300]),
        (4, [0], [1, 2, 3, 4]),
    ]


@pytest.mark.parametrize("mixture", [{"a": 0.0}, {"a": 0.7, "b": 0.7}])
def test_rejects_invalid_mixture(spark, mixture):
    with pytest.raises(ValueError, match="shares"):
        pack(make_df(spark, SCHEMA, []), mixture=mixture)
