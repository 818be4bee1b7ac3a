"""Test the named queries on full tables against reference SQL, brute-force results or held-out labels."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from cabcompass.llm import queries, queries_sql
from cabcompass.llm.vocabularies import WORD_TOKENIZER, get_tokenizer_path
from cabcompass.sources.tables import read_table
from tests.builders import collect_sorted_rows
from tests.comparison import assert_matches_sql
from tests.llm import test_decontamination, test_jaccard


def read_texts(spark, data_dir, table, id_column):
    rows = collect_sorted_rows(read_table(spark, data_dir, table), id_column, "text")
    assert [row_id for row_id, _ in rows] == list(range(len(rows)))
    return [text for _, text in rows]


@pytest.fixture(scope="module")
def texts(spark, data_dir):
    return read_texts(spark, data_dir, "documents", "doc_id")


@pytest.mark.parametrize(
    "name", ["url_verdicts", "repeated_passages", "archived_pages"]
)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(
        getattr(queries, name)(spark, data_dir),
        getattr(queries_sql, name.upper()),
        data_dir,
    )


def test_near_duplicates_match_brute_force(spark, data_dir, texts):
    assert collect_sorted_rows(
        queries.near_duplicate_classes(spark, data_dir)
    ) == test_jaccard.brute_force_near_duplicates(texts)


def test_contamination_matches_brute_force(spark, data_dir, texts):
    matches = test_decontamination.brute_force_contamination(
        texts, read_texts(spark, data_dir, "benchmark", "item_id")
    )
    expected_ids = {doc_id for doc_id, _, _ in matches}
    actual = collect_sorted_rows(
        queries.benchmark_contamination(spark, data_dir), "doc_id", "contaminated"
    )
    assert expected_ids and actual == [
        (doc_id, doc_id in expected_ids) for doc_id in range(len(texts))
    ]


def test_quality_counts_match_sql_and_predictions_match_labels(spark, data_dir):
    actual = queries.quality_verdicts(spark, data_dir)
    assert_matches_sql(actual.drop("kept", "rule"), queries_sql.BASE_QUALITY, data_dir)
    labelled = actual.filter("NOT base_failed").join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    assert (
        np.mean(
            [
                is_kept == bool(quality)
                for is_kept, quality in collect_sorted_rows(labelled, "kept", "quality")
            ]
        )
        > 0.97
    )


def test_packed_piece_checksums_match_reference_token_ids(spark, data_dir, texts):
    encodings = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER)).encode_batch(
        texts, add_special_tokens=False
    )
    token_ids = [np.array([*encoding.ids, 2], "<u4") for encoding in encodings]
    pieces = queries.packed_pieces(spark, data_dir).collect()
    assert all(
        zlib.crc32(token_ids[piece.doc_id][piece.start : piece.start + piece.length])
        == piece.ids_crc32
        for piece in pieces
    )
    total_tokens = sum(map(len, token_ids))
    assert (
        sum(piece.length for piece in pieces) == total_tokens
        and max(piece.sequence_id for piece in pieces) == (total_tokens - 1) // 4096
    )


def test_detects_all_license_notices(spark, data_dir, texts):
    phrases = {
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "GNU General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "under the MIT License",
    }
    expected = [
        [name for name, phrase in phrases.items() if phrase in text] for text in texts
    ]
    assert any(expected)
    assert collect_sorted_rows(
        queries.document_licenses(spark, data_dir), "doc_id", "licenses"
    ) == list(enumerate(expected))


def test_language_predictions_match_held_out_labels(spark, data_dir):
    docs = read_table(spark, data_dir, "documents")
    predictions = (
        queries.document_languages(spark, data_dir).join(docs, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1)
        and 0 <= row.score <= 1
        for row in predictions
    )
    assert (
        np.mean([row.lang_pred == row.lang for row in predictions if row.held_out])
        > 0.98
    )
