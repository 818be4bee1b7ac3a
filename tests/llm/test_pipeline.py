import random

from pyspark.sql.functions import lit

import corpus_pipeline
from cabcompass.scratch import stage
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpora import apply_random_edits, random_text, with_clashing_columns
from tests.llm.test_packing import check_pieces

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def write_data_dir(spark, data_dir, rows, benchmark_items):
    make_df(spark, SCHEMA, rows).write.parquet(str(data_dir / "documents.parquet"))
    make_df(
        spark, "item_id bigint, text string", enumerate(benchmark_items)
    ).write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_each_stage_removes_expected_content(spark, tmp_path):
    rng = random.Random(0)
    original, passage, benchmark_item, prefix, suffix, clean = (
        random_text(rng, num_words) for num_words in (200, 60, 20, 100, 100, 30)
    )
    texts = [
        original,
        original,
        apply_random_edits(rng, original, 1),
        f"{prefix} {passage}",
        f"{passage}\n{suffix}",
        passage,
    ]
    texts += [f"{random_text(rng, 300)} {benchmark_item}", clean, "12 34", None]
    rows = [
        (doc_id, text, "xx" if doc_id % 2 else None, None, len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    data_dir = write_data_dir(
        spark,
        tmp_path,
        [*rows, rows[7], (None, clean, "xx", "a", None)],
        [benchmark_item],
    )

    docs = input_docs = with_clashing_columns(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "score", "n_words", "row"
    )
    doc_ids_by_stage = []
    for name, transform in corpus_pipeline.STAGES[:-1]:
        docs = stage(transform(spark, docs, data_dir), name)
        assert docs.dtypes == input_docs.dtypes
        doc_ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")]
        )
    assert doc_ids_by_stage == [
        [None, *range(8), 7],
        [0, 3, 4, 5, 6, 7],
        [0, 3, 4, 6, 7],
        [0, 3, 4, 7],
    ]
    expected_texts = {0: original, 3: prefix, 4: suffix, 7: clean}
    expected = [
        (doc_id, text, len(text), "mine") for doc_id, text in expected_texts.items()
    ]
    assert collect_sorted_rows(docs, "doc_id", "text", "n_chars", "n_words") == expected
    check_pieces(
        corpus_pipeline.packed(spark, docs, data_dir).collect(), expected_texts, 4096
    )


def test_pipeline_handles_invalid_utf8(spark, tmp_path):
    data_dir = write_data_dir(spark, tmp_path, [(1, "cut", "xx", "a", 3)], [])
    # The truncated UTF-8 sequence is synthetic test data.
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").withColumn(
        "text", lit(b"cut \xc3 off").cast("string")
    )
    for name, transform in corpus_pipeline.STAGES:
        docs = stage(transform(spark, docs, data_dir), name)
    check_pieces(docs.collect(), {1: "cut \ufffd off"}, 4096)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [], [])).isEmpty()
