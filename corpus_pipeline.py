"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last preserve the input columns,
including extra columns of any name. Empty input produces empty output, and texts are read in full.

The first stage drops texts that are null or contain no letters, and drops all rows if none has a `lang`
label to train on. Later filters pass such texts through, and packing emits only their end token. From the
second stage on, `doc_id` is required and rows are deduplicated by it. Null sources are packed as one group.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from cabcompass.functions.missing import named
from cabcompass.llm.corpus import read_texts
from cabcompass.llm.decontamination import drop_contaminated
from cabcompass.llm.jaccard import drop_near_duplicates
from cabcompass.llm.language_id import fit_language_model, filter_by_language
from cabcompass.llm.packing import pack_documents
from cabcompass.llm.substrings import remove_repeated_passages
from cabcompass.llm.vocabularies import (
    END_OF_DOCUMENT,
    PIECE_VOCABULARY,
    WORD_TOKENIZER,
    get_tokenizer_path,
)
from cabcompass.scratch import Workspace
from cabcompass.sources.tables import read_table


def in_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and drop documents it cannot confidently classify."""
    return filter_by_language(
        docs, fit_language_model(docs, get_tokenizer_path(PIECE_VOCABULARY))
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove the remaining duplicate passages and drop documents that this leaves empty."""
    metadata = struct(*map(named, docs.drop("text").columns)).alias("others")
    cleaned = remove_repeated_passages(docs.select("doc_id", "text", metadata))
    is_modified = col("n_removed") > 0
    n_chars = when(is_modified, length("text")).otherwise(col("others.n_chars"))
    filtered_docs = cleaned.filter(~is_modified | (col("n_removed") < col("n_words")))
    updated_docs = filtered_docs.withColumn(
        "others", col("others").withField("n_chars", n_chars)
    )
    return updated_docs.select("text", "others.*").select(*map(named, docs.columns))


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences and return the segments with their token IDs."""
    return pack_documents(docs, get_tokenizer_path(WORD_TOKENIZER), END_OF_DOCUMENT)


STAGES = [
    ("language_id", in_known_languages),
    ("jaccard_join", without_near_duplicates),
    ("substring_dedup", without_repeated_passages),
    ("decontamination", without_benchmark_items),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    *filter_stages, final_stage = (stage_fn for _, stage_fn in STAGES)
    with Workspace(spark, "corpus") as workspace:
        docs = read_texts(spark, sf_dir)
        for stage_fn in filter_stages:
            docs = workspace.stage(stage_fn(spark, docs, sf_dir))
        return workspace.keep(final_stage(spark, docs, sf_dir))
