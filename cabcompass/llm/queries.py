"""Queries that run each operator with production settings on the full tables in a data directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    struct,
    trim,
)

from cabcompass.llm.corpus import read_texts
from cabcompass.llm.decontamination import contamination_report
from cabcompass.llm.jaccard import jaccard_join
from cabcompass.llm.language_id import fit_language_model, identify_languages
from cabcompass.llm.licenses import scan_licenses
from cabcompass.llm.packing import pack_documents
from cabcompass.llm.quality import apply_quality_rules, learn_quality_rules
from cabcompass.llm.substrings import remove_repeated_passages
from cabcompass.llm.text_statistics import with_text_counts
from cabcompass.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, apply_url_rules
from cabcompass.llm.vocabularies import (
    END_OF_DOCUMENT,
    PIECE_VOCABULARY,
    WORD_TOKENIZER,
    get_tokenizer_path,
)
from cabcompass.llm.web_archive import archive_pages, restore_pages
from cabcompass.llm.words import WHITE_SPACE
from cabcompass.scratch import create_scratch_dir, stage
from cabcompass.sources.tables import read_table

URL_RULES = [
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
]


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return jaccard_join(read_texts(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed or blocked, and the matching rule from `URL_RULES`."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, spark.createDataFrame(URL_RULES, RULE_SCHEMA)).drop(
        "url"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return the pieces, with a checksum in place of the token ids."""
    pieces = pack_documents(
        read_texts(spark, data_dir), get_tokenizer_path(WORD_TOKENIZER), END_OF_DOCUMENT
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item."""
    return contamination_report(
        read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the base and learned quality rules."""
    doc_stats = stage(
        with_text_counts(read_texts(spark, data_dir).select("doc_id", "text")).drop(
            "text"
        ),
        "text-counts",
    )
    verdicts = apply_quality_rules(
        doc_stats, learn_quality_rules(doc_stats, read_table(spark, data_dir, "labels"))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return verdicts.select("doc_id", *count_cols, "base_failed", "kept", "rule")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages and return each document's word counts and a digest of its remaining words."""
    cleaned = remove_repeated_passages(
        read_texts(spark, data_dir).select("doc_id", "text")
    )
    normalized_text = trim(regexp_replace(coalesce("text", lit("")), WHITE_SPACE, " "))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license notices in each document."""
    return scan_licenses(read_texts(spark, data_dir)).select(
        "doc_id", "licenses", "restricted", "notices"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files and read back each page's record metadata."""
    archive_dir = create_scratch_dir(spark, "web-archive")
    archive_pages(read_texts(spark, data_dir, "pages"), archive_dir, datetime.now(UTC))
    size = length("payload").cast("bigint")
    digest = sha2("payload", 256)
    pages = restore_pages(
        spark,
        archive_dir,
        struct(size.alias("payload_bytes"), digest.alias("payload_digest")),
    )
    return pages.select("page_id", "content.*", "record_type", "refers_to")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The third of the documents marked `held_out` is excluded from training."""
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = read_texts(spark, data_dir).select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = fit_language_model(
        docs.filter(~col("held_out")), get_tokenizer_path(PIECE_VOCABULARY)
    )
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )
