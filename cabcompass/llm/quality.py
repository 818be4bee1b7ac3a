"""Document quality filtering with two base rules and a learned decision list, using only DataFrame operations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, when, xxhash64

from cabcompass.llm.decision_lists import DecisionList, learn_decision_list
from cabcompass.llm.text_statistics import COUNT_COLUMNS, text_ratios

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def _fails_base_rules() -> Column:
    n_words = col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def learn_quality_rules(doc_stats: DataFrame, labels: DataFrame) -> DecisionList:
    """Learn rules that reject documents with `quality` 0 from all labelled documents that pass the base rules.

    `doc_stats` is the output of `with_text_counts`, and `labels` has `doc_id` and `quality`. Labels with a
    null in either column are ignored. If a document has multiple labels, the lowest is used.
    """
    min_labels = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    examples = (
        doc_stats.select("doc_id", *COUNT_COLUMNS)
        .filter(~_fails_base_rules())
        .join(min_labels, "doc_id")
    )
    return learn_decision_list(
        examples, text_ratios(), col("quality") == 0, pmod(xxhash64("doc_id"), 3) == 0
    )


def apply_quality_rules(doc_stats: DataFrame, rules: DecisionList) -> DataFrame:
    """Add `base_failed`, the learned `rule` that rejects the document (null if none), and the `kept` flag.

    A document fails the base rules if it has fewer than 50 words, which includes null and empty texts,
    or if more than half of its words are in repeated trigrams. Rows are evaluated independently. Input
    columns are preserved unless an output column has the same name.
    """
    failed = _fails_base_rules()
    rule = rules.first_match(text_ratios())
    return doc_stats.withColumns(
        {
            "base_failed": failed,
            "rule": when(~failed, rule),
            "kept": ~failed & rule.isNull(),
        }
    )
