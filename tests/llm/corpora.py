"""Builders for small test corpora. All texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

DOC_SCHEMA = "doc_id bigint, text string"


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzéß"
) -> list[str]:
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    ]


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(random_words(rng, num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        [words[index]] = random_words(rng, 1)
    return " ".join(words)


def word_ngrams(words: list[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def documents(
    spark: SparkSession, texts: list[str | None], partitions: int = 3
) -> DataFrame:
    return make_df(spark, DOC_SCHEMA, enumerate(texts)).repartition(partitions)


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns with the given names, plus one whose name needs quoting."""
    return df.select("*", *(lit("mine").alias(name) for name in (*names, "odd.name")))
