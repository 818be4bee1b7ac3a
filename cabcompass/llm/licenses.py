"""Detect license notices at any position in a document."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, array_distinct, col, sort_array

from cabcompass.llm.containment import Candidate, ContainmentIndex
from cabcompass.llm.corpus import Columns, with_text_columns
from cabcompass.llm.license_templates import COMMON_LICENSES, LicenseTemplate
from cabcompass.llm.words import NOT_LETTERS_OR_DIGITS, Shingles, Words

# Enough for two rows per LSH band: legal phrases are common, so one shared shingle should not produce a candidate.
_NUM_HASHES = 1024
_NOTICES_SCHEMA = "notices array<struct<license string, restricted boolean, containment double, first_word int, n_words int>>"


class _Match(NamedTuple):
    """A template match spanning shingles `first` to `last`. `merit` is the matched minus the missing shingle count."""

    merit: int
    template: int
    containment: float
    first: int
    last: int


def _verify_candidate(
    index: ContainmentIndex, shingles: Shingles, candidate: Candidate, threshold: float
) -> list[_Match]:
    window = shingles.of(candidate.text)[candidate.start : candidate.end]
    distinct, first_indices = np.unique(window, return_index=True)
    matches = []
    for template in candidate.patterns.tolist():
        containment = index.containment(template, distinct)
        expected = index.sets[template]
        if containment >= threshold:
            matched = candidate.start + first_indices[np.isin(distinct, expected)]
            matches.append(
                _Match(
                    2 * len(matched) - len(expected),
                    template,
                    containment,
                    matched.min(),
                    matched.max(),
                )
            )
    return matches


def _suppress_overlapping_matches(matches: list[_Match], length: int) -> list[_Match]:
    """Drop a match if better ones cover at least half of its span, since related licenses share most of their text."""
    covered = np.zeros(length, dtype=bool)
    selected = []
    for match in sorted(
        matches,
        key=lambda match: (-match.merit, match.last - match.first, match.template),
    ):
        span = covered[match.first : match.last + 1]
        if span.mean() < 0.5:
            span[:] = True
            selected.append(match)
    return sorted(selected, key=lambda match: match.first)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = COMMON_LICENSES,
    threshold: float = 0.8,
    shingle_words: int = 3,
    miss_probability: float = 1e-6,
) -> DataFrame:
    """Add each text's `notices` ordered by position, its distinct `licenses`, and whether any is `restricted`.

    A notice is a window containing at least a `threshold` fraction of a template's shingles. Words are
    lowercased alphanumeric sequences; `first_word` and `n_words` are measured in these words. MinHash LSH
    over all overlapping windows finds candidate templates with a false negative rate of at most
    `miss_probability`, and exact containment verifies them. Ties for a passage go to the first template.

    Rows are scanned independently, without a shuffle. Null and empty texts have no notices. Input
    columns are preserved unless an output column has the same name.
    """

    def compute_shingles(texts: pa.Array) -> Shingles:
        return Words.of(texts).folded(NOT_LETTERS_OR_DIGITS).shingles(shingle_words)

    patterns = compute_shingles(
        pa.array([template.text for template in templates], pa.string())
    )
    if not np.diff(patterns.offsets).all():
        raise ValueError(f"every template needs at least {shingle_words} words")
    labels = [(template.license, template.restricted) for template in templates]
    index = docs.sparkSession.sparkContext.broadcast(
        ContainmentIndex(patterns, threshold, miss_probability, _NUM_HASHES)
    )

    def to_notice(match: _Match) -> tuple:
        return (
            *labels[match.template],
            match.containment,
            match.first,
            match.last - match.first + shingle_words,
        )

    def scan(texts: pa.Array) -> Columns:
        shingles = compute_shingles(texts)
        matches = [[] for _ in range(len(texts))]
        for candidate in index.value.candidates(shingles):
            matches[candidate.text] += _verify_candidate(
                index.value, shingles, candidate, threshold
            )
        selected = map(
            _suppress_overlapping_matches, matches, np.diff(shingles.offsets)
        )
        return (
            [[to_notice(match) for match in doc_matches] for doc_matches in selected],
        )

    return with_text_columns(
        docs.drop("licenses", "restricted"), scan, _NOTICES_SCHEMA
    ).withColumns(
        {
            "licenses": sort_array(array_distinct(col("notices")["license"])),
            "restricted": array_contains(col("notices")["restricted"], True),
        }
    )
