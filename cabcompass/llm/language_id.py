"""Language identification with one unigram model of subword pieces per language.

The vocabulary is fixed and shared; only the piece probabilities are learned. A word's probability
is the sum over all its segmentations, as in Kudo, "Subword Regularization" (2018). Pieces never
cross word boundaries, so a text's probability is the product of its word probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from cabcompass.functions.missing import named
from cabcompass.llm.arrays import parent_indices, slice_by_size
from cabcompass.llm.corpus import Columns, map_chunks, with_text_columns
from cabcompass.llm.memo import WordCache
from cabcompass.llm.segmentation import Lattice, PieceTrie
from cabcompass.llm.vocabularies import load_letter_pieces
from cabcompass.llm.words import NOT_LETTERS, Words
from cabcompass.scratch import Workspace

UNDETERMINED = "und"
# Bounds the size of the broadcast model, which takes eight bytes per (language, piece) pair.
MAX_LANGUAGES = 500
# Prior log odds that a text is in an unknown language, modelled as a uniform distribution over pieces.
_LOG_ODDS_OF_UNKNOWN = np.log(1e-3)
# Probability that a word comes from an arbitrary language, which keeps a short quotation from dominating
# the prediction. A long letter sequence, as in scripts without spaces, counts as several words.
_BORROWED_WORDS, _BYTES_PER_WORD = 0.01, 8
_LATTICE_CELLS = 1 << 18
_PREDICTION_SCHEMA = "lang_pred string, score double"


def _normalized_words(texts: pa.Array) -> Words:
    return Words.of(texts).folded(NOT_LETTERS)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models: `log_priors` by language and a `log_probabilities` matrix of pieces by languages."""

    languages: list[str]
    pieces: list[bytes]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    @cached_property
    def _trie(self) -> PieceTrie:
        return PieceTrie(self.pieces)

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._word_likelihoods)

    def _lattices(
        self, words: pa.Array, num_models: int
    ) -> Iterator[tuple[slice, Lattice]]:
        for word_slice in slice_by_size(
            pc.binary_length(words).to_numpy(), _LATTICE_CELLS // num_models
        ):
            yield word_slice, Lattice(self._trie, words[word_slice])

    def _word_likelihoods(self, words: pa.Array) -> pa.Array:
        """Return each word's log-likelihood under every language, with the unknown language last."""
        models = np.column_stack(
            [
                self.log_probabilities,
                np.full(len(self.pieces), -np.log(len(self.pieces))),
            ]
        )
        log_likelihoods = np.empty((len(words), models.shape[1]))
        for word_slice, lattice in self._lattices(words, models.shape[1]):
            log_likelihoods[word_slice] = lattice.log_likelihoods(
                models[lattice.pieces]
            )
        effective_word_counts = np.maximum(
            pc.binary_length(words).to_numpy()[:, None] / _BYTES_PER_WORD, 1
        )
        log_background = np.logaddexp.reduce(
            log_likelihoods, axis=1, keepdims=True
        ) - np.log(models.shape[1])
        log_in_language = log_likelihoods + np.log1p(
            -(_BORROWED_WORDS**effective_word_counts)
        )
        log_mixture = np.logaddexp(
            log_in_language,
            log_background + effective_word_counts * np.log(_BORROWED_WORDS),
        )
        return pa.FixedSizeListArray.from_arrays(log_mixture.ravel(), models.shape[1])

    def predict(self, texts: pa.Array) -> Columns:
        """Return each text's most probable language and its posterior probability."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        words = _normalized_words(texts)
        word_scores = (
            self._memo(words.vocabulary)
            .flatten()
            .to_numpy()
            .reshape(-1, len(self.languages) + 1)
        )
        text_indices = parent_indices(words.counts)
        text_scores = np.column_stack(
            [
                np.bincount(text_indices, column[words.codes], len(texts))
                for column in word_scores.T
            ]
        )
        log_joint = text_scores + [*self.log_priors, _LOG_ODDS_OF_UNKNOWN]
        known_log_joint = log_joint[:, :-1]
        posterior = np.exp(
            known_log_joint.max(axis=1) - np.logaddexp.reduce(log_joint, axis=1)
        )
        has_letter = (
            pc.match_substring_regex(texts, r"\p{L}")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        predicted_indices = np.where(
            has_letter, known_log_joint.argmax(axis=1), len(self.languages)
        )
        return (
            pa.array([*self.languages, UNDETERMINED]).take(predicted_indices),
            posterior * has_letter,
        )

    def expected_counts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Compute the expected count of each (piece, language) `cell` from labelled word counts (the E-step)."""
        expected = np.zeros(self.log_probabilities.size)
        for batch in batches:
            language_indices = batch["language"].to_numpy()
            word_counts = batch["times"].to_numpy()
            for word_slice, lattice in self._lattices(batch["word"], 1):
                word_indices = lattice.word_of_edge + word_slice.start
                cells = (
                    lattice.pieces * len(self.languages)
                    + language_indices[word_indices]
                )
                edge_probabilities = lattice.edge_probabilities(
                    self.log_probabilities.ravel()[cells]
                )
                np.add.at(
                    expected, cells, edge_probabilities * word_counts[word_indices]
                )
        cells = np.flatnonzero(expected)
        yield pa.record_batch({"cell": cells, "expected": expected[cells]})


def _count_words(labelled_docs: DataFrame, languages: list[str]) -> DataFrame:
    """Count occurrences (`times`) per `language` and `word`, where `language` is an index into `languages`."""

    def count_chunk_words(chunk: pa.RecordBatch) -> Columns:
        words = _normalized_words(chunk["text"])
        language_indices = np.repeat(
            pc.index_in(chunk["lang"], pa.array(languages)).to_numpy(), words.counts
        )
        pair_keys, counts = np.unique(
            words.codes.astype(np.int64) * len(languages) + language_indices,
            return_counts=True,
        )
        return (
            pair_keys % len(languages),
            words.vocabulary.take(pair_keys // len(languages)),
            counts,
        )

    partial_counts = map_chunks(
        labelled_docs, count_chunk_words, "language int, word string, times bigint"
    )
    return partial_counts.groupBy("language", "word").agg(F.sum("times").alias("times"))


def _run_em_step(
    model: LanguageModel, word_counts: DataFrame, smoothing: float
) -> LanguageModel:
    """Run one expectation-maximisation (EM) iteration and return the updated model."""
    broadcast_model = word_counts.sparkSession.sparkContext.broadcast(model)
    partial_counts = word_counts.mapInArrow(
        lambda batches: broadcast_model.value.expected_counts(batches),
        "cell bigint, expected double",
    )
    totals = (
        partial_counts.groupBy("cell")
        .agg(F.sum("expected").alias("expected"))
        .toArrow()
    )
    broadcast_model.destroy()
    counts = np.zeros(model.log_probabilities.shape)
    counts.flat[totals["cell"].to_numpy()] = totals["expected"].to_numpy()
    probabilities = (1 - smoothing) * counts / np.maximum(
        counts.sum(axis=0), 1
    ) + smoothing / len(model.pieces)
    return LanguageModel(
        model.languages, model.pieces, model.log_priors, np.log(probabilities)
    )


def fit_language_model(
    labelled_docs: DataFrame,
    vocabulary_file: str,
    num_iterations: int = 3,
    smoothing: float = 1e-3,
) -> LanguageModel:
    """Fit a model on rows with a non-null `lang` and at least one letter in `text`. Rows are not deduplicated.

    `vocabulary_file` is a SentencePiece model. The texts are tokenized once to count their words; each
    of the `num_iterations` EM iterations then runs over the distinct words. `smoothing` is the fraction
    of each language's probability mass that is distributed uniformly over the pieces.
    """
    labelled_docs = labelled_docs.select("lang", "text").filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    counts_by_language = dict(
        labelled_docs.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(counts_by_language) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    pieces = load_letter_pieces(vocabulary_file)
    doc_counts = np.array(list(counts_by_language.values()))
    log_uniform = np.full((len(pieces), len(counts_by_language)), -np.log(len(pieces)))
    model = LanguageModel(
        list(counts_by_language),
        pieces,
        np.log(doc_counts / doc_counts.sum()),
        log_uniform,
    )
    if counts_by_language:
        with Workspace(labelled_docs.sparkSession, "languages") as workspace:
            word_counts = workspace.stage(_count_words(labelled_docs, model.languages))
            for _ in range(num_iterations):
                model = _run_em_step(model, word_counts, smoothing)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the most probable language of each full text, and its posterior probability as `score`.

    Each row is classified independently, using only its text. A text that is null or has no letters gets
    `und` with score 0, as does every text if the model was trained on no rows. A text unlike any known
    language gets the closest one, with a score near 0. Ties go to the language that sorts first.
    Existing `lang_pred` and `score` columns are replaced; other columns pass through.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_columns(
        docs, lambda texts: broadcast_model.value.predict(texts), _PREDICTION_SCHEMA
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score: float = 0.65,
) -> DataFrame:
    """Return the unmodified rows classified as one of `languages` (default: any) with a score of at least `min_score`."""
    packed_docs = docs.select("text", struct(*map(named, docs.columns)).alias("row"))
    is_accepted = col("lang_pred").isin(
        model.languages if languages is None else languages
    ) & (col("score") >= min_score)
    return identify_languages(packed_docs, model).filter(is_accepted).select("row.*")
