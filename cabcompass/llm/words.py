"""Split a batch of texts into words and hash their word n-grams."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cabcompass.llm.arrays import sizes_to_offsets, concat_ranges, mix64

# Word separator patterns: ASCII whitespace, non-letters, and non-alphanumeric characters.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
NOT_LETTERS = r"[^\p{L}\p{M}]+"
NOT_LETTERS_OR_DIGITS = r"[^\p{L}\p{M}\p{N}]+"

# Odd multipliers for two independent polynomial hashes modulo 2 ** 64.
_HASH_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, dtype=np.uint64))


@dataclass(frozen=True)
class Shingles:
    """Hashed word n-grams for a batch of texts, in text order. Text `i` spans `offsets[i]` to `offsets[i + 1]`."""

    hashes: np.ndarray
    offsets: np.ndarray

    def of(self, text_index: int) -> np.ndarray:
        return self.hashes[self.offsets[text_index] : self.offsets[text_index + 1]]


@dataclass(frozen=True)
class Words:
    """Texts dictionary-encoded against a shared vocabulary, so expensive steps run once per distinct word.

    Text `i` consists of `codes[offsets[i] : offsets[i + 1]]`. A null text has no words.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace without normalizing the words."""
        return cls._from_lists(pc.ascii_split_whitespace(texts.fill_null("")))

    @classmethod
    def _from_lists(cls, word_lists: pa.ListArray) -> "Words":
        words = word_lists.flatten()
        offsets = sizes_to_offsets(word_lists.value_lengths().to_numpy())
        non_empty = pc.binary_length(words).to_numpy() > 0
        if not non_empty.all():
            words = words.filter(non_empty)
            offsets = sizes_to_offsets(non_empty)[offsets]
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def folded(self, separator: str) -> "Words":
        """Lowercase the words and split them further on the `separator` regex."""
        parts = self._from_lists(
            pc.split_pattern_regex(pc.utf8_lower(self.vocabulary), separator)
        )
        return Words(
            parts.vocabulary, *self.expand(parts.codes, np.diff(parts.offsets))
        )

    def expand(
        self, values: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map each word to its list of values, given in vocabulary order. Return flat values and new text offsets."""
        output_sizes = sizes[self.codes]
        return (
            values[concat_ranges(sizes_to_offsets(sizes)[self.codes], output_sizes)],
            sizes_to_offsets(output_sizes)[self.offsets],
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def _hashes(self) -> np.ndarray:
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.codes]

    def run_hashes(
        self, starts: np.ndarray, lengths: np.ndarray | int, hash_index: int = 0
    ) -> np.ndarray:
        """Compute 64-bit rolling hashes of the n-grams at `starts`. They depend only on the words, not the batch."""
        base = _HASH_BASES[hash_index]
        count = len(self.codes)
        prefix_sums = np.zeros(count + 1, dtype=np.uint64)
        np.cumsum(self._hashes * _powers(base, count), out=prefix_sums[1:])
        return mix64(
            (prefix_sums[starts + lengths] - prefix_sums[starts])
            * _powers(pow(base, -1, 1 << 64), count)[starts]
        )

    def shingles(self, size: int, keep_short: bool = False) -> Shingles:
        """Hash all n-grams of `size` words. With `keep_short`, a shorter text with any words yields one shingle."""
        counts = np.maximum(self.counts - size + 1, (self.counts > 0) & keep_short)
        lengths = np.repeat(np.minimum(self.counts, size), counts)
        return Shingles(
            self.run_hashes(concat_ranges(self.offsets[:-1], counts), lengths),
            sizes_to_offsets(counts),
        )
