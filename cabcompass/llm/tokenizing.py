"""Encode full texts as token ids using a tokenizer file from the `tokenizers` library."""

from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cabcompass.llm.arrays import sizes_to_offsets, slice_by_size
from cabcompass.llm.memo import WordCache
from cabcompass.llm.words import Words

_PROBE_TEXT = " One, two\tthree's \n\n4.5  six\r\n\x0b\x0cseven "
_BYTES_PER_CALL = 1 << 12
# A rare word used as a delimiter, so that many words can be encoded as a single text.
_SEPARATOR = "\x01"


class TextEncoder:
    """Encodes texts as token ids without special tokens. Broadcast it so that each worker loads it only once.

    If the tokenizer discards whitespace, a text's ids are the concatenation of its words' ids, and
    each distinct word is encoded only once.
    """

    def __init__(self, tokenizer_file: str):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self.vocabulary_size = Tokenizer.from_str(self._definition).get_vocab_size()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _memo(self) -> WordCache | None:
        text_ids = self._ids(pa.array([_PROBE_TEXT]))
        word_ids = self._ids(pa.array(_PROBE_TEXT.split()))
        return (
            WordCache(self._word_ids)
            if text_ids.flatten() == word_ids.flatten()
            else None
        )

    def _ids(self, texts: pa.Array) -> pa.ListArray:
        ids = []
        for batch_slice in slice_by_size(
            pc.binary_length(texts).to_numpy(), _BYTES_PER_CALL
        ):
            encodings = self._tokenizer.encode_batch_fast(
                texts[batch_slice].to_pylist(), add_special_tokens=False
            )
            ids += [encoding.ids for encoding in encodings]
        offsets = sizes_to_offsets(np.fromiter(map(len, ids), np.int64, len(ids)))
        return pa.ListArray.from_arrays(
            offsets, np.fromiter(chain.from_iterable(ids), np.int32, offsets[-1])
        )

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        """Like `_ids`, but reduce per-call overhead by joining words whenever the ids can be split back by word."""
        separator_ids = self._ids(pa.array([_SEPARATOR])).flatten().to_numpy()
        parts = [self._ids(words[:0])]
        for batch_slice in slice_by_size(
            pc.binary_length(words).to_numpy(), _BYTES_PER_CALL
        ):
            text = f" {_SEPARATOR} ".join(
                words[batch_slice].to_numpy(zero_copy_only=False)
            )
            ids = np.array(
                self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                    0
                ].ids,
                np.int32,
            )
            splits = (
                np.flatnonzero(ids == separator_ids[0])
                if len(separator_ids) == 1
                else []
            )
            if len(splits) and len(splits) == len(words[batch_slice]) - 1:
                offsets = np.concatenate(
                    [[0], splits - np.arange(len(splits)), [len(ids) - len(splits)]]
                )
                parts.append(pa.ListArray.from_arrays(offsets, np.delete(ids, splits)))
            else:
                parts.append(self._ids(words[batch_slice]))
        return pa.concat_arrays(parts)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each text's offsets into it. A null text has no tokens."""
        if self._memo is None:
            id_lists = self._ids(texts.fill_null(""))
            return id_lists.flatten().to_numpy(), id_lists.offsets.to_numpy()
        words = Words.of(texts)
        id_lists = self._memo(words.vocabulary)
        return words.expand(
            id_lists.flatten().to_numpy(), id_lists.value_lengths().to_numpy()
        )
