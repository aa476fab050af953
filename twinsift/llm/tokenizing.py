"""Encode blocks of texts as token ids with the ``tokenizers`` library."""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from twinsift.llm.blocks import list_array, lengths_to_offsets, text_blocks
from twinsift.llm.words import WordCache, EncodedWords

# The library needs on the order of a hundred bytes of memory per input byte in a batch.
_LIBRARY_BATCH_BYTES = 8 << 10

_SENTENCE_WORDS = 50

# A word can be encoded separately from its trailing punctuation if its last letter is in Latin-1.
# Some other letters, such as the dotted capital I, are normalized to end in a combining mark.
_CLAUSE_END_PATTERN = r"([A-Za-zÀ-ÖØ-öø-ÿ])([.,!?:;]+)$"

_PROBE_TEXT = " Two  words,\tdon't\nÉté. 12 ΟΔΟΣ! a ́b x-y\r\n"


def _gather_ids_per_text(
    words: EncodedWords, ids_by_code: pa.ListArray
) -> pa.ListArray:
    ids_per_word = ids_by_code.take(words.codes)
    return list_array(
        ids_per_word.offsets.to_numpy()[words.offsets], ids_per_word.values
    )


class BlockTokenizer:
    """A tokenizer loaded from a file and applied without truncation, padding or special tokens.

    Use ``by_words`` with tokenizers that drop whitespace and split letters from punctuation. For
    these, a text's ids are the concatenated ids of its words, so each distinct word is encoded only
    once. This is several times faster and uses little memory on very long texts.
    """

    def __init__(self, path: str, by_words: bool = False) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = WordCache(self._new_words) if by_words else None
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ()
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [idx for token, idx in vocabulary.items() if token.endswith(suffix)]
        ] = True
        probe = pa.array([_PROBE_TEXT])
        if not self.encode(probe).equals(self._by_library(probe)):
            raise ValueError(f"{path} cannot be applied word by word")

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts must not be null."""
        if self._cache is None:
            return self._by_library(texts)
        words = EncodedWords.of(texts)
        parts = EncodedWords.of(
            pc.replace_substring_regex(words.distinct, _CLAUSE_END_PATTERN, r"\1 \2")
        )
        return _gather_ids_per_text(
            words, _gather_ids_per_text(parts, self._cache.get(parts.distinct))
        )

    def _new_words(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each uncached word.

        The library encodes a word twice as fast within a sentence as on its own, so alphabetic
        words are joined into sentences and the ids are split at end-of-word tokens. Falls back to
        encoding words individually if the number of such tokens differs from the word count.
        """
        is_alpha = (
            pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
            & self._ends_word.any()
        )
        alpha_words = words.filter(is_alpha)
        sentences = list_array(
            [*range(0, len(alpha_words), _SENTENCE_WORDS), len(alpha_words)],
            alpha_words,
        )
        ids = self._by_library(pc.binary_join(sentences, " ")).flatten()
        word_ends = np.flatnonzero(self._ends_word[ids.to_numpy()]) + 1
        if len(word_ends) != len(alpha_words):
            return self._by_library(words)
        id_arrays = [
            list_array(np.append(0, word_ends), ids),
            self._by_library(words.filter(~is_alpha)),
        ]
        return pa.concat_arrays(id_arrays).take(
            np.argsort(np.argsort(~is_alpha, kind="stable"))
        )

    def _by_library(self, texts: pa.Array) -> pa.ListArray:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        id_arrays = [pa.array([], pa.list_(pa.int32()))]
        for block in text_blocks(texts, _LIBRARY_BATCH_BYTES):
            encodings = self._tokenizer.encode_batch_fast(
                block.to_pylist(), add_special_tokens=False
            )
            ids_per_text = [encoding.ids for encoding in encodings]
            ids = np.fromiter(chain.from_iterable(ids_per_text), np.int32)
            id_arrays.append(
                list_array(lengths_to_offsets([*map(len, ids_per_text)]), ids)
            )
        return pa.concat_arrays(id_arrays)
