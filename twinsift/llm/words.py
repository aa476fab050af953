"""Dictionary-encode the words in a block of texts so that each distinct word is processed once."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.llm.blocks import lengths_to_offsets, row_blocks

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Characters trimmed from both ends of a word when normalizing it to a term.
PUNCTUATION = string.punctuation + "¡¿«»‹›“”„‘’‚…–—、。，！？"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SPARK_HASH_SEED = 42


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective mixing function to 64-bit values."""
    product = hashes * _HASH_MULTIPLIER
    return product ^ (product >> np.uint64(29))


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words: text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        """Split non-null texts into words matching ``WORD_PATTERN`` and dictionary-encode them."""
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        words = cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            word_lists.offsets.to_numpy(),
        )
        return words.only(pc.not_equal(words.distinct, ""))

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets).astype(np.int64)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def only(self, dictionary_mask: pa.BooleanArray) -> EncodedWords:
        """Filter the words of each text by a boolean mask over ``distinct``."""
        word_mask = dictionary_mask.to_numpy(zero_copy_only=False)[self.codes]
        n_dropped_before = np.searchsorted(np.flatnonzero(~word_mask), self.offsets)
        return EncodedWords(
            self.distinct, self.codes[word_mask], self.offsets - n_dropped_before
        )

    def of_texts(self, text_mask: np.ndarray) -> EncodedWords:
        """Filter the texts by a boolean mask."""
        word_mask = np.repeat(text_mask, self.lengths)
        return EncodedWords(
            self.distinct,
            self.codes[word_mask],
            lengths_to_offsets(self.lengths[text_mask]),
        )

    def terms(self) -> EncodedWords:
        """Lowercase each word and trim surrounding punctuation, which may leave it empty."""
        encoded = pc.utf8_lower(
            pc.utf8_trim(self.distinct, PUNCTUATION)
        ).dictionary_encode()
        return EncodedWords(
            encoded.dictionary, encoded.indices.to_numpy()[self.codes], self.offsets
        )

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word ``values`` for each text."""
        return np.bincount(self.owners, values, len(self.offsets) - 1)

    def histograms(self, vocabulary: pa.Array) -> np.ndarray:
        """Count each vocabulary word per text, with a final bin for out-of-vocabulary words."""
        n_texts = len(self.offsets) - 1
        n_bins = len(vocabulary) + 1
        bins = pc.index_in(self.distinct, vocabulary).fill_null(n_bins - 1).to_numpy()
        flat_indices = self.owners * n_bins + bins[self.codes]
        return np.bincount(flat_indices, minlength=n_texts * n_bins).reshape(
            n_texts, n_bins
        )

    def keys(self) -> np.ndarray:
        """Hash each word in ``distinct``, matching Spark's ``xxhash64``."""
        word_bytes = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = map(xxhash.xxh64_intdigest, word_bytes, repeat(_SPARK_HASH_SEED))
        return np.fromiter(hashes, np.uint64, len(word_bytes)).view(np.int64)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and 64-bit hash of each sliding window of ``width`` words.

        A non-empty text with fewer than ``width`` words produces one window covering all of them.
        """
        text_indices = self.owners
        positions = np.arange(len(text_indices))
        # Pad with zeros between texts so that windows never cross a text boundary.
        padded_positions = positions + text_indices * width
        padded = np.zeros(len(text_indices) + len(self.offsets) * width, np.uint64)
        padded[padded_positions] = self.keys().view(np.uint64)[self.codes]
        hashes = np.zeros(len(padded) - width, np.uint64)
        for shift in range(width):
            hashes = mix_hashes(hashes + padded[shift : shift - width])
        last_starts = np.maximum(self.offsets[1:] - width, self.offsets[:-1])
        starts = np.flatnonzero(positions <= last_starts[text_indices])
        return starts, hashes[padded_positions[starts]]

    def once_per_text(self) -> EncodedWords:
        """Deduplicate the words within each text. Word order is not preserved."""
        packed_keys = np.sort(self.owners << 32 | self.codes)
        packed_keys = packed_keys[np.diff(packed_keys, prepend=-1) != 0]
        lengths = np.bincount(packed_keys >> 32, minlength=len(self.offsets) - 1)
        return EncodedWords(
            self.distinct, packed_keys & 0xFFFFFFFF, lengths_to_offsets(lengths)
        )

    def counts_by(self, labels: pa.Array) -> pa.RecordBatch:
        """Count the occurrences ``n`` of each ``word``, grouped by its text's ``label``."""
        encoded_labels = labels.dictionary_encode(null_encoding="encode")
        label_codes = encoded_labels.indices.to_numpy().astype(np.int64)
        packed_keys, counts = np.unique(
            label_codes[self.owners] << 32 | self.codes, return_counts=True
        )
        label = encoded_labels.dictionary.take(packed_keys >> 32)
        word = self.distinct.take(packed_keys & 0xFFFFFFFF)
        return pa.record_batch({"label": label, "word": word, "n": counts})


def count_words(df: DataFrame, split: Callable[[pa.Array], EncodedWords]) -> DataFrame:
    """Count the occurrences ``n`` of each ``word`` that ``split`` finds in ``text``, by ``label``.

    Counts are pre-aggregated per block and per task before the shuffle, so no word is a hot key.
    """

    def count_per_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, texts in row_blocks(batches):
            yield split(texts).counts_by(block["label"])

    partial_counts = df.select("label", "text").mapInArrow(
        count_per_block, "label string, word string, n bigint"
    )
    return partial_counts.groupBy("label", "word").agg(F.sum("n").alias("n"))


class WordCache:
    """Memoizes an expensive per-word function, up to ``max_bytes``.

    Entries are never evicted, since frequent words tend to appear early. As part of a broadcast
    value, the cache lives as long as the Python worker retains that value. Every lookup scans the
    whole cache, so callers should batch the words of about ``BLOCK_BYTES`` of text per call.
    """

    BLOCK_BYTES = 4 << 20

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 48 << 20
    ) -> None:
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._values: list[pa.Array] = []

    def get(self, words: pa.Array) -> pa.Array:
        """Return each word's value, computing it on a cache miss. ``words`` must be distinct."""
        query_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(query_indices >= 0)
        value_indices = np.full(len(words), -1)
        value_indices[query_indices[hits]] = hits
        misses = np.flatnonzero(value_indices < 0)
        value_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = words.take(misses)
        values = pa.concat_arrays([*self._values, self._compute(new_words)])
        if self._words.nbytes + new_words.nbytes + values.nbytes <= self._max_bytes:
            self._words, self._values = pa.concat_arrays([self._words, new_words]), [
                values
            ]
        return values.take(value_indices)
