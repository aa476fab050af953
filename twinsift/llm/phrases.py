"""Count frequent phrases exactly in two passes: candidate generation by hash, then verification.

The first pass hashes every phrase, and each hash partition merges its per-task counts into a
Misra-Gries summary (:mod:`twinsift.llm.misra_gries`) large enough to retain every frequent key.
The second pass counts phrases by their text, but only those with a candidate key. Hash collisions
can only add candidates, so the result does not depend on the hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twinsift.functions.batches import chunks, iter_sorted_groups
from twinsift.limits import require_positive
from twinsift.llm.blocks import (
    flatten_bytes,
    flatten_lists,
    list_array,
    row_blocks,
    run_starts,
)
from twinsift.llm.misra_gries import Summary, merge_stream
from twinsift.llm.sharing import broadcast_value
from twinsift.llm.words import EncodedWords, mix_hashes
from twinsift.operators.skew import ensure_parallelism
from twinsift.storage.scratch import materialize_and_count

# Clause delimiters. A phrase never spans one of these characters.
CLAUSE_BREAKS = b".,;:!?\n\v\f\r"

# A key is a hash partition id followed by this many additional bits of the hash.
_TAG_BITS = 32

# Sentinel key for each label's total word count, reported as the count of the empty phrase.
_TOTAL_KEY = -1

# Summary capacity is this multiple of total count / threshold, which keeps false positives low.
_CAPACITY_MARGIN = 2

_BLOCK_BYTES = 4 << 20
_CHUNK_KEYS = 1 << 22
_KEYS_PER_FILTER_WORD = 4


class _Clauses(NamedTuple):
    """A block's ``words`` grouped by clause, with the index of each word's label in ``labels``."""

    words: EncodedWords
    labels: pa.Array
    label_codes: np.ndarray

    @classmethod
    def of(cls, labels: pa.Array, texts: pa.Array) -> _Clauses:
        offsets, data = flatten_bytes(pc.ascii_lower(texts))
        breaks = np.flatnonzero(np.isin(np.arange(256), list(CLAUSE_BREAKS))[data])
        cleaned = data.copy()
        bounds = np.sort(np.concatenate([offsets, breaks]))
        cleaned[breaks] = ord(" ")
        buffers = pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(cleaned)
        words = EncodedWords.of(pa.StringArray.from_buffers(len(bounds) - 1, *buffers))
        encoded = labels.dictionary_encode()
        row_idx = np.repeat(
            np.searchsorted(offsets[1:-1], bounds[:-1], "right"), words.lengths
        )
        return cls(words, encoded.dictionary, encoded.indices.to_numpy()[row_idx])

    def keys(
        self, max_words: int, n_partitions: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start positions and keys of all n-grams, for n from 1 to ``max_words``."""
        words = self.words
        seeds = np.fromiter(
            map(xxhash.xxh64_intdigest, self.labels.to_pylist()), np.uint64
        )
        word_hashes = words.keys().view(np.uint64)[words.codes]
        hashes = seeds[self.label_codes]
        n_remaining = np.repeat(words.offsets[1:], words.lengths) - np.arange(
            len(hashes)
        )
        for shift in range(max_words):
            next_hashes = word_hashes[shift:]
            hashes = mix_hashes(hashes[: len(next_hashes)] + next_hashes)
            starts = np.flatnonzero(n_remaining > shift)
            phrase_hashes = hashes[starts]
            partitions = (phrase_hashes >> _TAG_BITS) * n_partitions >> 64 - _TAG_BITS
            yield starts, (
                partitions << _TAG_BITS | phrase_hashes & (1 << _TAG_BITS) - 1
            ).view(np.int64)

    def count(self, starts: np.ndarray, keys: np.ndarray, n_words: int) -> pa.Table:
        """Return the count ``n`` per ``label`` and ``phrase`` for the phrases at ``starts``."""
        codes = {f"word_{i}": self.words.codes[starts + i] for i in range(n_words)}
        ngrams = pa.table({"key": keys, "label": self.label_codes[starts], **codes})
        counts = ngrams.group_by(ngrams.column_names, use_threads=False).aggregate(
            [([], "count_all")]
        )
        words = [self.words.distinct.take(counts[name]) for name in codes]
        columns = {
            "key": counts["key"],
            "label": self.labels.take(counts["label"]),
            "phrase": pc.binary_join_element_wise(
                *words or [pa.repeat("", len(counts))], " "
            ),
            "n": counts["count_all"],
        }
        return pa.table(columns)


def _clause_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Clauses]:
    return (
        _Clauses.of(rows["label"], texts)
        for rows, texts in row_blocks(batches, _BLOCK_BYTES)
    )


def _task_summaries(texts: DataFrame, max_words: int, n_partitions: int) -> DataFrame:
    """Return an exact summary per ``partition`` for each bounded chunk of a task's phrases."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_keys = (
            block.keys(max_words, n_partitions) for block in _clause_blocks(batches)
        )
        key_batches = (
            pa.record_batch({"key": keys})
            for _, keys in chain.from_iterable(block_keys)
        )
        for chunk in chunks(key_batches, _CHUNK_KEYS):
            keys, counts = np.unique(chunk["key"].to_numpy(), return_counts=True)
            partition_starts = run_starts(keys >> _TAG_BITS)
            offsets = np.append(partition_starts, len(keys))
            columns = {
                "partition": keys[partition_starts] >> _TAG_BITS,
                "mass": np.add.reduceat(counts, partition_starts),
                "tags": list_array(offsets, keys.astype(np.int32)),
                "counts": list_array(offsets, counts.astype(np.int32)),
            }
            yield pa.record_batch(columns)

    schema = "partition bigint, mass bigint, tags array<int>, counts array<int>"
    return texts.mapInArrow(summarise, schema)


def _frequent_key_candidates(summaries: DataFrame, min_count: int) -> DataFrame:
    """Merge each partition's summaries and return every ``key`` that may be frequent."""

    def unpack_summaries(rows: pa.RecordBatch) -> Iterator[Summary]:
        (offsets, tags), (_, counts) = flatten_lists(rows["tags"]), flatten_lists(
            rows["counts"]
        )
        return (
            Summary(tags[low:high], counts[low:high]) for low, high in pairwise(offsets)
        )

    def merge_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (partition, total_count), group in iter_sorted_groups(
            batches, ["partition", "mass"]
        ):
            capacity = _CAPACITY_MARGIN * int(total_count) // min_count + 1
            merged = merge_stream(
                chain.from_iterable(map(unpack_summaries, group)), capacity
            )
            tags = merged.candidates(min_count).view(np.uint32)
            yield pa.record_batch({"key": partition << _TAG_BITS | tags})

    with_totals = summaries.withColumn(
        "mass", F.sum("mass").over(Window.partitionBy("partition"))
    )
    return with_totals.sortWithinPartitions("partition").mapInArrow(
        merge_summaries, "key bigint"
    )


class _BloomFilter(NamedTuple):
    """A blocked Bloom filter that sets two bits per key within one of its 64-bit ``words``."""

    words: np.ndarray

    @classmethod
    def of(cls, keys: DataFrame, n_words: int) -> _BloomFilter:
        mask_expr = (
            "bit_or(shiftleft(1L, int(key & 63)) | shiftleft(1L, int(key >> 6 & 63)))"
        )
        word_masks = (
            keys.groupBy(F.expr(f"(key >> 12) % {n_words}"))
            .agg(F.expr(mask_expr))
            .toArrow()
        )
        words = np.zeros(n_words, np.int64)
        words[word_masks[0].to_numpy()] = word_masks[1].to_numpy()
        return cls(words)

    def passes(self, keys: np.ndarray) -> np.ndarray:
        masks = 1 << (keys & 63) | 1 << (keys >> 6 & 63)
        return self.words[(keys >> 12) % len(self.words)] & masks == masks


def frequent_phrases(
    texts: DataFrame,
    min_count: int,
    max_words: int,
    partition_bytes: int = 8 << 20,
    filter_bytes: int = 64 << 20,
) -> DataFrame:
    """Return the count ``n`` of each ``phrase`` occurring at least ``min_count`` times in a ``label``.

    Texts are ASCII-lowercased and tokenised on spaces and tabs. A phrase is up to ``max_words``
    consecutive words within a clause, joined by spaces; overlapping occurrences count. The empty
    phrase holds its label's total word count, even if that is below ``min_count``. Labels must not
    be null; a null text is treated as empty.

    The two size parameters do not affect the result. There is one hash partition per
    ``partition_bytes`` of text, which bounds the summary size. A Bloom filter of at most
    ``filter_bytes`` drops non-candidate phrases before the shuffle, and a semi-join with the
    candidate keys removes its false positives.
    """
    require_positive(
        min_count=min_count, max_words=max_words, partition_bytes=partition_bytes
    )
    spark = texts.sparkSession
    texts = texts.select("label", "text")
    n_partitions = (
        1
        + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // partition_bytes
    )
    texts = ensure_parallelism(texts, ["text"])
    summaries = _task_summaries(texts, max_words, n_partitions)
    candidates, n_candidates = materialize_and_count(
        _frequent_key_candidates(summaries, min_count), "survivors"
    )
    n_filter_words = max(
        1, min(n_candidates // _KEYS_PER_FILTER_WORD, filter_bytes // 8)
    )
    bloom_filter_bc = broadcast_value(
        spark, _BloomFilter.of(candidates, n_filter_words)
    )

    def count_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _clause_blocks(batches):
            positions = np.arange(len(block.label_codes))
            yield from block.count(
                positions, np.full_like(positions, _TOTAL_KEY), 0
            ).to_batches()
            for n_words, (starts, keys) in enumerate(
                block.keys(max_words, n_partitions), 1
            ):
                passes_filter = bloom_filter_bc.value.passes(keys)
                yield from block.count(
                    starts[passes_filter], keys[passes_filter], n_words
                ).to_batches()

    # Counts are pre-aggregated per block, so even the most common phrase is not a hot key.
    counts = texts.mapInArrow(
        count_phrases, "key bigint, label string, phrase string, n bigint"
    )
    counted_keys = candidates.union(
        spark.range(_TOTAL_KEY, _TOTAL_KEY + 1, numPartitions=1)
    )
    return (
        counts.join(counted_keys, "key", "left_semi")
        .groupBy("key", "label", "phrase")
        .agg(F.sum("n").alias("n"))
        .filter((F.col("n") >= min_count) | (F.col("key") == _TOTAL_KEY))
        .drop("key")
    )
