"""Exact substring deduplication: remove all repeated passages of a minimum length from a corpus.

Identical byte windows have the same anchor (:mod:`twinsift.llm.anchors`), so only text segments
that share an anchor need to be compared. Identical segments are shuffled once, weighted by their
count. Segments are partitioned into size-bounded buckets, the Burrows-Wheeler transforms of each
bucket's shards are merged (:mod:`twinsift.llm.bwt`), and a window is repeated if its interval has a
total weight of at least two.

If an anchor's distinct segments exceed one bucket (e.g. a line found on a third of all pages), they
are split recursively using longer anchors. Recursion stops at the latest when the anchor spans the
whole window.

Windows are compared byte by byte. Segments with the same anchor are deduplicated by 64-bit digest.
Word-level passages are found by running the same search over a 32-bit hash of each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinsift.limits import require_positive
from twinsift.llm.anchors import split_into_segments
from twinsift.llm.blocks import (
    BLOCK_BYTES,
    bounded_ranges,
    concatenated_ranges,
    flatten_bytes,
    lengths_to_offsets,
    run_starts,
    make_text_udf,
)
from twinsift.llm.bwt import interval_weights
from twinsift.llm.words import EncodedWords
from twinsift.operators.skew import lookup_join, ensure_parallelism
from twinsift.storage.scratch import materialize, materialize_and_count

# `holder` identifies a segment's source string: a document, or a segment being split recursively.
_DOC_KEY_FIELD = "holder struct<high: bigint, low: bigint>"
_SEGMENT_SCHEMA = (
    "start int, n_windows int, anchor bigint, digest bigint, weight bigint"
)
_CONTENT_KEYS = ["anchor", "digest"]

# Segments from the same range of 2**_LOCALITY_BITS bytes go to one task, which merges overlaps.
_LOCALITY_BITS = 16

_WORD_CODE_DTYPE = np.dtype("<u4")


@dataclass(frozen=True)
class SearchConfig:
    """Search settings. Only ``length``, the minimum passage length in bytes, affects the result.

    Each task holds one bucket of up to twice ``bucket_bytes`` in memory at a time, split across
    ``n_shards`` Burrows-Wheeler transforms.
    """

    length: int = 400
    bucket_bytes: int = 1 << 20
    n_shards: int = 2

    def __post_init__(self) -> None:
        require_positive(**vars(self))


def _pieces(strings: DataFrame, length: int, anchor_length: int) -> DataFrame:
    """Split each ``holder``'s ``data`` into segments and return only their metadata."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["data"]).to_numpy()
            for block in (
                batch[low:high] for low, high in bounded_ranges(sizes, BLOCK_BYTES)
            ):
                offsets, data = flatten_bytes(block["data"])
                segments, view = split_into_segments(
                    data, offsets, length, anchor_length
                ), memoryview(data)
                ends = segments.starts + segments.n_windows + length - 1
                bounds = zip(segments.starts.tolist(), ends.tolist())
                digests = (
                    xxhash.xxh3_64_intdigest(view[low:high]) for low, high in bounds
                )
                columns = {
                    "holder": block["holder"].take(segments.owners),
                    "start": (segments.starts - offsets[segments.owners]).astype(
                        np.int32
                    ),
                    "n_windows": segments.n_windows.astype(np.int32),
                    "anchor": segments.anchors,
                    "digest": np.fromiter(digests, np.uint64).view(np.int64),
                    "weight": block["weight"].take(segments.owners),
                }
                yield pa.record_batch(columns)

    return strings.filter(F.length("data") >= length).mapInArrow(
        split_batches, f"{_DOC_KEY_FIELD}, {_SEGMENT_SCHEMA}"
    )


def _filter_shared_anchors(segments: DataFrame) -> DataFrame:
    segments = materialize(segments, "pieces")
    shared_anchors = (
        segments.groupBy("anchor")
        .agg(F.sum("weight").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    return materialize(
        lookup_join(segments, shared_anchors, ["anchor"], "left_semi"), "shared-pieces"
    )


def _route_segments(segments: DataFrame, search: SearchConfig) -> DataFrame:
    """Deduplicate segments, keeping the first occurrence and summing the weights.

    Adds the partition key ``route`` and the skew flag ``is_crowded``. Each anchor is routed by the
    position of its first segment, unless it has enough data to get its own partition key.
    """
    position = F.struct("holder", "start", "n_windows")
    distinct = segments.groupBy(*_CONTENT_KEYS).agg(
        F.min(position).alias("first"), F.sum("weight")
    )
    distinct = materialize(
        distinct.toDF(*_CONTENT_KEYS, "first", "weight"), "distinct-pieces"
    )
    n_bytes = F.sum(F.col("first.n_windows") + search.length - 1)
    first_position = F.min("first")
    locality_key = F.xxhash64(
        first_position["holder"], F.shiftright(first_position["start"], _LOCALITY_BITS)
    )
    anchors = distinct.groupBy("anchor").agg(
        F.when(n_bytes * 16 > search.bucket_bytes, F.col("anchor")).otherwise(
            locality_key
        ),
        first_position["start"],
        (n_bytes > search.bucket_bytes) & (F.count("*") > 1),
    )
    anchors = anchors.toDF("anchor", "route", "home_start", "is_crowded")
    return (
        lookup_join(distinct, anchors, ["anchor"]).select("*", "first.*").drop("first")
    )


def _with_segment_bytes(
    segments: DataFrame, strings: DataFrame, length: int
) -> DataFrame:
    """Add each segment's ``data``. Only strings that contain one of the segments are shuffled."""
    segments_by_source = segments.groupBy("holder").agg(
        F.collect_list(F.struct("*")).alias("pieces")
    )
    segments_by_source, n_sources = materialize_and_count(
        segments_by_source, "wanted-pieces"
    )
    source_keys = segments_by_source.select("holder")
    sources = lookup_join(
        strings, source_keys, ["holder"], "left_semi", table_rows=n_sources
    )

    def extract_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_bytes = (
                pc.list_value_length(batch["pieces"]).to_numpy().astype(np.int64)
                * length
            )
            for block in (
                batch[low:high] for low, high in bounded_ranges(n_bytes, BLOCK_BYTES)
            ):
                rows = pa.RecordBatch.from_struct_array(block["pieces"].flatten())
                offsets, data = flatten_bytes(block["data"])
                string_starts = np.repeat(
                    offsets[:-1], pc.list_value_length(block["pieces"])
                )
                starts = string_starts + rows["start"].to_numpy()
                ends = starts + rows["n_windows"].to_numpy() + length - 1
                segment_bytes = [
                    data[low:high].tobytes() for low, high in zip(starts, ends)
                ]
                yield rows.append_column(
                    "data", pa.array(segment_bytes, block["data"].type)
                )

    schema = segments.withColumn("data", F.lit(b"")).schema
    return (
        sources.join(segments_by_source, "holder")
        .select("pieces", "data")
        .mapInArrow(extract_bytes, schema)
    )


def _iter_buckets(
    batches: Iterator[pa.RecordBatch], bucket_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup a stream of segments into buckets, keeping each anchor's segments together."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        group_starts = run_starts(rows["anchor"].to_numpy())
        sizes = np.add.reduceat(pc.binary_length(rows["data"]).to_numpy(), group_starts)
        *full_ranges, (pending_start, _) = bounded_ranges(sizes, bucket_bytes)
        yield from (
            rows[group_starts[low] : group_starts[high]] for low, high in full_ranges
        )
        pending = [rows[group_starts[pending_start] :]]
    yield from pending


def _repeated_in_bucket(bucket: pa.RecordBatch, search: SearchConfig) -> pa.RecordBatch:
    """Return each run of repeated windows within a segment as a range ``[low, high)``."""
    source_keys = np.stack([field.to_numpy() for field in bucket["holder"].flatten()])
    order = np.lexsort([bucket["start"].to_numpy(), *source_keys])
    segments = bucket.take(order)
    source_keys = source_keys[:, order]
    starts = segments["start"].to_numpy()
    n_windows = segments["n_windows"].to_numpy()

    # Merge contiguous segments into one string, appending only the non-overlapping bytes.
    is_contiguous = (source_keys[:, 1:] == source_keys[:, :-1]).all(axis=0) & (
        np.diff(starts) == n_windows[:-1]
    )
    overlaps = np.append(0, is_contiguous * (search.length - 1))
    offsets, data = flatten_bytes(segments["data"])
    n_new_bytes = np.diff(offsets) - overlaps
    merged = data[concatenated_ranges(offsets[:-1] + overlaps, n_new_bytes)]
    bounds = lengths_to_offsets(n_new_bytes)
    windows = concatenated_ranges(bounds[:-1] - overlaps, n_windows)
    weights = np.zeros(len(merged), np.int64)
    weights[windows] = np.repeat(segments["weight"].to_numpy(), n_windows)
    string_bounds = bounds[np.concatenate([[True], ~is_contiguous, [True]])]
    totals = interval_weights(
        merged, string_bounds, weights, search.length, search.n_shards
    )

    segment_ids = np.repeat(np.arange(len(segments)), n_windows)
    is_repeated = totals[windows] > 1
    run_bounds = np.append(run_starts(2 * segment_ids + is_repeated), len(segment_ids))
    runs = np.flatnonzero(is_repeated[run_bounds[:-1]])
    matched_ids = segment_ids[run_bounds[runs]]
    window_offsets = lengths_to_offsets(n_windows)[matched_ids]
    ranges = {
        "low": run_bounds[runs] - window_offsets,
        "high": run_bounds[runs + 1] - window_offsets,
    }
    return pa.record_batch(
        {name: segments[name].take(matched_ids) for name in _CONTENT_KEYS} | ranges
    )


def _find_repeats_in_segments(segments: DataFrame, search: SearchConfig) -> DataFrame:
    def search_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in _iter_buckets(batches, search.bucket_bytes):
            yield _repeated_in_bucket(bucket, search)

    # Pin the partition count: the cost per byte is far higher than Spark assumes when coalescing.
    n_partitions = int(segments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_keys = ["route", "home_start", *_CONTENT_KEYS]
    partitioned = (
        segments.repartition(n_partitions, "route")
        .dropDuplicates(sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    return partitioned.mapInArrow(
        search_buckets, "anchor bigint, digest bigint, low bigint, high bigint"
    )


def _find_repeated_windows(
    strings: DataFrame, search: SearchConfig, slack: int
) -> DataFrame:
    """Return the start offsets of repeated windows as ranges ``[low, high)`` per ``holder``.

    Anchors are ``slack`` bytes shorter than windows.
    """
    segments = _filter_shared_anchors(
        _pieces(strings, search.length, search.length - slack)
    )
    is_skewed = F.col("is_crowded") & F.lit(slack > 0)
    routed, n_skewed = materialize_and_count(
        _route_segments(segments, search), "routes", is_skewed
    )
    with_bytes = _with_segment_bytes(routed, strings, search.length)
    if n_skewed:
        with_bytes = materialize(with_bytes, "piece-bytes")
    ranges = _find_repeats_in_segments(with_bytes.filter(~is_skewed), search)
    if n_skewed:
        source_key = F.struct(
            F.col("anchor").alias("high"), F.col("digest").alias("low")
        )
        skewed = with_bytes.filter(is_skewed).select(
            source_key.alias("holder"), "weight", "data"
        )
        skewed_ranges = _find_repeated_windows(skewed, search, slack // 8)
        ranges = ranges.union(skewed_ranges.select("holder.*", "low", "high"))
    matches = lookup_join(
        segments, materialize(ranges, "repeated-ranges"), _CONTENT_KEYS
    )
    return matches.selectExpr("holder", "start + low AS low", "start + high AS high")


def _group_windows_by_document(
    df: DataFrame, data: Column, search: SearchConfig
) -> DataFrame:
    """Collect sorted ranges of repeated ``windows`` in ``data`` for each ``holder`` with any."""
    strings = df.select(
        "holder", F.lit(1).cast("bigint").alias("weight"), data.alias("data")
    )
    ranges = _find_repeated_windows(
        ensure_parallelism(strings, ["holder"]), search, search.length * 7 // 8
    )
    sorted_windows = F.sort_array(F.collect_set(F.struct("low", "high"))).alias(
        "windows"
    )
    return ranges.groupBy("holder").agg(sorted_windows)


def _encode_words(texts: pa.Array) -> pa.Array:
    """Encode each text as a byte string with one fixed-width code per word."""
    words = EncodedWords.of(texts)
    codes = words.keys().astype(_WORD_CODE_DTYPE)[words.codes]
    offsets = (words.offsets * _WORD_CODE_DTYPE.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(codes)]
    return pa.Array.from_buffers(pa.binary(), len(texts), buffers)


def _find_word_spans(df: DataFrame, search: SearchConfig, n_words: int) -> DataFrame:
    """Return each ``holder``'s maximal ``word_spans`` covered by repeated ``n_words``-grams."""
    width = _WORD_CODE_DTYPE.itemsize
    codes = make_text_udf(_encode_words, "binary")("row.text")
    repeats = _group_windows_by_document(
        df, codes, replace(search, length=n_words * width)
    )

    def to_word_span(windows: Column) -> Column:
        low, high = (F.ceil(windows[bound] / width) for bound in ("low", "high"))
        return F.struct(low.alias("start"), (high - 1 + n_words).alias("end"))

    # Drop ranges with no window aligned to a word code, since they cover no complete passage.
    runs = F.filter(
        F.transform("windows", to_word_span), lambda run: run.end - run.start >= n_words
    )
    repeats, runs = repeats.select("holder", runs.alias("runs")), F.col("runs")

    def is_gap_before(i: Column) -> Column:
        return F.coalesce(F.get(runs, i - 1).end < F.get(runs, i).start, F.lit(True))

    starts = F.filter(runs.start, lambda _, i: is_gap_before(i)).alias("start")
    ends = F.filter(runs.end, lambda _, i: is_gap_before(i + 1)).alias("end")
    return repeats.select("holder", F.arrays_zip(starts, ends).alias("word_spans"))


def _remove_spans(
    data: Column, windows: Column, length: int, whole_characters: bool
) -> Column:
    """Merge sorted window ranges into maximal ``spans`` and return them with the ``kept`` bytes."""
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    result_type = pa.struct({"spans": pa.list_(span_type), "kept": pa.binary()})

    def remove_from_text(
        text: bytes, lows: list[int] | None, highs: list[int] | None
    ) -> tuple:
        spans: list[tuple[int, int]] = []
        for low, high in zip(lows or (), highs or ()):
            start, end = spans.pop() if spans and low <= spans[-1][1] else (low, low)
            spans.append((start, max(end, high - 1 + length)))
        bounds = [0, *chain.from_iterable(spans), len(text)]
        parts = (text[low:high] for low, high in zip(bounds[::2], bounds[1::2]))
        if whole_characters and spans:
            parts = (part.decode(errors="ignore").encode() for part in parts)
        return spans, b"".join(parts)

    @F.arrow_udf("spans array<struct<start: bigint, end: bigint>>, kept binary")
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for columns in batches:
            for low, high in bounded_ranges(
                pc.binary_length(columns[0]).to_numpy(), BLOCK_BYTES
            ):
                column_values = (column[low:high].to_pylist() for column in columns)
                yield pa.array(map(remove_from_text, *column_values), result_type)

    return remove_spans_udf.asNondeterministic()(data, windows["low"], windows["high"])


def _with_span_removal(
    documents: DataFrame,
    search: SearchConfig,
    whole_characters: bool,
    passage_words: int | None = None,
) -> DataFrame:
    """Return each ``row`` with its ``cut`` result, plus ``word_spans`` given ``passage_words``."""
    doc_key = F.struct(
        F.xxhash64("doc_id").alias("high"), F.xxhash64("text").alias("low")
    )
    keyed_docs = documents.select(doc_key.alias("holder"), F.struct("*").alias("row"))
    data = F.coalesce("row.text", F.lit("")).cast("binary")
    repeats = _group_windows_by_document(keyed_docs, data, search)
    if passage_words is not None:
        # Join the two small tables first so the texts are shuffled only once.
        repeats = repeats.join(
            _find_word_spans(keyed_docs, search, passage_words), "holder", "full"
        )
    removal_result = _remove_spans(
        data, F.col("windows"), search.length, whole_characters
    )
    return keyed_docs.join(repeats, "holder", "left").withColumn("cut", removal_result)


def find_repeats(
    documents: DataFrame,
    search: SearchConfig = SearchConfig(),
    passage_words: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_removed``, removed ``spans`` and ``kept`` bytes per row.

    A UTF-8 byte of ``text`` is removed if it falls in a window of ``search.length`` bytes that also
    occurs at another position, in the same text or a different one. All occurrences are removed,
    matches never cross text boundaries, and matching uses the original input. Spans are maximal,
    sorted and end-exclusive.

    If ``passage_words`` is set, a ``word_spans`` column is appended. It holds the zero-based word
    ranges covered by repeated sequences of that many words, regardless of their byte length or the
    whitespace between them. These spans are informational and do not affect what is removed.

    Null text is treated as empty. Each row is a separate text even if its id is null or duplicated,
    so duplicate rows count as repeats of each other. Other columns are ignored, and empty input
    returns no rows.
    """
    if passage_words is not None:
        require_positive(passage_words=passage_words)
    texts = documents.select("doc_id", "text")
    results = _with_span_removal(
        texts, search, whole_characters=False, passage_words=passage_words
    )
    n_bytes = F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("bigint")
    n_removed = (n_bytes - F.length("cut.kept")).alias("n_removed")
    columns = ["row.doc_id", n_bytes.alias("n_bytes"), n_removed, "cut.*"]
    if passage_words is not None:
        columns.append(F.coalesce("word_spans", F.array()).alias("word_spans"))
    return results.select(*columns)


def remove_repeats(
    documents: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` from ``text``, keeping all rows and columns.

    Characters partially covered by a span are removed entirely. Null text stays null.
    """
    deduplicated_text = F.when(
        F.col("row.text").isNotNull(), F.col("cut.kept").cast("string")
    )
    results = _with_span_removal(documents, search, whole_characters=True)
    return results.select(
        F.col("row").withField("text", deduplicated_text).alias("row")
    ).select("row.*")
