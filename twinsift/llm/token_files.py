"""Store a corpus's token ids as compact binary shards sorted by ascending ``doc_id``.

Each id is replaced by its corpus-wide frequency rank, so the 256 most frequent ids take one byte.
The ranks are encoded with :mod:`twinsift.llm.stream_vbyte`. Output directory layout::

    shards/start=<n>/*     multi-shard files, in one directory per range partition of the corpus;
                           <n> is the zero-padded number of ids before that partition
    ranks/                 Parquet: rank, token_id, n
    manifest/              Parquet, one row per file: file, n_bytes, start, first_doc_id

A shard contains whole documents and can be decoded independently. All numbers are little-endian::

    "TSV2" | uint32 document count | uint64 token count | uint64 global token offset |
    uint64 size in bytes, including the checksum |
    int64 doc_id ... | uint32 length ... | control bytes | data bytes |
    uint32 CRC-32 of all preceding bytes | one line feed

Each shard is written as a single value by Spark's text writer, which adds the line feed and the
``.txt`` extension. Shards therefore use Spark's output committer on any file system it supports.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinsift.limits import require_positive
from twinsift.llm import stream_vbyte
from twinsift.llm.blocks import (
    flatten_lists,
    list_array,
    lengths_to_offsets,
    row_blocks,
)
from twinsift.llm.scratch import sparing_disk
from twinsift.llm.sharing import broadcast_value
from twinsift.llm.tokenizing import BlockTokenizer
from twinsift.llm.tokens import ids_array, ids_type
from twinsift.llm.words import WordCache
from twinsift.storage import filesystem
from twinsift.storage.scratch import materialize

_MAGIC = b"TSV2"
_HEADER_FORMAT = "<4sIQQQ"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_START_FIELD_OFFSET = struct.calcsize("<4sIQ")
_CHECKSUM_BYTES = 4

_STAGED_SHARD_SCHEMA = (
    "offset bigint, n_ids bigint, ids binary, doc_ids array<bigint>, lengths array<bigint>, "
    "counts array<struct<token_id: int, n: bigint>>"
)

# Staged shards are multi-megabyte rows, so Parquet must check the row group size after every row.
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(16 << 20),
}


def _checksum(body: bytes | np.ndarray) -> bytes:
    return struct.pack("<I", zlib.crc32(body))


class Shard(NamedTuple):
    """The ids, lengths and concatenated token values of consecutive documents."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    values: np.ndarray

    def to_bytes(self, start: int = 0) -> bytes:
        """Serialize the shard at global token offset ``start``, without the trailing line feed."""
        index = self.doc_ids.astype("<i8"), self.lengths.astype("<u4")
        sections = *index, *stream_vbyte.encode(self.values)
        n_bytes = (
            _HEADER_BYTES
            + sum(section.nbytes for section in sections)
            + _CHECKSUM_BYTES
        )
        header = struct.pack(
            _HEADER_FORMAT, _MAGIC, len(self.doc_ids), len(self.values), start, n_bytes
        )
        body = b"".join([header, *sections])
        return body + _checksum(body)

    @classmethod
    def from_bytes(cls, content: bytes) -> Shard:
        """Deserialize :meth:`to_bytes` output. Raises ValueError on bad magic bytes or checksum."""
        body = np.frombuffer(content, np.uint8)[:-_CHECKSUM_BYTES]
        if not content.startswith(_MAGIC) or not content.endswith(_checksum(body)):
            raise ValueError("not an intact token shard")
        _, n_docs, n_values, *_ = struct.unpack_from(_HEADER_FORMAT, body)
        ends = np.cumsum(
            [8 * n_docs, 4 * n_docs, stream_vbyte.count_control_bytes(n_values)]
        )
        doc_ids, lengths, control, data = np.split(body[_HEADER_BYTES:], ends)
        values = stream_vbyte.decode(control, data, n_values)
        return cls(doc_ids.view("<i8"), lengths.view("<u4"), values)


def shards_in(content: bytes) -> Iterator[tuple[int, Shard]]:
    """Yield a file's (global token offset, shard) pairs. Raises ValueError on corrupt data."""
    offset = 0
    while offset < len(content):
        if len(content) - offset < _HEADER_BYTES:
            raise ValueError("not an intact token shard")
        *_, start, n_bytes = struct.unpack_from(_HEADER_FORMAT, content, offset)
        yield start, Shard.from_bytes(content[offset : offset + n_bytes])
        offset += n_bytes + 1


def _regroup_shards(shards: Iterable[Shard], shard_ids: int) -> Iterator[Shard]:
    """Regroup whole documents into shards, closing each once it reaches ``shard_ids`` values."""
    buffer: list[Shard] = []
    remaining = shard_ids
    for doc_ids, lengths, values in shards:
        while len(values) >= remaining:
            doc_ends = np.cumsum(lengths)
            n_docs = np.searchsorted(doc_ends, remaining) + 1
            n_values = doc_ends[n_docs - 1]
            buffer.append(Shard(doc_ids[:n_docs], lengths[:n_docs], values[:n_values]))
            yield Shard(*map(np.concatenate, zip(*buffer)))
            doc_ids = doc_ids[n_docs:]
            lengths = lengths[n_docs:]
            values = values[n_values:]
            buffer, remaining = [], shard_ids
        buffer.append(Shard(doc_ids, lengths, values))
        remaining -= len(values)
    if remaining < shard_ids:
        yield Shard(*map(np.concatenate, zip(*buffer)))


def _stage_shards(
    documents: DataFrame, tokenizer: BlockTokenizer, end_id: int, shard_ids: int
) -> DataFrame:
    """Stage shards as fixed-width ``ids`` with ``counts`` and ``offset`` in partition ``part``."""
    broadcast_tokenizer = broadcast_value(documents.sparkSession, tokenizer)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
        for block, texts in row_blocks(batches, WordCache.BLOCK_BYTES):
            offsets, ids = flatten_lists(broadcast_tokenizer.value.encode(texts))
            terminated_ids = np.insert(ids, offsets[1:], end_id)
            yield Shard(
                block["doc_id"].to_numpy().copy(), np.diff(offsets) + 1, terminated_ids
            )

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for doc_ids, lengths, ids in _regroup_shards(
            tokenize_batches(batches), shard_ids
        ):
            id_counts = np.bincount(ids)
            used_ids = np.flatnonzero(id_counts).astype(np.int32)
            counts = pa.StructArray.from_arrays(
                [used_ids, id_counts[used_ids]], ["token_id", "n"]
            )
            downcast_ids = ids.astype(
                np.min_scalar_type(used_ids[-1]).newbyteorder("<")
            )
            row = {
                "offset": [offset],
                "n_ids": [len(ids)],
                "ids": [downcast_ids.tobytes()],
            }
            for name, values in {
                "doc_ids": doc_ids,
                "lengths": lengths,
                "counts": counts,
            }.items():
                row[name] = list_array([0, len(values)], values)
            yield pa.record_batch(row)
            offset += len(ids)

    valid_docs = documents.select(F.col("doc_id").cast("bigint"), "text").dropna(
        subset="doc_id"
    )
    sorted_docs = valid_docs.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    staged = sorted_docs.mapInArrow(build_shards, _STAGED_SHARD_SCHEMA).withColumn(
        "part", F.spark_partition_id()
    )
    with sparing_disk(documents.sparkSession):
        return materialize(staged, "token-drafts", **_LARGE_ROW_WRITE_OPTIONS)


def _build_rank_table(staged: DataFrame) -> pa.Table:
    """Rank the used ids by descending frequency, then id. The vocabulary size bounds the result."""
    counts = (
        staged.select(F.inline("counts")).groupBy("token_id").agg(F.sum("n").alias("n"))
    )
    ranked = counts.toArrow().sort_by([("n", "descending"), ("token_id", "ascending")])
    return ranked.add_column(0, "rank", pa.array(range(len(ranked)), pa.int32()))


def _encode_shards_by_rank(staged: DataFrame, ids_by_rank: np.ndarray) -> DataFrame:
    """Rank-encode shards, keyed by partition ``start``. Collects only one total per partition."""
    totals = dict(staged.groupBy("part").sum("n_ids").collect())
    partition_starts = lengths_to_offsets(
        [totals.get(part, 0) for part in range(max(totals, default=0))]
    )
    ranks = np.zeros(ids_by_rank.max(initial=0) + 1, np.uint32)
    ranks[ids_by_rank] = np.arange(len(ids_by_rank))

    def encode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            start = partition_starts[row["part"].as_py()]
            offset = row["offset"].as_py()
            doc_ids, lengths = (
                row[name].values.to_numpy() for name in ("doc_ids", "lengths")
            )
            content = row["ids"].as_buffer()
            ids = np.frombuffer(content, f"<u{len(content) // lengths.sum()}")
            encoded = Shard(doc_ids, lengths, ranks.take(ids)).to_bytes(start + offset)
            columns = {
                "start": [f"{start:019d}"],
                "offset": [offset],
                "content": [encoded],
            }
            yield pa.record_batch(columns)

    rows = staged.select("part", "offset", "ids", "doc_ids", "lengths")
    shards = rows.mapInArrow(
        encode_shards, "start string, offset bigint, content binary"
    )
    return shards.sortWithinPartitions("start", "offset").drop("offset")


def _read_shard_files(spark: SparkSession, path: str) -> DataFrame:
    """Read shard files as ``file``, ``n_bytes`` and ``content`` (loaded only if selected)."""
    shards_dir = f"{filesystem.escape_glob(path)}/shards"
    files = spark.read.load(shards_dir, "binaryFile", recursiveFileLookup=True)
    relative_path = F.substring_index("path", "/", -2).alias("file")
    return files.select(relative_path, F.col("length").alias("n_bytes"), "content")


def _build_manifest(files: DataFrame) -> DataFrame:
    """Build the manifest from each file's first shard header, since Spark chooses file names."""

    def read_int64(offset: int) -> Column:
        hex_bytes = (
            F.hex(F.substring("content", offset + i, 1)) for i in range(8, 0, -1)
        )
        return F.conv(F.concat(*hex_bytes), 16, -10).cast("bigint")

    columns = {
        "start": read_int64(_START_FIELD_OFFSET),
        "first_doc_id": read_int64(_HEADER_BYTES),
    }
    return files.withColumns(columns).drop("content").hint("rebalance")


def _validate_manifest_files(files: DataFrame, manifest: DataFrame) -> None:
    """Check only file names and sizes against the manifest to catch lost or duplicate documents."""
    combined = files.select("file", "n_bytes").union(manifest.select("file", "n_bytes"))
    if (
        mismatch := combined.groupBy("file", "n_bytes")
        .count()
        .filter("count != 2")
        .first()
    ):
        raise ValueError(
            f"{mismatch.file} was lost, added or resized after the manifest was written"
        )


def write_tokens(
    documents: DataFrame,
    path: str,
    tokenizer: BlockTokenizer,
    end_id: int,
    shard_ids: int = 2 << 20,
    file_shards: int = 16,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id`` and write all ids to a new directory.

    A shard is closed after the document that brings it to ``shard_ids`` ids, and each file holds
    up to ``file_shards`` shards. There are at most ``spark.sql.shuffle.partitions`` partition
    directories.

    A null or empty text produces only ``end_id``. Rows with a duplicate ``doc_id`` are all written,
    ordered by text; rows with a null ``doc_id`` cannot be ordered and are dropped. Empty input
    produces a directory without shards. Other columns are ignored.
    """
    require_positive(shard_ids=shard_ids, file_shards=file_shards)
    spark = documents.sparkSession
    filesystem.require_absent(spark, path)
    staged = _stage_shards(documents, tokenizer, end_id, shard_ids)
    rank_table = _build_rank_table(staged)
    shards = _encode_shards_by_rank(staged, rank_table["token_id"].to_numpy())
    writer = shards.withColumn("content", F.col("content").cast("string")).write
    writer = writer.partitionBy("start").option("maxRecordsPerFile", file_shards)
    writer.text(f"{path}/shards", compression="none", lineSep="\n")
    spark.createDataFrame(rank_table).coalesce(1).write.parquet(f"{path}/ranks")
    # Write the manifest last: readers load it first, so partial output never looks complete.
    _build_manifest(_read_shard_files(spark, path)).write.parquet(f"{path}/manifest")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read ``n_bytes``, ``start`` (global token offset) and ``first_doc_id`` per shard ``file``."""
    return spark.read.parquet(f"{filesystem.escape_glob(path)}/manifest")


def read_tokens(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Read documents as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    Raises ValueError if the shard files do not exactly match the manifest.
    """
    manifest = read_manifest(spark, path)
    files = _read_shard_files(spark, path)
    _validate_manifest_files(files, manifest)
    rank_table = spark.read.parquet(f"{filesystem.escape_glob(path)}/ranks").toArrow()
    ids_by_rank = rank_table.sort_by("rank")["token_id"].to_numpy()

    def decode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        contents = (
            content.as_py() for batch in batches for content in batch["content"]
        )
        for start, (doc_ids, lengths, ranks) in chain.from_iterable(
            map(shards_in, contents)
        ):
            offsets = lengths_to_offsets(lengths)
            ids = ids_array(offsets, ids_by_rank.take(ranks), packed)
            columns = [doc_ids, start + offsets[:-1], np.diff(offsets), ids]
            yield pa.record_batch(columns, names=["doc_id", "start", "n_tokens", "ids"])

    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type(packed)}"
    return files.select("content").mapInArrow(decode_shards, schema)
