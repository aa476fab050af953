"""Helpers for processing Arrow record batches inside a Spark task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def chunks(batches: Iterator[pa.RecordBatch], chunk_size: int) -> Iterator[pa.Table]:
    """Rebatch a partition into tables of at most ``chunk_size`` rows to bound memory use."""
    buffer: list[pa.RecordBatch] = []
    remaining = chunk_size
    for batch in batches:
        while batch.num_rows >= remaining:
            yield pa.Table.from_batches([*buffer, batch.slice(0, remaining)])
            batch = batch.slice(remaining)
            buffer = []
            remaining = chunk_size
        if batch.num_rows:
            buffer.append(batch)
            remaining -= batch.num_rows
    if buffer:
        yield pa.Table.from_batches(buffer)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Group consecutive rows by ``keys`` into ``(key, batches)`` pairs. Keys must be non-null."""

    def split_by_key(batch: pa.RecordBatch) -> Iterator[tuple[tuple, pa.RecordBatch]]:
        columns = [batch[name].to_numpy(zero_copy_only=False) for name in keys]
        key_changed = np.any([column[1:] != column[:-1] for column in columns], axis=0)
        for start, end in pairwise([0, *np.flatnonzero(key_changed) + 1, len(batch)]):
            yield tuple(column[start] for column in columns), batch[start:end]

    all_runs = (run for batch in batches if len(batch) for run in split_by_key(batch))
    return (
        (key, map(itemgetter(1), group))
        for key, group in groupby(all_runs, itemgetter(0))
    )


def _dense_ranks(ids: pa.Array) -> np.ndarray:
    if pa.types.is_struct(ids.type):
        ranks, *remaining_ranks = map(_dense_ranks, ids.flatten())
        for field_ranks in remaining_ranks:
            ranks = _dense_ranks(pa.array(ranks * len(ids) + field_ranks))
        return ranks
    encoded = ids.dictionary_encode(null_encoding="encode")
    order = pc.array_sort_indices(
        encoded.dictionary, null_placement="at_start"
    ).to_numpy()
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.arange(len(order))
    return ranks[encoded.indices.to_numpy()]


def encode_edge_endpoints(edges: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct node ids in Spark sort order, and src and dst as indices into them."""
    endpoints = pa.concat_arrays(edges["src"].chunks + edges["dst"].chunks)
    ranks = _dense_ranks(endpoints)
    index_by_rank = np.empty(ranks.max() + 1, np.int64)
    index_by_rank[ranks] = np.arange(len(endpoints))
    return (
        endpoints.take(index_by_rank),
        ranks[: edges.num_rows],
        ranks[edges.num_rows :],
    )


def find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Map each node to its component's smallest node, using union-find with pointer jumping."""
    parent = np.arange(n_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        roots_differ = parent[src] != parent[dst]
        src = parent[src[roots_differ]]
        dst = parent[dst[roots_differ]]
    return parent
