"""Approximate nearest neighbour search by inner product, using a hierarchical k-means tree.

The top of the tree is fitted on a bounded sample, and tasks repeatedly split oversized leaves, so
the tree scales with the table. Each vector is assigned to one leaf. Queries probe leaves in
best-bin-first order. The number of probes is calibrated by running a brute-force search for a
sample of queries and increasing the probe count until they reach the target recall.
Leaves are packed into shards and queries into blocks; a task processes one shard and one block.
"""

from __future__ import annotations

import logging
import math
import pickle
from collections.abc import Iterator
from itertools import count, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from twinsift.functions.batches import chunks
from twinsift.limits import require_positive
from twinsift.llm.blocks import (
    flatten_lists,
    list_array,
    lengths_to_offsets,
    run_starts,
)
from twinsift.llm.kmeans_tree import KMeansTree
from twinsift.llm.sampling import sample_by_key
from twinsift.llm.sharing import broadcast_value
from twinsift.llm.words import mix_hashes
from twinsift.operators.skew import lookup_join, ensure_parallelism
from twinsift.storage.scratch import materialize, materialize_and_count

log = logging.getLogger(__name__)

_MATCHES_SCHEMA = "query_id bigint, vec_id bigint, leaf int, score double"

# Maximum number of scores, and of (query, leaf, shard) routing entries, held in memory per task.
_SCORE_CELLS = 1 << 20
_ROUTE_CELLS = 1 << 16


class Calibration(NamedTuple):
    """The number of leaves to probe per query, and the resulting recall on the calibration set."""

    n_visits: int
    recall: float


def clean_vectors(df: DataFrame) -> DataFrame:
    """Drop invalid vectors and deduplicate by ``vec_id``, keeping the greatest ``embedding``.

    Ids are cast to integers and embeddings to doubles. A vector is invalid if it is null or zero,
    has no id, or contains a null or non-finite value. Other columns are ignored.
    """
    vectors = df.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    valid_vectors = vectors.where(
        is_finite & F.exists("embedding", lambda x: x != 0)
    ).dropna()
    return valid_vectors.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _embedding_matrix(rows: pa.Table | pa.RecordBatch, dim: int) -> np.ndarray:
    """Return the embeddings as a matrix, truncated or zero-padded to ``dim`` columns."""
    offsets, values = flatten_lists(rows["embedding"])
    lengths = np.diff(offsets)
    matrix = np.zeros((len(rows), lengths.max(initial=dim)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :dim]


def _query_masks_by_leaf(queries: pa.Table, leaves: np.ndarray) -> np.ndarray:
    """Return a mask of the queries that probe each leaf. ``leaves`` must be sorted ascending."""
    if "leaves" not in queries.column_names:
        return np.ones((len(leaves), len(queries)), bool)
    offsets, probed = flatten_lists(queries["leaves"])
    query_idx = np.repeat(np.arange(len(queries)), np.diff(offsets))
    is_local = np.isin(probed, leaves)
    masks = np.zeros((len(leaves), len(queries)), bool)
    masks[np.searchsorted(leaves, probed[is_local]), query_idx[is_local]] = True
    return masks


def _search_top_k(
    queries: pa.Table, rows: pa.Table, dim: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` rows from its ``leaves``, or from all if that column is absent.

    Matrix products only select candidates, with a margin for rounding error. Final scores are
    summed in a fixed order so that identical vectors tie regardless of where they are stored.
    """
    rows = rows.sort_by("leaf")
    vectors = _embedding_matrix(rows, dim)
    ids = rows["vec_id"].to_numpy()
    leaves = rows["leaf"].to_numpy()
    bounds = [*run_starts(leaves), len(rows)]
    rounding_margin = 4 * dim * np.finfo(float).eps * np.abs(vectors).max(axis=0)
    for block in chunks(queries.to_batches(), 1 + _SCORE_CELLS // len(rows)):
        query_vectors, query_ids = (
            _embedding_matrix(block, dim),
            block["query_id"].to_numpy(),
        )
        approx_scores = np.full((len(block), len(rows)), -np.inf)
        for mask, (low, high) in zip(
            _query_masks_by_leaf(block, leaves[bounds[:-1]]), pairwise(bounds)
        ):
            approx_scores[mask, low:high] = query_vectors[mask] @ vectors[low:high].T
        approx_scores[query_ids[:, None] == ids] = -np.inf
        kth = max(0, len(rows) - k)
        cutoff = (
            np.partition(approx_scores, kth, axis=1)[:, kth]
            - np.abs(query_vectors) @ rounding_margin
        )
        query_idx, row_idx = np.nonzero(
            (approx_scores >= cutoff[:, None]) & (approx_scores > -np.inf)
        )
        scores = sum(
            query_vectors[query_idx, axis] * vectors[row_idx, axis]
            for axis in range(dim)
        )
        order = np.lexsort((ids[row_idx], -scores, query_idx))
        top = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
        columns = [
            query_ids[query_idx[top]],
            ids[row_idx[top]],
            leaves[row_idx[top]],
            scores[top],
        ]
        yield pa.record_batch(columns, names=["query_id", "vec_id", "leaf", "score"])


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.withColumn("rank", rank).where(F.col("rank") <= k)


class TreeIndex:
    """An index of a table's :func:`clean_vectors`, stored by leaf. Shorter vectors are zero-padded.

    The top of the tree and each subtree are fitted on a sample capped at about ``sample_rows``
    vectors and ``max_sample_values`` values. Leaves have about ``leaf_size`` rows, or more if their
    centroids would exceed ``max_tree_values`` values. Shards have about ``shard_rows`` vectors;
    a larger leaf, such as that of a heavily duplicated vector, is split across several shards.
    """

    def __init__(
        self,
        vectors: DataFrame,
        branching: int = 16,
        leaf_size: int = 96,
        sample_rows: int = 50_000,
        max_sample_values: int = 1 << 24,
        shard_rows: int = 8192,
        max_tree_values: int = 1 << 23,
    ) -> None:
        require_positive(
            branching=branching - 1, leaf_size=leaf_size, shard_rows=shard_rows
        )
        self._spark = vectors.sparkSession
        valid_vectors, n_rows = materialize_and_count(clean_vectors(vectors), "vectors")
        dim = self._width = (
            valid_vectors.agg(F.max(F.size("embedding"))).first()[0] or 1
        )
        n_sampled = min(sample_rows, 1 + max_sample_values // dim)
        sample = (
            sample_by_key(valid_vectors, "vec_id", n_sampled)
            .toArrow()
            .sort_by("vec_id")
        )
        points = _embedding_matrix(sample, dim) if len(sample) else np.zeros((1, dim))
        self.tree = KMeansTree(
            points, branching, leaf_size, max(1, n_rows / len(points))
        )
        min_weight = max(1, n_rows * dim / (max_tree_values * leaf_size))
        while True:
            self._assign(valid_vectors)
            oversized = np.flatnonzero(self.sizes > 2 * leaf_size * min_weight)
            weights = np.maximum(min_weight, self.sizes[oversized] / n_sampled)
            subtrees = (
                self._subtrees(oversized, weights, branching, leaf_size)
                if len(oversized)
                else {}
            )
            if not subtrees:
                break
            self.tree.graft(subtrees)
        self._shard_rows = shard_rows
        self._shards = broadcast_value(self._spark, self._lay_out_shards())

    def _assign(self, vectors: DataFrame) -> None:
        """Assign each vector a ``leaf``, materialize the result as ``rows`` and update ``sizes``."""
        tree_bc = self._tree = broadcast_value(self._spark, self.tree)
        dim = self._width

        def find_leaves(embeddings: pa.Array) -> pa.Array:
            matrix = _embedding_matrix(pa.table({"embedding": embeddings}), dim)
            return pa.array(tree_bc.value.leaves_of(matrix))

        leaf = F.arrow_udf(find_leaves, "int")("embedding")
        self.rows = materialize(vectors.withColumn("leaf", leaf), "leaves")
        counts = self.rows.groupBy("leaf").count().toArrow()
        self.sizes = np.zeros(self.tree.n_nodes, np.int64)
        self.sizes[counts["leaf"].to_numpy()] = counts["count"].to_numpy()

    def _subtrees(
        self, leaves: np.ndarray, weights: np.ndarray, branching: int, leaf_size: int
    ) -> dict[int, KMeansTree]:
        """Fit a subtree per splittable leaf on the executors, sampling rows at ``1 / weights``."""
        dim = self._width

        def fit_subtree(rows: pa.Table) -> pa.Table:
            points = _embedding_matrix(rows.sort_by("vec_id"), dim)
            weight = rows["weight"][0].as_py()
            tree = KMeansTree(points, branching, leaf_size, weight)
            fitted = pa.table(
                {"leaf": rows["leaf"][:1], "tree": [cloudpickle.dumps(tree)]}
            )
            return fitted if tree.n_nodes > 1 else fitted[:0]

        leaf_weights = self._spark.createDataFrame(
            pa.table({"leaf": leaves, "weight": weights})
        )
        uniform = F.shiftrightunsigned(F.xxhash64("vec_id", "leaf"), 11) / 2.0**53
        rows = lookup_join(self.rows, leaf_weights, ["leaf"], table_rows=len(leaves))
        sample = rows.where(uniform * F.col("weight") < 1).groupBy("leaf")
        trees = sample.applyInArrow(fit_subtree, "leaf int, tree binary").collect()
        return {leaf: pickle.loads(tree) for leaf, tree in trees}

    def _lay_out_shards(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each node's size, first shard and shard count. Small siblings share a shard."""
        sizes = self.sizes
        first_shards = np.zeros_like(sizes)
        first_shards[self.tree.leaves] = (
            lengths_to_offsets(sizes[self.tree.leaves])[:-1] // self._shard_rows
        )
        return sizes, first_shards, -(-sizes // self._shard_rows)

    def calibrate(self, queries: pa.Table, k: int, recall: float) -> Calibration:
        """Find the probe count at which sample ``queries`` reach ``recall`` against brute force.

        The recall must hold with a margin of two standard errors, so it generalises to other queries.
        """
        queries_bc = broadcast_value(self._spark, queries)
        dim = self._width
        block_rows = self._shard_rows

        def brute_force_search(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in chunks(batches, block_rows):
                yield from _search_top_k(queries_bc.value, rows, dim, k)

        ground_truth = _rank_top_k(
            self.rows.mapInArrow(brute_force_search, _MATCHES_SCHEMA), k
        ).toArrow()
        query_ids = ground_truth["query_id"].to_numpy()
        leaves = ground_truth["leaf"].to_numpy()
        probe_ranks = []
        for query_id, query in zip(
            queries["query_id"].to_numpy(), _embedding_matrix(queries, dim)
        ):
            if true_leaves := leaves[query_ids == query_id].tolist():
                ranked = zip(self.tree.best_bins(query), count(1))
                rank_by_leaf = dict(
                    islice(
                        (x for x in ranked if x[0] in true_leaves),
                        len(set(true_leaves)),
                    )
                )
                probe_ranks.append(
                    np.sort([rank_by_leaf[leaf] for leaf in true_leaves])
                )
        if not probe_ranks:
            return Calibration(len(self.tree.leaves), 1.0)
        probe_counts = np.unique(np.concatenate(probe_ranks))
        recalls = [
            np.searchsorted(ranks, probe_counts, "right") / len(ranks)
            for ranks in probe_ranks
        ]
        mean = np.mean(recalls, axis=0)
        std_error = np.std(recalls, axis=0) / math.sqrt(len(recalls))
        selected_idx = np.argmax(mean - 2 * std_error >= recall)
        return Calibration(int(probe_counts[selected_idx]), float(mean[selected_idx]))

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        recall: float = 0.94,
        calibration_queries: int = 256,
        block_queries: int = 16_384,
    ) -> DataFrame:
        """Return the approximate ``k`` nearest neighbours of each query.

        The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.
        ``queries`` has the same schema as the indexed table, and self-matches by id are excluded.
        The score is the double-precision inner product, with ties broken by the smaller id. Each
        query probes enough leaves to return ``k`` results, or all rows if there are fewer. The
        result is empty if either table is empty.
        """
        require_positive(k=k, block_queries=block_queries)
        if not 0 < recall <= 1:
            raise ValueError(f"recall must be above 0 and at most 1, got {recall}")
        valid_queries = clean_vectors(queries).withColumnRenamed("vec_id", "query_id")
        valid_queries, n_queries = materialize_and_count(valid_queries, "queries")
        sample = sample_by_key(valid_queries, "query_id", calibration_queries).toArrow()
        n_probes, sample_recall = self.calibrate(sample, k, recall)
        log.info(
            "%d of %d leaves give a recall of %.3f",
            n_probes,
            len(self.tree.leaves),
            sample_recall,
        )

        probes, vectors = self._in_blocks(
            self._visits(valid_queries, n_probes, k), block_queries
        )
        dim = self._width
        schema = to_arrow_schema(StructType.fromDDL(_MATCHES_SCHEMA))

        def search_shard(shard_queries: pa.Table, rows: pa.Table) -> pa.Table:
            matches = (
                _search_top_k(shard_queries, rows, dim, k)
                if len(shard_queries) and len(rows)
                else []
            )
            return pa.Table.from_batches(matches, schema)

        cogrouped = probes.groupBy("shard", "block").cogroup(
            vectors.groupBy("shard", "block")
        )
        matches = _rank_top_k(cogrouped.applyInArrow(search_shard, _MATCHES_SCHEMA), k)
        return matches.select("query_id", "rank", "vec_id", "score")

    def _in_blocks(
        self, probes: DataFrame, block_queries: int
    ) -> tuple[DataFrame, DataFrame]:
        """Hash-partition each shard's queries into blocks and replicate its rows to every block."""
        probes = materialize(probes, "visits")
        block_counts = probes.groupBy("shard").agg(
            F.ceil(F.count("*") / block_queries).alias("n_blocks")
        )
        block_counts, n_shards = materialize_and_count(block_counts, "shard-blocks")
        probes, vectors = (
            lookup_join(side, block_counts, ["shard"], table_rows=n_shards)
            for side in (probes, self._by_shard())
        )
        probes = probes.withColumn(
            "block", F.pmod(F.xxhash64("query_id"), F.col("n_blocks"))
        )
        vectors = vectors.withColumn(
            "block", F.explode(F.expr("sequence(0L, n_blocks - 1)"))
        )
        return probes.drop("n_blocks"), vectors.drop("n_blocks")

    def _by_shard(self) -> DataFrame:
        shards_bc = self._shards

        def assign_shards(leaves: pa.Array, ids: pa.Array) -> pa.Array:
            _, first_shards, n_shards = (
                column[leaves.to_numpy()] for column in shards_bc.value
            )
            hashes = mix_hashes(ids.to_numpy().view(np.uint64)).view(np.int64)
            return pa.array(first_shards + hashes % n_shards)

        shard_udf = F.arrow_udf(assign_shards, "bigint").asNondeterministic()
        return self.rows.withColumn("shard", shard_udf("leaf", "vec_id"))

    def _visits(self, queries: DataFrame, n_probes: int, k: int) -> DataFrame:
        """Return one row per query and probed ``shard``, with the ``leaves`` to search in it."""
        tree_bc = self._tree
        shards_bc = self._shards
        dim = self._width

        def select_leaves(query: np.ndarray) -> list[int]:
            bins = tree_bc.value.best_bins(query)
            sizes = shards_bc.value[0]
            leaves = list(islice(bins, n_probes))
            while sizes[leaves].sum() <= k and (leaf := next(bins, None)) is not None:
                leaves.append(leaf)
            return leaves

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            _, first_shards, n_shards = shards_bc.value
            max_probes = n_probes + k + n_shards[n_shards > 1].sum()
            for block in chunks(batches, 1 + _ROUTE_CELLS // max_probes):
                leaves_by_query = [
                    select_leaves(query) for query in _embedding_matrix(block, dim)
                ]
                leaves = np.concatenate(leaves_by_query, dtype=np.int32)
                query_idx = np.repeat(
                    np.arange(len(block)), [*map(len, leaves_by_query)]
                )
                fanout = n_shards[leaves]
                shard = np.repeat(
                    first_shards[leaves] - lengths_to_offsets(fanout)[:-1], fanout
                )
                shard += np.arange(len(shard))
                keys = np.repeat(query_idx, fanout) << 32 | shard
                order = np.argsort(keys, kind="stable")
                starts = run_starts(keys[order])
                shard_leaves = list_array(
                    [*starts, len(order)], np.repeat(leaves, fanout)[order]
                )
                routed = block.take(keys[order][starts] >> 32).append_column(
                    "leaves", shard_leaves
                )
                yield from routed.append_column(
                    "shard", [shard[order][starts]]
                ).to_batches()

        schema = (
            "query_id bigint, embedding array<double>, leaves array<int>, shard bigint"
        )
        return ensure_parallelism(queries, ["query_id"]).mapInArrow(
            route_queries, schema
        )
