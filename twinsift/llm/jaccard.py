"""Exact Jaccard similarity join on word shingles, using prefix trees.

The globally ordered sets (:mod:`twinsift.llm.shingle_sets`) are sorted to colocate similar sets,
then split into tries of bounded size. A task holds one logical partition (the ``grove`` column) of
a few tries at a time. Partitions are paired by the prefix shingles of their sets. Each set is then
shuffled once to every partition that may contain a match, where it probes the tries
(:mod:`twinsift.llm.prefix_tree`). Pairs of sets are never enumerated: a traversal emits one edge
per set, which gives the same connectivity as emitting all of its links.

Shingles are compared by hashes of at least 57 bits; nothing else is approximate.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinsift.functions.batches import iter_sorted_groups
from twinsift.limits import require_positive
from twinsift.llm.blocks import bounded_ranges, flatten_lists, lengths_to_offsets
from twinsift.llm.prefix_tree import PrefixTree, SetBatch
from twinsift.llm.scratch import sparing_disk
from twinsift.llm.shingle_sets import (
    HASH_BITS,
    min_required_overlap,
    ordered_sets,
    set_members,
)
from twinsift.operators.components import component_labels
from twinsift.operators.skew import (
    find_hot_keys,
    lookup_join,
    salt_hot_keys,
    ensure_parallelism,
)
from twinsift.storage.scratch import materialize, materialize_and_count

# Fixed overhead per set, measured in shingles. This bounds the number of sets in a trie.
_SET_OVERHEAD = 128

_TRIES_PER_PARTITION = 8

_GROUP_KEYS = ["grove", "shard", "is_probe"]
_ENTRY_COLUMNS = ["shingle", "set_id", "grove", "n_shingles", "reach", "is_early"]


class _JoinSettings(NamedTuple):
    threshold: Fraction
    trie_shingles: int


def _assign_partitions(sets: DataFrame, shingles_per_partition: int) -> DataFrame:
    """Add each set's global offset (``seat``) and logical partition (``grove``).

    ``next_grove`` is set when similar sets may continue into the next partition.

    Similar sets usually share the same minimum hash, so sorting by it colocates them. A secondary
    sort by id spreads a very large cluster across as many tasks as it needs.
    """
    hashes = F.transform("shingles", lambda shingle: F.pmod(shingle, 1 << HASH_BITS))
    range_partitioned = (
        sets.withColumn("family", F.array_min(hashes))
        .repartitionByRange("family", "set_id")
        .sortWithinPartitions("family", "set_id")
        .withColumn("part", F.spark_partition_id())
    )
    sorted_sets = materialize(range_partitioned, "sorted-sets", compression="zstd")
    set_cost = F.size("shingles") + _SET_OVERHEAD
    totals = dict(sorted_sets.groupBy("part").agg(F.sum(set_cost)).collect())
    partition_offsets = lengths_to_offsets(
        [totals.get(i, 0) for i in range(max(totals, default=0))]
    )
    local_offset = (
        F.sum(set_cost).over(Window.partitionBy("part").orderBy("family", "set_id"))
        - set_cost
    )
    is_last_cluster = F.col("family") == F.max("family").over(
        Window.partitionBy("part", "grove")
    )
    assigned = (
        sorted_sets.withColumn(
            "seat", F.lit(partition_offsets.tolist())[F.col("part")] + local_offset
        )
        .withColumn("grove", F.expr(f"seat div {shingles_per_partition}"))
        .withColumn("next_grove", F.when(is_last_cluster, F.col("grove") + 1))
    )
    return materialize(assigned.drop("family", "part"), "groves", compression="zstd")


def _to_set_batch(rows: pa.RecordBatch | pa.Table) -> SetBatch:
    return SetBatch(rows["n_shingles"].to_numpy(), *flatten_lists(rows["shingles"]))


def _probe_edges(
    tree: PrefixTree, indexed_sets: pa.Table, probes: pa.RecordBatch
) -> pa.RecordBatch:
    matches, match_counts, representatives = tree.connect(
        _to_set_batch(probes), indexed_sets["n_copies"].to_numpy()
    )
    ids = indexed_sets["set_id"].to_numpy()
    has_match = matches >= 0
    is_merged = ids != ids[representatives]
    src = np.concatenate([probes["set_id"].to_numpy()[has_match], ids[is_merged]])
    dst = ids[np.concatenate([matches[has_match], representatives[is_merged]])]
    n_matched = np.pad(match_counts[has_match], (0, np.count_nonzero(is_merged)))
    return pa.record_batch({"src": src, "dst": dst, "n_matched": n_matched})


def _traverse(
    indexed_sets: DataFrame, probes: DataFrame, settings: _JoinSettings
) -> DataFrame:
    """Build tries from ``indexed_sets`` and query them with ``probes``, per ``grove`` and ``shard``.

    Returns edges with ``n_matched``: the number of documents that ``src`` matches in one trie, or
    0. A task holds one logical partition and one batch of probes in memory at a time.
    """

    def build_tries(table: pa.Table) -> list[tuple[PrefixTree, pa.Table]]:
        set_costs = np.diff(_to_set_batch(table).offsets) + _SET_OVERHEAD
        chunks = (
            table[start:end]
            for start, end in bounded_ranges(set_costs, settings.trie_shingles)
        )
        return [
            (PrefixTree(_to_set_batch(chunk), settings.threshold), chunk)
            for chunk in chunks
        ]

    def probe_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexed_key = None
        for (*key, is_probe), group_batches in iter_sorted_groups(batches, _GROUP_KEYS):
            if not is_probe:
                indexed_key, tries = key, build_tries(
                    pa.Table.from_batches(group_batches)
                )
            elif key == indexed_key:
                yield from (
                    _probe_edges(*trie, batch)
                    for batch in group_batches
                    for trie in tries
                )

    columns = ["grove", "shard", "seat", "set_id", "n_copies", "n_shingles", "shingles"]
    combined = indexed_sets.select(*columns, F.lit(False).alias("is_probe")).union(
        probes.select(*columns, F.lit(True))
    )
    sorted_sets = combined.repartition("grove", "shard").sortWithinPartitions(
        *_GROUP_KEYS, "seat"
    )
    edges = sorted_sets.mapInArrow(
        probe_tries, "src bigint, dst bigint, n_matched bigint"
    )
    return materialize(edges, "trie-edges")


def _local_edges(sets: DataFrame, settings: _JoinSettings) -> DataFrame:
    """Find edges within each partition and across its boundary; these connect most clusters."""
    indexed_sets = sets.withColumn("shard", F.lit(0))
    target_partition = F.explode(F.array_compact(F.array("grove", "next_grove")))
    return _traverse(
        indexed_sets, indexed_sets.withColumn("grove", target_partition), settings
    )


def _prefix_entries(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per set and prefix ``shingle`` that could be the first shared with a match.

    ``reach`` is the size of the largest set that can still match from that position. The smaller
    set of a matching pair has a ``reach`` of at least its own size, which ``is_early`` flags.
    """
    numerator, denominator = threshold.as_integer_ratio()
    prefix_length = (F.size("shingles") - min_required_overlap(threshold) + 1).cast(
        "int"
    )
    entries = sets.withColumn("n_listed", F.size("shingles").cast("bigint")).select(
        "*",
        F.posexplode(F.slice("shingles", 1, prefix_length)).alias("place", "shingle"),
    )
    max_match_size = F.expr(
        f"(n_listed - place) * {numerator + denominator} div {numerator} - n_shingles"
    )
    with_bounds = entries.withColumns(
        {"reach": max_match_size, "is_early": max_match_size >= F.col("n_shingles")}
    )
    return with_bounds.select(*_ENTRY_COLUMNS)


def _route_probes(probe_entries: DataFrame, entries: DataFrame) -> DataFrame:
    """Find the partitions where each probe set may have a match outside its own ``component``.

    Entries without ``is_early`` join only to entries with it, so boilerplate that is too short to
    produce a match generates no candidates, however common it is. Both sides are pre-aggregated by
    shingle and partition, so the join scales with a cluster's partition count, not its set count.
    """
    probe_flags = F.when(F.col("is_early"), F.array(F.lit(True), F.lit(False)))
    index_entries = entries.withColumn(
        "is_early", F.explode(probe_flags.otherwise(F.array(F.lit(True))))
    )
    bounds = F.struct(
        F.min("n_shingles").alias("smallest"),
        F.max("reach").alias("farthest"),
        F.when(F.min("component") == F.max("component"), F.min("component")).alias(
            "component"
        ),
    )
    inverted_index = index_entries.groupBy("shingle", "is_early", "grove").agg(
        bounds.alias("held")
    )
    probe_groups = probe_entries.groupBy(
        "shingle", "is_early", F.col("grove").alias("home")
    )
    probes = probe_groups.agg(
        bounds.alias("asking"), F.collect_list("set_id").alias("set_ids")
    )
    return (
        lookup_join(
            probes,
            inverted_index,
            ["shingle", "is_early"],
            key_source=probe_entries,
            salt_by=["home"],
        )
        .filter("held.smallest <= asking.farthest AND asking.smallest <= held.farthest")
        .filter("grove != home AND (held.component = asking.component) IS NOT TRUE")
        .groupBy("home", "grove")
        .agg(F.array_distinct(F.flatten(F.collect_set("set_ids"))).alias("set_ids"))
        .select(F.explode("set_ids").alias("set_id"), "grove")
    )


def _routed_edges(
    sets: DataFrame, routes: DataFrame, settings: _JoinSettings
) -> DataFrame:
    """Probe the partitions in ``routes``, salting hot partitions across several tasks."""
    routes = materialize(routes.distinct(), "routes")
    target_sets = sets.join(routes.select("grove").distinct(), "grove", "left_semi")
    routes, indexed_sets = salt_hot_keys(
        routes, target_sets, ["grove"], find_hot_keys(routes, ["grove"]), ["set_id"]
    )
    return _traverse(indexed_sets, routes.join(sets.drop("grove"), "set_id"), settings)


def _component_or(fallback_col: str) -> Column:
    return F.coalesce("component", fallback_col)


def _cross_component_entries(
    entries: DataFrame, edges: DataFrame
) -> tuple[DataFrame, int]:
    """Return the entries whose shingle occurs in multiple components, and their row count.

    Each entry gets its own ``component``, the ``majority`` component for its shingle, and
    ``anchor``: the partition of the majority component's entry with the largest ``reach``.
    """
    labels, n_labels = materialize_and_count(component_labels(edges), "labels")
    labels = labels.toDF("set_id", "component")
    unlabelled = entries.select(*_ENTRY_COLUMNS)
    labelled = lookup_join(unlabelled, labels, ["set_id"], "left", table_rows=n_labels)
    labelled = labelled.withColumn("component", _component_or("set_id"))
    shingles, n_shingles = materialize_and_count(
        labelled.groupBy("shingle", "component")
        .agg(F.count("*").alias("n"), F.max_by("grove", "reach").alias("anchor"))
        .groupBy("shingle")
        .agg(
            F.max(F.struct("n", "component", "anchor")).alias("top"),
            F.count("*").alias("n"),
        )
        .filter("n > 1")
        .selectExpr("shingle", "top.component AS majority", "top.anchor"),
        "contested-shingles",
    )
    shared_entries = lookup_join(
        labelled, shingles, ["shingle"], table_rows=n_shingles, salt_by=["set_id"]
    )
    return materialize_and_count(shared_entries, "contested-entries")


def _representative_routes(entries: DataFrame) -> DataFrame:
    """Per shingle, route each minority component's highest-``reach`` set to the anchor partition."""
    minority_groups = entries.filter("component != majority").groupBy(
        "shingle", "component", "anchor"
    )
    representatives = minority_groups.agg(
        F.max(F.struct("reach", "set_id")).alias("scout")
    )
    return representatives.selectExpr("scout.set_id", "anchor AS grove")


def _minority_routes(entries: DataFrame) -> DataFrame:
    return _route_probes(entries.filter("component != majority"), entries)


def _connecting_edges(sets: DataFrame, settings: _JoinSettings) -> DataFrame:
    """Find enough edges to recover the components, without comparing already connected sets.

    If two matching sets are not yet connected, at least one is outside the majority component of
    their first shared shingle. Routing only these minority sets to other partitions is therefore
    exact. The local and representative passes leave few of them, so a cluster of near-duplicates
    takes linear rather than quadratic time.
    """
    edges = _local_edges(sets, settings)
    entries = _prefix_entries(sets, settings.threshold)
    for plan_routes in (_representative_routes, _minority_routes):
        entries, n_entries = _cross_component_entries(entries, edges)
        if not n_entries:
            break
        edges = edges.union(_routed_edges(sets, plan_routes(entries), settings))
    return edges


def _all_edges(sets: DataFrame, settings: _JoinSettings) -> DataFrame:
    """Return edges whose ``n_matched`` sums to the number of documents each ``src`` matches."""
    entries = _prefix_entries(sets, settings.threshold).withColumn(
        "component", F.col("set_id")
    )
    routes = _route_probes(entries, entries).union(sets.select("set_id", "grove"))
    # Traversal sees only shared shingles, so add self-loops for sets with too few to self-match.
    numerator, denominator = settings.threshold.as_integer_ratio()
    without_self_match = sets.filter(
        f"size(shingles) * {numerator + denominator}L < n_shingles * {2 * numerator}"
    )
    self_loops = without_self_match.selectExpr(
        "set_id AS src", "set_id AS dst", "n_copies"
    )
    return _routed_edges(sets, routes, settings).union(self_loops)


def _link_counts(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute ``n_links`` per ``set_id``, including exact duplicates but not the self-match."""
    duplicate_counts = members.filter("n_shingles > 0").groupBy("set_id").count()
    match_counts = edges.groupBy("src").sum("n_matched")
    return (
        duplicate_counts.union(match_counts)
        .groupBy("set_id")
        .agg((F.max("count") - 1).alias("n_links"))
    )


def jaccard_join(
    documents: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    count_links: bool = True,
    trie_shingles: int = 1 << 17,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and optionally ``n_links`` per integer ``doc_id``.

    A document's set contains the distinct ``width``-word shingles of its full ``text``, with ASCII
    letters lowercased; a shorter text has a single shingle. Two documents are linked if the Jaccard
    similarity of their sets is at least ``threshold``. ``component_id`` is the smallest id in the
    document's connected component.

    A text that is null or has no words has an empty set and no links. Rows with the same id are
    deduplicated to the largest set, rows with a null id are dropped, and other columns are ignored.
    Empty input gives an empty result. ``trie_shingles`` bounds memory per task and does not affect
    the result.

    Counting links probes every trie of a near-duplicate cluster with each of its members. Disabling
    ``count_links`` gives the same components and processes such clusters in linear time.
    """
    require_positive(width=width, trie_shingles=trie_shingles)
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    if not 0 < ratio <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, got {threshold}")
    texts = documents.select(F.col("doc_id").cast("bigint"), "text").dropna(
        subset="doc_id"
    )
    texts = ensure_parallelism(texts, ["doc_id"])
    with sparing_disk(documents.sparkSession):
        members = set_members(texts, width)
        sets = _assign_partitions(
            ordered_sets(texts, members, width, ratio),
            _TRIES_PER_PARTITION * trie_shingles,
        )
        find_edges = _all_edges if count_links else _connecting_edges
        edges = find_edges(sets, _JoinSettings(ratio, trie_shingles))
        set_results = component_labels(edges).withColumnRenamed("doc_id", "set_id")
    columns = ["doc_id", "n_shingles"]
    component = F.when(F.col("n_shingles") > 0, _component_or("set_id")).otherwise(
        F.col("doc_id")
    )
    columns.append(component.alias("component_id"))
    if count_links:
        set_results = _link_counts(members, edges).join(set_results, "set_id", "left")
        columns.append(F.coalesce("n_links", F.lit(0)).alias("n_links"))
    return lookup_join(
        members, set_results, ["set_id"], "left", salt_by=["doc_id"]
    ).select(*columns)


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`jaccard_join` component.

    All columns are preserved. If several rows share that id, the one whose text sorts last is kept.
    """
    components = jaccard_join(documents, threshold, width, count_links=False)
    roots = components.filter("doc_id = component_id").select("doc_id")
    root_rows = documents.select("doc_id", F.struct("*").alias("row")).join(
        roots, "doc_id", "left_semi"
    )
    window = Window.partitionBy("doc_id").orderBy(F.desc_nulls_last("row.text"))
    ranked = root_rows.withColumn("place", F.row_number().over(window))
    return ranked.filter("place = 1").select("row.*")
