"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Its
intermediate edges do not depend on partitioning, so its rounds can be logged and capped. If only
labels are needed, use the cheaper :func:`twinsift.operators.components.component_labels`.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.limits import require_positive
from twinsift.operators.edges import added_edges, drop_self_loops, orient, symmetrize
from twinsift.operators.skew import materialize_for_skew_scan, with_group_minimum
from twinsift.storage.scratch import materialize_and_count

# Keep the edge to a node's minimum neighbour, and relink its other smaller neighbours to that minimum.
_SMALL_STAR_SRC = "if(dst = lowest, src, dst)"

# Bit flags for the steps of a round at which an edge was present.
_AT_START, _AFTER_LARGE, _AFTER_SMALL = 1, 2, 4


def _large_star_moves(edges: DataFrame) -> DataFrame:
    neighbours = with_group_minimum(
        symmetrize(drop_self_loops(edges)), ["src"], "dst", "lowest"
    )
    relinked = neighbours.filter("dst > src").selectExpr(
        "dst", "least(src, lowest)", "lowest < src"
    )
    return relinked.toDF("src", "dst", "moved")


def _with_lowest(oriented_edges: DataFrame) -> DataFrame:
    return with_group_minimum(oriented_edges, ["src"], "dst", "lowest")


def _small_star_moves(edges_with_lowest: DataFrame) -> DataFrame:
    return edges_with_lowest.selectExpr(f"{_SMALL_STAR_SRC} AS src", "lowest AS dst")


def large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    return _large_star_moves(edges).select("src", "dst").distinct()


def small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of those neighbours."""
    return _small_star_moves(
        _with_lowest(orient(drop_self_loops(edges), larger_first=True))
    ).distinct()


@dataclass(frozen=True)
class StarRound:
    """A round's input edges and large-star output, with each ``src``'s ``lowest`` neighbour."""

    number: int
    start: DataFrame
    after_large: DataFrame
    at_rest: bool

    @property
    def after_small(self) -> DataFrame:
        """The round's output edges, which may contain duplicates."""
        return _small_star_moves(self.after_large)

    def converged(self) -> bool:
        """Return True if neither step produced a directed edge that was not in its input."""
        return self.at_rest or (
            added_edges(self.start, self.after_large).isEmpty()
            and added_edges(self.after_large, self.after_small).isEmpty()
        )


def iter_star_rounds(edges: DataFrame) -> Iterator[StarRound]:
    """Run, materialize and yield rounds until no edge changes."""
    for round_no in count(1):
        relinked = _with_lowest(
            materialize_for_skew_scan(_large_star_moves(edges), "large-star")
        )
        deduplicated = relinked.groupBy("src", "dst", "lowest").agg(
            F.bool_or("moved").alias("moved")
        )
        is_changed = F.expr("moved OR dst != lowest")
        after_large, n_changed = materialize_and_count(
            deduplicated, "star-round", is_changed
        )
        # The first round also reorients edges, which n_changed does not count.
        star_round = StarRound(
            round_no, edges, after_large, at_rest=round_no > 1 and n_changed == 0
        )
        yield star_round
        if star_round.at_rest:
            return
        edges = star_round.after_small


def capped_search(edges: DataFrame, max_rounds: int = 10) -> DataFrame:
    """Return the edges after at most ``max_rounds`` rounds, with a ``converged`` flag.

    On convergence, ``dst`` is the root of ``src``. Otherwise components may still be split.
    """
    require_positive(max_rounds=max_rounds)
    *_, last_round = islice(iter_star_rounds(edges), max_rounds)
    return last_round.after_small.distinct().withColumn(
        "converged", F.lit(last_round.converged())
    )


def _edge_history(edges: DataFrame) -> DataFrame:
    """Return the edges of every round, each tagged with the bit flag of its step."""
    rounds = (
        star_round.after_large.withColumn("n", F.lit(star_round.number))
        for star_round in iter_star_rounds(edges)
    )
    round_edges = reduce(DataFrame.union, rounds).selectExpr(f"""stack(3,
            n, src, dst, {_AFTER_LARGE},
            n, {_SMALL_STAR_SRC}, lowest, {_AFTER_SMALL},
            n + 1, {_SMALL_STAR_SRC}, lowest, {_AT_START})""")
    return edges.selectExpr(
        "1L AS round_no", "src", "dst", f"{_AT_START} AS step"
    ).union(round_edges)


def convergence_log(edges: DataFrame) -> DataFrame:
    """Return each step's total and new edge counts per round, up to the first converged round."""
    edge_flags = (
        _edge_history(edges)
        .groupBy("round_no", "src", "dst")
        .agg(F.bit_or("step").alias("steps"))
    )
    # Emit a row for round 1 even if the graph has no edges.
    first_round = edges.sparkSession.range(1, 2, numPartitions=1).selectExpr("id", "0")
    at_start, after_large, after_small = (
        F.col("steps").bitwiseAND(bit) != 0
        for bit in (_AT_START, _AFTER_LARGE, _AFTER_SMALL)
    )
    round_stats = (
        edge_flags.select("round_no", "steps")
        .union(first_round)
        .groupBy("round_no")
        .agg(
            F.count_if(after_large).alias("n_large"),
            F.count_if(after_large & ~at_start).alias("n_large_new"),
            F.count_if(after_small).alias("n_small"),
            F.count_if(after_small & ~after_large).alias("n_small_new"),
        )
        .withColumn("converged", F.col("n_large_new") + F.col("n_small_new") == 0)
    )
    summary = round_stats.agg(
        F.sort_array(F.collect_list(F.struct("*"))).alias("rounds"),
        F.min(F.when(F.col("converged"), F.col("round_no")))
        .cast("int")
        .alias("n_needed"),
    )
    return summary.select(F.inline(F.slice("rounds", 1, F.col("n_needed"))))
