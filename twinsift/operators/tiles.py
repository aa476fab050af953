"""Partition the pairwise comparisons within groups of any size into tiles of bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinsift.operators.skew import repartition_if_small, lookup_join
from twinsift.storage.scratch import materialize

TILE_KEYS = ["group", "seeker_block", "offer_block"]


def _tile_struct(
    query_block: Column, candidate_block: Column, is_query: bool
) -> Column:
    return F.struct(
        query_block.alias("seeker_block"),
        candidate_block.alias("offer_block"),
        F.lit(is_query).alias("is_seeker"),
    )


def assign_tiles(
    members: DataFrame, block_size: int, payload: DataFrame | None = None
) -> DataFrame:
    """Assign tiles covering every query (``seek``) and candidate (``offer``) pair in each ``group``.

    Both sides of a group are hashed into blocks of about ``block_size`` members, and each pair of
    blocks is a tile. The result has the tile key, ``doc_id``, ``is_seeker`` and the document's
    columns from ``payload``.
    """
    members = materialize(members.select("group", "doc_id", "seek", "offer"), "groups")
    block_counts = members.groupBy("group").agg(
        F.ceil(F.count_if("seek") / block_size).alias("n_seek"),
        F.ceil(F.count_if("offer") / block_size).alias("n_offer"),
    )

    def hash_to_block(count_column: str) -> Column:
        return F.pmod(F.xxhash64("doc_id"), F.col(count_column))

    def list_blocks(count_column: str, role_column: str) -> Column:
        return F.when(
            F.col(role_column), F.sequence(F.lit(0), F.col(count_column) - 1)
        ).otherwise(F.array())

    tiles = F.concat(
        F.transform(
            list_blocks("n_offer", "seek"),
            lambda block: _tile_struct(hash_to_block("n_seek"), block, True),
        ),
        F.transform(
            list_blocks("n_seek", "offer"),
            lambda block: _tile_struct(block, hash_to_block("n_offer"), False),
        ),
    )
    joined = lookup_join(
        members, block_counts.filter("n_seek > 0 AND n_offer > 0"), ["group"]
    )
    if payload is not None:
        joined = joined.join(payload, "doc_id")
    replicated = repartition_if_small(joined, ["doc_id"]).select("*", F.inline(tiles))
    return replicated.drop("seek", "offer", "n_seek", "n_offer")
