"""Score how much each term discloses about a document's entities, using corpus co-occurrence.

Terms and entities are normally paired by a join within each document. On a directory page, that
would be a cross product of two long lists. Instead, its entities and their co-occurring terms each
carry a short posting list. A task scores them one bounded tile at a time and keeps only the maximum
disclosure per term. Both strategies produce the same scores.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from twinsift.functions.batches import chunks
from twinsift.limits import Limit
from twinsift.operators.skew import lookup_join, semi_join
from twinsift.storage.scratch import materialize, materialize_and_count

# A document with more entities than this is treated as a directory page.
DIRECTORY_ENTITIES = Limit("spark.twinsift.directoryEntities", 16)

# Maximum document frequency of an entity scored in tiles, and maximum rows per side of a tile.
_MAX_LISTED_DOCUMENTS = 256
_TILE_SIDE = 1024

# Support (the effective number of independent documents) below this counts as a single source.
_SECOND_WITNESS = 1.5

# Disclosure multiplier for an ordinary word linked to an entity by only a single source.
_SINGLE_WORD_WEIGHT = 0.5

_DISCLOSURE_SCHEMA = (
    "doc_key bigint, term string, beside_entity double, anywhere double"
)

Numbers = TypeVar("Numbers", Column, np.ndarray)


@dataclass(frozen=True)
class ScoringParams:
    """Corpus size, disclosure threshold, and minimum support for the ``anywhere`` score."""

    n_docs: int
    threshold: float
    min_support: float

    def disclosure(
        self, n_term: Numbers, n_entity: Numbers, n_both: Numbers, support: Numbers
    ):
        """Compute a pair's disclosure, discounting its ``n_both`` documents to ``support``."""
        log = F.log if isinstance(support, Column) else np.log
        n_duplicates = n_both - support
        information = log((self.n_docs - n_duplicates) / (n_entity - n_duplicates))
        return 1 + log(support / (n_term - n_duplicates)) / information

    def may_disclose(self, n_entity: Column) -> Column:
        """Check whether a term in ``n_term`` documents is rare enough to reach the threshold.

        Disclosure is highest when all of the entity's documents contain the term and none is
        discounted as a duplicate. The bound increases with ``n_entity``. Adding 1 prevents rounding
        errors from dropping a term that is exactly on the bound.
        """
        return (
            F.col("n_term")
            <= n_entity * F.pow(self.n_docs / n_entity, 1 - self.threshold) + 1
        )


def distinct_mentions(contexts: DataFrame, n_docs: int) -> DataFrame:
    """Return one row per context and ``entity``, with its document frequency ``n_entity``.

    Entities that occur in exactly the same documents give every term the same score, so they are
    deduplicated to one representative.
    """
    in_directory = F.size("entities") > DIRECTORY_ENTITIES.of(contexts.sparkSession)
    mentions = contexts.withColumn("in_directory", in_directory).drop("terms")
    mentions = mentions.withColumn("entity", F.explode("entities")).drop("entities")
    fingerprint = F.struct(
        F.min("row_no"), F.sum(F.xxhash64("row_no").cast("decimal(28,0)"))
    )
    is_tiled = (
        F.bool_or("in_directory") & (F.count("*") <= _MAX_LISTED_DOCUMENTS)
    ).alias("is_tiled")
    entities, n_entities = materialize_and_count(
        mentions.groupBy("entity")
        .agg(F.count("*").alias("n_entity"), fingerprint.alias("fingerprint"), is_tiled)
        .where(F.col("n_entity") < n_docs)
        .groupBy("n_entity", "fingerprint", "is_tiled")
        .agg(F.min("entity").alias("entity"))
        .drop("fingerprint"),
        "entities",
    )
    mentions = mentions.drop("in_directory")
    return lookup_join(
        mentions, entities, ["entity"], table_rows=n_entities, salt_by=["row_no"]
    )


def _score_by_pairs(
    terms: DataFrame, mentions: DataFrame, n_mentions: int, params: ScoringParams
) -> DataFrame:
    mentions = mentions.drop("witness")
    joined = lookup_join(
        terms, mentions, ["row_no"], table_rows=n_mentions, salt_by=["term"]
    )
    cooccurrences = joined.where(params.may_disclose(F.col("n_entity")))
    pair_keys = ["entity", "n_entity", "term", "n_term"]
    is_specific = F.bool_or("is_specific").alias("is_specific")
    pairs = (
        cooccurrences.groupBy(*pair_keys, "witness")
        .agg(F.count("*").alias("n"), is_specific)
        .groupBy(*pair_keys)
        .agg(
            F.sum("n").alias("n_both"),
            F.sum(F.pow("n", 2)).alias("squares"),
            is_specific,
        )
    )
    support = F.pow("n_both", 2) / F.col("squares")
    weight = F.when(F.col("is_specific") | (support >= _SECOND_WITNESS), 1.0)
    raw_score = params.disclosure(
        F.col("n_term"), F.col("n_entity"), F.col("n_both"), support
    )
    score = weight.otherwise(_SINGLE_WORD_WEIGHT) * raw_score
    supported_score = F.when(support >= params.min_support, score).alias("anywhere")
    scored = pairs.select(
        "entity", "term", score.alias("beside_entity"), supported_score
    )
    disclosing_pairs = scored.where(F.col("beside_entity") >= params.threshold)
    disclosing_pairs, n_pairs = materialize_and_count(
        disclosing_pairs, "revealing-pairs"
    )
    doc_pairs = cooccurrences.select("doc_key", "entity", "term")
    return lookup_join(
        doc_pairs, disclosing_pairs, ["entity", "term"], table_rows=n_pairs
    ).drop("entity")


def _build_tiles(
    df: DataFrame, all_occurrences: DataFrame, key: str, size: str
) -> DataFrame:
    """Group ``key`` values and their posting lists (``places``) into bounded tiles per ``row_no``."""
    posting = F.struct("witness", "row_no", "is_specific")
    postings = (
        semi_join(all_occurrences, df, [key]).groupBy(key).agg(F.collect_list(posting))
    )
    with_postings = df.join(postings.toDF(key, "places"), key)
    tile_id = F.ceil(
        F.row_number().over(Window.partitionBy("row_no").orderBy(key)) / _TILE_SIDE
    )
    item = F.struct(F.col(key).alias("key"), F.col(size).alias("size"), "places")
    by_tile = with_postings.withColumn("tile", tile_id).groupBy("row_no", "tile")
    return by_tile.agg(F.collect_list(item).alias(key)).drop("tile")


def _score_tile(
    terms: list[dict], entities: list[dict], params: ScoringParams
) -> Iterator[tuple]:
    """Yield each disclosing term with its maximum ``beside_entity`` and ``anywhere`` scores."""
    by_context = defaultdict(lambda: ([], [], []))
    for column, entity in enumerate(entities):
        for posting in entity["places"]:
            by_context[posting["witness"], posting["row_no"]][0].append(column)
    for row, term in enumerate(terms):
        for posting in term["places"]:
            if entry := by_context.get((posting["witness"], posting["row_no"])):
                entry[1].append(row)
                entry[2].append(posting["is_specific"])
    n_both, sum_squares, n_same_witness, last_witness = np.zeros(
        (4, len(terms), len(entities)), np.int64
    )
    is_specific = np.zeros(n_both.shape, bool)
    for (witness, _), (columns, rows, specific_flags) in sorted(by_context.items()):
        cells = np.ix_(rows, columns)
        n_same_witness[cells] = 1 + n_same_witness[cells] * (
            last_witness[cells] == witness
        )
        last_witness[cells] = witness
        n_both[cells] += 1
        sum_squares[cells] += 2 * n_same_witness[cells] - 1
        is_specific[cells] |= np.array(specific_flags, bool)[:, None]
    support = n_both**2 / sum_squares
    n_term, n_entity = (
        np.array([item["size"] for item in side]) for side in (terms, entities)
    )
    weights = np.where(
        is_specific | (support >= _SECOND_WITNESS), 1.0, _SINGLE_WORD_WEIGHT
    )
    scores = weights * params.disclosure(n_term[:, None], n_entity, n_both, support)
    supported_scores = scores.max(
        axis=1, where=support >= params.min_support, initial=0
    )
    for term, max_score, supported_score in zip(
        terms, scores.max(axis=1), supported_scores
    ):
        if max_score >= params.threshold:
            yield term["key"], max_score, (
                supported_score if supported_score >= params.threshold else None
            )


def _score_by_tiles(
    terms: DataFrame, mentions: DataFrame, params: ScoringParams
) -> DataFrame:
    terms = terms.where(params.may_disclose(F.lit(_MAX_LISTED_DOCUMENTS)))
    pages = mentions.select("row_no", "doc_key").distinct()
    mentions = mentions.withColumn("is_specific", F.lit(True))
    term_tiles = _build_tiles(
        terms.join(pages, "row_no", "left_semi"), terms, "term", "n_term"
    )
    entity_tiles = _build_tiles(mentions, mentions, "entity", "n_entity").join(
        pages, "row_no"
    )
    row_type = to_arrow_type(StructType.fromDDL(_DISCLOSURE_SCHEMA))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for [tile] in (chunk.to_pylist() for chunk in chunks(batches, 1)):
            term_scores = _score_tile(tile["term"], tile["entity"], params)
            records = pa.array(
                [(tile["doc_key"], *term_score) for term_score in term_scores], row_type
            )
            yield pa.RecordBatch.from_struct_array(records)

    return term_tiles.join(entity_tiles, "row_no").mapInArrow(
        score_batches, _DISCLOSURE_SCHEMA
    )


def disclosures(
    terms: DataFrame, mentions: DataFrame, params: ScoringParams
) -> DataFrame:
    """Return ``beside_entity`` and ``anywhere`` scores per ``doc_key`` and disclosing ``term``.

    ``terms`` has one row per context (``row_no``) and term, with the context's ``witness``, the
    term's document frequency ``n_term`` and its ``is_specific`` flag in that context. Both inputs
    should already be materialized.
    """
    n_mentions, n_tiled = mentions.agg(F.count("*"), F.count_if("is_tiled")).first()
    scores = _score_by_pairs(terms, mentions.where("NOT is_tiled"), n_mentions, params)
    if n_tiled:
        scores = scores.unionByName(
            _score_by_tiles(terms, mentions.where("is_tiled"), params)
        )
    max_scores = (F.max(name).alias(name) for name in ("beside_entity", "anywhere"))
    return materialize(
        scores.groupBy("doc_key", "term").agg(*max_scores), "disclosures"
    )
