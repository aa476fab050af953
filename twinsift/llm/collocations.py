"""Collocation mining: find frequent phrases whose parts rarely occur separately."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinsift.limits import require_positive
from twinsift.llm.phrases import frequent_phrases
from twinsift.operators.skew import lookup_join
from twinsift.storage.scratch import materialize, materialize_and_count

UNKNOWN_LANGUAGE = "und"

# Maximum score, reached when a phrase's parts occur only within that phrase.
FULL_SCORE = 1_000_000

# Maximum number of top-k lists merged by one task.
_FAN_IN = 64


def _subphrase(start: Column | int, n_words: Column | int) -> Column:
    return F.array_join(F.slice("words", start + 1, n_words), " ")


def _drop_subsumed(candidates: DataFrame, max_words: int, percent: int) -> DataFrame:
    """Drop candidates contained in a longer one with at least ``percent``% of their count."""
    size = F.size("words")
    subphrases = (
        F.when((size > n_words) & (size >= start + n_words), _subphrase(start, n_words))
        for n_words in range(2, max_words)
        for start in range(max_words - n_words + 1)
    )
    subphrase = F.explode(
        F.array_compact(F.array(*subphrases).cast("array<string>"))
    ).alias("phrase")
    by_subphrase = candidates.select("lang", subphrase, "a").groupBy("lang", "phrase")
    joined = candidates.join(
        by_subphrase.agg(F.max("a").alias("longer")), ["lang", "phrase"], "left"
    )
    return joined.filter(f"longer IS NULL OR 100 * longer < {percent} * a").drop(
        "longer"
    )


def _score_weakest_splits(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Return each candidate with the ``score``, ``l`` and ``r`` of its lowest-scoring split."""
    split_index = F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")
    sides = F.array(_subphrase(0, F.col("k")), _subphrase(F.col("k"), F.size("words")))
    parts = candidates.select("*", split_index).select(
        "*", F.posexplode(sides).alias("side", "part")
    )
    parts = materialize(parts.drop("words"), "phrase-parts")
    # A part is at least as frequent as its phrase, so it is always present in counts.
    part_counts = lookup_join(
        parts, counts.withColumnRenamed("phrase", "part"), ["lang", "part"]
    )
    side_counts = (
        F.max(F.when(F.col("side") == side, F.col("n"))) for side in range(2)
    )
    splits = (
        part_counts.repartition("lang", "phrase")
        .groupBy("lang", "phrase", "a", "k")
        .agg(*side_counts)
    )
    score_expr = (
        f"({FULL_SCORE} * a::decimal(19) * a) div (l::decimal(19) * r) AS score"
    )
    weakest_split = F.min(F.struct(F.expr(score_expr), "k", "l", "r")).alias("cut")
    by_phrase = splits.toDF("lang", "phrase", "a", "k", "l", "r").groupBy(
        "lang", "phrase", "a"
    )
    return by_phrase.agg(weakest_split).select("lang", "phrase", "a", "cut.*")


def _top_k_per_language(scored: DataFrame, top: int) -> DataFrame:
    """Return the ``top`` phrases per language with their ``rank``, using a bounded tree merge."""

    def top_k_per_group(df: DataFrame, *group_keys: Column) -> DataFrame:
        window = Window.partitionBy("lang", *group_keys).orderBy(
            F.desc("score"), F.desc("a"), "phrase"
        )
        return df.withColumn("rank", F.row_number().over(window)).filter(
            F.col("rank") <= top
        )

    phrases, n_rows = materialize_and_count(scored, "scored-phrases")
    n_buckets = math.ceil(n_rows / top)
    while (n_buckets := math.ceil(n_buckets / _FAN_IN)) > 1:
        phrases = top_k_per_group(phrases, F.pmod(F.xxhash64("phrase"), n_buckets))
    return top_k_per_group(phrases)


def mine_collocations(
    documents: DataFrame,
    min_count: int = 10,
    max_words: int = 3,
    subsumed_percent: int = 50,
    top: int = 2000,
    **size_options: int,
) -> DataFrame:
    """Return the ``top`` collocations for each language.

    Output columns are ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    Candidates are phrases of two or more words from :func:`twinsift.llm.phrases.frequent_phrases`,
    which also receives ``size_options``. ``a`` is the phrase count and ``n`` is the total word
    count of its language. Each two-way split, with left and right counts ``l`` and ``r``, scores
    ``FULL_SCORE * a * a / (l * r)``, computed exactly and rounded down. The lowest-scoring split is
    used, with ties going to the earliest. A candidate is dropped if a longer one containing it has
    at least ``subsumed_percent``% of its count. Phrases are ranked by descending score, then
    descending ``a``, then byte order.

    Null text is treated as empty and a null language as ``UNKNOWN_LANGUAGE``. Rows are not
    deduplicated, and other columns are ignored. The result is empty if no phrase is frequent.
    """
    require_positive(top=top)
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))
    texts = documents.select(lang.alias("label"), "text")
    counts = frequent_phrases(texts, min_count, max_words, **size_options)
    counts = materialize(counts.withColumnRenamed("label", "lang"), "frequent-phrases")
    candidates = counts.filter(F.contains("phrase", F.lit(" "))).select(
        "lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words")
    )
    scored = _score_weakest_splits(
        _drop_subsumed(candidates, max_words, subsumed_percent), counts
    )
    totals = counts.filter(F.col("phrase") == "").select("lang", "n")
    ranked = _top_k_per_language(scored, top).withColumn(
        "rank", F.col("rank").cast("bigint")
    )
    return ranked.join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )
