"""DuckDB SQL for the parameter sweeps, quality metrics and fitted models."""

from twinsift.queries.candidates_sql import pairs
from twinsift.queries.clusters_sql import LABELLED_CORPUS, labels_of_all
from twinsift.queries.graph_sql import components
from twinsift.queries.reports_sql import graph_counts
from twinsift.queries.signatures_sql import (
    SIGNATURE_JOINS,
    CORPUS_SIGNATURES,
    SCORED_PAIRS,
    bands,
    even_ranges,
    shared_bands,
    signed_signatures,
    similarity,
    unsigned_signatures,
)
from twinsift.queries.text_sql import shingles
from twinsift.queries.tuning import BAND_LAYOUTS, SHINGLE_SIZES, SIGNATURE_LENGTHS

_SIGNATURES_AND_SETS = f"""(
    SELECT doc_id, signature, coalesce(shingles, []) AS shingles
    FROM {CORPUS_SIGNATURES} LEFT JOIN (
        SELECT doc_id, list(DISTINCT shingle) AS shingles
        FROM {shingles("corpus_docs")} GROUP BY doc_id) USING (doc_id))"""

_OVERLAP = """
    len(list_intersect(a.shingles, b.shingles)) AS n_both,
    len(a.shingles) + len(b.shingles) - n_both AS n_either,
    n_both / nullif(n_either, 0) AS jaccard"""

_BOTH_HAVE_SHINGLES = "len(a.shingles) > 0 AND len(b.shingles) > 0"

COUNTS_BY_BAND_LAYOUT = f"WITH signatures AS {CORPUS_SIGNATURES} " + " UNION ALL ".join(
    f"""
    SELECT {n_bands}::BIGINT AS n_bands, {width}::BIGINT AS band_width, *
    FROM {graph_counts(pairs(bands("signatures", even_ranges(n_bands, width))))}"""
    for n_bands, width in BAND_LAYOUTS
)

COUNTS_BY_SHINGLE_SIZE = " UNION ALL ".join(f"""(
    WITH signatures AS {signed_signatures("corpus_docs", size=size)}
    SELECT {size}::BIGINT AS shingle_size,
           (SELECT count(*) FROM signatures WHERE is_short) AS n_short, *
    FROM {graph_counts(pairs(bands("signatures")))})""" for size in SHINGLE_SIZES)

_UNSIGNED_PAIRS = pairs(bands(unsigned_signatures("corpus_docs"), even_ranges(16, 2)))

LABELS_BY_PROFILE = f"""
    SELECT doc_id, a.component AS signed_component, b.component AS unsigned_component,
           count(*) OVER (PARTITION BY a.component, b.component) = greatest(
               count(*) OVER (PARTITION BY a.component), count(*) OVER (PARTITION BY b.component)
           ) AS same_members
    FROM {LABELLED_CORPUS} a
    JOIN {labels_of_all("corpus_docs", _UNSIGNED_PAIRS)} b USING (doc_id)"""

AUDITED_PAIRS = f"""
    WITH signatures AS {_SIGNATURES_AND_SETS}
    SELECT src, dst, n_bands, similarity, jaccard FROM (
        SELECT src, dst, {shared_bands()} AS n_bands, {similarity()} AS similarity, {_OVERLAP}
        FROM {pairs(bands("signatures"))} {SIGNATURE_JOINS})"""

CLUSTER_COHESION = f"""
    WITH signatures AS {CORPUS_SIGNATURES},
    members AS (
        SELECT component AS src, doc_id AS dst FROM {components(pairs(bands("signatures")))}),
    scored AS (
        SELECT src, dst, {similarity()} AS similarity, {shared_bands()} AS n_bands
        FROM members {SIGNATURE_JOINS} WHERE src <> dst)
    SELECT src AS component, count(*) + 1 AS n_docs, min(similarity) AS min_similarity,
           avg(similarity) AS mean_similarity, first(dst ORDER BY similarity, dst) AS farthest_id,
           count(*) FILTER (n_bands = 0) AS n_indirect
    FROM scored GROUP BY src"""

ERRORS_BY_LENGTH = f"""
    WITH signatures AS {_SIGNATURES_AND_SETS},
    longest AS {signed_signatures("corpus_docs", max(SIGNATURE_LENGTHS))},
    truths AS (
        SELECT src, dst, {_OVERLAP}, unnest({list(SIGNATURE_LENGTHS)}) AS num_perm
        FROM review_pairs {SIGNATURE_JOINS} WHERE {_BOTH_HAVE_SHINGLES}),
    errors AS (
        SELECT num_perm, abs({similarity("num_perm")} - jaccard) AS error
        FROM truths JOIN longest a ON a.doc_id = src JOIN longest b ON b.doc_id = dst)
    SELECT num_perm::BIGINT AS num_perm, count(error) AS n_pairs,
           avg(error) AS mean_error, max(error) AS max_error
    FROM unnest({list(SIGNATURE_LENGTHS)}) lengths(num_perm) LEFT JOIN errors USING (num_perm)
    GROUP BY ALL"""

RECALL_BY_SIMILARITY = f"""
    WITH described AS {_SIGNATURES_AND_SETS},
    signatures AS {labels_of_all("described", pairs(bands("described")))},
    measured AS (
        SELECT {_OVERLAP}, {shared_bands()} > 0 AS banded, a.component = b.component AS clustered
        FROM review_pairs {SIGNATURE_JOINS} WHERE {_BOTH_HAVE_SHINGLES})
    SELECT 10 * n_both // n_either AS jaccard_bin, count(*) AS n_pairs,
           count(*) FILTER (banded) AS n_banded, count(*) FILTER (clustered) AS n_clustered,
           sum(1 - (1 - jaccard ** 3) ** 10) AS expected_banded
    FROM measured GROUP BY ALL"""

THRESHOLD_PREDICTIONS = f"""
    WITH scored AS {SCORED_PAIRS},
    best AS (
        SELECT k / 32 AS threshold
        FROM range(34) steps(k) LEFT JOIN scored ON (similarity >= k / 32) <> is_duplicate
        GROUP BY k ORDER BY count(pair_id), k DESC LIMIT 1)
    SELECT pair_id, similarity, (FROM best) AS threshold, similarity >= (FROM best) AS predicted
    FROM scored"""

# Isotonic regression via the max-min formula: the fitted value at similarity level i is the
# maximum over start <= i of the minimum over end >= i of the mean label in [start, end].
CALIBRATED_PROBABILITIES = f"""
    WITH scored AS {SCORED_PAIRS},
    levels AS (
        SELECT similarity AS level, count(*) FILTER (is_duplicate) AS positive, count(*) AS total
        FROM scored WHERE is_duplicate IS NOT NULL GROUP BY ALL),
    runs AS (
        SELECT s.level AS start, e.level, sum(e.positive) OVER run / sum(e.total) OVER run AS mean
        FROM levels s JOIN levels e ON s.level <= e.level
        WINDOW run AS (PARTITION BY s.level ORDER BY e.level)),
    fitted AS (
        SELECT level, max(least_mean) AS chance FROM (
            SELECT level, min(mean) OVER (PARTITION BY start ORDER BY level DESC) AS least_mean
            FROM runs)
        GROUP BY level)
    SELECT pair_id, similarity,
           coalesce(chance, (SELECT arg_min(chance, level) FROM fitted)) AS probability
    FROM scored ASOF LEFT JOIN fitted ON similarity >= level"""

LAYOUT_ERRORS = f"""
    WITH signatures AS {CORPUS_SIGNATURES},
    layouts AS (
        SELECT unnest(range(1, 32 // band_width + 1)) AS n_bands, band_width
        FROM range(1, 33) widths(band_width)),
    wrong AS (
        SELECT n_bands, band_width, is_duplicate FROM review_pairs {SIGNATURE_JOINS}
        JOIN layouts ON ({shared_bands("n_bands", "band_width")} > 0) <> is_duplicate),
    errors AS (
        SELECT n_bands, band_width, count(*) FILTER (NOT is_duplicate) AS n_false_hits,
               count(*) FILTER (is_duplicate) AS n_misses
        FROM layouts LEFT JOIN wrong USING (n_bands, band_width) GROUP BY ALL)
    SELECT *,
        row_number() OVER (ORDER BY n_false_hits + n_misses, n_bands, band_width) = 1 AS chosen
    FROM errors"""
