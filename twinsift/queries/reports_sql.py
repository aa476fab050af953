"""DuckDB SQL for the report queries."""

from twinsift.queries.candidates_sql import pairs, star_edges
from twinsift.queries.clusters_sql import LABELLED_CORPUS, default_pairs, labels_of_all
from twinsift.queries.graph_sql import components
from twinsift.queries.signatures_sql import CORPUS_SIGNATURES, bands, signed_signatures
from twinsift.queries.text_sql import ALNUM_TOKEN_LIST, NUMBERED_LINES


def graph_counts(edges: str) -> str:
    """Build a single-row subquery of graph statistics.

    The columns are ``n_edges``, ``n_clusters``, ``n_duplicates`` and ``largest_cluster``.
    """
    return f"""(
        WITH edges AS MATERIALIZED {edges}
        SELECT (SELECT count(*) FROM edges) AS n_edges, count(*) AS n_clusters,
               coalesce(sum(n - 1), 0)::BIGINT AS n_duplicates,
               coalesce(max(n), 0) AS largest_cluster
        FROM (SELECT count(*) AS n FROM {components("edges")} GROUP BY component))"""


STAGE_COUNTS = f"""
    WITH signatures AS {signed_signatures(NUMBERED_LINES)}, band_rows AS {bands("signatures")},
    buckets AS (SELECT count(*) AS n FROM band_rows GROUP BY band_idx, band)
    SELECT (SELECT count(*) FROM corpus_lines) AS n_lines,
           (SELECT count(*) FROM signatures) AS n_docs,
           (SELECT count(*) FROM signatures WHERE is_short) AS n_short,
           (SELECT count(*) FROM buckets) AS n_buckets,
           (SELECT count(*) FROM buckets WHERE n > 1) AS n_shared_buckets, *
    FROM {graph_counts(pairs("band_rows"))}"""

FILE_DUPLICATE_RATES = f"""
    WITH lines AS {NUMBERED_LINES}, labelled AS {labels_of_all("lines", default_pairs("lines"))},
    counts AS (
        SELECT files.file_name, count(d.doc_id) AS n_docs,
               count(*) FILTER (d.is_short) AS n_short,
               count(*) FILTER (d.doc_id <> d.component) AS n_duplicates,
               count(*) FILTER (d.file_name <> root.file_name) AS n_foreign
        FROM (SELECT DISTINCT file_name FROM corpus_lines) files
        LEFT JOIN (SELECT *, len({ALNUM_TOKEN_LIST}) < 3 AS is_short FROM labelled) d
            ON d.file_name = files.file_name
        LEFT JOIN lines root ON root.doc_id = d.component
        GROUP BY ALL)
    SELECT *, n_duplicates / nullif(n_docs, 0) AS duplicate_share FROM counts"""

BAND_PROFILES = f"""
    WITH band_rows AS {bands(CORPUS_SIGNATURES)},
    buckets AS (SELECT band_idx, count(*) AS n FROM band_rows GROUP BY band_idx, band),
    firsts AS (SELECT min(band_idx) AS first_band FROM {star_edges("band_rows")} GROUP BY src, dst)
    SELECT band_idx, count(n) AS n_buckets, count(*) FILTER (n > 1) AS n_shared,
           coalesce(max(n), 0) AS largest_bucket,
           coalesce(sum(n - 1), 0)::BIGINT AS n_star_edges,
           coalesce(sum(n * (n - 1) // 2), 0)::BIGINT AS n_all_pairs,
           (SELECT count(*) FROM firsts WHERE first_band = band_idx) AS n_new_edges
    FROM range(10) indexes(band_idx) LEFT JOIN buckets USING (band_idx) GROUP BY band_idx"""

CLUSTER_SIZE_COUNTS = f"""
    SELECT cluster_size, count(*) AS n_clusters, sum(cluster_size)::BIGINT AS n_docs,
           coalesce(sum(n_chars), 0)::BIGINT AS duplicate_chars
    FROM (
        SELECT count(*) AS cluster_size, sum(length(text)) FILTER (doc_id <> component) AS n_chars
        FROM {LABELLED_CORPUS} GROUP BY component)
    GROUP BY cluster_size"""

TEN_LARGEST_CLUSTERS = f"""
    SELECT row_number() OVER (ORDER BY count(*) DESC, component) AS place, component,
           count(*) AS n_docs, count(DISTINCT coalesce(text, '')) AS n_texts,
           count(*) FILTER (len({ALNUM_TOKEN_LIST}) < 3) AS n_short,
           max(text) FILTER (doc_id = component) AS root_text
    FROM {LABELLED_CORPUS} GROUP BY component HAVING count(*) > 1 QUALIFY place <= 10"""

SOURCE_OVERLAP = f"""
    SELECT coalesce(root.source, '') AS root_source, coalesce(copy.source, '') AS member_source,
           count(*) AS n_docs, count(DISTINCT component) AS n_clusters
    FROM {labels_of_all("documents", default_pairs("documents"))} copy
    JOIN documents root ON root.doc_id = component
    WHERE copy.doc_id <> component GROUP BY ALL"""
