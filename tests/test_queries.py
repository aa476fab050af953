"""Compare built-in queries with their DuckDB reference SQL on sample, edge-case and empty tables."""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests import brute_force
from tests.support import assert_matches_sql, assert_rows_equal, read_table_rows
from twinsift.functions.coefficients import signed_coefficients
from twinsift.queries import (
    candidates,
    candidates_sql,
    clusters,
    clusters_sql,
    graph,
    graph_sql,
    reports,
    reports_sql,
    signatures,
    signatures_sql,
    text,
    text_sql,
    tuning,
    tuning_sql,
    upkeep,
    upkeep_sql,
)

REFERENCE_SQL = {
    candidates.bucket_star_edges: candidates_sql.STORED_STAR_EDGES,
    candidates.candidate_edges: candidates_sql.CANDIDATE_PAIRS,
    candidates.candidate_edges_custom_ranges: candidates_sql.UNEVEN_BAND_PAIRS,
    candidates.closest_bucket_mate: candidates_sql.CLOSEST_MATES,
    candidates.duplicate_pairs: candidates_sql.RECORD_PAIR_TEXTS,
    candidates.export_band_rows: candidates_sql.ARCHIVED_BANDS,
    candidates.lsh_buckets: candidates_sql.BUCKET_SIZES,
    candidates.pair_texts: candidates_sql.CORPUS_PAIR_TEXTS,
    clusters.cluster_in_passes: clusters_sql.ROOTS_AFTER_THREE_PASSES,
    clusters.cluster_link_paths: clusters_sql.PATHS_TO_ROOTS,
    clusters.cluster_stored_bands: clusters_sql.STORED_BAND_LABELS,
    clusters.cluster_texts: clusters_sql.CLUSTER_TEXTS,
    clusters.duplicate_clusters: clusters_sql.DOCUMENT_CLUSTERS,
    clusters.duplicate_labels: clusters_sql.CORPUS_LABELS,
    clusters.duplicate_labels_custom: clusters_sql.STRICT_LABELS,
    clusters.duplicate_labels_skip_short: clusters_sql.LABELS_WITHOUT_SHORT_LINKS,
    clusters.record_clusters: clusters_sql.RECORD_LABELS,
    clusters.select_representatives: clusters_sql.REPRESENTATIVES,
    clusters.similarity_filtered_clusters: clusters_sql.VERIFIED_LABELS,
    graph.components_round_cap: graph_sql.EDGES_AFTER_TEN_ROUNDS,
    graph.connected_components: graph_sql.NON_ROOT_LABELS,
    graph.edge_changes: graph_sql.ADDED_EDGES,
    graph.group_clusters: graph_sql.COMPONENT_MEMBERS,
    graph.large_star: graph_sql.LARGE_STAR_EDGES,
    graph.orient_edges: graph_sql.ORIENTED_EDGES,
    graph.small_star: graph_sql.SMALL_STAR_EDGES,
    graph.symmetrize_edges: graph_sql.SYMMETRIC_EDGES,
    graph.write_cluster_lines: graph_sql.COMPONENT_LINES,
    reports.band_bucket_profile: reports_sql.BAND_PROFILES,
    reports.cluster_size_distribution: reports_sql.CLUSTER_SIZE_COUNTS,
    reports.file_duplicate_rates: reports_sql.FILE_DUPLICATE_RATES,
    reports.largest_clusters: reports_sql.TEN_LARGEST_CLUSTERS,
    reports.run_summary: reports_sql.STAGE_COUNTS,
    reports.source_overlap: reports_sql.SOURCE_OVERLAP,
    signatures.lsh_bands_derived: signatures_sql.DERIVED_BANDS,
    signatures.lsh_bands_fixed: signatures_sql.FIXED_BANDS,
    signatures.minhash_signed: signatures_sql.SIGNED_VALUES,
    signatures.minhash_unsigned: signatures_sql.UNSIGNED_VALUES,
    signatures.signature_similarity: signatures_sql.PAIR_SIMILARITIES,
    text.drop_empty_lines: text_sql.NON_EMPTY_LINES,
    text.hash_shingles_signed: text_sql.SIGNED_HASHES,
    text.hash_shingles_unsigned: text_sql.UNSIGNED_HASHES,
    text.head_documents: text_sql.FIRST_DOCUMENTS,
    text.lookup_documents: text_sql.REVIEW_PAIR_DOCUMENTS,
    text.shingle_sliding: text_sql.TRIGRAMS,
    text.shingle_strict: text_sql.BIGRAMS,
    text.tokenize_alnum: text_sql.ALNUM_TOKENS,
    text.tokenize_word: text_sql.WORD_TOKENS,
    tuning.band_recall_curve: tuning_sql.RECALL_BY_SIMILARITY,
    tuning.banding_sweep: tuning_sql.COUNTS_BY_BAND_LAYOUT,
    tuning.calibrate_similarity: tuning_sql.CALIBRATED_PROBABILITIES,
    tuning.candidate_pair_audit: tuning_sql.AUDITED_PAIRS,
    tuning.cluster_cohesion: tuning_sql.CLUSTER_COHESION,
    tuning.fit_band_layout: tuning_sql.LAYOUT_ERRORS,
    tuning.fit_similarity_threshold: tuning_sql.THRESHOLD_PREDICTIONS,
    tuning.profile_agreement: tuning_sql.LABELS_BY_PROFILE,
    tuning.shingle_size_sweep: tuning_sql.COUNTS_BY_SHINGLE_SIZE,
    tuning.signature_error_by_length: tuning_sql.ERRORS_BY_LENGTH,
    upkeep.band_index_upsert: upkeep_sql.CURRENT_BANDS,
    upkeep.components_merge_edges: upkeep_sql.MERGED_LABELS,
    upkeep.recluster_after_feed: upkeep_sql.CURRENT_LABELS,
}


class TestStatements:
    @pytest.fixture(scope="class")
    @classmethod
    def comparisons(cls, request, spark, data_dir):
        """Run the selected comparisons concurrently, since each mostly waits on small Spark jobs."""

        def compare(query):
            assert_matches_sql(query(spark, data_dir), REFERENCE_SQL[query], data_dir)

        tests = [item for item in request.session.items if item.cls is cls]
        selected_queries = dict.fromkeys(
            test.callspec.params["query"] for test in tests
        )
        with ThreadPoolExecutor(4) as pool:
            yield {query: pool.submit(compare, query) for query in selected_queries}

    @pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
    def test_query_matches_reference_sql(self, comparisons, query):
        comparisons[query].result()


def test_seed_sweep(spark, data_dir):
    texts = dict(read_table_rows(data_dir, "corpus_docs"))
    expected = []
    for seed in tuning.SEEDS:
        pairs = brute_force.candidate_pairs(texts, signed_coefficients(32, seed))
        sizes = Counter(brute_force.components(pairs).values()).values()
        n_duplicates = sum(sizes) - len(sizes)
        expected.append(
            (seed, len(pairs), len(sizes), n_duplicates, max(sizes, default=0))
        )
    assert_rows_equal(tuning.seed_sweep(spark, data_dir), expected)
