"""DuckDB SQL equivalents of the clustering queries."""

from twinsift.functions.coefficients import signed_coefficients
from twinsift.queries.candidates_sql import CANDIDATE_PAIRS, RECORD_BANDS, pairs
from twinsift.queries.graph_sql import symmetrize, components, member_lists
from twinsift.queries.signatures_sql import (
    SIGNATURE_JOINS,
    CORPUS_SIGNATURES,
    bands,
    even_ranges,
    signed_signatures,
    similarity,
)
from twinsift.queries.text_sql import RECORDS


def labels_of_all(documents: str, edges: str) -> str:
    """Build a subquery that adds a ``component`` label to every document."""
    return f"""(
        SELECT d.*, coalesce(component, doc_id) AS component
        FROM {documents} d LEFT JOIN {components(edges)} USING (doc_id))"""


def default_pairs(documents: str) -> str:
    """Build a subquery of the documents' candidate pairs under the default signed profile."""
    return pairs(bands(signed_signatures(documents)))


LABELLED_CORPUS = labels_of_all("corpus_docs", default_pairs("corpus_docs"))

DOCUMENT_CLUSTERS = member_lists(components(default_pairs("documents")))

CORPUS_LABELS = f"SELECT doc_id, component FROM {LABELLED_CORPUS}"

_LONG_BANDS = bands("(FROM signatures WHERE NOT is_short)")

LABELS_WITHOUT_SHORT_LINKS = f"""
    WITH signatures AS {CORPUS_SIGNATURES}
    SELECT doc_id, is_short, component FROM {labels_of_all("signatures", pairs(_LONG_BANDS))}"""

_STRICT_BANDS = bands(signed_signatures("corpus_docs", 128, 5, 2), even_ranges(18, 7))

STRICT_LABELS = f"""
    SELECT doc_id, component FROM {labels_of_all("corpus_docs", pairs(_STRICT_BANDS))}"""

VERIFIED_LABELS = f"""
    WITH signatures AS {CORPUS_SIGNATURES},
    kept AS (
        SELECT src, dst FROM {pairs(bands("signatures"))} {SIGNATURE_JOINS}
        WHERE {similarity()} >= 0.75)
    SELECT doc_id, component FROM {labels_of_all("corpus_docs", "kept")}"""

REPRESENTATIVES = f"""
    WITH RECURSIVE members AS MATERIALIZED (
        SELECT doc_id, dense_rank() OVER (ORDER BY band_idx, band) AS bucket
        FROM {bands(CORPUS_SIGNATURES)} QUALIFY count(*) OVER (PARTITION BY band_idx, band) > 1),
    contenders AS MATERIALIZED (
        SELECT row_number() OVER (ORDER BY doc_id) AS place, doc_id, list(bucket) AS buckets
        FROM members GROUP BY doc_id),
    walk(place, doc_id, kept, taken) AS (
        SELECT 0::BIGINT, NULL::BIGINT, false, []::BIGINT[]
        UNION ALL
        SELECT c.place, c.doc_id, NOT list_has_any(taken, buckets),
               if(list_has_any(taken, buckets), taken, taken || buckets)
        FROM walk w JOIN contenders c ON c.place = w.place + 1),
    holders AS (SELECT bucket, doc_id AS holder FROM members JOIN walk USING (doc_id) WHERE kept)
    SELECT doc_id, coalesce(min(holder) = doc_id, true) AS kept,
           coalesce(min(holder), doc_id) AS kept_id
    FROM corpus_docs LEFT JOIN members USING (doc_id) LEFT JOIN holders USING (bucket)
    GROUP BY doc_id"""


def _recluster_roots(labelled_docs: str, seed: int) -> str:
    roots = f"(SELECT doc_id, text FROM {labelled_docs} WHERE doc_id = component)"
    coefficient_rows = ", ".join(
        str((i, *pair)) for i, pair in enumerate(signed_coefficients(32, seed))
    )
    return f"""(
        WITH hash_coefficients(perm_idx, signed_a, signed_b) AS (VALUES {coefficient_rows})
        SELECT * FROM {labels_of_all(roots, default_pairs(roots))})"""


ROOTS_AFTER_THREE_PASSES = f"""
    WITH p0 AS (SELECT *, doc_id AS component FROM corpus_docs),
    p1 AS MATERIALIZED {_recluster_roots("p0", 0)},
    p2 AS MATERIALIZED {_recluster_roots("p1", 1)},
    p3 AS MATERIALIZED {_recluster_roots("p2", 2)}
    SELECT p1.doc_id,
           CASE WHEN p1.doc_id <> p1.component THEN 1 WHEN p1.doc_id <> p2.component THEN 2
                WHEN p1.doc_id <> p3.component THEN 3 END::BIGINT AS pass_no, p3.component
    FROM p1 JOIN p2 ON p2.doc_id = p1.component JOIN p3 ON p3.doc_id = p2.component"""

RECORD_LABELS = f"""
    SELECT doc_id AS id, component, count(*) OVER (PARTITION BY component) AS n_records
    FROM {labels_of_all(RECORDS, pairs(RECORD_BANDS))}"""

STORED_BAND_LABELS = f"SELECT * FROM {components(pairs('archive_bands'))}"

CLUSTER_TEXTS = f"""
    SELECT component, doc_id, doc_id = component AS is_root, text FROM {LABELLED_CORPUS}
    QUALIFY count(*) OVER (PARTITION BY component) > 1"""

PATHS_TO_ROOTS = f"""
    WITH RECURSIVE steps AS MATERIALIZED {symmetrize(f"({CANDIDATE_PAIRS})")},
    paths(doc_id, component, hops, via_id) USING KEY (doc_id) AS (
        SELECT doc_id, component, 0::BIGINT, NULL::BIGINT
        FROM {components("steps")} WHERE doc_id = component
        UNION ALL
        SELECT dst, component, hops + 1, min(src) FROM paths JOIN steps ON src = doc_id
        WHERE dst NOT IN (SELECT doc_id FROM recurring.paths) GROUP BY dst, component, hops)
    SELECT * FROM paths"""
