"""DuckDB SQL that recomputes the results of the incremental update queries from scratch."""

from twinsift.queries.clusters_sql import LABELLED_CORPUS, default_pairs, labels_of_all
from twinsift.queries.graph_sql import components
from twinsift.queries.signatures_sql import bands, signed_signatures

LATEST_DELIVERIES = """(
    SELECT doc_id, text, delivery_id FROM doc_feed
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY fetched_at DESC, delivery_id DESC) = 1
)"""

_CURRENT_TEXTS = f"""(
    FROM {LATEST_DELIVERIES}
    UNION ALL SELECT doc_id, text, NULL FROM corpus_docs ANTI JOIN doc_feed USING (doc_id))"""

MERGED_LABELS = f"""
    SELECT doc_id, earlier.component AS old_component, later.component
    FROM {components("(FROM match_edges UNION ALL FROM late_edges)")} later
    LEFT JOIN {components("match_edges")} earlier USING (doc_id)"""

CURRENT_BANDS = f"""
    WITH texts AS {_CURRENT_TEXTS}
    SELECT doc_id, band_idx, band, delivery_id
    FROM {bands(signed_signatures("texts"))} JOIN texts USING (doc_id)"""

CURRENT_LABELS = f"""
    WITH texts AS {_CURRENT_TEXTS}
    SELECT doc_id, earlier.component AS old_component, later.component
    FROM {labels_of_all("texts", default_pairs("texts"))} later
    LEFT JOIN {LABELLED_CORPUS} earlier USING (doc_id)"""
