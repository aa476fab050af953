"""DuckDB SQL equivalents of the bucket and candidate pair queries."""

from twinsift.queries.candidates import UNEVEN_RANGES
from twinsift.queries.signatures_sql import (
    SIGNATURE_JOINS,
    CORPUS_SIGNATURES,
    bands,
    even_ranges,
    similarity,
    unsigned_signatures,
)
from twinsift.queries.text_sql import RECORDS


def star_edges(band_rows: str) -> str:
    """Build a subquery of star edges with columns ``band_idx``, ``band``, ``src`` and ``dst``."""
    return f"""(
        SELECT DISTINCT
            band_idx, band, min(doc_id) OVER (PARTITION BY band_idx, band) AS src, doc_id AS dst
        FROM {band_rows} QUALIFY src <> dst)"""


def pairs(band_rows: str) -> str:
    """Build a subquery of the distinct ``(src, dst)`` pairs in the star edges."""
    return f"(SELECT DISTINCT src, dst FROM {star_edges(band_rows)})"


def _with_texts(documents: str, band_rows: str) -> str:
    return f"""
        SELECT src, dst, a.text AS src_text, b.text AS dst_text FROM {pairs(band_rows)}
        JOIN {documents} a ON a.doc_id = src JOIN {documents} b ON b.doc_id = dst"""


RECORD_BANDS = bands(unsigned_signatures(RECORDS), even_ranges(16, 2))

ARCHIVED_BANDS = rf"""
    SELECT band_idx, array_to_string(
               [regexp_replace(printf('%08x', value::BIGINT), '(..)(..)(..)(..)', '\4\3\2\1')
                FOR value IN string_split(band, ' ')], '') AS band_hex, doc_id
    FROM {bands(CORPUS_SIGNATURES)}"""

BUCKET_SIZES = """
    SELECT band_idx::BIGINT AS band_idx, lower(hex(band)) AS band_hex,
           count(DISTINCT doc_id) AS n_docs, min(doc_id) AS min_id
    FROM archive_bands GROUP BY ALL"""

STORED_STAR_EDGES = f"""
    SELECT band_idx::BIGINT AS band_idx, lower(hex(band)) AS band_hex, src, dst
    FROM {star_edges("archive_bands")}"""

CANDIDATE_PAIRS = f"SELECT * FROM {pairs(bands(CORPUS_SIGNATURES))}"

UNEVEN_BAND_PAIRS = f"""
    SELECT src, dst, count(*) AS n_bands
    FROM {star_edges(bands(CORPUS_SIGNATURES, UNEVEN_RANGES))} GROUP BY ALL"""

CORPUS_PAIR_TEXTS = _with_texts("corpus_docs", bands(CORPUS_SIGNATURES))

RECORD_PAIR_TEXTS = _with_texts(RECORDS, RECORD_BANDS)

CLOSEST_MATES = f"""
    WITH signatures AS {CORPUS_SIGNATURES}, band_rows AS {bands("signatures")},
    mates AS (
        SELECT DISTINCT x.doc_id AS src, y.doc_id AS dst
        FROM band_rows x JOIN band_rows y USING (band_idx, band) WHERE x.doc_id <> y.doc_id),
    scored AS (SELECT src, dst, {similarity()} AS similarity FROM mates {SIGNATURE_JOINS})
    SELECT src AS doc_id, dst AS mate_id, similarity FROM scored
    QUALIFY row_number() OVER (PARTITION BY src ORDER BY similarity DESC, dst) = 1"""
