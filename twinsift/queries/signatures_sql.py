"""DuckDB SQL for the signature queries.

Products are computed exactly in 128 bits and then wrapped to 64 bits.
"""

from collections.abc import Iterable

from twinsift.queries.text_sql import (
    RECORDS,
    SIGNED_HASH,
    UNSIGNED_HASH,
    WORD_TOKEN_LIST,
    shingles,
)

_PRIME = 2**61 - 1
_LOW_32 = 2**32 - 1
_LOW_64 = 2**64 - 1

_SIGNED_VALUE = f"""
    min((((h::HUGEINT * signed_a + signed_b + {2**63 + 2**96}) & {_LOW_64}) - {2**63}) % {_PRIME})
    & {_LOW_32}"""
_UNSIGNED_VALUE = f"""
    min((((h::HUGEINT * unsigned_a + unsigned_b) & {_LOW_64}) % {_PRIME}) & {_LOW_32})"""


def _signatures(
    documents: str, hashes: str, minhash_expr: str, positions: range
) -> str:
    return f"""(
        SELECT doc_id, minima IS NULL AS is_short,
               coalesce(minima, repeat([{_LOW_32}::BIGINT], {len(positions)})) AS signature
        FROM {documents} LEFT JOIN (
            SELECT doc_id, list(value ORDER BY perm_idx) AS minima FROM (
                SELECT doc_id, perm_idx, ({minhash_expr})::BIGINT AS value
                FROM (SELECT doc_id, h, unnest({positions}) AS perm_idx FROM ({hashes}))
                JOIN hash_coefficients USING (perm_idx)
                GROUP BY doc_id, perm_idx)
            GROUP BY doc_id) USING (doc_id))"""


def signed_signatures(
    documents: str, num_perm: int = 32, size: int = 3, min_tokens: int | None = None
) -> str:
    """Build a signed MinHash subquery of ``doc_id``, ``is_short`` and a ``signature`` list."""
    shingle_rows = shingles(documents, size=size, min_tokens=min_tokens)
    hashes = f"SELECT DISTINCT doc_id, {SIGNED_HASH} AS h FROM {shingle_rows}"
    return _signatures(documents, hashes, _SIGNED_VALUE, range(num_perm))


def unsigned_signatures(
    documents: str, shingle_hash: str = UNSIGNED_HASH, positions: range = range(32)
) -> str:
    """Build an unsigned MinHash subquery of ``doc_id``, ``is_short`` and a ``signature`` list."""
    shingle_rows = shingles(documents, WORD_TOKEN_LIST, 2)
    hashes = f"SELECT DISTINCT doc_id, {shingle_hash} AS h FROM {shingle_rows}"
    return _signatures(documents, hashes, _UNSIGNED_VALUE, positions)


def even_ranges(n_bands: int, width: int) -> list[tuple[int, int]]:
    """Return the inclusive position ranges of contiguous, equal-width bands."""
    return [
        (band_idx * width, (band_idx + 1) * width - 1) for band_idx in range(n_bands)
    ]


def bands(
    signatures: str, ranges: Iterable[tuple[int, int]] = tuple(even_ranges(10, 3))
) -> str:
    """Build a subquery returning ``doc_id``, ``band_idx`` and ``band`` as a decimal string."""
    band_keys = ", ".join(
        f"array_to_string(signature[{lo + 1}:{hi + 1}], ' ')" for lo, hi in ranges
    )
    return f"""(
        SELECT doc_id, generate_subscripts(keys, 1) - 1 AS band_idx, unnest(keys) AS band
        FROM (SELECT doc_id, [{band_keys}] AS keys FROM {signatures}))"""


def similarity(num_perm: int | str = 32) -> str:
    """Build an expression estimating the Jaccard similarity of ``a.signature`` and ``b.signature``.

    The estimate is the fraction of the first ``num_perm`` positions that match.
    """
    return f"""(
        len(list_filter(range(1, {num_perm} + 1), lambda i: a.signature[i] = b.signature[i]))
        / {num_perm})"""


def shared_bands(n_bands: int | str = 10, width: int | str = 3) -> str:
    """Build an expression counting the bands where ``a.signature`` and ``b.signature`` match."""
    band_slice = f"signature[i * {width} + 1:(i + 1) * {width}]"
    return (
        f"len(list_filter(range({n_bands}), lambda i: a.{band_slice} = b.{band_slice}))"
    )


CORPUS_SIGNATURES = signed_signatures("corpus_docs")

SIGNATURE_JOINS = (
    "JOIN signatures a ON a.doc_id = src JOIN signatures b ON b.doc_id = dst"
)

_VALUES = (
    "generate_subscripts(signature, 1) - 1 AS perm_idx, unnest(signature) AS value"
)

SIGNED_VALUES = f"SELECT doc_id, {_VALUES} FROM {CORPUS_SIGNATURES}"

UNSIGNED_VALUES = f"SELECT doc_id AS id, {_VALUES} FROM {unsigned_signatures(RECORDS)}"

FIXED_BANDS = f"SELECT * FROM {bands(CORPUS_SIGNATURES)}"

DERIVED_BANDS = f"""
    WITH signatures AS {unsigned_signatures(RECORDS)}
    SELECT doc_id AS id, 16::BIGINT AS requested, band_idx, band
    FROM {bands("signatures", even_ranges(16, 2))}
    UNION ALL SELECT doc_id, 9, band_idx, band FROM {bands("signatures", even_ranges(10, 3))}"""

SCORED_PAIRS = f"""(
    WITH signatures AS {CORPUS_SIGNATURES}
    SELECT review_pairs.*, {similarity()} AS similarity FROM review_pairs {SIGNATURE_JOINS})"""

PAIR_SIMILARITIES = f"SELECT pair_id, src, dst, similarity FROM {SCORED_PAIRS}"
