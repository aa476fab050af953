"""DuckDB SQL for the text queries, plus fragments reused by downstream queries."""

# DuckDB regexes lack the Unicode Alphabetic property. These are its code points, other than letters
# and letter numbers, in Greek, Hebrew, Arabic, Devanagari, Thai and the circled Latin letters.
_OTHER_ALPHABETIC = (
    r"\x{345}\x{5B0}-\x{5BD}\x{5BF}\x{5C1}\x{5C2}\x{5C4}\x{5C5}\x{5C7}"
    r"\x{610}-\x{61A}\x{64B}-\x{657}\x{659}-\x{65F}\x{670}"
    r"\x{900}-\x{903}\x{93A}\x{93B}\x{93E}-\x{94C}\x{94E}\x{94F}\x{955}-\x{957}\x{962}\x{963}"
    r"\x{E31}\x{E34}-\x{E3A}\x{E4D}\x{24B6}-\x{24E9}"
)
_ALNUM = r"\p{L}\p{Nl}0-9" + _OTHER_ALPHABETIC

ALNUM_TOKEN_LIST = f"""
    CASE WHEN coalesce(text, '') = '' OR regexp_matches(text, '^[^{_ALNUM}]+[{_ALNUM}]')
         THEN [''] ELSE [] END || regexp_extract_all(coalesce(text, ''), '[{_ALNUM}]+')"""
WORD_TOKEN_LIST = r"regexp_extract_all(coalesce(text, ''), '[\p{L}\p{N}_]+')"

RECORDS = "(SELECT DISTINCT id AS doc_id, text FROM crawl_records)"

NUMBERED_LINES = """(
    SELECT row_number() OVER (ORDER BY file_name, line_no) - 1 AS doc_id, file_name, line_no, text
    FROM corpus_lines WHERE text <> '')"""

SIGNED_HASH = "xor(('0x' || sha1(shingle)[1:8])::BIGINT, 2147483648) - 2147483648"
UNSIGNED_HASH = """
    ('0x' || sha1(shingle)[7:8] || sha1(shingle)[5:6] || sha1(shingle)[3:4] || sha1(shingle)[1:2]
    )::BIGINT"""


def _tokens_sql(documents: str, tokens_expr: str) -> str:
    return f"""(
        SELECT doc_id, generate_subscripts(tokens, 1) - 1 AS pos, unnest(tokens) AS token
        FROM (SELECT doc_id, {tokens_expr} AS tokens FROM {documents}))"""


def shingles(
    documents: str,
    tokens_expr: str = ALNUM_TOKEN_LIST,
    size: int = 3,
    min_tokens: int | None = None,
) -> str:
    """Build a subquery returning ``doc_id``, ``pos`` and ``shingle``."""
    lead_exprs = ", ".join(
        f"lead(token, {offset}) OVER in_order" for offset in range(size)
    )
    return f"""(
        SELECT doc_id, pos, shingle FROM (
            SELECT doc_id, pos, concat_ws(' ', {lead_exprs}) AS shingle,
                   count(*) OVER (PARTITION BY doc_id) AS n_tokens
            FROM {_tokens_sql(documents, tokens_expr)}
            WINDOW in_order AS (PARTITION BY doc_id ORDER BY pos))
        WHERE n_tokens >= {min_tokens or size} AND (pos = 0 OR pos + {size} <= n_tokens))"""


RECORD_SHINGLES = shingles(RECORDS, WORD_TOKEN_LIST, 2)

NON_EMPTY_LINES = "SELECT file_name, line_no, text FROM corpus_lines WHERE text <> ''"

FIRST_DOCUMENTS = "SELECT doc_id, text FROM corpus_docs ORDER BY doc_id LIMIT 1000"

REVIEW_PAIR_DOCUMENTS = """
    SELECT doc_id, text FROM corpus_docs
    WHERE doc_id IN (SELECT src FROM review_pairs UNION SELECT dst FROM review_pairs)"""

ALNUM_TOKENS = f"SELECT * FROM {_tokens_sql('corpus_docs', ALNUM_TOKEN_LIST)}"

WORD_TOKENS = (
    f"SELECT doc_id AS id, pos, token FROM {_tokens_sql(RECORDS, WORD_TOKEN_LIST)}"
)

TRIGRAMS = f"SELECT * FROM {shingles('corpus_docs')}"

BIGRAMS = f"SELECT doc_id AS id, pos, shingle FROM {RECORD_SHINGLES}"

SIGNED_HASHES = f"SELECT doc_id, pos, {SIGNED_HASH} AS h FROM {shingles('corpus_docs')}"

UNSIGNED_HASHES = (
    f"SELECT doc_id AS id, pos, {UNSIGNED_HASH} AS h FROM {RECORD_SHINGLES}"
)
