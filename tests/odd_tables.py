"""Builders for a small edge-case dataset. All texts and malformed bytes are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from twinsift.functions.coefficients import signed_coefficients, unsigned_coefficients
from twinsift.sources.tables import SCHEMAS

EXTREME_IDS = [-(2**63), -1, 0, 2**31, 2**63 - 1]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "!!!",
    "yes",
    "no",
    "two words",
    "!a b",
    "a b!",
    "a_b c",
    "м'яч Їжак",
    "x² ٣ Ⅳ",
    "कि ताब घर",
    "\U0001f600\U0001f600 smile at \U00010335\U00010332",
    "e\u0301te\u0301 a\u00a0b\u0085c\u2028d",
    "one\ntwo\r\nthree\tfour\n",
    "same same same same same same",
    "x" * 5000,
]

BOILERPLATE_NOTICE = "all rights are kept by the owners of this made up site"

DIRTY_FILES = [
    (
        "b.txt",
        b"\xef\xbb\xbffirst line of b\r\n\r\nthird \xff line\rfourth \xe2\x82 line",
    ),
    (
        "A.txt.gz",
        b"\xef\xbb\xbfpacked line one\n\npacked \xf0\x9f\x98 two\nfirst line of b\n",
    ),
    ("a10.txt", b"\n\n \n\xef\xbb\xbfa mark inside\n"),
    ("a9.log", "kept\u2028together\u0085still\x0bhere\x00too\n".encode()),
    ("empty.txt", b""),
    ("empty.txt.gz", b""),
    ("only-mark.txt", b"\xef\xbb\xbf"),
    ("surrogate.txt", b"half \xed\xa0\x80 and overlong \xc0\xaf and lone \x80\x80"),
    ("_leftover.txt", b"never read\n"),
    (".hidden.txt", b"never read\n"),
]

# Noon UTC on the day before daylight saving time starts in the test session's time zone.
FEED_START = datetime(2024, 3, 9, 12, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ltz": pa.timestamp("us", "UTC"),
}


def random_words(rng: random.Random, n_words: int) -> list[str]:
    return [f"w{rng.randrange(5000)}" for _ in range(n_words)]


def make_texts(seed: int = 0) -> list[str | None]:
    """Generate edge cases, unrelated texts, a chain of near-duplicates and templated texts.

    A third of the result consists of copies of one boilerplate notice.
    """
    rng = random.Random(seed)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(random_words(rng, rng.randint(3, 40))) for _ in range(20)),
    ]
    chain_words = random_words(rng, 160)
    template_words = random_words(rng, 30)
    texts += [" ".join(chain_words[start : start + 30]) for start in range(0, 130, 5)]
    texts += [" ".join([*template_words, *random_words(rng, 2)]) for _ in range(16)]
    texts += [BOILERPLATE_NOTICE] * (len(texts) // 2)
    rng.shuffle(texts)
    return texts


def make_edges(seed: int = 0) -> list[tuple[int, int]]:
    """Generate edges covering paths, a random subgraph, self-loops, duplicates and extreme IDs.

    One hub node accounts for a third of the edges.
    """
    rng = random.Random(seed)
    shuffled_nodes = rng.sample(range(1000, 1060), 60)
    edges = [(node, node + 1) for node in range(100, 140)]
    edges += zip(shuffled_nodes, shuffled_nodes[1:])
    edges += [(rng.randrange(2000, 2060), rng.randrange(2000, 2060)) for _ in range(60)]
    edges += [(5, 5), (7, 8), (8, 7), (7, 8), *zip(EXTREME_IDS, EXTREME_IDS[2:])]
    edges += [(3040, node) for node in range(3000, 3000 + len(edges) // 2)]
    rng.shuffle(edges)
    return edges


def deliveries(
    doc_ids: list[int], texts: list[str | None], seed: int = 0
) -> list[tuple]:
    """Generate a feed with tied versions, exact one-hour and one-day gaps, late rows and duplicates."""
    rng = random.Random(seed)
    ids = [*rng.sample(doc_ids, 25), *range(-20, -10), *[doc_ids[0]] * 15]
    rows = []
    for delivery_id in rng.sample(range(-50, 5000), 70):
        fetched_at = FEED_START + timedelta(
            hours=12 * rng.randrange(9), microseconds=rng.randrange(2)
        )
        delay = timedelta(
            hours=rng.choice([0, 1, 1, 70]), microseconds=rng.randrange(2)
        )
        rows.append(
            (
                delivery_id,
                rng.choice(ids),
                rng.choice(texts),
                fetched_at,
                fetched_at + delay,
            )
        )
    return rows + rows[:10]


def make_band_rows(seed: int = 0) -> list[tuple[int, bytes, int]]:
    """Generate LSH band rows with a hot key, keys shared across bands, missing bands and duplicates."""
    rng = random.Random(seed)
    rows = [
        (band_idx, bytes([255 if doc_id % 3 == 0 else rng.randrange(200)]) * 12, doc_id)
        for doc_id in [*EXTREME_IDS, *range(10, 70)]
        for band_idx in rng.sample(range(3), rng.randint(1, 3))
    ]
    return rows + rows[::7]


def edge_case_rows() -> dict[str, list[tuple]]:
    rng = random.Random(1)
    texts = make_texts()
    doc_ids = [
        *EXTREME_IDS,
        *rng.sample(range(10, 300_000), len(texts) - len(EXTREME_IDS)),
    ]
    record_ids = ["", "\uff5e", "\U0001f600", "B", "a", *map(str, range(len(texts)))]
    records = list(zip(record_ids, texts))
    file_names = ["B.txt", "a10.txt", "a9.txt", "a-1.txt", "a_1.txt"]
    lines = [
        (
            rng.choice(file_names),
            3 * i + 1,
            " ".join((text or "").split("\n")).replace("\r", ""),
        )
        for i, text in enumerate(texts)
    ]
    lines += [
        ("mirror.txt", line_no, text)
        for name, line_no, text in lines
        if name == "B.txt"
    ]
    review_doc_ids = [*doc_ids, None, 7, *[doc_ids[9]] * 60]
    return {
        "corpus_docs": list(zip(doc_ids, texts)),
        "documents": [
            (*row, rng.choice([None, "", "web", "Web"])) for row in zip(doc_ids, texts)
        ],
        "crawl_records": records + records[::9],
        "corpus_lines": [*lines, ("blank.txt", 1, ""), ("blank.txt", 2, "")],
        "corpus_files": DIRTY_FILES,
        "doc_feed": deliveries(doc_ids, texts),
        "review_pairs": [
            (
                pair_id,
                rng.choice(review_doc_ids),
                rng.choice(review_doc_ids),
                rng.choice([True, False, None]),
            )
            for pair_id in range(150)
        ],
        "archive_bands": make_band_rows(),
        "match_edges": make_edges(),
        "late_edges": [
            (120, 1030),
            (3, 3001),
            (7, 8),
            (9, 9),
            (5, 6),
            (50, 51),
            (2001, 3001),
        ]
        * 2,
    }


def write(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table in ``SCHEMAS`` as Parquet; tables without rows are written empty."""
    unsigned = unsigned_coefficients(32) + unsigned_coefficients(96, seed=1)
    pairs = zip(signed_coefficients(128), unsigned)
    tables = {
        **tables,
        "hash_coefficients": [(i, *s, *u) for i, (s, u) in enumerate(pairs)][::-1],
    }
    for name, ddl in SCHEMAS.items():
        fields = (field.split() for field in ddl.split(","))
        schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
        records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
