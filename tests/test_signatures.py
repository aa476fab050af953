from __future__ import annotations

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import brute_force, odd_tables
from tests.support import (
    assert_rows_equal,
    create_df,
    get_query_plan,
    session_settings,
    read_table_rows,
)
from twinsift.functions import minhash
from twinsift.functions.banding import Banding
from twinsift.functions.coefficients import signed_coefficients, unsigned_coefficients
from twinsift.operators.signatures import band_rows, compute_signatures
from twinsift.profiles import signed_profile, unsigned_profile
from twinsift.queries import signatures as queries
from twinsift.sources.tables import read_coefficients

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

hash_lists = st.lists(
    st.lists(st.integers(-(2**63), 2**63 - 1), max_size=5), min_size=1
)
coefficient_lists = st.lists(
    st.tuples(
        st.integers(1, brute_force.PRIME - 1), st.integers(0, brute_force.PRIME - 1)
    ),
    min_size=1,
    max_size=4,
)


@pytest.mark.parametrize(
    ("reduction", "expected"),
    [
        (minhash.signed_remainder, brute_force.signed_values),
        (minhash.unsigned_remainder, brute_force.unsigned_values),
    ],
)
@given(texts=hash_lists, coefficients=coefficient_lists)
@settings(database=None, deadline=None)
def test_wrapping_arithmetic_matches_arbitrary_precision(
    reduction, expected, texts, coefficients
):
    hashes = np.array([h for doc_hashes in texts for h in doc_hashes], np.int64)
    minima = minhash.segment_minima(
        hashes, np.array([*map(len, texts)]), coefficients, reduction
    )
    actual = minhash.unpack_signatures(minhash.pack(minima)).tolist()
    assert actual == [list(expected(doc_hashes, coefficients)) for doc_hashes in texts]


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize(
    ("profile", "expected"),
    [
        (signed_profile(), brute_force.signed_signature),
        (unsigned_profile(), brute_force.unsigned_signature),
    ],
)
def test_signatures_for_edge_case_and_long_texts(spark, profile, expected, ansi):
    texts = [
        *odd_tables.make_texts(),
        " ".join(str(n % 997) for n in range(70_000)) + " the end",
    ]
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        signatures_df = compute_signatures(
            create_df(spark, enumerate(texts), DOCUMENTS_SCHEMA), profile
        )
        rows = signatures_df.select(
            "doc_id", minhash.signature_values("signature"), "is_short"
        ).collect()
    expected_signatures = [expected(text) for text in texts]
    assert [tuple(values) for _, values, _ in sorted(rows)] == expected_signatures
    assert [row.is_short for row in sorted(rows)] == [
        set(v) == {2**32 - 1} for v in expected_signatures
    ]


def test_seeded_coefficients_match_stored_defaults(spark, sample_dir):
    assert signed_coefficients(32) == read_coefficients(
        spark, sample_dir, "signed", range(32)
    )
    assert unsigned_coefficients(32) == read_coefficients(
        spark, sample_dir, "unsigned", range(32)
    )


@pytest.mark.parametrize("seed", [1, 42, -7])
def test_signed_coefficients_match_jvm_rng(spark, seed):
    jvm_rng = spark._jvm.scala.util.Random(seed)
    for a, b in signed_coefficients(64, seed):
        assert a - 1 == jvm_rng.nextLong(brute_force.PRIME - 1)
        assert b == jvm_rng.nextLong(brute_force.PRIME)


def test_rejects_missing_coefficients(spark, sample_dir):
    with pytest.raises(ValueError, match="exactly one row"):
        read_coefficients(spark, sample_dir, "signed", range(129))


def test_custom_hash_and_coefficients(spark, data_dir):
    coefficients = [
        row[3:] for row in sorted(read_table_rows(data_dir, "hash_coefficients"))[32:96]
    ]

    def compute_expected_signature(text):
        shingles = brute_force.shingle_set(text, brute_force.word_tokens, 2)
        hashes = [zlib.crc32(shingle.encode()) for shingle in shingles]
        return " ".join(map(str, brute_force.unsigned_values(hashes, coefficients)))

    records = dict(read_table_rows(data_dir, "crawl_records"))
    expected = [
        (record_id, compute_expected_signature(text))
        for record_id, text in records.items()
    ]
    assert_rows_equal(queries.minhash_custom_hash(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("banding", "n_bands", "last"),
    [
        (Banding.fixed(10, 3), 10, [27, 28, 29]),
        (Banding.derived(32, 16), 16, [30, 31]),
        (Banding.derived(32, 12), 16, [30, 31]),
        (Banding.derived(32, 9), 10, [27, 28, 29]),
        (Banding.of([(0, 4), (3, 3)]), 2, [3]),
    ],
)
def test_bands_are_signature_slices(spark, banding, n_bands, last):
    signatures_df = create_df(
        spark, [(1, np.arange(32, dtype="<u4").tobytes())], "n int, signature binary"
    )
    bands_df = band_rows(signatures_df, signed_profile().with_banding(banding))
    rows = sorted(
        bands_df.select("band_idx", minhash.signature_values("band")).collect()
    )
    assert (len(rows), tuple(rows[-1])) == (n_bands, (n_bands - 1, last))


@pytest.mark.parametrize(
    "build",
    [
        lambda: signed_profile(n_bands=11),
        lambda: signed_profile(num_perm=0),
        lambda: signed_profile(shingle_size=0),
        lambda: signed_profile(min_tokens=0),
        lambda: signed_profile(n_bands=0),
        lambda: signed_profile(band_width=-1),
        lambda: signed_profile(coefficients=[(1, 0)]),
        lambda: unsigned_profile(n_bands=33),
        lambda: signed_profile().with_banding(Banding.of([(30, 32)])),
        lambda: Banding.of([(3, 2)]),
        lambda: Banding.of([]),
    ],
)
def test_rejects_invalid_settings(build):
    with pytest.raises(ValueError):
        build()


def test_profile_descriptions_are_deterministic_and_unique(spark):
    factories = [
        signed_profile,
        unsigned_profile,
        lambda: signed_profile(seed=1),
        lambda: signed_profile(min_tokens=2),
        lambda: signed_profile(skip_short=True),
        lambda: unsigned_profile(shingle_hash=F.crc32),
    ]
    assert all(factory().describe() == factory().describe() for factory in factories)
    assert len({factory().describe() for factory in factories}) == len(factories)


def test_banding_plan_has_one_python_udf_and_no_shuffle(spark):
    profile = signed_profile()
    plan = get_query_plan(
        band_rows(
            compute_signatures(
                create_df(spark, [(1, "a b c")], DOCUMENTS_SCHEMA), profile
            ),
            profile,
        )
    )
    assert plan.count("ArrowEvalPython") == plan.count("regexp_extract_all") == 1
    assert "Exchange" not in plan
