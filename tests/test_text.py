from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.odd_tables import EDGE_CASE_TEXTS
from tests.support import assert_rows_equal, create_df, get_query_plan
from twinsift.functions.hashing import sha1_signed, sha1_unsigned
from twinsift.functions.text import alnum_tokens, shingles, word_tokens
from twinsift.operators import documents
from twinsift.profiles import signed_profile, unsigned_profile
from twinsift.queries.inputs import corpus


def apply_to_texts(spark, func, texts):
    df = create_df(spark, enumerate(texts), "n int, text string")
    return [value for _, value in sorted(df.select("n", func(F.col("text"))).collect())]


def test_tokenizers_handle_edge_cases(spark):
    cases = {
        None: ([""], []),
        "": ([""], []),
        "\n": ([], []),
        "!!!": ([], []),
        "!a b!": (["", "a", "b"], ["a", "b"]),
        "a_b c": (["a", "b", "c"], ["a_b", "c"]),
        "м'яч Їжак": (["м", "яч", "Їжак"], ["м", "яч", "Їжак"]),
        "x² ٣ Ⅳ": (["x", "Ⅳ"], ["x²", "٣", "Ⅳ"]),
        "कि": (["कि"], ["क"]),
        "\U0001f600a": (["", "a"], ["a"]),
    }
    actual = zip(
        apply_to_texts(spark, alnum_tokens, cases),
        apply_to_texts(spark, word_tokens, cases),
    )
    assert dict(zip(cases, actual)) == cases


def test_tokenizers_match_reference_on_random_texts(spark):
    rng = random.Random(0)
    alphabet = sorted(set("".join(filter(None, EDGE_CASE_TEXTS))))
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(8))) for _ in range(2000)]
    assert apply_to_texts(spark, alnum_tokens, texts) == list(
        map(brute_force.alnum_tokens, texts)
    )
    assert apply_to_texts(spark, word_tokens, texts) == list(
        map(brute_force.word_tokens, texts)
    )


def test_alnum_tokens_handles_very_long_character_runs(spark):
    texts = [
        "я" * 500_000,
        "!" * 500_000,
        "\U0001f600" * 200_000 + "\U00010335x" * 200_000,
    ]
    assert apply_to_texts(spark, alnum_tokens, texts) == list(
        map(brute_force.alnum_tokens, texts)
    )


@pytest.mark.parametrize(
    ("min_tokens", "expected"),
    [
        (1, [["a b c", "b c d"], ["a b c"], ["a b"], ["a"], []]),
        (3, [["a b c", "b c d"], ["a b c"], [], [], []]),
        (4, [["a b c", "b c d"], [], [], [], []]),
    ],
)
def test_shingles_respect_min_tokens(spark, min_tokens, expected):
    texts = ["a b c d", "a b c", "a b", "a", "?"]
    assert (
        apply_to_texts(spark, lambda t: shingles(word_tokens(t), 3, min_tokens), texts)
        == expected
    )


def test_leading_empty_token_is_included_in_first_signed_shingle(spark):
    assert apply_to_texts(spark, signed_profile().shingles, ["!a b"]) == [[" a b"]]
    assert apply_to_texts(spark, unsigned_profile().shingles, ["!a b"]) == [["a b"]]


def test_sha1_hashes(spark):
    assert apply_to_texts(spark, sha1_signed, ["abc"]) == [-1449574858]
    assert apply_to_texts(spark, sha1_unsigned, ["abc"]) == [910072233]


def test_text_is_tokenized_once_without_python_udfs(spark, sample_dir):
    plan = get_query_plan(
        documents.hash_table(corpus(spark, sample_dir), unsigned_profile())
    )
    assert plan.count("regexp_extract_all") == plan.count("sha1(") == 1
    assert "Python" not in plan


def test_filter_by_ids_uses_predicate_pushdown(spark, sample_dir):
    expected = documents.limit_by_id(corpus(spark, sample_dir), 2).collect()
    result = documents.filter_by_ids(
        corpus(spark, sample_dir), [row.doc_id for row in expected] + [-1]
    )
    assert_rows_equal(result, expected)
    assert "PushedFilters: [In(doc_id" in get_query_plan(result)
