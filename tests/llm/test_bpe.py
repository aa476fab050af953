from __future__ import annotations

import random
import sys
from hashlib import sha256
from itertools import accumulate, takewhile

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.rows import documents, edge_case_rows
from tests.support import assert_rows_equal, get_query_plan
from twinsift.llm import bpe, queries
from twinsift.llm.tokens import resolve_tokenizer_path

FRAGMENTS = [*"a'srel1!\n é\U0001f600\x1c\u0085", "<|endoftext|>", "<|end"]
FRAGMENTS += [character * 150 for character in "a' 1\n"]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))


def unpack_ids(chunks) -> list[int]:
    return np.frombuffer(b"".join(chunks), "<u4").tolist()


@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=5), max_size=30),
    st.integers(1, 60),
)
@settings(database=None, deadline=None, max_examples=300)
def test_streaming_encoder_matches_reference_for_any_chunk_size(
    vocabulary, library, parts, size
):
    text = "".join(parts)
    encoder = bpe.Encoder(vocabulary)
    chunks = [
        encoder.feed(text[start : start + size]) for start in range(0, len(text), size)
    ]
    assert (
        unpack_ids([*chunks, encoder.feed("", final=True)]) == library.encode(text).ids
    )


def test_pre_tokenization_matches_reference_across_unicode(vocabulary, library):
    code_points = [*range(0xD800), *range(0xE000, 0x34000), sys.maxunicode]
    for prefix in ("a", "1", "!"):
        text = "".join(prefix + chr(code_point) for code_point in code_points)
        end_offsets = [
            end for _, (_, end) in library.pre_tokenizer.pre_tokenize_str(text)
        ]
        assert (
            list(accumulate(map(len, vocabulary.pieces.findall(text)))) == end_offsets
        )


def test_long_word_is_encoded_incrementally(vocabulary, library):
    word = "".join(random.Random(0).choices("etaoinshr", k=30_000))
    encoder = bpe.Encoder(vocabulary)
    ids = []
    n_bytes = 0
    for start in range(0, len(word), 50):
        new_ids = unpack_ids([encoder.feed(word[start : start + 50])])
        ids = ids + new_ids
        n_bytes = n_bytes + sum(len(vocabulary.spellings[i]) for i in new_ids)
        assert start - n_bytes <= 2 * vocabulary.lookahead
    assert ids + unpack_ids([encoder.feed("", final=True)]) == library.encode(word).ids


def make_vocabulary(merges) -> bpe.Vocabulary:
    tokens = [bytes([byte]) for byte in range(256)] + [
        left + right for left, right in merges
    ]
    return bpe.Vocabulary(
        {token: token_id for token_id, token in enumerate(tokens)}, merges
    )


def test_lookahead_covers_full_merge_chain():
    vocab = make_vocabulary([(b"d", b"e"), (b"c", b"d"), (b"b", b"c"), (b"a", b"b")])
    assert vocab.lookahead == 4
    assert vocab.merge(b"abcd")[0] != vocab.merge(b"abcde")[0]


@pytest.mark.parametrize("seed", range(8))
def test_tokens_before_lookahead_window_are_stable(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b", b"c"]
    merges = []
    while len(merges) < 8:
        pair = tuple(rng.choices(tokens, [len(token) ** -2 for token in tokens], k=2))
        if b"".join(pair) not in tokens:
            merges.append(pair)
            tokens.append(b"".join(pair))
    vocab = make_vocabulary(merges)
    for _ in range(500):
        text = bytes(rng.choices(b"abc", k=40))
        prefix_ids = vocab.merge(text[:30])
        end_offsets = accumulate(
            len(vocab.spellings[token_id]) for token_id in prefix_ids
        )
        n_stable = len(
            list(takewhile(lambda end: end <= 30 - vocab.lookahead, end_offsets))
        )
        assert vocab.merge(text)[:n_stable] == prefix_ids[:n_stable]


@given(st.lists(st.integers(90, 260) | st.integers(50_250, 50_260), max_size=12))
@settings(database=None, deadline=None, max_examples=300)
def test_streaming_decoder_matches_reference_including_invalid_utf8(
    vocabulary, library, ids
):
    decoder = bpe.Decoder(vocabulary.spellings)
    text = "".join(decoder.feed([token_id]) for token_id in ids) + decoder.feed(
        [], final=True
    )
    assert text == library.decode(ids, skip_special_tokens=False)


def test_rejects_unsupported_vocabularies():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.load(resolve_tokenizer_path("word_bpe_49k.json"))
    with pytest.raises(ValueError, match="earlier"):
        make_vocabulary([(b"ab", b"c"), (b"a", b"b")])


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
@pytest.mark.parametrize(
    "steps", [[bpe.encode, bpe.decode], [bpe.round_trip]], ids=["two", "one"]
)
def test_dataframe_round_trip(spark, vocabulary, library, rows, steps):
    result = documents(spark, rows)
    for step in steps:
        result = step(result, vocabulary)
    actual = [
        (row.doc_id, row.n_tokens, tuple(row.ids), row.decoded)
        for row in result.collect()
    ]
    encoded = [
        (doc_id, library.encode(text or "").ids, text or "") for doc_id, text in rows
    ]
    assert_rows_equal(
        actual, [(doc_id, len(ids), tuple(ids), text) for doc_id, ids, text in encoded]
    )


def test_decode_skips_null_and_unknown_ids(spark, vocabulary):
    ids_df = spark.sql(
        "SELECT explode(array(array(64, NULL, -1, 99999, 65), NULL)) AS ids"
    )
    assert_rows_equal(
        bpe.decode(ids_df, vocabulary).select("decoded"), [("ab",), ("",)]
    )


def test_sample_digests_match_reference(spark, sample_dir, sample_documents, library):
    encodings = library.encode_batch_fast([row["text"] for row in sample_documents])
    expected = [
        (
            row["doc_id"],
            len(ids),
            sha256(ids).hexdigest(),
            sha256(row["text"].encode()).hexdigest(),
        )
        for row, ids in zip(
            sample_documents, (np.array(e.ids, "<u4") for e in encodings)
        )
    ]
    result = queries.bpe_round_trip(spark, sample_dir)
    assert get_query_plan(result).count("apply(text") == 1
    assert_rows_equal(result, expected)
