from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import create_df, session_settings
from twinsift.llm.blocks import text_blocks
from twinsift.llm.scratch import sparing_disk
from twinsift.llm.sharing import MAX_MODEL_BYTES, broadcast_value
from twinsift.llm.words import WORD_PATTERN, WordCache, EncodedWords

TEXTS = st.lists(st.text("ab \t\n\v\x1c\u00a0", max_size=20), min_size=1, max_size=6)


@given(TEXTS, st.integers(1, 30))
@settings(database=None, deadline=None)
def test_text_blocks_preserve_all_words_in_order(texts, limit):
    actual = []
    for words in map(EncodedWords.of, text_blocks(pa.array(texts), limit)):
        decoded = words.distinct.take(words.codes).to_pylist()
        actual += [
            decoded[start:end] for start, end in zip(words.offsets, words.offsets[1:])
        ]
    assert actual == [re.findall(WORD_PATTERN, text) for text in texts]


@given(TEXTS, st.integers(1, 4))
@settings(database=None, deadline=None)
def test_window_hashes_match_iff_words_match(texts, width):
    word_lists = filter(None, (re.findall(WORD_PATTERN, text) for text in texts))
    windows = [
        tuple(w[i : i + width])
        for w in word_lists
        for i in range(max(1, len(w) - width + 1))
    ]
    hashes = EncodedWords.of(pa.array(texts)).windows(width)[1].tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


@pytest.mark.parametrize(("max_bytes", "n_computed"), [(1000, 3), (0, 5)])
def test_word_cache_avoids_recomputation_within_capacity(max_bytes, n_computed):
    computed = []
    cache = WordCache(
        lambda words: computed.extend(words) or pc.utf8_upper(words), max_bytes
    )
    for words in ("ab", "cba"):
        assert cache.get(pa.array([*words])).to_pylist() == [*words.upper()]
    assert len(computed) == n_computed


def test_word_keys_match_spark_xxhash64(spark):
    words = EncodedWords.of(pa.array(["été a " + "long" * 20]))
    words_df = create_df(spark, zip(words.distinct.to_pylist()), "word string")
    assert [
        key for (key,) in words_df.select(F.xxhash64("word")).collect()
    ] == words.keys().tolist()


def test_broadcast_rejects_oversized_model(spark):
    with session_settings(spark, {MAX_MODEL_BYTES.key: 99}), pytest.raises(
        ValueError, match="exceeds"
    ):
        broadcast_value(spark, bytes(200))


def test_session_config_is_restored_after_exception(spark):
    with pytest.raises(KeyError), sparing_disk(spark):
        raise KeyError
    assert spark.conf.get("spark.sql.parquet.compression.codec") == "snappy"
