from __future__ import annotations

import zlib
from collections import Counter
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.rows import documents, edge_case_rows, generate_text
from tests.support import assert_rows_equal
from twinsift.llm import queries, stream_vbyte
from twinsift.llm.token_files import (
    Shard,
    read_manifest,
    read_tokens,
    shards_in,
    write_tokens,
)
from twinsift.llm.tokenizing import BlockTokenizer
from twinsift.llm.tokens import resolve_tokenizer_path


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))


@pytest.fixture(scope="module")
def tokenizer() -> BlockTokenizer:
    return BlockTokenizer(resolve_tokenizer_path("word_bpe_49k.json"), by_words=True)


def expected_token_rows(reference_tokenizer, rows) -> list[tuple]:
    rows = sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    sequences = [
        (*e.ids, 1)
        for e in reference_tokenizer.encode_batch_fast([text for _, text in rows])
    ]
    offsets = accumulate(map(len, sequences), initial=0)
    return [
        (row[0], offset, len(ids), ids)
        for row, offset, ids in zip(rows, offsets, sequences)
    ]


def test_stream_vbyte_byte_layout():
    control, data = stream_vbyte.encode(np.array([1, 256, 65536, 2**32 - 1, 255]))
    assert bytes(control) == bytes([0b11100100, 0])
    assert bytes(data).hex() == "01" "0001" "000001" "ffffffff" "ff"


@given(st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1))))
@settings(database=None, deadline=None)
def test_stream_vbyte_round_trip(values):
    control, data = stream_vbyte.encode(np.array(values, np.uint32))
    assert stream_vbyte.decode(control, data, len(values)).tolist() == values


@given(
    st.lists(st.text("aB'sΣİ.,! \n\u00a0\u03011") | st.text(), min_size=1, max_size=4)
)
@example(["İ.", "\u0958,", "é!"])
@settings(database=None, deadline=None, max_examples=300)
def test_per_word_encoding_matches_reference_tokenizer(library, tokenizer, texts):
    assert tokenizer.encode(pa.array(texts)).to_pylist() == [
        library.encode(t).ids for t in texts
    ]


def test_whitespace_preserving_tokenizer_rejects_per_word_mode():
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    assert BlockTokenizer(path).encode(pa.array(["a b"])).to_pylist() == [[64, 275]]
    with pytest.raises(ValueError, match="word by word"):
        BlockTokenizer(path, by_words=True)


@pytest.mark.parametrize(
    "rows", [[*edge_case_rows(), (3, "tie"), (-5, "a")], []], ids=["odd", "empty"]
)
def test_files_store_token_frequency_ranks_in_order(
    spark, tmp_path, large_scale, library, tokenizer, rows
):
    output_dir = tmp_path / "tokens [1]"
    expected = expected_token_rows(library, rows)
    write_tokens(
        documents(spark, rows), str(output_dir), tokenizer, end_id=1, shard_ids=40
    )
    stored_rows = read_tokens(spark, str(output_dir)).collect()
    assert_rows_equal([(*row[:3], tuple(row.ids)) for row in stored_rows], expected)

    ids = list(chain.from_iterable(row[3] for row in expected))
    counts = Counter(ids)
    ranks = {
        token: n
        for n, token in enumerate(sorted(counts, key=lambda t: (-counts[t], t)))
    }
    files = sorted(output_dir.glob("shards/*/part-*"))
    shards = [shard for file in files for _, shard in shards_in(file.read_bytes())]
    assert [rank for shard in shards for rank in shard.values] == [
        ranks[token] for token in ids
    ]
    assert all(shard.lengths[:-1].sum() < 40 for shard in shards)
    with pytest.raises(FileExistsError):
        write_tokens(documents(spark, rows), str(output_dir), tokenizer, end_id=1)


def test_shards_are_packed_into_files_listed_in_manifest(
    spark, tmp_path, any_scale, library, tokenizer
):
    output_dir = tmp_path / "tokens"
    rows = [((n - 50) * 10**16, generate_text(n, 30)) for n in range(200)]
    write_tokens(
        documents(spark, rows),
        str(output_dir),
        tokenizer,
        1,
        shard_ids=1,
        file_shards=16,
    )
    n_ranges = len(list(output_dir.glob("shards/start=*")))
    files = sorted(output_dir.glob("shards/*/part-*"))
    assert n_ranges <= int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert len(rows) / 16 <= len(files) <= len(rows) / 16 + n_ranges

    shards_by_file = {file: list(shards_in(file.read_bytes())) for file in files}
    doc_offsets = [
        (*shard.doc_ids, offset)
        for offset, shard in chain.from_iterable(shards_by_file.values())
    ]
    assert doc_offsets == [row[:2] for row in expected_token_rows(library, rows)]
    expected_manifest = [
        (
            f"{file.parent.name}/{file.name}",
            file.stat().st_size,
            offset,
            first_shard.doc_ids[0],
        )
        for file, ((offset, first_shard), *_) in shards_by_file.items()
    ]
    assert_rows_equal(read_manifest(spark, str(output_dir)), expected_manifest)


@pytest.mark.parametrize("end_id", [0, 70_000])
def test_token_ids_round_trip_across_byte_widths(spark, tmp_path, tokenizer, end_id):
    write_tokens(
        documents(spark, [(1, ""), (2, None)]), f"{tmp_path}/tokens", tokenizer, end_id
    )
    assert [row.ids for row in read_tokens(spark, f"{tmp_path}/tokens").collect()] == [
        [end_id]
    ] * 2


def test_rejects_files_that_do_not_match_manifest(spark, tmp_path, tokenizer):
    output_dir = tmp_path / "tokens"
    docs_df = documents(spark, enumerate("abcd"))
    write_tokens(
        docs_df, str(output_dir), tokenizer, end_id=1, shard_ids=1, file_shards=2
    )
    file = min(output_dir.glob("shards/*/part-*"))
    content = file.read_bytes()
    extra_file = file.with_name("part-copy.txt")
    # Simulate corruption in sequence: an empty file, an extra file, then a missing file.
    for corrupt_output in (
        lambda: file.write_bytes(b""),
        lambda: (file.write_bytes(content), extra_file.write_bytes(content)),
        lambda: (file.unlink(), extra_file.unlink()),
    ):
        corrupt_output()
        with pytest.raises(ValueError, match="manifest"):
            read_tokens(spark, str(output_dir))


def test_rejects_corrupt_shard():
    content = Shard(np.array([7]), np.array([2]), np.array([300, 1])).to_bytes()
    # Simulate corruption: truncation, one modified byte and empty content.
    for corrupted in (content[:-1], content[:20] + b"\xff" + content[21:], b""):
        with pytest.raises(ValueError, match="intact"):
            Shard.from_bytes(corrupted)
    for tail in (content[:9], content[:-1], bytes(40)):
        with pytest.raises(ValueError, match="intact"):
            list(shards_in(content + b"\n" + tail))


def test_sample_checksums_match_reference(spark, sample_dir, sample_documents, library):
    rows = expected_token_rows(
        library, [(row["doc_id"], row["text"]) for row in sample_documents]
    )
    expected = [(*row[:3], zlib.crc32(np.array(row[3], "<u4"))) for row in rows]
    assert_rows_equal(queries.token_file_round_trip(spark, sample_dir), expected)
