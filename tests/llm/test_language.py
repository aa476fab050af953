from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.rows import documents, edge_case_rows, with_conflicting_columns
from tests.support import assert_rows_equal, create_df
from twinsift.llm import queries
from twinsift.llm.language import fit_languages, identify_languages
from twinsift.llm.lattice import Lattice, SubwordVocabulary

VOCABULARY = SubwordVocabulary([b"ab", b"ba", b"aba", b" a", b"abbb", "é".encode()])
LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


def segmentations(word: bytes) -> list[list[int]]:
    if not word:
        return [[]]
    prefixes = [
        (i, len(p)) for i, p in enumerate(VOCABULARY.spellings) if word.startswith(p)
    ]
    return [
        [i, *rest] for i, length in prefixes for rest in segmentations(word[length:])
    ]


@given(st.lists(st.text("ab é", max_size=7), min_size=1, max_size=4))
@settings(database=None, deadline=None)
def test_lattice_sums_over_all_segmentations(words):
    probs = np.random.default_rng(0).dirichlet(np.ones(len(VOCABULARY)), 2).T
    weights = np.arange(len(words)) + 1
    counts = np.zeros(len(VOCABULARY))
    likelihoods = []
    for word, weight in zip(words, weights):
        paths = segmentations(word.encode())
        likelihoods.append(sum(probs[path].prod(axis=0) for path in paths))
        for path in paths:
            np.add.at(counts, path, weight * probs[path, 0].prod() / likelihoods[-1][0])
    lattice = Lattice(pa.array(words), VOCABULARY)
    assert lattice.log_likelihoods(np.log(probs)) == pytest.approx(np.log(likelihoods))
    assert lattice.expected_counts(np.log(probs[:, :1]), weights) == pytest.approx(
        counts
    )


def test_held_out_accuracy(spark, sample_dir, sample_documents):
    true_labels = {row["doc_id"]: row["lang"] for row in sample_documents}
    rows = queries.predicted_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_labels)
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out
    ]
    assert 0.2 < len(is_correct) / len(rows) < 0.3
    assert np.mean(is_correct) >= 0.99


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in range(-20, 20)
    }
    rows = [
        (doc_id, *(("zzz qqq", "y") if is_held_out else ("the cat", "x")))
        for doc_id, is_held_out in held_out.items()
    ]
    create_df(spark, rows, LABELLED_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    predictions_df = queries.predicted_languages(spark, str(tmp_path))
    assert_rows_equal(
        predictions_df, [(*entry, "x", 1.0) for entry in held_out.items()]
    )


def test_handles_edge_cases_and_ties(spark):
    training_rows = [
        (1, "ab", "y"),
        (2, "ab", "x"),
        (3, "ab", None),
        (4, None, "z"),
        (5, "12", "z"),
    ]
    model = fit_languages(
        with_conflicting_columns(create_df(spark, training_rows, LABELLED_SCHEMA)),
        VOCABULARY,
    )
    assert model.languages == ["x", "y"]
    rows = [*edge_case_rows(), (99, "12 + 3 \U0001f600")]
    expected = [
        (
            (doc_id, "x", 0.5)
            if any(map(str.isalpha, text or ""))
            else (doc_id, "und", 0.0)
        )
        for doc_id, text in rows
    ]
    assert_rows_equal(identify_languages(documents(spark, rows), model), expected)
    assert_rows_equal(
        identify_languages(documents(spark, [(1, None)]), model), [(1, "und", 0.0)]
    )
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_predicts_undetermined_without_training_data(spark):
    model = fit_languages(documents(spark, []), VOCABULARY)
    assert_rows_equal(
        identify_languages(documents(spark, [(1, "text")]), model), [(1, "und", 0.0)]
    )


def test_raises_when_max_languages_is_exceeded(spark):
    docs = create_df(spark, [(1, "a", "x"), (2, "a", "y")], LABELLED_SCHEMA)
    with pytest.raises(ValueError, match="max_languages"):
        fit_languages(docs, VOCABULARY, max_languages=1)
