from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.rows import documents, edge_case_rows, generate_text
from tests.llm.test_jaccard import brute_force_jaccard_join
from tests.llm.test_quality import expected_base_metrics
from tests.support import assert_rows_equal, to_multiset, create_df
from twinsift.llm import queries
from twinsift.llm.bpe import Decoder
from twinsift.llm.identifiers import find_identifiers
from twinsift.storage.scratch import materialize


def test_pipeline_stages_end_to_end(
    spark, sample_dir, sample_documents, sample_labels, vocabulary
):
    docs = queries.read(spark, sample_dir, "documents")
    stage_outputs = []
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs.columns == list(sample_documents[0])
        docs = materialize(stage(spark, docs, sample_dir), "stage")
        stage_outputs.append(sorted(docs.collect()))
    filtered, deduplicated, sanitised, mixed, encoded = stage_outputs

    assert 0.75 < len(filtered) / len(sample_documents) < 0.9
    assert not any(expected_base_metrics(*row[:2])[-1] for row in filtered)
    roots = {
        root for _, _, root, _ in brute_force_jaccard_join(row[:2] for row in filtered)
    }
    assert deduplicated == [row for row in filtered if row.doc_id in roots] != filtered

    assert sanitised != deduplicated
    for before, after in zip(deduplicated, sanitised, strict=True):
        assert (before == after) == (not find_identifiers(before.text))
        assert not find_identifiers(after.text) and after.n_chars == len(after.text)

    assert set(mixed) < set(sanitised) and len(set(mixed)) == len(mixed)
    toxic_counts = Counter(
        sample_labels[row.doc_id]["toxic"] for row in mixed if row[0] in sample_labels
    )
    assert toxic_counts[1] < 0.02 * toxic_counts[0]

    decoder = Decoder(vocabulary.spellings)
    decoded = [
        (row.doc_id, decoder.feed(row.ids, final=True), row.round_trips)
        for row in encoded
    ]
    assert decoded == [(row.doc_id, row.text, True) for row in mixed]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.PIPELINE_STAGES[1:])
def test_downstream_stage_handles_edge_cases_in_isolation(spark, tmp_path, name, stage):
    rows = [
        *edge_case_rows(),
        *((100 + n, generate_text(100 + n, 50)) for n in range(20)),
    ]
    labels = [(100 + n, 1, n % 2) for n in range(20)] + [(0, 1, 0), (1, None, None)]
    labels = create_df(spark, labels, "doc_id bigint, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs = documents(spark, rows).drop("n_chars")
    result = stage(spark, docs, str(tmp_path))
    if name == "bpe_encoding":
        assert_rows_equal(
            result.select("doc_id", "round_trips"), [(row[0], True) for row in rows]
        )
        return
    assert result.columns == docs.columns
    actual = to_multiset(result.select("doc_id", "text"))
    if name == "jaccard_join":
        assert actual == to_multiset(
            {
                (root, dict(rows)[root])
                for _, _, root, _ in brute_force_jaccard_join(rows)
            }
        )
    assert actual and (
        actual == to_multiset(rows)
        if name == "personal_data"
        else actual < to_multiset(rows)
    )


@pytest.mark.parametrize(
    "rows", [[*edge_case_rows(), (13, generate_text(1, 30))], []], ids=["odd", "empty"]
)
def test_pipeline_handles_edge_cases_and_empty_input(
    spark, tmp_path, monkeypatch, rows
):
    monkeypatch.setattr(corpus_pipeline, "RECIPE", corpus_pipeline.mixing.MixConfig({}))
    documents(spark, rows, lang=None).write.parquet(f"{tmp_path}/documents.parquet")
    labels = create_df(
        spark, [(13, None, None)], "doc_id bigint, quality int, toxic int"
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "round_trips")
    assert_rows_equal(result, [(13, True), (15, True)] if rows else [])
