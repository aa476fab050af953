from __future__ import annotations

import inspect

import pytest

from tests.support import assert_matches_sql, assert_rows_equal, create_df
from twinsift import cli
from twinsift.queries.catalog import QUERIES
from twinsift.queries.graph_sql import COMPONENT_MEMBERS
from twinsift.sources.tables import SCHEMAS


def test_label_and_pairs_commands(spark, tmp_path):
    rows = [
        ("10", "one two three four"),
        ("9", "one, two; three four!"),
        ("a", "?"),
        ("b", "?"),
    ]
    create_df(spark, rows + rows, "key string, body string").write.json(
        f"{tmp_path}/in"
    )
    input_options = [
        "--format=json",
        "--id-column=key",
        "--text-column=body",
        "--drop-repeats",
    ]

    cli.main(
        ["label", f"{tmp_path}/in", f"{tmp_path}/labels", "--n-bands=5", *input_options]
    )
    expected_labels = [("10", "10"), ("9", "10"), ("a", "a"), ("b", "a")]
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/labels"), expected_labels)

    cli.main(
        ["pairs", f"{tmp_path}/in", f"{tmp_path}/pairs", "--skip-short", *input_options]
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/pairs"), [("10", "9", rows[0][1], rows[1][1])]
    )


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["{folder}", "{folder}"], "already exists"),
        (["{folder}/missing", "{folder}-out"], "does not exist"),
        (["{folder}", "{folder}-out", "--n-bands=11"], "need 33 positions"),
    ],
)
def test_invalid_arguments_exit_with_error_message(
    spark, tmp_path, capsys, arguments, message
):
    with pytest.raises(SystemExit, match="1"):
        cli.main(
            ["cluster", *(argument.format(folder=tmp_path) for argument in arguments)]
        )
    assert message in capsys.readouterr().err


def test_query_command_runs_catalog_query(spark, odd_dir, tmp_path):
    cli.main(["query", "group_clusters", odd_dir, f"{tmp_path}/out"])
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out"), COMPONENT_MEMBERS, odd_dir
    )


def test_catalog_queries_have_standard_signature_and_docstring():
    for query in QUERIES.values():
        assert list(inspect.signature(query).parameters)[:2] == ["spark", "sf_dir"]
        assert query.__doc__


def test_stream_resumes_from_checkpoint(spark, tmp_path):
    paths = [f"{tmp_path}/inbox", f"{tmp_path}/work"]
    for ids, expected in [([7, 9], [(7, 9, 1)]), ([3], [(3, 7, 1), (3, 9, 1)])]:
        batch_df = create_df(
            spark, [(0, b"key", doc_id) for doc_id in ids], SCHEMAS["archive_bands"]
        )
        batch_df.write.mode("append").parquet(paths[0])
        cli.main(["stream", "candidate-edges", *paths, f"{tmp_path}/after-{ids[0]}"])
        assert_rows_equal(spark.read.parquet(f"{tmp_path}/after-{ids[0]}"), expected)


def test_corpus_matches_stream_requires_corpus_option(spark, odd_dir, tmp_path, capsys):
    paths = [f"{odd_dir}/doc_feed.*", f"{tmp_path}/work", f"{tmp_path}/out"]
    with pytest.raises(SystemExit):
        cli.main(["stream", "corpus-matches", *paths])
    assert "needs --corpus" in capsys.readouterr().err
    cli.main(
        ["stream", "corpus-matches", *paths, f"--corpus={odd_dir}/corpus_docs.parquet"]
    )
    assert not spark.read.parquet(paths[2]).filter("match_id IS NOT NULL").isEmpty()
