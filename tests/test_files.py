from __future__ import annotations

import bz2
import gzip
import shutil
import uuid
import zlib
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException, PythonException

from tests import brute_force, odd_tables
from tests.support import assert_rows_equal, create_df, session_settings
from tests.test_recovery import losing_shuffle_output
from twinsift import cli
from twinsift.limits import LINE_IDS
from twinsift.operators.components import UnfinishedComponents
from twinsift.plans import clustering, files
from twinsift.profiles import signed_profile
from twinsift.sources import cluster_lines, text_files
from twinsift.sources.block_streams import BlockStream
from twinsift.storage import filesystem
from twinsift.storage.commits import ForeignState


def write_input_files(directory: Path, contents) -> str:
    directory.mkdir()
    for name, content in contents:
        (directory / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    return str(directory)


def expected_documents(contents) -> list[tuple]:
    lines = [line for line in brute_force.file_lines(contents) if line[2]]
    return [(doc_id, *line) for doc_id, line in enumerate(lines)]


def read_output_lines(directory: Path) -> list[str]:
    parts = directory.glob("part-*")
    return [line.decode() for part in parts for line in part.read_bytes().splitlines()]


_LINES = [(text or "").encode() for text in odd_tables.make_texts()]
CORPUS = [
    *odd_tables.DIRTY_FILES,
    ("0 small+first%.txt", b"\n".join(_LINES[:5])),
    ("crlf.txt", b"\r\n".join(_LINES[5:80])),
    ("packed.txt.gz", b"\r".join(_LINES[80:])),
]
DOCUMENTS = expected_documents(CORPUS)
LABELS = brute_force.labels({doc_id: text for doc_id, _, _, text in DOCUMENTS})
CLUSTER_LINES = [
    " ".join(str(doc_id) for doc_id, root in LABELS.items() if root == component)
    for component in {root for doc_id, root in LABELS.items() if doc_id != root}
]


@pytest.fixture
def corpus(tmp_path) -> str:
    return write_input_files(tmp_path / "corpus", CORPUS)


@pytest.fixture
def mount(spark, tmp_path):
    """Yield a ViewFs URI for tmp_path that resolves only with this session's configuration."""
    mount_table = uuid.uuid4().hex
    with session_settings(
        spark, {f"fs.viewfs.mounttable.{mount_table}.link./m": tmp_path.as_uri()}
    ):
        yield f"viewfs://{mount_table}/m"


@pytest.mark.parametrize("split_bytes", [333, 1 << 27])
def test_lines_and_ids_do_not_depend_on_split_size(
    spark, corpus, any_scale, split_bytes
):
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        assert_rows_equal(
            text_files.read_lines(spark, corpus), brute_force.file_lines(CORPUS)
        )
        assert_rows_equal(text_files.read_documents(spark, corpus), DOCUMENTS)


def test_reads_single_file_or_glob(spark, corpus):
    single_file = [entry for entry in CORPUS if entry[0] == "b.txt"]
    assert_rows_equal(
        text_files.read_documents(spark, f"{corpus}/b.txt"),
        expected_documents(single_file),
    )
    gzip_files = [entry for entry in CORPUS if entry[0].endswith(".gz")]
    assert_rows_equal(
        text_files.read_documents(spark, f"{corpus}/*.gz"),
        expected_documents(gzip_files),
    )


def test_repartitioning_large_compressed_file_preserves_ids(spark, corpus, monkeypatch):
    monkeypatch.setattr(text_files, "_LARGE_UNSPLITTABLE_BYTES", 0)
    assert_rows_equal(text_files.read_documents(spark, corpus), DOCUMENTS)


def test_empty_corpus_produces_no_clusters(spark, tmp_path):
    input_dir = write_input_files(
        tmp_path / "blank", [("a.txt", b"\n\n"), ("b.txt", b"")]
    )
    files.cluster_files(spark, input_dir, f"{tmp_path}/out", signed_profile())
    assert cluster_lines.read_labels(spark, f"{tmp_path}/out").isEmpty()


def test_cli_cluster_and_keep_roots(spark, corpus, tmp_path, any_scale):
    original_files = {path: path.read_bytes() for path in Path(corpus).iterdir()}
    cli.main(["cluster", corpus, f"{tmp_path}/clusters[1]"])
    assert sorted(read_output_lines(tmp_path / "clusters[1]")) == sorted(CLUSTER_LINES)

    cli.main(["keep-roots", corpus, f"{tmp_path}/clusters[1]", f"{tmp_path}/kept"])
    root_texts = [text for doc_id, _, _, text in DOCUMENTS if LABELS[doc_id] == doc_id]
    assert sorted(read_output_lines(tmp_path / "kept")) == sorted(root_texts)
    assert {
        path: path.read_bytes() for path in Path(corpus).iterdir()
    } == original_files


def test_cluster_files_on_mounted_storage(spark, corpus, tmp_path, mount, any_scale):
    files.cluster_files(spark, f"{mount}/corpus", f"{mount}/out", signed_profile())
    assert sorted(read_output_lines(tmp_path / "out")) == sorted(CLUSTER_LINES)
    cluster_members = [[*map(int, line.split())] for line in CLUSTER_LINES]
    expected = [
        (doc_id, members[0]) for members in cluster_members for doc_id in members
    ]
    assert_rows_equal(cluster_lines.read_labels(spark, f"{mount}/out"), expected)
    with pytest.raises(FileExistsError):
        files.cluster_files(spark, corpus, f"{mount}/out", signed_profile())


def test_small_files_are_coalesced_into_few_tasks(spark, tmp_path, mount):
    contents = [
        (f"{n}.txt{'' if n % 5 else '.gz'}", b"line %d\n\nend" % n) for n in range(600)
    ]
    write_input_files(tmp_path / "corpus", contents)
    original_conf = spark.conf.getAll
    documents_df = text_files.read_documents(spark, f"{mount}/corpus")
    assert_rows_equal(documents_df, expected_documents(contents))
    # Each task writes its input lines to one file, so the file count gives the task count.
    staged_files = [file for file in documents_df.inputFiles() if "/lines-" in file]
    assert 0 < len(staged_files) <= 2 * spark.sparkContext.defaultParallelism
    assert documents_df.sparkSession is spark and spark.conf.getAll == original_conf


def test_rejects_existing_output_path_without_modifying_it(spark, corpus, tmp_path):
    existing_dir = write_input_files(tmp_path / "taken", [("mine.txt", b"keep me")])
    dummy_df = spark.range(1)
    for job in (
        lambda: files.cluster_files(spark, corpus, existing_dir, signed_profile()),
        lambda: files.cluster_bands(dummy_df, existing_dir),
        lambda: files.cluster_edges(dummy_df, existing_dir),
        lambda: files.keep_roots(spark, corpus, corpus, existing_dir),
        lambda: clustering.save_labels(dummy_df, signed_profile(), existing_dir),
    ):
        with pytest.raises(FileExistsError):
            job()
    assert [path.read_bytes() for path in Path(existing_dir).iterdir()] == [b"keep me"]


def test_unconverged_components_are_not_written(spark, tmp_path, large_scale):
    edges_df = spark.range(2000).selectExpr("id AS src", "id + 1 AS dst")
    with pytest.raises(UnfinishedComponents):
        files.cluster_edges(edges_df, f"{tmp_path}/out", max_rounds=1)
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("is_mounted", [False, True])
def test_decompresses_only_files_with_compressed_content(
    spark, tmp_path, mount, is_mounted
):
    extensions = [
        "bz2",
        "snappy",
        "txt._COPYING_",
        "txt",
        "zst",
        "deflate",
        "GZ",
        "lz4",
        "gzip",
    ]
    contents = [content for _, content in odd_tables.DIRTY_FILES] + [b"one\ntwo\n"]
    plain = [
        (f"é {n}%.{ext}", content)
        for ext in extensions
        for n, content in enumerate(contents)
    ]
    plain += [
        ("_hidden._COPYING_", b"no"),
        ("_key=value", b"no"),
        ("_key=value.zst", b"no"),
    ]
    compressed = [
        ("p.bz2", bz2.compress(b"a\nb")),
        ("p.deflate", zlib.compress(b"a\nb")),
    ]
    write_input_files(tmp_path / "corpus", plain + compressed)
    input_dir = f"{mount if is_mounted else tmp_path}/corpus"
    expected = brute_force.file_lines(
        plain + [(name, b"a\nb") for name, _ in compressed]
    )
    assert_rows_equal(text_files.read_lines(spark, input_dir), expected)
    documents = [
        (n, *line) for n, line in enumerate(line for line in expected if line[2])
    ]
    assert_rows_equal(text_files.read_documents(spark, f"{input_dir}/*"), documents)


class TestLz4AndSnappy:
    # The long line exceeds Hadoop's buffer, so its block has several chunks.
    LINES = ["é first", "", " ".join(map(str, range(150_000))), *map(str, range(2000))]
    CONTENT = "".join(f"{line}\n" for line in LINES).encode()

    @pytest.fixture(scope="class")
    @classmethod
    def packed(cls, spark, tmp_path_factory) -> dict[str, bytes]:
        """Return LINES compressed with Hadoop's codecs, keyed by file extension."""
        output_dirs = {
            ext: tmp_path_factory.mktemp(ext) / "out" for ext in ("lz4", "snappy")
        }
        lines_df = spark.createDataFrame(pa.table({"value": cls.LINES})).coalesce(1)
        for ext, path in output_dirs.items():
            lines_df.write.text(str(path), compression=ext)
        return {
            ext: next(path.glob("part-*")).read_bytes()
            for ext, path in output_dirs.items()
        }

    @pytest.mark.parametrize("is_mounted", [False, True])
    def test_reads_compressed_and_plain_files_with_same_extension(
        self, spark, packed, tmp_path, mount, is_mounted
    ):
        plain = [(f"plain.{ext}", b"one\ntwo") for ext in packed]
        compressed = [(f"packed.{ext}", content) for ext, content in packed.items()]
        write_input_files(tmp_path / "corpus", plain + compressed)
        lines_df = text_files.read_lines(
            spark, f"{mount if is_mounted else tmp_path}/corpus"
        )
        decompressed = [(name, self.CONTENT) for name, _ in compressed]
        assert_rows_equal(lines_df, brute_force.file_lines(plain + decompressed))

    def test_reads_framed_and_hadoop_lz4_in_same_directory(
        self, spark, packed, tmp_path
    ):
        frames = b"".join(
            pa.compress(part, "lz4", asbytes=True) for part in (b"a\nb", b"c\n")
        )
        input_dir = write_input_files(
            tmp_path / "corpus", [("a.lz4", frames), ("b.lz4", packed["lz4"])]
        )
        expected = expected_documents([("a.lz4", b"a\nbc\n"), ("b.lz4", self.CONTENT)])
        assert_rows_equal(text_files.read_documents(spark, input_dir), expected)

    def test_rejects_framed_snappy(self, spark, tmp_path):
        input_dir = write_input_files(
            tmp_path / "corpus", [("a.snappy", b"\xff\x06\x00\x00sNaPpY")]
        )
        with pytest.raises(PythonException, match="a.snappy is compressed in a form"):
            text_files.read_lines(spark, input_dir)

    @pytest.mark.parametrize(
        ("end", "codec"), [("lz4", "lz4_raw"), ("snappy", "snappy")]
    )
    def test_concatenated_empty_and_truncated_files(self, packed, end, codec):
        def decompress(content: bytes) -> bytes:
            with BlockStream(pa.BufferReader(content), codec) as stream:
                return stream.read()

        empty_block = bytes(4)
        assert decompress(packed[end] + empty_block + packed[end]) == 2 * self.CONTENT
        assert decompress(b"") == decompress(empty_block) == b""
        # Simulate truncation inside a length header, right after it, and inside a chunk.
        for size in (2, 4, len(packed[end]) // 2):
            with pytest.raises(OSError, match="inside a block"):
                decompress(packed[end][:size])


def test_rejects_subdirectory_unless_hidden_or_passed_explicitly(spark, corpus):
    write_input_files(Path(corpus, "_temporary"), [("a.txt", b"x")])
    assert_rows_equal(text_files.read_documents(spark, corpus), DOCUMENTS)
    nested_dir = write_input_files(Path(corpus, "more"), [("a.txt", b"x")])
    with pytest.raises(ValueError, match="more/a.txt"):
        text_files.read_lines(spark, corpus)
    assert_rows_equal(text_files.read_lines(spark, nested_dir), [("a.txt", 1, "x")])


def test_doc_ids_follow_input_path_order(spark, corpus, tmp_path):
    last_dir = write_input_files(tmp_path / "a", [("b.txt", b"\nx")])
    single_file = [entry for entry in CORPUS if entry[0] == "b.txt"]
    rows_by_path = enumerate(
        [expected_documents(single_file), DOCUMENTS, [(0, "b.txt", 2, "x")]]
    )
    lines = [(path_idx, *row[1:]) for path_idx, rows in rows_by_path for row in rows]
    documents_df = text_files.read_documents(
        spark, [f"{corpus}/b.tx[t]", corpus, f"{last_dir}/b.txt"]
    )
    assert_rows_equal(
        documents_df, [(doc_id, *line) for doc_id, line in enumerate(lines)]
    )
    with pytest.raises(AnalysisException, match="nothing"):
        text_files.read_documents(spark, [corpus, f"{corpus}/nothing*"])


def test_cli_accepts_custom_coefficients_and_bands(spark, tmp_path):
    first_dir = write_input_files(tmp_path / "first", [("a.txt", b"one two three")])
    second_dir = write_input_files(tmp_path / "second", [("a.txt", b"four five six")])
    # A multiplier of 0 makes the middle MinHash value identical for all texts.
    (tmp_path / "settings").write_text("--coefficients=1:0,0:7,3:1\n")
    for bands, expected in [("0-0,1-1", ["0 1"]), ("0-1,1-2", [])]:
        output_dir = tmp_path / bands
        cli.main(
            [
                "cluster",
                first_dir,
                second_dir,
                str(output_dir),
                f"@{tmp_path}/settings",
                "--bands",
                bands,
            ]
        )
        assert read_output_lines(output_dir) == expected


class TestClusterFolders:
    LABELS = [(n << 12, -4096 if n < 300 else 300 << 12) for n in range(-1, 320)]

    @pytest.fixture
    def labels(self, spark):
        return create_df(spark, self.LABELS, "doc_id bigint, component bigint")

    @pytest.fixture
    def folder(self, labels, tmp_path) -> Path:
        cluster_lines.write_clusters(labels, f"{tmp_path}/out")
        return tmp_path / "out"

    @pytest.mark.parametrize("line_ids", [2, 1000])
    @pytest.mark.parametrize("split_bytes", [47, 1 << 27])
    def test_root_is_first_id_regardless_of_split_size(
        self, spark, folder, split_bytes, line_ids
    ):
        content = b"".join(part.read_bytes() for part in folder.glob("part-*"))
        copy_dir = write_input_files(
            folder.parent / "copy", [("part-line-7.txt", content), ("_SUCCESS", b"")]
        )
        settings = {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            LINE_IDS.key: line_ids,
        }
        with session_settings(spark, settings):
            assert_rows_equal(cluster_lines.read_labels(spark, copy_dir), self.LABELS)

    def test_long_lines_are_unchanged_by_task_retries(
        self, spark, labels, folder, mount
    ):
        settings = {
            LINE_IDS.key: 100,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
        with session_settings(spark, settings), losing_shuffle_output(
            spark
        ) as affected_jobs:
            cluster_lines.write_clusters(labels, f"{mount}/again")
        retry_dir = folder.parent / "again"
        assert affected_jobs and (
            retry_dir / "part-line--4096.txt"
        ).read_bytes().endswith(b" 1224704\n")
        assert sorted(read_output_lines(retry_dir)) == sorted(read_output_lines(folder))

    def test_failed_write_leaves_no_partial_long_line(self, spark, labels, tmp_path):
        with session_settings(
            spark, {LINE_IDS.key: 100}
        ), pytest.MonkeyPatch.context() as patch:
            patch.setattr(
                filesystem, "file_size", Mock(side_effect=OSError("made-up outage"))
            )
            with pytest.raises(OSError, match="made-up"):
                cluster_lines.write_clusters(labels, f"{tmp_path}/out")
        assert [line.count(" ") for line in read_output_lines(tmp_path / "out")] == [19]
        assert not (tmp_path / "out" / "_SUCCESS").exists()

    @pytest.mark.parametrize(
        "read", [cluster_lines.read_labels, cluster_lines.read_clusters]
    )
    def test_rejects_directory_without_success_marker(self, spark, tmp_path, read):
        with pytest.raises(ValueError, match="_SUCCESS"):
            read(
                spark,
                write_input_files(tmp_path / "half", [("part-00000.txt", b"1 2\n")]),
            )


class TestFinishedRuns:
    @pytest.fixture
    def clusters(self, spark, corpus, tmp_path) -> str:
        files.cluster_files(spark, corpus, f"{tmp_path}/clusters", signed_profile())
        return f"{tmp_path}/clusters"

    def test_review_accepts_copied_corpus(
        self, spark, corpus, clusters, tmp_path, any_scale
    ):
        copy_dir = shutil.copytree(
            corpus, f"{tmp_path}/copy", copy_function=shutil.copy
        )
        cli.main(["review", copy_dir, clusters, f"{tmp_path}/review"])
        candidates = brute_force.candidate_pairs({row[0]: row[3] for row in DOCUMENTS})
        pairs = candidates | {
            (root, doc_id) for doc_id, root in LABELS.items() if root != doc_id
        }
        expected = [
            (
                LABELS[a],
                a,
                b,
                (a, b) in candidates,
                *DOCUMENTS[a][1:],
                *DOCUMENTS[b][1:],
            )
            for a, b in pairs
        ]
        assert_rows_equal(spark.read.parquet(f"{tmp_path}/review"), expected)

    def test_rejects_changed_settings_or_inputs(
        self, spark, corpus, clusters, tmp_path
    ):
        paths = [corpus, clusters, f"{tmp_path}/out"]
        with pytest.raises(ForeignState, match="settings"):
            cli.run_command(spark, ["review", *paths, "--seed=1"])
        Path(corpus, "0 added.txt").write_bytes(b"a line that shifts every id")
        for command in ("keep-roots", "review"):
            with pytest.raises(ForeignState, match="input"):
                cli.run_command(spark, [command, *paths])
        assert not (tmp_path / "out").exists()
        cli.run_command(spark, ["keep-roots", *paths, "--trust-input"])


class TestResuming:
    EXPECTED = [
        (doc_id, name, line_no, LABELS[doc_id])
        for doc_id, name, line_no, _ in DOCUMENTS
    ]

    @pytest.fixture
    def work(self, spark, corpus, tmp_path) -> Path:
        files.ResumableRun(spark, corpus, f"{tmp_path}/work", signed_profile()).links()
        return tmp_path / "work"

    def test_skips_completed_stages(self, spark, corpus, work, tmp_path, monkeypatch):
        monkeypatch.setattr(files, "stored_signatures", pytest.fail)
        monkeypatch.setattr(text_files, "read_documents", pytest.fail)
        resumed_run = files.ResumableRun(spark, corpus, str(work), signed_profile())
        assert_rows_equal(resumed_run.labels(), self.EXPECTED)
        cli.main(["cluster", corpus, f"{tmp_path}/out", "--work-folder", str(work)])
        assert sorted(read_output_lines(tmp_path / "out")) == sorted(CLUSTER_LINES)
        monkeypatch.undo()
        files.read_clustered_input(spark, corpus, f"{tmp_path}/out")

    def test_ignores_uncommitted_stage_output(self, spark, corpus, work):
        # Simulate partial output left by an attempt that failed mid-write.
        spark.range(3).write.parquet(f"{work}/labels.ffffffff")
        resumed_run = files.ResumableRun(spark, corpus, str(work), signed_profile())
        assert_rows_equal(resumed_run.labels(), self.EXPECTED)

    def test_rejects_changed_settings_or_inputs(self, spark, corpus, work):
        with pytest.raises(ForeignState):
            files.ResumableRun(spark, corpus, str(work), signed_profile(shingle_size=4))
        (Path(corpus) / "b.txt").write_bytes(b"changed")
        with pytest.raises(ForeignState):
            files.ResumableRun(spark, corpus, str(work), signed_profile())
