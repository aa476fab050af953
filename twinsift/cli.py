"""Command-line interface. The master, memory and checkpoint directory come from Spark config."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinsift.functions.banding import Banding
from twinsift.operators.components import UnfinishedComponents
from twinsift.operators.representatives import UndecidedDocumentsError
from twinsift.plans import clustering, files, review, thinning
from twinsift.profiles import Profile, signed_profile, unsigned_profile
from twinsift.queries.catalog import QUERIES
from twinsift.sources.tables import SCHEMAS
from twinsift.sources.text_files import describe_files
from twinsift.storage.commits import ForeignState
from twinsift.storage.filesystem import require_absent
from twinsift.storage.scratch import scratch_scope
from twinsift.streaming.feed import (
    CorpusMatches,
    DailyDuplicates,
    RecentRepeats,
    SignatureTable,
)
from twinsift.streaming.graph import CandidateEdges, LineClusters
from twinsift.streaming.job import read_parquet_stream

_USER_ERRORS = (
    AnalysisException,
    FileExistsError,
    ForeignState,
    UndecidedDocumentsError,
    UnfinishedComponents,
    ValueError,
)

_SETTINGS = {
    "num_perm": "signature length",
    "shingle_size": "tokens per shingle",
    "n_bands": "number of bands",
    "seed": "seed of the coefficients",
}
_SIGNED_SETTINGS = {
    **_SETTINGS,
    "band_width": "signature positions per band",
    "min_tokens": "fewest tokens of a text that is not short",
}


# Map each streaming job name to its class and the table that defines its input schema.
_STREAM_JOBS = {
    "signatures": (SignatureTable, "doc_feed"),
    "corpus-matches": (CorpusMatches, "doc_feed"),
    "daily-duplicates": (DailyDuplicates, "doc_feed"),
    "recent-repeats": (RecentRepeats, "doc_feed"),
    "candidate-edges": (CandidateEdges, "archive_bands"),
    "line-clusters": (LineClusters, "corpus_lines"),
}


def _profile(
    build: Callable[..., Profile], args: argparse.Namespace, **overrides: int
) -> Profile:
    settings = {
        name: getattr(args, name, None) for name in _SIGNED_SETTINGS
    } | overrides
    kwargs = {name: value for name, value in settings.items() if value is not None}
    if args.coefficients:
        kwargs = {
            "num_perm": len(args.coefficients),
            "coefficients": args.coefficients,
        } | kwargs
    banding = Banding.of(args.bands) if args.bands else None
    return build(skip_short=args.skip_short, banding=banding, **kwargs)


def _read_documents(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    df = spark.read.load(args.input, args.format)
    return df.select(F.col(args.id_column), F.col(args.text_column)).toDF(
        "doc_id", "text"
    )


def _cluster(spark: SparkSession, args: argparse.Namespace) -> None:
    """Cluster the lines of text files and write one line of ids per cluster."""
    profile = _profile(signed_profile, args)
    if args.work_folder is None:
        files.cluster_files(spark, args.input, args.output, profile, args.max_rounds)
    else:
        run = files.ResumableRun(spark, args.input, args.work_folder, profile)
        run.write_clusters(args.output, args.max_rounds)


def _run_dedup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Deduplicate the lines of text files, keeping the first document of each cluster."""
    files.keep_roots(spark, args.input, args.clusters, args.output, args.trust_input)


def _run_review(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export clusters and candidate pairs with their texts, source files and line numbers."""
    profile = _profile(signed_profile, args)
    review.export_review_pairs(spark, args.input, args.clusters, args.output, profile)


def _run_label(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the cluster label of every document in a table as Parquet."""
    documents = _read_documents(spark, args)
    profile = _profile(signed_profile, args)
    clustering.save_labels(
        documents, profile, args.output, args.max_rounds, args.drop_repeats
    )


def _run_passes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one clustering pass per seed and write each row's final cluster root as Parquet."""
    if args.coefficients or args.seed is not None:
        raise ValueError("passes takes its coefficients from --seeds")
    documents = _read_documents(spark, args)
    profile_factory = partial(_profile, signed_profile, args)
    labels = thinning.cluster_in_passes(
        documents, args.seeds, profile_factory, args.max_rounds
    )
    labels.write.parquet(args.output)


def _run_thin(spark: SparkSession, args: argparse.Namespace) -> None:
    """Deduplicate greedily in id order; write kept rows to kept/ and assignments to verdicts/."""
    documents = _read_documents(spark, args)
    profile = _profile(signed_profile, args)
    kept_path = f"{args.output}/kept"
    assignments = thinning.select_representatives(
        documents, profile, kept_path, args.max_rounds
    )
    assignments.write.parquet(f"{args.output}/verdicts")


def _run_pairs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the candidate pairs of a table of records, with both texts, as Parquet."""
    documents = _read_documents(spark, args)
    profile = _profile(unsigned_profile, args)
    clustering.duplicate_pairs(documents, profile, args.drop_repeats).write.parquet(
        args.output
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in query on a data directory and write its result as Parquet."""
    QUERIES[args.name](spark, args.input).write.parquet(args.output)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on a directory's new Parquet files and write its current result."""
    job_type, table_name = _STREAM_JOBS[args.job]
    job_kwargs = (
        {}
        if job_type is CandidateEdges
        else {"profile": _profile(signed_profile, args)}
    )
    if issubclass(job_type, CorpusMatches):
        if args.corpus is None:
            raise ValueError(f"{args.job} needs --corpus")
        job_kwargs["corpus"] = spark.read.parquet(args.corpus)
        job_kwargs["corpus_version"] = describe_files(spark, args.corpus)
    job = job_type(spark, args.work_folder, **job_kwargs)
    job.catch_up(
        read_parquet_stream(
            spark, args.input, SCHEMAS[table_name], args.files_per_batch
        )
    )
    if args.snapshot:
        print(*job.snapshot(), sep="\n")
    job.result().write.parquet(args.output)


def _make_int_pairs_parser(separator: str) -> Callable[[str], list[tuple[int, int]]]:
    def number_pairs(text: str) -> list[tuple[int, int]]:
        pairs = (pair.split(separator) for pair in text.split(","))
        return [(int(first), int(second)) for first, second in pairs]

    return number_pairs


def _add_path_arguments(
    parser: argparse.ArgumentParser, several: bool = False, **extra_positionals: str
) -> None:
    if several:
        parser.add_argument(
            "input", nargs="+", help="files, folders or globs, in the order of ids"
        )
    else:
        parser.add_argument("input", help="the path to read")
    for name, help_text in extra_positionals.items():
        parser.add_argument(name, help=help_text)
    parser.add_argument("output", help="a folder that does not exist yet")


def _add_settings(parser: argparse.ArgumentParser, settings: dict[str, str]) -> None:
    for name, help_text in settings.items():
        parser.add_argument(f"--{name.replace('_', '-')}", type=int, help=help_text)
    parser.add_argument(
        "--coefficients",
        type=_make_int_pairs_parser(":"),
        help="a:b,a:b,... by position",
    )
    parser.add_argument(
        "--bands",
        type=_make_int_pairs_parser("-"),
        help="inclusive ranges, as in 0-2,3-7",
    )
    parser.add_argument(
        "--skip-short", action="store_true", help="match short texts with nothing"
    )


def _add_table_options(parser: argparse.ArgumentParser, id_column: str) -> None:
    parser.add_argument(
        "--format", default="parquet", help="Spark data source of the input"
    )
    parser.add_argument("--id-column", default=id_column, help="a unique, non-null id")
    parser.add_argument("--text-column", default="text")
    parser.add_argument(
        "--drop-repeats", action="store_true", help="count copies of a row once"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="twinsift",
        description="Find near-duplicate texts. @FILE stands for the arguments on its lines.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable, **kwargs) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, **kwargs
        )
        subparser.set_defaults(run=handler)
        return subparser

    cluster_parser = add_command("cluster", _cluster)
    label_parser = add_command("label", _run_label)
    passes_parser = add_command("passes", _run_passes)
    thin_parser = add_command("thin", _run_thin)
    for subparser in (cluster_parser, label_parser, passes_parser, thin_parser):
        _add_path_arguments(subparser, several=subparser is cluster_parser)
        _add_settings(subparser, _SIGNED_SETTINGS)
        subparser.add_argument(
            "--max-rounds", type=int, help="fail if the search needs more"
        )
    cluster_parser.add_argument(
        "--work-folder", help="save stages here, and resume from them"
    )
    passes_parser.add_argument(
        "--seeds", type=int, nargs="+", default=[0, 1, 2], help="one per pass"
    )
    for subparser in (label_parser, passes_parser, thin_parser):
        _add_table_options(subparser, "doc_id")

    pairs_parser = add_command("pairs", _run_pairs)
    _add_path_arguments(pairs_parser)
    _add_settings(pairs_parser, _SETTINGS)
    _add_table_options(pairs_parser, "id")

    dedup_parser = add_command("keep-roots", _run_dedup)
    review_parser = add_command("review", _run_review)
    for subparser in (dedup_parser, review_parser):
        _add_path_arguments(
            subparser, several=True, clusters="what cluster wrote for this input"
        )
    dedup_parser.add_argument(
        "--trust-input", action="store_true", help="for others' cluster lines"
    )
    _add_settings(review_parser, _SIGNED_SETTINGS)

    query_help = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in QUERIES.items()
    )
    query_parser = add_command(
        "query",
        _run_query,
        epilog=query_help,
        formatter_class=argparse.RawTextHelpFormatter,
    )
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    _add_path_arguments(query_parser)

    stream_parser = add_command("stream", _run_stream)
    stream_parser.add_argument("job", choices=_STREAM_JOBS)
    _add_path_arguments(
        stream_parser, work_folder="where the job keeps its checkpoint and its tables"
    )
    _add_settings(stream_parser, _SIGNED_SETTINGS)
    stream_parser.add_argument(
        "--corpus", help="the Parquet documents that deliveries are matched with"
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    stream_parser.add_argument(
        "--snapshot",
        action="store_true",
        help="fold all batches and list the unneeded folders",
    )
    return parser


def _execute(spark: SparkSession, args: argparse.Namespace) -> None:
    require_absent(spark, args.output)
    with scratch_scope(spark):
        args.run(spark, args)


def run_command(spark: SparkSession, argv: Sequence[str]) -> None:
    """Run a command in an existing Spark session, propagating input errors to the caller."""
    _execute(spark, _build_parser().parse_args(argv))


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, exiting with a message and status 1 if it rejects its arguments or inputs."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("twinsift").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName("twinsift")
        .config("spark.ui.enabled", False)
        .getOrCreate()
    )
    try:
        _execute(spark, args)
    except _USER_ERRORS as error:
        parser.exit(1, f"{parser.prog}: error: {error}\n")
