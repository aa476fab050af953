"""Minimum-cost repair of conversation structure, with an audit trail of every edit.

Turns are globally sorted and split into bounded-length segments. Each segment is solved for every
possible start state (:mod:`twinsift.llm.repair_rules`). Only cost summaries of those solutions are
grouped by conversation, so even a single very large conversation is repaired in parallel.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import accumulate, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StringType, StructType

from twinsift.limits import require_positive
from twinsift.llm import repair_rules as rules
from twinsift.llm.repair_rules import EditCosts
from twinsift.operators.skew import with_group_minimum, with_previous
from twinsift.storage.scratch import materialize

FAULTS = ("blank", "duplicate", "truncated")

_WHITE_SPACE = " \t\n\v\f\r"
_SENTENCE_ENDS = ".!?"
_VALID_ROLE_TRANSITIONS = [
    previous + current
    for previous in rules.ROLES
    for current in rules.ALLOWED_NEXT_ROLES[previous]
]

# Number of solutions cached per task. Most conversations share one of a few role/fault patterns.
_CACHE_SIZE = 4096


class RepairResult(NamedTuple):
    """The repaired turns and report returned by :func:`repair_conversations`."""

    turns: DataFrame
    report: DataFrame


def _index_turns(turns: DataFrame) -> DataFrame:
    """Materialize the sorted turns with an increasing ``place`` id, consecutive within a partition.

    ``conv_id`` is wrapped in a ``key`` struct to make joins and grouping null-safe.
    """
    string_columns = (
        F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")
    )
    keyed_turns = turns.select(
        F.struct("conv_id").alias("key"), F.col("turn").cast("bigint"), *string_columns
    )
    sort_keys = ["key.conv_id", "turn", "role"]
    partitioned_turns = keyed_turns.repartitionByRange(
        *sort_keys, F.substring("text", 1, 64)
    )
    sorted_turns = partitioned_turns.sortWithinPartitions(*sort_keys, "text")
    return materialize(
        sorted_turns.withColumn("place", F.monotonically_increasing_id()), "turns"
    )


def _detect_faults(turns: DataFrame) -> DataFrame:
    """Return each turn's role ``initial``, first matching ``fault`` and ``previous`` role initial."""
    last_char = F.right(F.rtrim("text", F.lit(_WHITE_SPACE)), F.lit(1)).alias("last")
    content = F.struct("role", F.unhex(F.sha2("text", 256))).alias("content")
    features = turns.select("key", "place", content, last_char)
    fault = (
        F.when(F.col("last") == "", "blank")
        .when(F.col("place") > F.col("first_place"), "duplicate")
        .when(~F.col("last").isin(*_SENTENCE_ENDS), "truncated")
    )
    current_turn = F.struct("place", F.substring("content.role", 1, 1).alias("initial"))
    faults = with_group_minimum(features, ["key", "content"], "place", "first_place")
    faults = materialize(
        faults.select("key", current_turn.alias("own"), fault.alias("fault")), "faults"
    )
    lagged = with_previous(faults, ["key"], "own", "previous")
    return lagged.selectExpr("key", "own.*", "fault", "previous.initial AS previous")


def _segment_turns(flagged_turns: DataFrame, stretch_turns: int) -> DataFrame:
    """Group turns into segments, each with its ``first_place``, turn ``shapes`` and fault counts."""
    fault, initial = F.col("fault"), F.col("initial")
    fault_code = F.when(fault.isNull(), rules.SOUND).when(
        fault == "truncated", rules.TRUNCATED
    )
    role_code = F.when(initial.isin(*rules.ROLES), initial).otherwise("?")
    shape = F.concat(role_code, fault_code.otherwise(rules.UNUSABLE)).alias("shape")
    # monotonically_increasing_id stores the partition id above the lower 33 bits.
    partition_id = F.shiftright("place", 33)
    segment_id = F.expr(f"place div {stretch_turns}")
    segments = flagged_turns.groupBy(
        "key", F.struct(partition_id, segment_id).alias("stretch")
    ).agg(
        F.min("place").alias("first_place"),
        F.bool_or(F.isnull("previous")).alias("is_first"),
        F.sort_array(F.collect_list(F.struct("place", shape)))["shape"].alias("shapes"),
        *(F.count_if(fault == name).alias(name) for name in FAULTS),
        F.count_if(~F.concat("previous", initial).isin(*_VALID_ROLE_TRANSITIONS)).alias(
            "illegal"
        ),
    )
    return segments.drop("stretch")


def _make_struct_array_udf(
    fields: str, row_fn_factory: Callable[[], Callable]
) -> Callable[..., Column]:
    """Create an array-of-struct UDF whose row function is built once per task by ``row_fn_factory``."""
    return_type = DataType.fromDDL(f"array<struct<{fields}>>")
    arrow_type = to_arrow_type(return_type)

    @F.arrow_udf(return_type)
    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        row_fn = row_fn_factory()
        for columns in batches:
            yield pa.array(
                map(row_fn, *(column.to_pylist() for column in columns)), arrow_type
            )

    return apply.asNondeterministic()


def _with_repair_options(segments: DataFrame, costs: EditCosts) -> DataFrame:
    """Add an ``options`` column with each segment's best repair per source and target state."""

    def make_solver() -> Callable:
        solve = lru_cache(_CACHE_SIZE)(partial(rules.stretch_repairs, costs=costs))
        return lambda shapes, is_first: solve(tuple(shapes), is_first)

    options_udf = _make_struct_array_udf(
        "source: string, target: string, cost: bigint, audit: string", make_solver
    )
    return materialize(
        segments.withColumn("options", options_udf("shapes", "is_first")), "stretches"
    )


def _select_best_repairs(segments: DataFrame, costs: EditCosts) -> DataFrame:
    """Add each segment's ``source``, ``cost`` and ``audit`` in its conversation's optimal repair.

    ``n_before`` is the number of repaired turns in the preceding segments.
    """

    def make_planner() -> Callable:
        choose = lru_cache(_CACHE_SIZE)(partial(rules.choose_repairs, costs=costs))

        def plan_repairs(
            segment_starts: list[int], segment_options: list[list[dict]]
        ) -> list[tuple]:
            get_transition = itemgetter("source", "target", "cost")
            choices = choose(
                tuple(
                    tuple(map(get_transition, options)) for options in segment_options
                )
            )
            selected = [
                options[choice] for options, choice in zip(segment_options, choices)
            ]
            turn_offsets = accumulate(map(itemgetter("n_turns"), selected), initial=0)
            closing_edits = rules.closing_inserts(selected[-1]["target"], costs).audit
            return list(
                zip(
                    segment_starts,
                    choices,
                    turn_offsets,
                    [""] * (len(segment_starts) - 1) + [closing_edits],
                )
            )

        return plan_repairs

    def summarize_option(option: Column) -> Column:
        n_turns = F.length(F.replace(option["audit"], F.lit(rules.DELETE)))
        return option.dropFields("audit").withField("n_turns", n_turns)

    summary = F.struct(
        "first_place", F.transform("options", summarize_option).alias("options")
    )
    summaries = segments.groupBy("key").agg(
        F.sort_array(F.collect_list(summary)).alias("all")
    )
    plan_udf = _make_struct_array_udf(
        "first_place: bigint, choice: int, n_before: bigint, closing: string",
        make_planner,
    )
    choices = summaries.select(F.inline(plan_udf("all.first_place", "all.options")))
    option = F.col("options")[F.col("choice")]
    repair_columns = {
        "source": option["source"],
        "cost": option["cost"] + F.length("closing").cast("bigint") * costs.insert,
        "audit": F.concat(option["audit"], "closing"),
    }
    repairs = segments.join(choices, "first_place").withColumns(repair_columns)
    return materialize(repairs.drop("options", "choice", "closing"), "chosen-repairs")


def _apply_edits(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    replay_udf = _make_struct_array_udf(
        "offset: int, initial: string, edit: string",
        lambda: lambda *segment: list(rules.replay_edits(*segment)),
    )
    steps = F.posexplode(replay_udf("shapes", "source", "audit")).alias(
        "number", "step"
    )
    edits = repairs.select("*", steps).selectExpr(
        "key.conv_id",
        "n_before + number AS turn",
        "first_place + coalesce(step.offset, 0) AS place",
        "step.*",
    )
    original_turns = turns.selectExpr("place", "turn AS given_turn", "role", "text")
    is_original = F.col("edit") != rules.INSERT
    new_role = F.when(F.col("initial") == "u", rules.ROLES["u"]).otherwise(
        rules.ROLES["a"]
    )
    return edits.join(original_turns, "place").select(
        "conv_id",
        "turn",
        F.when(F.col("edit") == rules.KEEP, F.col("role"))
        .otherwise(new_role)
        .alias("role"),
        F.when(is_original, F.col("text")).otherwise("").alias("text"),
        "edit",
        F.when(is_original, F.col("given_turn")).alias("given_turn"),
    )


def _build_report(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    n_missing = (
        F.max("turn").cast("decimal(20)") - F.min("turn") + 1 - F.count_distinct("turn")
    )
    gaps = (
        F.least(F.coalesce(n_missing, F.lit(0)), F.lit(2**63 - 1))
        .cast("bigint")
        .alias("gaps")
    )
    audits = F.sort_array(F.collect_list(F.struct("first_place", "audit")))["audit"]
    sums = (F.sum(name).alias(name) for name in (*FAULTS, "illegal", "cost"))
    totals = repairs.groupBy("key").agg(*sums, F.array_join(audits, "").alias("audit"))
    joined = turns.groupBy("key").agg(gaps).join(totals, "key")
    return joined.select("key.conv_id", *joined.columns[1:])


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), stretch_turns: int = 1024
) -> RepairResult:
    """Repair conversations given as rows of ``conv_id``, integer ``turn``, ``role`` and ``text``.

    Each turn is flagged with the first matching fault: ``blank`` (whitespace only), ``duplicate``
    (same role and text as an earlier turn) or ``truncated`` (does not end in ``.``, ``!`` or ``?``).
    Blank and duplicate turns are deleted. Other turns are kept, assigned the expected role or
    deleted, and empty turns may be inserted. The minimum-cost edits that make the conversation well
    formed are applied, with ties broken by the lexicographically smallest audit string.

    ``report`` has one row per conversation with the ``gaps`` in its turn numbers, the count of each
    fault, the number of ``illegal`` role transitions, the ``cost``, and the ``audit`` string (D, I,
    K or R per edit). ``turns`` has the repaired turns, numbered from 0, each with its ``edit`` and
    original turn number (``given_turn``). A conversation may end up with no turns.

    Turns are ordered by number (nulls first), role and text, so a repeated row is a duplicate. Roles
    are matched on their first letter. A null role or text is treated as empty, rows with a null id
    form one conversation, and other columns are ignored. Empty input gives two empty DataFrames.
    ``stretch_turns`` caps the number of turns per segment and does not affect the result.
    """
    require_positive(stretch_turns=stretch_turns)
    indexed_turns = _index_turns(turns)
    repairs = _select_best_repairs(
        _with_repair_options(
            _segment_turns(_detect_faults(indexed_turns), stretch_turns), costs
        ),
        costs,
    )
    return RepairResult(
        _apply_edits(indexed_turns, repairs), _build_report(indexed_turns, repairs)
    )


def transcript_digests(turns: DataFrame) -> DataFrame:
    """Compute a ``sha256`` per ``conv_id`` over its newline-joined ``role:text`` lines in turn order.

    SHA-256 is sequential, so one task streams a whole conversation, holding one batch at a time.
    """

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, hashers = [], []

        def build_output_batch(count: int) -> pa.RecordBatch:
            hex_digests = pa.array(
                [hasher.hexdigest() for hasher in hashers[:count]], pa.string()
            )
            return pa.record_batch(
                {"conv_id": pa.array(ids[:count], id_type), "sha256": hex_digests}
            )

        for batch in batches:
            id_type = batch["conv_id"].type
            for conv_id, rows in groupby(
                zip(*batch.to_pydict().values()), itemgetter(0)
            ):
                lines = b"\n".join(map(itemgetter(1), rows))
                if ids[-1:] == [conv_id]:
                    hashers[-1].update(b"\n" + lines)
                else:
                    ids.append(conv_id)
                    hashers.append(hashlib.sha256(lines))
            yield build_output_batch(len(ids) - 1)
            del ids[:-1], hashers[:-1]
        if ids:
            yield build_output_batch(1)

    line = F.concat_ws(":", "role", "text").cast("binary").alias("line")
    sorted_turns = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn")
    schema = StructType([turns.schema["conv_id"]]).add("sha256", StringType())
    return sorted_turns.select("conv_id", line).mapInArrow(hash_partition, schema)


def repair_summary(
    turns: DataFrame, conversations: DataFrame, costs: EditCosts = EditCosts()
) -> DataFrame:
    """Return the repair report and ``repaired_sha256`` for each ``conv_id`` in ``conversations``.

    A conversation with no ``turns`` gets zero counts, an empty audit and the empty string's hash.
    """
    repaired = repair_conversations(turns, costs)
    dfs = conversations.select("conv_id").distinct(), repaired.report
    ids, report, digests = (
        df.withColumn("conv_id", F.struct("conv_id"))
        for df in (*dfs, transcript_digests(repaired.turns))
    )
    count_columns = ("gaps", *FAULTS, "illegal", "cost")
    joined = ids.join(report, "conv_id", "left").join(digests, "conv_id", "left")
    return joined.select(
        "conv_id.conv_id",
        *(F.coalesce(name, F.lit(0)).alias(name) for name in count_columns),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
