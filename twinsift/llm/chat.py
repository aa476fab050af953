"""Chat formatting by prefix-target expansion, using built-in Spark functions.

Each assistant turn becomes a separate example: the preceding turns are the context, and the loss
mask covers only the reply. A turn is formatted as::

    <|start|>role<|message|>text<|end|>

To prevent roles or text from injecting markers of this or other common templates, a backslash is
inserted into every ``<|``, ``<s>``, ``</s>``, ``[INST]`` and ``[/INST]``. Backslashes are doubled.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinsift.limits import require_positive

START = "<|start|>"
MESSAGE = "<|message|>"
END = "<|end|>"

_ESCAPE_PATTERN = r"\\|<(?=\||/?s>)|\[(?=/?INST\])"


def escape(text: Column) -> Column:
    """Escape template markers and backslashes. :func:`unescape` restores the original text."""
    return F.regexp_replace(text, _ESCAPE_PATTERN, r"$0\\")


def unescape(text: Column) -> Column:
    """Restore text escaped by :func:`escape`."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted example into an array of structs with ``role`` and ``text`` fields."""

    def parse_turn(turn: Column) -> Column:
        role = F.substr(F.substring_index(turn, MESSAGE, 1), F.lit(len(START) + 1))
        text = F.substring_index(turn, MESSAGE, -1)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(
        F.filter(F.split(formatted, re.escape(END)), lambda turn: turn != ""),
        parse_turn,
    )


def trainable_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return unescape(F.expr("substring(text, loss_start + 1, loss_end - loss_start)"))


def build_transcripts(turns: DataFrame, keep_unanswered: bool = False) -> DataFrame:
    """Build one row per conversation with its formatted ``text`` and example ``targets``.

    The output grows linearly with conversation length and suits loaders that slice examples
    themselves. See :func:`build_prefix_examples` for the arguments and target fields.
    """
    role, text = (escape(F.coalesce(name, F.lit(""))) for name in ("role", "text"))
    escaped_df = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    formatted = F.concat(F.lit(START), "role", F.lit(MESSAGE), "text", F.lit(END))
    is_reply = F.col("role") == "assistant"
    is_last = F.lead("role").over(turn_window).isNull()
    offsets_df = escaped_df.select(
        "conv_id",
        formatted.alias("formatted"),
        F.count("*").over(cumulative_window).alias("n_turns"),
        (F.sum(F.length(formatted)).over(cumulative_window) - len(END)).alias(
            "loss_end"
        ),
        F.when(is_reply, F.length("text")).otherwise(0).alias("loss_chars"),
        is_last.alias("is_complete"),
        (is_reply | (is_last & F.lit(keep_unanswered))).alias("is_target"),
    )
    loss_start = (F.col("loss_end") - F.col("loss_chars")).alias("loss_start")
    target = F.when(
        F.col("is_target"), F.struct("n_turns", loss_start, "loss_end", "is_complete")
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("n_turns", "formatted")))[
        "formatted"
    ]
    return offsets_df.groupBy("conv_id").agg(
        F.array_join(sorted_turns, "").alias("text"),
        F.sort_array(F.collect_list(target)).alias("targets"),
    )


def build_prefix_examples(
    turns: DataFrame, keep_unanswered: bool = False, share_chars: int = 8 << 20
) -> DataFrame:
    """Build one example per assistant turn from ``conv_id``, ``turn``, ``role`` and ``text``.

    Each example has ``conv_id``, the formatted ``text`` of its ``n_turns`` turns, a loss mask from
    ``loss_start`` up to ``loss_end`` in code points, and an ``is_complete`` flag marking the end of
    the conversation. With ``keep_unanswered``, a conversation that does not end with a reply gets a
    final example with an empty mask, so no turns are dropped.

    Every row counts as a turn, including duplicates. Turns are ordered by ``turn`` (nulls last),
    then by role and text. A null role or text is treated as empty, rows with a null ``conv_id``
    form one conversation, and other columns are ignored. Text is never truncated. Empty input
    produces no examples.

    A conversation must fit in a single row, as must its last example. The total size of its
    examples is quadratic in its length, so they are distributed across tasks in chunks of about
    ``share_chars`` characters. The chunk size is at least the square root of the example count,
    which limits how many copies of the transcript are shuffled.
    """
    require_positive(share_chars=share_chars)
    n_targets = F.size("targets")
    chunk_size = F.ceil(
        F.greatest(share_chars / F.length("text"), F.sqrt(n_targets))
    ).cast("int")
    chunk_starts = F.sequence(F.lit(1), n_targets, "per_share")
    target_chunks = F.transform(
        chunk_starts, lambda start: F.slice("targets", start, F.col("per_share"))
    )
    chunks_df = (
        build_transcripts(turns, keep_unanswered)
        .filter(n_targets > 0)
        .withColumn("per_share", chunk_size)
        .select("conv_id", "text", F.explode(target_chunks).alias("targets"))
        .repartition("conv_id", F.col("targets")[0]["n_turns"])
    )
    examples_df = chunks_df.select("conv_id", "text", F.inline("targets"))
    return examples_df.withColumn("text", F.left("text", F.col("loss_end") + len(END)))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Compute per-conversation sizes and SHA-256 digests from the formatted examples.

    Turns are parsed from the complete example, which always exists when ``keep_unanswered`` is set.
    The trainable text is concatenated from the loss masks of all examples.
    """
    turns = F.when(F.col("is_complete"), parse_turns(F.col("text")))
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    parsed_df = examples.select(
        "conv_id",
        turns.alias("turns"),
        F.struct("n_turns", trainable_text().alias("reply")).alias("trained"),
        F.length("text").alias("n_chars"),
    ).withColumns(
        {"n_turns": F.size("turns"), "digest": F.sha2(F.array_join(lines, ""), 256)}
    )
    loss_text = F.array_join(F.sort_array(F.collect_list("trained"))["reply"], "")
    return parsed_df.groupBy("conv_id").agg(
        F.max("n_turns").cast("bigint").alias("n_turns"),
        F.max("digest").alias("turns_sha256"),
        F.sum(F.length("trained.reply")).alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        F.sum("n_chars").alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )
