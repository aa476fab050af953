"""All conversation turns in these tests are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from itertools import groupby, pairwise, product
from operator import itemgetter

import pytest

from tests.llm.rows import with_conflicting_columns
from tests.support import assert_rows_equal, create_df
from twinsift.llm import repair_rules
from twinsift.llm.repair import (
    EditCosts,
    repair_conversations,
    repair_summary,
    transcript_digests,
)

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
WELL_FORMED = re.compile("(s?(ua)+)?")
VALID_PREFIX = re.compile("s?(ua)*u?")
TEXTS = [
    None,
    "",
    " \t\r",
    "Hi.",
    "Hi.",
    "Yes!\n ",
    "Why?",
    "cut of",
    "end. ",
    "日本。",
]
ROLES = ["user", "assistant"] * 3 + ["system", "tool", "User", "stranger", "", None]


def find_first_violations(turns: list[tuple]) -> list[str | None]:
    faults = []
    for i, (role, text) in enumerate(turns):
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        if not non_whitespace:
            faults.append("blank")
        elif (role, text) in turns[:i]:
            faults.append("duplicate")
        else:
            faults.append(None if non_whitespace[-1] in ".!?" else "truncated")
    return faults


def every_repair(turns, faults, initials="", n_inserts=0):
    """Yield (cost, edit script, lines) for each repair with at most two consecutive inserts."""
    if not VALID_PREFIX.fullmatch(initials):
        return
    if not turns and WELL_FORMED.fullmatch(initials):
        yield 0, "", ()
    edits = [("I", 2, role, "") for role in ("user", "assistant")] * (n_inserts < 2)
    if turns:
        (role, text), penalty = turns[0], faults[0] == "truncated"
        edits.append(("D", 3, None, None))
        if faults[0] not in ("blank", "duplicate"):
            edits += [("K", penalty, role, text)] * bool(role)
            edits += [
                ("R", 2 + penalty, new_role, text) for new_role in ("user", "assistant")
            ]
    for edit, edit_cost, role, text in edits:
        consumed = edit != "I"
        line = (f"{role}:{text}",) * (edit != "D")
        state = initials + (role or "")[:1], 0 if consumed else n_inserts + 1
        for cost, edit_script, lines in every_repair(
            turns[consumed:], faults[consumed:], *state
        ):
            yield edit_cost + cost, edit + edit_script, line + lines


def brute_force_repair_summary(rows, conv_ids, repair_fn=every_repair) -> list[tuple]:
    by_id = defaultdict(list)
    for conv_id, turn, role, text in rows:
        by_id[conv_id].append((turn is not None, turn, role or "", text or ""))
    expected = []
    for conv_id in conv_ids:
        turns = [row[2:] for row in sorted(by_id[conv_id])]
        turn_numbers = {turn for has_number, turn, *_ in by_id[conv_id] if has_number}
        n_gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        faults = find_first_violations(turns)
        fault_counts = map(faults.count, ("blank", "duplicate", "truncated"))
        n_invalid_transitions = sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
        )
        cost, edit_script, lines = min(repair_fn(turns, faults))
        digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
        expected.append(
            (
                conv_id,
                n_gaps,
                *fault_counts,
                n_invalid_transitions,
                cost,
                edit_script,
                digest,
            )
        )
    return expected


def best_from_the_end(turns, faults) -> list[tuple]:
    """Find the optimal repair by backward dynamic programming when brute force is too slow."""
    next_role = {"": "user", "s": "user", "u": "assistant", "a": "user"}

    def prepend_edit(edit, cost, role, text, suffix):
        return (
            cost + suffix[0],
            edit + suffix[1],
            (f"{role}:{text}",) * (edit != "D") + suffix[2],
        )

    def relax_inserts(best):
        for _ in range(2):
            best = {
                s: min(
                    best[s],
                    prepend_edit("I", 2, next_role[s], "", best[next_role[s][0]]),
                )
                for s in next_role
            }
        return best

    best = relax_inserts({s: (0 if s in ("", "a") else 99, "", ()) for s in next_role})
    for (role, text), fault in zip(turns[::-1], faults[::-1]):
        candidates, penalty = {
            s: [prepend_edit("D", 3, role, text, best[s])] for s in next_role
        }, fault == "truncated"
        for s in next_role if fault not in ("blank", "duplicate") else ():
            candidates[s].append(
                prepend_edit(
                    "R", 2 + penalty, next_role[s], text, best[next_role[s][0]]
                )
            )
            if role[:1] == next_role[s][0] or (s, role[:1]) == ("", "s"):
                candidates[s].append(
                    prepend_edit("K", penalty, role, text, best[role[0]])
                )
        best = relax_inserts({s: min(repairs) for s, repairs in candidates.items()})
    return [best[""]]


def random_turns(conv_id, n: int, rng: random.Random) -> list[tuple]:
    turn_numbers = [None, *range(-1, 2 * n)]
    return [
        (conv_id, rng.choice(turn_numbers), rng.choice(ROLES), rng.choice(TEXTS))
        for _ in range(n)
    ]


def test_edge_case_repairs_match_brute_force(spark):
    rng = random.Random(0)
    conv_ids = [None, *range(300)]
    rows = [
        row
        for conv_id in conv_ids
        for row in random_turns(conv_id, rng.randint(0, 4), rng)
    ]
    rows += [(300, 0, "user", "long " * 100_000)] * 2
    expected = brute_force_repair_summary(rows, [*conv_ids, 300])
    assert expected == brute_force_repair_summary(
        rows, [*conv_ids, 300], best_from_the_end
    )
    conv_ids_df = create_df(
        spark, [(row[0],) for row in expected * 2], "conv_id bigint"
    )
    assert_rows_equal(
        repair_summary(
            with_conflicting_columns(create_df(spark, rows, SCHEMA)), conv_ids_df
        ),
        expected,
    )


@pytest.mark.parametrize("stretch_turns", [1, 100])
def test_chunking_large_conversation_does_not_change_result(
    spark, large_scale, stretch_turns
):
    rng = random.Random(1)
    rows = [
        (7, n, rng.choice(ROLES), f"turn {n}{rng.choice('..!? ')}") for n in range(300)
    ]
    rows += (
        random_turns(7, 100, rng)
        + random_turns(None, 60, rng)
        + random_turns(8, 3, rng)
    )
    expected = brute_force_repair_summary(rows, [7, 8, None], best_from_the_end)
    repaired = repair_conversations(
        create_df(spark, rows, SCHEMA), stretch_turns=stretch_turns
    )
    assert_rows_equal(repaired.report, [row[:-1] for row in expected])
    digests = [(row[0], row[-1]) for row in expected if row[-2].strip("D")]
    assert_rows_equal(transcript_digests(repaired.turns), digests)
    for _, group in groupby(
        repaired.turns.orderBy("conv_id", "turn").collect(), itemgetter(0)
    ):
        turns = list(group)
        assert [turn.turn for turn in turns] == list(range(len(turns)))
        assert WELL_FORMED.fullmatch("".join(turn.role[0] for turn in turns))


def test_repaired_turns_include_edit_type_and_source_turn(spark):
    rows = [("c", 5, "user", "One?"), ("c", 6, "user", ""), ("c", 9, "user", "Two?")]
    turns_df = create_df(
        spark, rows, SCHEMA.replace("conv_id bigint", "conv_id string")
    )
    expected = [
        ("c", 0, "user", "One?", "K", 5),
        ("c", 1, "assistant", "", "I", None),
        ("c", 2, "user", "Two?", "K", 9),
        ("c", 3, "assistant", "", "I", None),
    ]
    assert_rows_equal(
        repair_conversations(turns_df, EditCosts(rerole=9)).turns, expected
    )


def test_chunk_edit_scripts_are_prefix_free():
    turn_codes = ["".join(code) for code in product("sua?", "-tx")]
    for chunk in product(turn_codes, repeat=2):
        edit_scripts = {
            repair.audit
            for repair in repair_rules.stretch_repairs(chunk, False, EditCosts())
        }
        assert not any(
            next_script.startswith(script)
            for script, next_script in pairwise(sorted(edit_scripts))
        )


def test_empty_input_returns_no_rows(spark):
    assert all(
        df.isEmpty() for df in repair_conversations(create_df(spark, [], SCHEMA))
    )


def test_rejects_zero_insert_cost():
    with pytest.raises(ValueError, match="inserting"):
        EditCosts(insert=0)
