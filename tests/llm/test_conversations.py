"""Tests for conversation repair against exhaustive-search reference implementations. All chat turns are synthetic."""

import hashlib
import random
import re
from itertools import pairwise, product
from pathlib import Path

import pytest

from fleetmeter.llm import turn_edits
from fleetmeter.llm.conversations import (
    audit_conversations,
    compute_conversation_edits,
    repair_conversations,
)
from fleetmeter.llm.turn_edits import EditCosts
from fleetmeter.session import get_shared_dir
from tests.builders import create_df, values
from tests.llm.corpus import with_clashing_columns

ROLES = ("user", "assistant")
ENDINGS = (["."], ["!"], ["?"])


def create_turns_df(spark, rows):
    return with_clashing_columns(
        create_df(spark, "conv_id bigint, turn bigint, role string, text string", rows)
    )


def reference_repair(
    turns: list[tuple], costs: EditCosts = EditCosts()
) -> tuple[int, str, tuple]:
    """Return (cost, edits, lines) for (role, text, fault) turns, trying every edit and keeping the cheapest script per state."""
    scripts = {"": (0, "", ())}

    def extend_scripts(options: list[tuple]) -> dict:
        best_by_state = {}
        for (state, (cost, edits, lines)), (edit_cost, edit, role, text) in product(
            scripts.items(), options
        ):
            role_sequence = state if role is None else state + (role[:1] or "?")
            if re.fullmatch("s?(ua)*u?", role_sequence):
                script = (
                    cost + edit_cost,
                    edits + edit,
                    lines if role is None else (*lines, f"{role}:{text}"),
                )
                next_state = role_sequence.replace("uaua", "ua")
                best_by_state[next_state] = min(
                    best_by_state.get(next_state, script), script
                )
        return best_by_state

    for turn in [*turns, None]:
        for _ in range(3):
            scripts = extend_scripts(
                [
                    (0, "", None, None),
                    *((costs.insert, "I", role, "") for role in ROLES),
                ]
            )
        if turn:
            role, text, fault = turn
            penalty = costs.truncated if fault else 0
            retain_options = [
                (penalty, "K", role, text),
                *((costs.rerole + penalty, "R", new_role, text) for new_role in ROLES),
            ]
            scripts = extend_scripts(
                [
                    (costs.delete, "D", None, None),
                    *(retain_options if fault in (None, "truncated") else []),
                ]
            )
    return min(
        script for state, script in scripts.items() if re.fullmatch("(s?(ua)+)?", state)
    )


def reference_audit(rows: list[tuple]) -> tuple:
    """Return the expected audit result for one conversation's (turn, role, text) rows."""
    rows = sorted(
        rows,
        key=lambda row: (
            row[0] is not None,
            row[0] or 0,
            row[1].encode(),
            row[2].encode(),
        ),
    )
    turns, seen = [], set()
    for _, role, text in rows:
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        fault_flags = {
            "blank": not non_whitespace,
            "duplicate": (role, text) in seen,
            "truncated": non_whitespace[-1:] not in ENDINGS,
        }
        turns.append(
            (
                role,
                text,
                next(
                    (fault for fault, detected in fault_flags.items() if detected), None
                ),
            )
        )
        seen.add((role, text))
    turn_numbers, (cost, edits, lines) = {row[0] for row in rows} - {
        None
    }, reference_repair(turns)
    gap_count = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    fault_counts = (
        sum(turn[2] == fault for turn in turns)
        for fault in ("blank", "duplicate", "truncated")
    )
    invalid_transitions = sum(
        a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
    )
    return (
        gap_count,
        *fault_counts,
        invalid_transitions,
        cost,
        edits,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def random_turns(rng: random.Random, count: int) -> list[tuple]:
    roles = rng.choices(
        ["user", "assistant", "system", "tool", "agent", ""],
        [6, 6, 2, 1, 1, 1],
        k=count,
    )
    endings = rng.choices(
        [".", "?\n", "! \x0b\x0c", "", "é", ".\xa0"], [6, 2, 2, 2, 1, 1], k=count
    )
    texts = [
        (
            rng.choice(["", " \t"])
            if rng.random() < 0.1
            else f"{rng.randrange(count)}{ending}"
        )
        for ending in endings
    ]
    return [
        (None if rng.random() < 0.05 else rng.randrange(2 * count), *turn)
        for turn in zip(roles, texts)
    ]


@pytest.mark.parametrize(
    "costs",
    [EditCosts(), EditCosts(1, 1, 1, 0), EditCosts(9, 7, 1, 2), EditCosts(2, 1, 8, 5)],
)
def test_dynamic_program_finds_lexicographically_first_min_cost_script(costs):
    turn_types = [*product("suat", [None, "truncated"]), ("u", "blank")]
    rng = random.Random(1)
    long_sequences = [rng.choices(turn_types, k=rng.randint(4, 25)) for _ in range(300)]
    for sequence in [
        *(
            short_sequence
            for length in range(4)
            for short_sequence in product(turn_types, repeat=length)
        ),
        *long_sequences,
    ]:
        frontier, backpointers = turn_edits.INITIAL_FRONTIER, []
        for role_initial, fault in sequence:
            frontier, backpointer = turn_edits.advance(
                frontier, role_initial, fault, costs
            )
            backpointers.append(backpointer)
        state, trailing_inserts = turn_edits.select_final_state(frontier, costs)
        edits = (
            "".join(move.edits for move in turn_edits.backtrack(backpointers, state))
            + "I" * trailing_inserts
        )
        assert (
            edits
            == reference_repair(
                [(role_initial, "", fault) for role_initial, fault in sequence], costs
            )[1]
        )
        assert all(backpointer < 1 << 16 for backpointer in backpointers)


def test_audit_matches_reference_across_arrow_batches_and_spilled_pages(spark):
    rng = random.Random(2)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    conversations = {
        conv_id: random_turns(rng, rng.randint(1, 9) if conv_id else 1500)
        for conv_id in range(300)
    }
    turns_df = create_turns_df(
        session,
        [(conv_id, *row) for conv_id, rows in conversations.items() for row in rows],
    )
    expected = [
        (conv_id, *reference_audit(rows)) for conv_id, rows in conversations.items()
    ]
    assert (
        values(audit_conversations(turns_df))
        == values(audit_conversations(turns_df, page_chars=1500))
        == expected
    )
    assert (
        list(
            Path(get_shared_dir(spark).removeprefix("file:")).glob("fleetmeter/spill-*")
        )
        == []
    )


def test_edits_report_operation_fault_and_cost_per_turn(spark):
    messages = [
        ("system", "Be brief."),
        *(("user", text) for text in ("Hi.", "Hi.", "Hello?", " ", "So?")),
    ]
    turns_df = create_turns_df(
        spark, [(1, 10 * i, *message) for i, message in enumerate(messages)]
    )
    assert values(
        compute_conversation_edits(turns_df),
        "step",
        "edit",
        "turn",
        "fault",
        "role",
        "text",
        "cost",
    ) == [
        (0, "K", 0, None, "system", "Be brief.", 0),
        (1, "K", 10, None, "user", "Hi.", 0),
        (2, "D", 20, "duplicate", None, None, 4),
        (3, "I", None, None, "assistant", "", 3),
        (4, "K", 30, None, "user", "Hello?", 0),
        (5, "D", 40, "blank", None, None, 4),
        (6, "R", 50, None, "assistant", "So?", 3),
    ]
    assert [
        role[0] for _, role in values(repair_conversations(turns_df), "turn", "role")
    ] == list("suaua")


def test_handles_nulls_large_ids_long_texts_and_empty_input(spark):
    large_id = 2**62 + 1
    long_text = "word " * 2_000_000 + "end."
    rows = [
        (large_id, None, "user", long_text),
        (large_id, large_id, "assistant", "Yes."),
        (large_id, large_id + 2, None, None),
    ]
    turns_df = create_turns_df(spark, [*rows, (None, None, None, "Who?")])
    expected = reference_audit(
        [(turn, role or "", text or "") for _, turn, role, text in rows]
    )
    assert values(audit_conversations(turns_df)) == [
        (None, *reference_audit([(None, "", "Who?")])),
        (large_id, *expected),
    ]
    assert values(
        compute_conversation_edits(turns_df), "conv_id", "turn", "edit", "length(text)"
    ) == [
        (None, None, "D", None),
        (large_id, None, "K", len(long_text)),
        (large_id, large_id, "K", 4),
        (large_id, large_id + 2, "D", None),
    ]
    assert (
        audit_conversations(turns_df.limit(0)).isEmpty()
        and repair_conversations(turns_df.limit(0)).isEmpty()
    )
