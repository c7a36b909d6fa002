"""Repair conversation structure so that user and assistant turns alternate after an optional system prompt.

Turns are shuffled once, by conversation, and Spark sorts them, spilling as needed: first by content to flag
duplicates, then by turn. ``mapInPandas`` streams over the result and carries the ``turn_edits`` dynamic programming
state across Arrow batches. A very large conversation is never fully loaded into memory. Its turns and backpointers are
spilled to shared storage page by page; only the backpointers are read in reverse for backtracking, and the pages are
then emitted in order with their edits.
"""

import hashlib
import pickle
from array import array
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from fleetmeter.llm.batches import add_library_to_local_workers
from fleetmeter.llm.storage import Spill
from fleetmeter.llm.tables import TEXT
from fleetmeter.llm.turn_edits import (
    INITIAL_FRONTIER,
    EditCosts,
    Transition,
    advance,
    advance_state,
    expected_role,
    select_final_state,
    backtrack,
)
from fleetmeter.session import get_shared_dir

PAGE_CHARS = 4 << 20

_EDIT_SCHEMA = (
    "conv_id bigint, step bigint, edit string, turn bigint, original_role string, fault string, "
    "role string, text string, cost bigint"
)
_AUDIT_SCHEMA = (
    "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
    "cost bigint, audit string, repaired_sha256 string"
)
_VALID_ROLE_TRANSITIONS = {("s", "u"), ("u", "a"), ("a", "u")}
_WHITE_SPACE = r"' \t\n\u000B\u000C\r'"
# Estimated memory overhead per turn, excluding its text.
_TURN_CHARS = 200
_MAX_BIGINT = (1 << 63) - 1


class _Turn(NamedTuple):
    number: int | None
    role: str
    fault: str | None
    text: str


class _Edit(NamedTuple):
    edit: str
    turn: int | None
    original_role: str | None
    fault: str | None
    role: str | None
    text: str | None
    cost: int


def compute_conversation_edits(
    turns: DataFrame, costs: EditCosts = EditCosts(), page_chars: int = PAGE_CHARS
) -> DataFrame:
    """Compute the minimum-cost edits that repair each conversation in ``turns``.

    The input columns are ``conv_id``, ``turn``, ``role`` and ``text``. Returns one row per edit: ``conv_id``, a
    zero-based ``step``, the ``edit`` (the first letter of Keep, Rerole, Delete or Insert), the ``turn``,
    ``original_role`` and ``fault`` of the source row (null for an insertion), the resulting ``role`` and ``text``
    (null for a deletion), and the ``cost``.

    A row's fault is the first match among ``blank`` (only ASCII whitespace), ``duplicate`` (an earlier row has the same
    role and text) and ``truncated`` (does not end in ``.``, ``!`` or ``?``). Blank and duplicate rows are always
    deleted. Roles are compared by their first letter, and inserted turns have empty text.

    A null role or text is treated as empty. Null turn numbers sort first and ties are ordered by role and text, so a
    repeated row is a duplicate. Rows with a null ``conv_id`` form a single conversation. Texts and conversations may be
    any length; ``page_chars`` limits how much of a conversation is buffered at a time and does not affect the result.
    Other columns are ignored, and empty input returns no rows.
    """
    return _map_edits(
        turns,
        lambda edits: ((step, *edit) for step, edit in enumerate(edits)),
        _EDIT_SCHEMA,
        costs,
        page_chars,
    )


def repair_conversations(turns: DataFrame, costs: EditCosts = EditCosts()) -> DataFrame:
    """Apply ``compute_conversation_edits`` and return ``conv_id``, an increasing ``turn``, ``role`` and ``text``."""
    return (
        compute_conversation_edits(turns, costs)
        .where("edit != 'D'")
        .selectExpr("conv_id", "step AS turn", "role", "text")
    )


def audit_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), page_chars: int = PAGE_CHARS
) -> DataFrame:
    """Return one summary row per conversation, aggregating its edits in a streaming pass.

    Edits and edge cases are the same as in ``compute_conversation_edits``. ``gaps`` counts the missing turn numbers
    between the minimum and maximum. ``blank``, ``duplicate`` and ``truncated`` count faults, and ``illegal`` counts
    invalid role transitions between adjacent rows. ``cost`` is the total edit cost, ``audit`` is the concatenated edit
    codes, and ``repaired_sha256`` is the hash of the repaired turns formatted as ``role:text`` lines.
    """
    return _map_edits(
        turns, lambda edits: [_summarize_edits(edits)], _AUDIT_SCHEMA, costs, page_chars
    )


def _map_edits(
    turns: DataFrame,
    build_rows: Callable[[Iterator[_Edit]], Iterable[tuple]],
    schema: str,
    costs: EditCosts,
    page_chars: int,
) -> DataFrame:
    add_library_to_local_workers(turns.sparkSession)
    spill_dir = get_shared_dir(turns.sparkSession)
    columns = StructType.fromDDL(schema).names

    def generate_rows(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        with Spill(spill_dir) as spill:
            for conv_id, group in groupby(_iter_turns(batches), itemgetter(0)):
                edits = _min_cost_edits(
                    map(itemgetter(1), group), costs, spill, page_chars
                )
                yield from ((conv_id, *row) for row in build_rows(edits))

    def transform(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (
            pd.DataFrame(chunk, columns=columns, dtype=object)
            for chunk in _paginate(generate_rows(batches), PAGE_CHARS)
        )

    return _sort_and_flag_faults(turns).mapInPandas(transform, schema)


def _sort_and_flag_faults(turns: DataFrame) -> DataFrame:
    """Partition and sort turns by conversation, and flag their faults.

    Each integer column is paired with an is-null flag, because pandas would convert a column of integers with nulls to
    doubles and lose precision.
    """
    role_expr = "coalesce(make_valid_utf8(role), '') AS role"
    typed_df = turns.selectExpr(
        "bigint(conv_id) AS conv_id",
        "bigint(turn) AS turn",
        role_expr,
        f"{TEXT} AS text",
    )
    flagged_df = typed_df.repartition("conv_id").selectExpr(
        "*",
        "row_number() OVER (PARTITION BY conv_id, role, text ORDER BY turn) > 1 AS repeated",
        f"right(trim(TRAILING {_WHITE_SPACE} FROM text), 1) AS ending",
    )
    return flagged_df.sortWithinPartitions(
        "conv_id", "turn", "role", "text", "repeated"
    ).selectExpr(
        *(
            expr
            for name in ("conv_id", "turn")
            for expr in (f"coalesce({name}, 0)", f"{name} IS NULL")
        ),
        "role",
        "CASE WHEN ending = '' THEN 'blank' WHEN repeated THEN 'duplicate' "
        "WHEN ending NOT IN ('.', '!', '?') THEN 'truncated' ELSE '' END AS fault",
        "IF(repeated, '', text) AS text",
    )


def _iter_turns(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int | None, _Turn]]:
    for batch in batches:
        columns = (series.tolist() for _, series in batch.items())
        for conv_id, id_is_null, turn_number, turn_is_null, role, fault, text in zip(
            *columns
        ):
            yield None if id_is_null else conv_id, _Turn(
                None if turn_is_null else turn_number, role, fault or None, text
            )


def _paginate[Row: tuple](rows: Iterable[Row], page_chars: int) -> Iterator[list[Row]]:
    page, buffered_chars = [], 0
    for row in rows:
        page.append(row)
        buffered_chars += _TURN_CHARS + sum(
            len(value) for value in row if type(value) is str
        )
        if buffered_chars >= page_chars:
            yield page
            page, buffered_chars = [], 0
    if page:
        yield page


def _min_cost_edits(
    turns: Iterator[_Turn], costs: EditCosts, spill: Spill, page_chars: int
) -> Iterator[_Edit]:
    """Yield the minimum-cost edits for one conversation.

    Every page except the last is spilled, so a typical single-page conversation needs no storage I/O.
    """
    frontier = INITIAL_FRONTIER
    num_spilled = 0
    page = []
    backpointers = array("H")
    for next_page in _paginate(turns, page_chars):
        if page:
            spill.write(f"turns-{num_spilled}", pickle.dumps(page))
            spill.write(f"pointers-{num_spilled}", backpointers.tobytes())
            num_spilled += 1
        page, backpointers = next_page, array("H")
        for turn in page:
            frontier, backpointer = advance(frontier, turn.role[:1], turn.fault, costs)
            backpointers.append(backpointer)

    def backtrack_page(page_index: int, end_state: int) -> list[Transition]:
        return backtrack(array("H", spill.read(f"pointers-{page_index}")), end_state)

    final_state, num_trailing_inserts = select_final_state(frontier, costs)
    last_page_transitions = backtrack(backpointers, final_state)
    end_states = {num_spilled - 1: last_page_transitions[0].origin}
    for page_index in range(num_spilled - 1, 0, -1):
        end_states[page_index - 1] = backtrack_page(page_index, end_states[page_index])[
            0
        ].origin
    for page_index in range(num_spilled):
        yield from _moves_to_edits(
            pickle.loads(spill.read(f"turns-{page_index}")),
            backtrack_page(page_index, end_states[page_index]),
            costs,
        )
    yield from _moves_to_edits(page, last_page_transitions, costs)
    yield from (
        _make_insert_edit(advance_state(final_state, offset), costs)
        for offset in range(num_trailing_inserts)
    )


def _moves_to_edits(
    turns: list[_Turn], transitions: list[Transition], costs: EditCosts
) -> Iterator[_Edit]:
    for (turn_number, role, fault, text), (state, edit_codes) in zip(
        turns, transitions, strict=True
    ):
        if edit_codes.startswith("I"):
            yield _make_insert_edit(state, costs)
            state = advance_state(state)
        truncation_penalty = costs.truncated if fault else 0
        if edit_codes == "D":
            yield _Edit("D", turn_number, role, fault, None, None, costs.delete)
        elif edit_codes.endswith("K"):
            yield _Edit("K", turn_number, role, fault, role, text, truncation_penalty)
        else:
            yield _Edit(
                "R",
                turn_number,
                role,
                fault,
                expected_role(state),
                text,
                costs.rerole + truncation_penalty,
            )


def _make_insert_edit(state: int, costs: EditCosts) -> _Edit:
    return _Edit("I", None, None, None, expected_role(state), "", costs.insert)


def _summarize_edits(edits: Iterator[_Edit]) -> tuple:
    fault_counts = Counter()
    edit_codes = bytearray()
    digest = hashlib.sha256()
    separator = ""
    gaps = invalid_transitions = total_cost = 0
    prev_turn = prev_role_code = None
    for edit_code, turn, original_role, fault, role, text, cost in edits:
        edit_codes.append(ord(edit_code))
        total_cost += cost
        if role is not None:
            digest.update(f"{separator}{role}:{text}".encode())
            separator = "\n"
        if original_role is not None:
            fault_counts[fault] += 1
            gaps += 0 if prev_turn is None else max(0, turn - prev_turn - 1)
            invalid_transitions += (
                prev_role_code is not None
                and (prev_role_code, original_role[:1]) not in _VALID_ROLE_TRANSITIONS
            )
            prev_turn = turn
            prev_role_code = original_role[:1]
    counts = (
        min(gaps, _MAX_BIGINT),
        fault_counts["blank"],
        fault_counts["duplicate"],
        fault_counts["truncated"],
        invalid_transitions,
    )
    return *counts, total_cost, edit_codes.decode(), digest.hexdigest()
