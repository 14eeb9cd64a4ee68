"""Test conversation repair against a search of all edit sequences. All turns are synthetic."""

import hashlib
import heapq
import random
import re
from itertools import groupby, pairwise, product

import pytest

from footfall.llm import alignment, conversations
from footfall.llm.alignment import Aligner
from footfall.llm.conversations import (
    repair_conversations,
    build_repair_report,
    explode_repaired_turns,
)
from tests.support import assert_rows_equal, get_final_plan

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
NEW_ROLES = ("user", "assistant")
WHITESPACE = " \t\n\x0b\x0c\r"


def brute_force_repair(rows: list[tuple]) -> tuple[int, str, list[tuple]]:
    """Return the cost, audit and turns of the cheapest repair of ``(role, text, fault)`` rows."""
    queue, visited = [(0, "", 0, [])], set()
    while True:
        cost, audit, n_consumed, turns = heapq.heappop(queue)
        initials = "".join(role[:1] or "?" for role, _ in turns)
        if (
            not re.fullmatch("s?(ua)*u?", initials)
            or (n_consumed, initials[-1:]) in visited
        ):
            continue
        visited.add((n_consumed, initials[-1:]))
        if n_consumed == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, turns
        edits = [(2, "I", [(role, "")]) for role in NEW_ROLES]
        for role, text, fault in rows[n_consumed : n_consumed + 1]:
            edits.append((3, "D", []))
            if fault in (None, "truncated"):
                edits.append((bool(fault), "K", [(role, text)]))
                edits += [
                    (2 + bool(fault), "R", [(new_role, text)]) for new_role in NEW_ROLES
                ]
        for edit_cost, edit, added in edits:
            next_state = (
                cost + edit_cost,
                audit + edit,
                n_consumed + (edit != "I"),
                turns + added,
            )
            heapq.heappush(queue, next_state)


def reference_report_and_turns(rows: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    """Return the expected report and repaired turns for rows matching :data:`SCHEMA`."""
    filled = [
        (conv_id, turn, role or "", text or "") for conv_id, turn, role, text in rows
    ]
    filled.sort(
        key=lambda row: (str(row[0]), row[1] is not None, row[1] or 0, *row[2:])
    )
    report, repaired = [], []
    for conv_id, conv_rows in groupby(filled, lambda row: row[0]):
        _, turn_ids, roles, texts = zip(*conv_rows)
        messages, faults = list(zip(roles, texts)), []
        for index, text in enumerate(texts):
            if not text.strip(WHITESPACE):
                faults.append("blank")
            elif messages[index] in messages[:index]:
                faults.append("duplicate")
            else:
                faults.append(
                    None if text.rstrip(WHITESPACE)[-1] in ".!?" else "truncated"
                )
        cost, audit, turns = brute_force_repair(list(zip(roles, texts, faults)))
        turn_ids = set(turn_ids) - {None}
        gaps = (
            min(max(turn_ids) - min(turn_ids) + 1 - len(turn_ids), 2**63 - 1)
            if turn_ids
            else 0
        )
        n_illegal = sum(
            a[:1] + b[:1] not in ("su", "ua", "au") for a, b in pairwise(roles)
        )
        digest = hashlib.sha256("\n".join(map(":".join, turns)).encode()).hexdigest()
        fault_counts = map(faults.count, conversations.FAULTS)
        report.append((conv_id, gaps, *fault_counts, n_illegal, cost, audit, digest))
        repaired += [(conv_id, turn_id, *turn) for turn_id, turn in enumerate(turns)]
    return report, repaired


def generate_noisy_rows(lengths: list[int]) -> list[tuple]:
    rng, rows = random.Random(4), []
    for conv_id, length in enumerate(lengths):
        for index in range(length):
            role = rng.choice(
                [NEW_ROLES[index % 2]] * 6 + ["system", "user", "tool", "", None]
            )
            text = rng.choice(
                [f"Turn {index}."] * 6 + [f"cut {index}", "Yes! \n", " \t", None]
            )
            turn = rng.choice([2 * index] * 20 + [2 * index - 2, None])
            rows += [(conv_id, turn, role, text)] * rng.choice([1] * 9 + [2])
    return rows


EDGE_CASE_ROWS = [
    (None, 1, "assistant", "An id that is null. 😀?"),
    (None, None, None, None),
    (-1, -(2**63), "user", "word " * 60_000),
    (-1, 2**63 - 1, "assistant", "Far apart."),
    (-2, None, "system", "Alone."),
    (-3, 0, "user", "\x0b\x0c"),
    *[(-4, 7, "user", "Again.")] * 40,
]


@pytest.fixture
def turns(table):
    conflicting = ", ".join(
        f"{name} int" for name in ("conversation", "segment", "position", "cost")
    )
    return lambda rows: table(
        ((*row, 0, 0, 0, 0) for row in rows), f"{SCHEMA}, {conflicting}"
    )


def rows_from_pattern(pattern: str) -> list[tuple]:
    faults = {letter: "truncated" for letter in "SUAO"} | {alignment.UNUSABLE: "blank"}
    return [(letter.lower(), "", faults.get(letter)) for letter in pattern]


@pytest.mark.parametrize("table_turns", [16, 1])
def test_aligner_matches_brute_force(monkeypatch, table_turns):
    monkeypatch.setattr(alignment, "TABLE_TURNS", table_turns)
    rng, aligner = random.Random(3), Aligner()
    short_patterns = [
        letters for n in range(5) for letters in product("suaoSUAx", repeat=n)
    ]
    long_patterns = [
        rng.choices("suuuaaaoSUAOx", k=rng.randint(5, 40)) for _ in range(150)
    ]
    for pattern in map("".join, short_patterns + long_patterns):
        assert (
            aligner.cheapest(pattern)
            == brute_force_repair(rows_from_pattern(pattern))[:2]
        ), pattern


def test_repairs_conversation_with_one_shuffle(turns):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Why?"),
        (1, 2, "user", "Why?"),
        (1, 5, "user", "Because it"),
    ]
    repaired = repair_conversations(turns(rows))
    expected_turns = [
        (0, "system", "Be brief."),
        (1, "user", "Why?"),
        (5, "assistant", "Because it"),
    ]
    assert_rows_equal(
        repaired, [(1, 0, True, 2, 0, 1, 1, 2, 6, "KKDR", expected_turns)]
    )
    assert get_final_plan(repaired).split("Initial Plan")[0].count("Exchange") == 1


@pytest.mark.parametrize("in_segments", [False, True])
def test_repair_matches_reference_with_and_without_segmentation(
    turns, monkeypatch, in_segments
):
    if in_segments:
        monkeypatch.setattr(
            conversations, "SEGMENT_BYTES", 3 * conversations.TURN_BYTES
        )
        monkeypatch.setattr(conversations, "FAN_IN", 5)
    rows = generate_noisy_rows([200, 30, *range(1, 12), *[3, 5] * 40]) + EDGE_CASE_ROWS
    report, expected_turns = reference_report_and_turns(rows)
    repaired = repair_conversations(turns(rows))
    assert repaired.filter("NOT is_whole").isEmpty() != in_segments
    assert_rows_equal(explode_repaired_turns(repaired), expected_turns)
    missing_conv_report = (9999, *[0] * 6, "", hashlib.sha256(b"").hexdigest())
    expected = turns([*rows, (9999, 0, "user", "Never arrived.")])
    assert_rows_equal(
        build_repair_report(repaired, expected), [*report, missing_conv_report]
    )


def test_empty_input_returns_no_rows(turns):
    repaired = repair_conversations(turns([]))
    assert (
        explode_repaired_turns(repaired).isEmpty()
        and build_repair_report(repaired, turns([])).isEmpty()
    )
