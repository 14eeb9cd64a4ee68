"""Minimum-cost alignment of a turn sequence to the grammar ``(system? (user assistant)+)?``.

A sequence is encoded as a *pattern* with one letter per turn: the role's initial (``s``, ``u`` or
``a``) or ``o`` for any other role, uppercased if the text is truncated, or :data:`UNUSABLE` if the
turn must be deleted. An *audit* is an edit script with one initial per operation: Delete, Insert,
Keep or Rerole (change the role).

The pattern is aligned to alternating role strings of every feasible length (Wagner and Fischer
1974), closest lengths first. The best cost so far prunes distant lengths and restricts each dynamic
programming (DP) table to a diagonal band (Ukkonen 1985). Ties are broken by audit in ASCII order.

A sequence may be one segment of a conversation, in which case it is a transition between two
grammar states. Trailing insertions are deferred to the next segment, so that no candidate audit is
a prefix of another.
"""

from collections.abc import Iterable
from math import inf
from typing import NamedTuple

UNUSABLE = "x"
# Edit costs, and the penalty for a truncated turn that is not deleted.
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1

# Grammar states: no turns, system prompt only, awaiting a reply, replied, and end of conversation.
START, OPENED, ASKED, ANSWERED, END = STATES = range(5)
# The shortest role strings between each pair of states, and the cycle that may repeat after them.
_STEMS = {
    START: {
        START: [""],
        OPENED: ["s"],
        ASKED: ["u", "su"],
        ANSWERED: ["ua", "sua"],
        END: ["", "sua"],
    },
    OPENED: {OPENED: [""], ASKED: ["u"], ANSWERED: ["ua"], END: ["ua"]},
    ASKED: {ASKED: [""], ANSWERED: ["a"], END: ["a"]},
    ANSWERED: {ASKED: ["u"], ANSWERED: [""], END: [""]},
    END: {},
}
_LOOPS = {ASKED: "au", ANSWERED: "ua", END: "ua"}
# Minimum cost of moving to an adjacent diagonal of the DP table.
_STEP = min(INSERT, DELETE - TRUNCATED)
# The DP takes cubic time overall, so longer patterns are halved and joined at a shared state.
TABLE_TURNS = 16


class RepairResult(NamedTuple):
    """The cost and edit script of a repair, ordered by cost and then by audit."""

    cost: float
    audit: str


class Transition(NamedTuple):
    """The optimal path through consecutive segments from state ``entry`` to state ``exit``."""

    entry: int
    exit: int
    cost: int
    rank: int
    """The sort rank of its audit among transitions with the same entry state."""
    states: list[int]
    """The entry state of each segment, followed by the final exit state."""


_IMPOSSIBLE = RepairResult(inf, "")


class Aligner:
    """Aligns patterns and memoizes the results, since a few patterns make up most of a corpus."""

    def __init__(self) -> None:
        self._known: dict[tuple[str, int, int], RepairResult] = {}

    def cheapest(
        self, pattern: str, entry: int = START, exit: int = END
    ) -> RepairResult:
        """Return the optimal repair from ``entry`` to ``exit``, with infinite cost if infeasible."""
        key = pattern, entry, exit
        if key not in self._known:
            self._known[key] = (
                self._search(*key) if exit in _STEMS[entry] else _IMPOSSIBLE
            )
        return self._known[key]

    def moves(self, pattern: str) -> list[Transition]:
        """Return all feasible state transitions for one segment."""
        repairs = [
            (self.cheapest(pattern, src, dst), src, dst)
            for src in STATES
            for dst in _STEMS[src]
        ]
        by_audit = sorted(
            (audit, cost, src, dst) for (cost, audit), src, dst in repairs if cost < inf
        )
        return [
            Transition(src, dst, cost, rank, [src, dst])
            for rank, (_, cost, src, dst) in enumerate(by_audit)
        ]

    def _search(self, pattern: str, entry: int, exit: int) -> RepairResult:
        if len(pattern) <= TABLE_TURNS:
            return _align_to_all_lengths(pattern, entry, exit)
        head = pattern[: len(pattern) // 2]
        tail = pattern[len(pattern) // 2 :]
        repair_pairs = (
            (self.cheapest(head, entry, state), self.cheapest(tail, state, exit))
            for state in _STEMS[entry]
            if exit in _STEMS[state]
        )
        return min(
            RepairResult(left.cost + right.cost, left.audit + right.audit)
            for left, right in repair_pairs
        )


def chain_transitions(
    segment_transitions: Iterable[list[Transition]],
) -> list[Transition]:
    """Compose the transitions of consecutive segments into the optimal path per state pair."""
    # Paths are linked lists of (last state, previous path) to avoid copying a list at each step.
    best_paths = {(state, state): (0, 0, (state, None)) for state in STATES}
    for transitions in segment_transitions:
        candidates = sorted(
            (
                cost + transition.cost,
                (rank, transition.rank),
                entry,
                transition.exit,
                path,
            )
            for (entry, state), (cost, rank, path) in best_paths.items()
            for transition in transitions
            if transition.entry == state
        )
        ranks = sorted(candidate[1] for candidate in candidates)
        best_paths = {
            (entry, exit): (cost, ranks.index(rank), (exit, path))
            for cost, rank, entry, exit, path in reversed(candidates)
        }
    return [
        Transition(*endpoints, cost, rank, _backtrack_states(path))
        for endpoints, (cost, rank, path) in best_paths.items()
    ]


def get_repaired_turns(
    pattern: str, audit: str, entry: int
) -> list[tuple[int | None, str | None]]:
    """Return each repaired turn's source index (None if inserted) and new role (None if kept)."""
    turns = []
    source_idx = 0
    awaiting_reply = entry == ASKED
    for edit in audit:
        expected_role = "assistant" if awaiting_reply else "user"
        if edit != "D":
            turns.append(
                (
                    None if edit == "I" else source_idx,
                    None if edit == "K" else expected_role,
                )
            )
            awaiting_reply = (
                pattern[source_idx] in "uU" if edit == "K" else not awaiting_reply
            )
        source_idx += edit != "I"
    return turns


def _align_to_all_lengths(pattern: str, entry: int, exit: int) -> RepairResult:
    usable = pattern.replace(UNUSABLE, "")
    targets = {
        prefix + _LOOPS.get(exit, "") * n_loops
        for prefix in _STEMS[entry][exit]
        if "s" not in prefix or "s" in usable.lower()
        for n_loops in range(len(usable) + 1)
    }
    best = _IMPOSSIBLE
    for length_diff, target in sorted(
        (abs(len(target) - len(usable)), target) for target in targets
    ):
        if _STEP * length_diff > best.cost:
            break
        best = min(
            best, _align_to_target(usable, target, best.cost, may_append=exit == END)
        )
    if best.cost == inf:
        return _IMPOSSIBLE
    return RepairResult(
        best.cost + DELETE * pattern.count(UNUSABLE),
        _insert_unusable_deletions(pattern, best.audit),
    )


def _align_to_target(
    pattern: str, target: str, max_cost: float, may_append: bool
) -> RepairResult:
    """Return the optimal repair that produces exactly ``target``, if it is within ``max_cost``.

    The DP table is filled from the bottom right, so the backtrace runs forwards and can break each
    tie by choosing the alphabetically first edit.
    """
    n_turns, n_roles = len(pattern), len(target)
    length_diff = n_roles - n_turns
    band_margin = (
        n_turns if max_cost == inf else (max_cost // _STEP - abs(length_diff)) // 2
    )
    min_diagonal = min(length_diff, 0) - band_margin
    max_diagonal = max(length_diff, 0) + band_margin
    dp = [[(inf, "")] * (n_roles + 2) for _ in range(n_turns + 1)]
    for column in range(0 if may_append else n_roles, n_roles + 1):
        dp[n_turns][column] = INSERT * (n_roles - column), "I"
    for row in reversed(range(n_turns)):
        current_row, next_row = dp[row], dp[row + 1]
        role = pattern[row].lower()
        penalty = TRUNCATED * pattern[row].isupper()
        for column in reversed(
            range(max(row + min_diagonal, 0), min(row + max_diagonal, n_roles) + 1)
        ):
            target_role = target[column : column + 1]
            match_cost = penalty + next_row[column + 1][0]
            is_assignable = target_role in ("u", "a")
            current_row[column] = min(
                (DELETE + next_row[column][0], "D"),
                (INSERT + current_row[column + 1][0] if is_assignable else inf, "I"),
                (match_cost if role == target_role else inf, "K"),
                (REROLE + match_cost if is_assignable else inf, "R"),
            )
    cost = dp[0][0][0]
    if cost > max_cost or cost == inf:
        return _IMPOSSIBLE
    audit, row, column = [], 0, 0
    while (row, column) != (n_turns, n_roles):
        audit.append(edit := dp[row][column][1])
        row = row + (edit != "I")
        column = column + (edit != "D")
    return RepairResult(cost, "".join(audit))


def _insert_unusable_deletions(pattern: str, audit: str) -> str:
    """Add a deletion to the audit for each unusable turn, before any adjacent insertions."""
    chunks, start = [], 0
    for turn in pattern:
        end = (
            start
            if turn == UNUSABLE
            else len(audit) - len(audit[start:].lstrip("I")) + 1
        )
        chunks.append(audit[start:end] or "D")
        start = end
    return "".join(chunks) + audit[start:]


def _backtrack_states(path: tuple | None) -> list[int]:
    states = []
    while path:
        state, path = path
        states.append(state)
    return states[::-1]
