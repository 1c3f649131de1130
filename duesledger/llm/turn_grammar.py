"""Cheapest edits that turn a sequence of chat turns into a proper conversation.

A proper conversation has nothing, or an optional system turn and then user and
assistant in turn, the assistant last. What a stretch of turns costs from each
state of that rule to each other is a small matrix, and matrices of neighbouring
stretches multiply with minimum for sum and sum for product. Re-Pair replaces the
pair of symbols that is most frequent over all conversations by a new symbol
until no pair repeats; the matrix of each new symbol is computed once, from its
two parts, and serves every conversation that contains it.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

#: States: nothing said yet, after the system, after the user, after the assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
FINAL = (START, ASSISTANT)
NEXT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

#: Edits are spelled K (keep), R (change the role), D (delete) and I (insert). A
#: spelling is a text, or a pair of spellings that follow each other.
Spelling = str | tuple
Entry = tuple[int, Spelling] | None
Matrix = list[list[Entry]]


def spell(edits: Spelling) -> str:
    parts, open_ = [], [edits]
    while open_:
        edit = open_.pop()
        if isinstance(edit, str):
            parts.append(edit)
        else:
            open_.extend((edit[1], edit[0]))
    return "".join(parts)


def least(entries: list[Entry]) -> Entry:
    """The cheapest entry; of several, the one whose spelling sorts first.

    Equally cheap spellings of the same turns never begin with one another,
    since only a further insertion could make one longer. So the choice holds
    whatever follows.
    """
    found = [e for e in entries if e is not None]
    if not found:
        return None
    cost = min(e[0] for e in found)
    cheapest = [e for e in found if e[0] == cost]
    return cheapest[0] if len(cheapest) == 1 else (cost, min(spell(e[1]) for e in cheapest))


def times(left: Matrix, right: Matrix) -> Matrix:
    return [
        [
            least([(a[0] + right[k][j][0], (a[1], right[k][j][1])) for k, a in enumerate(row) if a and right[k][j]])
            for j in STATES
        ]
        for row in left
    ]


def _nothing() -> Matrix:
    return [[None] * 4 for _ in STATES]


def _insertions() -> Matrix:
    """Any number of inserted user and assistant turns."""
    out = _nothing()
    for i in STATES:
        out[i][i] = (0, "")
        state, cost, edits = i, 0, ""
        for _ in range(2):
            state = ASSISTANT if state == USER else USER
            cost, edits = cost + INSERT, edits + "I"
            if out[i][state] is None:
                out[i][state] = (cost, edits)
    return out


INSERTIONS = _insertions()


def _turn(role: str, truncated: bool) -> Matrix:
    """One turn, after any insertions. Role ``x`` stands for a turn that must go."""
    out = _nothing()
    extra = TRUNCATED if truncated else 0
    for i in STATES:
        options: dict[int, list[Entry]] = {i: [(DELETE, "D")]}
        if role != "x":
            for new in "ua":
                if i in NEXT[new]:
                    options.setdefault(NEXT[new][i], []).append((REROLE + extra, "R"))
            if i in NEXT.get(role, {}):
                options.setdefault(NEXT[role][i], []).append((extra, "K"))
        for j, entries in options.items():
            out[i][j] = least(entries)
    return times(INSERTIONS, out)


#: The symbols that conversations are written in: role and whether it breaks off.
SYMBOLS = [("x", False)] + [(role, cut) for role in "sua?" for cut in (False, True)]
TURNS = [_turn(*symbol) for symbol in SYMBOLS]


def symbol_of(role: np.ndarray, must_go: np.ndarray, truncated: np.ndarray) -> np.ndarray:
    """Positions in ``SYMBOLS``; ``role`` holds initials."""
    place = np.select([role == "s", role == "u", role == "a"], [1, 3, 5], 7)
    return np.where(must_go, 0, place + truncated).astype(np.int64)


def re_pair(sequences: Sequence[np.ndarray]) -> tuple[list[tuple[int, int]], list[np.ndarray]]:
    """Rules and the sequences written with them. Rule ``n`` makes the symbol
    ``len(SYMBOLS) + n`` of two earlier ones."""
    border = np.array([-1])
    text = np.concatenate([part for s in sequences for part in (s, border)]) if len(sequences) else border
    rules: list[tuple[int, int]] = []
    while len(text) > 1:
        size = len(SYMBOLS) + len(rules)
        pair = np.where((text[:-1] >= 0) & (text[1:] >= 0), text[:-1] * size + text[1:], -1)
        kinds, counts = np.unique(pair[pair >= 0], return_counts=True)
        if not len(kinds) or counts.max() < 2:
            break
        best = kinds[counts.argmax()]
        rules.append((int(best // size), int(best % size)))
        at = np.flatnonzero(pair == best)
        if best // size == best % size:  # of overlapping ones, every other
            first = np.concatenate([[True], np.diff(at) != 1])
            at = at[(at - np.maximum.accumulate(np.where(first, at, 0))) % 2 == 0]
        text[at] = size
        text = np.delete(text, at + 1)
    return rules, np.split(text, np.flatnonzero(text < 0) + 1)[: len(sequences)]


def stretch_matrices(sequences: Sequence[np.ndarray]) -> list[Matrix]:
    """The matrix of each sequence of symbols, all through one shared grammar."""
    rules, written = re_pair(sequences)
    known = list(TURNS)
    for left, right in rules:
        known.append(times(known[left], known[right]))
    whole: dict[bytes, Matrix] = {}
    out = []
    for sequence in written:
        symbols = sequence[sequence >= 0]
        key = symbols.tobytes()
        if key not in whole:
            matrix = known[symbols[0]]
            for symbol in symbols[1:]:
                matrix = times(matrix, known[symbol])
            whole[key] = matrix
        out.append(whole[key])
    return out


def follow(so_far: list[Entry], matrix: Matrix) -> list[Entry]:
    """The cheapest ways to each state, after a further stretch."""
    return times([so_far], matrix)[0]


def cheapest(so_far: list[Entry]) -> tuple[int, str]:
    """Cost and spelling of the cheapest edits that end properly."""
    ended = follow(so_far, INSERTIONS)
    cost, edits = least([ended[s] for s in FINAL])
    return cost, spell(edits)
