"""Conversation repair against trying every sequence of edits. The chat turns
are made up for these tests."""

from __future__ import annotations

import hashlib
from itertools import product

import numpy as np

from duesledger.llm import turn_grammar as grammar
from duesledger.llm.conversation_repair import repair, repair_digests

COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}
RNG = np.random.default_rng(3)


def proper_output(audit: str, roles: list[str]) -> list[str] | None:
    """The role of each turn left by the edits, if they can be a proper conversation."""
    out, rows = [], iter(roles)
    for edit in audit:
        role = None if edit == "I" else next(rows)
        if edit != "D":
            out.append(role if edit == "K" else None)
    system = bool(out) and out[0] == "s"
    pairs = out[system:]
    if len(pairs) % 2 or (system and not pairs):
        return None
    full = ["ua"[i % 2] for i in range(len(pairs))]
    return ["s"] * system + full if all(r in (None, f) for r, f in zip(pairs, full)) else None


def plain(turns: list[tuple]) -> dict:
    """Every way to edit at most four turns with at most three insertions."""
    turns = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in turns), key=lambda t: (t[0] is not None, t[0] or 0))
    faults, seen = [], set()
    for _, role, text in turns:
        body = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    roles = [r[:1] for _, r, _ in turns]
    options = []
    for edits in product(*["D" if f in ("blank", "duplicate") else "KRD" for f in faults]):
        for n in range(4):
            for places in product(range(len(turns) + 1), repeat=n):
                audit = "".join("I" * places.count(i) + e for i, e in enumerate([*edits, ""]))
                if proper_output(audit, roles) is not None:
                    cut = sum(3 for e, f in zip(edits, faults) if f == "truncated" and e != "D")
                    options.append((sum(COSTS[c] for c in audit) + cut, audit))
    cost, audit = min(options)
    out, rows = [], iter(turns)
    for edit in audit:
        _, role, text = (None, None, "") if edit == "I" else next(rows)
        if edit != "D":
            out.append((role if edit == "K" else None, text))
    names = {"s": "system", "u": "user", "a": "assistant"}
    said = [f"{r or names[f]}:{x}" for (r, x), f in zip(out, proper_output(audit, roles))]
    known = {t for t, _, _ in turns if t is not None}
    return {
        "gaps": max(known) - min(known) + 1 - len(known) if known else 0,
        **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])),
        "cost": cost, "audit": audit, "repaired_sha256": hashlib.sha256("\n".join(said).encode()).hexdigest(),
    }


def test_repair_equals_trying_all_edits(spark):
    texts = ["Yes.", "No!", "cut off", "", " \n", None, "Fine. \t"]
    roles = ["user", "assistant", "system", "tool", None, "user", "assistant"]
    conversations = {}
    for conv in range(150):
        n = int(RNG.integers(1, 5))
        numbers = sorted(RNG.choice(9, n, replace=False).tolist())
        if conv % 7 == 0:
            numbers[0] = None
        conversations[conv] = [(t, roles[RNG.integers(7)], texts[RNG.integers(7)]) for t in numbers]
    conversations[200] = [(1, "user", "Same.")] * 4
    rows = [(c, *turn, "x") for c, turns in conversations.items() for turn in turns]
    given = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string").repartition(7)
    extra = spark.createDataFrame([(1,), (999,), (999,)], "conv_id long")
    got = {r["conv_id"]: r.asDict() for r in repair_digests(given, extra).collect()}
    assert len(got) == len(conversations) + 1
    for conv, turns in conversations.items():
        assert got[conv] == {"conv_id": conv, **plain(turns)}, turns
    none = got[999]
    assert none.pop("repaired_sha256") == hashlib.sha256(b"").hexdigest()
    assert none == {"conv_id": 999, "gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "cost": 0, "audit": ""}


def test_long_conversation_is_repaired_across_batches(spark):
    """The same turns in stretches of a few rows and in one give the same."""
    turns = [(5, t, ["user", "assistant", "user"][t % 3], f"Turn {t // 2}" + "." * (t % 5 > 0)) for t in range(2000)]
    given = spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")
    whole = repair_digests(given).collect()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
    parts = repair_digests(given).collect()
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert whole == parts and len(whole) == 1
    left = repair(given).where("position IS NOT NULL").orderBy("position").collect()
    assert [r["role"] for r in left] == ["user", "assistant"] * (len(left) // 2)
    assert whole[0]["audit"].count("D") + len(left) - whole[0]["audit"].count("I") == 2000


def test_no_conversations(spark):
    assert repair_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_shared_rules_spell_the_same_sequences():
    sequences = [RNG.integers(0, 9, n) for n in (1, 2, 50, 300)] + [np.full(9, 3), np.full(8, 3)]
    rules, written = grammar.re_pair(sequences)

    def expand(symbol: int) -> list[int]:
        if symbol < len(grammar.SYMBOLS):
            return [int(symbol)]
        left, right = rules[symbol - len(grammar.SYMBOLS)]
        return expand(left) + expand(right)

    for before, after in zip(sequences, written):
        assert [s for x in after[after >= 0] for s in expand(x)] == before.tolist()
    assert len(rules) > 20
