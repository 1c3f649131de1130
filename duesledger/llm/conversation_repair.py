"""Repair of chat conversations whose turns are missing, repeated or broken off.

Turns are put in order by ``turn`` (nulls first), ties by role and text in an
order of their own. A turn is blank, or repeats the role and text of an earlier
one, or breaks off without ``.``, ``!`` or ``?``; the first of these counts.
Blank and repeated turns go; the rest is edited as cheaply as possible into an
optional system turn followed by user and assistant in turn (see
:mod:`turn_grammar` for costs).

Faults are found on small rows without the texts, which Spark sorts by
conversation and turn over many tasks, so a conversation of any length is spread
out. Each task sums up its stretches of conversations in small matrices. Only
then the texts are sorted, too, and pass by one at a time while the edits are
applied.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import turn_grammar as grammar

WHITE = "\x20\x09\x0a\x0b\x0c\x0d"
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
LEGAL = {"su", "ua", "au"}
STRETCH = (
    "place long, first_role string, last_role string, first_turn long, last_turn long, turns long, "
    "blank long, duplicate long, truncated long, illegal long, costs array<long>, edits array<string>"
)


def _turn_rows(conversations: DataFrame) -> DataFrame:
    """The turns with nulls read as one space, and a digest of role and text."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    return conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text")).withColumn(
        "digest", F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")))
    )


def _distinct_turns(rows: DataFrame) -> DataFrame:
    """Equal turns counted once, with what is wrong with them and whether their
    role and text come first here. Groups are summed up before they are
    shuffled, so a text repeated any number of times fills no task."""
    kept = F.rtrim("text", F.lit(WHITE))
    counted = (
        rows.select(
            "conv_id", "turn", "digest", F.substring("role", 1, 1).alias("initial"), (kept == "").alias("blank"),
            (~F.substring(kept, -1, 1).isin(".", "!", "?")).alias("truncated"),
        )
        .groupBy("conv_id", "turn", "digest", "initial", "blank", "truncated")
        .agg(F.count("*").alias("copies"))
    )
    first = counted.groupBy("conv_id", "digest").agg(
        F.min(F.struct(F.col("turn").isNotNull().alias("known"), "turn")).alias("least")
    )
    marks = first.select("conv_id", F.col("least.turn").alias("turn"), "digest", F.lit(True).alias("first"))
    return (
        counted.withColumn("first", F.lit(False))
        .unionByName(marks, allowMissingColumns=True)
        .groupBy("conv_id", "turn", "digest")
        .agg(*[F.max(c).alias(c) for c in ("initial", "blank", "truncated", "copies", "first")])
    )


def _turns_seen(turns: list[int | None]) -> tuple[int | None, int | None, int]:
    """First and last turn number and how many there are, in sorted turns."""
    known = [t for t in turns if t is not None]
    return (known[0], known[-1], len(set(known))) if known else (None, None, 0)


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums up each conversation's consecutive turns within a batch."""
    from pyspark import TaskContext

    place = TaskContext.get().partitionId() << 40
    for batch in batches:
        conv, turns, copies = (batch.column(c).to_pylist() for c in ("conv_id", "turn", "copies"))
        if not conv:
            continue
        times = np.array(copies, dtype=np.int64)
        role, blank, truncated = (
            np.repeat(batch.column(name).to_numpy(zero_copy_only=False).astype(kind), times)
            for name, kind in (("initial", str), ("blank", bool), ("truncated", bool))
        )
        ends = np.cumsum(times)
        again = np.ones(len(role), dtype=bool)
        again[(ends - times)[batch.column("first").to_numpy(zero_copy_only=False).astype(bool)]] = False
        duplicate = again & ~blank
        truncated &= ~blank & ~duplicate
        symbols = grammar.symbol_of(role, blank | duplicate, truncated)
        illegal = ~np.isin(np.char.add(role[:-1], role[1:]), list(LEGAL))
        cuts = [0, *(i for i in range(1, len(conv)) if conv[i] != conv[i - 1]), len(conv)]
        spans = [(a, b, int(ends[a] - times[a]), int(ends[b - 1])) for a, b in zip(cuts, cuts[1:])]
        rows = []
        for (a, b, i, j), matrix in zip(spans, grammar.stretch_matrices([symbols[i:j] for _, _, i, j in spans])):
            entries = [e for row in matrix for e in row]
            first, last, n_turns = _turns_seen(turns[a:b])
            rows.append({
                "conv_id": conv[a], "place": place, "first_role": role[i], "last_role": role[j - 1],
                "first_turn": first, "last_turn": last, "turns": n_turns,
                "blank": blank[i:j].sum(), "duplicate": duplicate[i:j].sum(), "truncated": truncated[i:j].sum(),
                "illegal": illegal[i : j - 1].sum(),
                "costs": [None if e is None else e[0] for e in entries],
                "edits": [None if e is None else grammar.spell(e[1]) for e in entries],
            })
            place += 1
        yield pa.RecordBatch.from_pylist(rows, schema=_stretch_schema(batch.schema.field("conv_id").type))


def _stretch_schema(conv_type: pa.DataType) -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string(), "array<long>": pa.list_(pa.int64()), "array<string>": pa.list_(pa.string())}
    return pa.schema([("conv_id", conv_type), *((n, kinds[k]) for n, k in (f.split() for f in STRETCH.split(", ")))])


class Conversation:
    """One conversation while its stretches and then its turns pass by."""

    def __init__(self):
        self.counts = dict.fromkeys(COUNTS, 0)
        self.ways: list[grammar.Entry] = [(0, ""), None, None, None]
        self.last_role = self.first_turn = self.last_turn = None
        self.turns = 0
        self.audit: str | None = None
        self.at = self.state = self.said = 0

    def add_stretch(self, s: dict) -> None:
        for name in ("blank", "duplicate", "truncated", "illegal"):
            self.counts[name] += s[name]
        if self.last_role is not None and self.last_role + s["first_role"] not in LEGAL:
            self.counts["illegal"] += 1
        self.last_role = s["last_role"]
        if s["turns"]:
            self.turns += s["turns"] - (s["first_turn"] == self.last_turn)
            self.first_turn = s["first_turn"] if self.first_turn is None else self.first_turn
            self.last_turn = s["last_turn"]
        entries = [None if c is None else (c, e) for c, e in zip(s["costs"], s["edits"])]
        self.ways = grammar.follow(self.ways, [entries[i : i + 4] for i in range(0, 16, 4)])

    def decide(self) -> None:
        """Choose the edits, once all stretches are known."""
        if self.audit is None:
            self.counts["cost"], self.audit = grammar.cheapest(self.ways)
            if self.turns:
                self.counts["gaps"] = self.last_turn - self.first_turn + 1 - self.turns

    def _say(self, role: str | None, text: str, edit: str) -> tuple[int, str, str, str]:
        """The next turn of the repaired conversation; without a role, whose turn it is."""
        role = role or ("assistant" if self.state == grammar.USER else "user")
        self.state = grammar.NEXT[role[:1]][self.state]
        self.said += 1
        return self.said, role, text, edit

    def inserted(self) -> Iterator[tuple[int, str, str, str]]:
        while self.audit[self.at : self.at + 1] == "I":
            self.at += 1
            yield self._say(None, "", "I")

    def pass_turn(self, role: str, text: str) -> Iterator[tuple[int, str, str, str]]:
        yield from self.inserted()
        edit = self.audit[self.at]
        self.at += 1
        if edit != "D":
            yield self._say(role if edit == "K" else None, text, edit)


def repair(conversations: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """The repaired conversations, each followed by a summary.

    A row is a turn (position from 1, role, text, and edit: K kept, R with a new
    role, I inserted) or, with ``position`` null, the summary that ends its
    conversation: gaps (turn numbers missing between the first and the last),
    blank, duplicate, truncated and illegal (neighbours in a wrong order), the
    cost of the edits, and audit, which spells them with D for deleted turns.
    Rows of a conversation follow each other in one partition.

    Null roles and texts count as one space, null turns come first, and rows
    without ``conv_id`` make one conversation. ``expected`` may list further
    conversations by conv_id; those without turns get a summary of zeros.
    Other columns are ignored.
    """
    rows = _turn_rows(conversations)
    order = [F.asc_nulls_first("conv_id"), F.asc_nulls_first("turn"), F.asc("digest")]
    conv_type = conversations.schema["conv_id"].dataType.simpleString()
    stretches = (
        _distinct_turns(rows)
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(_stretches, f"conv_id {conv_type}, {STRETCH}")
    )
    passing = rows.withColumn("kind", F.lit(2)).unionByName(
        stretches.select("conv_id", F.lit(1).alias("kind"), F.struct(*[f.split()[0] for f in STRETCH.split(", ")]).alias("stretch")),
        allowMissingColumns=True,
    )
    if expected is not None:
        passing = passing.unionByName(
            expected.select("conv_id").distinct().withColumn("kind", F.lit(0)), allowMissingColumns=True
        )

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, conv = None, None
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if conv is None or row["conv_id"] != now:
                    if conv is not None:
                        out.extend(_ended(now, conv))
                    now, conv = row["conv_id"], Conversation()
                if row["kind"] == 1:
                    conv.add_stretch(row["stretch"])
                elif row["kind"] == 2:
                    conv.decide()
                    out.extend(_turn_row(now, turn) for turn in conv.pass_turn(row["role"], row["text"]))
            yield pa.RecordBatch.from_pylist(out, schema=_repaired_schema(batch.schema.field("conv_id").type))
        if conv is not None:
            yield pa.RecordBatch.from_pylist(_ended(now, conv), schema=_repaired_schema(batch.schema.field("conv_id").type))

    return (
        passing.select("conv_id", "kind", "stretch", "turn", "digest", "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions(F.asc_nulls_first("conv_id"), "kind", "stretch.place", F.asc_nulls_first("turn"), "digest")
        .mapInArrow(edit, f"conv_id {conv_type}, position long, role string, text string, edit string, "
                          + ", ".join(f"{c} long" for c in COUNTS) + ", audit string")
    )


def _repaired_schema(conv_type: pa.DataType) -> pa.Schema:
    texts = [(c, pa.string()) for c in ("role", "text", "edit")]
    return pa.schema([("conv_id", conv_type), ("position", pa.int64()), *texts, *((c, pa.int64()) for c in COUNTS), ("audit", pa.string())])


def _turn_row(conv_id, turn: tuple[int, str, str, str]) -> dict:
    return {"conv_id": conv_id, **dict(zip(("position", "role", "text", "edit"), turn))}


def _ended(conv_id, conv: Conversation) -> list[dict]:
    conv.decide()
    return [*(_turn_row(conv_id, t) for t in conv.inserted()), {"conv_id": conv_id, **conv.counts, "audit": conv.audit}]


def repair_digests(conversations: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """The summaries of :func:`repair`, each with repaired_sha256: the hash of
    the repaired turns as ``role:text``, joined by line ends."""
    repaired = repair(conversations, expected)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = hashlib.sha256()
        for batch in batches:
            hashes = []
            for position, role, text in zip(*(batch.column(c).to_pylist() for c in ("position", "role", "text"))):
                if position is None:
                    hashes.append(digest.hexdigest())
                    digest = hashlib.sha256()
                else:
                    digest.update(f"{'' if position == 1 else chr(10)}{role}:{text}".encode())
            ended = batch.filter(batch.column("position").is_null())
            kept = ["conv_id", *COUNTS, "audit"]
            yield pa.RecordBatch.from_arrays(
                [*(ended.column(c) for c in kept), pa.array(hashes, pa.string())], names=[*kept, "repaired_sha256"]
            )

    conv_type = conversations.schema["conv_id"].dataType.simpleString()
    return repaired.mapInArrow(
        run, f"conv_id {conv_type}, " + ", ".join(f"{c} long" for c in COUNTS) + ", audit string, repaired_sha256 string"
    )
