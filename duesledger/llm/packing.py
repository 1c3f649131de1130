"""Pack documents into training sequences of a fixed length.

Documents longer than a sequence are first cut into full ones. What is left is
placed in the order of its length, longest first, each piece into the open
sequence that it fills best. A segment tree over the remaining capacities finds
that sequence in a few steps.

Pieces are dealt evenly over many tasks, each of which packs its own share; the
price is a few unfilled sequences per task.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_table
from .tokens import ByteLevelEncoder, encoder

SEQUENCE_TOKENS = 1024
END_ID = 0


class OpenSequences:
    """Open sequences by remaining capacity, with the tightest fit found in a
    segment tree whose leaves are capacities."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.some = [False] * (2 * self.leaves)
        self.at: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _note(self, room: int) -> None:
        node = self.leaves + room
        self.some[node] = bool(self.at[room])
        while node > 1:
            node >>= 1
            self.some[node] = self.some[2 * node] or self.some[2 * node + 1]

    def add(self, sequence: int, room: int) -> None:
        if room:
            self.at[room].append(sequence)
            if len(self.at[room]) == 1:
                self._note(room)

    def take(self, need: int) -> tuple[int, int] | None:
        """The fullest sequence with room for ``need`` tokens, and its room."""
        node, some = self.leaves + need, self.some
        while not some[node]:
            while node & 1:  # go up until there is a larger neighbour
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if some[2 * node] else 2 * node + 1
        room = node - self.leaves
        sequence = self.at[room].pop()
        if not self.at[room]:
            self._note(room)
        return sequence, room


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Token ids of every document with an end id, cut into full sequences and
    a rest: doc_id, start, length, ids (little-endian unsigned 32-bit),
    doc_tokens. A null or empty text has just the end id."""
    spec = Path(tokenizer_file).read_text(encoding="utf-8")
    kind = docs.schema["doc_id"].dataType.simpleString()
    end = np.array([END_ID], dtype="<u4").tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = encoder(ByteLevelEncoder, spec)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], tokens.encode_all(batch["text"])):
                ids += end
                n = len(ids) // 4
                for start in range(0, n, capacity):
                    part = ids[4 * start : 4 * (start + capacity)]
                    rows.append((doc_id, start, len(part) // 4, part, n))
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens"])

    return docs.select("doc_id", "text").mapInPandas(
        run, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long"
    )


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with a place for each: ``sequence_id`` and ``offset`` in it.

    ``length`` says how many tokens a piece has, from 1 to ``capacity``; all
    other columns are carried along. No sequence exceeds ``capacity`` and none
    has gaps. Equal pieces are packed one by one.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        following = TaskContext.get().partitionId() << 40
        free = OpenSequences(capacity)
        for batch in batches:
            sequences, offsets = [], []
            for length in batch["length"].tolist():
                found = free.take(length)
                if found is None:
                    found = following, capacity
                    following += 1
                sequence, room = found
                free.add(sequence, room - length)
                sequences.append(sequence)
                offsets.append(capacity - room)
            yield batch.assign(sequence_id=sequences, offset=offsets)

    dealt = pieces.repartition(F.xxhash64("doc_id", "start")).sortWithinPartitions(
        F.desc("length"), "doc_id", "start"
    )
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.mapInPandas(run, f"{columns}, sequence_id long, offset long")


def run_packing(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the whole corpus and report each piece's place and checksum."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = token_pieces(read_table(spark, folder, "documents"), tokenizer)
    return pack(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"))
