"""Range asymmetric numeral coding of ids with a fixed frequency table.

A block of ids is dealt over many lanes, each a coder of its own, so numpy
codes a whole row of ids at once. At regular rows the state of all lanes and
the place in the stream are kept, and decoding can begin at any of them.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np

LANES = 1024
#: Rows of ids between two entry points.
ROWS_PER_SEGMENT = 128
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)


@dataclass
class FrequencyTable:
    """Shares of 2**bits for each id; ids that never occur have none."""

    bits: int
    share: np.ndarray  # uint64 by id
    start: np.ndarray  # uint64 by id: the sum of the shares before

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> FrequencyTable:
        """Shares in proportion to the counts, at least 1 for each id seen."""
        seen = np.flatnonzero(counts)
        if not len(seen):
            seen, counts = np.array([0]), np.array([1])
        bits = min(28, max(16, int(len(seen)).bit_length() + 4))
        total = 1 << bits
        exact = counts[seen] * ((total - len(seen)) / counts[seen].sum())
        share = np.zeros(len(counts), dtype=np.uint64)
        share[seen] = 1 + exact.astype(np.uint64)
        share[seen[np.argmax(exact)]] += np.uint64(total) - share.sum(dtype=np.uint64)
        return cls.from_shares(bits, share)

    @classmethod
    def from_shares(cls, bits: int, share: np.ndarray) -> FrequencyTable:
        return cls(bits, share, np.cumsum(share, dtype=np.uint64) - share)

    def by_slot(self) -> np.ndarray:
        """The id of each of the 2**bits slots."""
        return np.repeat(np.arange(len(self.share), dtype=np.uint32), self.share.astype(np.int64))


def encode(ids: np.ndarray, table: FrequencyTable) -> dict[str, object]:
    """A block: ``n_ids``, ``entries`` (per segment: place in the stream, then
    the lanes' states), ``stream`` and ``checksum`` of the ids as 32-bit
    numbers."""
    rows = -(-len(ids) // LANES)
    filler = int(np.argmax(table.share))
    padded = np.full(rows * LANES, filler, dtype=np.int64)
    padded[: len(ids)] = ids
    padded = padded.reshape(rows, LANES)
    if len(ids) and not table.share[padded].all():
        raise ValueError("the frequency table lacks an id of this block")
    bits, room = np.uint64(table.bits), np.uint64(63 - table.bits)
    state = np.full(LANES, _LOW, dtype=np.uint64)
    words, states = [], []
    for row in range(rows - 1, -1, -1):
        share, start = table.share[padded[row]], table.start[padded[row]]
        full = state >= (share << room)
        words.append(state[full].astype("<u4"))
        state = np.where(full, state >> _WORD, state)
        whole = state // share
        state = (whole << bits) + (state - whole * share) + start
        if row % ROWS_PER_SEGMENT == 0:
            states.append(state)
    words.reverse()
    places = np.concatenate([[0], np.cumsum([len(w) for w in words])])[:-1:ROWS_PER_SEGMENT] if rows else []
    entries = b"".join(np.uint64(p).tobytes() + s.astype("<u8").tobytes() for p, s in zip(places, reversed(states)))
    return {
        "n_ids": len(ids),
        "entries": entries,
        "stream": b"".join(w.tobytes() for w in words),
        "checksum": crc32(ids.astype("<u4").tobytes()),
    }


def decode_segment(block, segment: int, table: FrequencyTable, slots: np.ndarray) -> np.ndarray:
    """The ids of one segment, without those before it."""
    rows = -(-block["n_ids"] // LANES)
    entry = np.frombuffer(block["entries"], dtype="<u8")[segment * (LANES + 1) : (segment + 1) * (LANES + 1)]
    stream = np.frombuffer(block["stream"], dtype="<u4")
    at, state = int(entry[0]), entry[1:].astype(np.uint64)
    bits, mask = np.uint64(table.bits), np.uint64((1 << table.bits) - 1)
    first = segment * ROWS_PER_SEGMENT
    out = np.empty((min(rows - first, ROWS_PER_SEGMENT), LANES), dtype=np.uint32)
    for row in out:
        slot = state & mask
        row[:] = slots[slot]
        state = table.share[row] * (state >> bits) + slot - table.start[row]
        low = np.flatnonzero(state < _LOW)
        state[low] = (state[low] << _WORD) | stream[at : at + len(low)]
        at += len(low)
    return out.reshape(-1)[: block["n_ids"] - first * LANES]


def decode(block, table: FrequencyTable, slots: np.ndarray) -> np.ndarray:
    """All ids of a block; raises ValueError if its checksum doesn't match."""
    segments = len(block["entries"]) // (8 * (LANES + 1))
    parts = [decode_segment(block, i, table, slots) for i in range(segments)]
    ids = np.concatenate(parts) if parts else np.empty(0, dtype=np.uint32)
    if crc32(ids.astype("<u4").tobytes()) != block["checksum"]:
        raise ValueError("a block of token ids is damaged")
    return ids
