"""Prediction by partial matching over bytes, with a model learned once.

The model is a trie of contexts: for each run of up to three bytes, how often
each byte follows. To price a byte, the longest known context is asked first;
if the byte never followed there, an escape is paid and the next shorter context
is asked, without the bytes already ruled out. Escapes take one count per kind of
byte seen in a context. All this is worked out once per context and byte, so
scoring a text takes two look-ups a byte.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

ORDER = 3
#: Contexts priced at once.
SLICE = 4096


@dataclass
class Trie:
    """Counts of (context, next byte) for each context length 0 .. ORDER.

    ``keys[k]`` holds the k context bytes and the next byte as one number, in
    ascending order; ``counts[k]`` how often that occurred.
    """

    keys: list[np.ndarray]
    counts: list[np.ndarray]

    @classmethod
    def from_runs(cls, longest: tuple[np.ndarray, np.ndarray], shorter: tuple[np.ndarray, np.ndarray]) -> Trie:
        """From (runs, counts) of ORDER + 1 bytes in a row, and of fewer as
        :func:`beginnings` writes them. Runs of ORDER bytes must be all there are;
        those of fewer are just the ones that begin a text."""
        all_keys, all_counts = [longest[0]], [longest[1]]
        keys, counts = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        for k in range(ORDER - 1, -1, -1):
            own = shorter[0] >> (8 * (k + 1)) == 1
            runs = np.concatenate([keys, shorter[0][own]]) & (256 ** (k + 1) - 1)
            sums = np.concatenate([counts, shorter[1][own]])
            keys, place = np.unique(runs, return_inverse=True)
            counts = np.bincount(place, weights=sums, minlength=len(keys)).astype(np.int64)
            all_keys.insert(0, keys)
            all_counts.insert(0, counts)
        return cls(all_keys, all_counts)


class Prices:
    """log10 probabilities of every byte after every context of a trie. The trie
    may lack some of the longest contexts: :meth:`gains` says what they change."""

    def __init__(self, trie: Trie):
        # Shortest first; row 0 prices a byte without any context.
        flat = np.full(256, -np.log10(256))
        counts = np.zeros((1, 256))
        counts[0, trie.keys[0]] = trie.counts[0]
        table = [self._blend(counts, flat[None, :])]
        row_of = [np.zeros(1, dtype=np.int32)]
        first = 1
        for k in range(1, ORDER + 1):
            contexts, of = np.unique(trie.keys[k] >> 8, return_inverse=True)
            prices, shorter = np.concatenate(table), row_of[-1][contexts & (256 ** (k - 1) - 1)]
            for at in range(0, len(contexts), SLICE):
                here = slice(*np.searchsorted(of, (at, at + SLICE)))
                counts = np.zeros((min(SLICE, len(contexts) - at), 256), dtype=np.float32)
                counts[of[here] - at, trie.keys[k][here] & 255] = trie.counts[k][here]
                table.append(self._blend(counts, prices[shorter[at : at + SLICE]]))
            rows = np.tile(row_of[-1], 256)
            rows[contexts] = first + np.arange(len(contexts), dtype=np.int32)
            row_of.append(rows)
            self.longest = first  # the first row of the longest contexts, in the end
            first += len(contexts)
        self.log10 = np.concatenate(table).astype(np.float32)
        self.row_of = row_of

    @staticmethod
    def _blend(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        """Prices after contexts with these counts. Bytes never seen there get
        the escape's share, dealt out as the shorter context prices them once
        the bytes seen here are excluded."""
        seen = counts > 0
        kinds, total = seen.sum(axis=1, keepdims=True), counts.sum(axis=1, keepdims=True)
        left = np.where(seen, 0, np.power(10.0, shorter)).sum(axis=1, keepdims=True, dtype=np.float64)
        with np.errstate(divide="ignore", invalid="ignore"):
            # With no byte left to escape to, or none seen, nothing is set aside.
            share = np.where(left > 0, kinds / np.maximum(total + kinds, 1), 0.0)
            share = np.where(total > 0, share, 1.0)
            own = np.log10(counts) + np.log10((1 - share) / np.maximum(total, 1))
            escaped = np.log10(share) - np.log10(left) + shorter
        return np.where(seen, own, escaped).astype(np.float32)

    def gains(self, contexts: np.ndarray, of: np.ndarray, follower: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What contexts of ORDER bytes that the trie lacks add to the price by the
        next shorter one: for each follower, seen ``n`` times after context number
        ``of``, and for each context, for all bytes that never followed it."""
        counts = np.zeros((len(contexts), 256))
        counts[of, follower] = n
        shorter = self.log10[self.row_of[ORDER - 1][contexts & (256 ** (ORDER - 1) - 1)]].astype(np.float64)
        gain = self._blend(counts, shorter) - shorter
        return gain[of, follower], gain[np.arange(len(contexts)), counts.argmin(axis=1)]

    def score(self, text: bytes) -> tuple[float, np.ndarray]:
        """log10 of the probability of the whole text, 0 for an empty one; and the
        runs of ORDER + 1 bytes whose context the trie lacks, priced by a shorter one."""
        total, lacking = 0.0, []
        for at in range(0, len(text), 1_000_000):
            part = np.frombuffer(text[max(0, at - ORDER) : at + 1_000_000], dtype=np.uint8).astype(np.int64)
            context = np.zeros(len(part), dtype=np.int64)
            for k in range(1, ORDER + 1):
                context[k:] |= part[:-k] << (8 * (k - 1))
            skip = min(at, ORDER)
            rows = self.row_of[ORDER][context]
            if not at:  # the first bytes have shorter contexts
                for i in range(min(ORDER, len(part))):
                    rows[i] = self.row_of[i][context[i] if i else 0]
            total += float(self.log10[rows[skip:], part[skip:]].sum(dtype=np.float64))
            short = np.flatnonzero(rows[ORDER:] < self.longest) + ORDER
            lacking.append(context[short] << 8 | part[short])
        return total, np.concatenate(lacking) if lacking else np.zeros(0, dtype=np.int64)


def followers(text: bytes) -> np.ndarray:
    """Each ORDER + 1 bytes in a row as one number."""
    data = np.frombuffer(text, dtype=np.uint8).astype(np.uint32)
    out = np.zeros(max(0, len(data) - ORDER), dtype=np.uint32)
    for i in range(ORDER + 1):
        out = (out << np.uint32(8)) | data[i : i + len(out)]
    return out


def beginnings(text: bytes) -> np.ndarray:
    """The first byte, the first two and so on up to ORDER, each as a number with
    a 1 before it that tells its length."""
    return np.array([int.from_bytes(b"\1" + text[:n]) for n in range(1, min(ORDER, len(text)) + 1)], dtype=np.uint32)
