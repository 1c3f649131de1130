"""Passages that very many texts share, against plain versions. All texts are made up."""

from __future__ import annotations

import numpy as np
import pytest

from duesledger.llm import line_dedup, near_dedup, suffix_dedup

RNG = np.random.default_rng(11)


def words(n: int, kinds: int = 5000) -> list[str]:
    return [f"w{i}" for i in RNG.integers(0, kinds, n)]


def table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)


@pytest.mark.parametrize("shard_bytes", [3_000, suffix_dedup.SHARD_BYTES])
def test_notice_in_otherwise_different_texts(spark, shard_bytes):
    """A notice just too short to be removed; in some texts more is shared."""
    notice, longer = " ".join(words(100))[:390], " ".join(words(12))
    around = [(" ".join(words(60)), " ".join(words(60))) for _ in range(60)]
    texts = [f"{a} {notice} {longer if i % 7 == 0 else ''}{b}" for i, (a, b) in enumerate(around)]
    texts += [texts[5], texts[7][200:], f"{around[9][0]} {notice} {around[8][1]}", "", None]
    size, seen = suffix_dedup.LENGTH, {}
    for text in texts:
        for i in range(len(text or "") - size + 1):
            seen[text[i : i + size]] = seen.get(text[i : i + size], 0) + 1
    found = {r.doc_id: r for r in suffix_dedup.remove_repeated_strings(table(spark, texts), shard_bytes).collect()}
    for i, text in enumerate(texts):
        gone = np.zeros(len(text or ""), dtype=bool)
        for k in range(len(gone) - size + 1):
            if seen[text[k : k + size]] > 1:
                gone[k : k + size] = True
        assert found[i].kept.decode() == "".join(c for c, g in zip(text or "", gone) if not g)


def test_texts_half_of_which_is_the_same(spark):
    """Such texts fall into common buckets without being near duplicates, but some
    of them have near duplicates too."""
    shared = words(60)
    texts = [shared + words(40 + i % 30) for i in range(150)]
    texts += [t[:-3] + words(2) for t in texts[::5]] + [t[:70] + words(1) + t[70:] for t in texts[::10]]
    sets = [{tuple(t[i : i + 3]) for i in range(len(t) - 2)} for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    found = near_dedup.near_duplicates(table(spark, [" ".join(t) for t in texts]), 3, 85).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(group))


def test_lines_with_equal_hashes_are_compared(spark):
    rows = [(1, b"one", b"same"), (2, b"one", b"same"), (3, b"two", b"same"), (4, b"two", b"other"), (5, b"six", b"x")]
    found = spark.createDataFrame([(i, bytearray(p), bytearray(d)) for i, p, d in rows], "id int, part binary, data binary")
    assert [(bytes(r.part), r.kept) for r in line_dedup.first_copies(found, found["id"]).collect()] == [(b"one", 1)]


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    for job in (suffix_dedup.remove_repeated_strings, near_dedup.near_duplicates, line_dedup.remove_repeated_lines):
        assert job(empty).count() == 0
