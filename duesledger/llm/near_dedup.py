"""Near duplicates by MinHash.

Each document becomes a set of word shingles and each set a signature of
minima under universal hash functions. Signatures are cut into bands; equal
bands bring texts together that may be similar. A signature also has the parity
of the set in each of many cells. Two sets differ in at least as many shingles as
cells, so most pairs that aren't similar enough are ruled out without doubt.
Every other link is confirmed on the full shingle sets, and linked texts are
joined to groups by alternating large-star and small-star steps.

Within a bucket of equal bands no list of all pairs is made. Each text is first
compared with the bucket's first text; what that links is one group, and only
texts of different groups are compared further.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import cut_lineage, mix, read_table, stored, word_hashes

#: 24 bands of 4 minima miss a pair of similarity 0.8 about 3 times in a
#: million and one of 0.85 about 2 times in a hundred million.
BANDS, ROWS = 24, 4
MINIMA = BANDS * ROWS
#: Cells of a set's parity, in 64-bit words.
PARITY_WORDS = 32

_rng = np.random.default_rng(20240229)
_FACTORS = (_rng.integers(0, 2**63, MINIMA, dtype=np.uint64) << np.uint64(1)) | np.uint64(1)
_OFFSETS = _rng.integers(0, 2**63, MINIMA, dtype=np.uint64)
_PLACES = (_rng.integers(0, 2**63, 64, dtype=np.uint64) << np.uint64(1)) | np.uint64(1)
_BLOCK = 2048


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of ``size`` words; A-Z in
    lower case, words split at white space. A text with fewer words is one
    shingle, one without words has none."""
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return np.empty(0, dtype=np.uint64)
    h = word_hashes(words)
    size = min(size, len(h))
    total = np.full(len(h) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        total += h[i : len(h) - size + 1 + i] * _PLACES[i]
    return np.unique(mix(total))


def signature(shingles: np.ndarray) -> np.ndarray:
    """Minima of the set under each hash function x -> (a x + b) mod 2^64,
    upper half."""
    least = np.full(MINIMA, np.iinfo(np.uint64).max, dtype=np.uint64)
    for i in range(0, len(shingles), _BLOCK):
        values = _FACTORS[:, None] * shingles[None, i : i + _BLOCK]
        values += _OFFSETS[:, None]
        np.minimum(least, values.min(axis=1), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def parity(shingles: np.ndarray) -> np.ndarray:
    """One bit per cell: whether an odd number of shingles falls into it."""
    cells = np.bincount((shingles % np.uint64(64 * PARITY_WORDS)).astype(np.int64), minlength=64 * PARITY_WORDS)
    return np.packbits((cells & 1).astype(np.uint8)).view(np.int64)


def _prints(size: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts, keys, signs, parities = [], [], [], []
            for text in batch["text"]:
                s = shingle_set(text, size)
                counts.append(len(s))
                places = np.arange(1, len(s) + 1, dtype=np.uint64)
                keys.append(
                    np.array([s.sum(), np.bitwise_xor.reduce(mix(s * places + places))], dtype=np.uint64).tobytes()
                    if len(s)
                    else b""
                )
                signs.append(signature(s).astype("<i4").tobytes() if len(s) else b"")
                parities.append(parity(s))
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"], "n_shingles": counts, "set_key": keys, "sign": signs, "parity": parities}
            )

    return run


def _sets(size: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(t, size).view(np.int64) for t in batch["text"]]
            yield pd.DataFrame({"id": batch["doc_id"], "shingles": sets})

    return run


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets have a similarity of at least
    ``percent`` in a hundred."""
    first = sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    second = sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    return (
        pairs.join(first, "a")
        .join(second, "b")
        .where(100 * both >= percent * (F.size("of_a") + F.size("of_b") - both))
        .select("a", "b")
    )


def may_link(x: str, y: str, percent: int) -> Column:
    """False only if the parities of sets x and y prove them too different:
    differing in d of n + m shingles, they have a similarity of
    (n + m - d) / (n + m + d)."""
    word = lambda side, i: F.get(F.col(f"{side}.parity"), F.lit(i))
    cells = reduce(add, (F.bit_count(word(x, i).bitwiseXOR(word(y, i))) for i in range(PARITY_WORDS)))
    return cells * (100 + percent) <= (F.col(f"{x}.n_shingles") + F.col(f"{y}.n_shingles")) * (100 - percent)


def large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's least neighbour."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(a, b): each node that isn't the least of its component, and that least
    node. ``edges`` has node ids a and b."""
    edges = cut_lineage(edges.where("a <> b").distinct())
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            return edges
        seen = state
        edges = cut_lineage(small_star(large_star(edges)))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: the size of its shingle set and its group.

    Two documents are linked when their sets of ``words``-word shingles have a
    similarity of at least ``percent`` in a hundred; a group is what links
    reach. ``component_id`` is the group's smallest doc_id, and that document
    is kept. A text without words is linked with nothing and kept; a text with
    fewer words is one shingle. A row without doc_id is kept and ignored.
    Repeated rows get the same result each. Only doc_id (a whole number) and
    text are read.

    Returns doc_id, n_shingles, component_id, kept.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    prints = cut_lineage(
        docs.mapInPandas(_prints(words), "doc_id long, n_shingles long, set_key binary, sign binary, parity array<long>")
    )
    # Texts with equal sets are one class from here on, named by its least id.
    classes = cut_lineage(
        prints.where("n_shingles > 0 and doc_id is not null")
        .groupBy("set_key", "n_shingles", "sign", "parity")
        .agg(F.min("doc_id").alias("id"))
    )
    bands = F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda i: F.xxhash64(i, F.substring(F.col("sign"), i * 4 * ROWS + 1, F.lit(4 * ROWS))),
    )
    members = classes.select("id", F.explode(bands).alias("band"))
    buckets = members.groupBy("band").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    members = cut_lineage(members.join(buckets, "band").select("band", "id", "first"))
    met = members.select("id").distinct()
    texts = docs.join(met, docs["doc_id"] == met["id"], "left_semi")
    sets = stored(texts.mapInPandas(_sets(words), "id long, shingles array<long>"), "shingles")
    traits = classes.select("id", "n_shingles", "parity")

    pairs = members.where("id <> first").select("first", "id").distinct()
    links = (
        pairs.join(traits.alias("y"), "id")
        .withColumnRenamed("id", "other")
        .join(traits.alias("x"), F.col("first") == F.col("x.id"))
        .where(may_link("x", "y", percent))
        .select(F.col("first").alias("a"), F.col("other").alias("b"))
    )
    links = cut_lineage(confirmed(links, sets, percent))
    groups = connected_components(links)

    # Buckets that still hold several groups: compare their smaller groups
    # with everything else in the bucket.
    placed = members.join(groups.withColumnsRenamed({"a": "id", "b": "group"}), "id", "left").select(
        "band", "id", F.coalesce("group", "id").alias("group")
    )
    main = (
        placed.groupBy("band", "group")
        .agg(F.count("*").alias("n"))
        .groupBy("band")
        .agg(F.max_by("group", "n").alias("main"), F.count("*").alias("groups"))
        .where("groups > 1")
    )
    open_members = cut_lineage(placed.join(main, "band").join(traits, "id"))
    one, other = open_members.where("group <> main").alias("x"), open_members.alias("y")
    distinct_pair = (F.col("y.group") == F.col("y.main")) | (F.col("x.id") < F.col("y.id"))
    more = (
        one.join(
            other,
            (F.col("x.band") == F.col("y.band"))
            & (F.col("x.group") != F.col("y.group"))
            & distinct_pair
            & may_link("x", "y", percent),
        )
        .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"))
        .distinct()
    )
    groups = connected_components(groups.union(confirmed(cut_lineage(more), sets, percent)))

    named = classes.join(groups.withColumnsRenamed({"a": "id", "b": "group"}), "id", "left").select(
        "set_key", F.coalesce("group", "id").alias("component_id")
    )
    return prints.join(named, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        (F.col("doc_id").isNull() | (F.col("n_shingles") == 0) | (F.col("doc_id") == F.col("component_id"))).alias(
            "kept"
        ),
    )


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates."""
    gone = near_duplicates(docs, words, percent).where("not kept").select(F.col("doc_id").alias("gone_id"))
    return docs.join(gone, docs["doc_id"] == gone["gone_id"], "left_anti")


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group the corpus by 3-word shingles at a similarity of 0.85."""
    return near_duplicates(read_table(spark, folder, "documents"), words=3, percent=85)
