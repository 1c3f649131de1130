"""Remove passages of several lines that occur more than once in the corpus.

Every line makes a pair with the next one that isn't blank. A passage that occurs
elsewhere is made of pairs that do, so it is found whatever surrounds it. Besides,
texts are cut into chunks: a rolling hash over the last line hashes decides where
one ends, so a line put in or taken out moves only the chunks around it. Chunks
also hold the blank lines before and after a passage. Pairs and chunks that occur
earlier are removed, and what they cover together is the repeated passage.

A filter of fixed size over the repeated parts' hashes goes to all tasks, so only
parts that may be repeated are shuffled. They meet by a 128-bit BLAKE2 hash, and
count as copies once their bytes have been compared.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import mix, read_table, stored, word_hashes

#: Lines that the rolling hash looks at, and the share of places, one in so
#: many, where it ends a chunk.
WINDOW_LINES, CUT = 3, 4
LEAST_LINES, MOST_LINES = 2, 64
#: Size of the filter: 2**26 bits are 8 MB. A corpus with more repeated parts
#: than that shuffles more of them, with the same result.
FILTER_BITS = 26

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def chunks(lines: list[bytes]) -> Iterator[tuple[int, int]]:
    """(first line, line after the last) of each chunk, in order."""
    h = word_hashes(lines)
    rolling = h.copy()
    for back in range(1, WINDOW_LINES):
        rolling[back:] += h[:-back] * np.uint64(pow(int(_FACTOR), back, 2**64))
    first = 0
    for end in (np.flatnonzero(mix(rolling) % np.uint64(CUT) == 0) + 1).tolist() + [len(lines)]:
        while end - first > MOST_LINES:
            yield first, first + MOST_LINES
            first += MOST_LINES
        if end - first >= LEAST_LINES or (end == len(lines) and end > first):
            yield first, end
            first = end


def repeatable(text: str | None) -> Iterator[tuple[int, int, int, bytes]]:
    """(hash, first line, line after the last, bytes) of the pairs of lines, and of
    the chunks with two or more lines that aren't blank, by their first line."""
    lines = text.encode("utf-8", "surrogatepass").split(b"\n") if text else []
    filled = [i for i, line in enumerate(lines) if line.strip()]
    if len(filled) < LEAST_LINES:
        return
    parts = {(first, last + 1) for first, last in zip(filled, filled[1:])}
    for first, end in chunks(lines):
        if bisect_left(filled, end) - bisect_left(filled, first) >= LEAST_LINES:
            parts.add((first, end))
    for first, end in sorted(parts):
        data = b"\n".join(lines[first:end])
        yield xxhash.xxh3_64_intdigest(data) - 2**63, first, end, data


def _keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"key": [c[0] for text in batch["text"] for c in repeatable(text)]}, dtype="int64")


def _filter(keys: DataFrame) -> np.ndarray:
    """Bits at the places of all keys, in 64-bit words."""
    place = F.col("key").bitwiseAND(2**FILTER_BITS - 1)
    bit = F.expr("shiftleft(1L, int(place & 63))")
    words = keys.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("word")).agg(F.bit_or(bit).alias("bits"))
    found = words.toArrow()
    bits = np.zeros(2 ** (FILTER_BITS - 6), dtype=np.int64)
    bits[found["word"].to_numpy()] = found["bits"].to_numpy()
    return bits


def _without(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts, totals, removed = [], [], []
        for text, runs in zip(batch["text"], batch["runs"]):
            lines = text.split("\n") if text else []
            gone = set()
            for run in runs if runs is not None else []:
                gone.update(range(run["first"], run["end"]))
            texts.append("\n".join(x for i, x in enumerate(lines) if i not in gone) if gone else text)
            totals.append(len(lines))
            removed.append(len(gone))
        yield batch.drop(columns=["text", "runs"]).assign(text=texts, n_lines=totals, n_removed=removed)


def first_copies(found: DataFrame, place: Column) -> DataFrame:
    """(part, kept): the least ``place`` of each part that occurs more than once.
    Parts whose bytes differ although their hashes are equal are left out, so
    nothing is removed that isn't a copy."""
    return (
        found.groupBy("part", "data")
        .agg(F.min(place).alias("kept"), F.count("*").alias("n"))
        .groupBy("part")
        .agg(F.min("kept").alias("kept"), F.sum("n").alias("n"), F.count("*").alias("different"))
        .where("n > 1 and different = 1")
        .select("part", "kept")
    )


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, text without repeated passages of two
    or more lines, ``n_lines`` it had and ``n_removed`` of them.

    The first copy stays: the one with the smallest doc_id, and there the one
    that begins first. Copies that overlap the first lose only what is after it.
    Null texts stay null and have no lines. A repeated row (same doc_id and text)
    is treated like the row it repeats. Rows without doc_id come before others.
    No documents give no rows.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    keys = texts.select("text").mapInPandas(_keys, "key long").groupBy("key").count().where("count > 1")
    bits = spark.sparkContext.broadcast(_filter(keys))

    def candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        mask = 2**FILTER_BITS - 1
        for batch in batches:
            rows = []
            for doc_id, text_key, text in zip(batch["doc_id"], batch["text_key"], batch["text"]):
                for key, first, end, data in repeatable(text):
                    place = key & mask
                    if int(bits.value[place >> 6]) >> (place & 63) & 1:
                        rows.append((doc_id, text_key, first, end, blake2b(data, digest_size=16).digest(), data))
            yield pd.DataFrame(rows, columns=["doc_id", "text_key", "first", "end", "part", "data"])

    found = stored(
        texts.mapInPandas(candidates, f"doc_id {kind}, text_key long, first int, end int, part binary, data binary"),
        "lines",
    )
    place = F.struct("doc_id", "first", "text_key")
    kept = first_copies(found, place)
    same_text = (F.col("text_key") == F.col("kept.text_key")) & F.col("doc_id").eqNullSafe(F.col("kept.doc_id"))
    after_kept = F.when(same_text, F.col("kept.first") + F.col("end") - F.col("first"))
    runs = (
        found.join(kept, "part")
        .where(place != F.col("kept"))
        .groupBy(F.col("doc_id").alias("run_id"), F.col("text_key").alias("run_key"))
        .agg(F.collect_set(F.struct(F.greatest("first", after_kept).alias("first"), "end")).alias("runs"))
    )
    return (
        texts.join(runs, (F.col("text_key") == F.col("run_key")) & F.col("doc_id").eqNullSafe(F.col("run_id")), "left")
        .select("doc_id", "text", "runs")
        .mapInPandas(_without, f"doc_id {kind}, text string, n_lines long, n_removed long")
    )


def run_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated passages of lines from the whole corpus."""
    return remove_repeated_lines(read_table(spark, folder, "documents"))
