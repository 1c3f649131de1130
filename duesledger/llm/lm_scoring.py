"""Score documents with language models learned from the corpus.

Two models price every text: the byte model of :mod:`ppm`, and word frequencies
with one added to each count. Both are counted over all training documents.
Counts of words and of long contexts outgrow any machine, so only the most frequent
ones, which make up most of any text, are broadcast; the others that a text has meet
their counts in a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_table, stored, word_hashes
from .ppm import ORDER, Prices, Trie, beginnings, followers

#: Words whose counts are broadcast, 16 bytes each.
FREQUENT_WORDS = 400_000
#: Longest contexts of the byte model that are broadcast, 1 KB each.
FREQUENT_CONTEXTS = 32_768
#: Words counted in one go.
CHUNK_WORDS = 1_000_000

WORD, BYTES, BEGINNING = 0, 1, 2
#: Stands for the end of a text; no word is empty.
END = word_hashes([b""])


def text_words(text: bytes) -> np.ndarray:
    """Hashes of the words between white space, A-Z in lower case, and the end."""
    return np.append(word_hashes(text.lower().split()), END)


def _as_bytes(text: str | None) -> bytes:
    return text.encode("utf-8", "surrogatepass") if text else b""


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def counted(words, runs, begun):
        for kind, found in ((WORD, words), (BYTES, runs), (BEGINNING, begun)):
            keys, n = np.unique(np.concatenate(found), return_counts=True)
            yield pd.DataFrame({"kind": kind, "key": keys.astype(np.uint64).view(np.int64), "n": n})

    words, runs, begun, size = [], [], [], 0
    for batch in batches:
        for text in map(_as_bytes, batch["text"]):
            words.append(text_words(text))
            runs.append(followers(text))
            begun.append(beginnings(text))
            size += len(words[-1])
            if size >= CHUNK_WORDS:
                yield from counted(words, runs, begun)
                words, runs, begun, size = [], [], [], 0
    if words:
        yield from counted(words, runs, begun)


def count_corpus(training: DataFrame) -> DataFrame:
    """(kind, key, n): how often each word, by its hash, and each run of bytes
    occurs in the texts, and how often shorter runs begin one."""
    found = training.select("text").mapInPandas(_count, "kind int, key long, n long")
    return stored(found.groupBy("kind", "key").agg(F.sum("n").alias("n")), "counts")


@lru_cache(maxsize=1)
def _prices(*runs: bytes) -> Prices:
    longest, longest_n, shorter, shorter_n = (np.frombuffer(x, np.int64) for x in runs)
    return Prices(Trie.from_runs((longest, longest_n), (shorter, shorter_n)))


def _sorted(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    found = counts.select("key", "n").toArrow()
    keys, n = found["key"].to_numpy(), found["n"].to_numpy()
    order = np.argsort(keys)
    return keys[order], n[order]


def _most_frequent(counts: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray]:
    return _sorted(counts.orderBy(F.desc("n"), "key").limit(limit))


def _gains(runs: DataFrame, model: Broadcast) -> DataFrame:
    """(context, gains, escape): what each context of ``runs`` adds to the price of
    the bytes that followed it, and to that of any other byte."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        prices = _prices(*model.value[2:])
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at : at + 1000]
                sizes = part["followers"].map(len).to_numpy()
                of = np.repeat(np.arange(len(part)), sizes)
                follower, n = np.concatenate(part["followers"].tolist()), np.concatenate(part["n"].tolist())
                gains, escape = prices.gains(part["context"].to_numpy(), of, follower, n)
                yield pd.DataFrame(
                    {
                        "context": part["context"].to_numpy(),
                        "followers": part["followers"].to_numpy(),
                        "gains": np.split(gains, np.cumsum(sizes)[:-1]),
                        "escape": escape,
                    }
                )

    grouped = runs.groupBy("context").agg(
        F.collect_list(F.col("key").bitwiseAND(255)).alias("followers"), F.collect_list("n").alias("n")
    )
    return grouped.mapInPandas(run, "context long, followers array<long>, gains array<double>, escape double").select(
        "context", F.map_from_arrays("followers", "gains").alias("gains"), "escape"
    )


def score_documents(
    docs: DataFrame, training: DataFrame, frequent_contexts: int = FREQUENT_CONTEXTS
) -> DataFrame:
    """The columns of ``docs`` but ``text``, and for each row:

    - ``n_tokens``, the words of the text and its end; ``n_known`` of them occur
      in ``training``, which has ``train_tokens`` in all;
    - ``base_score``, the log10 probability of the words by their frequency;
    - ``score``, the log10 probability of the text by the byte model.

    A null text counts as empty: one token, the end. With no training rows
    nothing is known, and every byte is as likely as any other. The scores don't
    depend on ``frequent_contexts``, how many of the longest contexts are broadcast.
    """
    spark = docs.sparkSession
    counts = count_corpus(training)
    words = counts.where(F.col("kind") == WORD)
    size = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("kinds")).first()
    common, common_n = _most_frequent(words, FREQUENT_WORDS)
    runs = counts.where(F.col("kind") == BYTES).withColumn("context", F.shiftright("key", 8))
    contexts, _ = _most_frequent(runs.groupBy(F.col("context").alias("key")).agg(F.sum("n").alias("n")), frequent_contexts)
    frequent = F.broadcast(spark.createDataFrame(pd.DataFrame({"context": contexts}), "context long"))
    ends = runs.select((F.col("key").bitwiseAND(256**ORDER - 1) + 256**ORDER).alias("key"), "n")
    shorter = ends.unionByName(counts.where(F.col("kind") == BEGINNING).select("key", "n"))
    tries = (
        *_sorted(runs.join(frequent, "context", "left_semi")),
        *_sorted(shorter.groupBy("key").agg(F.sum("n").alias("n"))),
    )
    model = spark.sparkContext.broadcast((common, np.log10(common_n + 1.0), *(x.tobytes() for x in tries)))
    all_frequent = len(contexts) < frequent_contexts

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        common, logs, *tries = model.value
        prices = _prices(*tries)
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at : at + 1000]
                out = []
                for text in map(_as_bytes, part["text"]):
                    tokens = text_words(text).view(np.int64)
                    place = np.minimum(np.searchsorted(common, tokens), max(len(common) - 1, 0))
                    known = common[place] == tokens if len(common) else np.zeros(len(tokens), dtype=bool)
                    score, lacking = prices.score(text)
                    rare = lacking[:0] if all_frequent else lacking
                    out.append((row, len(tokens), int(known.sum()), logs[place[known]].sum(), score, tokens[~known], rare))
                    row += 1
                found = pd.DataFrame(out, columns=["row", "n_tokens", "n_common", "common_sum", "by_frequent", "others", "rare"])
                yield pd.concat([part.drop(columns="text").reset_index(drop=True), found], axis=1)

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")
    priced = stored(
        docs.mapInPandas(
            run,
            f"{kept}, row long, n_tokens long, n_common long, common_sum double, by_frequent double, others array<long>, rare array<long>",
        ),
        "scores",
    )
    others = (
        priced.select("row", F.explode("others").alias("key"))
        .join(words.select("key", "n"), "key")
        .groupBy("row")
        .agg(F.count("*").alias("n_others"), F.sum(F.log10(F.col("n") + 1)).alias("others_sum"))
    )
    gained = F.coalesce(F.try_element_at("gains", F.col("key").bitwiseAND(255)), "escape")
    rare = (
        priced.select("row", F.explode("rare").alias("key"))
        .withColumn("context", F.shiftright("key", 8))
        .join(_gains(runs.join(frequent, "context", "left_anti"), model), "context")
        .groupBy("row")
        .agg(F.sum(gained).alias("gained"))
    )
    nothing = F.lit(0)
    scored = priced.join(others, "row", "left")
    if not all_frequent:
        scored = scored.join(rare, "row", "left")
    gain = F.lit(0.0) if all_frequent else F.coalesce("gained", nothing)
    return scored.select(
        *(c for c in docs.columns if c != "text"),
        "n_tokens",
        (F.col("n_common") + F.coalesce("n_others", nothing)).alias("n_known"),
        F.lit(size["tokens"]).cast("long").alias("train_tokens"),
        (
            F.col("common_sum")
            + F.coalesce("others_sum", nothing)
            - F.col("n_tokens") * float(np.log10(size["tokens"] + size["kinds"] + 1))
        ).alias("base_score"),
        (F.col("by_frequent") + gain).alias("score"),
    )


def held_out() -> Column:
    """A seventh of the documents, by crc32 of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))


def run_lm_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score the whole corpus with models learned from all but the held-out part."""
    docs = read_table(spark, folder, "documents").select("doc_id", held_out().alias("held_out"), "text")
    return score_documents(docs, docs.where(~F.col("held_out")))
