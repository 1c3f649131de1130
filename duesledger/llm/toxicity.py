"""Toxicity scores by logistic regression, trained with FTRL-proximal.

Features are hashed words, word pairs and pairs that skip one word, present or
not. Each weight has its own learning rate, and the L1 term leaves most weights
at zero, so the model that goes to the executors is a short list of places and
weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import mix, read_table, word_hashes

#: Places for hashed features.
BITS = 20
#: Labelled documents used for training at most, taken in the order of a hash
#: of their id. A larger sample no longer changes the scores noticeably.
MAX_EXAMPLES = 30_000
THRESHOLD = 0.7
#: Toxic documents are rare; each counts as much as so many others.
TOXIC_IMPORTANCE = 3.0

#: Bytes as they are read: A-Z in lower case, other ASCII but digits as blanks.
_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(128)).lower() + bytes(range(128, 256))
_PAIR, _SKIP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def features(text: str | None) -> np.ndarray:
    """Places of the features in a text, with repeats; none for an empty one."""
    words = text.encode("utf-8", "replace").translate(_BYTES).split() if text else []
    h = word_hashes(words)
    after = lambda n, factor: mix(h[:-n] * factor + h[n:])
    every = np.concatenate([h, after(1, _PAIR), after(2, _SKIP)]) if len(h) else h
    return (every >> np.uint64(64 - BITS)).astype(np.int64)


@dataclass
class Ftrl:
    """FTRL-proximal over ``2**BITS`` places and a bias in the last one."""

    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 20.0
    l2: float = 1.0

    def __post_init__(self):
        self.z = np.zeros(2**BITS + 1)
        self.n = np.zeros(2**BITS + 1)

    def weights(self, at=slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        shrunk = -(z - np.sign(z) * self.l1) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        return np.where(np.abs(z) <= self.l1, 0.0, shrunk)

    def learn(self, at: np.ndarray, label: int, importance: float = 1.0) -> None:
        w = self.weights(at)
        g = importance * (1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label)
        n = self.n[at]
        self.z[at] += g - (np.sqrt(n + g * g) - np.sqrt(n)) / self.alpha * w
        self.n[at] = n + g * g


def _train(epochs: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, seen, labels = Ftrl(), [], []
        for batch in batches:
            seen += [np.append(np.unique(features(t)), 2**BITS).astype(np.int32) for t in batch["text"]]
            labels += batch["label"].tolist()
        for epoch in range(epochs):
            for i in np.random.default_rng(epoch).permutation(len(seen)):
                model.learn(seen[i], labels[i], TOXIC_IMPORTANCE if labels[i] else 1.0)
        w = model.weights()
        at = np.flatnonzero(w)
        yield pd.DataFrame({"place": at, "weight": w[at]})

    return run


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES, epochs: int = 5
) -> dict[int, float]:
    """Weights by place, learned from the texts of ``docs`` and the labels
    (doc_id, toxic) outside the held-out third.

    Rows without a label or doc_id teach nothing; a null text counts as empty.
    Without any rows the model is empty and scores every text 0.5. The sample is
    drawn from the labels alone, so no text but the sample's leaves its place.
    """
    order = [F.xxhash64("doc_id"), "doc_id", "label"]
    chosen = (
        labels.where("toxic is not null and doc_id is not null")
        .where(~held_out())
        .select("doc_id", F.col("toxic").cast("int").alias("label"))
        .distinct()
        .orderBy(*order)
        .limit(max_examples)
    )
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    model = sample.repartition(1).sortWithinPartitions(*order).mapInPandas(_train(epochs), "place long, weight double")
    return {r["place"]: r["weight"] for r in model.collect()}


def _score(model: dict[int, float]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights = np.zeros(2**BITS)
        for place, weight in model.items():
            if place < 2**BITS:
                weights[place] = weight
        known, bias = weights != 0, model.get(2**BITS, 0.0)
        for batch in batches:
            sums = []
            for text in batch["text"]:
                at = features(text)
                sums.append(bias + weights[np.unique(at[known[at]])].sum())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": 1 / (1 + np.exp(-np.clip(sums, -500, 500)))})

    return run


def toxicity_scores(docs: DataFrame, model: dict[int, float]) -> DataFrame:
    """(doc_id, score) for each row: 0 to 1, higher where toxicity is likelier.
    Empty and null texts get the score of a text without features."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(_score(model), f"doc_id {kind}, score double")


def held_out() -> Column:
    """A third of the documents, by crc32 of the id; never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the documents that a model learned from ``labels``
    scores at ``threshold`` or higher. Rows without doc_id are kept."""
    model = train_toxicity(docs, labels)
    toxic = toxicity_scores(docs, model).where(F.col("score") >= threshold).select(F.col("doc_id").alias("toxic_id"))
    return docs.join(toxic, docs["doc_id"] == toxic["toxic_id"], "left_anti")


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document of the corpus; a third of the labels is held out."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = train_toxicity(docs, labels)
    return toxicity_scores(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
