"""What the corpus pipeline keeps, and single stages on rows with shared ids. All
texts are made up."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from duesledger.llm.exact_dedup import drop_exact_duplicates
from duesledger.llm.tokens import WordEncoder

RNG = np.random.default_rng(8)
WORDS = ["".join(RNG.choice(list("abcdefghij"), 6)) for _ in range(900)]


def prose(n: int) -> str:
    return " ".join(RNG.choice(WORDS, n))


def test_copies_are_told_apart_by_row(spark):
    rows = [
        (1, "same text", "a"), (1, "other text", "b"), (2, "other  text", "c"), (2, "own", "d"), (3, "same\ttext", "e"),
        (4, "own2", "f"), (4, "own2", "f"), (None, "x", "g"), (None, "y", "h"), (None, "x ", "i"), (5, None, "j"), (5, "", "j"), (6, " ", "k"),
    ]
    kept = drop_exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string, original string"))
    assert kept.columns == ["doc_id", "text", "original"]
    got = sorted((r["original"] for r in kept.collect()))
    assert got == ["a", "c", "d", "f", "h", "i", "k"]


def test_pipeline_keeps_clean_documents_and_no_others(spark, tmp_path):
    """Toxic texts share words of their own; every clean text is unlike the rest."""
    clean = {i: prose(60) for i in range(200)}
    bad = ["zorkish", "blarg", "grumpf"]
    toxic = {1000 + i: " ".join(RNG.choice(bad + WORDS[:50], 60)) for i in range(200)}
    passage = prose(40)
    others = {
        2000: clean[0].replace(" ", "\n", 3), 2001: clean[1] + " tail", 2002: prose(30) + " " + passage + " " + prose(30), 2003: None,
    }
    docs = clean | toxic | others
    spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in docs.items()],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(i >= 1000)) for i in [*clean, *toxic]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("b1", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r["doc_id"] for r in packed}
    assert set(clean) - {0, 1} <= kept
    assert len(kept & {0, 2000}) == len(kept & {1, 2001}) == 1
    assert 2002 not in kept and len(kept & set(toxic)) <= 4
    total = sum(r["length"] for r in packed)
    assert len({r["sequence_id"] for r in packed}) <= total / 1024 + 16


@pytest.mark.parametrize("marks", ["᫊̣᫋́", "゙ְ́̀ͅ"])
def test_ids_of_texts_with_combining_marks(marks):
    rng = random.Random(2)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        spec = f.read()
    texts = ["".join(rng.choice("aeÉoΣ か" + marks * 2) for _ in range(rng.randint(1, 30))) for _ in range(3000)]
    library = Tokenizer.from_str(spec)
    want = [np.array(e.ids, "<u4").tobytes() for e in library.encode_batch(texts, add_special_tokens=False)]
    assert list(WordEncoder(spec).encode_all(iter(texts))) == want
