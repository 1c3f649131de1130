"""Token alignment against a plain loop over bytes. All texts are made up."""

from __future__ import annotations

import hashlib
import json
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from duesledger.llm import alignment
from duesledger.llm.tokens import token_bytes

TEXTS = [
    "Internationalisation of tokenizers", "the cat and the hat", "the cat and the hat", None, "", " ", "  two  blanks\n\n",
    "É😀 naïve ▁ mark", "▁", "a <|endoftext|> b <s> c </s>", "x" * 5000, "word " * 3000, "Ångström\tcafé\r\n12345.678",
    "zero\x00byte", "日本語のテキスト", "́ combining",
]


def plain(texts: list[str | None]) -> list[tuple]:
    """Every pair of tokens compared by its byte range."""
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as f:
        spec = f.read()
    a_model = Tokenizer.from_str(spec)
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    a_bytes = token_bytes(json.loads(spec))

    def spans(parts: list[bytes]) -> list[tuple[int, int]]:
        out, at = [], 0
        for part in parts:
            out.append((at, at + len(part)))
            at += len(part)
        return out

    rows, pairs = [], Counter()
    for text in texts:
        a = a_model.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        a_parts = [a_bytes[a_model.id_to_token(i)] for i in a]
        b_parts = [
            bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i)
            else b_model.id_to_piece(i).replace("▁", " ").encode()
            for i in b
        ]
        whole = f" {text}".encode()
        if not text or b"".join(a_parts) != whole or b"".join(b_parts) != whole:
            rows.append(([], [], [], ""))
            continue
        a_spans, b_spans = spans(a_parts), spans(b_parts)
        links, first = [], 0
        for i, (start, end) in enumerate(a_spans):
            while b_spans[first][1] <= start:
                first += 1
            j = first
            while j < len(b) and b_spans[j][0] < end:
                links.append((a[i], b[j]))
                j += 1
        cuts = sorted({e for _, e in a_spans} & {e for _, e in b_spans})
        groups, before = [], 0
        for cut in cuts:
            sides = [[t for t, (s, e) in zip(ids, where) if before <= s and e <= cut]
                     for ids, where in ((a, a_spans), (b, b_spans))] if len(a) < 200 else None
            groups.append(sides and "|".join(",".join(map(str, s)) for s in sides))
            before = cut
        name = hashlib.sha256(";".join(groups).encode()).hexdigest() if len(a) < 200 else None
        pairs.update(links)
        rows.append((a, b, links, name, len(cuts)))
    best = Counter()
    for (_, b), n in pairs.items():
        best[b] = max(best[b], n)
    return [
        (len(r[0]), len(r[1]), r[4] if r[0] else 0, len(r[2]), sum(pairs[p] == best[p[1]] for p in r[2]),
         sum(pairs[p] for p in r[2]), r[3])
        for r in rows
    ]


@pytest.mark.parametrize("frequent", [1_000_000, 20, 1])
def test_alignment_equals_comparing_all_tokens(spark, frequent):
    rows = [(i, t, i, "x") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int, rest string")
    folder = os.environ["TOKENIZER_DIR"]
    aligned = alignment.align(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    got = {r["doc_id"]: r for r in alignment.link_scores(alignment.stored(aligned, "test"), frequent).collect()}
    assert len(got) == len(TEXTS)
    for i, (n_a, n_b, n_groups, n_links, n_best, count_sum, name) in enumerate(plain(TEXTS)):
        r = got[i]
        assert (r["n_a"], r["n_b"], r["n_groups"]) == (n_a, n_b, n_groups), TEXTS[i]
        assert (r["n_links"], r["n_best"], r["count_sum"]) == (n_links, n_best, count_sum), TEXTS[i]
        assert name is None or r["groups_sha256"] == name


def test_no_documents_give_no_rows(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert alignment.run_alignment(spark, str(tmp_path)).count() == 0
