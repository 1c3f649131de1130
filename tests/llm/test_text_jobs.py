"""The training-text jobs on small rows, against plain versions of what they
compute. All texts, numbers and addresses are made up for these tests."""

from __future__ import annotations

import hashlib
import os
import re
from zlib import crc32

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from duesledger.llm import decontamination, exact_dedup, line_dedup, lm_scoring, near_dedup, packing, pii
from duesledger.llm import rans, suffix_dedup, token_store, toxicity
from duesledger.llm.suffix_array import common_prefixes, suffix_array
from duesledger.llm.tokens import ByteLevelEncoder, WordEncoder

RNG = np.random.default_rng(5)
WORDS = ["".join(RNG.choice(list("abcdefghij"), 5)) for _ in range(400)]


def prose(n: int) -> str:
    return " ".join(RNG.choice(WORDS, n))


LONG, PASSAGE = prose(300), prose(90)
TEXTS = [
    LONG, LONG, LONG.replace(" ", "\n"), LONG + " more", prose(50) + " " + PASSAGE, PASSAGE + " " + prose(40),
    "x" * 3000, None, "", " \t\n", "one", "one", "two words", "É😀 A@b.example.com ß", "line one\nline two\nlast\n" * 4,
    "call +1 (456) 555-2186 or 4111 1111 1111 1111 at 10.0.0.255 not 10.0.0.256",
    "a <|endoftext|> b", "<|startoftext|> c",
]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Rows with extra columns whose names the jobs use themselves."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame([(i, t, i, "w") for i, t in enumerate(TEXTS)], "doc_id long, text string, row int, words string")
    docs.write.parquet(f"{folder}/documents.parquet")
    items = [(1, " ".join(PASSAGE.split()[20:40])), (2, "Two, words!"), (3, ""), (4, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def by_id(df) -> dict:
    rows = df.collect()
    assert len(rows) == len(TEXTS)
    return {r["doc_id"]: r for r in rows}


def test_exact_duplicates_match_sql(spark, data_dir):
    for name in ("sf0.001", "odd"):
        got = exact_dedup.run_exact_duplicates(spark, f"{data_dir}/{name}").collect()
        db = duckdb.connect()
        db.execute(f"CREATE VIEW documents AS FROM '{data_dir}/{name}/documents.parquet'")
        assert sorted(map(tuple, got)) == sorted(db.execute(exact_dedup.EXACT_DUPLICATES_SQL).fetchall())


def test_contamination(spark, corpus):
    found = by_id(decontamination.run_contamination(spark, corpus))
    assert [i for i, r in found.items() if r.contaminated] == [i for i in found if i in (4, 5, 12)]
    assert (found[4].n_hit, found[12].n_hit, found[7].n_words) == (20, 2, 0)
    assert found[4].items_sha256 == hashlib.sha256(b"1").hexdigest()
    docs, items = spark.read.parquet(f"{corpus}/documents.parquet"), spark.read.parquet(f"{corpus}/benchmark.parquet")
    cleaned = by_id(decontamination.decontaminate(docs, items, remove="spans"))
    assert len(cleaned[4].text.split()) == len(TEXTS[4].split()) - 20 and cleaned[0].text == LONG
    assert decontamination.decontaminate(docs, items).columns == docs.columns
    assert decontamination.decontaminate(docs, items.limit(0)).count() == len(TEXTS)


def test_packing_keeps_every_token(spark, corpus):
    rows = packing.run_packing(spark, corpus).collect()
    tokens = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, text in enumerate(TEXTS):
        ids = np.array(tokens.encode(text or "", add_special_tokens=False).ids + [0], dtype="<u4")
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert sum(r.length for r in pieces) == len(ids) == pieces[0].doc_tokens
        for r in pieces:
            assert crc32(ids[r.start : r.start + r.length].tobytes()) == r.ids_crc32
    for s in {r.sequence_id for r in rows}:
        inside = sorted((r.offset, r.length) for r in rows if r.sequence_id == s)
        assert [a for a, _ in inside] == np.cumsum([0] + [n for _, n in inside])[:-1].tolist()
        assert sum(n for _, n in inside) <= 1024


def test_token_store_round_trip(spark, corpus):
    found, before = by_id(token_store.run_token_store(spark, corpus)), 0
    tokens = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for i, text in enumerate(TEXTS):
        ids = np.array(tokens.encode(text or "", add_special_tokens=False).ids + [2], dtype="<u4")
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (before, len(ids), crc32(ids.tobytes()))
        before += len(ids)


def same_ids_as_library(texts: list[str]) -> None:
    for kind, name in ((ByteLevelEncoder, "byte_bpe_50k"), (WordEncoder, "word_bpe_49k")):
        with open(os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json"), encoding="utf-8") as file:
            spec = file.read()
        library = Tokenizer.from_str(spec)
        for text, ids in zip(texts, kind(spec).encode_all(iter(texts)), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_very_long_white_space_is_encoded():
    same_ids_as_library(["a" + " " * 1_200_000 + "b", "\n" * 1_200_000])


def test_special_tokens_in_texts_have_their_id():
    same_ids_as_library(["a <|endoftext|> b", "one", "<|startoftext|>Two<|endoftext|>", "a <|EndOfText|> b \x01", ""])


def test_range_coding_detects_damage():
    ids = RNG.integers(0, 300, 200_000).astype(np.uint32)
    table = rans.FrequencyTable.from_counts(np.bincount(ids))
    block, slots = rans.encode(ids, table), table.by_slot()
    assert (rans.decode(block, table, slots) == ids).all()
    second = rans.decode_segment(block, 1, table, slots)
    first = rans.LANES * rans.ROWS_PER_SEGMENT
    assert (second == ids[first : first + len(second)]).all()
    with pytest.raises(ValueError):
        rans.decode(block | {"checksum": 0}, table, slots)


def test_repeated_strings_match_brute_force(spark, corpus):
    data = [(t or "").encode() for t in TEXTS]
    size = suffix_dedup.LENGTH
    seen: dict[bytes, int] = {}
    for d in data:
        for i in range(len(d) - size + 1):
            seen[d[i : i + size]] = seen.get(d[i : i + size], 0) + 1
    found = by_id(suffix_dedup.run_repeated_strings(spark, corpus))
    for i, d in enumerate(data):
        gone = np.zeros(len(d), dtype=bool)
        for k in range(len(d) - size + 1):
            if seen[d[k : k + size]] > 1:
                gone[k : k + size] = True
        kept = bytes(b for b, g in zip(d, gone) if not g)
        assert (found[i].n_removed, found[i].kept_sha256) == (gone.sum(), hashlib.sha256(kept).hexdigest())


def test_shards_merge_by_binary_search():
    one, two = (suffix_dedup.Shard([(prose(80) + PASSAGE + prose(80)).encode()]) for _ in range(2))
    found = one.found_in(two)
    both = suffix_dedup.Shard([one.text.tobytes(), two.text.tobytes()]).repeated()
    assert found.sum() > 100 and (found == both[: len(found)]).all()


def test_suffix_array():
    for n in (1, 2, 7, 60, 200):
        text = RNG.integers(0, 3, n).astype(np.uint8)
        data, order = text.tobytes(), suffix_array(text)
        assert order.tolist() == sorted(range(n), key=lambda i: data[i:])
        shared = [len(os.path.commonprefix([data[a:], data[b:]])) for a, b in zip(order, order[1:])]
        assert common_prefixes(text, order).tolist() == [0, *shared]


def test_near_duplicates_match_brute_force(spark):
    base = prose(60).split()
    texts = [" ".join(base)] + [" ".join(base[:i] + [f"new{i}"] + base[i + 1 :]) for i in range(0, 60, 2)]
    texts += [prose(60), prose(2), "a b", "A  b", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [set(near_dedup.shingle_set(t, 3).tolist()) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    got = {r.doc_id: r for r in near_dedup.near_duplicates(docs, 3, 85).collect()}
    assert [got[i].component_id for i in range(len(texts))] == group
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


def test_personal_data(spark, corpus):
    found = by_id(pii.run_personal_data(spark, corpus))
    text = TEXTS[15]
    place = lambda kind, part: f"{kind}:{text.index(part)}:{text.index(part) + len(part)}"
    want = [place("ip", "10.0.0.255"), place("card", "4111 1111 1111 1111"), place("phone", "+1 (456) 555-2186")]
    assert found[15].base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
    assert found[13].spans == "email:3:18" and found[7].spans == ""


def test_repeated_lines_keep_the_first_copy(spark, corpus):
    found, seen = by_id(line_dedup.run_repeated_lines(spark, corpus)), set()
    for i, text in enumerate(TEXTS):
        lines, gone = (text or "").split("\n"), set()
        for _, first, end, data in line_dedup.repeatable(text):
            gone |= set(range(first, end)) if data in seen else set()
            seen.add(data)
        assert (found[i].text or "") == "\n".join(x for k, x in enumerate(lines) if k not in gone)


def test_short_passages_are_found_in_any_surroundings(spark):
    passage = [prose(20), "", prose(20), prose(20)]
    around = [[prose(9) for _ in range(i % 4)] for i in range(60)]
    texts = ["\n".join(a + passage + b) for a, b in zip(around, around[7:])]
    docs = spark.createDataFrame(list(enumerate([*texts, "la\nla\nla"])), "doc_id long, text string")
    found = {r.doc_id: r for r in line_dedup.remove_repeated_lines(docs).collect()}
    seen: set[str] = set()
    for i, text in enumerate(texts):
        lines = text.split("\n")
        repeated = set()
        for a in range(len(lines)):
            for b in range(a + 2, len(lines) + 1):
                run = "\n".join(lines[a:b])
                if lines[a] and lines[b - 1]:
                    repeated |= set(range(a, b)) if run in seen else set()
        seen |= {"\n".join(lines[a:b]) for a in range(len(lines)) for b in range(a + 2, len(lines) + 1)}
        assert [x for x in found[i].text.split("\n") if x] == [x for k, x in enumerate(lines) if x and k not in repeated]
        assert not i or passage[2] not in found[i].text
    assert found[len(texts)].text == "la\nla"


def test_word_scores(spark, corpus):
    words = lambda t: [w for w in re.split("[\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if w] + [""]
    learned = [w for i, t in enumerate(TEXTS) if crc32(str(i).encode()) % 7 != 2 for w in words(t)]
    total, kinds = len(learned), len(set(learned))
    for i, row in by_id(lm_scoring.run_lm_scoring(spark, corpus)).items():
        want = sum(np.log10((learned.count(w) + 1) / (total + kinds + 1)) for w in words(TEXTS[i]))
        assert row.train_tokens == total and row.base_score == pytest.approx(want) and row.score <= 0


def test_byte_scores_use_every_context(spark):
    learned = [prose(30), "ab", "é", "a", "", None, "日本語の文 " + prose(5)]
    asked = [prose(8), "ab", "éa", "日本人の文", "zzzz~", "", None]
    counts: dict[bytes, dict[int, int]] = {}
    for data in ((t or "").encode() for t in learned):
        for i, byte in enumerate(data):
            for k in range(min(i, 3) + 1):
                after = counts.setdefault(data[i - k : i], {})
                after[byte] = after.get(byte, 0) + 1

    def chances(context: bytes) -> list[float]:
        shorter = chances(context[1:]) if context else [1 / 256] * 256
        if context not in counts:
            return shorter
        seen = counts[context]
        total, left = sum(seen.values()) + len(seen), sum(p for b, p in enumerate(shorter) if b not in seen)
        return [seen[b] / total if b in seen else len(seen) / total * p / left for b, p in enumerate(shorter)]

    table = lambda texts: spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for frequent in (4, lm_scoring.FREQUENT_CONTEXTS):
        found = {r.doc_id: r.score for r in lm_scoring.score_documents(table(asked), table(learned), frequent).collect()}
        for i, data in enumerate((t or "").encode() for t in asked):
            want = sum(np.log10(chances(data[max(0, at - 3) : at])[byte]) for at, byte in enumerate(data))
            assert found[i] == pytest.approx(want, rel=1e-4)


def test_toxicity_on_held_out_rows(spark):
    rows = [(i, prose(30) + (" vile" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(900)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(table.drop("toxic"), table)
    scored = toxicity.toxicity_scores(table, model).join(table, "doc_id").where(toxicity.held_out()).collect()
    assert np.mean([(r.score >= 0.7) == bool(r.toxic) for r in scored]) > 0.95
    assert toxicity.train_toxicity(table.drop("toxic"), table.limit(0)) in ({}, {2**toxicity.BITS: 0.0})
