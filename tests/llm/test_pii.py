"""Personal data against plain patterns, and identifiers found by what stands
before them. All names, numbers and addresses are made up."""

from __future__ import annotations

import hashlib
import random
import re
import time

from duesledger.llm import pii

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain(text: str | None) -> list[str]:
    spans = []
    for kind, form in FORMS.items():
        for m in re.finditer(form, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            ok = {
                "email": True,
                "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 13 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            spans += [f"{kind}:{m.start()}:{m.end()}"] * ok
    return spans


def rows(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_base_spans_equal_plain_patterns(spark, tmp_path):
    rng = random.Random(6)
    parts = ["a@b.example", "x.y@", "@", ".", " ", "-", "+1 (456) 555-2186", "4111111111111111", "4111 1111 1111-1111", "10.0.0.255",
             "1.2.3.4.5.6.7.8", "999.1.1.1", "é", "😀", "\n", "12", "0", "+", "(", "word ", "5500005555555559"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 30))) for _ in range(800)] + [None, "", " 7 a@b.example" * 1500]
    rows(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: r for r in pii.run_personal_data(spark, str(tmp_path)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        want = plain(text)
        assert [got[i][f"n_{k}"] for k in FORMS] == [sum(s.startswith(k) for s in want) for k in FORMS], text
        assert got[i]["base_sha256"] == hashlib.sha256(",".join(want).encode()).hexdigest(), text
        assert set(want) <= set(filter(None, got[i]["spans"].split(",")))


def test_what_follows_trusted_words_is_found(spark):
    texts = [f"Please call me at +1 (456) 555-{2000 + i} today, room {i}." for i in range(12)]
    texts += [f"Just write to anna{i}@mail.example.com soon" for i in range(12)]
    hidden = {
        "Please call me at (456) 555 2186 today.": "phone:18:32",
        "He said: call me at AB-1234, thanks": "phone:20:27",
        "10.0.0.1 or 7 then write to eva(at)mail.example.org.": "email:28:51",
    }
    quiet = ["It took 12345 days in room 77.", "The price at 1200 was fair, at (456) 555 2186 too"]
    got = pii.personal_data(rows(spark, [*texts, *hidden, *quiet])).select("doc_id", "base", "spans").collect()
    found = {r["doc_id"]: [f"{pii.KINDS[s['kind']]}:{s['start']}:{s['end']}" for s in r["spans"] if s not in r["base"]] for r in got}
    assert [found[len(texts) + i] for i in range(len(hidden))] == [[span] for span in hidden.values()]
    assert not any(found[i] for i in (*range(len(texts)), len(texts) + len(hidden)))


def test_a_text_of_very_many_numbers_takes_seconds(spark):
    text = " ".join(str(10**5 + i) for i in range(200_000)) + " a@b.example"
    start = time.perf_counter()
    row = pii.personal_data(rows(spark, [text])).first()
    assert [(s["start"], s["end"]) for s in row["base"] if s["kind"] == 0] == [(1_400_000, 1_400_011)]
    assert time.perf_counter() - start < 60
