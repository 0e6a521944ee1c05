"""Personal data against plain regular expressions, and what the field adds.

All addresses and numbers in these texts are made up for the test.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import time

from hiremart.llm import personal

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def accepted(kind: str, found: str) -> bool:
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(p) <= 255 for p in found.split("."))
    if kind == "card":
        total = sum(int(d) if k % 2 == 0 else int("0246813579"[int(d)]) for k, d in enumerate(reversed(digits)))
        return 16 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def plain_spans(text: str) -> list[str]:
    return [f"{kind}:{m.start()}:{m.end()}" for kind, pattern in PLAIN.items() for m in re.finditer(pattern, text) if accepted(kind, m[0])]


def known(text: str) -> list[str]:
    return [f"{personal.KINDS[k]}:{a}:{b}" for k, a, b in personal.known_spans(text)]


def test_known_spans_match_plain_expressions():
    rng = random.Random(7)
    parts = ["a", "b@", "@c.d", ".", "-", "+", " ", "1", "12", "255", "300.", "4952935900253052", "x_", "é", "(", ")", "%", "+49 30 1234567", "1.2.3.4"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 14)))
        assert known(text) == plain_spans(text), text


def test_numbers_of_any_length():
    zeros = "0" * 5000
    assert known(f"at {zeros}10.0.0.1 and 10.0.0.{zeros}256") == ["ip:3:5011"]


def test_long_logs_take_linear_time():
    text = "\n".join(f"10.{k % 200}.{k % 77}.{k % 55} ok" for k in range(40_000))
    started = time.perf_counter()
    field = personal.fit([text[:2000]])
    spans = personal.known_spans(text)
    assert len(spans) == 40_000 and field.added_spans(text, spans) == []
    assert time.perf_counter() - started < 30


def test_every_document(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    texts = dict(map(tuple, spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()))
    rows = personal.document_personal_data(spark, folder).collect()
    assert {r["doc_id"] for r in rows} == set(texts)
    for r in rows:
        base = plain_spans(texts[r["doc_id"]])
        assert r["base_sha256"] == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert r["n_email"] + r["n_ip"] + r["n_card"] + r["n_phone"] == len(base)
        assert set(base) <= set(r["spans"].split(",")) | {""}
        if not re.search("[0-9@]", texts[r["doc_id"]]):
            assert r["spans"] == ""


def test_the_field_finds_what_the_patterns_miss(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.1", "documents.parquet"))
    field = personal.train(docs)
    text = "paid with 4952935900253052 in and later 4952935900253052 4845168114407329 the same"  # together too long for a card
    spans = personal.known_spans(text)
    assert len(spans) == 1
    assert [text[a:b] for k, a, b in field.added_spans(text, spans) if k == 2] == ["4952935900253052 4845168114407329"]
    clean = "in 2024 the 3 of 1,200 rooms, and 1234567890123456 is no card"
    assert field.added_spans(clean, personal.known_spans(clean)) == []


def test_odd_rows(table):
    docs = table([(1, None, 1), (2, "", 1), (None, "me@x.org", None), (3, "1 " * 30_000, 1), (3, "1 " * 30_000, 1)], "doc_id long, text string, known int")
    field = personal.train(docs)
    found = {r["doc_id"]: [s["kind"] for s in r["known"]] for r in personal.find_personal_data(docs, field).collect()}
    assert found == {1: [], 2: [], None: ["email"], 3: []}
    assert personal.find_personal_data(docs.limit(0), personal.train(docs.limit(0))).count() == 0
