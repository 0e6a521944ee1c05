"""Line removal against a brute-force grouping of all lines."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from hiremart.llm import lines


def edits(a: list[str], b: list[str]) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            previous, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, previous + (x != y))
    return row[-1]


def expected_texts(docs: list[tuple[int, str]]) -> dict[int, str]:
    """Keep the first line of each group that similar words connect."""
    clean = lambda line: " ".join(re.sub("[!-/:-@[-`{-~]", "", line.lower()).split())
    known = sorted({clean(x) for _, t in docs for x in t.split("\n") if len(clean(x).split()) >= 3})
    root = {x: x for x in known}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    counts = {x: Counter(x.split()) for x in known}
    for a, b in combinations(known, 2):
        size = max(len(a.split()), len(b.split()))
        # Each word of the longer line without a partner costs an edit, so most pairs need no comparison.
        if size - (counts[a] & counts[b]).total() <= 0.2 * size + 1e-9 and edits(a.split(), b.split()) <= 0.2 * size + 1e-9:
            root[find(a)] = find(b)
    seen, result = set(), {}
    for doc_id, text in sorted(docs):
        kept = []
        for line in text.split("\n"):
            group = find(clean(line)) if clean(line) in root else None
            if group is None or group not in seen:
                kept.append(line)
            seen.add(group)
        result[doc_id] = "\n".join(kept)
    return result


def test_removal_matches_brute_force(table):
    rng = random.Random(4)
    vocabulary = [f"wort{i}ß" for i in range(400)]
    base = [rng.choices(vocabulary, k=rng.choice([3, 12, 60, 300])) for _ in range(25)]
    docs = []
    for doc_id in range(60):
        text = []
        for words in rng.sample(base, 4):
            words = list(words)
            if rng.random() < 0.6:
                words[rng.randrange(len(words))] = "changed"
            text.append(" ".join(words).upper() + "." if rng.random() < 0.3 else ", ".join(words))
        docs.append((doc_id, "\n".join(text + ["Oh no", "..."])))
    frame = table(docs, "doc_id long, text string")
    result = {r["doc_id"]: r["text"] for r in lines.remove_repeated_lines(frame).collect()}
    expected = expected_texts(docs)
    assert result == expected
    assert any(len(set(t.split("\n"))) < 6 for t in expected.values())


def test_chains_of_variants_are_followed_to_their_end(table):
    """Each line differs from the one before in a word, so the first and last share little."""
    rng = random.Random(9)
    docs = []
    for chain in range(6):
        words = [f"c{chain}w{rng.randrange(500)}" for _ in range(150)]
        for step in range(20):
            words[(step * 7) % 150] = f"new{step}"
            docs.append((len(docs), " ".join(words)))
    frame = table(docs, "doc_id long, text string")
    expected = expected_texts(docs)
    assert {r["doc_id"]: r["text"] for r in lines.remove_repeated_lines(frame).collect()} == expected
    assert sum(t == "" for t in expected.values()) > 20


def test_lines_just_similar_enough_are_found(table):
    """Every fifth word, or nearly so, is replaced, left out or followed by another."""
    rng = random.Random(5)
    vocabulary = [f"{'abcdefgh'[:rng.randrange(1, 9)]}{i}" for i in range(3000)]
    docs = []
    for size in (4, 5, 9, 10, 15, 20, 30, 50, 100, 200):
        for _ in range(12):
            words = rng.choices(vocabulary, k=size)
            changed = list(words)
            for at in sorted(rng.sample(range(size), size // 5), reverse=True):
                changed[at:at + 1] = rng.choice([["new" + str(rng.randrange(10**6))], [], [changed[at], "more"]])
            docs += [(len(docs), " ".join(words)), (len(docs) + 1, " ".join(changed))]
    # All of these share their longest words, and only some are similar.
    for k in range(100):
        docs.append((len(docs), " ".join(["extraordinarily incomprehensible", *(f"k{k // 2}x{i}" for i in range(9)), f"end{k}"])))
    result = {r["doc_id"]: r["text"] for r in lines.remove_repeated_lines(table(docs, "doc_id long, text string")).collect()}
    expected = expected_texts(docs)
    assert sum(t == "" for t in expected.values()) > 130
    assert result == expected


def test_similar_lines_meet_under_a_crowded_pair(table):
    """A hundred unrelated lines hold the same longest pair of words; similar ones differ in any one word."""
    long_pair = "extraordinarily incomprehensible"
    docs = [(k, f"{long_pair} u{k} v{k} w{k}") for k in range(100)]
    for k, changed in enumerate(("{} xx bb cc", "{} aa xx cc", "{} aa bb xx")):
        for at, form in enumerate(("{} aa bb cc", changed)):
            docs.append((200 + 2 * k + at, re.sub("(aa|bb|cc)", rf"\g<1>{k}", form.format(long_pair))))
    result = {r["doc_id"]: r["text"] for r in lines.remove_repeated_lines(table(docs, "doc_id long, text string")).collect()}
    assert result == expected_texts(docs)
    assert [i for i, t in sorted(result.items()) if not t] == [201, 203, 205]


def test_long_lines_that_share_a_pair_alone_are_not_compared(table, monkeypatch):
    rng = random.Random(8)
    rows = [(i, " ".join(["extraordinarily incomprehensible", *(f"w{rng.randrange(10**6)}" for _ in range(150))])) for i in range(60)]
    compared, similar = [], lines._similar
    monkeypatch.setattr(lines, "_similar", lambda pairs, *more: compared.append(pairs.count()) or similar(pairs, *more))
    assert lines.remove_repeated_lines(table(rows, "doc_id long, text string")).where("lines_removed > 0").isEmpty()
    assert len(compared) == 2 and sum(compared) < 100


def test_odd_rows(table):
    line = "this line is in several documents"
    rows = [(None, line, "a"), (3, f"{line}\nown words stay here", "b"), (3, f"{line}\nown words stay here", "b"), (5, line, None),
            (6, None, "c"), (7, "", "d"), (8, f"{line}!\n{line}", "e")]
    result = lines.remove_repeated_lines(table(rows, "doc_id long, text string, kept string"))
    assert result.columns == ["doc_id", "text", "kept", "lines_removed"]
    assert sorted(map(tuple, result.collect()), key=str) == sorted(
        [(None, "", "a", 1), rows[1] + (0,), rows[2] + (0,), (5, "", None, 1), (6, None, "c", 0), (7, "", "d", 0), (8, "", "e", 2)], key=str)
    assert lines.remove_repeated_lines(table([], "doc_id long, text string")).count() == 0


def test_lines_that_one_mark_or_word_fills_stay_apart(table):
    rng = random.Random(3)
    rows = [(i, f" {fill} ".join(f"w{rng.randrange(10**6)}" for _ in range(12))) for i in range(40) for fill in ["|" if i % 2 else "the the"]]
    assert lines.remove_repeated_lines(table(rows, "doc_id long, text string")).where("lines_removed > 0").isEmpty()


def test_unspaced_and_one_word_lines_are_removed(table):
    chinese = "这个网站的所有内容均受版权保护未经许可不得转载或用于商业目的"
    thai = "สงวนลิขสิทธิ์ห้ามคัดลอกเนื้อหาทั้งหมดของเว็บไซต์นี้"
    texts = [chinese, chinese, chinese.replace("商业", "其他"), thai, thai, "Subscribe", "subscribe!", "Read more", "Read more", "}", "}", "ok", "ok"]
    result = lines.remove_repeated_lines(table(list(enumerate(texts)), "doc_id long, text string"))
    assert [r["doc_id"] for r in result.where("lines_removed = 1").orderBy("doc_id").collect()] == [1, 2, 4, 6, 8]
