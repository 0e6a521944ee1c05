"""Token alignment against a plain version that walks through the bytes of each whole text."""

from __future__ import annotations

import os
from collections import Counter
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

from hiremart.llm import alignment

ODD_TEXTS = [None, "", " ", "a", " two  spaces ", "tab\tand\nline\r\n", "naïve café — “quoted” ½", "ﬁne ﬀ", "<|endoftext|> </s> <s> it's", "日本語のテキスト 🙂 ok",
             "é ö", "x" * 300, " no break em ▁ low", "\x1c\x85 control \x00", "a b a b a b", "don't we'll", "12 345 6789.10"]


def plain(rows: list[tuple], tokenizers: alignment.Tokenizers) -> list[tuple]:
    """Everything from the definitions: whole texts, every pair of tokens, no memory."""
    byte_level = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], alignment.BYTE_FILE))
    byte_level.encode_special_tokens = True
    texts = []
    for doc_id, text in rows:
        target = (" " + (text or "")).encode()
        a = byte_level.encode(" " + (text or ""), add_special_tokens=False).ids
        b = tokenizers.b.encode(text or "")
        spans = []
        for side, ids in ((0, a), (1, b)):
            at, own = 0, []
            for i in ids:
                own.append((at, at + len(tokenizers.bytes[side][i]), i))
                at = own[-1][1]
            spans.append(own)
        same = all(b"".join(tokenizers.bytes[s][i] for i in ids) == target for s, ids in ((0, a), (1, b)))
        if not text or not same:
            texts.append((doc_id, [], [], "", []))
            continue
        cuts = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
        groups, low = [], 0
        for cut in cuts:
            groups.append("|".join(",".join(str(i) for s, e, i in own if low <= s and e <= cut) for own in spans))
            low = cut
        links = [(i, j) for s, e, i in spans[0] for u, v, j in spans[1] if max(s, u) < min(e, v)]
        texts.append((doc_id, spans[0], spans[1], ";".join(groups), links))
    count = Counter(pair for *_, links in texts for pair in set(links))
    most: dict[int, int] = {}
    for (i, _), n in count.items():
        most[i] = max(most.get(i, 0), n)
    return sorted(((d, len(a), len(b), g.count(";") + bool(g), len(links), sum(count[p] == most[p[0]] for p in links), sum(count[p] for p in links),
                    sha256(g.encode()).hexdigest() if g else "") for d, a, b, g, links in texts), key=str)


@pytest.fixture(scope="module")
def folder() -> str:
    return os.environ["TOKENIZER_DIR"]


def test_every_document(spark, data_dir, folder):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))
    texts = [tuple(r) for r in docs.select("doc_id", "text").collect() if len(r["text"] or "") < 8000]
    found = alignment.align_documents(docs.where("text is null or length(text) < 8000"), folder)
    assert sorted(map(tuple, found.collect()), key=str) == plain(texts, alignment.Tokenizers(folder))


@pytest.mark.parametrize("most_pairs", [0, 10_000])
def test_odd_texts_and_both_ways_to_the_counts(table, folder, most_pairs):
    rows = [*enumerate(ODD_TEXTS), (None, "a"), (None, "a"), (3, "a")]
    docs = table([(i, t, 1) for i, t in rows], "doc_id long, text string, documents int")
    found = sorted(map(tuple, alignment.align_documents(docs, folder, most_pairs).collect()), key=str)
    assert found == plain(rows, alignment.Tokenizers(folder))
    assert sum(r[1] > 0 for r in found) > 10
    assert alignment.align_documents(docs.limit(0), folder, most_pairs).count() == 0


def test_a_full_memory_starts_anew(table, folder, monkeypatch):
    monkeypatch.setattr(alignment, "REMEMBERED", 5)
    memory = alignment.Memory(alignment.Tokenizers(folder), True)
    texts = [f"word{k} other{k} end" for k in range(20)]
    once = [alignment._described(memory, memory.words([t]))[0] for t in texts]
    fresh = alignment.Memory(memory.tokenizers, True)
    assert once == alignment._described(fresh, fresh.words(texts)) and len(memory.number) < 20 and memory.started
    docs = table(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(map(tuple, alignment.align_documents(docs, folder).collect()), key=str) == plain(list(enumerate(texts)), memory.tokenizers)


def test_white_space_at_the_edges_of_texts(table, folder):
    """Texts that are encoded together must not lend each other their edges."""
    edges = ["", " ", "  ", "\n", "\t", "　", "\n "]
    texts = [f"{left}table{k} the{right}" for k, left in enumerate(edges) for right in edges] + edges + ["the house"]
    rows = list(enumerate(texts))
    found = alignment.align_documents(table(rows, "doc_id long, text string"), folder)
    assert sorted(map(tuple, found.collect()), key=str) == plain(rows, alignment.Tokenizers(folder))
