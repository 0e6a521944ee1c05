"""Personal data in texts: exact patterns, extended by a skip-chain conditional random field.

The patterns find well-formed e-mail addresses, IP addresses, card and
telephone numbers.  The field then labels every token that holds a digit or an
at sign; other tokens can't be part of such data, so their label is fixed.
Neighbouring tokens share a potential, and so do distant tokens that repeat each
other or differ in punctuation alone.  Loopy message passing lets the occurrences
agree: a number that is recognised once is found again where it is written less
clearly.  The field learns from the patterns' own finds in a sample of the
documents, one group of potentials at a time.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.llm.tables import read_table, text_batches

KINDS = ("email", "ip", "card", "phone")
TRAINING_DOCUMENTS = 5_000  # documents with candidates that the field is fitted on, at most
CERTAIN = 0.95  # least probability of an added label
ROUNDS = 12

_FEATURES = 1 << 12
_LABELS = len(KINDS) + 1  # 0 is no personal data

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"(?<![0-9])[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TOKEN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*")
_NOT_DIGIT = re.compile("[^0-9]")

Span = tuple[int, int, int]  # kind, start, end


def passes_luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _at_most_255(digits: str) -> bool:
    return len(digits) < 3 or (len(digits) == 3 and digits <= "255")


def known_spans(text: str) -> list[Span]:
    """Well-formed personal data, by kind and place."""
    spans: list[Span] = []
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and _LOCAL.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            end = domain.end()
            spans.append((0, start, end))
        at = text.find("@", max(at + 1, end))
    spans += [(1, *m.span()) for m in _IP.finditer(text) if all(_at_most_255(p.lstrip("0")) for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = _NOT_DIGIT.sub("", m[0])
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append((2, *m.span()))
    if "+" in text:
        spans += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return spans


def _shape(token: str) -> str:
    """Digits as 9 and runs of letters as a; whether a long number is a valid card number shows, too."""
    digits = _NOT_DIGIT.sub("", token)
    valid = "!" if 16 <= len(digits) <= 19 and passes_luhn(digits) else ""
    return valid + re.sub(r"[^\W\d_]+", "a", re.sub("[0-9]", "9", token))


@dataclass
class Candidates:
    """The tokens of one text that may be personal data, as nodes of the field."""

    spans: list[tuple[int, int]]
    features: np.ndarray  # three for each token: its shape alone, with the one before, with the one after
    near: list[tuple[int, int]]  # neighbouring tokens
    alike: list[tuple[int, int]]  # each token with the last one before it that repeats it

    @classmethod
    def of(cls, text: str) -> Candidates:
        matches = list(_TOKEN.finditer(text))
        spans = [m.span() for m in matches]
        shapes = [_shape(m[0]) for m in matches]
        near = [(k, k + 1) for k in range(len(spans) - 1) if not text[spans[k][1]:spans[k + 1][0]].strip()]
        before, after = [""] * len(spans), [""] * len(spans)
        for a, b in near:
            before[b], after[a] = shapes[a], shapes[b]
        features = [[crc32(x.encode()) % _FEATURES for x in (f"t{s}", f"b{s} {p}", f"a{s} {n}")] for s, p, n in zip(shapes, before, after)]
        last: dict[str, int] = {}
        alike = []
        for k, m in enumerate(matches):
            digits = _NOT_DIGIT.sub("", m[0])
            key = m[0].strip(".,;:!?()<>\"'").lower() if "@" in m[0] else digits
            if len(key) >= 7:
                if key in last:
                    alike.append((last[key], k))
                last[key] = k
        return cls(spans, np.array(features, np.int64).reshape(-1, 3), near, alike)

    def labels(self, known: list[Span]) -> np.ndarray:
        """The kind, from 1, of the known span that covers most of each token."""
        result = np.zeros(len(self.spans), np.int64)
        ends = [b for _, b in self.spans]
        for kind, start, end in known:
            # Tokens are in order and do not overlap, so those that the span touches stand together.
            for k in range(bisect_right(ends, start), len(ends)):
                a, b = self.spans[k]
                if a >= end:
                    break
                if 2 * (min(b, end) - max(a, start)) > b - a:
                    result[k] = kind + 1
        return result


@dataclass
class Field:
    """Logarithms of the potentials."""

    tokens: np.ndarray  # by feature and label
    near: np.ndarray  # by two labels
    alike: np.ndarray

    def probabilities(self, c: Candidates) -> np.ndarray:
        """Label probabilities of every token after loopy message passing."""
        own = self.tokens[c.features].sum(1)
        edges = np.array([*c.near, *c.alike], np.int64).reshape(-1, 2)
        if len(edges):
            pair = np.concatenate([np.tile(self.near, (len(c.near), 1, 1)), np.tile(self.alike, (len(c.alike), 1, 1))])
            source, target = np.concatenate([edges, edges[:, ::-1]]).T
            potential = np.concatenate([pair, pair.transpose(0, 2, 1)])
            back = np.roll(np.arange(len(source)), len(edges))
            message = np.zeros((len(source), _LABELS))
            for _ in range(ROUNDS):
                belief = own.copy()
                np.add.at(belief, target, message)
                new = np.logaddexp.reduce((belief[source] - message[back])[:, :, None] + potential, axis=1)
                message = 0.5 * (message + new - np.logaddexp.reduce(new, axis=1, keepdims=True))
            own = own.copy()
            np.add.at(own, target, message)
        return np.exp(own - np.logaddexp.reduce(own, axis=1, keepdims=True))

    def added_spans(self, text: str, known: list[Span]) -> list[Span]:
        """Runs of tokens with one certain label that no known span touches."""
        c = Candidates.of(text)
        if not c.spans:
            return []
        chance = self.probabilities(c)
        label = np.where(chance.max(1) >= CERTAIN, chance.argmax(1), 0)
        taken = c.labels(known) > 0
        joined, spans = set(c.near), []
        for k in np.flatnonzero((label > 0) & ~taken).tolist():
            start, end = c.spans[k]
            if spans and spans[-1][0] == label[k] - 1 and spans[-1][3] == k - 1 and (k - 1, k) in joined:
                spans[-1] = (spans[-1][0], spans[-1][1], end, k)
            else:
                spans.append((int(label[k]) - 1, start, end, k))
        result = []
        starts = sorted(a for _, a, _ in known)
        reach = list(accumulate((b for _, _, b in sorted(known, key=lambda s: s[1])), max))
        for kind, start, end, _ in spans:
            piece = text[start:end]
            start, end = start + len(piece) - len(piece.lstrip(".,;:!?<>\"'")), end - len(piece) + len(piece.rstrip(".,;:!?<>\"'"))
            before = bisect_left(starts, end)
            touched = before and reach[before - 1] > start
            if ("@" in piece or len(_NOT_DIGIT.sub("", piece)) >= 7) and not touched:
                result.append((kind, start, end))
        return result


def fit(texts: list[str], rounds: int = 60, rate: float = 0.5) -> Field:
    """Fit the potentials piece by piece to what the patterns find in ``texts``.

    Token potentials are a softmax regression, pair potentials the logarithms
    of how much more often than by chance two labels meet.  A token that a
    pattern accepts alone but not where it stands teaches nothing about tokens.
    """
    samples = [(c, c.labels(known_spans(t))) for t in texts if (c := Candidates.of(t)).spans]
    clear = [np.array([k > 0 or not known_spans(t[a:b]) for k, (a, b) in zip(y, c.spans)], bool)
             for (c, y), t in zip(samples, (t for t in texts if _TOKEN.search(t)))]
    tokens = np.zeros((_FEATURES, _LABELS))
    pairs = [np.ones((_LABELS, _LABELS)) * 0.5 + np.eye(_LABELS) for _ in range(2)]
    if samples:
        taught = np.concatenate(clear)
        features, labels = np.concatenate([c.features for c, _ in samples])[taught], np.concatenate([y for _, y in samples])[taught]
        slope = np.full((_FEATURES, 1), 1e-3)
        for _ in range(rounds):
            z = tokens[features].sum(1)
            error = np.exp(z - np.logaddexp.reduce(z, axis=1, keepdims=True))
            error[np.arange(len(labels)), labels] -= 1
            gradient = np.stack([np.bincount(features.ravel(), np.repeat(error[:, k], 3), _FEATURES) for k in range(_LABELS)], axis=1)
            slope += (gradient ** 2).sum(1, keepdims=True)
            tokens -= rate * gradient / np.sqrt(slope)
        for c, y in samples:
            for table, edges in zip(pairs, (c.near, c.alike)):
                for a, b in edges:
                    table[y[a], y[b]] += 1
    near, alike = (np.log(p * p.sum() / (p.sum(1, keepdims=True) * p.sum(0, keepdims=True))) for p in pairs)
    return Field(tokens, near, alike)


def train(docs: DataFrame, documents: int = TRAINING_DOCUMENTS) -> Field:
    """Fit on up to ``documents`` texts that hold a digit or an at sign: those with the smallest hashes."""
    chosen = docs.where(F.col("text").rlike("[0-9@]")).select(F.xxhash64("text").alias("key")).distinct().orderBy("key").limit(documents)
    texts = docs.select("text", F.xxhash64("text").alias("key")).join(F.broadcast(chosen), "key").dropDuplicates(["key"])

    def candidates(batches):
        # Only the lines with candidates are needed, which keeps most of a long text off the driver.
        for _, strings in text_batches(batches):
            lines = ["\n".join(line for line in t.split("\n") if re.search("[0-9@]", line)) for t in strings]
            yield pa.RecordBatch.from_arrays([pa.array(lines, pa.string())], names=["text"])

    return fit(sorted(r["text"] for r in texts.select("text").mapInArrow(candidates, "text string").collect()))


def find_personal_data(docs: DataFrame, field: Field) -> DataFrame:
    """``doc_id``, ``known`` and ``added`` for each row of ``docs``: arrays of (kind, start, end).

    Places are code points, the end exclusive; both arrays are ordered by kind
    and start.  ``known`` spans match a pattern, ``added`` ones were labelled by
    the field and touch no known span.  Null and empty texts have neither.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)
    spans = "array<struct<kind:string,start:bigint,end:bigint>>"
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches):
        for batch, texts in text_batches(batches):
            known = [known_spans(t) for t in texts]
            added = [sorted(shared.value.added_spans(t, k)) for t, k in zip(texts, known)]
            columns = [pa.array([[{"kind": KINDS[k], "start": a, "end": b} for k, a, b in row] for row in rows], kind) for rows in (known, added)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "known", "added"])

    source = docs.select("doc_id", "text")
    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, known {spans}, added {spans}")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts and digest of the patterns' finds, and all spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_personal_data(docs, train(docs))
    written_out = lambda spans: F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    both = F.concat(*(F.array_sort(F.filter(F.concat("known", "added"), _is(kind))) for kind in KINDS))
    return found.select(
        "doc_id", *(F.size(F.filter("known", _is(kind))).cast("bigint").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(F.array_join(written_out("known"), ",").cast("binary"), 256).alias("base_sha256"),
        F.array_join(written_out(both), ",").alias("spans"))


def _is(kind: str):
    return lambda span: span["kind"] == kind
