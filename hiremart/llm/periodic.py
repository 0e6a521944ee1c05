"""Find stretches of text that repeat themselves with a period, and collapse them.

A run is a stretch of words in which every word equals the one a period earlier,
at least ``REPEATS`` periods long, and which no neighbouring word extends.  Generated loops,
repeated table rows and stuck log lines are such runs.

Periods are searched octave by octave.  For periods of m to 2m - 1 words the text
is cut into blocks of m words.  Any run of such a period covers two whole blocks
in a row that recur one period later, which hashes of the blocks show at once.  At those
block boundaries the values of the Z-function, forwards and backwards, say how
far the text agrees with itself and so where the run begins and ends.

Long documents are exploded into overlapping tiles for each octave.  Tiles are solved
independently, on any executor; the parts of a run found in neighbouring tiles
meet under their document and period and are stitched together.
"""

from __future__ import annotations

from fractions import Fraction
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hiremart.llm.tables import read_table, text_batches, written

REPEATS = 4
LEAST_WORDS = 6
TILE = 4096  # words in a tile of short periods; longer periods have longer tiles
LONG_TEXT = 65_536  # bytes from which a document is exploded into tiles; shorter ones are solved as one

_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)

Run = tuple[int, int, int]  # start, length, period

RESULT = ("n_runs long, start long, length long, period long, exponent_milli long, runs_sha256 string, "
          "collapsed_sha256 string, collapsed binary")


def numbered(words: list[bytes]) -> np.ndarray:
    """A number for every word, equal for equal words."""
    number = {word: k for k, word in enumerate(dict.fromkeys(words))}
    return np.fromiter(map(number.__getitem__, words), np.int64, len(words))


def _agreement(ahead: np.ndarray, behind: np.ndarray) -> int:
    """How many first elements of two views are equal: one value of a Z-function."""
    at, step, size = 0, 64, min(len(ahead), len(behind))
    while at < size:
        differ = ahead[at:min(at + step, size)] != behind[at:min(at + step, size)]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, step * 2
    return size


def find_runs(codes: np.ndarray, longest: int | None = None) -> list[Run]:
    """All runs with a period of up to ``longest`` words, by start and then period."""
    n, runs, m = len(codes), [], 1
    name = codes.astype(np.uint64)  # of the block of m words that starts at each place
    while REPEATS * m <= n and (longest is None or m <= longest):
        blocks = -(-n // m)
        padded = np.full((blocks + 1) * m, np.uint64(0xFFFFFFFFFFFFFFFF))
        padded[:len(name)] = name
        recurs = padded[:-m:m, None] == padded[m:].reshape(blocks, m)
        block, over = np.nonzero(recurs[:-1] & recurs[1:])
        start, period = block * m, over + m
        if runs and len(start):
            # What lies within a run of a shorter period repeats with a multiple of that period.
            known = np.array(sorted((s, s + length) for s, length, _ in runs))
            before = np.searchsorted(known[:, 0], start, "right")
            reach = np.concatenate([[-1], np.maximum.accumulate(known[:, 1])])[before]
            new = reach < np.minimum(start + 2 * m + period, n)
            start, period = start[new], period[new]
        done: dict[int, int] = {}
        for c, q in zip(start.tolist(), period.tolist()):
            if c < done.get(q, 0):
                continue
            after = _agreement(codes[c:], codes[c + q:])
            before = _agreement(codes[:c][::-1], codes[:c + q][::-1])
            done[q] = c + after
            length = before + after + q
            if length >= max(LEAST_WORDS, REPEATS * q):
                runs.append((c - before, length, q))
        name = (name[:-m] * _FACTORS[0] ^ (name[:-m] >> np.uint64(29))) + name[m:] * _FACTORS[1] if len(name) > m else name[:0]
        m *= 2
    return sorted(run for run in runs if longest is None or run[2] <= longest)


def result(words: list[bytes], runs: list[Run]) -> tuple:
    """The columns of ``RESULT`` for a text's words and runs."""
    best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2])) if runs else None
    if runs:
        edges = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            edges[start + period] += 1
            edges[start + length] -= 1
        words = [word for word, drop in zip(words, np.cumsum(edges[:-1]).tolist()) if not drop]
    collapsed = b" ".join(words)
    listed = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
    return (len(runs), *(best or (None,) * 3), 1000 * best[1] // best[2] if best else None,
            sha256(listed.encode()).hexdigest(), sha256(collapsed).hexdigest(), collapsed)


def repeated_tail(doc_id, n: int) -> np.ndarray | None:
    """For a tenth of the documents, by their id, the places whose words they take: a text that ends in a loop."""
    h = crc32(b"" if doc_id is None else str(doc_id).encode())
    if h % 10 or not n:
        return None
    g = h // 10
    at = g % n
    period = 1 + (n - at) // (3 + g % 8)
    places = np.arange(n)
    places[at:] = at + (places[at:] - at) % period
    return places


def _words(doc_id, text: str, looped: bool) -> list[bytes]:
    words = text.encode("utf-8").split()
    places = repeated_tail(doc_id, len(words)) if looped else None
    return words if places is None else [words[k] for k in places.tolist()]


def _scales(n: int) -> list[tuple[int, int, int]]:
    """(shortest period, longest period, tile length) of the tiles of a text of ``n`` words."""
    scales, shortest, tile = [], 1, TILE
    while REPEATS * shortest <= n:
        # A tile is 16 times as long as its longest period; one that holds the whole text serves all longer ones, too.
        longest = n if tile >= n else tile // 16
        scales.append((shortest, longest, tile))
        shortest, tile = longest + 1, tile * 2
    return scales


def tiles(codes: np.ndarray) -> list[tuple[int, int, int, np.ndarray]]:
    """(shortest period, longest period, start, codes) of the tiles; neighbours overlap by half.

    The overlap is 8 of the longest periods, so a run that leaves a tile has at
    least ``REPEATS`` periods there or lies in the next one as a whole.
    """
    return [(shortest, longest, at, codes[at:at + tile]) for shortest, longest, tile in _scales(len(codes))
            for at in range(0, max(1, len(codes) - tile // 2), tile // 2)]


def _rows(ids: pa.Array, results: list[tuple], id_name: str = "doc_id") -> pa.RecordBatch:
    types = [pa.int64()] * 5 + [pa.string()] * 2 + [pa.binary()]
    columns = list(zip(*results)) or [()] * len(types)
    names = [part.split()[0] for part in RESULT.split(", ")]
    return pa.RecordBatch.from_arrays([ids, *map(pa.array, columns, types)], names=[id_name, *names])


def _solve_whole(looped: bool):
    def run(batches):
        for batch, texts in text_batches(batches):
            words = [_words(i, t, looped) for i, t in zip(batch.column("doc_id").to_pylist(), texts)]
            yield _rows(batch.column("doc_id"), [result(w, find_runs(numbered(w))) for w in words])
    return run


def _explode(looped: bool):
    def run(batches):
        for batch, texts in text_batches(batches):
            for row, doc_id, text in zip(batch.column("row").to_pylist(), batch.column("doc_id").to_pylist(), texts):
                for shortest, longest, at, codes in tiles(numbered(_words(doc_id, text, looped))):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([v], pa.int64()) for v in (row, shortest, longest, at)] + [pa.array([codes.astype("<i4").tobytes()])],
                        names=["row", "shortest", "longest", "at", "codes"])
    return run


def _solve_tiles(batches):
    for batch in batches:
        rows = []
        for row, shortest, longest, at, codes in zip(*(c.to_pylist() for c in batch.columns)):
            rows += [(row, q, at + s, at + s + length) for s, length, q in find_runs(np.frombuffer(codes, "<i4"), longest) if q >= shortest]
        columns = list(zip(*rows)) or [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["row", "period", "start", "end"])


def _stitched(parts: DataFrame) -> DataFrame:
    """Runs from the parts that tiles found: parts of one run share at least a period, different runs never do."""
    before = Window.partitionBy("row", "period").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("row", "period").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, 0)
    opens = F.coalesce(F.col("start") + F.col("period") > F.max("end").over(before), F.lit(True))
    return (parts.withColumn("opens", opens.cast("int")).withColumn("run", F.sum("opens").over(so_far))
            .groupBy("row", "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end")))


def _finish(looped: bool):
    def run(batches):
        for batch, texts in text_batches(batches):
            ids = batch.column("doc_id")
            found = [[] if runs is None else sorted((r["start"], r["length"], r["period"]) for r in runs) for runs in batch.column("runs").to_pylist()]
            yield _rows(ids, [result(_words(i, t, looped), runs) for i, t, runs in zip(ids.to_pylist(), texts, found)])
    return run


def periodic_runs(docs: DataFrame, long_text: int = LONG_TEXT, looped: bool = False) -> DataFrame:
    """One row per row of ``docs``: ``doc_id`` and the columns of ``RESULT``.

    ``start``, ``length`` and ``period`` (in words, from 0) describe the run with
    the most repeats (ties: the first, then the shortest period) and are null
    without runs.  ``collapsed`` is the text with the first period of each run only,
    words joined by single spaces.  Words end at ASCII white space.  Null, empty
    and blank texts have no runs and an empty collapsed text; repeated rows and
    null ids each keep their row; an empty table gives no rows.  ``looped`` turns
    the end of some texts into a loop first (see ``repeated_tail``), which puts
    known runs into any corpus.
    """
    source = docs.select("doc_id", "text")
    schema = f"doc_id {source.schema['doc_id'].dataType.simpleString()}, {RESULT}"
    is_long = F.coalesce(F.octet_length("text") > long_text, F.lit(False))
    short = source.where(~is_long).mapInArrow(_solve_whole(looped), schema)
    # Stored, so that row numbers stay the same whenever the table is read.
    long = written(source.where(is_long).withColumn("row", F.monotonically_increasing_id()), "long-texts")
    cut = long.mapInArrow(_explode(looped), "row long, shortest long, longest long, at long, codes binary")
    parts = cut.repartition("row", "shortest", "at").mapInArrow(_solve_tiles, "row long, period long, start long, end long")
    runs = _stitched(parts).groupBy("row").agg(F.collect_list(F.struct(
        "start", (F.col("end") - F.col("start")).alias("length"), "period")).alias("runs"))
    return short.unionByName(long.join(runs, "row", "left").select("doc_id", "text", "runs").mapInArrow(_finish(looped), schema))


def document_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Periodic runs of every document, a tenth of which are given a loop at their end."""
    return periodic_runs(read_table(spark, folder, "documents"), looped=True).drop("collapsed")
