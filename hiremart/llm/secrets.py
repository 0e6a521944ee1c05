"""Secret scan: known credential forms, and strings that look random in a sliding window.

Everything is a DataFrame expression evaluated where the text is read; nothing
is shuffled.  Beside the known forms, each long run of key-like characters is a
candidate.  A window slides over it, one character in and one out, and keeps
the characters' counts and from them the Shannon entropy; a candidate whose
highest entropy reaches its character class's threshold is reported, unless an
allow-list pattern explains it or a known form covers it already.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.llm.tables import once, read_table

ASSIGNMENT = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
KNOWN_FORMS = (("assign", ASSIGNMENT), ("access", "AKIA[A-Z0-9]{12,}+"), ("hex", "(?<![0-9a-f])[0-9a-f]{32,}+"))

WINDOW = 20
CANDIDATE = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"
# (class, its whole-string pattern, bits per character from which a window looks random)
CHARACTER_CLASSES = (("hexadecimal", "[0-9a-f]+|[0-9A-F]+", 2.8), ("base64", "[A-Za-z0-9+/_-]+", 3.8))

ALLOWED = (
    "[0-9/+_-]+",  # numbers, dates and telephone numbers
    "[A-Za-z/+_-]+",  # long words, paths and hyphenated phrases
    "[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}",  # UUIDs
    "[A-Za-z]+([/+_-]+([A-Za-z]+|[0-9]{1,4}))+[0-9]{0,4}",  # names and paths with a number or a version
)

_FIRST_CODE, _CODES = 43, 80  # "+" to "z" holds every character of a candidate


def _matches(text: Column, pattern: str) -> Column:
    """(start, end, found) of every match, in code points, from the lengths of the matches and of what lies between."""
    empty = F.array().cast("array<struct<start:bigint,end:bigint,found:string>>")

    def place(found: Column, between: Column) -> Column:
        steps = F.zip_with(between, found, lambda gap, match: F.struct(F.char_length(gap).alias("gap"), match.alias("match")))

        def step(state: Column, x: Column) -> Column:
            start = state["at"] + x["gap"]
            end = start + F.char_length(x["match"])
            return F.struct(end.alias("at"), F.concat(
                state["spans"], F.array(F.struct(start.alias("start"), end.alias("end"), x["match"].alias("found")))).alias("spans"))

        return F.aggregate(F.filter(steps, lambda x: x["match"].isNotNull()),
                           F.struct(F.lit(0).cast("bigint").alias("at"), empty.alias("spans")), step, lambda s: s["spans"])

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return once(found, lambda f: F.when(F.size(f) == 0, empty).otherwise(
        once(F.split(text, pattern, -1), lambda between: place(f, between))))


def _weight(count: Column) -> Column:
    return F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(0.0)


def highest_entropy(found: Column, window: int = WINDOW) -> Column:
    """Largest Shannon entropy, in bits per character, of any window of a string at least that long.

    With n characters counted c1, c2, ... in the window, entropy is
    log2(n) - sum(c * log2(c)) / n; a step changes two of the terms.
    """
    start = F.struct(F.lit(0.0).alias("sum"), F.lit(1e9).alias("least"), F.array_repeat(F.lit(0), _CODES).alias("counts"))

    def slide(codes: Column) -> Column:
        def step(state: Column, at: Column) -> Column:
            enters, leaves = F.get(codes, at), F.get(codes, at - window)  # null until the window is full

            def change(counts: Column) -> Column:
                more = F.get(counts, enters)
                grown = state["sum"] + _weight(more + 1) - _weight(more)
                # If the same character enters and leaves, its count and term stay.
                fewer = F.get(counts, leaves)
                total = (F.when(leaves.isNull(), grown).when(leaves == enters, state["sum"])
                         .otherwise(grown + _weight(fewer - 1) - _weight(fewer)))
                return once(total, lambda t: F.struct(
                    t.alias("sum"),
                    F.when(at >= window - 1, F.least(state["least"], t)).otherwise(state["least"]).alias("least"),
                    F.transform(counts, lambda n, k: n + F.when(k == enters, 1).otherwise(0)
                                - F.when(k == leaves, 1).otherwise(0)).alias("counts")))

            return change(state["counts"])

        return F.aggregate(F.sequence(F.lit(0), F.size(codes) - 1), start, step,
                           lambda s: F.log2(F.lit(float(window))) - s["least"] / window)

    return once(F.transform(F.split(found, ""), lambda c: F.ascii(c) - _FIRST_CODE), slide)


def _looks_random(found: Column, window: int, classes: Sequence[tuple[str, str, float]], allowed: Sequence[str]) -> Column:
    needed = F.lit(None).cast("double")
    for _, pattern, bits in reversed(classes):
        needed = F.when(found.rlike(f"^({pattern})$"), F.lit(bits)).otherwise(needed)
    known = F.lit(False)
    for pattern in allowed:
        known = known | found.rlike(f"^({pattern})$")
    return F.when(known, False).otherwise(F.coalesce(highest_entropy(found, window) >= needed, F.lit(False)))


def find_secrets(docs: DataFrame, window: int = WINDOW,
                 classes: Sequence[tuple[str, str, float]] = CHARACTER_CLASSES,
                 allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """``docs`` with ``secrets``, an array of (start, rank, end, kind) in code points, end exclusive, by start.

    Kinds are ``assign`` (a value of 8 or more characters given to a
    password-like name), ``access`` (access key ids), ``hex`` (32 or more
    hexadecimal digits) and ``entropy`` (random-looking strings); ``rank``
    numbers them in this order.  Null and empty texts have none, and an
    existing column ``secrets`` is replaced.  Rows stay as they are.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    spans = []
    for rank, (kind, pattern) in enumerate(KNOWN_FORMS):
        matches = _matches(text, pattern)
        if kind == "assign":
            matches = F.filter(matches, lambda m: F.char_length(F.regexp_extract(m["found"], ASSIGNMENT, 2)) >= 8)
        spans.append(_spans(matches, rank, kind))
    forms = F.array_sort(F.concat(*spans))
    random = F.filter(_matches(text, CANDIDATE), lambda m: _looks_random(m["found"], window, classes, allowed))

    def combined(known: Column) -> Column:
        new = F.filter(random, lambda m: ~F.exists(known, lambda k: (k["start"] <= m["start"]) & (k["end"] >= m["end"])))
        return F.array_sort(F.concat(known, _spans(new, len(KNOWN_FORMS), "entropy")))

    return docs.withColumn("secrets", once(forms, combined))


def _spans(matches: Column, rank: int, kind: str) -> Column:
    return F.transform(matches, lambda m: F.struct(
        m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind")))


def _of_kind(spans: str, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def joined(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts and digest of the known forms, and all spans."""
    found = find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    counts = [F.size(_of_kind("secrets", kind)).cast("bigint").alias(f"n_{kind}") for kind, _ in KNOWN_FORMS]
    known = joined(F.filter("secrets", lambda s: s["kind"] != "entropy"))
    return found.select("doc_id", *counts, F.sha2(known.cast("binary"), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))
