"""Remove repeated and nearly repeated lines across documents.

Lines are compared by their words alone: case, spacing and ASCII punctuation do
not count, and each character of a script without spaces is a word.  Equal lines are grouped first.  Distinct lines are linked if the edit
similarity of their words is high enough, and of each connected group one
occurrence stays.

Lines that may be similar meet under a pair of neighbouring words.  An edit
breaks two such pairs at most, so of a line's pairs in any fixed order, one of
the first few also stands among the first few of every similar line.  Long pairs
come first, as they are rare.  Each line keeps one pair more than that needs, so
similar lines have two in common, and where very many lines meet under one pair they
are told apart by a second one.

A key may gather very many variants of one line.  They are compared with the
most frequent line under the key first.  What that connects needs no further
comparison, so only pairs from different groups are looked at afterwards.

The work is done by DataFrame expressions alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.llm.components import connected_components
from hiremart.llm.tables import read_table, small, written

SIMILARITY = 0.8
# Lines with fewer words and also fewer letters recur by chance and always stay.
MIN_WORDS = 3
MIN_LETTERS = 6

PUNCTUATION = r"[!-/:-@\[-`{-~]+"
# Thai, Lao, Tibetan, Burmese, Khmer, Japanese kana and Chinese characters.
UNSPACED = r"[\x{E00}-\x{FFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{323AF}]"

# Keys of a line.  At a similarity of 0.8 lines of up to 29 words need no more; of two longer ones that
# are just similar enough, fewer than one pair in ten thousand has no key in common.
KEYS = 12
CROWD = 64  # lines under one key, from which a second one is asked for
SKETCH = 8


def _words(line: Column) -> Column:
    text = F.regexp_replace(F.lower(line), PUNCTUATION, "")
    text = F.when(F.contains(line, F.lit("\t")) | F.contains(line, F.lit("\r")), F.translate(text, "\t\r", "  ")).otherwise(text)
    text = F.when(F.octet_length(line) == F.char_length(line), text).otherwise(F.regexp_replace(text, UNSPACED, " $0 "))
    return F.array_remove(F.split(text, " "), "")


def _lines(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.posexplode(F.split("text", "\n")).alias("at", "content"))


def _broken(size: Column, similarity: float) -> Column:
    """How many pairs of neighbouring words a similar line can lack, of a line of ``size`` words."""
    return F.floor(size * (2 * (1 - similarity)) + 1e-9).cast("int")


def _first_keys(similarity: float) -> Column:
    """The keys of a line under which it is looked for; one more is kept to split crowded ones."""
    return F.slice("keys", F.lit(1), F.least(_broken(F.col("size"), similarity) + 1, F.lit(KEYS)))


def _keys(codes: Column, size: Column, similarity: float) -> Column:
    """The line's first pairs of neighbouring words, the longest first; the last word also has the line's end as neighbour."""
    pairs = F.zip_with(codes, F.concat(F.slice(codes, F.lit(2), size), F.array(F.lit(0).cast("bigint"))), lambda a, b: a + b)
    # A line so short that one edit is too much has equals only.
    return F.when(size * (1 - similarity) / similarity + 1e-9 >= 1, F.slice(
        F.sort_array(F.array_distinct(pairs)), F.lit(1), F.least(_broken(size, similarity) + 2, F.lit(KEYS + 1)))).otherwise(F.array().cast("array<bigint>"))


def line_occurrences(docs: DataFrame, min_words: int = MIN_WORDS, min_letters: int = MIN_LETTERS,
                     similarity: float = SIMILARITY) -> DataFrame:
    """Every line with at least ``min_words`` words or ``min_letters`` letters: where it stands, ``line`` (a hash of its words), and what similar lines share.

    ``size`` counts its words, bit i of ``parity`` is set if an odd number of
    them hash to i, and two similar lines have one of their ``keys`` in common.
    """
    # Exploding an array of one keeps the words as a column, so that a line is split once.
    long_enough = F.filter(F.array(_words(F.col("content"))), lambda words: (
        F.size(words) >= min_words) | (F.char_length(F.array_join(words, "")) >= min_letters))
    split = _lines(docs).select("doc_id", "text_key", "at", F.explode(long_enough).alias("words"))
    # A word's hash, less its length in the upper bits: the sum for two words identifies them, and the longest sort first.
    code = lambda word: F.shiftrightunsigned(F.xxhash64(word), 10) - F.shiftleft(F.least(F.octet_length(word), F.lit(60)).cast("bigint"), 55)
    coded = split.select("doc_id", "text_key", "at", F.xxhash64("words").alias("line"), F.size("words").alias("size"),
                         F.transform("words", code).alias("codes"))
    flip = lambda bits, code: bits.bitwiseXOR(F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), code.bitwiseAND(F.lit(63).cast("bigint")).cast("int")))
    return coded.select("doc_id", "text_key", "at", "line", "size", F.aggregate("codes", F.lit(0).cast("bigint"), flip).alias("parity"),
                        _keys(F.col("codes"), F.col("size"), similarity).alias("keys"))


def _bucketed(lines: DataFrame, similarity: float) -> DataFrame:
    """Lines that share a key with another one, once per such key."""
    # Both uses of the keys read the same columns, so one shuffle serves them.
    keyed = lines.select("line", F.explode(_first_keys(similarity)).alias("key")).repartition("key")
    shared = keyed.groupBy("key").agg(F.min("line").alias("low"), F.max("line").alias("high")).where("low <> high").select("key")
    return written(keyed.join(shared, "key"), "keys").join(lines.select("line", "size", "parity", "copies"), "line")


def _may_be_similar(similarity: float) -> Column:
    """Whether a line and the ``other`` one differ in no more words than similar lines can."""
    edits = F.greatest("size", "other_size") * (1 - similarity) + 1e-9
    return (F.abs(F.col("size") - F.col("other_size")) <= edits) & (
        F.bit_count(F.col("parity").bitwiseXOR(F.col("other_parity"))) <= 2 * edits)


def _parted(crowded: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """Rows of crowded keys, once for each later key of their line, with both as the new key.

    Similar lines share two keys, unless repeated pairs of words leave a line with too few different ones; such
    lines also meet under the key alone.
    """
    filled = F.size("keys") < _broken(F.col("size"), similarity) + 2
    later = F.filter("keys", lambda k: k > F.col("key"))
    alone = F.when(filled & (F.size("keys") <= KEYS), F.array(F.col("key"))).otherwise(F.array().cast("array<bigint>"))
    return (crowded.join(lines.select("line", "keys"), "line").withColumn("second", F.explode(F.concat(later, alone)))
            .withColumn("key", F.xxhash64("key", "second")).select(*crowded.columns))


def _letters(docs: DataFrame, lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """The words of the ``wanted`` lines, read from their texts.

    ``letters`` has one letter per word, so that an edit distance of the strings counts words.  ``sketch`` is a wider
    ``parity``, of 64 bits for each of SKETCH parts of the words.
    """
    places = lines.join(wanted.select("line").distinct(), "line")
    places = small(written(places.select("line", F.col("first.text_key").alias("text_key"), F.col("first.at").alias("at")), "wanted"))
    letter = F.transform("hashes", lambda h: F.lpad(F.hex(F.pmod(h, F.lit(0xD800))), 4, "0"))
    letters = F.decode(F.unhex(F.array_join(letter, "")), "UTF-16BE")
    bit = lambda h: F.call_function("shiftleft", F.lit(1).cast("bigint"), F.shiftright(h, 32).cast("int"))
    sketch = F.array(*(F.aggregate(F.filter("hashes", lambda h: F.shiftrightunsigned(h, 61) == part), F.lit(0).cast("bigint"),
                                   lambda bits, h: bits.bitwiseXOR(bit(h))) for part in range(SKETCH)))
    found = _lines(docs).join(places, ["text_key", "at"]).groupBy("line").agg(F.first("content").alias("content"))
    hashed = found.select("line", F.explode(F.array(F.transform(_words(F.col("content")), lambda w: F.xxhash64(w)))).alias("hashes"))
    return written(hashed.select("line", letters.alias("letters"), sketch.alias("sketch")), "words")


def _similar(pairs: DataFrame, words: DataFrame, similarity: float) -> DataFrame:
    """The pairs of lines (a, b) whose word edit similarity reaches ``similarity``."""
    left = words.select(F.col("line").alias("a"), F.col("letters").alias("a_words"))
    right = words.select(F.col("line").alias("b"), F.col("letters").alias("b_words"))
    longer = "greatest(char_length(a_words), char_length(b_words))"
    most = f"cast(floor({longer} * {1 - similarity:.6f} + 1e-9) as int)"
    return written(pairs.join(left, "a").join(right, "b").where(f"levenshtein(a_words, b_words, {most}) >= 0").select("a", "b"), "links")


def _pairs_apart(rest: DataFrame, docs: DataFrame, lines: DataFrame, similarity: float) -> tuple[DataFrame, DataFrame]:
    """Pairs of lines from different components that share a key and may be similar, and the words of such lines.

    Among long lines the 64 bits of ``parity`` rule out little.  Lines that have any possible partner under a key get
    a wider sketch, and only pairs that it leaves are listed.
    """
    def others(rows: DataFrame, *more: str) -> DataFrame:
        return rows.select(F.col("key").alias("other_key"), F.col("line").alias("b"), F.col("size").alias("other_size"),
                           F.col("parity").alias("other_parity"), F.col("component").alias("other"), *(F.col(c).alias(f"other_{c}") for c in more))
    apart = (F.col("key") == F.col("other_key")) & (F.col("component") != F.col("other")) & _may_be_similar(similarity)
    rest = written(rest.join(others(rest), apart, "left_semi"), "near")
    words = _letters(docs, lines, rest)
    rest = rest.join(words.select("line", "sketch"), "line")
    differing = sum((F.bit_count(F.col("sketch")[i].bitwiseXOR(F.col("other_sketch")[i])) for i in range(SKETCH)), F.lit(0))
    near = differing <= 2 * (F.greatest("size", "other_size") * (1 - similarity) + 1e-9)
    pairs = rest.join(others(rest, "sketch"), apart & (F.col("line") < F.col("b")) & near)
    return written(pairs.select(F.col("line").alias("a"), "b").distinct(), "pairs"), words


def line_groups(docs: DataFrame, occurrences: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``line`` and ``kept`` (the one occurrence to keep) for every line that occurs more than once, or nearly so."""
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key", "at")
    lines = written(occurrences.groupBy("line").agg(
        F.first("size").alias("size"), F.first("parity").alias("parity"), F.first("keys").alias("keys"),
        F.count("*").alias("copies"), F.min(place).alias("first")), "lines")
    buckets = written(_bucketed(lines, similarity), "buckets")

    near = _may_be_similar(similarity)
    centres = buckets.groupBy("key").agg(F.max(F.struct("copies", "line", "size", "parity")).alias("centre")).select(
        "key", F.col("centre.line").alias("b"), F.col("centre.size").alias("other_size"), F.col("centre.parity").alias("other_parity"))
    spokes = buckets.join(centres, "key").where(near & (F.col("line") != F.col("b"))).select(F.col("line").alias("a"), "b")
    spokes = written(spokes.distinct(), "pairs")
    links = _similar(spokes, _letters(docs, lines, spokes.select(F.explode(F.array("a", "b")).alias("line"))), similarity)
    groups = connected_components(links).withColumnRenamed("node", "line")

    def still_open(rows: DataFrame) -> DataFrame:
        keys = (rows.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("members"))
                .where("low <> high").select("key", "members"))
        return written(rows.join(keys, "key"), "rest")

    grouped = written(buckets.join(groups, "line", "left").withColumn("component", F.coalesce("component", "line")), "grouped")
    rest = still_open(grouped)
    parted = still_open(written(_parted(rest.where(F.col("members") > CROWD).drop("members"), lines, similarity), "parted"))
    rest = rest.where(F.col("members") <= CROWD).unionByName(parted)
    # What differs in component alone can still be linked; the groups that such links join are merged by component.
    more = _similar(*_pairs_apart(rest, docs, lines, similarity), similarity)
    rooted = lines.join(groups, "line", "left").withColumn("component", F.coalesce("component", "line"))
    if not more.isEmpty():
        bridges = (more.join(rooted.select(F.col("line").alias("a"), F.col("component").alias("from")), "a")
                   .join(rooted.select(F.col("line").alias("b"), F.col("component").alias("to")), "b"))
        merged = connected_components(bridges.select(F.col("from").alias("a"), F.col("to").alias("b")).distinct())
        merged = merged.select(F.col("node").alias("component"), F.col("component").alias("merged"))
        rooted = (rooted.join(merged, "component", "left").withColumn("component", F.coalesce("merged", "component")).drop("merged"))
    kept = rooted.groupBy("component").agg(F.min("first").alias("kept"), F.sum("copies").alias("total")).where("total > 1")
    return rooted.select("line", "component").join(kept, "component").select("line", "kept")


def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, min_letters: int = MIN_LETTERS,
                          similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with repeated lines cut from ``text``, and ``lines_removed`` (replacing a column of that name).

    The first occurrence of each group stays: the one with the smallest doc_id
    (null last), then by text and line number.  Lines with fewer than
    ``min_words`` words and ``min_letters`` letters always stay.  A document that loses every line keeps its
    row with an empty text; a null text stays null.  Rows with equal id and text
    count as one document, and each is cut alike.
    """
    occurrences = written(line_occurrences(docs, min_words, min_letters, similarity), "occurrences")
    groups = written(line_groups(docs, occurrences, similarity), "groups")
    gone = (occurrences.select("line", "doc_id", "text_key", "at").join(groups, "line")
            .where(~(F.col("doc_id").eqNullSafe(F.col("kept.doc_id")) & (F.col("text_key") == F.col("kept.text_key"))
                     & (F.col("at") == F.col("kept.at"))))
            .groupBy(F.col("doc_id").alias("gone_id"), F.col("text_key").alias("gone_key")).agg(F.collect_set("at").alias("gone_lines")))
    gone = small(written(gone, "gone"))
    docs = docs.drop("lines_removed")
    same = docs["doc_id"].eqNullSafe(gone["gone_id"]) & (F.xxhash64(docs["text"]) == gone["gone_key"])
    stays = F.filter(F.split(docs["text"], "\n"), lambda _, at: ~F.array_contains(gone["gone_lines"], at))
    text = F.when(gone["gone_lines"].isNull(), docs["text"]).otherwise(F.array_join(stays, "\n"))
    return docs.join(gone, same, "left").select(
        *(text.alias(c) if c == "text" else docs[c] for c in docs.columns),
        F.coalesce(F.size(gone["gone_lines"]), F.lit(0)).alias("lines_removed"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's id, remaining text and number of removed lines."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs)
