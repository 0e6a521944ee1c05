"""Versioned Parquet tables with a keyed upsert.

Parquet has no row-level update and a path cannot be overwritten while it is
being read, so a mart table is a folder of immutable versions::

    <table>/v00000001/key_bucket=0/part-*.parquet  ...  _LAYOUT  _COMMITTED
    <table>/v00000002/...

A write goes to the next free version folder; only after Spark's job
commits does the ``_COMMITTED`` marker appear, and readers take the highest
committed version.  A failed or stopped write leaves an uncommitted folder
that no reader sees.  One writer per table at a time is assumed.

Rows lie in buckets by a hash of the key.  A new version stores only the
buckets that it changes; its ``_LAYOUT`` names the earlier versions that hold the
others.  So a small upsert costs the buckets it touches, not the table.

``upsert`` merges incoming rows into the current version by key: keys not
in the incoming rows keep their row, keys in it take the incoming row
entirely (NULLs included), new keys are inserted, nothing is deleted.  It is
an anti join plus a union, so a rerun with the same incoming rows yields the
same table.  ``remove`` publishes a version without the rows of some keys.

Expired versions can't be read any more.  Their files are never removed here:
``unused_folders`` lists those that no readable version needs, for the storage's
own clean-up.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hiremart.sources.tenant import list_dir, path_exists, read_text, write_text

COMMITTED, EXPIRED, LAYOUT = "_COMMITTED", "_EXPIRED", "_LAYOUT"
ROWS_PER_BUCKET = 1_000_000
_BUCKET = "key_bucket"
_VERSION = re.compile(r"^v(\d{8})$")


class ExpiredVersion(RuntimeError):
    """The version was taken back and must not be read."""


@dataclass(frozen=True)
class Layout:
    """Where a version's rows lie: for each bucket with rows, the version whose folder holds it."""

    key: str
    buckets: int
    schema: str
    stored: dict[int, int]

    def bucket(self) -> Column:
        return F.pmod(F.hash(self.key), F.lit(self.buckets))

    def text(self) -> str:
        return json.dumps({"key": self.key, "buckets": self.buckets, "schema": self.schema,
                           "stored": sorted(self.stored.items())})

    @classmethod
    def parse(cls, text: str) -> Layout:
        values = json.loads(text)
        return cls(values["key"], values["buckets"], values["schema"], dict(values["stored"]))


@dataclass(frozen=True)
class VersionedTable:
    spark: SparkSession
    path: str
    schema: str | None = None
    rows_per_bucket: int = ROWS_PER_BUCKET

    def _numbers(self) -> list[int]:
        return sorted(int(m.group(1)) for m in map(_VERSION.match, list_dir(self.spark, self.path)) if m)

    def version_path(self, number: int) -> str:
        return f"{self.path}/v{number:08d}"

    def versions(self) -> list[int]:
        """Readable version numbers, ascending: committed and not expired."""
        markers = {n: set(list_dir(self.spark, self.version_path(n))) for n in self._numbers()}
        return [n for n, names in markers.items() if COMMITTED in names and EXPIRED not in names]

    def current(self) -> int | None:
        readable = self.versions()
        return readable[-1] if readable else None

    def exists(self) -> bool:
        return self.current() is not None

    def layout(self, version: int) -> Layout | None:
        """The version's buckets, or None if it was written without a key."""
        text = self.note(LAYOUT, version)
        return Layout.parse(text) if text else None

    def read(self, version: int | None = None, buckets: set[int] | None = None) -> DataFrame | None:
        """A version's rows (the current one by default), optionally of some buckets only."""
        number = self.current() if version is None else version
        if number is None:
            return None
        if path_exists(self.spark, f"{self.version_path(number)}/{EXPIRED}"):
            raise ExpiredVersion(f"version {number} of {self.path} has expired")
        layout = self.layout(number)
        if layout is None:
            reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
            return reader.parquet(self.version_path(number))
        schema = self.schema or StructType.fromJson(json.loads(layout.schema))
        folders = [self._folder(v, b) for b, v in layout.stored.items() if buckets is None or b in buckets]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def _folder(self, version: int, bucket: int) -> str:
        return f"{self.version_path(version)}/{_BUCKET}={bucket}"

    def publish(self, df: DataFrame, notes: dict[str, str] | None = None, key: str | None = None,
                rows: int | None = None) -> int:
        """Write ``df`` as a new version and mark it committed once the write succeeded.

        ``notes`` are small marker files written into the version before it is
        committed, so they become visible together with its rows.  With a
        ``key`` the rows are bucketed, for about ``rows`` rows (counted if not
        given, which computes ``df`` once more).
        """
        if key is None:
            number = self._next()
            df.write.mode("errorifexists").parquet(self.version_path(number))
            return self._commit(number, notes)
        expected = df.count() if rows is None else rows
        empty = Layout(key, max(1, ceil(expected / self.rows_per_bucket)), df.schema.json(), {})
        return self._publish_buckets(df, empty, set(), notes)

    def _publish_buckets(self, df: DataFrame, layout: Layout, rewritten: set[int], notes: dict[str, str] | None) -> int:
        """A version that takes ``rewritten`` buckets from ``df`` and leaves the others of ``layout`` where they are."""
        number = self._next()
        (df.withColumn(_BUCKET, layout.bucket()).repartition(_BUCKET)
         .write.mode("errorifexists").partitionBy(_BUCKET).parquet(self.version_path(number)))
        written = [int(name.partition("=")[2]) for name in list_dir(self.spark, self.version_path(number)) if "=" in name]
        stored = {b: v for b, v in layout.stored.items() if b not in rewritten} | {b: number for b in written}
        return self._commit(number, {**(notes or {}), LAYOUT: replace(layout, stored=stored).text()})

    def _next(self) -> int:
        numbers = self._numbers()
        return (numbers[-1] + 1) if numbers else 1

    def _commit(self, number: int, notes: dict[str, str] | None) -> int:
        for name, text in (notes or {}).items():
            write_text(self.spark, f"{self.version_path(number)}/{name}", text)
        write_text(self.spark, f"{self.version_path(number)}/{COMMITTED}", "")
        return number

    def note(self, name: str, version: int | None = None) -> str | None:
        """A marker file of a committed version (the current one by default)."""
        number = self.current() if version is None else version
        if number is None:
            return None
        path = f"{self.version_path(number)}/{name}"
        if not path_exists(self.spark, path):
            return None
        return read_text(self.spark, path)

    def expire(self, keep: int = 1) -> list[int]:
        """Make all but the latest ``keep`` versions unreadable; returns their numbers."""
        if keep < 1:
            raise ValueError("the current version can't expire")
        gone = self.versions()[:-keep]
        for number in gone:
            write_text(self.spark, f"{self.version_path(number)}/{EXPIRED}", "")
        return gone

    def unused_folders(self) -> list[str]:
        """Folders of expired versions whose rows no readable version holds."""
        readable = self.versions()
        layouts = [self.layout(n) for n in readable]
        needed = {self._folder(v, b) for layout in layouts if layout for b, v in layout.stored.items()}
        unused = []
        for number in self._numbers():
            folder = self.version_path(number)
            names = list_dir(self.spark, folder)
            if EXPIRED in names:
                stored = [f"{folder}/{name}" for name in names if name.startswith(f"{_BUCKET}=")]
                unused += [f for f in stored if f not in needed] if LAYOUT in names else [folder]
        return unused


def merge_by_key(current: DataFrame | None, incoming: DataFrame, key: str) -> DataFrame:
    """Current rows whose key is not incoming, plus every incoming row."""
    if current is None:
        return incoming
    kept = current.join(incoming.select(key), key, "left_anti")
    return kept.select(*current.columns).unionByName(incoming.select(*current.columns))


def rewrite(table: VersionedTable, keys: DataFrame, key: str, change: Callable[[DataFrame], DataFrame],
            notes: dict[str, str] | None = None) -> int:
    """Publish a version in which the buckets of ``keys`` hold what ``change`` makes of their rows.

    ``change`` must leave the rows of other keys alone.
    """
    version = table.current()
    layout = table.layout(version)
    if layout is None or layout.key != key or _crowded(table):
        return table.publish(change(table.read(version)), notes, key)
    # At most one small number for each bucket.
    touched = {r[0] for r in keys.select(layout.bucket()).distinct().collect()} if layout.buckets > 1 else {0}
    return table._publish_buckets(change(table.read(version, touched)), layout, touched, notes)


def upsert(table: VersionedTable, incoming: DataFrame, key: str, notes: dict[str, str] | None = None,
           keep_versions: int | None = None) -> int:
    """Publish ``current`` upserted with ``incoming`` as a new version; returns its number.

    ``incoming`` is read several times, so store it first if it is costly.  A
    table that has grown to four times its buckets' intended size is dealt into
    more of them.  With ``keep_versions`` older versions expire.
    """
    if not table.exists():
        version = table.publish(incoming, notes, key)
    else:
        version = rewrite(table, incoming, key, lambda rows: merge_by_key(rows, incoming, key), notes)
    if keep_versions is not None:
        table.expire(keep_versions)
    return version


def _crowded(table: VersionedTable) -> bool:
    layout = table.layout(table.current())
    # Counting a stored table reads only its files' footers.
    return layout is not None and table.read().count() > 4 * layout.buckets * table.rows_per_bucket


def remove(table: VersionedTable, keys: DataFrame, key: str, notes: dict[str, str] | None = None) -> int:
    """Publish the current version without the rows whose key is in ``keys``; returns its number."""
    return rewrite(table, keys, key, lambda rows: rows.join(keys.select(key), key, "left_anti").select(*rows.columns), notes)


CHANGES_THROUGH = "_CHANGES_THROUGH"
_EPOCH_COLUMN = "__epoch"
_EPOCH = re.compile(r"^e(\d{12})$")


@dataclass(frozen=True)
class ChangeLog:
    """Keyed rows appended per micro-batch, folded into a versioned table on compaction.

    ``append`` writes one micro-batch under ``<table>/_changes/e<epoch>``,
    in a fresh attempt folder named by the epoch's marker; a replayed epoch
    that is already stored is skipped, so a re-run batch is kept once.  ``compact``
    keeps the latest row per key over the pending epochs and upserts them
    into the table as one new version, recording the last folded epoch in
    that version; epochs at or below it are never applied twice.  Appending
    costs the size of the batch; only compaction rewrites the table, at a
    cadence the caller chooses.
    """

    table: VersionedTable
    key: str

    @property
    def path(self) -> str:
        return f"{self.table.path}/_changes"

    def epoch_path(self, epoch: int) -> str:
        return f"{self.path}/e{epoch:012d}"

    def append(self, rows: DataFrame, epoch: int) -> None:
        """Store one micro-batch; a replayed epoch that was already stored is skipped."""
        target = self.epoch_path(epoch)
        if path_exists(self.spark, f"{target}/{COMMITTED}"):
            return
        attempt = f"attempt-{uuid.uuid4().hex[:12]}"
        (rows.withColumn(_EPOCH_COLUMN, F.lit(epoch).cast("long"))
         .write.mode("errorifexists").parquet(f"{target}/{attempt}"))
        write_text(self.spark, f"{target}/{COMMITTED}", attempt)

    def stored_path(self, epoch: int) -> str:
        target = self.epoch_path(epoch)
        return f"{target}/{read_text(self.spark, f'{target}/{COMMITTED}').strip()}"

    @property
    def spark(self) -> SparkSession:
        return self.table.spark

    def folded_through(self) -> int:
        text = self.table.note(CHANGES_THROUGH)
        return int(text) if text else -1

    def pending(self) -> list[int]:
        done = self.folded_through()
        epochs = [int(m.group(1)) for m in map(_EPOCH.match, list_dir(self.spark, self.path)) if m]
        return sorted(e for e in epochs if e > done
                      and path_exists(self.spark, f"{self.epoch_path(e)}/{COMMITTED}"))

    def changes(self, epochs: list[int]) -> DataFrame:
        """The latest row of each key over some stored epochs."""
        reader = self.spark.read
        if self.table.schema:
            reader = reader.schema(f"{self.table.schema}, {_EPOCH_COLUMN} bigint")
        changes = reader.parquet(*[self.stored_path(e) for e in epochs])
        values = [c for c in changes.columns if c not in (self.key, _EPOCH_COLUMN)]
        # The latest epoch wins; within one epoch the greatest row, so the fold is deterministic.
        order = F.struct(F.col(_EPOCH_COLUMN), *[F.col(c) for c in values])
        return (changes.groupBy(self.key)
                .agg(F.max_by(F.struct(*[F.col(c) for c in values]), order).alias("__row"))
                .select(self.key, *[F.col(f"__row.{c}").alias(c) for c in values]))

    def compact(self, derive: Callable[[DataFrame], tuple[DataFrame, dict[str, str]]] | None = None) -> int | None:
        """Fold pending epochs into a new table version; returns it, or None if nothing was pending.

        ``derive`` may make the rows to upsert, and notes to keep with the new
        version, from the changes.
        """
        epochs = self.pending()
        if not epochs:
            return None
        rows, notes = derive(self.changes(epochs)) if derive else (self.changes(epochs), {})
        return upsert(self.table, rows, self.key, {**notes, CHANGES_THROUGH: str(epochs[-1])})
