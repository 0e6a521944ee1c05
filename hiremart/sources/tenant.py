"""Tenants: one folder per tenant, one Parquet table per source or mart.

A source tenant holds ``<root>/<table>.parquet`` for each source table.  A
destination tenant holds one versioned folder per mart (see
``hiremart.sinks.versioned``).  Tenant names are checked before anything is
read or written, and a missing tenant or table fails the job up front rather
than surfacing as an empty result.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.sources.schemas import SOURCE_SCHEMAS

_NAME = re.compile(r"^[A-Za-z0-9_][A-Za-z0-9_.\-]*$")


class TenantError(ValueError):
    """A tenant name, folder or table is invalid or missing."""


def check_name(name: str) -> str:
    if not name or not _NAME.match(name) or ".." in name:
        raise TenantError(f"invalid tenant or table name: {name!r}")
    return name


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system and path object for ``path`` (any scheme)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, jpath = hadoop_fs(spark, path)
    fs.mkdirs(jpath)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if absent)."""
    fs, jpath = hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


def discard_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder of intermediate rows.  Callers pass only folders that they made themselves in this run."""
    fs, jpath = hadoop_fs(spark, path)
    fs.delete(jpath, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically enough for a marker (overwrite)."""
    fs, jpath = hadoop_fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file (a marker)."""
    fs, jpath = hadoop_fs(spark, path)
    stream = fs.open(jpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


@dataclass(frozen=True)
class Tenant:
    """A tenant folder: ``base/name``."""

    base: str
    name: str

    @classmethod
    def at(cls, path: str) -> "Tenant":
        path = path.rstrip("/")
        base, _, name = path.rpartition("/")
        return cls(base or ".", check_name(name))

    @property
    def path(self) -> str:
        return f"{self.base}/{check_name(self.name)}"

    def table_path(self, table: str) -> str:
        return f"{self.path}/{check_name(table)}"

    def exists(self, spark: SparkSession) -> bool:
        return path_exists(spark, self.path)

    def require(self, spark: SparkSession) -> "Tenant":
        if not self.exists(spark):
            raise TenantError(f"tenant {self.name!r} does not exist at {self.path}")
        return self


@dataclass(frozen=True)
class SourceTenant(Tenant):
    """A tenant whose source tables are Parquet files ``<table>.parquet``."""

    def table_path(self, table: str) -> str:
        return f"{self.path}/{check_name(table)}.parquet"

    def require_tables(self, spark: SparkSession, tables) -> "SourceTenant":
        self.require(spark)
        missing = [t for t in tables if not path_exists(spark, self.table_path(t))]
        if missing:
            raise TenantError(f"tenant {self.name!r} lacks source tables: {', '.join(missing)}")
        return self

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read one source table with its declared schema."""
        if table not in SOURCE_SCHEMAS:
            raise TenantError(f"unknown source table {table!r}")
        return spark.read.schema(SOURCE_SCHEMAS[table]).parquet(self.table_path(table))


# Code lists broadcast to every task only when they hold at most this many rows.
BROADCAST_MAX_ROWS = 100_000
# Requisition-level lookups (one narrow row per requisition) are broadcast up to
# this many requisitions; beyond it they join by shuffle.
REQUISITION_BROADCAST_MAX_ROWS = 2_000_000


class Sources:
    """Lazy accessor for the source tables of one tenant.

    ``Sources(spark, root).application`` is a DataFrame with the declared
    schema.  Reading is lazy; only columns a plan uses are scanned.
    ``small(name)`` is the same table marked for broadcast after its row
    count was checked against ``BROADCAST_MAX_ROWS``; a larger table is
    returned unmarked and joins by shuffle.
    """

    def __init__(self, spark: SparkSession, root: str, validate: tuple[str, ...] = (),
                 broadcast_max_rows: int = BROADCAST_MAX_ROWS):
        self.spark = spark
        self.tenant = SourceTenant.at(root)
        if validate:
            self.tenant.require_tables(spark, validate)
        self.broadcast_max_rows = broadcast_max_rows
        self._cache: dict[str, DataFrame] = {}
        self._small: dict[str, DataFrame] = {}
        self._counts: dict[tuple[str, int], bool] = {}

    def row_count_at_most(self, name: str, max_rows: int) -> bool:
        """Whether table ``name`` holds at most ``max_rows`` rows (counted once)."""
        key = (name, max_rows)
        if key not in self._counts:
            self._counts[key] = self.table(name).count() <= max_rows
        return self._counts[key]

    def is_small(self, name: str) -> bool:
        """Whether ``name`` holds at most ``broadcast_max_rows`` rows."""
        return self.row_count_at_most(name, self.broadcast_max_rows)

    def small(self, name: str) -> DataFrame:
        if name not in self._small:
            table = self.table(name)
            self._small[name] = F.broadcast(table) if self.is_small(name) else table
        return self._small[name]

    def small_derived(self, df: DataFrame, *tables: str, max_rows: int | None = None) -> DataFrame:
        """Broadcast ``df`` when each table it has at most one row per row of is small enough.

        ``df`` must have no more rows than any of ``tables`` (a lookup built by
        filtering and joining them, or one row per key of them), so their
        checked row counts bound its size.
        """
        limit = self.broadcast_max_rows if max_rows is None else max_rows
        return F.broadcast(df) if all(self.row_count_at_most(t, limit) for t in tables) else df

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.tenant.read(self.spark, name)
        return self._cache[name]

    def restricted(self, filters: dict) -> "Sources":
        """The same tenant with row filters applied at the scan of some tables.

        ``filters`` maps a table name to a Column predicate, typically a key
        range; plain column comparisons reach the Parquet reader as pushed
        filters, so row groups outside the range are skipped.
        """
        return self.replaced({name: self.table(name).where(condition) for name, condition in filters.items()})

    def replaced(self, tables: dict[str, DataFrame]) -> "Sources":
        """The same tenant with other rows in some tables."""
        changed = Sources(self.spark, self.tenant.path, broadcast_max_rows=self.broadcast_max_rows)
        changed._cache = {**self._cache, **tables}
        changed._small = {name: df for name, df in self._small.items() if name not in tables}
        changed._counts = {k: v for k, v in self._counts.items() if k[0] not in tables}
        return changed

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)


def sources(spark: SparkSession, root: str, *required: str) -> Sources:
    """Open a source tenant folder, checking that ``required`` tables exist."""
    return Sources(spark, root, validate=tuple(required))
