"""Every version of a keyed row with its period of validity.

An upsert overwrites what a table said before.  A history table keeps it: one
row per version, with ``valid_from`` and ``valid_to``, the latter NULL for the
latest version of a key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiremart.sinks.versioned import VersionedTable, rewrite

PERIOD_SCHEMA = "valid_from date, valid_to date"


def record_period(history: VersionedTable, rows: DataFrame, key: str, day: dt.date) -> int | None:
    """Take the stored ``rows``, as they read on ``day``, into ``history``; returns its new version, or None.

    A row that is new, or differs from its latest version in any column, starts
    a version on ``day`` and ends the one before.  NULL equals NULL and text
    compares exactly.  Keys missing from ``rows`` keep their latest version open.
    Recording unchanged rows again writes nothing.  A second recording of one
    day replaces the versions that the first one started.  Days before the last
    recorded change are refused when they bring changes.
    """
    names = [c for c in rows.columns if c != key]
    start = F.lit(day)
    if not history.exists():
        return history.publish(_opened(rows, start), key=key)
    latest = history.read().where(F.col("valid_to").isNull()).select(key, F.struct(*names).alias("before"))
    # Not equal also where there is no version yet.
    changed = (rows.select(key, F.struct(*names).alias("after")).join(latest, key, "left")
               .where(~F.col("after").eqNullSafe(F.col("before"))).select(key, "after.*"))
    if changed.isEmpty():
        return None
    last = history.read().agg(F.max("valid_from")).first()[0]
    if last is not None and day < last:
        raise ValueError(f"changes of {day} can't follow those of {last}")

    def change(kept: DataFrame) -> DataFrame:
        marked = kept.join(changed.select(key, F.lit(True).alias("ends")), key, "left")
        ends = F.coalesce("ends", F.lit(False)) & F.col("valid_to").isNull()
        ended = (marked.where(~(ends & (F.col("valid_from") == start)))
                 .withColumn("valid_to", F.when(ends, start).otherwise(F.col("valid_to"))))
        return ended.select(*kept.columns).unionByName(_opened(changed, start).select(*kept.columns))

    return rewrite(history, changed, key, change)


def _opened(rows: DataFrame, day: Column) -> DataFrame:
    return rows.withColumns({"valid_from": day, "valid_to": F.lit(None).cast("date")})
