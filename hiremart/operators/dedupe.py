"""Keeping one whole row per key, deterministically.

Joins to child tables that may repeat (exits, attribute rows, transitions)
fan a key out into several rows.  ``keep_greatest`` collapses them to the
single greatest row, comparing the chosen columns left to right, each
descending with NULL lowest, and the rest of the row as a tie-break, so the
kept values always come from one source row and never mix.

It is an aggregate of a struct, not a window: Spark combines rows map-side
before the shuffle, so a key holding a third of all rows costs one partial
aggregate per task instead of one giant sorted partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BEST = "__best"


def keep_greatest(df: DataFrame, keys: Sequence[str], order: Sequence[str] | None = None,
                  count_as: str | None = None) -> DataFrame:
    """One row per ``keys``: the greatest row by ``order`` (default: all other columns).

    ``count_as`` adds the number of input rows of each key, repeats included.
    Output columns keep the input order.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    order = list(order) if order is not None else others
    ranked = order + [c for c in others if c not in order]
    aggs = [F.max(F.struct(*[F.col(c) for c in ranked])).alias(_BEST)]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"{_BEST}.{c}").alias(c) for c in others]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)


def dedupe_by_anchor(df: DataFrame, anchor: str, order: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a NULL anchor (0 is a valid key) and keep one row per anchor."""
    return keep_greatest(df.where(F.col(anchor).isNotNull()), [anchor], order)
