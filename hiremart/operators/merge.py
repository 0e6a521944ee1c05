"""Merging several keyed extracts column by column.

A mart may be assembled from several extracts that share an anchor column.
Per column, the last extract that has both the key and the column wins,
even when its value is NULL; an extract lacking the column leaves earlier
values alone.  That is not ``coalesce``: a later NULL overrides.

All extracts are unioned with their position and reduced in one ``groupBy``
on the anchor, taking per column the value of the latest extract that
carries it (``max_by`` keeps NULL values).  One shuffle, map-side combined,
whatever the number of extracts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremart.operators.dedupe import dedupe_by_anchor

_POS = "__extract"


def merge_extracts(anchor: str, extracts: Sequence[DataFrame]) -> DataFrame:
    """Full merge of ``extracts`` on ``anchor``; NULL anchors are dropped.

    Each extract is first reduced to one row per anchor (its greatest row).
    Output columns: the anchor, then every other column in order of first
    appearance.
    """
    if not extracts:
        raise ValueError("merge_extracts needs at least one extract")
    columns: list[str] = []
    types: dict[str, object] = {}
    for extract in extracts:
        for field in extract.schema.fields:
            if field.name != anchor and field.name not in types:
                columns.append(field.name)
                types[field.name] = field.dataType
    tagged = []
    for position, extract in enumerate(extracts):
        one = dedupe_by_anchor(extract, anchor)
        present = set(one.columns)
        cols = [F.col(anchor), F.lit(position).alias(_POS)]
        for name in columns:
            value = F.col(name) if name in present else F.lit(None).cast(types[name])
            cols.append(F.struct(F.lit(name in present).alias("has"), value.alias("v")).alias(name))
        tagged.append(one.select(*cols))
    unioned = tagged[0]
    for more in tagged[1:]:
        unioned = unioned.unionByName(more)
    # Order by (has the column, extract position): the latest carrier wins.
    aggs = [F.max_by(F.col(f"{name}.v"), F.struct(F.col(f"{name}.has"), F.col(_POS))).alias(name)
            for name in columns]
    return unioned.groupBy(anchor).agg(*aggs)
