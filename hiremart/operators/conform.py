"""Column contracts: declared names, types and defaults of a mart.

A contract is the ordered list of a mart's columns, each with a type tag
(int, str, float, boolean, date) and a default.  Conforming a DataFrame
selects exactly the declared columns in order, replaces NULL (or a missing
column) with the default, then coerces to the declared type.  Filling comes
before coercion, so text that fails to parse as a date ends up NULL rather
than taking the default.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremart.functions.coerce import SPARK_TYPES, TYPE_TAGS, coerce
from hiremart.operators.dedupe import dedupe_by_anchor
from hiremart.operators.merge import merge_extracts


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    tag: str
    default: object = None

    def __post_init__(self):
        if self.tag not in TYPE_TAGS:
            raise ValueError(f"column {self.name}: unknown type tag {self.tag!r}")


@dataclass(frozen=True)
class Contract:
    """Ordered column specs plus the anchor (merge and upsert key)."""

    anchor: str
    columns: tuple[ColumnSpec, ...]

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def ddl(self) -> str:
        kinds = {"int": "BIGINT", "str": "STRING", "float": "DOUBLE", "boolean": "BOOLEAN",
                 "date": "DATE"}
        return ", ".join(f"{c.name} {kinds[c.tag]}" for c in self.columns)


def contract(anchor: str, *specs: tuple) -> Contract:
    return Contract(anchor, tuple(ColumnSpec(*s) for s in specs))


def conform(df: DataFrame, spec: Contract) -> DataFrame:
    """Exactly the contract's columns, in order: NULL and absent ones take their default, others are coerced.

    Empty text, 0 and false are values, not gaps.  The default plays no part
    in how a value is read: text that is no valid date or boolean ends up NULL.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    columns = []
    for column in spec.columns:
        default = F.lit(column.default).cast(SPARK_TYPES[column.tag])
        if column.name in types:
            value = F.col(column.name)
            filled = F.when(value.isNull(), default).otherwise(coerce(value, column.tag, types[column.name]))
        else:
            filled = default
        columns.append(filled.alias(column.name))
    return df.select(*columns)


def conform_records(spec: Contract, extracts: Sequence[DataFrame]) -> DataFrame:
    """Merge extracts on the anchor, then fill and coerce (the full pipeline)."""
    merged = dedupe_by_anchor(extracts[0], spec.anchor) if len(extracts) == 1 \
        else merge_extracts(spec.anchor, extracts)
    return conform(merged, spec)
