"""Coercion of exported values to a mart's declared column types.

Marts declare each column as int, str, float, boolean or date.  Exports and
hand-made extracts often carry those values as text; these expressions turn
them into typed columns without Python code:

* boolean: text equal to true or false in any case; anything else is NULL.
* date: year-month-day text, zero-padded or not, and nothing else; an
  impossible calendar date (2024-02-30) or trailing time is NULL.
* int: whole numbers; fractions truncate toward zero; text that is not a
  whole number fails the job rather than loading a wrong value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DataType, DateType, DoubleType,
                               IntegralType, LongType, StringType, TimestampNTZType,
                               TimestampType)

_DATE_TEXT = r"^[0-9]{1,4}-[0-9]{1,2}-[0-9]{1,2}$"

TYPE_TAGS = ("int", "str", "float", "boolean", "date")


def coerce_boolean(value: Column, source_type: DataType | None = None) -> Column:
    """True/false from any-case text; booleans pass through; else NULL."""
    if isinstance(source_type, BooleanType):
        return value
    text = F.lower(value.cast("string"))
    return F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))


def coerce_date(value: Column, source_type: DataType | None = None) -> Column:
    """A date from year-month-day text, padded or not; invalid text is NULL."""
    if isinstance(source_type, DateType):
        return value
    if isinstance(source_type, (TimestampType, TimestampNTZType)):
        return F.to_date(value)
    text = value.cast("string")
    return F.when(text.rlike(_DATE_TEXT), F.try_to_date(text, "y-M-d"))


def coerce_int(value: Column, source_type: DataType | None = None) -> Column:
    """A long; fractional numbers truncate, non-numeric text raises."""
    if isinstance(source_type, IntegralType):
        return value.cast("long")
    if isinstance(source_type, StringType):
        text = F.trim(value)
        return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.cast("long")).otherwise(
            F.when(value.isNotNull(),
                   F.raise_error(F.concat(F.lit("not a whole number: "), value))).cast("long"))
    return value.cast("long")


def coerce_float(value: Column, source_type: DataType | None = None) -> Column:
    if isinstance(source_type, DoubleType):
        return value
    return value.cast("double")


def coerce_str(value: Column, source_type: DataType | None = None) -> Column:
    if isinstance(source_type, StringType):
        return value
    return value.cast("string")


COERCERS = {
    "int": coerce_int,
    "str": coerce_str,
    "float": coerce_float,
    "boolean": coerce_boolean,
    "date": coerce_date,
}

SPARK_TYPES: dict[str, DataType] = {
    "int": LongType(),
    "str": StringType(),
    "float": DoubleType(),
    "boolean": BooleanType(),
    "date": DateType(),
}


def coerce(value: Column, tag: str, source_type: DataType | None = None) -> Column:
    """Coerce ``value`` to the type named by ``tag``; unknown tags raise."""
    if tag not in COERCERS:
        raise ValueError(f"unknown type tag {tag!r}; expected one of {TYPE_TAGS}")
    return COERCERS[tag](value, source_type).cast(SPARK_TYPES[tag])
