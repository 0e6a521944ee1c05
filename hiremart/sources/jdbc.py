"""Reading a tenant's source tables from the operational database over JDBC.

Each table is read in parallel key ranges: Spark splits
[lower, upper] of a numeric key column into ``num_partitions`` ranges and
runs one query per range, so no single connection streams the whole table.
The bounds come from one ``min``/``max`` query pushed to the database.
Every connection first sets the tenant's schema (``sessionInitStatement``),
and schema and table names are validated and quoted, never pasted raw.
Filters and column selections on the result are pushed into the queries.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from hiremart.sources.schemas import SOURCE_SCHEMAS

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")

# Numeric key used to split each source table into ranges.
PARTITION_KEYS = {
    "application": "app_id", "evaluation": "eval_id", "opening": "opening_id",
    "req_positions": "pos_no", "employee": "employee_id", "open_state_hist": "opening_id",
    "application_state_history": "app_id", "application_exit": "application_id",
    "applicant_attributes": "applicant_id",
}


def quote_identifier(name: str) -> str:
    if not _IDENT.match(name or ""):
        raise ValueError(f"invalid SQL identifier: {name!r}")
    return f'"{name}"'


def search_path_statement(schema: str) -> str:
    return f"SET search_path TO {quote_identifier(schema)}"


def key_bounds(spark: SparkSession, url: str, schema: str, table: str, key: str,
               properties: dict[str, str]) -> tuple[int | None, int | None]:
    """(min, max) of ``key`` computed by the database."""
    query = (f"(SELECT min({quote_identifier(key)}) AS lo, max({quote_identifier(key)}) AS hi "
             f"FROM {quote_identifier(schema)}.{quote_identifier(table)}) bounds")
    row = spark.read.format("jdbc").options(url=url, dbtable=query, **properties).load().first()
    return (row["lo"], row["hi"]) if row else (None, None)


def read_table(spark: SparkSession, url: str, schema: str, table: str, properties: dict[str, str],
               num_partitions: int = 16, key: str | None = None) -> DataFrame:
    """One source table of tenant ``schema`` with its declared columns, read in key ranges."""
    columns = ", ".join(quote_identifier(f.name) for f in SOURCE_SCHEMAS[table].fields)
    options = dict(properties)
    # Zone-less database timestamps are read as TIMESTAMP_NTZ, never shifted
    # through the session time zone.
    options.update(url=url, sessionInitStatement=search_path_statement(schema), preferTimestampNTZ="true",
                   dbtable=f"(SELECT {columns} FROM {quote_identifier(schema)}.{quote_identifier(table)}) t")
    key = key or PARTITION_KEYS.get(table)
    if key:
        lo, hi = key_bounds(spark, url, schema, table, key, properties)
        if lo is not None and hi is not None and hi > lo:
            options.update(partitionColumn=key, lowerBound=str(lo), upperBound=str(hi),
                           numPartitions=str(num_partitions))
    df = spark.read.format("jdbc").options(**options).load()
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in SOURCE_SCHEMAS[table].fields])


def land_tenant(spark: SparkSession, url: str, schema: str, properties: dict[str, str], target_root: str,
                tables=tuple(SOURCE_SCHEMAS), num_partitions: int = 16) -> str:
    """Copy a tenant's source tables into ``<target_root>/<table>.parquet`` for the batch jobs."""
    for table in tables:
        read_table(spark, url, schema, table, properties, num_partitions) \
            .write.mode("errorifexists").parquet(f"{target_root.rstrip('/')}/{table}.parquet")
    return target_root
