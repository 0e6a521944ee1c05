"""Keyed upsert of a mart into a table of the destination database.

Rows are bulk-written by the executors into a staging table (JDBC batch
inserts, one connection per partition, bounded by ``num_partitions``); one
set-based statement then merges the staging table into the mart and the
staging table is dropped.  New keys are inserted, existing keys have every
non-key column overwritten (NULLs included), and nothing is deleted, so a
rerun with the same rows leaves the table unchanged.  The merge runs in the
database as one statement, so readers never see a half-applied batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from hiremart.session import new_run_dir
from hiremart.sources.jdbc import quote_identifier


def merge_statement(schema: str, table: str, staging: str, columns: list[str], key: str,
                    dialect: str = "postgresql") -> str:
    """The SQL that merges ``staging`` into ``table`` by ``key``."""
    target = f"{quote_identifier(schema)}.{quote_identifier(table)}"
    source = f"{quote_identifier(schema)}.{quote_identifier(staging)}"
    cols = [quote_identifier(c) for c in columns]
    k = quote_identifier(key)
    others = [c for c in cols if c != k]
    if dialect == "postgresql":
        updates = ", ".join(f"{c} = EXCLUDED.{c}" for c in others)
        return (f"INSERT INTO {target} ({', '.join(cols)}) SELECT {', '.join(cols)} FROM {source} "
                f"ON CONFLICT ({k}) DO UPDATE SET {updates}")
    updates = ", ".join(f"{c} = s.{c}" for c in others)
    return (f"MERGE INTO {target} t USING {source} s ON (t.{k} = s.{k}) "
            f"WHEN MATCHED THEN UPDATE SET {updates} "
            f"WHEN NOT MATCHED THEN INSERT ({', '.join(cols)}) VALUES ({', '.join('s.' + c for c in cols)})")


def _execute(df: DataFrame, url: str, properties: dict[str, str], statements: list[str]) -> None:
    jvm = df.sparkSession.sparkContext._jvm
    props = jvm.java.util.Properties()
    for name, value in properties.items():
        if name not in ("driver",):
            props.setProperty(name, value)
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    connection = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        connection.setAutoCommit(False)
        statement = connection.createStatement()
        for sql in statements:
            statement.execute(sql)
        connection.commit()
        statement.close()
    finally:
        connection.close()


def upsert_jdbc(df: DataFrame, url: str, schema: str, table: str, key: str, properties: dict[str, str],
                dialect: str = "postgresql", num_partitions: int = 8, batch_size: int = 5000) -> str:
    """Stage ``df`` and merge it into ``schema.table`` by ``key``; returns the staging name.

    The rows are stored in the shared folder first, so that only the transfer
    runs in ``num_partitions`` tasks and not the computation of the rows.
    """
    staging = f"{table}_staging_{uuid.uuid4().hex[:10]}"
    path = new_run_dir(df.sparkSession, staging)
    df.write.parquet(path)
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    (stored.coalesce(num_partitions).write.format("jdbc")
     .options(url=url, dbtable=f"{quote_identifier(schema)}.{quote_identifier(staging)}",
              batchsize=str(batch_size), **properties)
     .mode("errorifexists").save())
    merge = merge_statement(schema, table, staging, df.columns, key, dialect)
    drop = f"DROP TABLE {quote_identifier(schema)}.{quote_identifier(staging)}"
    _execute(df, url, properties, [merge, drop])
    return staging
