"""Stored intermediate tables."""

from __future__ import annotations

import time

from hiremart.llm.tables import small, written


def test_a_stored_table_leaves_no_shuffle_files(spark):
    blocks = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    shuffled = lambda: {str(f) for f in blocks.getAllFiles().mkString("\n").split("\n") if "shuffle_" in f}
    before = shuffled()
    stored = written(spark.range(1000).repartition("id"), "rows")
    for _ in range(50):
        if shuffled() <= before:
            break
        time.sleep(0.2)
    assert shuffled() <= before
    assert stored.count() == 1000


def test_many_rows_are_not_broadcast_however_well_packed(spark):
    hinted = lambda rows: "Hint" in small(written(spark.range(rows), "rows"))._jdf.queryExecution().logical().toString()
    assert hinted(1000) and not hinted(600_000)
