"""The Spark session of the corpus tests."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def table(spark):
    """Builds a small DataFrame from rows and a schema."""
    return lambda rows, schema: spark.createDataFrame(rows, schema)
