"""Fixtures for the text operators."""

import pytest


@pytest.fixture
def small_batches(configure):
    """Shrink Arrow batches so that even a small table is split into many blocks and shards."""
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "17"})
