"""Fixtures for the corpus operators."""

import pytest

from wavebook.operators import scaling
from wavebook.session import default_settings


@pytest.fixture
def tiny_batches(spark):
    """Use a small Arrow batch size so that groups span batch boundaries."""
    with default_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        yield


@pytest.fixture(params=[scaling.MAX_BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"])
def either_join(monkeypatch, request):
    """Run once with the default broadcast threshold and once with size-based broadcasts off."""
    monkeypatch.setattr(scaling, "MAX_BROADCAST_BYTES", request.param)
