from functools import partial

import pytest

from areal.sources import storage
from areal.sources.tables import load


@pytest.fixture(autouse=True)
def several_shards(monkeypatch):
    """Write tables with multiple shards, as on a cluster."""
    monkeypatch.setattr(storage, "_CORES_PER_SHARD", 1)


@pytest.fixture
def source(spark, awkward_data):
    """Return a function that loads a table from the synthetic edge-case dataset by name."""
    return partial(load, spark, awkward_data.path)
