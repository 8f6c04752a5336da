"""Deterministic train/test splitting."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when, xxhash64

from areal.functions.columns import ColumnOrName


def train_test_split(
    key: ColumnOrName, train_percent: int = 80, seed: int = 42
) -> Column:
    """Assign `train` or `test` by hashing the key, so assignments stay stable as data grows."""
    # Apply the modulo first to avoid overflow on the smallest and largest hash values.
    bucket = (F.abs(xxhash64(key) % 100) + seed % 100) % 100
    return when(bucket < train_percent, "train").otherwise("test")
