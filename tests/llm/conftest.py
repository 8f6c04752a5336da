import os
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "name",
    "shard",
    "bucket",
    "score",
    "part",
    "position",
    "host",
    "ids",
    "count",
)


@dataclass(frozen=True)
class Corpus:
    path: str

    def rows(self, table, *columns):
        arrow_table = pq.read_table(
            f"{self.path}/{table}.parquet", columns=list(columns)
        )
        return [tuple(row.values()) for row in arrow_table.to_pylist()]

    @property
    def docs(self):
        return self.rows("documents", "doc_id", "text")


@pytest.fixture(scope="session")
def corpus():
    return Corpus(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_corpus():
    return Corpus(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory for (id, text) DataFrames with extra columns to expose name collisions."""

    def make_df(rows, key="doc_id", text="text"):
        columns = {
            key: pa.array([row[0] for row in rows], pa.int64()),
            text: pa.array([row[1] for row in rows], pa.string()),
        }
        df = spark.createDataFrame(pa.table(columns))
        return df.withColumns({name: lit("clash") for name in CONFLICTING_COLUMNS})

    return make_df


@pytest.fixture(scope="session")
def odd_docs():
    """Null, blank, non-ASCII and very long texts, duplicate rows, and null or duplicate IDs."""
    long_text = " ".join(f"w{n * n % 9973}" for n in range(30_000))
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c"),
        (903, "Ünï cödé İ ΟΔΟΣ 漢字 😀 é \x00 ▁ <s> <|endoftext|> it's"),
        (904, long_text),
        (905, "x" * 20_000),
        (906, "a row that comes twice"),
        (906, "a row that comes twice"),
        (907, "one id with"),
        (907, "two different texts"),
        (None, "a row without an id"),
        (None, None),
        (-(2**63), "the least id"),
        (2**63 - 1, "the greatest id"),
    ]
