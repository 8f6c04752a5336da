"""Read, query and write a directory of source tables without Spark."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from areal.functions.geometry import RINGS_TYPE
from areal.sources.tables import SCHEMAS, source_path
from areal.statements import build_statement

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    RINGS_TYPE: pa.list_(
        pa.list_(pa.struct([("x", pa.float64()), ("y", pa.float64())]))
    ),
}


class Tables:
    def __init__(self, path):
        self.path = str(path)
        self._duckdb = duckdb.connect()
        for name in SCHEMAS:
            self._duckdb.read_parquet(source_path(self.path, name)).create_view(name)

    def rows(self, table):
        return pq.read_table(source_path(self.path, table)).to_pylist()

    def stated(self, name):
        """Run the library's named SQL statement in DuckDB and return the rows as dicts."""
        return self._duckdb.sql(build_statement(name)).to_arrow_table().to_pylist()


def write_rows(path, table, rows):
    """Write dicts to a Parquet file with the schema of `table`. Missing keys become null."""
    fields = (field.split() for field in " ".join(SCHEMAS[table].split()).split(", "))
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in fields])
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(data_dir, rows_by_table):
    """Write all source tables to `data_dir`. Tables missing from `rows_by_table` are empty."""
    for table in SCHEMAS:
        write_rows(source_path(data_dir, table), table, rows_by_table.get(table, []))
    return Tables(data_dir)
