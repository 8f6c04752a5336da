"""CSV readers and writers for data exchange with other agencies; text round-trips unchanged."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if
from pyspark.sql.types import StructType

from areal.jobs import QualityCheckError, Outcome

# Use RFC 4180 quoting instead of Spark's backslash escaping, and preserve whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_sheet(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV, failing if its header or values do not match `schema`."""
    # With a custom null marker, an unquoted empty field is still null but a quoted one stays "".
    strict_options = {"enforceSchema": False, "mode": "FAILFAST", "nullValue": "\0"}
    return spark.read.csv(
        path, schema, multiLine=True, **strict_options, **_CSV_OPTIONS
    )


def write_sheet(df: DataFrame, path: str, **conditions: Column) -> Outcome:
    """Overwrite the CSV at `path` and read it back to verify it; metrics are as in `write_table`."""
    metric_exprs = [count("*").alias("rows")]
    metric_exprs += [
        count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    observation = Observation()
    df.observe(observation, *metric_exprs).write.csv(path, "overwrite", **_CSV_OPTIONS)

    written_df = read_sheet(df.sparkSession, path, df.schema)
    read_metrics = written_df.agg(*metric_exprs).first().asDict()
    if read_metrics != observation.get:
        raise QualityCheckError(
            f"wrote {observation.get} to {path} but read back {read_metrics}"
        )
    return Outcome(written_df, read_metrics)
