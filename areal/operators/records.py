"""Parsing of whole-file CSV text into one row per record."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, inline, lit, posexplode

from areal.functions import csv_text
from areal.functions.columns import evaluate_once
from areal.operators.lookup import repartition_for_compute

_RECORDS_PER_CHUNK = 5000


def has_oversized_files(spark: SparkSession, record_count_col: str) -> Column:
    """Return an aggregate expression for whether any file is large enough to split across tasks.

    A file qualifies if its record count exceeds both the per-core average and the chunk size.
    """
    records_per_core = F.sum(record_count_col) / spark.sparkContext.defaultParallelism
    return F.max(record_count_col) > greatest(records_per_core, lit(_RECORDS_PER_CHUNK))


def explode_records(files_df: DataFrame, spread_by: Sequence[str] = ()) -> DataFrame:
    """Explode well-formed CSV `text` into one row per data record, with `position` and `fields`.

    Splitting a file into records is cheap, but parsing their fields is expensive. If `spread_by`
    lists the columns that uniquely identify a file, records are repartitioned in chunks between the
    two steps, so that a very large file is parsed by many tasks instead of one.
    """
    passthrough_cols = [name for name in files_df.columns if name != "text"]
    chunks_df = files_df.select(
        *passthrough_cols,
        evaluate_once(start=lit(0), records=csv_text.extract_data_records("text")),
    )
    if spread_by:
        chunks_expr = expr(
            f"""
            transform(sequence(0, size(records), {_RECORDS_PER_CHUNK}), first -> named_struct(
                'start', first, 'records', slice(records, first + 1, {_RECORDS_PER_CHUNK})))"""
        )
        chunks_df = repartition_for_compute(
            chunks_df.select(*passthrough_cols, inline(chunks_expr)),
            *spread_by,
            "start",
        )
    return chunks_df.select(*passthrough_cols, "start", posexplode("records")).select(
        *passthrough_cols,
        (col("start") + col("pos")).alias("position"),
        evaluate_once(fields=csv_text.fields("col")),
    )
