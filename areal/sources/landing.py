"""Readers that load landing directories into the file tables used by the ingest jobs.

Each reader also supports streaming. A file's modification time is used as its arrival time,
and its ID is a hash of its path and that time. A zero-byte file yields a row with an empty body,
except in streaming mode, where Spark skips it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    input_file_name,
    isnull,
    lit,
    nullif,
    regexp_extract,
    split_part,
    substring_index,
    timestamp_millis,
    try_to_timestamp,
    when,
    xxhash64,
)

from areal.sources.archives import extract_text_members
from areal.sources.files import get_file_status

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_landed_files(
    spark: SparkSession, folder: str, stream: bool = False
) -> DataFrame:
    """Read `folder` recursively as `file_id`, `path`, `landed_at`, `length` and binary `body`."""
    reader = spark.readStream if stream else spark.read
    files = reader.load(
        folder, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True
    )
    return (files if stream else _with_empty_files(files)).select(
        xxhash64("path", "modificationTime").alias("file_id"),
        "path",
        col("modificationTime").alias("landed_at"),
        "length",
        col("content").alias("body"),
    )


def _with_empty_files(files: DataFrame) -> DataFrame:
    """Add rows for zero-byte files, which Spark lists but does not read."""
    spark = files.sparkSession
    listed_df = spark.createDataFrame(zip(files.inputFiles()), "uri string")
    skipped_files = listed_df.subtract(
        files.select(input_file_name())
    ).toLocalIterator()
    if not (statuses := [get_file_status(spark, row.uri) for row in skipped_files]):
        return files
    empty_files = spark.createDataFrame(statuses, "path string, modified bigint")
    return files.union(
        empty_files.select("path", timestamp_millis("modified"), lit(0), lit(b""))
    )


def _path_part(from_end: int) -> Column:
    return split_part("path", lit("/"), lit(-from_end))


def incident_files(spark: SparkSession, folder: str, stream: bool = False) -> DataFrame:
    """Monthly police files, landed as `<agency>/January2024.csv` at any depth."""
    return read_landed_files(spark, folder, stream).select(
        "file_id",
        _path_part(2).alias("agency"),
        _path_part(1).alias("file_name"),
        "landed_at",
        "body",
    )


def census_files(spark: SparkSession, folder: str, stream: bool = False) -> DataFrame:
    """Read saved census API responses, regardless of file name."""
    return read_landed_files(spark, folder, stream).select(
        "file_id", col("landed_at").alias("fetched_at"), col("body").cast("string")
    )


def weather_pages(spark: SparkSession, folder: str, stream: bool = False) -> DataFrame:
    """Read saved weather response pages, landed as `<site>/<station role>/<page offset>.json`."""
    return read_landed_files(spark, folder, stream).select(
        col("file_id").alias("page_id"),
        _path_part(3).alias("site"),
        _path_part(2).alias("station_role"),
        substring_index(_path_part(1), ".", 1).try_cast("int").alias("page_offset"),
        col("landed_at").alias("fetched_at"),
        col("body").cast("string"),
    )


def transit_files(spark: SparkSession, folder: str, stream: bool = False) -> DataFrame:
    """Unpacked schedule feeds, landed as `<agency>/20250106T090000Z/stops.txt`.

    The folder gives the time of the delivery, since its members are not written at one instant.
    A file outside such a folder is a delivery of its own, which is then seen to fail.
    """
    return read_landed_files(spark, folder, stream).select(
        "file_id",
        _path_part(3).alias("agency"),
        coalesce(_parse_delivery_time(_path_part(2)), "landed_at").alias("fetched_at"),
        _path_part(1).alias("member_name"),
        col("body").cast("string"),
    )


def zipped_feeds(spark: SparkSession, folder: str, stream: bool = False) -> DataFrame:
    """Whole feeds, landed as `<agency>/20250106T090000Z.zip`; others date from their landing."""
    return _to_feed_archives(read_landed_files(spark, folder, stream)).drop(
        "path", "is_misnamed"
    )


def transit_archives(
    spark: SparkSession, folder: str, stream: bool = False
) -> DataFrame:
    """Extract the members of `zipped_feeds`, each with its archive `path` and `fault`, if any.

    An unreadable member has no body, and a corrupt archive yields one such member, so that the
    delivery is reported as failed. A `misnamed` archive is flagged but otherwise read normally.
    """
    members = extract_text_members(
        _to_feed_archives(read_landed_files(spark, folder, stream))
    )
    basename = coalesce(substring_index("member_name", "/", -1), lit("unreadable"))
    fault = coalesce(nullif("status", lit("ok")), when(col("is_misnamed"), "misnamed"))
    return members.select(
        xxhash64("archive_id", "member_name").alias("file_id"),
        "agency",
        "fetched_at",
        basename.alias("member_name"),
        "body",
        "path",
        fault.alias("fault"),
    )


def _parse_delivery_time(name: Column) -> Column:
    timestamp_str = regexp_extract(
        name, r"\A(\d{8}T\d{6}(Z|[+-]\d\d(\d\d)?))(\.zip)?\z", 1
    )
    return try_to_timestamp(timestamp_str, lit("yyyyMMdd'T'HHmmssX"))


def _to_feed_archives(files: DataFrame) -> DataFrame:
    delivery_time = _parse_delivery_time(_path_part(1))
    return files.select(
        col("file_id").alias("archive_id"),
        _path_part(2).alias("agency"),
        coalesce(delivery_time, "landed_at").alias("fetched_at"),
        "body",
        "path",
        isnull(delivery_time).alias("is_misnamed"),
    )
