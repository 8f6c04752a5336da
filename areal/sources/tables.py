"""Source table schemas and loaders. Each table is a file or directory named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from areal.functions.geometry import RINGS_TYPE
from areal.sources import files

SCHEMAS = {
    "incidents": """
        incident_id string, occurred_date string, occurred_time string, address string,
        address_secondary string, district string, neighborhood string, ward string,
        longitude double, latitude double, crime_code string, crime_description string,
        ucr_category string, is_crime string, is_unfounded string, firearm_used string,
        felony_misd string, is_supplemented string, agency string, ingested_at timestamp,
        file_year int, file_month int""",
    "incident_files": """
        file_id bigint, agency string, file_name string, landed_at timestamp, body binary""",
    "code_lists": "list_name string, code string, mapped_to string",
    "land_records": """
        handle string, siteaddr string, nbrhd string, ward string, asmtland string,
        asmttotal string, vacantland string, landarea string, zoning string, legal_desc string""",
    "parcel_shapes": f"handle string, rings {RINGS_TYPE}",
    "neighborhoods": f"""
        nhd_num string, nhd_name string, land_use string, spellings array<string>, rings {RINGS_TYPE}""",
    "tracts": f"geoid string, countyfp string, rings {RINGS_TYPE}",
    "flood_zones": f"fld_ar_id string, fld_zone string, sfha_tf string, rings {RINGS_TYPE}",
    "neighborhood_sheet": """
        nhd_name string, income double, housing_cost_burden_ratio double, flood_zone_pct double""",
    "census_files": "file_id bigint, fetched_at timestamp, body string",
    "weather_pages": """
        page_id bigint, site string, station_role string, page_offset int, fetched_at timestamp,
        body string""",
    "transit_files": """
        file_id bigint, agency string, fetched_at timestamp, member_name string, body string""",
    "transit_archives": "archive_id bigint, agency string, fetched_at timestamp, body binary",
}


def source_path(data_dir: str, table: str) -> str:
    """Return the path of `table` in `data_dir`."""
    return f"{data_dir}/{table}.parquet"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load a source table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(source_path(data_dir, table))


def load_with_stored_schema(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    """Load a source table with its stored schema; `load` would fill missing columns with nulls."""
    return spark.read.parquet(source_path(data_dir, table))


def load_if_present(spark: SparkSession, data_dir: str, table: str) -> DataFrame | None:
    """Load an optional source table, or return None if it does not exist."""
    exists = files.exists(spark, source_path(data_dir, table))
    return load(spark, data_dir, table) if exists else None


def load_repartitioned(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load a table of compute-heavy rows (whole files, shapes), repartitioning it if needed."""
    return spread(load(spark, data_dir, table))


def spread(df: DataFrame) -> DataFrame:
    """Repartition a plain scan across all cores if it has too few partitions to use them."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 2 * df.rdd.getNumPartitions() <= cores else df


def load_stream(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Load a source table as a stream of incoming Parquet files."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # Streaming reads require a directory or glob; the braces turn a single file path into a glob.
    return reader.parquet(source_path(data_dir, f"{{{table}}}"))
