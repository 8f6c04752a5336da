"""Data quality checks on source tables: null rates, duplicate keys and lookup consistency."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    count_distinct,
    count_if,
    lit,
)

from areal.functions.columns import ColumnOrName, as_column
from areal.functions.text import ascii_lower, clean_text, trimmed
from areal.jobs import Outcome
from areal.operators.lookup import join_lookup
from areal.operators.profiling import labelled, compute_null_rates, find_duplicate_keys
from areal.plans.geography.neighborhoods import is_residential, spellings
from areal.plans.incidents.rules import COLUMNS, COORDINATE_COLUMNS, get_code_list
from areal.plans.parcels.ingest import load_records_and_centroids
from areal.plans.transit.feeds import STOPS, load_current
from areal.sources.tables import load


def audit_lookups(
    neighborhoods: DataFrame, sheet: DataFrame, code_lists: DataFrame
) -> Outcome:
    """Audit the manually maintained lookups, returning one row per `finding` and `subject`."""

    def count_by(df: DataFrame, subject: ColumnOrName, count_expr: Column) -> DataFrame:
        return df.groupBy(as_column(subject).alias("subject")).agg(
            count_expr.alias("entry_count")
        )

    def find_unmatched_names(df: DataFrame, other: DataFrame) -> DataFrame:
        return df.join(other, "nhd_name", "anti").select(
            col("nhd_name").alias("subject"), lit(1).cast("long").alias("entry_count")
        )

    has_multiple_entries = col("entry_count") > 1
    spelling_counts = count_by(spellings(neighborhoods), "spelling", count("*"))
    name_in_spellings = array_contains("spellings", col("nhd_name")).eqNullSafe(True)
    unlisted_names = neighborhoods.filter(~name_in_spellings).select(
        col("nhd_name").alias("subject")
    )
    normalized_name_counts = count_by(
        neighborhoods, ascii_lower(trimmed("nhd_name")), count("*")
    )
    offense_mapping_counts = count_by(
        get_code_list(code_lists, "offense"),
        ascii_lower(trimmed("code")),
        count_distinct("mapped_to"),
    )
    findings = {
        "similar_names": normalized_name_counts.filter(has_multiple_entries),
        "ambiguous_spelling": spelling_counts.filter(has_multiple_entries),
        "spelling_is_name": spelling_counts.join(unlisted_names, "subject"),
        "not_in_sheet": find_unmatched_names(
            neighborhoods.filter(is_residential()), sheet
        ),
        "stale_sheet_name": find_unmatched_names(sheet, neighborhoods),
        "offense_conflict": offense_mapping_counts.filter(has_multiple_entries),
    }
    land_use_counts = neighborhoods.agg(
        count_if(is_residential()).alias("residential"),
        count_if(~is_residential()).alias("other"),
    )
    return Outcome(
        labelled("finding", findings), land_use_counts.first().asDict()
    ).report("lookup audit")


def lookup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report conflicts and gaps in the neighborhood list, spellings, sheet and offense codes."""
    table_names = ("neighborhoods", "neighborhood_sheet", "code_lists")
    return audit_lookups(*(load(spark, data_dir, name) for name in table_names)).table


def raw_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null rate of each column in the incident, parcel and stop tables."""
    records, centroids = load_records_and_centroids(spark, data_dir)
    # The snapshot has one row per shape. Weight each record by its shape count to avoid fan-out.
    shape_stats = centroids.groupBy("parcel_id").agg(
        count("*").alias("copies"),
        *(F.max(name).alias(name) for name in COORDINATE_COLUMNS)
    )
    parcels = join_lookup(records, shape_stats, "parcel_id").fillna({"copies": 1})
    profiles = {
        "incidents": compute_null_rates(load(spark, data_dir, "incidents"), COLUMNS),
        "parcels": compute_null_rates(
            parcels, [*records.columns, *COORDINATE_COLUMNS], "copies"
        ),
        "stops": compute_null_rates(
            load_current(spark, data_dir, STOPS), STOPS.required
        ),
    }
    return labelled("dataset", profiles)


def repeated_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate incident and parcel IDs, distinguishing exact duplicates from conflicts."""
    keys = {
        "incidents": col("incident_id"),
        "land_records": clean_text("handle"),
        "parcel_shapes": clean_text("handle"),
    }
    duplicates = {
        name: find_duplicate_keys(load(spark, data_dir, name), key)
        for name, key in keys.items()
    }
    return labelled("table_name", duplicates)
