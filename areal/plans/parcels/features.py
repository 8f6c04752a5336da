"""Vacancy and assessment metrics per neighborhood."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from areal.functions.exact import rounded_mean, rounded_ratio, rounded_sum
from areal.functions.text import clean_text, cleaned_code, is_yes
from areal.jobs import Outcome
from areal.plans.geography.neighborhoods import residential
from areal.plans.parcels.ingest import clean_records
from areal.sources.scratch import scratch_path
from areal.sources.storage import write_table
from areal.sources.tables import load


def build_neighborhood_lookup(neighborhoods: DataFrame) -> DataFrame:
    """Return residential neighborhood IDs and names, keyed by land record `neighborhood` code."""
    return residential(neighborhoods).select(
        col("nhd_num").alias("neighborhood"), "neighborhood_id", "neighborhood_name"
    )


def positive_or_null(column: str) -> Column:
    """Return the value if it is positive, otherwise null. Exempt parcels are assessed at zero."""
    return when(col(column) > 0, col(column))


def compute_vacancy_metrics(parcels: DataFrame, neighborhoods: DataFrame) -> DataFrame:
    """Compute counts, vacancy rate and assessments per residential neighborhood with parcels."""
    total = count("*")
    vacant = count_if(is_yes("is_vacant"))
    metrics = parcels.groupBy("neighborhood").agg(
        total.alias("total_parcels"),
        vacant.alias("vacant_parcels"),
        (total - vacant).alias("occupied_parcels"),
        rounded_ratio(vacant, total, 4).alias("vacancy_rate"),
        rounded_mean(positive_or_null("assessed_value"), 2).alias("avg_assessed_value"),
        rounded_mean(positive_or_null("appraised_value"), 2).alias(
            "avg_appraised_value"
        ),
        rounded_sum("assessed_value", 2).alias("total_assessed_value"),
    )
    return (
        build_neighborhood_lookup(neighborhoods)
        .join(metrics, "neighborhood")
        .drop("neighborhood")
    )


def labelled_records(land_records: DataFrame, neighborhoods: DataFrame) -> DataFrame:
    """Return every land record with its neighborhood name (or `Unknown`) and a 0/1 vacancy flag."""
    name_lookup = build_neighborhood_lookup(neighborhoods).drop("neighborhood_id")
    code = col("neighborhood")
    return (
        land_records.withColumn("neighborhood", cleaned_code("nbrhd"))
        .join(name_lookup, "neighborhood", "left")
        .select(
            clean_text("handle").alias("parcel_id"),
            when(code.rlike(r"\A\d{1,18}\z"), code.try_cast("long")).alias(
                "neighborhood_id"
            ),
            coalesce("neighborhood_name", lit("Unknown")).alias("neighborhood_name"),
            "vacantland",
            is_yes("vacantland").cast("int").alias("is_vacant_flag"),
        )
    )


def build_parcel_features(
    parcels: DataFrame, neighborhoods: DataFrame, path: str
) -> Outcome:
    """Write the `compute_vacancy_metrics` output for cleaned records or the parcel snapshot."""
    return write_table(compute_vacancy_metrics(parcels, neighborhoods), path).report(
        "parcel features"
    )


def _load_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    parcels = clean_records(load(spark, data_dir, "land_records"))
    return parcels, load(spark, data_dir, "neighborhoods")


def load_parcel_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `compute_vacancy_metrics` on the source tables in `data_dir`."""
    return compute_vacancy_metrics(*_load_inputs(spark, data_dir))


def parcel_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vacancy and assessment metrics for each residential neighborhood."""
    return build_parcel_features(
        *_load_inputs(spark, data_dir), scratch_path(spark, "parcels")
    ).table


def parcel_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every land record with its neighborhood name and a numeric vacancy flag."""
    land_records = load(spark, data_dir, "land_records")
    return labelled_records(land_records, load(spark, data_dir, "neighborhoods"))
