"""Reports on vacancy and the tax base."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    grouping,
    isnotnull,
    negative,
    when,
    zeroifnull,
)

from areal.functions.columns import evaluate_once
from areal.functions.exact import exact_sum, rounded_ratio, rounded_sum
from areal.functions.text import is_yes, number
from areal.operators.graph import build_adjacency_links, with_component
from areal.operators.lookup import join_lookup
from areal.operators.ordering import get_top_n
from areal.operators.profiling import (
    labelled,
    approx_quantiles,
    aggregate_with_grand_total,
)
from areal.plans.parcels.features import load_parcel_features, build_neighborhood_lookup
from areal.plans.parcels.ingest import clean_records
from areal.sources.scratch import checkpoint
from areal.sources.tables import load


def compute_ward_metrics(parcels: DataFrame, neighborhoods: DataFrame) -> DataFrame:
    """Aggregate vacancy and assessed value in residential neighborhoods by ward and region-wide."""
    is_vacant = is_yes("is_vacant")
    subtotals = parcels.groupBy("neighborhood", "ward").agg(
        count("*").alias("parcels"),
        count_if(is_vacant).alias("vacant"),
        exact_sum("assessed_value").alias("value"),
        exact_sum(when(is_vacant, col("assessed_value"))).alias("vacant_value"),
    )
    total = zeroifnull(F.sum("parcels"))
    vacant = zeroifnull(F.sum("vacant"))
    metrics = aggregate_with_grand_total(
        subtotals.join(build_neighborhood_lookup(neighborhoods), "neighborhood"),
        "ward",
        total.alias("total_parcels"),
        vacant.alias("vacant_parcels"),
        rounded_ratio(vacant * 100, total, 2).alias("vacancy_pct"),
        zeroifnull(rounded_sum("value", 2)).alias("total_assessed_value"),
        zeroifnull(rounded_sum("vacant_value", 2)).alias("vacant_assessed_value"),
    )
    area_level = when(col("is_total"), "region").otherwise("ward").alias("area_level")
    return metrics.select(area_level, "*").drop("is_total")


def find_vacancy_regions(
    features: DataFrame, neighborhoods: DataFrame, min_vacancy_rate: float = 0.25
) -> DataFrame:
    """Group adjacent high-vacancy neighborhoods into regions using connected components."""
    high_vacancy = checkpoint(
        features.filter(col("vacancy_rate") >= min_vacancy_rate).select(
            col("neighborhood_id").cast("string").alias("node"),
            "neighborhood_id",
            "neighborhood_name",
            "vacant_parcels",
            "total_parcels",
        )
    )
    shapes = neighborhoods.select(col("nhd_num").alias("node"), "rings")
    components = checkpoint(
        with_component(
            high_vacancy,
            build_adjacency_links(shapes.join(high_vacancy, "node", "semi")),
        )
    )
    regions = components.groupBy("component").agg(
        F.min("neighborhood_id").alias("region_id"),
        count("*").alias("region_size"),
        (F.sum("vacant_parcels") / F.sum("total_parcels")).alias("region_vacancy_rate"),
    )
    members = components.select("component", "neighborhood_id", "neighborhood_name")
    return join_lookup(members, regions, "component").drop("component")


def parcel_leaderboards(
    spark: SparkSession, data_dir: str, length: int = 15
) -> DataFrame:
    """Return the top `length` neighborhoods by vacancy rate and by average assessed value."""
    features = load_parcel_features(spark, data_dir).drop(
        "neighborhood_id", "occupied_parcels", "total_assessed_value"
    )
    metrics = {"vacancy": "vacancy_rate", "value": "avg_assessed_value"}
    leaderboards = {
        name: get_top_n(
            features.filter(isnotnull(metric)),
            [negative(metric), "neighborhood_name"],
            length,
        )
        for name, metric in metrics.items()
    }
    return labelled("board", leaderboards)


def vacancy_tax_base_by_ward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vacancy and the assessed tax base per ward and for the whole region."""
    parcels = clean_records(load(spark, data_dir, "land_records"))
    return compute_ward_metrics(parcels, load(spark, data_dir, "neighborhoods"))


def vacancy_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by raw and parsed vacancy flag to show which values are treated as occupied."""
    flag = is_yes("vacantland").cast("int").alias("is_vacant_flag")
    records = load(spark, data_dir, "land_records")
    return records.groupBy("vacantland", flag).agg(count("*").alias("record_count"))


def assessed_value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize assessed values per zoning class and overall, with approximate quartiles."""
    values = load(spark, data_dir, "land_records").select(
        "zoning", evaluate_once(value=number("asmttotal"))
    )
    quartiles = approx_quantiles("value", [0.25, 0.5, 0.75])
    stats = (
        values.filter(isnotnull("value"))
        .rollup("zoning")
        .agg(
            count("*").alias("value_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            (exact_sum("value") / count("*")).alias("mean_value"),
            *(
                quartiles[index].alias(name)
                for index, name in enumerate(("p25", "p50", "p75"))
            ),
            when(grouping("zoning") == 1, "region")
            .otherwise("zoning")
            .alias("area_level"),
        )
    )
    return stats.select("area_level", *stats.columns[:-1])


def high_vacancy_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent neighborhoods with a vacancy rate of at least 25% into regions."""
    neighborhoods = load(spark, data_dir, "neighborhoods")
    return find_vacancy_regions(load_parcel_features(spark, data_dir), neighborhoods)
