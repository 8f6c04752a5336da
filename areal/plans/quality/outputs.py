"""Data quality checks on derived tables: rule violations, distributions and null rates."""

import operator
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, stddev_samp

from areal.jobs import run_concurrently
from areal.operators.lookup import with_scalar_columns
from areal.operators.profiling import (
    check_unique_key,
    check_rules,
    labelled,
    compute_null_rates,
    approx_quantiles,
    union_by_name,
)
from areal.plans.incidents.features import COUNT_COLUMNS, GRAIN, load_crime_features
from areal.plans.parcels.features import load_parcel_features
from areal.plans.serving.features import (
    TARGET,
    compute_feature_table,
    is_within_unit_range,
)
from areal.plans.serving.livability import SCORES, with_scores
from areal.plans.serving.summary import (
    load_regional_weather,
    build_neighborhood_profiles,
)
from areal.sources.scratch import checkpoint


class DerivedTables(NamedTuple):
    """The derived tables to validate, either written by a refresh or computed on demand."""

    crime: DataFrame
    parcels: DataFrame
    ranking: DataFrame
    features: DataFrame


def count_rule_violations(tables: DerivedTables) -> DataFrame:
    """Return the violation count for each rule. All rules are evaluated even if some fail."""
    total, *type_counts = map(col, COUNT_COLUMNS)
    return union_by_name(
        [
            check_rules(
                tables.crime,
                types_sum_to_total=reduce(operator.add, type_counts) == total,
                violent_share_in_range=col("violent_crime_pct").between(0, 1),
                neighborhood_present=isnotnull("neighborhood"),
            ),
            check_unique_key(tables.crime, GRAIN, "one_row_per_month"),
            check_rules(
                tables.parcels,
                vacancy_in_range=col("vacancy_rate").between(0, 1),
                assessed_value_present=isnotnull("avg_assessed_value"),
            ),
            check_rules(
                tables.ranking,
                score_in_range=col("livability_score").between(0, 100),
                score_present=isnotnull("livability_score"),
            ),
            check_rules(tables.features, scaled_in_range=is_within_unit_range()),
        ]
    )


def profile_distributions(tables: DerivedTables) -> DataFrame:
    """Compute the range, mean, standard deviation and quartiles of each table's main metric."""

    def compute_stats(df: DataFrame, col_name: str) -> DataFrame:
        quartiles = approx_quantiles(col_name, [0.25, 0.75])
        return df.agg(
            count(col_name).alias("value_count"),
            F.min(col_name).alias("min_value"),
            F.max(col_name).alias("max_value"),
            avg(col_name).alias("mean_value"),
            stddev_samp(col_name).alias("std_dev"),
            quartiles[0].alias("p25"),
            quartiles[1].alias("p75"),
        )

    metric_tables = {
        "violent_crime_pct": tables.crime,
        "vacancy_rate": tables.parcels,
        "livability_score": tables.ranking,
        TARGET: tables.features,
    }
    return labelled(
        "metric", {name: compute_stats(df, name) for name, df in metric_tables.items()}
    )


def profile_missing_values(tables: DerivedTables) -> DataFrame:
    """Compute null rates for each table's main columns to expose gaps from joins and scoring."""
    type_cols = ["violent_count", "property_count", "drug_count"]
    crime_cols = [
        "total_incidents",
        *type_cols,
        "violent_crime_pct",
        "crime_rate_per_1000",
    ]
    parcel_cols = [
        "total_parcels",
        "vacant_parcels",
        "vacancy_rate",
        "avg_assessed_value",
    ]
    ranking_cols = [
        *(scale.column for scale in SCORES.values()),
        "livability_score",
        *SCORES,
    ]
    profiles = {
        "crime_month_features": compute_null_rates(
            tables.crime, ["neighborhood", *crime_cols]
        ),
        "parcel_features": compute_null_rates(
            tables.parcels, ["neighborhood_name", *parcel_cols]
        ),
        "livability_ranking": compute_null_rates(
            tables.ranking, ["neighborhood", *ranking_cols]
        ),
        "ml_feature_table": compute_null_rates(
            tables.features, tables.features.columns
        ),
    }
    return labelled("dataset", profiles)


def load_derived_tables(spark: SparkSession, data_dir: str) -> DerivedTables:
    """Compute the derived tables from `data_dir`, reading each source table once."""
    crime, parcels, weather = run_concurrently(
        spark,
        lambda: checkpoint(load_crime_features(spark, data_dir)),
        lambda: checkpoint(load_parcel_features(spark, data_dir)),
        lambda: load_regional_weather(spark, data_dir),
    )
    summary = checkpoint(
        with_scalar_columns(build_neighborhood_profiles(crime, parcels), weather)
    )
    return DerivedTables(
        crime, parcels, with_scores(summary), compute_feature_table(summary)
    )


def output_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run range, reconciliation, uniqueness and completeness checks on the derived tables."""
    return count_rule_violations(load_derived_tables(spark, data_dir))


def feature_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for the main derived metrics."""
    return profile_distributions(load_derived_tables(spark, data_dir))


def derived_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null rates for the crime, parcel, ranking and ML feature tables."""
    return profile_missing_values(load_derived_tables(spark, data_dir))
