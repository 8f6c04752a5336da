"""Correlation and compound distress analyses of the neighborhood summary metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    isnotnull,
    lit,
    negative,
    when,
)

from areal.operators.correlation import compute_correlations
from areal.operators.ordering import with_rank_counts
from areal.plans.serving.summary import load_profiles

_CORRELATION_COLUMNS = (
    "avg_assessed_value",
    "avg_monthly_incidents",
    "avg_violent_pct",
    "flood_zone_pct",
    "housing_cost_burden",
    "median_income",
    "vacancy_rate",
)


def compute_distress(profiles: DataFrame, threshold: float = 0.75) -> DataFrame:
    """Compute each neighborhood's percent rank on crime, vacancy and income; higher is worse.

    The rank is the fraction of other neighborhoods that are better off, so it is robust to outliers.
    """
    metrics = profiles.filter(isnotnull("vacancy_rate")).select(
        "neighborhood",
        col("avg_monthly_incidents").alias("crime_standing"),
        col("vacancy_rate").alias("vacancy_standing"),
        negative("median_income").alias("income_standing"),
    )
    metric_cols = metrics.columns[1:]
    unpivoted = metrics.unpivot("neighborhood", metric_cols, "metric", "burden")
    percent_rank = col("below") / greatest(col("in_all") - 1, lit(1))
    distress_count = count_if(percent_rank >= threshold).cast("int")
    return (
        with_rank_counts(unpivoted, ["metric"], "burden")
        .groupBy("neighborhood")
        .agg(
            *(
                F.max(when(col("metric") == name, percent_rank)).alias(name)
                for name in metric_cols
            ),
            distress_count.alias("distress_count"),
            (distress_count == len(metric_cols)).alias("compounded"),
        )
    )


def compound_distress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag neighborhoods that combine high crime, high vacancy and low income."""
    return compute_distress(load_profiles(spark, data_dir))


def metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return correlations between vacancy, crime, income, flood exposure and property value."""
    return compute_correlations(
        load_profiles(spark, data_dir), "neighborhood", _CORRELATION_COLUMNS
    )
