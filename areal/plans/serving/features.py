"""ML feature table for predicting a neighborhood's average assessed value."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, greatest, isnull, least

from areal.functions.splits import train_test_split
from areal.jobs import QualityCheckError, Outcome
from areal.operators.scaling import Scale, fit_ranges, with_scaled_columns
from areal.plans.serving.summary import load_lazy_summary, load_summary
from areal.sources.scratch import checkpoint_with_metrics, scratch_path
from areal.sources.storage import read_table, write_table

TARGET = "avg_assessed_value"

# Summary columns used as model inputs. Other assessment columns would cause target leakage.
FEATURES = (
    "avg_monthly_incidents",
    "avg_violent_pct",
    "vacancy_rate",
    "median_income",
    "housing_cost_burden",
    "flood_zone_pct",
    "avg_high_temp_f",
    "avg_daily_precip_mm",
)
SCALED_FEATURES = {f"{name}_scaled": Scale(name) for name in FEATURES}


def is_train() -> Column:
    """Return whether the row is in the training split."""
    return col("split") == "train"


def is_within_unit_range() -> Column:
    """Return whether all scaled features are in the range [0, 1]."""
    return (least(*SCALED_FEATURES) >= 0) & (greatest(*SCALED_FEATURES) <= 1)


def select_complete_examples(summary: DataFrame) -> DataFrame:
    """Select neighborhoods with a non-null target and features, and assign each a `split`."""
    return summary.dropna(subset=[TARGET, *FEATURES]).select(
        "neighborhood",
        train_test_split("neighborhood").alias("split"),
        TARGET,
        *FEATURES,
    )


def compute_feature_table(
    summary: DataFrame, ranges: DataFrame | None = None
) -> DataFrame:
    """Min-max scale the complete examples using `ranges`, by default fitted on all of them."""
    examples = select_complete_examples(summary)
    return with_scaled_columns(
        examples,
        fit_ranges(examples, FEATURES) if ranges is None else ranges,
        SCALED_FEATURES,
    )


def build_feature_table(spark: SparkSession, summary_path: str, path: str) -> Outcome:
    """Overwrite the feature table from the stored summary, only if null and range checks pass."""
    features = compute_feature_table(read_table(spark, summary_path))
    features, violations = checkpoint_with_metrics(
        features,
        with_nulls=count_if(greatest(*map(isnull, features.columns))),
        out_of_range=count_if(~is_within_unit_range()),
    )
    if any(violations.values()):
        raise QualityCheckError(
            f"the features for {path} are not fit for use: {violations}"
        )
    outcome = write_table(features, path, train_rows=is_train(), test_rows=~is_train())
    return outcome.report("feature table", **violations)


def write_train_ranges(summary: DataFrame, path: str) -> Outcome:
    """Write the training split's feature ranges so that new data can be scaled consistently."""
    ranges = fit_ranges(select_complete_examples(summary).filter(is_train()), FEATURES)
    return write_table(ranges, path).report("training ranges")


def load_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feature table from the source tables in `data_dir`."""
    return compute_feature_table(load_summary(spark, data_dir))


def ml_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw and scaled features, the target and a reproducible split per neighborhood."""
    serving_dir = scratch_path(spark, "serving")
    write_table(load_lazy_summary(spark, data_dir), f"{serving_dir}/summary")
    return build_feature_table(
        spark, f"{serving_dir}/summary", f"{serving_dir}/features"
    ).table


def ml_features_train_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale features using ranges fitted on the training split to avoid test set leakage."""
    summary = load_summary(spark, data_dir)
    ranges = write_train_ranges(summary, scratch_path(spark, "ranges")).table
    return compute_feature_table(summary, ranges).drop(*FEATURES)
