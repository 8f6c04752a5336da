"""Streaming job that refreshes the livability ranking as incidents arrive."""

from pyspark.sql import DataFrame, SparkSession

from areal.plans.incidents.features import crime_months, with_sheet_metrics
from areal.plans.parcels.features import load_parcel_features
from areal.plans.serving.livability import rank_neighborhoods
from areal.plans.serving.summary import build_neighborhood_profiles
from areal.sources.scratch import checkpoint, scratch_path
from areal.sources.storage import publish_version, read_latest_version
from areal.sources.tables import load, load_stream
from areal.streaming.incidents import MONTHLY_INPUT_COLUMNS, merge_crime_months
from areal.streaming.runner import drain, create_empty_batch


def run_ranking_stream(
    incidents: DataFrame,
    code_lists: DataFrame,
    neighborhoods: DataFrame,
    neighborhood_sheet: DataFrame,
    parcel_features: DataFrame,
    folder: str,
) -> DataFrame:
    """Publish a new version of `<folder>/ranking` after each batch and return the latest.

    Monthly counts are updated incrementally, but a new minimum or maximum rescales every score,
    so the full ranking is recomputed from those counts.
    """
    parcel_features = checkpoint(parcel_features)

    def aggregate_monthly(batch_df: DataFrame) -> DataFrame:
        return crime_months(batch_df, code_lists, neighborhoods)

    def build_ranking(monthly_df: DataFrame) -> DataFrame:
        profiles_df = build_neighborhood_profiles(
            with_sheet_metrics(monthly_df, neighborhood_sheet), parcel_features
        )
        return rank_neighborhoods(checkpoint(profiles_df))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        monthly_df = merge_crime_months(
            aggregate_monthly(batch_df), batch_id, f"{folder}/crime_months"
        )
        outcome = publish_version(
            build_ranking(monthly_df), f"{folder}/ranking", batch_id
        )
        outcome.report("ranking edition", batch=batch_id)

    drain(incidents.select(*MONTHLY_INPUT_COLUMNS), folder, process_batch)
    latest_df = read_latest_version(incidents.sparkSession, f"{folder}/ranking")
    return (
        build_ranking(aggregate_monthly(create_empty_batch(incidents)))
        if latest_df is None
        else latest_df
    )


def stream_livability_refresh(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Process the incidents as a stream and return the resulting livability ranking."""
    static_tables = ("code_lists", "neighborhoods", "neighborhood_sheet")
    ranking_df = run_ranking_stream(
        load_stream(spark, data_dir, "incidents"),
        *(load(spark, data_dir, name) for name in static_tables),
        load_parcel_features(spark, data_dir),
        folder or scratch_path(spark, "stream"),
    )
    return ranking_df.select(
        "neighborhood",
        "total_incidents",
        "avg_monthly_incidents",
        "safety_score",
        "livability_score",
        "livability_rank",
    )
