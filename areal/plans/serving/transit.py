"""Transit access for ranked neighborhoods: stops per resident and distance to the nearest stop."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, try_divide

from areal.functions.columns import coalesce_zero
from areal.jobs import QualityCheckError, Outcome, run_concurrently
from areal.operators.ordering import compute_medians
from areal.plans.geography.metrics import neighborhood_population
from areal.plans.parcels.features import build_neighborhood_lookup
from areal.plans.parcels.ingest import load_parcels
from areal.plans.parcels.surroundings import find_nearest_stops
from areal.plans.serving.livability import rank_neighborhoods
from areal.plans.serving.summary import load_profiles
from areal.plans.transit.access import count_stops_by_neighborhood
from areal.plans.transit.feeds import STOPS, load_current
from areal.sources.scratch import checkpoint, scratch_path
from areal.sources.storage import write_table
from areal.sources.tables import load

WALKABLE_METRES = 400


def summarize_stop_distances(
    parcels: DataFrame, stops: DataFrame, neighborhoods: DataFrame
) -> DataFrame:
    """Compute located parcel count, median stop distance and walkable share per `neighborhood_name`."""
    distances = checkpoint(
        find_nearest_stops(parcels, stops, ["neighborhood"]).drop("agency", "stop_id")
    )
    counts = distances.groupBy("neighborhood").agg(
        count("*").alias("located_parcels"),
        (count_if(col("distance_m") <= WALKABLE_METRES) / count("*")).alias(
            "walkable_share"
        ),
    )
    medians = compute_medians(distances.dropna(), ["neighborhood"], "distance_m")
    stats = counts.join(medians, "neighborhood", "left")
    return stats.join(build_neighborhood_lookup(neighborhoods), "neighborhood").drop(
        "neighborhood"
    )


def build_transit_access(
    ranking: DataFrame,
    stop_counts: DataFrame,
    populations: DataFrame,
    distance_stats: DataFrame,
    serving_dir: str,
) -> Outcome:
    """Overwrite `transit_access` in `serving_dir` with one row for each row of `ranking`.

    `stop_counts`, `populations` and `distance_stats` must have one row per `neighborhood_name`.
    """
    joined = ranking.withColumnRenamed("neighborhood", "neighborhood_name")
    for df in (stop_counts, populations, distance_stats):
        joined = joined.join(df, "neighborhood_name", "left")
    access = joined.select(
        col("neighborhood_name").alias("neighborhood"),
        "livability_score",
        "livability_rank",
        coalesce_zero("stop_count"),
        coalesce_zero("accessible_stop_count"),
        (try_divide(coalesce_zero("stop_count"), "population") * 1000).alias(
            "stops_per_1000"
        ),
        coalesce_zero("located_parcels"),
        col("median").alias("median_distance_m"),
        "walkable_share",
    )
    outcome = write_table(access, f"{serving_dir}/transit_access")
    expected_count = ranking.count()
    if outcome.figures["rows"] != expected_count:
        raise QualityCheckError(
            f"{outcome.figures['rows']} rows of access for {expected_count} of the ranking"
        )
    return outcome.report("transit access")


def neighborhood_transit_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stops per resident and parcel-to-stop distances for each ranked neighborhood."""
    neighborhoods = load(spark, data_dir, "neighborhoods")
    parcels = load_parcels(spark, data_dir)
    stops = checkpoint(load_current(spark, data_dir, STOPS))
    inputs = run_concurrently(
        spark,
        lambda: checkpoint(rank_neighborhoods(load_profiles(spark, data_dir))),
        lambda: count_stops_by_neighborhood(stops, neighborhoods),
        lambda: neighborhood_population(spark, data_dir),
        lambda: summarize_stop_distances(parcels, stops, neighborhoods),
    )
    return build_transit_access(*inputs, scratch_path(spark, "serving")).table
