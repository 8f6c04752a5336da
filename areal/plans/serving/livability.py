"""Livability ranking based on the weighted mean of four component scores from 0 to 100."""

import operator
from collections.abc import Mapping
from decimal import Decimal
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, isnotnull, isnull, lit, negative

from areal.functions.columns import named_struct
from areal.functions.exact import rounded_ratio
from areal.jobs import QualityCheckError, InputError, Outcome
from areal.operators.lookup import join_lookup
from areal.operators.ordering import get_top_n, with_score_rank
from areal.operators.scaling import Scale, fit_ranges, with_scaled_columns
from areal.plans.parcels.features import build_neighborhood_lookup
from areal.plans.parcels.ingest import load_parcels
from areal.plans.serving.summary import load_lazy_summary, load_profiles
from areal.sources.scratch import checkpoint, scratch_path
from areal.sources.storage import read_table, write_table
from areal.sources.tables import load

# Each metric is min-max scaled so that the worst neighborhood scores 0 and the best scores 100.
SCORES = {
    "safety_score": Scale("avg_monthly_incidents", inverted=True),
    "vacancy_score": Scale("vacancy_rate", inverted=True),
    "income_score": Scale("median_income"),
    "flood_score": Scale("flood_zone_pct", inverted=True),
}
_METRIC_COLUMNS = [scale.column for scale in SCORES.values()]


class Weights(NamedTuple):
    """Relative weight of each component in `SCORES`."""

    safety: float = 1
    vacancy: float = 1
    income: float = 1
    flood: float = 1


SCENARIOS = {
    "equal": Weights(),
    "public_safety": Weights(safety=2),
    "economic": Weights(income=2),
}


def weighted_score(weights: Weights) -> Column:
    """Return the weighted mean of the four scores to one decimal place, or null if any is null."""
    if min(weights) < 0 or not any(weights):
        raise InputError(f"weights must not be negative or all zero: {weights}")
    decimal_weights = [Decimal(str(weight)) for weight in weights]
    terms = (
        col(score).cast("decimal(4,1)") * lit(weight)
        for score, weight in zip(SCORES, decimal_weights, strict=True)
    )
    return rounded_ratio(reduce(operator.add, terms), lit(sum(decimal_weights)), 1)


def with_scores(summary: DataFrame) -> DataFrame:
    """Add the four `SCORES` and their unweighted mean, `livability_score`. Scans `summary` twice."""
    scored = with_scaled_columns(
        summary, fit_ranges(summary, _METRIC_COLUMNS), SCORES, top=100, places=1
    )
    return scored.withColumn("livability_score", weighted_score(Weights()))


def rank_neighborhoods(summary: DataFrame) -> DataFrame:
    """Add the scores and `livability_rank` to the summary. Ties share a rank."""
    return with_score_rank(
        checkpoint(with_scores(summary)), "livability_score", "livability_rank"
    )


def rank_by_scenario(ranking: DataFrame, scenarios: Mapping[str, Weights]) -> DataFrame:
    """Return each scored neighborhood's score, rank and rank gain under each weighting scenario."""
    scenario_scores = array(
        *(
            named_struct(scenario=lit(name), weighted_score=weighted_score(weights))
            for name, weights in scenarios.items()
        )
    )
    scores = ranking.filter(isnotnull("livability_score")).select(
        "neighborhood", "livability_rank", inline(scenario_scores)
    )
    return with_score_rank(
        scores, "weighted_score", "scenario_rank", by=["scenario"]
    ).select(
        "scenario",
        "neighborhood",
        "weighted_score",
        "scenario_rank",
        (col("livability_rank") - col("scenario_rank")).alias("rank_gain"),
    )


def address_lookup(
    parcels: DataFrame, neighborhoods: DataFrame, ranking: DataFrame
) -> DataFrame:
    """Return every parcel's location and neighborhood scores, joined on the neighborhood code."""
    metrics = ranking.select(
        col("neighborhood").alias("neighborhood_name"),
        "livability_score",
        "livability_rank",
        "total_violent",
        "total_property",
        "total_drug",
        "vacancy_rate",
        "median_income",
    )
    metrics_by_code = build_neighborhood_lookup(neighborhoods).join(
        metrics, "neighborhood_name", "left"
    )
    return join_lookup(parcels, metrics_by_code, "neighborhood").select(
        "parcel_id", "address", "latitude", "longitude", *metrics.columns
    )


def build_ranking(spark: SparkSession, summary_path: str, path: str) -> Outcome:
    """Overwrite the ranking from the stored summary and report each score's null rate."""
    summary = read_table(spark, summary_path)
    score_cols = [*SCORES, "livability_score"]
    outcome = write_table(
        rank_neighborhoods(summary), path, **{name: isnull(name) for name in score_cols}
    )
    row_count = outcome.figures["rows"]
    summary_count = summary.count()
    if row_count != summary_count:
        raise QualityCheckError(
            f"the ranking has {row_count} rows but the summary has {summary_count}"
        )
    null_rates = {
        f"{name}_null_rate": outcome.figures[name] / max(row_count, 1)
        for name in score_cols
    }
    return Outcome(outcome.table).report(
        "livability ranking", rows=row_count, **null_rates
    )


def build_address_lookup(
    parcels: DataFrame, neighborhoods: DataFrame, ranking: DataFrame, serving_dir: str
) -> Outcome:
    """Overwrite the `address_lookup` table in `serving_dir`."""
    lookup = address_lookup(parcels, neighborhoods, ranking)
    return write_table(lookup, f"{serving_dir}/address_lookup").report("address lookup")


def livability_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank neighborhoods on safety, vacancy, income and flood exposure."""
    serving_dir = scratch_path(spark, "serving")
    write_table(load_lazy_summary(spark, data_dir), f"{serving_dir}/summary")
    return build_ranking(
        spark, f"{serving_dir}/summary", f"{serving_dir}/ranking"
    ).table


def _load_top_n(
    spark: SparkSession, data_dir: str, sort_key: Column, length: int
) -> DataFrame:
    scored = with_scores(load_profiles(spark, data_dir)).select(
        "neighborhood", "livability_score", *SCORES, *_METRIC_COLUMNS
    )
    top_n = get_top_n(scored, [isnull(sort_key), sort_key, "neighborhood"], length)
    return top_n.filter(isnotnull("livability_score"))


def least_livable_neighborhoods(
    spark: SparkSession, data_dir: str, length: int = 15
) -> DataFrame:
    """Return the lowest-scoring neighborhoods with their component scores and input metrics."""
    return _load_top_n(spark, data_dir, col("livability_score"), length)


def most_livable_neighborhoods(
    spark: SparkSession, data_dir: str, length: int = 15
) -> DataFrame:
    """Return the highest-scoring neighborhoods with their component scores and input metrics."""
    return _load_top_n(spark, data_dir, negative("livability_score"), length)


def weighted_livability(
    spark: SparkSession, data_dir: str, scenarios: Mapping[str, Weights] = SCENARIOS
) -> DataFrame:
    """Return each neighborhood's rank and rank change under each policy weighting scenario."""
    return rank_by_scenario(
        rank_neighborhoods(load_profiles(spark, data_dir)), scenarios
    )


def address_livability_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every parcel with its neighborhood's scores, for use in an address map."""
    return build_address_lookup(
        load_parcels(spark, data_dir),
        load(spark, data_dir, "neighborhoods"),
        rank_neighborhoods(load_profiles(spark, data_dir)),
        scratch_path(spark, "serving"),
    ).table
