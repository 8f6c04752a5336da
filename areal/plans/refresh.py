"""Resumable full refresh of every layer, from source tables to serving tables.

Each stage reads the output of its upstream stages and starts as soon as they complete. Its status
is recorded under `<output>/_runs/<run>/`, and an interrupted run resumes from the stages that have
no successful status record.
"""

import json
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from areal.jobs import Outcome, log, run_concurrently
from areal.plans.geography import boundaries, census, metrics, overlay
from areal.plans.incidents.features import build_crime_features
from areal.plans.incidents.ingest import ingest_incidents, bootstrap_history
from areal.plans.parcels.features import build_parcel_features
from areal.plans.parcels.ingest import ingest_parcels
from areal.plans.serving.features import build_feature_table
from areal.plans.serving.livability import build_ranking
from areal.plans.serving.summary import build_summary
from areal.plans.transit.ingest import ingest_feeds
from areal.plans.weather.ingest import ingest_weather
from areal.sources import files, tables
from areal.sources.scratch import scratch_path
from areal.sources.sheets import read_sheet
from areal.sources.storage import table_exists, read_table, write_table


@dataclass(frozen=True)
class Locations:
    """The source table directory and the output root for the raw, transformed and serving layers."""

    spark: SparkSession
    input_root: str
    output_root: str

    def source(self, table: str) -> DataFrame:
        return tables.load(self.spark, self.input_root, table)

    def heavy_source(self, table: str) -> DataFrame:
        return tables.load_repartitioned(self.spark, self.input_root, table)

    def path(self, stage: str) -> str:
        return f"{self.output_root}/{STAGES[stage].layer}/{stage}"

    def report_path(self, name: str) -> str:
        return f"{self.output_root}/reports/{name}"

    def stored(self, stage: str) -> DataFrame:
        return read_table(self.spark, self.path(stage))

    def stored_boundaries(self) -> DataFrame:
        return boundaries.read_boundaries(self.spark, self.path("boundaries"))


def _run_boundaries(at: Locations, path: str) -> Outcome:
    return boundaries.publish_boundaries(at.heavy_source("neighborhoods"), path)


def _run_tract_overlay(at: Locations, path: str) -> Outcome:
    return overlay.build_overlay(
        at.heavy_source("tracts"), at.stored_boundaries(), path
    )


def _run_census(at: Locations, path: str) -> Outcome:
    return census.ingest_census(
        at.source("census_files"), path, at.report_path("census_files")
    )


def _run_neighborhood_metrics(at: Locations, path: str) -> Outcome:
    tiles = run_concurrently(
        at.spark,
        lambda: overlay.tile_flood_zones(at.heavy_source("flood_zones")),
        lambda: overlay.boundary_tiles(at.stored_boundaries()),
    )
    flood_shares = overlay.compute_flood_shares(*tiles)
    return metrics.publish_metrics(
        at.stored("tract_overlay"), at.stored("census"), flood_shares, path
    )


def _incidents(at: Locations, path: str) -> Outcome:
    bootstrap_history(at.source("incidents"), path)
    incident_files = at.heavy_source("incident_files")
    code_lists = at.source("code_lists")
    outcome = ingest_incidents(
        incident_files, code_lists, path, at.report_path("incident_files")
    )
    return outcome.report("incident table", rows=outcome.table.count())


def _parcels(at: Locations, path: str) -> Outcome:
    land_records = tables.load_with_stored_schema(
        at.spark, at.input_root, "land_records"
    )
    return ingest_parcels(land_records, at.heavy_source("parcel_shapes"), path)


def _run_weather(at: Locations, path: str) -> Outcome:
    return ingest_weather(
        at.heavy_source("weather_pages"), path, at.report_path("weather_pages")
    )


def _run_transit(at: Locations, path: str) -> Outcome:
    return ingest_feeds(at.source("transit_files"), path)


def _run_crime_features(at: Locations, path: str) -> Outcome:
    metrics_df = read_sheet(
        at.spark, at.path("neighborhood_metrics"), metrics.METRICS_SCHEMA
    )
    lookups = (
        at.source("code_lists"),
        at.source("neighborhoods"),
        metrics.to_sheet_schema(metrics_df),
    )
    return build_crime_features(at.path("incidents"), path, *lookups)


def _run_parcel_features(at: Locations, path: str) -> Outcome:
    return build_parcel_features(at.stored("parcels"), at.source("neighborhoods"), path)


def _run_summary(at: Locations, path: str) -> Outcome:
    input_paths = map(at.path, ("crime_features", "parcel_features", "weather"))
    return build_summary(at.spark, *input_paths, path)


def _run_ranking(at: Locations, path: str) -> Outcome:
    return build_ranking(at.spark, at.path("summary"), path)


def _run_ml_features(at: Locations, path: str) -> Outcome:
    return build_feature_table(at.spark, at.path("summary"), path)


@dataclass(frozen=True)
class Stage:
    """A pipeline stage: its output layer, job and upstream dependencies."""

    layer: str
    job: Callable[[Locations, str], Outcome]
    needs: tuple[str, ...] = ()


# Stages are listed in topological order, each after its dependencies.
STAGES = {
    "boundaries": Stage("raw", _run_boundaries),
    "census": Stage("raw", _run_census),
    "incidents": Stage("raw", _incidents),
    "parcels": Stage("raw", _parcels),
    "weather": Stage("raw", _run_weather),
    "transit": Stage("raw", _run_transit),
    "tract_overlay": Stage("transformed", _run_tract_overlay, ("boundaries",)),
    "neighborhood_metrics": Stage(
        "transformed",
        _run_neighborhood_metrics,
        ("boundaries", "tract_overlay", "census"),
    ),
    "crime_features": Stage(
        "transformed", _run_crime_features, ("incidents", "neighborhood_metrics")
    ),
    "parcel_features": Stage("transformed", _run_parcel_features, ("parcels",)),
    "summary": Stage(
        "serving", _run_summary, ("crime_features", "parcel_features", "weather")
    ),
    "ranking": Stage("serving", _run_ranking, ("summary",)),
    "ml_features": Stage("serving", _run_ml_features, ("summary",)),
}


def refresh(spark: SparkSession, input_root: str, output_root: str) -> Outcome:
    """Resume the latest run at `output_root` if it is incomplete; otherwise start a new run.

    The outcome's `figures` hold each stage's status record. Its `table` holds the main ranking
    columns and each neighborhood's train/test split assignment.
    """
    at = Locations(spark, input_root, output_root)
    run_dir = _resolve_run_dir(at)
    futures: dict[str, Future] = {}

    def run_when_ready(name: str) -> dict[str, Any]:
        for dependency in STAGES[name].needs:
            futures[dependency].result()
        return _read_completed_stage(spark, run_dir, name) or _run_stage(
            at, run_dir, name
        )

    with ThreadPoolExecutor(len(STAGES)) as pool:
        for name in STAGES:
            futures[name] = pool.submit(
                inheritable_thread_target(spark)(run_when_ready), name
            )
    statuses = {name: future.result() for name, future in futures.items()}

    ranking = at.stored("ranking").select(
        "neighborhood",
        "total_incidents",
        "total_parcels",
        "vacancy_rate",
        "median_income",
        "flood_zone_pct",
        "avg_high_temp_f",
        "livability_score",
        "livability_rank",
    )
    splits = at.stored("ml_features").select("neighborhood", "split")
    return Outcome(ranking.join(splits, "neighborhood", "left"), statuses)


def _resolve_run_dir(at: Locations) -> str:
    """Return the status directory of the latest run if it is incomplete, or of a new run."""
    runs_dir = f"{at.output_root}/_runs"
    last_run = max(
        map(int, filter(str.isdigit, files.list_dir(at.spark, runs_dir))), default=0
    )
    if not last_run or all(
        _read_completed_stage(at.spark, f"{runs_dir}/{last_run}", name)
        for name in STAGES
    ):
        return f"{runs_dir}/{last_run + 1}"
    log.info("resuming run %s", last_run)
    return f"{runs_dir}/{last_run}"


def _read_completed_stage(
    spark: SparkSession, run: str, name: str
) -> dict[str, Any] | None:
    status = json.loads(files.read_small_file(spark, f"{run}/{name}.json") or "null")
    return status if status and status["outcome"] != "failed" else None


def _run_stage(at: Locations, run: str, name: str) -> dict[str, Any]:
    path = at.path(name)
    status_path = f"{run}/{name}.json"
    try:
        outcome = STAGES[name].job(at, path)
    except Exception as error:
        files.write_note(
            at.spark,
            status_path,
            json.dumps({"outcome": "failed", "error": repr(error)}),
        )
        raise
    # If a source has no usable data, record that and give downstream stages an empty table to read.
    if outcome.failure and not table_exists(at.spark, path):
        write_table(outcome.table, path)
    status = {"outcome": outcome.failure or "complete", **outcome.figures}
    files.write_note(at.spark, status_path, json.dumps(status))
    return status


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end from the raw inputs and return the ranking."""
    return refresh(spark, data_dir, scratch_path(spark, "warehouse")).table
