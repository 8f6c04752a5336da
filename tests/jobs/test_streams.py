"""Streaming results match batch results with out-of-order rows and a replayed micro-batch."""

from random import Random
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from areal.plans.parcels.features import load_parcel_features
from areal.sources.tables import load_stream
from areal.streaming import incidents, livability, runner, transit, weather
from tests.support import plain_jobs as plain
from tests.support.compare import assert_same_rows
from tests.support.stops import Stopped
from tests.support.tables import write_rows


def drain_and_stop_before_committing(stream, folder, handle):
    """Run the stream, failing after the second micro-batch is processed but before it commits."""

    def handle_then_fail(batch_df, batch_id):
        handle(batch_df, batch_id)
        if batch_id == 1:
            raise Stopped

    runner.drain(stream, folder, handle_then_fail)


@pytest.fixture
def check_stream(spark, awkward_data, tmp_path):
    def check(module, table, run_stream, expected):
        rows = awkward_data.rows(table)
        landing_dir = tmp_path / f"{table}.parquet"
        Random(1).shuffle(rows)
        landing_dir.mkdir()

        def run():
            stream = load_stream(spark, str(tmp_path), table, files_per_batch=1)
            return run_stream(stream, f"{tmp_path}/state")

        assert run().isEmpty()
        for part in range(3):
            write_rows(landing_dir / f"{part}.parquet", table, rows[part::3])
        with (
            patch.object(module, "drain", drain_and_stop_before_committing),
            pytest.raises(StreamingQueryException, match="Stopped"),
        ):
            run()
        assert_same_rows(run().select(*expected[0]), expected)

    return check


def test_incident_files(check_stream, source, awkward_data):
    def run_stream(stream, state_dir):
        return incidents.run_incident_files_stream(
            stream, source("code_lists"), state_dir
        )

    check_stream(
        incidents, "incident_files", run_stream, plain.file_incidents(awkward_data)
    )


def test_crime_months(check_stream, source, awkward_data):
    def run_stream(stream, state_dir):
        lookups = source("code_lists"), source("neighborhoods")
        return incidents.run_crime_months_stream(stream, *lookups, state_dir)

    check_stream(
        incidents, "incidents", run_stream, awkward_data.stated("crime_months")
    )


def test_weekly_counts(check_stream, source, awkward_data):
    def run_stream(stream, state_dir):
        return incidents.run_weekly_counts_stream(
            stream, source("neighborhoods"), state_dir
        )

    check_stream(
        incidents,
        "incidents",
        run_stream,
        awkward_data.stated("weekly_incident_counts"),
    )


def test_ranking(spark, check_stream, source, awkward_data):
    def run_stream(stream, state_dir):
        static_dfs = map(source, ("code_lists", "neighborhoods", "neighborhood_sheet"))
        parcels = load_parcel_features(spark, awkward_data.path)
        return livability.run_ranking_stream(stream, *static_dfs, parcels, state_dir)

    check_stream(
        livability, "incidents", run_stream, awkward_data.stated("current_ranking")
    )


def test_weather(check_stream, awkward_data):
    expected = awkward_data.stated("weather_days")
    check_stream(weather, "weather_pages", weather.follow_weather, expected)


def test_transit_checkpoints(check_stream, awkward_data):
    expected = awkward_data.stated("agency_checkpoints")
    check_stream(transit, "transit_files", transit.follow_deliveries, expected)
