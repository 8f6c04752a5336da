"""Late-arriving data, incremental loads and partition pruning. All test data is synthetic."""

from datetime import date

import pytest

from areal.plans.incidents.offenses import upsert_load, backfill
from areal.plans.transit.ingest import ingest_feeds
from areal.sources.storage import read_table
from areal.sources.tables import SCHEMAS, load_stream
from areal.streaming.incidents import run_weekly_counts_stream
from areal.streaming.transit import follow_deliveries
from tests.support.awkward import make_timestamp
from tests.support.tables import write_rows


def delivery(fetched_at, stop_name, agency="bus"):
    members = {
        "stops.txt": f"stop_id,stop_name,stop_lat,stop_lon\n1,{stop_name},38,-90",
        "routes.txt": "route_id,route_short_name,route_long_name,route_type\nR,1,Loop,3",
        "trips.txt": "route_id,service_id,trip_id\nR,WK,1",
    }
    return [
        dict(
            file_id=n, agency=agency, fetched_at=fetched_at, member_name=name, body=body
        )
        for n, (name, body) in enumerate(members.items())
    ]


def report(incident_id, month=1, day="2024-01-10"):
    metadata = dict(
        agency="city", ingested_at=make_timestamp(1), file_year=2024, file_month=month
    )
    return dict(
        incident_id=incident_id, occurred_date=day, neighborhood="Hub", **metadata
    )


def corrupt_files_except(table, excluded_dirs):
    """Corrupt every Parquet file outside `excluded_dirs` so that reading it fails."""
    targets = [
        file
        for file in table.rglob("*.parquet")
        if not set(excluded_dirs) & set(file.parents)
    ]
    assert targets
    for file in targets:
        file.write_bytes(b"spoilt on purpose")


@pytest.fixture
def ingest(spark, tmp_path):
    def run(*rows):
        result = ingest_feeds(
            spark.createDataFrame(rows, SCHEMAS["transit_files"]), str(tmp_path)
        )
        statuses = (
            result.table.filter("table_name = 'stops'").orderBy("fetched_at").collect()
        )
        stops = read_table(spark, f"{tmp_path}/stops").selectExpr(
            "day(fetch_date)", "stop_name"
        )
        to_reload = result.figures["to_reload"]
        return [row.status for row in statuses], sorted(stops.collect()), to_reload

    return run


def test_late_feed_marks_next_skipped_feed_as_changed(ingest):
    first = ingest(
        *delivery(make_timestamp(1), "A"),
        *delivery(make_timestamp(15), "A"),
        *delivery(make_timestamp(22), "A"),
    )
    assert first == (["written", "unchanged", "unchanged"], [(1, "A")], 0)
    late = ingest(*delivery(make_timestamp(8), "B"))
    assert late == (["written"] * 3 + ["unchanged"], [(1, "A"), (8, "B"), (15, "A")], 0)


def test_skipped_feed_is_flagged_for_reload_when_content_is_overwritten(ingest):
    ingest(*delivery(make_timestamp(1, 9), "A"), *delivery(make_timestamp(15), "A"))
    assert ingest(*delivery(make_timestamp(1, 12), "B")) == (
        ["written", "written", "unchanged"],
        [(1, "B")],
        1,
    )
    assert ingest(*delivery(make_timestamp(15), "A")) == (
        ["written"] * 3,
        [(1, "B"), (15, "A")],
        0,
    )


def test_backfill_rerun_with_new_rows_does_not_double_count(spark, tmp_path):
    def run_backfill(rows):
        incidents = spark.createDataFrame(rows, SCHEMAS["incidents"])
        table = backfill(
            incidents, f"{tmp_path}/offenses", f"{tmp_path}/side", loads=1
        ).table
        return sorted(
            table.select("incident_id", "file_month", "version_count").collect()
        )

    history = [report("a"), report("a"), report("a", 2), report("b", 2), report(None)]
    assert run_backfill(history) == [("a", 2, 3), ("b", 2, 1)]
    extended_history = [*history, report("b", 2), report("a", 3), report("c", 3)]
    assert run_backfill(extended_history) == [("a", 3, 4), ("b", 2, 2), ("c", 3, 1)]
    assert read_table(spark, f"{tmp_path}/side").count() == 1


def test_single_row_upsert_reads_only_affected_shard(spark, tmp_path):
    def upsert(load_id, rows):
        incidents = spark.createDataFrame(rows, SCHEMAS["incidents"])
        return upsert_load(
            incidents, load_id, f"{tmp_path}/offenses", f"{tmp_path}/side"
        )

    upsert("first", [report("a")])
    affected_shards = list(tmp_path.glob("offenses/shard=*"))
    upsert("many", [report(str(number)) for number in range(40)])
    corrupt_files_except(tmp_path / "offenses", affected_shards)
    assert upsert("one", [report("a", 2)]).figures["partitions"] == 1


def make_stream_runner(spark, tmp_path, table, run_stream):
    """Return a function that writes rows to the landing directory and runs the stream."""
    landing_dir = tmp_path / f"{table}.parquet"
    landing_dir.mkdir()

    def run(*rows):
        write_rows(
            landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
            table,
            list(rows),
        )
        return run_stream(load_stream(spark, str(tmp_path), table), f"{tmp_path}/state")

    return run


def test_single_incident_batch_reads_only_affected_week_partition(
    spark, source, tmp_path
):
    def run_stream(stream, state_dir):
        return run_weekly_counts_stream(stream, source("neighborhoods"), state_dir)

    run = make_stream_runner(spark, tmp_path, "incidents", run_stream)
    run(report("a"))
    affected_partitions = sorted(tmp_path.glob("state/*/week_number=*"))
    run(report("b", day="2024-01-03"), report("c", day="2024-01-14"))
    corrupt_files_except(tmp_path / "state", affected_partitions)
    run(report("d", day="2024-01-13"))
    counts = spark.read.parquet(str(affected_partitions[-1])).select(
        "week_start", "incident_count"
    )
    assert counts.collect() == [(date(2024, 1, 7), 2)]


def test_single_delivery_batch_reads_only_affected_agency_shard(spark, tmp_path):
    run = make_stream_runner(spark, tmp_path, "transit_files", follow_deliveries)
    run(*delivery(make_timestamp(1), "A"))
    affected_shards = sorted(tmp_path.glob("state/*/shard=*"))
    run(
        *(
            member
            for agency in "vwxyz"
            for member in delivery(make_timestamp(1), "A", agency)
        )
    )
    corrupt_files_except(tmp_path / "state", affected_shards)
    run(*delivery(make_timestamp(8), "A"))
    bus_df = spark.read.parquet(str(affected_shards[0])).filter("agency = 'bus'")
    assert bus_df.select("complete_count", "unchanged_count").collect() == [(1, 1)]
