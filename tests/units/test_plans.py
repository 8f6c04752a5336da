"""Query plan tests for predicate pushdown, column pruning and JVM-only execution of main jobs."""

import re
from datetime import timedelta
from functools import partial

import pytest

from areal.plans.geography.overlay import load_overlay
from areal.plans.incidents.features import load_crime_months
from areal.plans.incidents.ingest import incident_rows
from areal.plans.incidents.rules import in_file_months
from areal.plans.parcels.surroundings import parcel_nearest_stop
from areal.plans.serving.livability import (
    least_livable_neighborhoods,
    weighted_livability,
)
from areal.plans.transit.feeds import STOPS, current_rows
from areal.plans.transit.reports import busiest_routes, stop_changes
from areal.sources.tables import load
from tests.support.awkward import make_timestamp
from tests.support.compare import get_executed_plan
from tests.support.tables import write_rows


@pytest.fixture(autouse=True)
def whole_scan_descriptions(settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})


def test_crime_months_prunes_unused_columns(spark, awkward_data):
    plan = get_executed_plan(load_crime_months(spark, awkward_data.path))
    read_schemas = " ".join(re.findall(r"ReadSchema: (\S+)", plan))
    assert "ucr_category" in read_schemas and not re.search(
        "address|description|rings", read_schemas
    )


def test_filters_are_pushed_to_the_scan(spark, awkward_data):
    assert "EqualTo(member_name,trips.txt)" in get_executed_plan(
        busiest_routes(spark, awkward_data.path)
    )
    df = load(spark, awkward_data.path, "incidents").where(
        in_file_months((2024, 3), (2025, 1))
    )
    assert "GreaterThanOrEqual(file_month,3)" in get_executed_plan(df)


def parsed_incident_files(spark, data_dir):
    return incident_rows(
        *(load(spark, data_dir, name) for name in ("incident_files", "code_lists"))
    )


@pytest.mark.parametrize(
    "query",
    [
        parsed_incident_files,
        load_overlay,
        parcel_nearest_stop,
        least_livable_neighborhoods,
        weighted_livability,
    ],
)
def test_plan_has_no_cross_join_python_udf_or_unpartitioned_window(
    spark, awkward_data, query
):
    plan = get_executed_plan(query(spark, awkward_data.path))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InArrow|InPandas", plan
    )
    assert not re.search(r"windowspecdefinition\(\S+ (ASC|DESC)", plan)


@pytest.mark.parametrize("job", [stop_changes, partial(current_rows, table=STOPS)])
def test_feed_bodies_are_never_broadcast_sorted_or_shuffled(
    spark, tmp_path, capsys, job
):
    body = "stop_id,stop_name,stop_lat,stop_lon\n" + "1,Mill,38,-90\n" * 2000
    files = [
        dict(
            file_id=n,
            agency="bus",
            fetched_at=make_timestamp(1) + timedelta(n),
            member_name="stops.txt",
        )
        | {"body": body + "2,New,38,-90" * (n == 299)}
        for n in range(300)
    ]
    write_rows(tmp_path / "transit_files.parquet", "transit_files", files)
    result = job(load(spark, str(tmp_path), "transit_files"))
    assert "2" in {row.stop_id for row in result.collect()}
    result.explain("formatted")
    operators = capsys.readouterr().out.split("\n\n")
    expensive_ops = [
        op
        for op in operators
        if re.match(r"\s*\(\d+\) \w*(Exchange|Aggregate|Sort)", op)
    ]
    assert expensive_ops and not any("body#" in op for op in expensive_ops)
