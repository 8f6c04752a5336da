"""Tests for the full refresh pipeline and the CLI."""

import json

import pytest

from areal import cli
from areal.plans import refresh
from areal.sources.storage import read_table
from tests.support import plain_jobs as plain
from tests.support.compare import (
    assert_same_rows,
    index_by_key,
    select_columns,
    collect_rows,
)
from tests.support.stops import Stopped, inject_failure
from tests.support.tables import write_tables


def expected_ranking(data, tables_dir):
    """Compute the expected ranking, using reference implementations for the upstream stages."""
    column_mapping = {"nbrhd": "neighborhood", "vacantland": "is_vacant"}
    reference_tables = {
        "incidents": plain.reloaded_incidents(data),
        "land_records": [
            {column: parcel[name] for column, name in column_mapping.items()}
            | {"asmttotal": str(parcel["assessed_value"])}
            for parcel in plain.parcels(data)
        ],
        "neighborhood_sheet": [
            {
                "nhd_name": row["neighborhood_name"],
                "income": row["median_income"],
                "housing_cost_burden_ratio": row["housing_cost_burden"],
                "flood_zone_pct": row["flood_zone_pct"],
            }
            for row in plain.census_metrics(data)
        ],
    }
    unchanged = {
        name: data.rows(name)
        for name in ("neighborhoods", "code_lists", "weather_pages")
    }
    tables = write_tables(tables_dir, reference_tables | unchanged)
    examples = index_by_key(tables.stated("model_examples"), "neighborhood")
    return [
        row | {"split": plain.assign_split(name) if name in examples else None}
        for name, row in index_by_key(
            tables.stated("livability_ranking"), "neighborhood"
        ).items()
    ]


def assert_ranking(result, expected):
    rows = collect_rows(result)
    expected_rows = [select_columns(row, *result.columns) for row in expected]
    assert_same_rows(rows, expected_rows, ["median_income", "flood_zone_pct"], 1e-7)


def test_full_refresh(spark, data, tmp_path):
    assert_ranking(
        refresh.full_refresh(spark, data.path), expected_ranking(data, tmp_path)
    )


def test_refresh_resumes_after_failure_and_starts_new_run_after_success(
    spark, awkward_data, tmp_path
):
    output = tmp_path / "warehouse"
    with inject_failure(refresh, "build_crime_features"), pytest.raises(Stopped):
        refresh.refresh(spark, awkward_data.path, str(output))
    records = {
        path.stem: json.loads(path.read_text())
        for path in output.glob("_runs/1/*.json")
    }
    assert records["crime_features"]["outcome"] == "failed"
    assert records["parcels"]["rows"] == len(plain.parcels(awkward_data))
    assert "summary" not in records and not (output / "serving").exists()

    raw_files = set(output.glob("raw/**/*"))
    expected = expected_ranking(awkward_data, tmp_path)
    resumed = refresh.refresh(spark, awkward_data.path, str(output))
    assert_ranking(resumed.table, expected)
    assert {record["outcome"] for record in resumed.figures.values()} == {"complete"}
    assert set(output.glob("raw/**/*")) == raw_files

    assert cli.main(["refresh", awkward_data.path, str(output)]) == 0
    assert (output / "_runs/2/ranking.json").exists()
    serving_df = read_table(spark, f"{output}/serving/ranking")
    assert_ranking(serving_df.select(*resumed.table.drop("split").columns), expected)


def test_cli_lists_queries_and_writes_results(spark, awkward_data, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert "heat_waves" in capsys.readouterr().out
    assert (
        cli.main(["query", "heat_waves", awkward_data.path, "--output", str(tmp_path)])
        == 0
    )
    assert_same_rows(
        read_table(spark, str(tmp_path)), awkward_data.stated("heat_waves")
    )


def test_stream_restarted_from_checkpoint_processes_input_once(
    spark, awkward_data, tmp_path
):
    command = ["query", "stream_crime_month_features", awkward_data.path]
    for _ in range(2):
        assert (
            cli.main(
                [*command, "--state", str(tmp_path), "--output", f"{tmp_path}/out"]
            )
            == 0
        )
    assert [batch.name for batch in tmp_path.glob("checkpoint/commits/[0-9]*")] == ["0"]
    assert_same_rows(
        read_table(spark, f"{tmp_path}/out"), awkward_data.stated("crime_months")
    )
