"""End-to-end CLI tests, from synthetic downloads to the published ranking."""

import json

from areal import cli
from areal.plans.gather import read_landing_table
from areal.sources.storage import read_table
from tests.support.downloads import land, make_layer_members, make_zip
from tests.support.plain_geometry import box

WEST, EAST, PARK = (box(x, 38.6, x + 0.01, 38.61) for x in (-90.30, -90.28, -90.26))


def layer(columns, rows, rings=None):
    return make_zip(make_layer_members(columns, rows, rings))


def make_downloads():
    neighborhood_rows = [("1", "Westé"), ("2", "East"), ("3", "Green")]
    parcel_rows = [
        ("01", "1 Main", "1", "1", "5", "10", "N"),
        ("02", "2 Main", "2", "1", "5", "5", "Y"),
    ]
    census_rows = [["B19013_001E", "state", "county", "tract"]]
    census_rows += [["60000", "29", "510", "000001"], ["30000", "29", "510", "000002"]]
    incidents_csv = "No.,Neighborhood\n1,Westé\n2,E.\n3,East\n4,Green"
    weather_records = [{"STATION": "S", "DATE": "2024-05-01", "TMAX": "20"}]
    gtfs_feed = {
        "stops.txt": "stop_id,stop_name,stop_lat,stop_lon\n1,Mill,38.605,-90.295",
        "routes.txt": "route_id,route_short_name,route_long_name,route_type\nR,1,Loop,3",
        "trips.txt": "route_id,service_id,trip_id\nR,WK,1",
    }
    return {
        "neighborhoods/a.zip": layer(
            "NHD_NUM NHD_NAME", neighborhood_rows, [WEST, EAST, PARK]
        ),
        "neighborhood_notes/a.csv": b"nhd_name,land_use,spelling\nGreen,park,\nEast,,E.\n",
        "tracts/a.zip": layer(
            "GEOID COUNTYFP",
            [("29510000001", "510"), ("29510000002", "510")],
            [WEST, EAST],
        ),
        "flood_zones/a.zip": layer(
            "FLD_AR_ID FLD_ZONE SFHA_TF", [("z", "AE", "T")], [EAST]
        ),
        "parcel_shapes/a.zip": layer("Handle", [("01",)], [WEST]),
        "land_records/a.zip": layer(
            "HANDLE SITEADDR NBRHD WARD ASMTLAND ASMTTOTAL VACANTLAND", parcel_rows
        ),
        "code_lists/a.csv": b"list_name,code,mapped_to\nheader,no,incident_id\n",
        "incident_files/city/May2024.csv": incidents_csv.encode(),
        "census_files/a.json": json.dumps(census_rows).encode(),
        "weather_pages/field/main/0.json": json.dumps(weather_records).encode(),
        "transit_files/bus/20240501T000000Z.zip": make_zip(gtfs_feed),
    }


def test_cli_builds_ranking_from_downloads(spark, tmp_path):
    for name, content in make_downloads().items():
        land(tmp_path / "landing", name, content)
    assert cli.main(["gather", f"{tmp_path}/landing", f"{tmp_path}/data"]) == 0
    assert cli.main(["refresh", f"{tmp_path}/data", f"{tmp_path}/out"]) == 0
    ranking_df = read_table(spark, f"{tmp_path}/out/serving/ranking").select(
        "neighborhood",
        "total_incidents",
        "median_income",
        "avg_high_temp_f",
        "livability_score",
    )
    assert set(ranking_df.collect()) == {
        ("Westé", 1, 60000, 68, 100),
        ("East", 2, 30000, 68, 0),
    }


def test_layer_missing_required_column_is_rejected(spark, tmp_path):
    land(tmp_path, "tracts/a.zip", layer("GEOID", [("29510000001",)], [WEST]))
    status_df, records_df = read_landing_table(spark, str(tmp_path), "tracts")
    assert status_df.first().fault == "missing_column" and records_df.isEmpty()
