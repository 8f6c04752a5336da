"""Test the parcel and transit access queries against brute-force reference implementations."""

import statistics
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest

from areal.plans.parcels import ingest, reports, surroundings
from areal.plans.quality.inputs import raw_null_rates
from areal.plans.serving.livability import address_livability_lookup
from areal.plans.transit import access
from tests.support import plain_geometry as geometry
from tests.support import plain_jobs as plain
from tests.support.compare import (
    assert_quantile,
    assert_same_rows,
    group_by_key,
    index_by_key,
    select_columns,
    with_query_result,
)

COORDINATE_COLUMNS = ["longitude", "latitude"]


def as_complex(points):
    return np.reshape(points, (-1, 2)) @ (1, 1j)


def located_parcels(data):
    rows = [row for row in plain.parcels(data) if row["latitude"] is not None]
    points = geometry.UTM_METRES.from_degrees(
        [(row["longitude"], row["latitude"]) for row in rows]
    )
    return zip(rows, as_complex(points), strict=True)


@with_query_result(ingest.parcel_ingest)
def test_parcel_snapshot(result, data):
    assert result.filter("source_label IS NULL OR ingested_at IS NULL").isEmpty()
    assert_same_rows(
        result.drop("source_label", "ingested_at"),
        plain.parcels(data),
        COORDINATE_COLUMNS,
        1e-12,
    )


@with_query_result(raw_null_rates)
def test_null_rates(result, data):
    parcel_columns = [
        "parcel_id",
        "address",
        "neighborhood",
        "ward",
        *COORDINATE_COLUMNS,
    ]
    parcel_columns += ["appraised_value", "assessed_value", "is_vacant"]
    datasets = {
        "incidents": (data.rows("incidents"), plain.COLUMNS),
        "parcels": (plain.parcels(data), parcel_columns),
        "stops": (
            data.stated("transit_stops_current"),
            ["stop_id", "stop_name", "stop_lat", "stop_lon"],
        ),
    }
    expected = []
    for dataset, (rows, columns) in datasets.items():
        for column in columns:
            null_count = sum(row[column] is None for row in rows)
            unrounded_pct = Decimal(100 * null_count) / max(len(rows), 1)
            null_pct = float(unrounded_pct.quantize(Decimal("0.01"), ROUND_HALF_UP))
            expected.append(
                {
                    "dataset": dataset,
                    "column_name": column,
                    "row_count": len(rows),
                    "null_count": null_count,
                    "null_pct": null_pct if rows else None,
                }
            )
    assert_same_rows(result, expected)


@with_query_result(address_livability_lookup)
def test_address_lookup(result, data):
    names = plain.residential_names(data)
    ranking = index_by_key(data.stated("livability_ranking"), "neighborhood")
    metric_columns = [
        "livability_score",
        "livability_rank",
        "total_violent",
        "total_property",
    ]
    metric_columns += ["total_drug", "vacancy_rate", "median_income"]
    expected = []
    for parcel in plain.parcels(data):
        name = names.get(parcel["neighborhood"])
        expected.append(
            select_columns(parcel, "parcel_id", "address", *COORDINATE_COLUMNS)
            | {"neighborhood_name": name}
            | {column: ranking.get(name, {}).get(column) for column in metric_columns}
        )
    assert_same_rows(result, expected, COORDINATE_COLUMNS)


@with_query_result(surroundings.parcel_flood_exposure)
def test_flood_exposure(result, data):
    hazard_zones = {
        row["fld_ar_id"]: geometry.rings_to_points(row["rings"])
        for row in data.rows("flood_zones")
        if row["sfha_tf"] == "T"
    }
    points = list(
        {(row["longitude"], row["latitude"]) for row, _ in located_parcels(data)}
    )
    zone_by_point = dict(
        zip(points, geometry.min_covering_keys(hazard_zones, points), strict=True)
    )
    expected = []
    for code, rows in group_by_key(
        plain.parcels(data), lambda row: row["neighborhood"]
    ).items():
        exposed = [
            row
            for row in rows
            if zone_by_point.get((row["longitude"], row["latitude"]))
        ]
        expected.append(
            {
                "neighborhood": code,
                "parcel_count": len(rows),
                "located_count": sum(row["latitude"] is not None for row in rows),
                "exposed_count": len(exposed),
                "exposed_assessed_value": sum(
                    max(row["assessed_value"] or 0, 0) for row in exposed
                ),
            }
        )
    assert_same_rows(result, expected, ["exposed_assessed_value"])


@with_query_result(surroundings.parcel_nearest_stop)
def test_nearest_stop(result, data):
    stops = sorted(
        plain.stops(data),
        key=lambda s: (s["agency"], s["stop_id"] is None, s["stop_id"]),
    )
    stop_points = as_complex(
        geometry.UTM_METRES.from_degrees([stop["point"] for stop in stops])
    )
    expected = []
    for parcel, parcel_point in located_parcels(data):
        nearest = dict.fromkeys(["agency", "stop_id", "distance_m"])
        if stops:
            distances = np.abs(stop_points - parcel_point).round(7)
            nearest = select_columns(stops[distances.argmin()], "agency", "stop_id")
            nearest["distance_m"] = distances.min()
        expected.append(select_columns(parcel, "parcel_id", "address") | nearest)
    assert_same_rows(result, expected, ["distance_m"], 1e-6)


@with_query_result(surroundings.incidents_near_parcels)
def test_nearby_incidents(result, data):
    incidents = np.sort(as_complex(plain.incident_points(data)))
    expected = []
    for parcel, point in located_parcels(data):
        candidates = incidents[
            slice(*np.searchsorted(incidents, [point - 101, point + 101]))
        ]
        expected.append(
            select_columns(parcel, "parcel_id", "address")
            | {
                "vacant": parcel["is_vacant"] in ("Y", "y"),
                "nearby_incidents": int((np.abs(candidates - point) <= 100).sum()),
            }
        )
    assert_same_rows(result, expected)


@with_query_result(reports.assessed_value_distribution)
def test_assessed_value_distribution(result, data):
    records = [
        row
        for row in data.rows("land_records")
        if plain.number(row["asmttotal"]) is not None
    ]
    groups = group_by_key(records, lambda row: ("zoning", row["zoning"]))
    groups |= group_by_key(records, lambda row: ("region", None))
    actual = index_by_key(result, "area_level", "zoning")
    assert actual.keys() == groups.keys()
    for key, row in actual.items():
        values = [plain.number(record["asmttotal"]) for record in groups[key]]
        assert row["value_count"] == len(values)
        assert (row["min_value"], row["max_value"]) == (min(values), max(values))
        assert row["mean_value"] == pytest.approx(statistics.fmean(values), rel=1e-12)
        for percentile in (25, 50, 75):
            assert_quantile(row[f"p{percentile}"], values, percentile / 100)


@with_query_result(access.stops_per_neighborhood)
def test_stops_per_neighborhood(result, data):
    stops = group_by_key(plain.stops(data), lambda stop: stop["nhd_name"])
    expected = []
    for neighborhood in data.rows("neighborhoods"):
        rows_by_stop = group_by_key(
            stops.get(neighborhood["nhd_name"], []),
            lambda s: (s["agency"], s["stop_id"]),
        )
        expected.append(
            {
                "neighborhood_name": neighborhood["nhd_name"],
                "land_use": neighborhood["land_use"],
                "stop_count": len(rows_by_stop),
                "accessible_stop_count": sum(
                    any(stop["wheelchair_boarding"] == "1" for stop in rows)
                    for rows in rows_by_stop.values()
                ),
            }
        )
    assert_same_rows(result, expected)


@with_query_result(access.transit_gap_depth)
def test_gap_depth_matches_breadth_first_search(result, data):
    edges = data.stated("adjacent_neighborhoods")
    served = {stop["nhd_name"] for stop in plain.stops(data)} - {None}
    visited, frontier = {}, {name: (0, name) for name in served}
    while frontier:
        visited |= frontier
        out_edges = [
            e for e in edges if e["here"] in frontier and e["there"] not in visited
        ]
        frontier = {
            neighbor: min(
                (frontier[e["here"]][0] + 1, frontier[e["here"]][1]) for e in in_edges
            )
            for neighbor, in_edges in group_by_key(
                out_edges, lambda edge: edge["there"]
            ).items()
        }
    actual = index_by_key(result, "neighborhood_name")
    depths = {
        name: (row["border_crossings"], row["nearest_served"])
        for name, row in actual.items()
    }
    assert depths == {
        row["nhd_name"]: visited.get(row["nhd_name"], (None, None))
        for row in data.rows("neighborhoods")
    }
