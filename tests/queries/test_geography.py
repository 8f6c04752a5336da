"""Test the boundary, overlay and census queries against brute-force pairwise clipping."""

import numpy as np
import pytest

from areal.plans.geography import boundaries, metrics, overlay
from areal.plans.incidents.features import crime_month_tract_income, crime_rate_per_1000
from tests.support import plain_geometry as geometry
from tests.support import plain_jobs as plain
from tests.support.compare import (
    assert_same_rows,
    group_by_key,
    index_by_key,
    select_columns,
    with_query_result,
)
from tests.support.plain_geometry import FEET, UTM_METRES

# The two projection implementations differ by nanometres, which gives this relative error
# on the thinnest intersection.
TOLERANCE = 1e-6


@with_query_result(boundaries.boundary_layer_build)
def test_boundary_layer_preserves_vertices(result, data):
    layer = index_by_key(result, "neighborhood_id")
    sources = [
        row for row in data.rows("neighborhoods") if row["land_use"] == "residential"
    ]
    assert len(layer) == len(sources)
    for source in sources:
        row = layer[int(source["nhd_num"])]
        expected = geometry.rings_to_points(source["rings"], FEET.to_degrees)
        extent = [row[name] for name in ("min_lon", "min_lat", "max_lon", "max_lat")]
        assert row["neighborhood_name"] == source["nhd_name"]
        assert row["vertex_count"] == sum(map(len, expected))
        if not expected:
            assert row["rings"] is None and extent == [None] * 4
            continue
        assert extent == pytest.approx(geometry.bounds(expected), abs=1e-11, rel=0)
        for ring, expected_ring in zip(
            geometry.rings_to_points(row["rings"]), expected, strict=True
        ):
            np.testing.assert_allclose(ring, expected_ring, atol=1e-11, rtol=0)


@with_query_result(boundaries.polygon_measures)
def test_polygon_measures(result, data):
    measures = ["area_m2", "perimeter_m", "centroid_easting", "centroid_northing"]
    expected = []
    for layer in ("neighborhoods", "tracts", "flood_zones"):
        for shape_id, rings in plain.shapes_in_metres(data, layer).items():
            sizes = (
                [geometry.area(rings), geometry.perimeter(rings)]
                if rings
                else [None, None]
            )
            centroid = geometry.centroid(rings) if sizes[0] else [None, None]
            measure_values = dict(zip(measures, [*sizes, *centroid], strict=True))
            expected.append({"layer": layer, "shape_id": shape_id, **measure_values})
    assert_same_rows(result, expected, measures, 1e-8)


@with_query_result(overlay.tract_overlay_build)
def test_tract_overlay(result, data):
    area_columns = ["tract_area_m2", "intersect_area_m2", "area_weight"]
    assert_same_rows(result, plain.overlay(data), area_columns, TOLERANCE)


@with_query_result(overlay.tract_weight_sums)
def test_weight_sums(result, data):
    pairs = group_by_key(plain.overlay(data), lambda row: row["geoid"])
    expected = []
    for tract in data.rows("tracts"):
        weights = [pair["area_weight"] for pair in pairs.get(tract["geoid"], [])]
        total = sum(weights)
        coverage = "partial" if total < 0.99 else "excess" if total > 1.01 else "full"
        if tract["countyfp"] in ("189", "510"):
            expected.append(
                {
                    "geoid": tract["geoid"],
                    "neighborhood_count": len(weights),
                    "weight_sum": total,
                    "coverage": coverage if weights else "none",
                }
            )
    assert_same_rows(result, expected, ["weight_sum"])


@with_query_result(overlay.flood_share_by_zone)
def test_flood_shares(result, data):
    assert_same_rows(
        result, plain.flood_shares(data), ["flood_area_m2", "flood_share"], TOLERANCE
    )


@with_query_result(overlay.overlay_piece_shapes)
def test_overlay_pieces_match_intersections(result, data):
    pieces = index_by_key(result, "geoid", "neighborhood_id")
    pairs = index_by_key(plain.overlay(data), "geoid", "neighborhood_id")
    assert pieces.keys() == pairs.keys()
    for (geoid, neighborhood_id), piece in pieces.items():
        rings = geometry.rings_to_points(piece["rings"], UTM_METRES.from_degrees)
        assert piece["area_weight"] == pytest.approx(
            pairs[geoid, neighborhood_id]["area_weight"]
        )
        assert geometry.area(rings) == pytest.approx(
            pairs[geoid, neighborhood_id]["intersect_area_m2"], abs=0.01
        )
        for stored_ring, ring in zip(
            geometry.rings_to_points(piece["rings"]), rings, strict=True
        ):
            assert len(stored_ring) > 3 and stored_ring[0] == stored_ring[-1]
            assert geometry.area([stored_ring]) * geometry.area([ring]) > 0
        vertices = [vertex for ring in rings for vertex in ring]
        for table, key in (("tracts", geoid), ("neighborhoods", str(neighborhood_id))):
            assert (
                geometry.max_distance_outside(
                    plain.shapes_in_metres(data, table)[key], vertices
                )
                < 1e-3
            )


@with_query_result(metrics.neighborhood_census_metrics)
def test_census_metrics(result, data):
    metric_columns = ["median_income", "housing_cost_burden", "flood_zone_pct"]
    assert_same_rows(result, plain.census_metrics(data), metric_columns, TOLERANCE)


@with_query_result(metrics.neighborhood_population)
def test_population(result, data):
    renters = plain.tract_values(data, "renter_households")
    expected = [
        {
            "neighborhood_name": name,
            "population": plain.weighted_sum(populations),
            "renter_households": plain.weighted_sum(renters[name][1]),
            "tract_count": tract_count,
            "tracts_without_population": tract_count - len(populations),
        }
        for name, (tract_count, populations) in plain.tract_values(
            data, "population"
        ).items()
    ]
    assert_same_rows(result, expected, ["population", "renter_households"], TOLERANCE)


@with_query_result(crime_rate_per_1000)
def test_crime_rates(result, data):
    tract_populations = plain.tract_values(data, "population")
    expected = []
    rates = {
        "crime_rate_per_1000": "total_incidents",
        "violent_rate_per_1000": "violent_count",
    }
    for month in data.stated("crime_months"):
        population = plain.weighted_sum(
            tract_populations.get(month["neighborhood"], (0, []))[1]
        )
        expected.append(
            select_columns(
                month, "neighborhood", "file_year", "file_month", *rates.values()
            )
            | {"population": population}
            | {
                rate_column: (
                    month[count_column] / population * 1000 if population else None
                )
                for rate_column, count_column in rates.items()
            }
        )
    assert_same_rows(result, expected, ["population", *rates], TOLERANCE)


@with_query_result(crime_month_tract_income)
def test_crime_with_tract_income(result, data):
    incomes = plain.tract_values(data, "median_income")
    expected = []
    for month in data.stated("crime_months"):
        values = incomes.get(month["neighborhood"], (0, []))[1]
        income = (plain.weighted_mean(values) + 0.5 + 1e-9) // 1 if values else None
        expected.append(
            month
            | {"median_income_weighted": income, "tract_count": len(values) or None}
        )
    assert_same_rows(result, expected)
