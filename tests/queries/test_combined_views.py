"""Test multi-source queries against row-by-row reference implementations."""

import hashlib
import io
import re
import statistics
import string
import zipfile
from contextlib import suppress

import numpy as np
import pytest

from areal.plans.geography.metrics import neighborhood_metrics_layer
from areal.plans.incidents.addresses import incident_address_geocode
from areal.plans.parcels.surroundings import vacancy_crime_gradient
from areal.plans.quality.outputs import derived_null_rates
from areal.plans.serving.tracts import tract_profile
from areal.plans.serving.transit import neighborhood_transit_access
from areal.plans.transit.archives import transit_archive_read
from tests.queries.test_parcels_and_stops import as_complex, located_parcels
from tests.support import plain_geometry as geometry
from tests.support import plain_jobs as plain
from tests.support.compare import (
    assert_same_rows,
    group_by_key,
    index_by_key,
    select_columns,
    with_query_result,
    collect_rows,
)


def mean(values):
    values = list(values)
    return statistics.fmean(values) if values else None


def is_vacant(parcel):
    return parcel["is_vacant"] in ("Y", "y")


def place_of(row):
    return row["longitude"], row["latitude"]


def assert_rows(result, expected, tolerance=1e-6):
    """Assert that `result` matches `expected` (tuples in column order), with a tolerance for doubles."""
    double_columns = [name for name, dtype in result.dtypes if dtype == "double"]
    expected_rows = (dict(zip(result.columns, row, strict=True)) for row in expected)
    assert_same_rows(result, expected_rows, double_columns, tolerance)


@with_query_result(transit_archive_read)
def test_feed_members_match_archive_contents(result, data):
    members_by_archive = group_by_key(
        collect_rows(result), lambda row: row["archive_id"]
    )
    for archive in data.rows("transit_archives"):
        body, expected_crcs = archive["body"], {}
        with suppress(zipfile.BadZipFile):
            entries = zipfile.ZipFile(io.BytesIO(body)).infolist()
            expected_crcs = {
                entry.filename: entry.CRC for entry in entries if not entry.is_dir()
            }
        members = index_by_key(
            members_by_archive.pop(archive["archive_id"]), "member_name"
        )
        assert members.keys() == (expected_crcs.keys() or {None})
        for name, row in members.items():
            assert row["archive_md5"] == (
                None if body is None else hashlib.md5(body).hexdigest()
            )
            assert (row["body"] is not None) == (row["status"] == "ok")
            if row["status"] == "ok":
                texts = (bom + row["body"] for bom in ("", "\ufeff"))
                assert expected_crcs[name] in (
                    zipfile.crc32(text.encode()) for text in texts
                )
    assert not members_by_archive


@with_query_result(neighborhood_metrics_layer)
def test_metrics_layer(result, data):
    neighborhoods = index_by_key(data.rows("neighborhoods"), "nhd_name")
    expected = []
    layer = index_by_key(result, "neighborhood_name")
    for name, row in index_by_key(
        plain.census_metrics(data), "neighborhood_name"
    ).items():
        code = neighborhoods[name]["nhd_num"]
        rings = neighborhoods[name]["rings"]
        area = geometry.area(plain.shapes_in_metres(data, "neighborhoods")[code])
        expected.append(
            (int(code), name, area, *select_columns(row, *result.columns[-3:]).values())
        )
        expected_points = np.concatenate(
            geometry.rings_to_points(rings, geometry.FEET.to_degrees)
        )
        actual_points = np.concatenate(geometry.rings_to_points(layer[name]["rings"]))
        np.testing.assert_allclose(actual_points, expected_points, atol=1e-11, rtol=0)
    assert_rows(result.drop("rings"), expected)


@with_query_result(neighborhood_transit_access)
def test_transit_access(result, data):
    stops = plain.stops(data)
    names = plain.residential_names(data)
    stop_points = as_complex(
        geometry.UTM_METRES.from_degrees([stop["point"] for stop in stops])
    )
    parcels_by_neighborhood = group_by_key(
        located_parcels(data), lambda parcel: names.get(parcel[0]["neighborhood"])
    )
    tract_populations = plain.tract_values(data, "population")
    expected = []
    for name, row in index_by_key(
        data.stated("livability_ranking"), "neighborhood"
    ).items():
        neighborhood_stops = [stop for stop in stops if stop["nhd_name"] == name]
        stop_count = len(
            {(stop["agency"], stop["stop_id"]) for stop in neighborhood_stops}
        )
        accessible_stops = {
            (s["agency"], s["stop_id"])
            for s in neighborhood_stops
            if s["wheelchair_boarding"] == "1"
        }
        population = plain.weighted_sum(tract_populations.get(name, (0, []))[1])
        stop_distances = [
            np.abs(stop_points - point).min(initial=np.inf)
            for _, point in parcels_by_neighborhood.get(name, [])
        ]
        expected.append(
            (
                *select_columns(
                    row, "neighborhood", "livability_score", "livability_rank"
                ).values(),
                stop_count,
                len(accessible_stops),
                1000 * stop_count / population if population else None,
                len(stop_distances),
                statistics.median(stop_distances) if stop_distances and stops else None,
                mean(distance <= 400 for distance in stop_distances),
            )
        )
    assert_rows(result, expected)


@with_query_result(tract_profile)
def test_tract_profile(result, data):
    tracts = [row for row in data.rows("tracts") if row["countyfp"] in ("189", "510")]
    shapes = {row["geoid"]: geometry.rings_to_points(row["rings"]) for row in tracts}

    def group_by_tract(rows):
        points = [point for point in set(map(place_of, rows)) if None not in point]
        geoids = dict(
            zip(points, geometry.min_covering_keys(shapes, points), strict=True)
        )
        return group_by_key(rows, lambda row: geoids.get(place_of(row)))

    incidents = group_by_tract(
        [row for row in data.stated("standard_incidents") if row["counted"]]
    )
    parcels = group_by_tract(plain.parcels(data))
    census = index_by_key(data.stated("census_ingest"), "geoid")
    projected_shapes = plain.shapes_in_metres(data, "tracts")
    expected = []
    flood_areas = geometry.intersection_areas(
        projected_shapes, plain.shapes_in_metres(data, "flood_zones"), 1
    )
    for geoid in shapes:
        tract_incidents, tract_parcels = incidents.get(geoid, []), parcels.get(
            geoid, []
        )
        estimates = census.get(geoid, {})
        population = estimates.get("population")
        area = geometry.area(projected_shapes[geoid])
        expected.append(
            (
                geoid,
                len(tract_incidents),
                mean(
                    incident["crime_type"] == "violent" for incident in tract_incidents
                ),
                len(tract_parcels),
                mean(map(is_vacant, tract_parcels)),
                mean(
                    parcel["assessed_value"]
                    for parcel in tract_parcels
                    if (parcel["assessed_value"] or 0) > 0
                ),
                population,
                estimates.get("median_income"),
                1000 * len(tract_incidents) / population if population else None,
                (
                    sum(flood_areas[pair] for pair in flood_areas if pair[0] == geoid)
                    / area
                    if area
                    else None
                ),
            )
        )
    assert_rows(result, expected)


@with_query_result(vacancy_crime_gradient)
def test_vacancy_crime_gradient(result, data):
    incident_points = as_complex(plain.incident_points(data))
    names = plain.residential_names(data)
    parcels_by_neighborhood = group_by_key(
        located_parcels(data), lambda parcel: parcel[0]["neighborhood"]
    )
    expected = []
    for code in parcels_by_neighborhood.keys() & names.keys():
        counts = [
            (is_vacant(parcel), (np.abs(incident_points - point) <= 100).sum())
            for parcel, point in parcels_by_neighborhood[code]
        ]
        groups = [
            [count for flag, count in counts if flag == group_flag]
            for group_flag in (True, False)
        ]
        vacant_mean, occupied_mean = map(mean, groups)
        difference = vacant_mean - occupied_mean if all(groups) else None
        ratio = vacant_mean / occupied_mean if all(groups) and occupied_mean else None
        expected.append(
            (
                int(code),
                names[code],
                *map(len, groups),
                vacant_mean,
                occupied_mean,
                difference,
                ratio,
            )
        )
    assert_rows(result, expected)


@with_query_result(derived_null_rates)
def test_derived_null_rates(result, data):
    rates = index_by_key(result, "dataset", "column_name")
    assert len(rates) == 41
    for dataset, rows in group_by_key(
        rates.values(), lambda row: row["dataset"]
    ).items():
        table = data.stated(
            "model_examples" if dataset == "ml_feature_table" else dataset
        )
        for row in rows:
            null_count = sum(
                record.get(row["column_name"], 0) is None for record in table
            )
            assert (row["row_count"], row["null_count"]) == (len(table), null_count)
            expected_pct = (
                pytest.approx(100 * null_count / len(table), abs=0.0051)
                if table
                else None
            )
            assert row["null_pct"] == expected_pct


@with_query_result(incident_address_geocode)
def test_address_geocode(result, data):
    def parse_address(row):
        address = (row["address"] or "").strip(string.whitespace)
        match = re.fullmatch(r"([0-9]{1,9}) (.*)", address, re.DOTALL)
        return (
            (int(match[1]), match[2].encode().strip().upper())
            if match
            else (None, None)
        )

    names = {row["nhd_num"]: row["nhd_name"] for row in data.rows("neighborhoods")}
    parcels = (
        parcel for parcel, _ in located_parcels(data) if parcel["neighborhood"] in names
    )
    parcels_by_street = group_by_key(
        parcels,
        lambda parcel: (names[parcel["neighborhood"]], parse_address(parcel)[1]),
    )
    expected = []
    for row in data.stated("standard_incidents"):
        if plain.in_region(*place_of(row)):
            continue
        house_number, street = parse_address(row)
        street_parcels = (
            parcels_by_street.get((row["official_name"], street), []) if street else []
        )
        candidates = (
            (
                abs(parse_address(parcel)[0] - house_number),
                parcel["parcel_id"],
                *place_of(parcel),
            )
            for parcel in street_parcels
        )
        number_diff, parcel_id, *coordinates = min(candidates, default=[None] * 4)
        match_type = (
            {None: "no_candidate", 0: "exact"}.get(number_diff, "nearest")
            if street
            else "no_address"
        )
        incident_fields = select_columns(
            row, "incident_id", "address", "official_name"
        ).values()
        expected.append(
            (*incident_fields, match_type, parcel_id, number_diff, *coordinates)
        )
    assert_rows(result, expected, 1e-11)
