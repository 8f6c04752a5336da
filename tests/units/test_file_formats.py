"""I/O tests for landing directories, GeoJSON, shapefiles and sheets, using synthetic files."""

import json
import math
from datetime import UTC, datetime

import numpy as np
import pytest

from areal.functions.geometry import RINGS_TYPE
from areal.functions.projection import DEGREES, reproject_points
from areal.jobs import InputError
from areal.plans.geography.boundaries import import_boundaries
from areal.sources import geojson, landing, shapefile
from areal.sources.sheets import write_sheet
from areal.sources.tables import SCHEMAS
from tests.support import plain_geometry as plain
from tests.support.compare import (
    assert_same_rows,
    index_by_key,
    select_columns,
    collect_rows,
)
from tests.support.downloads import UTM_PRJ, make_dbf, land, make_shapefile, make_zip
from tests.support.plain_geometry import box

FIELDS = [(b"NAME", b"C", 8, 0), (b"VALUE", b"N", 5, 1)]


@pytest.mark.parametrize(
    ("table", "name", "fields"),
    [
        (
            "incident_files",
            "2/north side/May2024.csv",
            {"agency": "north side", "file_name": "May2024.csv"},
        ),
        ("census_files", "tracts.json", {"body": "é"}),
        (
            "weather_pages",
            "east/main/200.json",
            {"site": "east", "station_role": "main", "page_offset": 200},
        ),
        (
            "transit_files",
            "bus/20250106T090000Z/stops.txt",
            {"fetched_at": datetime(2025, 1, 6, 9, tzinfo=UTC)},
        ),
    ],
)
def test_reads_landing_directories_as_source_tables(
    spark, tmp_path, table, name, fields
):
    land(tmp_path, name, "é".encode())
    reader = getattr(landing, table)
    [row] = collect_rows(reader(spark, str(tmp_path)))
    assert select_columns(row, *fields) == fields
    stream = reader(spark, str(tmp_path), stream=True)
    assert (
        stream.isStreaming
        and stream.dtypes == spark.createDataFrame([], SCHEMAS[table]).dtypes
    )


def test_extracts_zipped_feeds_and_flags_corrupt_archives(spark, tmp_path):
    land(
        tmp_path,
        "bus/20250106T090000Z.zip",
        make_zip({"feed/stops.txt": "a", "trips.txt": ""}),
    )
    land(tmp_path, "tram/20250107T090000Z.zip", b"no archive")
    members = landing.transit_archives(spark, str(tmp_path)).select(
        "agency", "member_name", "body"
    )
    expected = {
        ("bus", "stops.txt", "a"),
        ("bus", "trips.txt", ""),
        ("tram", "unreadable", None),
    }
    assert set(members.collect()) == expected


def test_shapefile_reader_reprojects_to_degrees_and_decodes_attributes(spark, tmp_path):
    rings = [box(-90.3, 38.6, -90.2, 38.7), box(-90.27, 38.62, -90.25, 38.64)[::-1]]
    in_half_metres = [
        2 * np.array(plain.UTM_METRES.from_degrees(ring)) for ring in rings
    ]
    lot_files = {
        "in/Lots.DBF": make_dbf(
            FIELDS, [b" Caf\xe9     12.5", b"*gone        1", b" " * 14]
        ),
        "in/Lots.shp": make_shapefile([in_half_metres, in_half_metres, None]),
        "in/Lots.prj": UTM_PRJ,
        "readme.txt": "no layer",
    }
    owner_files = {
        "owners.dbf": make_dbf(FIELDS, [" Café       7".encode()] * 2500),
        "owners.cpg": "utf-8",
    }
    land(tmp_path, "lots.zip", make_zip(lot_files))
    land(tmp_path, "owners.zip", make_zip(owner_files))

    archives = landing.read_landed_files(spark, str(tmp_path))
    records = index_by_key(shapefile.read_archives(archives).records, "layer", "record")
    assert records.keys() == {
        ("Lots", 0),
        ("Lots", 2),
        *(("owners", n) for n in range(2500)),
    }
    assert dict(records["Lots", 0]["attributes"]) == {"NAME": "Café", "VALUE": "12.5"}
    assert dict(records["Lots", 2]["attributes"]) == {"NAME": None, "VALUE": None}
    assert dict(records["owners", 2499]["attributes"]) == {"NAME": "Café", "VALUE": "7"}
    assert records["Lots", 2]["rings"] is None and records["owners", 0]["rings"] is None
    np.testing.assert_allclose(
        plain.rings_to_points(records["Lots", 0]["rings"]), rings, atol=1e-10, rtol=0
    )


def test_rejects_unsupported_projection():
    with pytest.raises(InputError, match="transverse Mercator"):
        shapefile.parse_coordinate_system(
            UTM_PRJ.replace("Transverse_Mercator", "Albers")
        )


def test_nad27_datum_shift_matches_geocentric_translation(spark):
    def to_geocentric(longitude, latitude, axis, inverse_flattening):
        e2 = (2 - 1 / inverse_flattening) / inverse_flattening
        x = math.radians(longitude)
        y = math.radians(latitude)
        direction = [
            math.cos(y) * math.cos(x),
            math.cos(y) * math.sin(x),
            (1 - e2) * math.sin(y),
        ]
        return np.array(direction) * axis / math.sqrt(1 - e2 * math.sin(y) ** 2)

    nad27 = shapefile.parse_coordinate_system(
        'GEOGCS["NAD27",DATUM["North_American_Datum_1927"]]'
    )
    shifted = reproject_points(
        spark.createDataFrame([(-90.2, 38.6)], ["x", "y"]), nad27, DEGREES
    ).first()
    expected = to_geocentric(-90.2, 38.6, 6378206.4, 294.9786982) + (-8, 160, 176)
    residual = expected - to_geocentric(*shifted, 6378137, 298.257222101)
    assert np.linalg.norm(np.cross(residual, expected / np.linalg.norm(expected))) < 1


def test_geojson_layer_nests_holes_and_round_trips(spark, tmp_path):
    inner_hole = box(4, 4, 5, 5)[::-1]
    outer_hole = box(1, 1, 8, 8)[::-1]
    rings = [inner_hole, box(0, 0, 9, 9), box(3, 3, 6, 6), outer_hole]
    shapes = spark.createDataFrame(
        [("É", rings), ("none", None)], f"name string, rings {RINGS_TYPE}"
    )
    result = geojson.write_layer(shapes, str(tmp_path / "layer"))
    assert index_by_key(result.table, "name") == index_by_key(shapes, "name")
    assert result.figures == {"rows": 2, "with_geometry": 1}

    lines = (
        line
        for part in tmp_path.glob("layer/part*")
        for line in part.read_bytes().splitlines()
    )
    geometries = {
        f["properties"]["name"]: f["geometry"] for f in map(json.loads, lines)
    }
    areas = [
        [-plain.area([ring]) for ring in polygon]
        for polygon in geometries["É"]["coordinates"]
    ]
    assert areas == [[81, -49], [9, -1]] and geometries["none"] is None


def test_boundary_import_handles_alternative_property_names(spark, tmp_path):
    def make_geojson(*features):
        records = [
            {"type": "Feature", "properties": p, "geometry": g} for p, g in features
        ]
        return json.dumps(
            {"type": "FeatureCollection", "features": records}, indent=1
        ).encode()

    polygon = {"type": "Polygon", "coordinates": [box(0, 0, 4, 4), box(1, 1, 2, 2)]}
    multipolygon = {
        "coordinates": [[box(0, 0, 1, 1)[::-1]], [box(2, 0, 3, 1)]],
        "type": "MultiPolygon",
    }
    land(
        tmp_path,
        "in/a.json",
        make_geojson(({"LABEL": "x", "NAME": "Écluse", "ID": 7.0}, polygon)),
    )
    land(
        tmp_path,
        "in/b.json",
        make_geojson(({"NHOOD": "Hub"}, multipolygon), ({"NHOOD": "New"}, None)),
    )
    land(tmp_path, "in/c.json", make_geojson(({"title": "nameless"}, polygon)))
    land(tmp_path, "in/d.json", b"cut off {")
    lookup = spark.createDataFrame(
        [("Hub", "1"), ("Écluse", "2")], ["nhd_name", "nhd_num"]
    )

    result = import_boundaries(str(tmp_path / "in"), lookup, str(tmp_path / "report"))
    actual = {
        (*row[:4], plain.area(plain.rings_to_points(row.rings)))
        for row in result.table.collect()
    }
    assert actual == {
        (7, "Écluse", 1, 1, 15),
        (1, "Hub", 2, 0, 2),
        (None, "New", 0, 0, 0),
    }
    assert result.figures == {"files": 4, "files_without_name": 2}


def test_write_sheet_preserves_edge_case_strings(spark, tmp_path):
    names = [
        " padded ",
        'say "hi", then',
        "back\\slash\\",
        "two\nlines",
        "#1",
        "name",
        "",
        None,
    ]
    df = spark.createDataFrame(
        [(name, 1 / 3 if name else None) for name in names], ["name", "v"]
    )
    assert_same_rows(write_sheet(df, str(tmp_path / "sheet")).table, df)
