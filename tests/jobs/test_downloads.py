"""Test that corrupt downloads are reported and valid ones still load. All files are synthetic."""

import io
import struct
import zipfile

import numpy as np
import pytest

from areal.plans.gather import ingest_sources
from areal.plans.geography.boundaries import (
    publish_boundaries,
    publish_boundaries_from_archives,
)
from areal.plans.incidents.ingest import build_load_report
from areal.plans.parcels.downloads import load_parcel_delivery
from areal.plans.parcels.ingest import SOURCE_COLUMNS
from areal.plans.transit.archives import unpack_feeds
from areal.sources.shapefile import read_archives
from areal.sources.storage import read_table
from areal.sources.tables import SCHEMAS
from tests.support import plain_geometry as plain
from tests.support.awkward import make_timestamp
from tests.support.downloads import (
    UTM_PRJ,
    land,
    make_layer_members,
    make_shapefile,
    make_zip,
)
from tests.support.plain_geometry import box

PARCEL_RING = box(-90.3, 38.6, -90.2, 38.7)
ERROR_PAGE = b"<html>Try again later</html>"


def make_archives_df(spark, bodies, key_column="path"):
    return spark.createDataFrame(bodies.items(), f"{key_column} string, body binary")


def test_read_archives_reports_every_status_and_loads_only_valid_archives(spark):
    valid_members = make_layer_members(
        "ID", [("x1",), ("x2",)], [PARCEL_RING, PARCEL_RING]
    )
    dbf_bytes = valid_members["layer.dbf"]
    shp_bytes = valid_members["layer.shp"]
    point_shp = shp_bytes[:108] + struct.pack("<i", 1) + shp_bytes[112:]
    bad_vertex_count_shp = shp_bytes[:148] + struct.pack("<i", 99) + shp_bytes[152:]
    cases = [
        (None, make_zip(valid_members)),
        ("bad_zip", ERROR_PAGE),
        ("bad_zip", b""),
        ("bad_zip", None),
        ("bad_zip", make_zip(valid_members)[:-30]),
        ("no_layer", make_zip({"readme.txt": "nothing"})),
        ("cut_off", make_zip(valid_members | {"layer.dbf": dbf_bytes[:-8]})),
        ("cut_off", make_zip(valid_members | {"layer.shp": shp_bytes[:-8]})),
        (
            "cut_off",
            make_zip(
                valid_members
                | {"layer.shp": make_shapefile([[PARCEL_RING], None])[:-8]}
            ),
        ),
        ("cut_off", make_zip(valid_members | {"layer.dbf": b""})),
        (
            "unequal_counts",
            make_zip(valid_members | {"layer.shp": make_shapefile([[PARCEL_RING]])}),
        ),
        ("not_polygons", make_zip(valid_members | {"layer.shp": point_shp})),
        ("bad_shape", make_zip(valid_members | {"layer.shp": bad_vertex_count_shp})),
        ("bad_table", make_zip(make_layer_members("ID ID", [("1", "2")]))),
        ("bad_projection", make_zip(valid_members | {"layer.prj": UTM_PRJ[:200]})),
    ]
    bodies = {str(index): body for index, (_, body) in enumerate(cases)}
    status_df, records_df = read_archives(make_archives_df(spark, bodies))
    assert dict(status_df.collect()) == {
        str(index): case[0] for index, case in enumerate(cases)
    }
    assert sorted(records_df.select("path", "attributes.ID").collect()) == [
        ("0", "x1"),
        ("0", "x2"),
    ]


def test_read_archives_handles_many_coordinate_systems(spark):
    def make_projected_archive(false_easting):
        ring = 2 * np.array(plain.UTM_METRES.from_degrees(PARCEL_RING)) + (
            false_easting - 1_000_000,
            0,
        )
        prj_member = {"layer.prj": UTM_PRJ.replace("1000000", str(false_easting))}
        return make_zip(make_layer_members("ID", [("x",)], [ring]) | prj_member)

    _, records_df = read_archives(
        make_archives_df(
            spark, {str(n): make_projected_archive(1000 * n) for n in range(200)}
        )
    )
    actual = [plain.rings_to_points(row.rings) for row in records_df.collect()]
    np.testing.assert_allclose(actual, [[PARCEL_RING]] * 200, atol=1e-10, rtol=0)


def test_ingest_sources_reports_invalid_files_and_loads_valid_ones(spark, tmp_path):
    tract_members = make_layer_members(
        "GEOID COUNTYFP", [("29510000001", "510")], [PARCEL_RING]
    )
    landing_files = {
        "neighborhoods/a.zip": ERROR_PAGE,
        "neighborhood_list/a.csv": b"nhd_num,nhd_name\n1,West\n",
        "tracts/good.zip": make_zip(tract_members),
        "tracts/short.zip": make_zip(
            make_layer_members("GEOID", [("29510000002",)], [PARCEL_RING])
        ),
        "incident_files/old town/May2024.csv": b"No.\n1",
        "incident_files/old town/January2024.csv": b"",
        "transit_files/bus/latest.zip": make_zip({"stops.txt": "stop_id\n1"}),
    }
    for name, content in landing_files.items():
        land(tmp_path / "in", name, content)
    outcomes = ingest_sources(spark, f"{tmp_path}/in", f"{tmp_path}/data")

    errors = spark.read.parquet(f"{tmp_path}/data/faults/*").collect()
    assert {path.partition("/in/")[2]: error for path, error in errors} == {
        "neighborhoods/a.zip": "bad_zip",
        "tracts/short.zip": "missing_column",
        "incident_files/old town/January2024.csv": "empty",
        "transit_files/bus/latest.zip": "misnamed",
    }
    for name in ("tracts", "transit_files"):
        assert outcomes[name].figures == {"rows": 1, "faulty_files": 1}
    status_df = build_load_report(outcomes["incident_files"].table).select(
        "file_name", "status"
    )
    assert dict(status_df.collect()) == {
        "May2024.csv": "loaded",
        "January2024.csv": "empty",
    }
    boundaries_outcome = publish_boundaries(
        outcomes["neighborhoods"].table, f"{tmp_path}/layer"
    )
    assert boundaries_outcome.figures[
        "names_only"
    ] and boundaries_outcome.table.collect() == [(1, "West", None)]

    land(tmp_path / "later", "tracts/good.zip", ERROR_PAGE)
    reload_outcome = ingest_sources(spark, f"{tmp_path}/later", f"{tmp_path}/data")[
        "tracts"
    ]
    assert reload_outcome.failure and reload_outcome.table.count() == 1


def test_invalid_boundary_source_falls_back_to_names_only(spark, tmp_path):
    bodies = {
        "a": make_zip(
            make_layer_members(
                "ID Name", [("1", "Westé"), ("2", "Green")], [PARCEL_RING, PARCEL_RING]
            )
        ),
        "b": make_zip(make_layer_members("ID TITLE", [("3", "East")], [PARCEL_RING])),
        "c": make_zip(make_layer_members("ID NAME", [("4", "North")])),
    }
    residential_rows = [
        ("a", "1", "Westé"),
        ("b", "3", "East"),
        ("c", "4", "North"),
        ("d", "5", "South"),
    ]
    official_df = spark.createDataFrame(
        [
            ("a", "2", "Green", "park"),
            *((*row, "residential") for row in residential_rows),
        ],
        ["source_id", "nhd_num", "nhd_name", "land_use"],
    )
    archives_df = make_archives_df(spark, bodies, "source_id")
    outcome = publish_boundaries_from_archives(
        archives_df, official_df, f"{tmp_path}/layer", f"{tmp_path}/faults"
    )
    assert sorted(outcome.table.collect()) == [
        (1, "Westé", "a", "loaded", [PARCEL_RING]),
        (3, "East", "b", "no_name_column", None),
        (4, "North", "c", "no_shapefile", None),
        (5, "South", "d", "no_archive", None),
    ]


def test_parcel_source_keeps_existing_rows_unless_both_archives_are_valid(
    spark, tmp_path
):
    def make_records_archive(assessed_value, columns=SOURCE_COLUMNS):
        row = ("01", " 1 Main", "2.0", "1", "5", assessed_value, "N")
        return make_zip(make_layer_members(" ".join(columns), [row[: len(columns)]]))

    def load_delivery(delivery_number, record_archives, shape_archives):
        archive_dfs = (
            make_archives_df(spark, bodies, "source_id")
            for bodies in (record_archives, shape_archives)
        )
        parcels_df = load_parcel_delivery(
            *archive_dfs, delivery_number, str(tmp_path)
        ).table
        assert (
            parcels_df.filter(
                "address = '1 Main' AND abs(longitude + 90.25) < 1e-4"
            ).count()
            == 4
        )
        return sorted(
            parcels_df.select(
                "source_id", "assessed_value", "delivery", "outcome"
            ).collect()
        )

    shapes_zip = make_zip(make_layer_members("HANDLE", [("01",)], [PARCEL_RING]))
    load_delivery(
        1,
        dict.fromkeys("abcd", make_records_archive("10")),
        dict.fromkeys("abcd", shapes_zip),
    )
    record_archives = dict.fromkeys("abd", make_records_archive("20")) | {
        "c": make_records_archive("20", SOURCE_COLUMNS[:-1])
    }
    for _ in range(2):
        assert load_delivery(
            2, record_archives, {"a": shapes_zip, "b": ERROR_PAGE, "c": shapes_zip}
        ) == [
            ("a", 20, 2, "loaded"),
            ("b", 10, 1, "bad_zip"),
            ("c", 10, 1, "missing_column"),
            ("d", 10, 1, "no_archive"),
        ]


@pytest.mark.filterwarnings("ignore:Duplicate name")
def test_feed_members_are_validated_independently(spark, tmp_path):
    entries = [
        ("a.txt", "old"),
        ("in/", ""),
        ("in/B.TXT", "\ufeff\ufeffé"),
        ("a.txt", ""),
    ]
    entries += [("latin.txt", b"\xe9"), ("spoilt.txt", "checked")]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for entry in entries:
            archive.writestr(*entry)
    corrupt_zip = buffer.getvalue().replace(b"checked", b"chucked")
    bodies = [corrupt_zip, make_zip({"in/": ""}), None, ERROR_PAGE]
    rows = [
        (archive_id, "bus", make_timestamp(1 + archive_id), body)
        for archive_id, body in enumerate(bodies)
    ]
    archives_df = spark.createDataFrame(rows, SCHEMAS["transit_archives"])

    outcome = unpack_feeds(archives_df, f"{tmp_path}/members", f"{tmp_path}/faults")
    assert set(
        outcome.table.select("archive_id", "member_name", "status", "body").collect()
    ) == {
        (0, "a.txt", "ok", ""),
        (0, "in/B.TXT", "ok", "\ufeffé"),
        (0, "latin.txt", "bad_encoding", None),
        (0, "spoilt.txt", "damaged", None),
        (1, None, "no_members", None),
        (2, None, "bad_archive", None),
        (3, None, "bad_archive", None),
    }
    assert outcome.figures == {"members": 2, "faults": 5}
    expected_dtypes = spark.createDataFrame([], SCHEMAS["transit_files"]).dtypes
    assert read_table(spark, f"{tmp_path}/members").dtypes == expected_dtypes
