"""Helpers for writing synthetic download files."""

import io
import struct
import zipfile

import numpy as np

UTM_PRJ = """PROJCS["UTM 15",GEOGCS["NAD83",DATUM["NAD83",SPHEROID["GRS 80",6378137,298.257222101]],
    UNIT["degree",0.0174532925199433]],PROJECTION["Transverse_Mercator"],
    PARAMETER["Latitude_Of_Origin",0],PARAMETER["Central_Meridian",-93],
    PARAMETER["Scale_Factor",0.9996],PARAMETER["False_Easting",1000000],
    PARAMETER["False_Northing",0],UNIT["half metre",0.5]]"""


def land(landing_dir, name, content):
    path = landing_dir / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)


def make_zip(members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_dbf(fields, rows):
    """Build a dBase table from (name, type, width, decimals) fields and raw rows.

    Each row must start with its deletion flag.
    """
    row_size = 1 + sum(width for _, _, width, _ in fields)
    header = struct.pack("<B3xIHH20x", 3, len(rows), 33 + 32 * len(fields), row_size)
    descriptors = (struct.pack("<11sc4xBB14x", *field) for field in fields)
    return b"".join([header, *descriptors, b"\r", *rows, b"\x1a"])


def make_shapefile(shapes):
    content = bytes(100)
    for record_number, rings in enumerate(shapes, start=1):
        record = struct.pack("<i", 0)
        if rings:
            offsets = np.cumsum([0, *map(len, rings)])
            record = struct.pack(
                f"<i32xii{len(rings)}i", 5, len(rings), offsets[-1], *offsets[:-1]
            )
            record += np.concatenate(rings).tobytes()
        content += struct.pack(">ii", record_number, len(record) // 2) + record
    return content


def make_layer_members(field_names, rows, rings=None):
    """Build a layer's .dbf of text fields, plus a .shp if `rings` (one per row) is given."""
    fields = [(name.encode(), b"C", 12, 0) for name in field_names.split()]
    records = [
        b" " + b"".join(value.encode("latin-1").ljust(12) for value in row)
        for row in rows
    ]
    members = {"layer.dbf": make_dbf(fields, records)}
    return members | (
        {"layer.shp": make_shapefile([[ring] for ring in rings])} if rings else {}
    )
