"""Reader for zipped shapefiles and attribute tables published by mapping agencies and assessors.

ZIP files are not splittable, so one task streams each archive, validates it and splits it into
chunks of raw records. The chunks are then repartitioned across the cluster to parse attributes,
decode polygons and reproject them from the declared coordinate system.
"""

import io
import re
import struct
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, pairwise, zip_longest
from pathlib import PurePosixPath
from typing import IO, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    map_keys,
    map_values,
    nullifzero,
    posexplode,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from areal.functions.columns import evaluate_once
from areal.functions.geometry import RINGS_TYPE
from areal.functions.projection import (
    DEGREES,
    CoordinateSystem,
    PerRowGrid,
    Nad27System,
    TransverseMercator,
    reproject_rings,
)
from areal.functions.text import ascii_lower
from areal.jobs import InputError, Outcome, log
from areal.operators.lookup import repartition_for_compute
from areal.sources.archives import ZIP_ERRORS, open_zip
from areal.sources.scratch import materialize_and_count
from areal.sources.storage import write_table

_RECORDS_PER_CHUNK = 1000

# Shape type codes: Null, then Polygon, PolygonZ and PolygonM.
_NULL_SHAPE = 0
_POLYGON_TYPES = (5, 15, 25)

# Each archive yields one row with only `fault` set, followed by its chunks if `fault` is null.
_FIELD_TYPE = pa.struct(
    [("name", pa.string()), ("start", pa.int32()), ("width", pa.int32())]
)
_CHUNK_SCHEMA = pa.schema(
    {
        "fault": pa.string(),
        "layer": pa.string(),
        "is_in_target": pa.bool_(),
        "grid": pa.list_(pa.float64()),
        "on_old_datum": pa.bool_(),
        "is_utf8": pa.bool_(),
        "fields": pa.list_(_FIELD_TYPE),
        "first_record": pa.int64(),
        "records": pa.list_(
            pa.struct([("cells", pa.binary()), ("shape", pa.binary())])
        ),
    }
)


@dataclass(frozen=True)
class Needs:
    """Layer requirements: geometry if `shapes`, and `fields` as (fault, accepted names) pairs."""

    shapes: bool = False
    fields: Sequence[tuple[str, Sequence[str]]] = ()

    @classmethod
    def columns(cls, names: Iterable[str], shapes: bool = False) -> "Needs":
        return cls(shapes, [("missing_column", [name]) for name in names])


class Layers(NamedTuple):
    """Output of `read_archives`: a validation result per archive, and records from valid ones."""

    verdicts: DataFrame
    records: DataFrame


class _InvalidArchiveError(Exception):
    """Raised when an archive fails validation; the message is the fault code."""


def read_archives(
    archives: DataFrame, target_crs: CoordinateSystem = DEGREES, needs: Needs = Needs()
) -> Layers:
    """Read all layers in `archives`, a DataFrame of ZIP contents in `body` plus key columns.

    `verdicts` has the key columns and a `fault`: null, `bad_zip`, `no_layer`, `no_shapefile`,
    `cut_off`, `bad_table`, `bad_shape`, `not_polygons`, `unequal_counts`, `bad_projection`, or a
    code from `needs`. An invalid archive yields no records and does not affect the others.

    `records` has the key columns, `layer`, `record` (0-based), `attributes` (trimmed text by field
    name, null if blank) and `rings` in `target_crs` (null without geometry). Attributes are
    Latin-1 unless a `.cpg` file specifies UTF-8; a layer without a `.prj` file is read as degrees.
    """
    key_schema = archives.drop("body").schema

    def split_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, body in enumerate(batch["body"]):
                keys = batch.drop_columns("body").slice(row_index, 1)
                for chunk in _iter_validated_chunks(body.as_py(), target_crs, needs):
                    chunk_batch = pa.RecordBatch.from_pylist([chunk], _CHUNK_SCHEMA)
                    yield pa.record_batch(
                        keys.columns + chunk_batch.columns,
                        key_schema.names + _CHUNK_SCHEMA.names,
                    )

    schema = StructType([*key_schema, *from_arrow_schema(_CHUNK_SCHEMA)])
    unzipped, _ = materialize_and_count(archives.mapInArrow(split_archives, schema))
    chunks = repartition_for_compute(
        unzipped.where(isnotnull("layer")), *key_schema.names, "layer", "first_record"
    )
    validation_results = unzipped.where(isnull("layer")).select(
        *key_schema.names, "fault"
    )
    return Layers(
        validation_results, _explode_chunks(chunks, key_schema.names, target_crs)
    )


def get_attribute(*names: str) -> Column:
    """Return the value of the first of `names` present in `attributes` (case-insensitive)."""
    fields = transform(map_keys("attributes"), ascii_lower)
    positions = (nullifzero(array_position(fields, name.lower())) for name in names)
    return try_element_at(map_values("attributes"), coalesce(*positions).cast("int"))


def report_invalid_files(validation_results: DataFrame, path: str) -> Outcome:
    """Write the validation results that have a `fault`, and log a warning if there are any."""
    outcome = write_table(validation_results.where(isnotnull("fault")), path)
    if outcome.figures["rows"]:
        log.warning("%s files could not be used; see %s", outcome.figures["rows"], path)
    return outcome


def parse_coordinate_system(wkt: str) -> CoordinateSystem:
    """The system that the text of a `.prj` file declares: degrees or transverse Mercator."""
    number_pattern = r"\s*([-+.\deE]+)"
    crs = DEGREES
    if wkt and not wkt.startswith("GEOGCS"):
        if not re.search(r'PROJECTION\["Transverse_Mercator"', wkt, re.IGNORECASE):
            raise InputError(f"only transverse Mercator grids are supported: {wkt}")
        matches = re.findall(rf'PARAMETER\["(\w+)",{number_pattern}', wkt)
        parameters = {name.lower(): float(value) for name, value in matches}
        axis, inverse_flattening = re.findall(
            rf'SPHEROID\["[^"]*",{number_pattern},{number_pattern}', wkt
        )[0]
        unit = float(re.findall(rf'UNIT\["[^"]*",{number_pattern}', wkt)[-1])
        crs = TransverseMercator(
            central_meridian=parameters["central_meridian"],
            origin_latitude=parameters["latitude_of_origin"],
            scale=parameters["scale_factor"],
            false_easting=parameters["false_easting"] * unit,
            false_northing=parameters["false_northing"] * unit,
            unit=unit,
            semi_major_axis=float(axis),
            inverse_flattening=float(inverse_flattening),
        )
    return Nad27System(crs) if re.search(r'DATUM\["[^"]*1927', wkt) else crs


def _explode_chunks(
    chunks: DataFrame, key_cols: list[str], target_crs: CoordinateSystem
) -> DataFrame:
    attributes = expr(r"""
        map_from_arrays(fields.name, transform(
            transform(fields, field -> substring(cells, field.start, field.width)),
            cell -> nullif(btrim(
                IF(is_utf8, make_valid_utf8(string(cell)), decode(cell, 'ISO-8859-1')),
                ' \0'), '')))""")
    is_deleted = expr("substring(cells, 1, 1) <=> X'2A'")
    crs_cols = ["is_in_target", "grid", "on_old_datum"]
    records = (
        chunks.select("*", posexplode("records").alias("position", "entry"))
        .select("*", "entry.*")
        .where(~is_deleted)
        .select(
            *key_cols,
            "layer",
            (col("first_record") + col("position")).alias("record"),
            attributes.alias("attributes"),
            *crs_cols,
            arrow_udf(_decode_polygons, RINGS_TYPE)("shape").alias("rings"),
        )
    )
    for is_needed, from_crs, to_crs in (
        (isnotnull("grid"), PerRowGrid("grid"), DEGREES),
        (col("on_old_datum"), Nad27System(DEGREES), DEGREES),
        (~col("is_in_target"), DEGREES, target_crs),
    ):
        rings = coalesce(
            when(is_needed, reproject_rings("rings", from_crs, to_crs)), "rings"
        )
        records = records.select(*records.columns[:-1], evaluate_once(rings=rings))
    return records.drop(*crs_cols)


def _iter_validated_chunks(
    body: bytes | None, target_crs: CoordinateSystem, needs: Needs
) -> Iterator[dict]:
    """Yield the validation result, then the chunks. Two passes keep only one chunk in memory."""
    archive = open_zip(body)
    fault = None if archive else "bad_zip"
    try:
        for _ in _iter_chunks(archive, target_crs, needs) if archive else ():
            pass
    except _InvalidArchiveError as error:
        fault = str(error)
    except ZIP_ERRORS:
        fault = "bad_zip"
    yield {"fault": fault}
    if not fault:
        yield from _iter_chunks(archive, target_crs, needs)


def _iter_chunks(
    archive: zipfile.ZipFile, target_crs: CoordinateSystem, needs: Needs
) -> Iterator[dict]:
    members_by_layer: dict[PurePosixPath, dict[str, str]] = {}
    for name in archive.namelist():
        member = PurePosixPath(name)
        if member.suffix and not member.name.startswith("."):
            members_by_layer.setdefault(member.with_suffix(""), {})[
                member.suffix.lower()
            ] = name
    layer_suffixes = {".shp"} if needs.shapes else {".shp", ".dbf"}
    layers = {
        layer: members
        for layer, members in members_by_layer.items()
        if layer_suffixes & members.keys()
    }
    if not layers:
        raise _InvalidArchiveError("no_shapefile" if needs.shapes else "no_layer")

    for layer, members in layers.items():
        dbf_file, shp_file, prj_file, cpg_file = (
            archive.open(members[suffix]) if suffix in members else io.BytesIO()
            for suffix in (".dbf", ".shp", ".prj", ".cpg")
        )
        fields, rows = _open_dbf(dbf_file) if ".dbf" in members else ([], [])
        field_names = {name.lower() for name, _, _ in fields}
        for fault, accepted_names in needs.fields:
            if field_names.isdisjoint(map(str.lower, accepted_names)):
                raise _InvalidArchiveError(fault)
        layer_metadata = {
            "layer": layer.name,
            "is_utf8": cpg_file.read().strip().upper() in (b"UTF-8", b"UTF8", b"65001"),
            "fields": fields,
            **_get_conversion_params(
                prj_file.read().decode("utf-8-sig", "replace").strip(), target_crs
            ),
        }
        pairs = zip_longest(
            rows, _iter_shape_records(shp_file) if ".shp" in members else []
        )
        for index, records in enumerate(batched(pairs, _RECORDS_PER_CHUNK)):
            if {".shp", ".dbf"} <= members.keys() and None in records[-1]:
                raise _InvalidArchiveError("unequal_counts")
            yield {
                **layer_metadata,
                "first_record": index * _RECORDS_PER_CHUNK,
                "records": records,
            }


def _get_conversion_params(wkt: str, target_crs: CoordinateSystem) -> dict:
    """Return the column values needed to reproject from the declared CRS to `target_crs`."""
    try:
        source_crs = parse_coordinate_system(wkt)
        is_nad27 = isinstance(source_crs, Nad27System)
        source_params = (source_crs.system if is_nad27 else source_crs).parameters()
    except (ValueError, LookupError, ArithmeticError) as error:
        raise _InvalidArchiveError("bad_projection") from error
    target_params = target_crs.parameters()
    if (
        not is_nad27
        and len(source_params) == len(target_params)
        and np.allclose(source_params, target_params, 1e-13, 0)
    ):
        return {"is_in_target": True}
    return {
        "is_in_target": False,
        "grid": source_params or None,
        "on_old_datum": is_nad27,
    }


def _read(stream: IO[bytes], size: int) -> bytes:
    content = stream.read(size)
    if len(content) < size:
        raise _InvalidArchiveError("cut_off")
    return content


def _open_dbf(table: IO[bytes]) -> tuple[list[tuple[str, int, int]], Iterable[bytes]]:
    """Return a dBase table's fields as (name, 1-based offset, width), and its raw rows."""
    row_count, header_size, row_size = struct.unpack_from("<4xIHH", _read(table, 32))
    descriptors = _read(table, max(header_size - 32, 0))
    fields, start = [], 2
    while len(descriptors) > 32 and not descriptors.startswith(b"\r"):
        name, field_type, width, decimals = struct.unpack_from("<11sc4xBB", descriptors)
        # Long character fields store the high byte of their width in the decimal count byte.
        width += 256 * decimals if field_type == b"C" else 0
        fields.append((name.split(b"\0")[0].decode("latin-1"), start, width))
        start = start + width
        descriptors = descriptors[32:]
    if start - 1 > row_size or len({name for name, _, _ in fields}) < len(fields):
        raise _InvalidArchiveError("bad_table")
    return fields, (_read(table, row_size) for _ in range(row_count))


def _iter_shape_records(shapes: IO[bytes]) -> Iterator[bytes]:
    declared_bytes = 2 * struct.unpack_from(">I", _read(shapes, 100), 24)[0]
    while first_byte := shapes.read(1):
        record = _read(
            shapes, 2 * struct.unpack(">4xI", first_byte + _read(shapes, 7))[0]
        )
        try:
            _ring_offsets(record)
        except struct.error as error:
            raise _InvalidArchiveError("bad_shape") from error
        yield record
    if shapes.tell() < declared_bytes:
        raise _InvalidArchiveError("cut_off")


def _ring_offsets(record: bytes) -> tuple[int, ...]:
    """Return the starting vertex index of each ring, followed by the total vertex count."""
    (shape_type,) = struct.unpack_from("<i", record)
    if shape_type == _NULL_SHAPE:
        return (0,)
    if shape_type not in _POLYGON_TYPES:
        raise _InvalidArchiveError("not_polygons")
    num_parts, num_points = struct.unpack_from("<II", record, 36)
    offsets = (*struct.unpack_from(f"<{num_parts}I", record, 44), num_points)
    is_complete = len(record) >= 44 + 4 * num_parts + 16 * num_points
    if (
        not is_complete
        or offsets[0]
        or any(start >= end for start, end in pairwise(offsets))
    ):
        raise _InvalidArchiveError("bad_shape")
    return offsets


def _decode_polygons(records: pa.Array) -> pa.Array:
    """Decode polygon records into `rings`; shapefiles already use the same winding order."""
    coordinates = [np.empty(0)]
    ring_sizes = []
    ring_counts = []
    for record in records.to_pylist():
        offsets = _ring_offsets(record) if record else (0,)
        if num_parts := len(offsets) - 1:
            ring_sizes += (end - start for start, end in pairwise(offsets))
            coordinates.append(
                np.frombuffer(record, "<f8", 2 * offsets[-1], 44 + 4 * num_parts)
            )
        ring_counts.append(num_parts)
    flat_coords = np.concatenate(coordinates)
    vertices = pa.StructArray.from_arrays(
        [flat_coords[0::2], flat_coords[1::2]], ["x", "y"]
    )
    rings = pa.ListArray.from_arrays(np.cumsum([0, *ring_sizes]), vertices)
    null_mask = pa.array([not count for count in ring_counts], pa.bool_())
    return pa.ListArray.from_arrays(np.cumsum([0, *ring_counts]), rings, mask=null_mask)
