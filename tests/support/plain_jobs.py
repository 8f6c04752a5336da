"""Row-by-row reference implementations of the jobs that cannot be expressed in SQL."""

import calendar
import csv
import io
import math
import re
import string
from functools import cache

import xxhash

from areal.plans.incidents.rules import COLUMNS
from tests.support import plain_geometry as plain
from tests.support.compare import group_by_key, index_by_key, select_columns
from tests.support.plain_geometry import FEET, UTM_METRES

MONTHS = list(calendar.month_name)


def number(text):
    text = (text or "").strip(string.whitespace)
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII):
        return None
    return float(text) if math.isfinite(float(text)) else None


def clean_text(text):
    text = (text or "").strip(string.whitespace)
    return None if text in ("", "nan") else text


def in_region(longitude, latitude):
    return (
        None not in (longitude, latitude)
        and -97 <= longitude <= -87
        and 35 <= latitude <= 44
    )


def assign_split(name):
    digest = int.from_bytes(xxhash.xxh64(name.encode(), seed=42).digest(), signed=True)
    return "train" if (abs(digest) + 42) % 100 < 80 else "test"


def capped_edit_distance(a, b):
    """Return the Levenshtein distance, capped at 2."""
    if a == b:
        return 0
    while a[:1] == b[:1]:
        a, b = a[1:], b[1:]
    return 1 if a[1:] == b[1:] or a[1:] == b or a == b[1:] else 2


def parse_csv_records(body):
    """Parse a CSV file into records, header first. Return None if it is malformed."""
    text = (body or b"").decode("utf-8", "replace").removeprefix("\N{BYTE ORDER MARK}")
    csv.field_size_limit(len(text) + 100)
    # Append a sentinel line to detect an unclosed quote, which would consume it.
    *records, last = (
        row for row in csv.reader(io.StringIO(text + "\nend", newline="")) if row
    )
    if last != ["end"] or any(len(record) > len(records[0]) for record in records):
        return None
    return records


@cache
def judged_files(data):
    """Return the incident files in arrival order, with parsed `records` and a load `status`."""
    files = sorted(
        data.rows("incident_files"), key=lambda f: (f["landed_at"], f["file_id"])
    )
    latest_files = {}
    for file in files:
        file["records"] = parse_csv_records(file["body"])
        name_match = re.fullmatch(r"([A-Za-z]+)([0-9]{4})\.csv", file["file_name"])
        if not name_match or name_match[1] not in MONTHS:
            file["status"] = "bad_name"
        elif file["records"] is None:
            file["status"] = "malformed"
        elif len(file["records"]) < 2:
            file["status"] = "empty"
        else:
            file |= {
                "file_year": int(name_match[2]),
                "file_month": MONTHS.index(name_match[1]),
            }
            latest_files.get((file["agency"], name_match[0]), {})[
                "status"
            ] = "superseded"
            latest_files[file["agency"], name_match[0]] = file
            file["status"] = "loaded"
    return files


def loaded_files(data):
    """Yield each loaded file with its header mapped to target column names in `targets`."""
    codes = data.rows("code_lists")
    aliases = {
        row["code"]: row["mapped_to"] for row in codes if row["list_name"] == "header"
    }
    for file in judged_files(data):
        if file["status"] == "loaded":
            header_keys = (
                re.sub("[^a-z0-9_]", "", cell.lower()) for cell in file["records"][0]
            )
            yield file | {"targets": [aliases.get(key, key) for key in header_keys]}


@cache
def file_incidents(data):
    rows = []
    for file in loaded_files(data):
        for record in file["records"][1:]:
            row = dict.fromkeys(COLUMNS)
            for target, value in reversed(
                list(zip(file["targets"], record, strict=False))
            ):
                if target in row and value not in ("", "NA", "N/A", "NULL", "nan"):
                    row[target] = value
            row |= {axis: number(row[axis]) for axis in ("longitude", "latitude")}
            rows.append(
                row
                | select_columns(file, "agency", "file_id", "file_year", "file_month")
            )
    return rows


def agency_month(row):
    return row["agency"], row["file_year"], row["file_month"]


def reloaded_incidents(data):
    reloaded_months = set(map(agency_month, file_incidents(data)))
    unchanged = [
        row
        for row in data.rows("incidents")
        if agency_month(row) not in reloaded_months
    ]
    return unchanged + file_incidents(data)


@cache
def parcels(data):
    centroids = {}
    for shape in data.rows("parcel_shapes"):
        rings = plain.rings_to_points(shape["rings"])
        if clean_text(shape["handle"]) and plain.area(rings) > 0:
            centroid = FEET.to_degrees(plain.centroid(rings))
            centroids.setdefault(clean_text(shape["handle"]), []).extend(centroid)

    def clean_code(text):
        return clean_text(text) and clean_text(text).removesuffix(".0")

    return [
        {
            "parcel_id": clean_text(record["handle"]),
            "address": record["siteaddr"],
            "neighborhood": clean_code(record["nbrhd"]),
            "ward": clean_code(record["ward"]),
            "latitude": latitude,
            "longitude": longitude,
            "appraised_value": number(record["asmtland"]),
            "assessed_value": number(record["asmttotal"]),
            "is_vacant": clean_text(record["vacantland"]),
        }
        for record in data.rows("land_records")
        for longitude, latitude in centroids.get(
            clean_text(record["handle"]), [(None, None)]
        )
    ]


@cache
def shapes_in_metres(data, table):
    key_col = {
        "neighborhoods": "nhd_num",
        "tracts": "geoid",
        "flood_zones": "fld_ar_id",
    }[table]
    to_degrees = [FEET.to_degrees] if table == "neighborhoods" else []
    return {
        row[key_col]: plain.rings_to_points(
            row["rings"], *to_degrees, UTM_METRES.from_degrees
        )
        for row in data.rows(table)
    }


def residential_names(data):
    rows = data.rows("neighborhoods")
    return {
        row["nhd_num"]: row["nhd_name"]
        for row in rows
        if row["land_use"] == "residential"
    }


def _residential_shapes(data):
    return {
        code: shapes_in_metres(data, "neighborhoods")[code]
        for code in residential_names(data)
    }


@cache
def overlay(data):
    counties = {row["geoid"]: row["countyfp"] for row in data.rows("tracts")}
    tracts = shapes_in_metres(data, "tracts")
    names = residential_names(data)
    return [
        {
            "geoid": geoid,
            "countyfp": counties[geoid],
            "neighborhood_id": int(code),
            "neighborhood_name": names[code],
            "tract_area_m2": plain.area(tracts[geoid]),
            "intersect_area_m2": overlap,
            "area_weight": overlap / plain.area(tracts[geoid]),
        }
        for (code, geoid), overlap in plain.intersection_areas(
            _residential_shapes(data), tracts, 1
        ).items()
        if counties[geoid] in ("189", "510")
    ]


@cache
def flood_shares(data):
    zones = {row["fld_ar_id"]: row["fld_zone"] for row in data.rows("flood_zones")}
    neighborhoods = _residential_shapes(data)
    names = residential_names(data)
    overlaps = plain.intersection_areas(
        neighborhoods, shapes_in_metres(data, "flood_zones"), 1
    )
    return [
        {
            "neighborhood_name": names[code],
            "fld_zone": zone,
            "shape_count": len(pairs),
            "flood_area_m2": sum(overlaps[pair] for pair in pairs),
            "flood_share": sum(overlaps[pair] for pair in pairs)
            / plain.area(neighborhoods[code]),
        }
        for (code, zone), pairs in group_by_key(
            overlaps, lambda p: (p[0], zones[p[1]])
        ).items()
    ]


def tract_values(data, column):
    """Map each neighborhood to its tract count and (value, weight) pairs for non-null values."""
    census = index_by_key(data.stated("census_ingest"), "geoid")
    by_neighborhood = {}
    for name, overlaps in group_by_key(
        overlay(data), lambda row: row["neighborhood_name"]
    ).items():
        values = [
            (census.get(r["geoid"], {}).get(column), r["area_weight"]) for r in overlaps
        ]
        by_neighborhood[name] = len(overlaps), [
            pair for pair in values if pair[0] is not None
        ]
    return by_neighborhood


def weighted_sum(values):
    return sum(value * weight for value, weight in values) if values else None


def weighted_mean(values):
    return (
        weighted_sum(values) / sum(weight for _, weight in values) if values else None
    )


def census_metrics(data):
    cost_burdens = tract_values(data, "housing_cost_burden")
    flood_rows = group_by_key(flood_shares(data), lambda row: row["neighborhood_name"])
    return [
        {
            "neighborhood_name": name,
            "tract_count": tract_count,
            "median_income": weighted_mean(incomes),
            "housing_cost_burden": weighted_mean(cost_burdens[name][1]),
            "flood_zone_pct": sum(
                row["flood_share"] for row in flood_rows.get(name, [])
            ),
        }
        for name, (tract_count, incomes) in tract_values(data, "median_income").items()
    ]


def locate_neighborhoods(data, points):
    shapes = {
        row["nhd_name"]: plain.rings_to_points(row["rings"], FEET.to_degrees)
        for row in data.rows("neighborhoods")
    }
    return plain.min_covering_keys(shapes, points)


@cache
def stops(data):
    """Return the current stops in the region, each with its `point` and containing `nhd_name`."""
    rows = [
        row | {"point": (number(row["stop_lon"]), number(row["stop_lat"]))}
        for row in data.stated("transit_stops_current")
    ]
    rows = [row for row in rows if in_region(*row["point"])]
    names = locate_neighborhoods(data, [row["point"] for row in rows])
    return [row | {"nhd_name": name} for row, name in zip(rows, names, strict=True)]


def incident_points(data):
    """Return the UTM coordinates, in metres, of the `counted` incidents in the region."""
    rows = [row for row in data.stated("standard_incidents") if row["counted"]]
    points = [(row["longitude"], row["latitude"]) for row in rows]
    return UTM_METRES.from_degrees([point for point in points if in_region(*point)])
