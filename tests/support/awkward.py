"""Source tables for a small synthetic town, covering the edge cases of each format.

All names, reports and files are synthetic test data, and the malformed ones are intentional.
"""

import json
import math
from datetime import UTC, date, datetime, timedelta
from random import Random

from tests.support.plain_geometry import FEET, box, make_star_ring

# The town is a grid of square blocks in projected coordinates (feet).
WEST, SOUTH, BLOCK = 800_000, 1_000_000, 2000
COLUMNS, ROWS = 12, 3

EDGE_CASE_NAMES = [
    "Hub",
    "hub ",
    "Écluse",
    'Say "Hi", Hill',
    "Ward 1",
    "Ward 2",
    "Ward 11",
    "Aab",
    "𝔸 End",
]
VALID_NUMBERS = [
    "100",
    "100.005",
    " 250.5\t",
    "1e3",
    "+7.",
    ".5",
    "0",
    "-20.125",
    "33333",
    "1200.75",
]
INVALID_NUMBERS = [
    None,
    "",
    "nan",
    "NaN",
    "Infinity",
    "1e999",
    "$50",
    "1,200",
    "T",
    "1d",
    "0x10",
    "١٢",
]
OFFENSES = {
    "Assault": "violent",
    "Theft": "property",
    "theft ": "violent",
    "Pills": "drug",
}


def make_timestamp(day, hour=0):
    return datetime(2025, 3, day, hour, tzinfo=UTC)


def blocks(west, south, east, north):
    return box(
        WEST + west * BLOCK,
        SOUTH + south * BLOCK,
        WEST + east * BLOCK,
        SOUTH + north * BLOCK,
    )


def block_to_degrees(x, y):
    return FEET.to_degrees((WEST + x * BLOCK, SOUTH + y * BLOCK))[0]


def rings_to_degrees(*rings):
    return [FEET.to_degrees(ring) for ring in rings]


def neighborhoods():
    shapes = [[blocks(x, y, x + 1, y + 1)] for y in range(ROWS) for x in range(COLUMNS)]
    hole = blocks(1.2, 0.2, 1.8, 0.8)
    # A hole containing an island with its own hole; the rings are not in nesting order.
    shapes[1] = [
        blocks(1.45, 0.45, 1.55, 0.55)[::-1],
        hole[::-1],
        blocks(1.4, 0.4, 1.6, 0.6),
        *shapes[1],
    ]
    shapes[2] += [blocks(20, 0, 20.5, 0.5), blocks(2.25, 0.25, 2.75, 0.75)[::-1]]
    shapes += [[blocks(2.25, 0.25, 2.75, 0.75)], None, [], [blocks(12, 3, 13, 4)]]
    shapes += [[blocks(12, 0, 13, 1)]] * 3
    names = EDGE_CASE_NAMES + [
        f"Place {chr(65 + i % 26)}{i * 7}"
        for i in range(len(EDGE_CASE_NAMES), len(shapes))
    ]
    spellings = {
        0: ["HUB", "HUB", None, "Twice"],
        2: ["Ecluse", "Twice"],
        4: ["Ward 2"],
        6: ["Ward 11"],
    }
    return [
        {
            "nhd_num": str(index + 1),
            "nhd_name": name,
            "land_use": {14: "park", 15: "cemetery", 16: "Residential"}.get(
                index, "residential"
            ),
            "spellings": spellings.get(index, [] if index % 2 else None),
            "rings": rings,
        }
        for index, (name, rings) in enumerate(zip(names, shapes, strict=True))
    ]


def tracts(rng):
    shapes = [
        rings_to_degrees(
            make_star_ring(
                rng, WEST + x * BLOCK, SOUTH + 1.5 * BLOCK, 1.6 * BLOCK, vertex_count
            )
        )
        for x, vertex_count in ((1, 7), (3.5, 12), (6, 150), (9, 5))
    ]
    shapes += [
        rings_to_degrees(blocks(0, 0, 1, 1)),
        rings_to_degrees(blocks(1, 0, 3, 1), blocks(2.25, 0.25, 2.75, 0.75)[::-1]),
        rings_to_degrees(blocks(10.5, -60, 90, 60)),
        rings_to_degrees(blocks(5.5, 0.5, 5.501, 0.501)),
        rings_to_degrees(blocks(12.2, 0.2, 12.8, 0.8)),
        rings_to_degrees(blocks(-9, -9, -8, -8)),
        None,
        [],
        rings_to_degrees(blocks(4, 0, 6, 3)),
    ]
    counties = ["189", "510"] * 6 + ["099"]
    return [
        {"geoid": f"09{county}{index:06d}", "countyfp": county, "rings": rings}
        for index, (county, rings) in enumerate(zip(counties, shapes, strict=True))
    ]


def flood_zones(rng):
    bank = [
        (step / 25 - 2, step / 110 + 0.3 * math.sin(step / 9)) for step in range(400)
    ]
    river = [block_to_degrees(x, y + 0.25) for x, y in bank] + [
        block_to_degrees(x, y) for x, y in reversed(bank)
    ]
    pond = make_star_ring(rng, WEST + 0.5 * BLOCK, SOUTH + 0.5 * BLOCK, BLOCK, 9)
    zones = [
        ("AE", "T", [[*river, river[0]]]),
        ("A", "T", rings_to_degrees(pond, blocks(0.4, 0.4, 0.6, 0.6)[::-1])),
        ("A", "t", rings_to_degrees(blocks(0, 0, 2, 2))),
        (None, None, rings_to_degrees(blocks(3, 1, 4.5, 2))),
        ("X", "F", [box(-97, 35, -87, 44)]),
        ("AO", "T", None),
    ]
    return [
        {
            "fld_ar_id": f"z{index}",
            "fld_zone": zone,
            "sfha_tf": hazard_flag,
            "rings": rings,
        }
        for index, (zone, hazard_flag, rings) in enumerate(zones)
    ]


def sheet(rng, names):
    rows = [
        {
            "nhd_name": name,
            "income": rng.choice([20_000.0, 20_020.0, 33_333.5, 45_678.9012, 60_000.0]),
            "housing_cost_burden_ratio": round(rng.random(), 3),
            "flood_zone_pct": rng.choice([0.0, 0.0005, 0.0015, 0.5, 0.6125, 1.0]),
        }
        for name in [*names[:20], *names[22:], "Gone"]
    ]
    rows[9]["income"], rows[10]["income"], rows[11]["income"] = None, 0.0, -6.6e8
    rows[12]["flood_zone_pct"] = rows[13]["housing_cost_burden_ratio"] = None
    return rows


def incidents(rng, names):
    dates = [
        "2024-01-15",
        "2024-01-14 10:00",
        "2024-01-135",
        "1/7/2024 12:00:00 AM",
        "12/31/2023",
    ]
    dates += [
        "07/02/2024 01:59:59 pm",
        "2024-07-01\n",
        "1999-12-31",
        "2024-02-29",
        "2026-01-01",
    ]
    bad_dates = [
        None,
        "",
        "2023-02-29",
        "2024-13-01",
        "1/7/2024",
        " 2024-01-15",
        "01/15/2024\n",
    ]
    bad_dates += [
        "1/7/2024 00:10:00 AM",
        "1/7/2024 1:00:00 PM",
        "02/30/2024",
        "٢٠٢٤-01-15",
    ]
    times = [
        "00:00",
        "23:59:59",
        "07:30",
        "24:00",
        "7:30",
        "12:60",
        "12:00 ",
        "12:00\n",
        None,
    ]
    dirty_names = [
        None,
        "",
        "--",
        "HUB",
        "Twice",
        "Ecluse",
        "écluse",
        "H.U.B",
        "Ward 3",
        "ward1",
        "Ab",
    ]
    dirty_names += ["Aaab", "Aba", "Ward 111", "𝔹 End", "Gone", "Nowhere At All"]
    outliers = [
        (None, 38.6),
        (0.0, 0.0),
        (38.6, -90.5),
        (8e5, 1e6),
        (-97.0, 35.0),
        (-87.0, 44.0),
    ]
    rows = []
    for _ in range(2400):
        in_hotspot = rng.random() < 1 / 3
        x, y = (
            (rng.uniform(0, 6), 0.5)
            if in_hotspot
            else (rng.uniform(-1, 13), rng.uniform(0, 3))
        )
        point = rng.choice(
            [block_to_degrees(x, y)] * 8
            + [block_to_degrees(0.5, 0.5), rng.choice(outliers)]
        )
        year, month = rng.choice(
            [(2023, 11), (2023, 12), (2024, 1), (2024, 3), (2024, 12), (2025, 1)]
        )
        rows.append(
            {
                "incident_id": rng.choice(
                    [None, "", "hot", "hot", *map(str, rng.sample(range(300), 9))]
                ),
                "occurred_date": rng.choice(dates * 3 + bad_dates),
                "occurred_time": rng.choice(times),
                "address": rng.choice([None, "", f"{rng.randrange(90)} Main St"]),
                "neighborhood": (
                    "Hub" if in_hotspot else rng.choice(names[:-1] + dirty_names)
                ),
                "longitude": point[0],
                "latitude": point[1],
                "crime_code": rng.choice([None, "", "A"]),
                "ucr_category": rng.choice([*OFFENSES, "THEFT", "Loitering", None]),
                "is_crime": rng.choice([None, None, None, "1", "1", "", " 0", "0"]),
                "is_unfounded": rng.choice([None, None, None, "0", "0", "", "1 ", "1"]),
                "firearm_used": rng.choice([None, "Yes", "yes", "No"]),
                "felony_misd": rng.choice([None, "F", "M"]),
                "is_supplemented": rng.choice([None, "Yes", "No", "yes"]),
                "agency": rng.choice(["north", "north", "a/b=c"]),
                "ingested_at": make_timestamp(1)
                + timedelta(microseconds=rng.randrange(2)),
                "file_year": year,
                "file_month": month,
            }
        )
    return rows + rows[:40]


def incident_files():
    valid_csv = b"Report No.,Date,X,Y\n1,2024-01-15,-90.5,38.6\n"
    duplicate_columns_csv = b'Date,ID,Report No.,"Long,\n""Name""",,id,X\r\n'
    duplicate_columns_csv += b"NA,,2,a,,,nan\r\n\r\nN/A,NULL,,,,3, 1e1 \r\nx"
    files = [
        ("north", "January2024.csv", 1, valid_csv),
        ("north", "January2024.csv", 2, valid_csv),
        ("north", "January2024.csv", 2, valid_csv + b"2,,abc,1e999\n2,,abc,1e999"),
        ("north", "January2024.csv", 3, valid_csv + b'3,"never closed\n'),
        ("north", "March2024.csv", 1, valid_csv + b"1,2,3,4,5\n"),
        ("north", "April2025.csv", 5, b"\xef\xbb\xbf\n\n" + duplicate_columns_csv),
        ("north", "April2025.csv", 4, valid_csv),
        (
            "a/b=c",
            "January2025.csv",
            1,
            b'"ID",address\n"a ""b""",5" pipe\\\n" NA",\xc9\xe2\x82\n"",""\n',
        ),
        ("a/b=c", "May2025.csv", 1, b'address\n"line\r\n\nbreak"\n""\n \n'),
        ("south", "January2024.csv", 1, valid_csv),
        ("south", "May2025.csv", 1, None),
        ("south", "May2025.csv", 2, None),
        ("south", "May2025.csv", 3, b""),
        ("south", "June2025.csv", 1, b"ID,Date\r\n\r\n"),
        ("south", "July2025.csv", 1, b'"ID'),
        ("south", "August2025.csv", 1, b'ID\n"a""\n'),
        ("south", "january2024.csv", 1, valid_csv),
        ("south", "January2024.csv\n", 1, valid_csv),
        ("south", "January24.csv", 1, b'"'),
    ]
    return [
        {
            "file_id": index,
            "agency": agency,
            "file_name": name,
            "landed_at": make_timestamp(day),
            "body": body,
        }
        for index, (agency, name, day, body) in enumerate(files)
    ]


def code_lists():
    headers = {"reportno": "incident_id", "id": "incident_id", "date": "occurred_date"}
    headers |= {"x": "longitude", "y": "latitude"}
    return [
        {"list_name": name, "code": code, "mapped_to": target}
        for name, mapping in (("header", headers), ("offense", OFFENSES))
        for code, target in mapping.items()
    ]


def land_records(rng):
    rows = []
    for index in range(700):
        code = 1 if index % 3 == 0 else rng.randint(2, 41)
        is_vacant = rng.random() < (0.7 if code <= 12 or code > 36 else 0.2)
        land_value = rng.choice(VALID_NUMBERS * 4 + INVALID_NUMBERS)
        flags = (
            ["Y", "Y", "y", " Y\t", "YES"]
            if is_vacant
            else ["N", "N", "n ", "nan", None]
        )
        rows.append(
            {
                "handle": rng.choice(
                    [f"{index // 2:04d}"] * 12 + [" 0001\n", None, "nan", " "]
                ),
                "siteaddr": rng.choice([None, f" {index} Main St"]),
                "nbrhd": rng.choice(
                    [str(code)] * 12 + [f" {code}.0 ", f"0{code}", "0", None, "9" * 19]
                ),
                "ward": rng.choice(["1", "1.0", " 2", "2.00", ".0", "nan", None]),
                "asmtland": land_value,
                "asmttotal": (
                    "0"
                    if code == 20
                    else land_value if is_vacant else rng.choice([*VALID_NUMBERS, None])
                ),
                "vacantland": rng.choice(flags),
                "landarea": rng.choice(VALID_NUMBERS + INVALID_NUMBERS),
                "zoning": rng.choice(["R1", "r1", "", None]),
            }
        )
    return rows + rows[:10] + [{}]


def parcel_shapes(rng):
    rows = []
    for index in range(330):
        x = rng.uniform(-0.5, 13)
        y = rng.choice([0.5, rng.uniform(0, 3)])
        ring = make_star_ring(rng, WEST + x * BLOCK, SOUTH + y * BLOCK, 60, 6)
        edge_cases = [
            None,
            [],
            [[ring[0]] * 4],
            [ring[::-1]],
            [blocks(500, 300, 500.1, 300.1)],
        ]
        edge_cases += [
            [
                blocks(x, y, x + 0.1, y + 0.1),
                blocks(x + 0.01, y + 0.01, x + 0.05, y + 0.05)[::-1],
            ]
        ]
        handle = rng.choice(
            [f"{index:04d}"] * 9 + [f"{index:04d} ", "0001", None, "nan"]
        )
        rows.append({"handle": handle, "rings": rng.choice([[ring]] * 30 + edge_cases)})
    return rows + rows[:5]


def census_files(rng):
    variables = ["B19013_001E", "B01001_001E", "B25070_001E"]
    variables += [f"B25070_{bracket:03d}E" for bracket in range(7, 11)]
    header = ["NAME", *variables, "state", "county", "tract"]

    def make_row(index, county):
        values = [
            rng.choice(VALID_NUMBERS * 9 + ["-666666666", None, "n/a"])
            for _ in variables
        ]
        return [f"Tract {index}", *values, "09", county, f"{index:06d}"]

    rows = [
        make_row(index, ("189", "510")[index % 2]) for index in (0, 1, 2, 4, 5, 6, 8, 0)
    ]
    rows += [
        header,
        make_row(12, "099"),
        make_row(3, " 510"),
        make_row(3, "510")[:-1],
        [*make_row(3, "510")[:-1], None],
    ]
    reordered_table = [
        ["tract", "county", "state", None, "tract"],
        ["000002", "189", "09", "x", "000009"],
    ]
    bodies = [
        json.dumps([header, *rows]),
        json.dumps(reordered_table),
        json.dumps([header, make_row(1, "510")]),
    ]
    update = json.dumps([header, make_row(4, "189")])
    bodies += [
        None,
        "",
        "[]",
        "error",
        update[:-1],
        update + "x",
        update[:-1] + ",null]",
        update[:-1] + ",5]",
    ]
    return [
        {
            "file_id": index,
            "fetched_at": make_timestamp(1 if index == 2 else 2),
            "body": body,
        }
        for index, body in enumerate(bodies)
    ]


def weather_pages(rng):
    def make_page(station, start_date, day_count):
        records = [
            {
                "STATION": station,
                "DATE": str(start_date + timedelta(day)),
                "TMAX": rng.choice(
                    ["32.2", "32.3", "35", " 40.05", "33", "34.5", "36", None]
                ),
                "TMIN": rng.choice(["-17.9", "-20.25", "-30", "T"]),
                **{
                    key: rng.choice(VALID_NUMBERS + INVALID_NUMBERS)
                    for key in ("PRCP", "SNOW", "tmax")
                },
            }
            for day in range(day_count)
            if rng.random() < 0.85
        ]
        return json.dumps(records + [{**records[0], "TMAX": "1"}])

    start = date(2023, 12, 20)
    bad_records = [
        {"STATION": "A", "DATE": day}
        for day in ("2024-02-30", "2024-1-5", "2024-01-05 ", None)
    ]
    bad_records += [
        {"STATION": "", "DATE": "2024-01-05"},
        {"station": "A", "DATE": "2024-01-05"},
        {},
    ]
    pages = [
        ("east", "main", 2, make_page("A", start, 40)),
        ("east", "main", 2, make_page("A", start + timedelta(5), 6)),
        ("east", "main", 1, make_page("A", start + timedelta(30), 15)),
        ("east", "main", 1, make_page(" A", start + timedelta(50), 5)),
        ("east", "main", 1, make_page("B", start, 10)),
        ("east", "helper", 1, make_page("C", start - timedelta(5), 70)),
        ("east", "spare", 1, make_page("D", start, 10)),
        ("west", "helper", 1, make_page("E", date(2024, 6, 28), 9)),
        (
            "hill",
            "main",
            1,
            json.dumps([*bad_records, {"STATION": "F", "DATE": "2024-02-29"}]),
        ),
    ]
    update = make_page("A", start, 3)
    bad_bodies = [
        None,
        "",
        "[]",
        "null",
        update[:-1],
        update + "]",
        update[1:-1],
        update[:-1] + ",null]",
    ]
    pages += [
        ("east", "main", 9, body) for body in (*bad_bodies, update.replace('"', "'"))
    ]
    return [
        {
            "page_id": index,
            "site": site,
            "station_role": role,
            "page_offset": 0,
            "fetched_at": make_timestamp(day),
            "body": body,
        }
        for index, (site, role, day, body) in enumerate(pages)
    ]


def transit_files():
    def make_stop(stop_id, name, x, y, accessible=""):
        longitude, latitude = block_to_degrees(x, y)
        return f"{stop_id},{name},{latitude:.6f},{longitude:.6f},{accessible}\n"

    header = "stop_id, stop_name ,stop_lat,stop_lon,wheelchair_boarding\n"
    stops_v1 = (
        header
        + make_stop("01", "Mill", 0.5, 0.5, 1)
        + make_stop("02", "Pier", 0.2, 2.5)
        + "03,Same,38.5,-90.5\n"
    )
    stops_v2 = (
        header
        + make_stop("01", "Old", 9, 9)
        + make_stop("01", '"Mill, East"', 0.5, 0.5, 1)
    )
    stops_v2 += (
        make_stop("02", "", 0.3, 2.5)
        + "03,Same,38.50,-9.05e1\n"
        + make_stop("", "No id", 0.5, 0.5)
    )
    stops_v2 += (
        make_stop("04", "Lake", 1.3, 0.3)
        + "05,Zero,0,0\n06,Text,north,-90\n07,Short\n08,Far, 44 ,-87\n"
    )
    routes = "route_id,route_short_name,route_long_name,route_type,route_id\n"
    routes += "R1,1,Loop,3,x\nR1,1,,0\nR2,2,B,\n,3,C,1\n"
    trips = "\N{BYTE ORDER MARK}trip_id,route_id,service_id\r\n"
    trips += "1,R1,WK\r\n1,R1,WK\r\n2,R2,\r\n3,R9,WK\r\n4,,WK"
    full_feed = {
        "stops.txt": stops_v1,
        "routes.txt": routes,
        "trips.txt": trips,
        "notes.txt": None,
    }
    deliveries = [
        ("bus", make_timestamp(1), full_feed),
        ("bus", make_timestamp(2), full_feed),
        (
            "bus",
            make_timestamp(3),
            full_feed | {"trips.txt": "route_id,service_id,trip_id\n"},
        ),
        (
            "bus",
            make_timestamp(4),
            full_feed | {"trips.txt": "route_id,service_id,trip_id\n"},
        ),
        ("bus", make_timestamp(5), full_feed),
        ("bus", make_timestamp(6, 1), full_feed | {"notes.txt": ""}),
        ("bus", make_timestamp(6, 23), full_feed | {"stops.txt": stops_v2}),
        ("bus", make_timestamp(7), full_feed | {"stops.txt": stops_v2 + '09,"cut off'}),
        (
            "Tram",
            make_timestamp(1),
            {"stops.txt": header + make_stop("9", "Mill", 0.5, 0.5) * 2},
        ),
        (
            "Tram",
            make_timestamp(2),
            {"stops.txt": stops_v1.replace("stop_id", "Stop_ID"), "trips.txt": trips},
        ),
        (
            "ferry",
            make_timestamp(1),
            {"stops.txt": None, "routes.txt": routes + "a,b,c,d,e,f\n"},
        ),
        ("cable", make_timestamp(1), {"notes.txt": "hello"}),
    ]
    files = [
        {"agency": agency, "fetched_at": fetched_at, "member_name": name, "body": body}
        for agency, fetched_at, members in reversed(deliveries)
        for name, body in members.items()
    ]
    return [file | {"file_id": index} for index, file in enumerate(files)]


def tables(seed=7):
    """Generate the rows of every source table, keyed by table name."""
    rng = Random(seed)
    neighborhood_rows = neighborhoods()
    names = [row["nhd_name"] for row in neighborhood_rows]
    return {
        "neighborhoods": neighborhood_rows,
        "tracts": tracts(rng),
        "flood_zones": flood_zones(rng),
        "neighborhood_sheet": sheet(rng, names),
        "incidents": incidents(rng, names),
        "incident_files": incident_files(),
        "code_lists": code_lists(),
        "land_records": land_records(rng),
        "parcel_shapes": parcel_shapes(rng),
        "census_files": census_files(rng),
        "weather_pages": weather_pages(rng),
        "transit_files": transit_files(),
    }
