"""Test the incident queries against row-by-row reference implementations."""

import hashlib
import re
import string
from collections import Counter

from areal.plans.incidents import audits, ingest, places, reports
from areal.streaming.incidents import stream_incident_ingest
from tests.support import plain_jobs as plain
from tests.support.compare import (
    assert_same_rows,
    group_by_key,
    index_by_key,
    select_columns,
    with_query_result,
)


@with_query_result(ingest.incident_ingest)
def test_ingest_loads_latest_valid_files(result, data):
    assert result.filter("ingested_at IS NULL").isEmpty()
    assert_same_rows(result.drop("ingested_at"), plain.file_incidents(data))


@with_query_result(stream_incident_ingest)
def test_streaming_ingest_matches_batch(result, data):
    assert_same_rows(result, plain.file_incidents(data))


@with_query_result(ingest.incident_month_reload)
def test_reload_overwrites_only_delivered_agency_months(result, data):
    expected = [
        select_columns(rows[0], "agency", "file_year", "file_month")
        | {
            "origin": "file" if "file_id" in rows[0] else "kept",
            "row_count": len(rows),
            "distinct_ids": len({row["incident_id"] for row in rows} - {None}),
        }
        for rows in group_by_key(
            plain.reloaded_incidents(data), plain.agency_month
        ).values()
    ]
    assert_same_rows(result, expected)


@with_query_result(ingest.incident_load_report)
def test_load_report(result, data):
    expected, previous_bodies = [], {}
    for file in plain.judged_files(data):
        key = (file["agency"], file["file_name"])
        body = file["body"]
        is_valid = file["status"] in ("loaded", "superseded")
        expected.append(
            select_columns(file, "file_id", "agency", "file_name", "status")
            | {
                "record_count": len(file["records"]) - 1 if is_valid else None,
                "content_md5": None if body is None else hashlib.md5(body).hexdigest(),
                "changed": key not in previous_bodies or previous_bodies[key] != body,
            }
        )
        previous_bodies[key] = body
    assert_same_rows(result, expected)


@with_query_result(ingest.incident_header_audit)
def test_header_audit(result, data):
    file_counts, merged_counts = Counter(), Counter()
    for file in plain.loaded_files(data):
        for header, target in set(
            zip(file["records"][0], file["targets"], strict=True)
        ):
            file_counts[header, target] += 1
            merged_counts[header, target] += file["targets"].count(target) > 1
    expected = [
        {
            "raw_header": header,
            "target_column": target,
            "kept": target in plain.COLUMNS,
            "file_count": count,
            "merged_file_count": merged_counts[header, target],
        }
        for (header, target), count in file_counts.items()
    ]
    assert_same_rows(result, expected)


def normalize_name(name):
    stripped = re.sub(r"(?![A-Za-z0-9])[\x00-\x7f]", "", name)
    return stripped.translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


@with_query_result(audits.name_fix_suggestions)
def test_name_suggestions_match_brute_force(result, data):
    official = data.rows("neighborhoods")
    known = {
        name
        for row in official
        for name in (row["nhd_name"], *(row["spellings"] or []))
    }
    normalized = {row["nhd_name"]: normalize_name(row["nhd_name"]) for row in official}
    expected = []
    for raw_name, count in Counter(
        row["neighborhood"] for row in data.rows("incidents")
    ).items():
        if raw_name is not None and raw_name not in known:
            text = normalize_name(raw_name)
            distances = {
                name: plain.capped_edit_distance(text, normalized[name])
                for name in normalized
                if text
            }
            names_by_distance = group_by_key(distances, distances.get)
            min_distance = min(names_by_distance.keys() - {2}, default=None)
            expected.append(
                {
                    "raw_name": raw_name,
                    "row_count": count,
                    "suggested_name": min(names_by_distance.get(min_distance, [None])),
                    "edit_distance": min_distance,
                    "candidate_count": len(names_by_distance.get(min_distance, [])),
                }
            )
    assert_same_rows(result, expected)


@with_query_result(places.incident_geocode_audit)
def test_geocode_audit(result, data):
    rows = data.stated("standard_incidents")
    points = [(row["longitude"], row["latitude"]) for row in rows]
    valid_points = sorted({point for point in points if plain.in_region(*point)})
    geocoded = dict(
        zip(valid_points, plain.locate_neighborhoods(data, valid_points), strict=True)
    )
    official_names = {row["nhd_name"] for row in data.rows("neighborhoods")}

    def classify_outcome(reported_name, point):
        if point not in geocoded:
            return "no_location"
        if geocoded[point] is None:
            return "no_boundary"
        if reported_name not in official_names:
            return "recovered"
        return "agrees" if reported_name == geocoded[point] else "differs"

    expected = Counter(
        (
            row["official_name"],
            geocoded.get(point),
            classify_outcome(row["official_name"], point),
        )
        for row, point in zip(rows, points, strict=True)
    )
    actual = index_by_key(result, "reported_name", "located_name", "outcome")
    assert {key: row["row_count"] for key, row in actual.items()} == expected


@with_query_result(places.incident_hotspot_clusters)
def test_hotspot_clusters_match_flood_fill(result, data):
    counts = Counter(
        (int(x // 250), int(y // 250)) for x, y in plain.incident_points(data)
    )
    unvisited = {cell for cell, count in counts.items() if count >= 25}
    expected = []
    while unvisited:
        cluster = [unvisited.pop()]
        for x, y in cluster:
            neighbors = unvisited & {
                (x + dx, y + dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)
            }
            unvisited -= neighbors
            cluster.extend(neighbors)
        expected += [
            {
                "cell_x": x,
                "cell_y": y,
                "incident_count": counts[x, y],
                "cluster_x": min(cluster)[0],
                "cluster_y": min(cluster)[1],
                "cluster_cells": len(cluster),
                "cluster_incidents": sum(counts[cell] for cell in cluster),
            }
            for x, y in cluster
        ]
    assert_same_rows(result, expected)


@with_query_result(reports.distinct_incident_estimates)
def test_distinct_estimates_are_within_five_percent(result, data):
    rows = data.rows("incidents")
    periods = (
        group_by_key(rows, lambda row: ("month", row["file_year"], row["file_month"]))
        | group_by_key(rows, lambda row: ("year", row["file_year"], None))
        | group_by_key(rows, lambda row: ("all", None, None))
    )
    actual = index_by_key(result, "period_level", "file_year", "file_month")
    assert actual.keys() == periods.keys()
    for period, group in periods.items():
        id_count = len({row["incident_id"] for row in group} - {None})
        address_count = len(
            {(r["agency"], r["address"]) for r in group if r["address"] is not None}
        )
        assert actual[period]["row_count"] == len(group)
        assert abs(actual[period]["distinct_incidents"] - id_count) <= 0.05 * id_count
        assert (
            abs(actual[period]["distinct_addresses"] - address_count)
            <= 0.05 * address_count
        )
