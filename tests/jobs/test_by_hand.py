"""Check key metrics on a small synthetic dataset against hand-computed values."""

import json

import pytest

from areal.plans.incidents.audits import sheet_match_by_month
from areal.plans.incidents.features import crime_month_features, load_crime_features
from areal.plans.parcels.features import load_parcel_features, parcel_features
from areal.plans.parcels.reports import vacancy_flag_counts
from areal.plans.serving.livability import (
    livability_ranking,
    most_livable_neighborhoods,
)
from areal.plans.serving.summary import neighborhood_summary, summarize
from areal.plans.weather.ingest import weather_days, weather_page_faults
from areal.plans.weather.reports import weather_month_coverage
from areal.sources.tables import load
from tests.support.awkward import make_timestamp
from tests.support.tables import write_tables


def rows(columns, *values, **common_fields):
    return [
        dict(zip(columns.split(), row, strict=True)) | common_fields for row in values
    ]


def weather(station, month, num_days, tmax):
    dates = (f"2024-{month:02d}-{day:02d}" for day in range(1, num_days + 1))
    return json.dumps(
        [{"STATION": station, "DATE": date, "TMAX": tmax} for date in dates]
    )


SAMPLE_TABLES = {
    "neighborhoods": rows(
        "nhd_num nhd_name spellings",
        ("1", "Ash", ["ASH ST"]),
        ("2", "Elm", None),
        ("3", "Oak", None),
        land_use="residential",
    ),
    "code_lists": rows(
        "code mapped_to", ("hit", "violent"), ("took", "property"), list_name="offense"
    ),
    "neighborhood_sheet": rows(
        "nhd_name income flood_zone_pct",
        ("Ash", 20e3, 0.5),
        ("Elm", 30e3, 0.0),
        ("Oak", 60e3, 0.1),
    ),
    "incidents": rows(
        "incident_id neighborhood file_month ucr_category is_unfounded",
        ("1", "Ash", 1, "hit", None),
        ("2", "ASH ST", 1, "took", "0"),
        ("3", "Ash", 1, None, None),
        ("4", "Ash", 1, "hit", "1"),
        ("5", "Ash", 2, "hit", None),
        ("6", "Elm", 1, "took", None),
        *[("7", "Oak", 2, "took", None)] * 4,
        ("8", "Nowhere", 2, "hit", None),
        agency="city",
        ingested_at=make_timestamp(1),
        file_year=2024,
    ),
    "land_records": rows(
        "nbrhd asmttotal vacantland",
        ("1", "100", "Y"),
        ("1.0", "0", "y"),
        (" 1", "100.01", "YES"),
        ("2", "50", "N"),
        ("3", "nan", "Y"),
        ("3", "80", None),
        ("9", "70", "N"),
    ),
    "weather_pages": rows(
        "page_id page_offset body",
        (1, 0, weather("main", 1, 31, "0")),
        (2, 100, weather("main", 3, 30, "10")),
        (3, 200, weather("hill", 1, 1, "40")),
        (4, 300, "[{"),
        (5, 400, '[{"STATION": "main", "DATE": "2024-02-30"}]'),
        site="field",
        station_role="main",
        fetched_at=make_timestamp(1),
    ),
}

CASES = {
    crime_month_features: (
        "neighborhood file_month total_incidents violent_count other_count violent_crime_pct",
        [
            ("Ash", 1, 3, 1, 1, 0.3333),
            ("Ash", 2, 1, 1, 0, 1.0),
            ("Elm", 1, 1, 0, 0, 0.0),
            ("Oak", 2, 4, 0, 0, 0.0),
            ("Nowhere", 2, 1, 1, 0, 1.0),
        ],
    ),
    parcel_features: (
        "neighborhood_name total_parcels vacancy_rate avg_assessed_value total_assessed_value",
        [
            ("Ash", 3, 0.6667, 100.01, 200.01),
            ("Elm", 1, 0, 50, 50),
            ("Oak", 2, 0.5, 80, 80),
        ],
    ),
    neighborhood_summary: (
        "neighborhood total_incidents avg_monthly_incidents avg_violent_pct avg_high_temp_f",
        [("Ash", 4, 2, 0.6667, 41.9), ("Elm", 1, 1, 0, 41.9), ("Oak", 4, 4, 0, 41.9)],
    ),
    livability_ranking: (
        "neighborhood safety_score vacancy_score income_score flood_score livability_rank",
        [
            ("Elm", 100, 100, 25, 100, 1),
            ("Oak", 0, 25, 100, 80, 2),
            ("Ash", 66.7, 0, 0, 0, 3),
        ],
    ),
    most_livable_neighborhoods: (
        "list_position neighborhood livability_score",
        [(1, "Elm", 81.3), (2, "Oak", 51.3), (3, "Ash", 16.7)],
    ),
    sheet_match_by_month: (
        "file_month matched_names matched_incidents unmatched_names unmatched_incidents",
        [(1, 2, 4, 0, 0), (2, 2, 5, 1, 1)],
    ),
    vacancy_flag_counts: (
        "vacantland is_vacant_flag record_count",
        [("Y", 1, 2), ("y", 1, 1), ("YES", 0, 1), ("N", 0, 2), (None, 0, 1)],
    ),
    weather_month_coverage: (
        "station_id obs_month day_count missing_days days_with_tmax days_with_prcp",
        [
            ("main", 1, 31, 0, 31, 0),
            ("main", 2, 0, 29, 0, 0),
            ("main", 3, 30, 1, 30, 0),
            ("hill", 1, 1, 30, 1, 0),
        ],
    ),
    weather_page_faults: (
        "site station_role page_offset unusable_records is_unusable",
        [("field", "main", 300, None, True), ("field", "main", 400, 1, False)],
    ),
}


@pytest.fixture(scope="module")
def town(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("town"), SAMPLE_TABLES).path


@pytest.mark.parametrize("query", CASES)
def test_query_returns_expected_rows(spark, town, query):
    columns, expected = CASES[query]
    actual = query(spark, town).select(*columns.split()).collect()
    assert len(actual) == len(expected) and set(actual) == set(expected)


def test_summary_with_pooled_share_and_station_filter(spark, town):
    feature_dfs = load_crime_features(spark, town), load_parcel_features(spark, town)
    weather_df = weather_days(load(spark, town, "weather_pages"))
    summary_df = summarize(
        *feature_dfs, weather_df, pooled_share=True, stations=["hill"]
    )
    ash_df = summary_df.filter("neighborhood = 'Ash'").select(
        "avg_violent_pct", "avg_high_temp_f"
    )
    assert ash_df.collect() == [(0.5, 104)]
