"""Test every query expressible in SQL against DuckDB. Rounded values must match exactly."""

import pytest

from areal.plans.geography import census
from areal.plans.incidents import audits, features, offenses, reports, rules
from areal.plans.parcels import features as parcel_features
from areal.plans.parcels import reports as parcel_reports
from areal.plans.quality import inputs, outputs
from areal.plans.serving import insights, livability, summary
from areal.plans.transit import feeds
from areal.plans.transit import reports as transit_reports
from areal.plans.transit.ingest import transit_ingest
from areal.plans.weather import reports as weather_reports
from areal.plans.weather.ingest import weather_ingest, weather_page_faults
from areal.streaming.incidents import (
    stream_crime_month_features,
    stream_weekly_incident_counts,
)
from areal.streaming.livability import stream_livability_refresh
from areal.streaming.transit import stream_transit_checkpoint
from areal.streaming.weather import stream_weather_upsert
from tests.support.compare import assert_same_rows, with_query_result, collect_rows

# Queries whose reference SQL statement has the same name as the query.
QUERIES = [
    rules.incident_standardize,
    features.crime_month_features,
    features.crime_month_series,
    offenses.incident_supplement_upsert,
    reports.incident_period_report,
    reports.offense_category_counts,
    reports.monthly_incident_trend,
    reports.top_incident_neighborhoods,
    reports.flood_crime_watchlist,
    reports.incident_weekday_hour_profile,
    audits.unparsed_date_report,
    audits.incident_filter_stats,
    audits.late_report_profile,
    audits.sheet_match_by_month,
    audits.unmatched_neighborhood_names,
    parcel_features.parcel_features,
    parcel_features.parcel_labels,
    parcel_reports.parcel_leaderboards,
    parcel_reports.vacancy_tax_base_by_ward,
    parcel_reports.vacancy_flag_counts,
    parcel_reports.high_vacancy_regions,
    census.census_ingest,
    weather_page_faults,
    weather_reports.weather_station_summary,
    weather_reports.weather_gap_fill,
    weather_reports.weather_month_coverage,
    weather_reports.heat_waves,
    weather_reports.weather_incident_days,
    transit_ingest,
    feeds.transit_stops_current,
    feeds.transit_routes_current,
    feeds.transit_trips_current,
    transit_reports.stop_coordinate_check,
    transit_reports.transit_stop_changes,
    transit_reports.route_type_counts,
    transit_reports.busiest_routes,
    summary.neighborhood_summary,
    livability.livability_ranking,
    livability.least_livable_neighborhoods,
    livability.most_livable_neighborhoods,
    livability.weighted_livability,
    insights.compound_distress,
    insights.metric_correlations,
    inputs.lookup_audit,
    inputs.repeated_key_report,
    outputs.output_quality_rules,
]
STREAMS = {
    stream_crime_month_features: "crime_months",
    stream_weekly_incident_counts: "weekly_incident_counts",
    stream_livability_refresh: "current_ranking",
    stream_transit_checkpoint: "agency_checkpoints",
    stream_weather_upsert: "weather_days",
}

# Unrounded floating-point aggregates, whose least significant bits depend on row order.
UNROUNDED_COLUMNS = {"pearson", "spearman", "mean_tmax_f", "mean_prcp_mm"}


@with_query_result(weather_ingest)
def test_weather_ingest_stores_deduplicated_records_with_single_load_time(result, data):
    actual = collect_rows(result)
    expected = data.stated("weather_days")
    load_times = {row.pop("ingested_at") for row in actual}
    assert len(load_times) == bool(actual) and None not in load_times
    for row in expected:
        del row["page_id"]
    assert_same_rows(actual, expected)
