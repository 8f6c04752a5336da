"""Test feature tables against exact rational arithmetic, and check model outputs and accuracy."""

import math
import statistics
import string
from fractions import Fraction

import numpy as np
import pytest

from areal.plans.models import forecast, property_value, typology, vacancy
from areal.plans.quality.outputs import feature_distributions
from areal.plans.serving.features import (
    FEATURES,
    TARGET,
    ml_feature_table,
    ml_features_train_scaled,
)
from tests.support import plain_jobs as plain
from tests.support.compare import (
    assert_quantile,
    assert_same_rows,
    group_by_key,
    index_by_key,
    select_columns,
    with_query_result,
    collect_rows,
)

SCALED_COLUMNS = [f"{name}_scaled" for name in FEATURES]
NON_FEATURE_COLUMNS = ["neighborhood", "split", TARGET]


def scaled(value, fit_values):
    if not fit_values:
        return None
    value, low, high = (
        Fraction(str(number)) for number in (value, min(fit_values), max(fit_values))
    )
    if low == high:
        return 0.5
    normalized = (value - low) / (high - low)
    return (
        math.copysign(int(abs(normalized) * 10**6 + Fraction(1, 2)), normalized) / 10**6
    )


def feature_rows(data, fit_on=("train", "test")):
    rows = [
        r | {"split": plain.assign_split(r["neighborhood"])}
        for r in data.stated("model_examples")
    ]
    for name in FEATURES:
        fit_values = [row[name] for row in rows if row["split"] in fit_on]
        for row in rows:
            row[f"{name}_scaled"] = scaled(row[name], fit_values)
    return rows


def to_feature_matrix(rows):
    return np.array([[row[name] for name in SCALED_COLUMNS] for row in rows])


def mean_absolute_error(rows, label_col, prediction_col):
    return statistics.fmean(abs(row[label_col] - row[prediction_col]) for row in rows)


@pytest.fixture
def largest(open_tables):
    """Return the largest dataset, since held-out metrics are unreliable on fewer rows."""
    return open_tables("sf0.1")


@with_query_result(ml_feature_table)
def test_feature_table(result, data):
    assert_same_rows(result, feature_rows(data))


@with_query_result(ml_features_train_scaled)
def test_feature_scaling_is_fit_on_training_split(result, data):
    expected = [
        select_columns(row, *NON_FEATURE_COLUMNS, *SCALED_COLUMNS)
        for row in feature_rows(data, ["train"])
    ]
    assert_same_rows(result, expected)


@with_query_result(feature_distributions)
def test_feature_distributions(result, data):
    sources = {
        "violent_crime_pct": "crime_months",
        "vacancy_rate": "parcel_features",
        "livability_score": "livability_ranking",
        TARGET: "model_examples",
    }
    actual = index_by_key(result, "metric")
    assert actual.keys() == sources.keys()
    for metric, row in actual.items():
        values = [
            r[metric] for r in data.stated(sources[metric]) if r[metric] is not None
        ]
        assert row["value_count"] == len(values)
        assert row["min_value"] == min(values, default=None)
        assert row["max_value"] == max(values, default=None)
        assert row["mean_value"] == pytest.approx(
            statistics.fmean(values) if values else None
        )
        assert row["std_dev"] == pytest.approx(
            statistics.stdev(values) if values[1:] else None
        )
        for percentile in (25, 75) if values else ():
            assert_quantile(row[f"p{percentile}"], values, percentile / 100)


@with_query_result(property_value.property_value_linear_model)
def test_linear_model_matches_minimum_norm_least_squares(result, data):
    rows = feature_rows(data)
    train = [row for row in rows if row["split"] == "train"]
    predictions = [None] * len(rows)
    if train:
        x = to_feature_matrix(train)
        y = np.array([row[TARGET] for row in train])
        coefficients = np.linalg.pinv(x - x.mean(axis=0), 1e-10) @ (y - y.mean())
        predictions = (
            y.mean() + (to_feature_matrix(rows) - x.mean(axis=0)) @ coefficients
        )
    expected = [
        select_columns(row, *NON_FEATURE_COLUMNS) | {"predicted_value": prediction}
        for row, prediction in zip(rows, predictions, strict=True)
    ]
    assert_same_rows(result, expected, ["predicted_value"], 1e-7)


def test_tuned_model_scores_every_row_and_beats_mean_baseline_on_test_split(
    spark, largest
):
    rows = collect_rows(property_value.property_value_tuned_model(spark, largest.path))
    assert_same_rows(
        *(
            [select_columns(r, *NON_FEATURE_COLUMNS) for r in records]
            for records in (rows, feature_rows(largest))
        )
    )
    splits = group_by_key(rows, lambda row: row["split"])
    train_mean = statistics.fmean(row[TARGET] for row in splits["train"])
    baseline_mae = statistics.fmean(
        abs(row[TARGET] - train_mean) for row in splits["test"]
    )
    assert (
        mean_absolute_error(splits["test"], TARGET, "predicted_value")
        <= 0.8 * baseline_mae
    )


def test_typology_clusters_are_compact_and_converged(spark, largest):
    rows = feature_rows(largest)
    actual = index_by_key(
        typology.neighborhood_typology(spark, largest.path), "neighborhood"
    )
    assert len(actual) == len(rows)
    points = to_feature_matrix(rows)
    cluster_ids = np.array([actual[row["neighborhood"]]["type_id"] for row in rows])
    centers = np.array(
        [points[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    distances = np.linalg.norm(points[:, None] - centers, axis=2)
    assigned_distances = distances[np.arange(len(rows)), cluster_ids]
    assert assigned_distances == pytest.approx(
        [actual[row["neighborhood"]]["distance_to_center"] for row in rows]
    )
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.98
    assert (assigned_distances**2).sum() <= 0.65 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


@with_query_result(vacancy.parcel_vacancy_model)
def test_vacancy_model_scores_every_record(result, data):
    expected = []
    for record in data.rows("land_records"):
        parcel_id = plain.clean_text(record["handle"])
        flag = (record["vacantland"] or "").strip(string.whitespace)
        label = {"Y": True, "y": True, "N": False, "n": False}.get(flag)
        split = (
            "unlabeled"
            if label is None
            else plain.assign_split(parcel_id) if parcel_id else "train"
        )
        expected.append({"parcel_id": parcel_id, "known_vacant": label, "split": split})
    rows = collect_rows(result)
    assert all(0 <= row.pop("vacancy_probability") <= 1 for row in rows)
    assert_same_rows(rows, expected)


def test_vacancy_model_held_out_auc_meets_threshold(spark, largest):
    rows = collect_rows(
        vacancy.parcel_vacancy_model(spark, largest.path).filter("split = 'test'")
    )
    vacant_scores, occupied_scores = (
        np.array(
            [row["vacancy_probability"] for row in rows if row["known_vacant"] is label]
        )
        for label in (True, False)
    )
    assert (np.sign(vacant_scores[:, None] - occupied_scores).mean() + 1) / 2 >= 0.8


@with_query_result(forecast.incident_forecast)
def test_forecast_covers_the_last_three_months(result, data):
    expected = []
    for months in group_by_key(
        data.stated("crime_month_series"), lambda r: r["neighborhood"]
    ).values():
        months.sort(key=lambda row: (row["file_year"], row["file_month"]))
        expected += [
            select_columns(month, "neighborhood", "file_year", "file_month")
            | {
                "actual_incidents": month["total_incidents"],
                "naive_forecast": months[-4]["total_incidents"],
            }
            for month in months[-3:]
            if len(months) > 3
        ]
    rows = collect_rows(result)
    assert all(0 <= row.pop("forecast") < math.inf for row in rows)
    assert_same_rows(rows, expected)


def test_forecast_beats_naive_baseline(spark, largest):
    rows = collect_rows(forecast.incident_forecast(spark, largest.path))
    naive_mae = mean_absolute_error(rows, "actual_incidents", "naive_forecast")
    assert mean_absolute_error(rows, "actual_incidents", "forecast") < naive_mae
