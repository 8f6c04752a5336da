"""Test the metrics and sparse-input handling of the transform, serving and training jobs."""

from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from areal.functions.geometry import RINGS_TYPE
from areal.jobs import QualityCheckError, InputError
from areal.plans.geography.boundaries import publish_boundaries
from areal.plans.geography.overlay import build_overlay
from areal.plans.incidents import features as crime
from areal.plans.models.forecast import backtest
from areal.plans.models.property_value import fit_linear_model, fit_tuned_model
from areal.plans.models.typology import fit_typology
from areal.plans.models.vacancy import fit_vacancy_model
from areal.plans.serving.features import SCALED_FEATURES, TARGET
from areal.plans.serving.livability import SCORES, Weights, rank_by_scenario
from areal.sources.storage import read_table
from areal.sources.tables import source_path
from tests.support.compare import assert_same_rows


def test_missing_geometry_publishes_names_only_and_skips_overlay(source, tmp_path):
    no_geometry_df = source("neighborhoods").withColumn(
        "rings", lit(None).cast(RINGS_TYPE)
    )
    outcome = publish_boundaries(no_geometry_df, f"{tmp_path}/layer", expected_count=40)
    assert outcome.figures["names_only"]
    assert build_overlay(source("tracts"), outcome.table, f"{tmp_path}/overlay").failure
    assert not (tmp_path / "overlay").exists()


def test_unexpected_neighborhood_count_fails_quality_check(source, tmp_path):
    with pytest.raises(QualityCheckError, match="expected 41"):
        publish_boundaries(source("neighborhoods"), str(tmp_path), expected_count=41)
    assert not any(tmp_path.iterdir())


def test_crime_tables_build_without_enrichment_data(
    source, awkward_data, tmp_path, caplog
):
    incidents_path = source_path(awkward_data.path, "incidents")
    lookups = source("code_lists"), source("neighborhoods")
    incident_rows = awkward_data.stated("standard_incidents")
    monthly_rows = awkward_data.stated("crime_months")

    metrics = crime.build_crime_features(
        incidents_path, f"{tmp_path}/a", *lookups
    ).figures
    assert metrics["without_sheet"] == metrics["rows"] == len(monthly_rows)
    assert metrics["unparsed_dates"] == sum(
        row["occurred_on"] is None for row in incident_rows
    )
    assert metrics["removed_incidents"] == sum(
        not row["counted"] for row in incident_rows
    )

    missing_path = f"{tmp_path}/absent"
    metrics = crime.build_crime_income(
        incidents_path, f"{tmp_path}/b", *lookups, missing_path, missing_path
    ).figures
    assert metrics == {"rows": len(monthly_rows), "with_income": 0}
    assert caplog.text.count("not enriched") == 2


def test_scenario_weights_are_configurable(spark):
    rows = [
        ("safe", 100.0, 0.0, 0.1, 0.0, 25.0, 2),
        ("dry", 0.0, 50.0, 0.0, 100.0, 37.5, 1),
    ]
    ranking_df = spark.createDataFrame(
        rows, ["neighborhood", *SCORES, "livability_score", "livability_rank"]
    )
    scenario_df = rank_by_scenario(
        ranking_df, {"own": Weights(safety=0.5, vacancy=0, income=0.5, flood=0)}
    )
    assert set(scenario_df.collect()) == {
        ("own", "safe", 50.1, 1, 1),
        ("own", "dry", 0.0, 2, -1),
    }
    with pytest.raises(InputError):
        rank_by_scenario(ranking_df, {"none": Weights(0, 0, 0, 0)})


def make_synthetic_features(spark, train_rows, test_rows=10):
    """Build a feature table whose target is a quadratic function of the first feature only."""
    rng, rows = Random(1), []
    for index in range(train_rows + test_rows):
        values = [round(rng.random(), 6) for _ in range(6)] + [0.5, 0.5]
        split = "train" if index < train_rows else "test"
        rows.append(
            (f"place {index}", split, 1000 + 8000 * (values[0] - 0.5) ** 2, *values)
        )
    return spark.createDataFrame(
        rows, ["neighborhood", "split", TARGET, *SCALED_FEATURES]
    )


@pytest.mark.parametrize("fit", [fit_linear_model, fit_tuned_model])
def test_predictions_are_independent_of_test_targets_and_partitioning(
    spark, tmp_path, fit
):
    features_df = make_synthetic_features(spark, 120)
    modified_df = features_df.withColumn(
        TARGET, expr(f"IF(split = 'test', -1, {TARGET})")
    ).repartition(5)
    baseline = fit(features_df, f"{tmp_path}/a")
    modified = fit(modified_df, f"{tmp_path}/b")
    assert_same_rows(
        baseline.table.drop(TARGET), modified.table.drop(TARGET), ["predicted_value"]
    )
    assert baseline.figures["test_mae"] < modified.figures["test_mae"]
    if fit is fit_tuned_model:
        importance = baseline.figures["importance"]
        assert baseline.figures["chosen"] != "ridge"
        assert max(importance, key=importance.get) == "avg_monthly_incidents"


@pytest.mark.parametrize("fit", [fit_linear_model, fit_tuned_model])
@pytest.mark.parametrize("train_rows", [0, 1])
def test_value_models_handle_zero_or_one_training_row(spark, tmp_path, fit, train_rows):
    features_df = make_synthetic_features(spark, train_rows, test_rows=2)
    expected = (
        pytest.approx(features_df.first()[TARGET], abs=0.01) if train_rows else None
    )
    predictions = [
        row.predicted_value for row in fit(features_df, f"{tmp_path}/m").table.collect()
    ]
    assert predictions == [expected] * (train_rows + 2)


def test_typology_is_deterministic_and_handles_fewer_points_than_clusters(
    spark, tmp_path
):
    features_df = make_synthetic_features(spark, 40)
    first, second = (
        fit_typology(features_df.repartition(n), f"{tmp_path}/{n}") for n in (2, 5)
    )
    assert_same_rows(first.table, second.table, ["distance_to_center"])
    assert read_table(spark, f"{tmp_path}/2").agg(F.sum("size")).first()[0] == 50

    two_point_df = fit_typology(
        make_synthetic_features(spark, 1, test_rows=1), f"{tmp_path}/few"
    ).table
    assert [row.distance_to_center for row in two_point_df.collect()] == [0, 0]


@pytest.mark.parametrize(("flag", "probability"), [("N", 0), ("Y", 1), ("?", None)])
def test_vacancy_model_handles_constant_label(source, tmp_path, flag, probability):
    records_df = source("land_records").withColumn("vacantland", lit(flag))
    scored_df = fit_vacancy_model(records_df, f"{tmp_path}/model").table
    assert scored_df.select("vacancy_probability").distinct().collect() == [
        (probability,)
    ]


def test_backtest_has_no_holdout_leakage_and_requires_history(spark, awkward_data):
    series_df = crime.load_filled_months(spark, awkward_data.path)
    is_holdout = col("month") > col("last_month") - 3
    perturbed_df = series_df.withColumn(
        "total_incidents", col("total_incidents") + is_holdout.cast("int")
    )
    assert_same_rows(
        *(
            backtest(df).table.drop("actual_incidents")
            for df in (series_df, perturbed_df)
        )
    )
    assert backtest(series_df.filter(is_holdout)).table.isEmpty()
