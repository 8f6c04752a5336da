"""Models of a neighborhood's average assessed value, fitted on the training split only."""

from functools import partial

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import PolynomialExpansion, SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    explode,
    lit,
    pmod,
    posexplode,
    when,
    xxhash64,
    zip_with,
)

from areal.jobs import Outcome, run_concurrently
from areal.operators.lookup import with_scalar_columns
from areal.plans.models.training import (
    repartition_deterministically,
    evaluate_predictions,
)
from areal.plans.serving.features import (
    SCALED_FEATURES,
    TARGET,
    is_train,
    load_feature_table,
)
from areal.sources.scratch import checkpoint, scratch_path
from areal.sources.storage import write_table

_INPUT_COLUMNS = list(SCALED_FEATURES)
_OUTPUT_COLUMNS = ["neighborhood", "split", TARGET, "predicted_value"]

# Singular values below this fraction of the largest are treated as floating-point noise.
_RANK_TOLERANCE = 1e-13

# About one in this many training rows is held out as a validation set for model selection.
_VALIDATION_STRIDE = 4
_SEED = 42


def _no_model_outcome(features: DataFrame) -> Outcome:
    null_predictions = features.withColumn("predicted_value", lit(None).cast("double"))
    return Outcome(
        null_predictions.select(*_OUTPUT_COLUMNS), failure="there is no training row"
    )


def fit_least_squares(train: DataFrame) -> tuple[float, list[float]] | None:
    """Return the intercept and coefficients of the minimum-norm least-squares fit.

    Computes the covariances of the nine columns in one pass and solves only that matrix. Spark's
    built-in solver returns an arbitrary solution when features are constant or collinear.
    """
    columns = [*_INPUT_COLUMNS, TARGET]
    moments = (
        train.select(*columns, posexplode(array(*columns)).alias("index", "value"))
        .groupBy("index")
        .agg(avg("value"), *(covar_pop("value", name) for name in _INPUT_COLUMNS))
        .collect()
    )
    if not moments:
        return None
    moment_matrix = np.array(sorted(moments))
    means = moment_matrix[:, 1]
    covariances = moment_matrix[:, 2:]
    coefficients = np.linalg.lstsq(
        covariances[:-1], covariances[-1], rcond=_RANK_TOLERANCE
    )[0]
    return float(means[-1] - means[:-1] @ coefficients), coefficients.tolist()


def fit_linear_model(features: DataFrame, model_path: str) -> Outcome:
    """Fit the baseline, save its intercept and coefficients, and score every neighborhood."""
    features = checkpoint(features)
    fit = fit_least_squares(features.filter(is_train()))
    if fit is None:
        return _no_model_outcome(features).report("linear model")
    intercept, coefficients = fit
    model = features.sparkSession.range(1, numPartitions=1).select(
        lit(intercept).alias("intercept"),
        lit(_INPUT_COLUMNS).alias("inputs"),
        lit(coefficients).alias("coefficients"),
    )
    terms = zip_with(
        array(*_INPUT_COLUMNS), "coefficients", lambda value, coef: value * coef
    )
    predicted_value = aggregate(terms, "intercept", lambda acc, term: acc + term)
    with_model = with_scalar_columns(features, write_table(model, model_path).table)
    predictions = with_model.withColumn("predicted_value", predicted_value).select(
        *_OUTPUT_COLUMNS
    )
    return Outcome(predictions).report(
        "linear model", **evaluate_predictions(predictions)
    )


def _build_candidate_pipelines(
    target_min: float, target_max: float
) -> dict[str, Pipeline]:
    """Build the candidate pipelines, simplest first. Each clips predictions to the target range."""
    clip_expr = (
        f"round(least(greatest(prediction, {target_min!r}D), {target_max!r}D), 2)"
    )

    # Candidates are fitted concurrently, so they must not share stage instances.
    def build_pipeline(*stages) -> Pipeline:
        assembler = VectorAssembler(inputCols=_INPUT_COLUMNS, outputCol="inputs")
        clip_stage = SQLTransformer(
            statement=f"SELECT *, {clip_expr} AS predicted_value FROM __THIS__"
        )
        return Pipeline(stages=[assembler, *stages, clip_stage])

    def build_quadratic_expansion() -> PolynomialExpansion:
        return PolynomialExpansion(degree=2, inputCol="inputs", outputCol="terms")

    def build_ridge(features_col: str, reg_strength: float) -> LinearRegression:
        # Spark divides the penalty by the target's standard deviation, so pass it in target units.
        penalty = reg_strength * (target_max - target_min)
        return LinearRegression(
            featuresCol=features_col, labelCol=TARGET, regParam=penalty
        )

    forest = RandomForestRegressor(
        featuresCol="inputs",
        labelCol=TARGET,
        numTrees=30,
        maxDepth=5,
        minInstancesPerNode=5,
        featureSubsetStrategy="0.6",
        seed=_SEED,
    )
    return {
        "ridge": build_pipeline(build_ridge("inputs", 0.002)),
        "quadratic, light penalty": build_pipeline(
            build_quadratic_expansion(), build_ridge("terms", 0.002)
        ),
        "quadratic, heavy penalty": build_pipeline(
            build_quadratic_expansion(), build_ridge("terms", 0.02)
        ),
        "random forest": build_pipeline(forest),
    }


def _mean_absolute_error() -> Column:
    return avg(F.abs(col("predicted_value") - col(TARGET)))


def _validation_error(candidate: Pipeline, train: DataFrame) -> float:
    model = candidate.fit(train.filter("NOT held_back"))
    return (
        model.transform(train.filter("held_back"))
        .agg(_mean_absolute_error())
        .first()[0]
    )


def _compute_feature_importances(
    model: PipelineModel, train: DataFrame, means: list[float]
) -> dict[str, float]:
    """Return the increase in training MAE when each feature is replaced by its mean."""
    ablations = train.withColumn(
        "hidden", explode(lit(["", *_INPUT_COLUMNS]))
    ).withColumns(
        {
            name: when(col("hidden") == name, mean).otherwise(col(name))
            for name, mean in zip(_INPUT_COLUMNS, means, strict=True)
        }
    )
    errors = dict(
        model.transform(ablations)
        .groupBy("hidden")
        .agg(_mean_absolute_error())
        .collect()
    )
    return {
        scale.column: errors[name] - errors[""]
        for name, scale in SCALED_FEATURES.items()
    }


def fit_tuned_model(features: DataFrame, model_path: str) -> Outcome:
    """Select a model on held-out training rows, refit and save it, then reload it for scoring."""
    features = checkpoint(features)
    hash_bucket = pmod(
        xxhash64(lit("validation"), "neighborhood"), lit(_VALIDATION_STRIDE)
    )
    train = features.filter(is_train()).withColumn("held_back", hash_bucket == 0)
    row_count, validation_count, target_min, target_max, *means = train.agg(
        count("*"),
        count_if("held_back"),
        F.min(TARGET),
        F.max(TARGET),
        *map(avg, _INPUT_COLUMNS),
    ).first()
    if not row_count:
        return _no_model_outcome(features).report("tuned model")
    train = repartition_deterministically(train, ["neighborhood"], row_count)

    candidates, errors = _build_candidate_pipelines(target_min, target_max), {}
    if 0 < validation_count < row_count:
        trials = (
            partial(_validation_error, candidate, train)
            for candidate in candidates.values()
        )
        errors = dict(
            zip(
                candidates,
                run_concurrently(features.sparkSession, *trials),
                strict=True,
            )
        )
    best_name = min(candidates, key=lambda name: errors.get(name, 0))
    candidates[best_name].fit(train).write().overwrite().save(model_path)

    model = PipelineModel.load(model_path)
    predictions = model.transform(features).select(*_OUTPUT_COLUMNS)
    return Outcome(predictions).report(
        "tuned model",
        chosen=best_name,
        validation_mae=errors,
        importance=_compute_feature_importances(model, train, means),
        **evaluate_predictions(predictions),
    )


def property_value_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each neighborhood's average assessed value with the baseline linear model."""
    return fit_linear_model(
        load_feature_table(spark, data_dir), scratch_path(spark, "model")
    ).table


def property_value_tuned_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each neighborhood's average assessed value with the best candidate model."""
    return fit_tuned_model(
        load_feature_table(spark, data_dir), scratch_path(spark, "model")
    ).table
