"""Vacancy probability model for land records whose vacancy flag is missing or invalid."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    expr,
    get,
    greatest,
    isnull,
    least,
    lit,
    log1p,
    pmod,
    try_divide,
    when,
    zeroifnull,
)

from areal.functions.splits import train_test_split
from areal.functions.text import clean_text, number, trimmed
from areal.jobs import Outcome
from areal.plans.serving.features import is_train
from areal.sources.scratch import checkpoint_with_metrics, scratch_path
from areal.sources.tables import load

_RECORD_COLUMNS = ["parcel_id", "known_vacant", "split"]

# Zoning classes are hashed into this many one-hot buckets, so new ones need no vocabulary update.
_ZONING_BUCKETS = 32


def _numeric_features() -> dict[str, Column]:
    """Return the numeric features. The main signal is that vacant land has no building value."""
    land = col("land")
    total = col("total")
    area = col("area")
    amounts = {"land": land, "buildings": total - land, "area": area}
    clipped = {
        name: least(greatest(x, lit(0.0)), lit(1e15)) for name, x in amounts.items()
    }
    return {
        "land_only": (land >= total) & (total > 0),
        "exempt": total == 0,
        "land_share": when((land >= 0) & (land <= total), try_divide(land, total)),
        **{f"log_{name}": log1p(value) for name, value in clipped.items()},
        **{f"no_{name}": isnull(value) for name, value in amounts.items()},
    }


def build_vacancy_examples(land_records: DataFrame) -> DataFrame:
    """Return each record's parcel ID, label (if the flag is valid), split and model inputs."""
    flag = trimmed("vacantland")
    parcel_id = col("parcel_id")
    records = land_records.withColumns(
        {
            "parcel_id": clean_text("handle"),
            "known_vacant": when(flag.isin("Y", "y"), True).when(
                flag.isin("N", "n"), False
            ),
            "land": number("asmtland"),
            "total": number("asmttotal"),
            "area": number("landarea"),
        }
    )
    split = (
        when(isnull("known_vacant"), "unlabeled")
        .when(isnull(parcel_id), "train")
        .otherwise(train_test_split(parcel_id))
    )
    feature_array = array(
        *(zeroifnull(value.cast("double")) for value in _numeric_features().values())
    )
    return records.withColumn("split", split).select(
        *_RECORD_COLUMNS,
        col("known_vacant").cast("double").alias("label"),
        feature_array.alias("signals"),
        pmod(F.hash("zoning"), lit(_ZONING_BUCKETS)).alias("zoning_slot"),
    )


def _with_features(examples: DataFrame) -> DataFrame:
    zoning_one_hot = array(
        *(expr(f"double(zoning_slot = {bucket})") for bucket in range(_ZONING_BUCKETS))
    )
    return examples.withColumn(
        "features", array_to_vector(concat("signals", zoning_one_hot))
    )


def with_vacancy_probability(
    examples: DataFrame, model: LogisticRegressionModel
) -> DataFrame:
    """Score the output of `build_vacancy_examples` with a saved model."""
    probability = get(vector_to_array("probability"), 1).alias("vacancy_probability")
    return model.transform(_with_features(examples)).select(
        *examples.columns, probability
    )


def fit_vacancy_model(land_records: DataFrame, model_path: str) -> Outcome:
    """Fit and save a logistic regression model, score every record, and report the test AUC."""
    examples, counts = checkpoint_with_metrics(
        build_vacancy_examples(land_records),
        train_rows=count_if(is_train()),
        test_rows=count_if(col("split") == "test"),
    )
    if not counts["train_rows"]:
        null_predictions = examples.select(
            *_RECORD_COLUMNS, lit(None).cast("double").alias("vacancy_probability")
        )
        return Outcome(null_predictions, failure="there is no training row").report(
            "vacancy model", **counts
        )

    estimator = LogisticRegression(
        family="binomial", regParam=0.01, maxIter=30, tol=1e-4
    )
    estimator.fit(_with_features(examples.filter(is_train()))).write().overwrite().save(
        model_path
    )
    # Reload the model: a freshly fitted one references its session, which can break task serialization.
    scored = with_vacancy_probability(
        examples, LogisticRegressionModel.load(model_path)
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="vacancy_probability")
    auc = (
        evaluator.evaluate(scored.filter("split = 'test'"))
        if counts["test_rows"]
        else None
    )
    return Outcome(scored.select(*_RECORD_COLUMNS, "vacancy_probability")).report(
        "vacancy model", test_auc=auc, **counts
    )


def parcel_vacancy_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every land record with its predicted vacancy probability."""
    land_records = load(spark, data_dir, "land_records")
    return fit_vacancy_model(land_records, scratch_path(spark, "model")).table
