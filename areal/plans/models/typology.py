"""Neighborhood typology: clusters with similar crime, vacancy, income and flood profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, array, count, get, lit, sqrt, zip_with

from areal.functions.exact import exact_sum
from areal.jobs import Outcome
from areal.plans.models.training import repartition_deterministically
from areal.plans.serving.features import SCALED_FEATURES, load_feature_table
from areal.sources.scratch import checkpoint_with_metrics, scratch_path
from areal.sources.storage import write_table


def fit_typology(
    features: DataFrame, centers_path: str, num_clusters: int = 5
) -> Outcome:
    """Cluster neighborhoods with k-means on scaled features and write cluster centers and sizes."""
    points, metrics = checkpoint_with_metrics(
        features.select("neighborhood", array(*SCALED_FEATURES).alias("point")),
        rows=count("*"),
    )
    # Spark's k-means fails if initialization finds fewer than k distinct points.
    num_clusters = points.select("point").distinct().limit(num_clusters).count()
    if num_clusters > 1:
        vectors = repartition_deterministically(
            points, ["neighborhood"], metrics["rows"]
        ).withColumn("features", array_to_vector("point"))
        kmeans = KMeans(
            k=num_clusters,
            initSteps=num_clusters,
            maxIter=200,
            seed=42,
            predictionCol="type_id",
        )
        clustered = kmeans.fit(vectors).transform(vectors)
    else:
        clustered = points.withColumn("type_id", lit(0))

    means = (
        (exact_sum(get("point", index)) / count("*")).alias(name)
        for index, name in enumerate(SCALED_FEATURES)
    )
    centers = write_table(
        clustered.groupBy("type_id").agg(count("*").alias("size"), *means), centers_path
    )
    diffs = zip_with(
        "point", array(*SCALED_FEATURES), lambda value, center: value - center
    )
    distance = sqrt(aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff))
    assignments = clustered.join(centers.table, "type_id").select(
        "neighborhood", "type_id", distance.alias("distance_to_center")
    )
    return Outcome(assignments).report(
        "typology", types=centers.figures["rows"], **metrics
    )


def neighborhood_typology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each neighborhood's cluster (one of up to five) and distance to the cluster center."""
    return fit_typology(
        load_feature_table(spark, data_dir), scratch_path(spark, "centers")
    ).table
