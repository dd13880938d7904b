"""Cluster cars by driving style."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odoflow.functions.rules import MEASURES, expected_gear, in_normal_range
from odoflow.session import map_concurrently
from odoflow.sources.scratch import materialize
from odoflow.sources.tables import read_table

FEATURES = ("mean_speed", "mean_rpm", "mismatch_share")
MIN_READINGS = 10
NUM_STYLES = 4


def extract_style_features(readings: DataFrame) -> DataFrame:
    """Compute mean speed, mean rpm and gear mismatch rate for cars with enough valid readings."""
    return (
        readings.filter(F.col("car_id").isNotNull() & in_normal_range(*MEASURES))
        .groupBy("car_id")
        .agg(
            F.count("*").alias("n_readings"),
            F.avg("speed").alias("mean_speed"),
            F.avg("rpm").alias("mean_rpm"),
            F.avg((F.col("gear") != expected_gear()).cast("int")).alias(
                "mismatch_share"
            ),
        )
        .filter(F.col("n_readings") >= MIN_READINGS)
        .drop("n_readings")
    )


def cluster_styles(
    cars: DataFrame, num_styles: int = NUM_STYLES, num_runs: int = 4, seed: int = 0
) -> DataFrame:
    """Add a 1-based `style` cluster label by running k-means on the standardized features.

    K-means can converge to a poor local optimum, so the lowest-cost model of `num_runs` is used.
    Styles are ordered by the first non-constant feature, which makes style 1 the slowest.
    """
    cars = materialize(cars, "style-features")
    stats_aggs = (
        F.struct(F.avg(name), F.stddev_pop(name), F.min(name) < F.max(name))
        for name in FEATURES
    )
    scaled_features = [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev, has_variance) in zip(
            FEATURES, cars.agg(*stats_aggs).first()
        )
        if has_variance
    ]
    if not scaled_features:
        return cars.withColumn("style", F.lit(1))

    training = cars.withColumn("features", array_to_vector(F.array(*scaled_features)))

    def fit_kmeans(run: int) -> KMeansModel:
        return KMeans(
            k=num_styles, seed=seed + run, initSteps=4, maxIter=100, tol=1e-3
        ).fit(training)

    models = map_concurrently(cars.sparkSession, fit_kmeans, range(num_runs))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centers = [tuple(center) for center in best_model.clusterCenters()]
    labels = F.lit([sorted(centers).index(center) + 1 for center in centers])
    return best_model.transform(training).select(
        *cars.columns, F.get(labels, "prediction").alias("style")
    )


def driving_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cars into four driving styles by speed, rpm and gear mismatch rate."""
    return cluster_styles(
        extract_style_features(read_table(spark, data_dir, "sensor_readings"))
    )
