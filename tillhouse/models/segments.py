"""Customer segmentation using k-means on recency, frequency and monetary (RFM) features."""

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, count, expm1, get, lit, log1p, stddev_pop

from tillhouse.analytics.customers import customer_activity
from tillhouse.operators.frames import decimals_as_doubles
from tillhouse.scratch import stage
from tillhouse.session import map_concurrently

logger = logging.getLogger(__name__)

RFM_COLUMNS = ("recency_days", "frequency", "monetary")


def segment_customers(
    sales: DataFrame, num_segments: int = 5, num_runs: int = 3, max_iter: int = 1000
) -> DataFrame:
    """Return each customer's RFM values and ``segment``. Segments are numbered from 0 in ascending order of spend.

    Features are log-transformed and standardized. The model with the lowest cost across ``num_runs`` seeds is used.
    """
    customers = stage(decimals_as_doubles(customer_activity(sales)))
    log_features = [log1p(name) for name in RFM_COLUMNS]
    customer_count, means, stddevs = customers.agg(
        count("*"),
        array(*map(avg, log_features)),
        array(*map(stddev_pop, log_features)),
    ).first()
    if not customer_count:
        return customers.withColumn("segment", lit(0))
    standardized = (
        (feature - mean) / (stddev or 1)
        for feature, mean, stddev in zip(log_features, means, stddevs)
    )
    features_df = customers.withColumn(
        "features", array_to_vector(array(*standardized))
    )

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=num_segments, seed=seed, maxIter=max_iter, tol=0.01).fit(
            features_df
        )

    models = map_concurrently(sales.sparkSession, fit, range(num_runs))
    best_model = min(models.values(), key=lambda model: model.summary.trainingCost)
    if best_model.summary.numIter >= max_iter:
        logger.warning(
            "The segments' centres were still moving after %d steps", max_iter
        )
    centroids = [tuple(reversed(centroid)) for centroid in best_model.clusterCenters()]
    segment_ids = [sorted(centroids).index(centroid) for centroid in centroids]
    return best_model.transform(features_df).select(
        *customers.columns, get(lit(segment_ids), "prediction").alias("segment")
    )


def segment_report(customers: DataFrame) -> DataFrame:
    """Return each segment's customer count and centroid, converted from log scale back to the original units."""
    centroid_cols = (expm1(avg(log1p(name))).alias(name) for name in RFM_COLUMNS)
    return customers.groupBy("segment").agg(
        count("*").alias("customer_count"), *centroid_cols
    )
