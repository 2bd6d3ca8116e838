"""Customer clustering on recency, frequency and monetary value (RFM)."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffinlake.star.aggregates import customer_behavior
from tiffinlake.star.views import open_star_schema
from tiffinlake.storage.scratch import materialize

log = logging.getLogger(__name__)


def customer_clusters(
    spark: SparkSession, data_dir: str, num_clusters: int = 4, max_iterations: int = 100
) -> DataFrame:
    """Return each customer's k-means `cluster_id` alongside their rule-based loyalty segment.

    Customers without a last order date are excluded. Order count and spend are log-transformed,
    and all three features are standardized. Logs a warning if the fit has not converged after
    `max_iterations`.
    """
    customers_df = materialize(
        customer_behavior(open_star_schema(spark, data_dir).orders)
        .dropna(subset="last_order_date")
        .select(
            "customer_contact",
            F.unix_date("last_order_date").alias("last_day"),
            "total_orders",
            "total_gmv",
            "customer_segment",
        )
    )
    features = [
        -F.col("last_day"),
        F.log1p("total_orders"),
        F.log1p(F.greatest("total_gmv", F.lit(0))),
    ]
    latest_day, means, stddevs = customers_df.select(
        F.max("last_day"),
        F.array(*map(F.avg, features)),
        F.array(*map(F.stddev_pop, features)),
    ).first()

    if latest_day is None:
        clustered_df = customers_df.withColumn("cluster_id", F.lit(0))
    else:
        scaled = (
            (feature - mean) / (stddev or 1)
            for feature, mean, stddev in zip(features, means, stddevs)
        )
        features_df = customers_df.withColumn(
            "features", array_to_vector(F.array(*scaled))
        )
        model = KMeans(k=num_clusters, seed=1, maxIter=max_iterations, tol=0.01).fit(
            features_df
        )
        if model.summary.numIter >= max_iterations:
            log.warning(
                "the clusters have not converged after %d iterations", max_iterations
            )
        clustered_df = model.setPredictionCol("cluster_id").transform(features_df)
    return clustered_df.select(
        "customer_contact",
        (F.lit(latest_day) - F.col("last_day")).alias("recency_days"),
        "total_orders",
        "total_gmv",
        "customer_segment",
        "cluster_id",
    )
