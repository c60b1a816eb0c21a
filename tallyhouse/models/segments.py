"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import materialize_with_metrics

RFM_COLUMNS = ("recency_days", "order_count", "revenue")


def with_segments(
    customers: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Add each customer's ``segment``, numbered from 0 in ascending order of centroid revenue.

    Features are log-transformed and standardised so that no single feature or large account
    dominates the distances.
    """
    log_features = {name: F.log1p(F.greatest(name, F.lit(0))) for name in RFM_COLUMNS}
    customers, metrics = materialize_with_metrics(
        customers,
        *(F.avg(value).alias(f"mean_{name}") for name, value in log_features.items()),
        *(
            F.stddev_pop(value).alias(f"spread_{name}")
            for name, value in log_features.items()
        ),
    )
    if not metrics["row_count"]:
        return customers.withColumn("segment", F.lit(0))

    def standardise(name: str) -> Column:
        return (log_features[name] - metrics[f"mean_{name}"]) / (
            metrics[f"spread_{name}"] or 1.0
        )

    features = array_to_vector(F.array(*map(standardise, RFM_COLUMNS)))
    features_df = customers.withColumn("features", features)
    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=1e-2).fit(features_df)
    centroid_revenues = [
        centroid[RFM_COLUMNS.index("revenue")] for centroid in model.clusterCenters()
    ]
    clusters_by_revenue = sorted(
        range(len(centroid_revenues)), key=centroid_revenues.__getitem__
    )
    segment = F.array_position(F.lit(clusters_by_revenue), F.col("prediction")) - 1
    return model.transform(features_df).select(
        *customers.columns, segment.cast("int").alias("segment")
    )
