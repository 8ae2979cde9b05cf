"""Deterministic k-means that is independent of input partitioning and row order."""

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame

from bylines.errors import ConvergenceError

SAFETY_LIMIT = 1000

_ROWS_PER_PARTITION = 200_000
_MIN_PARTITIONS = 4


def fit_kmeans(points: DataFrame, key: str, rows: int, **kmeans_params) -> KMeansModel:
    """Fit k-means on ``features``, raising ``ConvergenceError`` if it does not converge.

    Spark samples the initial centroids per partition. To make the result independent of file layout and cluster
    size, the points are repartitioned and sorted by ``key``, with a partition count based on the row count ``rows``.
    """
    num_partitions = max(math.ceil(rows / _ROWS_PER_PARTITION), _MIN_PARTITIONS)
    partitioned = (
        points.select(key, "features")
        .repartition(num_partitions, key)
        .sortWithinPartitions(key)
    )
    model = KMeans(maxIter=SAFETY_LIMIT, **kmeans_params).fit(partitioned)
    if model.summary.numIter >= SAFETY_LIMIT:
        raise ConvergenceError(f"k-means did not settle in {SAFETY_LIMIT} passes")
    return model
