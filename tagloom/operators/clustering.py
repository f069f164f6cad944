"""Mean aggregation and k-means clustering of a ``vector`` column."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagloom.functions.distances import nearest_centroid
from tagloom.sources.storage import materialize
from tagloom.tasks import Batches, map_batches, split_for_distance_matrix, to_matrix

_MAX_REFINEMENT_STEPS = 100
# Points within this distance are treated as identical.
_DISTANCE_TOLERANCE = 1e-5


def mean_vectors(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the element-wise mean ``vector`` of each group, using map-side partial aggregation."""
    return (
        df.select(*keys, F.posexplode("vector").alias("pos", "value"))
        .groupBy(*keys, "pos")
        .agg(F.avg("value").alias("value"))
        .groupBy(*keys)
        .agg(
            F.sort_array(F.collect_list(F.struct("pos", "value"))).value.alias("vector")
        )
    )


def fit_centroids(points: DataFrame, k: int, quick: bool = False) -> np.ndarray:
    """Fit up to ``k`` k-means centroids. A ``quick`` fit is good enough to partition a search."""
    kmeans_params = (
        {"initMode": "random", "maxIter": 5} if quick else {"maxIter": 30, "tol": 0.01}
    )
    features = points.select(array_to_vector("vector").alias("features"))
    return np.array(KMeans(k=k, seed=0, **kmeans_params).fit(features).clusterCenters())


def _assign_clusters(
    points: DataFrame, centroids: np.ndarray, means: np.ndarray
) -> DataFrame:
    """Add the ``cluster_id`` of the nearest centroid and the ``distance`` to that cluster's mean.

    ``is_settled`` is true if the assigned cluster also has the nearest mean.
    """

    def assign_partition(batches: Batches) -> Batches:
        for batch in batches:
            for tile in split_for_distance_matrix(batch, len(centroids)):
                matrix = to_matrix(tile["vector"])
                cluster_ids = nearest_centroid(matrix, centroids).astype(np.int32)
                distance = np.linalg.norm(matrix - means[cluster_ids], axis=1)
                is_settled = nearest_centroid(matrix, means) == cluster_ids
                yield pa.record_batch(
                    [*tile.columns, cluster_ids, distance, is_settled], schema.names
                )

    assignment_schema = StructType.fromDDL(
        "cluster_id int, distance double, is_settled boolean"
    )
    schema = StructType(points.schema.fields + assignment_schema.fields)
    return map_batches(points, assign_partition, schema)


def _summarise_clusters(points: DataFrame, centroids: np.ndarray) -> list[Row]:
    """Return the ``mean`` and ``farthest`` point of each non-empty cluster, sorted by cluster id."""
    clusters = (
        _assign_clusters(points, centroids, centroids)
        .groupBy("cluster_id")
        .agg(
            Summarizer.mean(array_to_vector("vector")).alias("mean"),
            F.max(F.struct("distance", "vector")).alias("farthest"),
        )
    )
    return sorted(clusters.collect(), key=lambda row: row.cluster_id)


def cluster(points: DataFrame, k: int, settled_share: float = 0.99) -> DataFrame:
    """Group points into ``k`` non-empty clusters, or one per distinct vector if there are fewer.

    Adds ``cluster_id`` and the ``distance`` to the cluster's mean. Spark ML fits the initial
    centroids. Further iterations reseed empty clusters and run until at least ``settled_share`` of
    the points are nearest to their own cluster's mean, since Spark ML guarantees neither.
    """
    if k < 2:
        raise ValueError("k must be at least 2")
    points = materialize(points, "points")
    if points.isEmpty():
        return points.withColumns({"cluster_id": F.lit(0), "distance": F.lit(0.0)})
    centroids = fit_centroids(points, k)
    for _ in range(_MAX_REFINEMENT_STEPS + k):
        clusters = _summarise_clusters(points, centroids)
        means = np.array([row.mean.toArray() for row in clusters])
        outliers = sorted((row.farthest for row in clusters), reverse=True)[
            : k - len(clusters)
        ]
        seeds = [
            outlier.vector
            for outlier in outliers
            if outlier.distance > _DISTANCE_TOLERANCE
        ]
        if not seeds:
            assigned = _assign_clusters(
                points, centroids[[row.cluster_id for row in clusters]], means
            )
            if (
                assigned.agg(F.avg(F.col("is_settled").cast("int"))).first()[0]
                >= settled_share
            ):
                return assigned.drop("is_settled")
        centroids = np.vstack([means, *seeds])
    raise RuntimeError("the clusters did not settle")
