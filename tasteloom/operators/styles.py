"""K-means clustering of items into broad styles by their visual features."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, desc, expr, lit, when

from tasteloom.functions.vectors import distance, divide_vector
from tasteloom.primitives.vectors import Vectors, sum_vectors
from tasteloom.session import checkpoint

# K-means has converged when no centroid moves further than this.
_TOLERANCE = 5e-3


def cluster_styles(
    vectors: Vectors, n_styles: int = 12, seed: int = 42, max_iterations: int = 50
) -> DataFrame:
    """Assign each id a `style` cluster using k-means, and add its `distance` from the cluster centroid.

    No cluster is empty unless there are fewer distinct vectors than `n_styles`.
    """
    points = vectors.checkpoint()
    if not points.count:
        return points.frame.select(
            points.key, lit(0).alias("style"), lit(0.0).alias("distance")
        )
    inputs = points.frame.withColumn("features", array_to_vector(col("vector")))
    # Spark's default block solver fails when there are fewer distinct vectors than clusters.
    k_means = KMeans(
        k=n_styles,
        seed=seed,
        maxIter=max_iterations,
        tol=_TOLERANCE,
        predictionCol="style",
        solver="row",
    )
    clustered = checkpoint(k_means.fit(inputs).transform(inputs).drop("features"))
    assignments = _fill_empty_styles(clustered, n_styles, points.dims)
    return _with_centroid_distance(assignments, points.dims).select(
        points.key, "style", "distance"
    )


def _fill_empty_styles(assignments: DataFrame, n_styles: int, dims: int) -> DataFrame:
    """Fill each empty cluster with the vector farthest from its centroid, among clusters with differing vectors."""
    used_styles = {
        row.style for row in assignments.select("style").distinct().collect()
    }
    for empty_style in sorted(set(range(n_styles)) - used_styles):
        splittable = (
            assignments.groupBy("style")
            .agg(expr("min(vector) != max(vector) AS mixed"))
            .filter("mixed")
        )
        candidates = (
            _with_centroid_distance(assignments, dims)
            .join(broadcast(splittable), "style")
            .orderBy(desc("distance"), "vector")
        )
        if (farthest := candidates.first()) is None:
            break
        style = when(col("vector") == lit(farthest.vector), empty_style).otherwise(
            col("style")
        )
        assignments = checkpoint(assignments.withColumn("style", style))
    return assignments


def _with_centroid_distance(assignments: DataFrame, dims: int) -> DataFrame:
    sums = sum_vectors(assignments, "style", dims, {"total": "1"}, size=count("*"))
    centroids = sums.select("style", divide_vector("total", "size").alias("centre"))
    return assignments.join(broadcast(centroids), "style").withColumn(
        "distance", distance("vector", "centre")
    )
