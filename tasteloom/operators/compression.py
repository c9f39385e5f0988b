"""Dimensionality reduction that approximately preserves similarities between feature vectors."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit

from tasteloom.functions.arrow import to_list_array, to_matrix
from tasteloom.functions.vectors import dot
from tasteloom.primitives.least_squares import sum_products
from tasteloom.primitives.vectors import Vectors


def compress_vectors(vectors: Vectors, energy_fraction: float = 0.95) -> DataFrame:
    """Project the vectors onto the fewest principal axes that retain `energy_fraction` of their total squared norm.

    Returns each id's `n_dims` coordinates as `features`, and their squared norm as `retained`. The vectors are not
    mean-centered, so dot products of the projections approximate the original ones.
    """
    vectors, dims = vectors.checkpoint(), vectors.dims
    gram = sum_products(
        vectors.frame,
        lambda batch: np.hsplit(to_matrix(batch["vector"], dims), [dims]),
        dims,
        0,
    )
    _, eigenvalues, components = np.linalg.svd(gram, hermitian=True)
    n_dims = (
        int(
            np.searchsorted(
                np.cumsum(eigenvalues), (energy_fraction - 1e-12) * eigenvalues.sum()
            )
        )
        + 1
    )

    @arrow_udf("array<double>")
    def project(column: pa.Array) -> pa.Array:
        return to_list_array(to_matrix(column, dims) @ components[:n_dims].T)

    projected = vectors.frame.select(
        vectors.key, lit(n_dims).alias("n_dims"), project("vector").alias("features")
    )
    return projected.withColumn("retained", dot("features", "features", n_dims))
