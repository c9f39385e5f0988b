"""Arithmetic and checks on `array<double>` columns, which are passed by name."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, isnull, size, when

# A similarity or mean similarity this small is floating-point error and is treated as zero.
NEGLIGIBLE_WEIGHT = 1e-12

# Unrolling more terms makes the generated method too large to JIT-compile, and is slower than a higher-order function.
_MAX_UNROLLED_TERMS = 12


def dot(left: str, right: str, dims: int | None = None) -> Column:
    """Return the dot product of two vectors of equal length (`dims`, if known); null if either is null."""
    if dims is not None and dims <= _MAX_UNROLLED_TERMS:
        return expr(" + ".join(f"{left}[{i}] * {right}[{i}]" for i in range(dims)))
    return expr(
        f"aggregate(zip_with({left}, {right}, (x, y) -> x * y), 0d, (total, x) -> total + x)"
    )


def similarity(left: str, right: str, dims: int) -> Column:
    """Return the cosine similarity of two unit vectors, rescaled so 0 is opposite, 0.5 orthogonal and 1 parallel."""
    return (dot(left, right, dims) + 1) / 2


def distance(left: str, right: str) -> Column:
    """Return the Euclidean distance between two vectors."""
    return expr(
        f"aggregate(zip_with({left}, {right}, (x, y) -> x - y), 0d, (norm, gap) -> hypot(norm, gap))"
    )


def l2_normalize(vector: str) -> Column:
    """Scale a non-zero vector to unit length, using `hypot` to avoid overflow and underflow."""
    return expr(
        f"aggregate({vector}, 0d, (norm, x) -> hypot(norm, x), norm -> transform({vector}, x -> x / norm))"
    )


def divide_vector(vector: str, divisor: str) -> Column:
    """Divide every element of `vector` by the `divisor` column."""
    return expr(f"transform({vector}, x -> x / {divisor})")


def vector_sum(vector: str, dims: int, weight: str | None = None) -> Column:
    """Aggregate a group's low-dimensional vectors into an element-wise sum, optionally weighted by `weight`."""
    factor = f"{weight} * " if weight else ""
    return expr(
        "array(" + ", ".join(f"sum({factor}{vector}[{i}])" for i in range(dims)) + ")"
    )


def is_finite_vector(vector: str, dims: int) -> Column:
    """Check that `vector` has exactly `dims` elements, none of them null, NaN or infinite."""
    return expr(
        f"(size({vector}) = {dims} AND forall({vector}, x -> abs(x) < double('inf'))) IS TRUE"
    )


def vector_status(vector: str, dims: int) -> Column:
    """Return the first validation failure for a feature vector, or `usable` if it passes all checks."""
    return (
        when(isnull(vector), "null_vector")
        .when(size(vector) != dims, "wrong_length")
        .when(~is_finite_vector(vector, dims), "not_finite")
        .when(expr(f"forall({vector}, x -> x = 0)"), "all_zero")
        .otherwise("usable")
    )


def is_usable_vector(vector: str, dims: int) -> Column:
    """Check that `vector` has `dims` finite elements, not all zero."""
    return is_finite_vector(vector, dims) & expr(f"exists({vector}, x -> x != 0)")
