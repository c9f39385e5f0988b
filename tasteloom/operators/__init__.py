"""DataFrame transformations for ratings, vectors and factor models."""
