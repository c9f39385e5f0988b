"""Approximate top-k joins that trade a calibrated amount of recall for speed."""

from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit

from tasteloom.functions.arrow import to_matrix
from tasteloom.primitives.cells import Cones, fit_axes, in_nearby_order
from tasteloom.primitives.points import Points
from tasteloom.primitives.scorers import DOT_PRODUCT, Scorer
from tasteloom.primitives.search import Search, SearchSettings
from tasteloom.primitives.vectors import Vectors
from tasteloom.session import run_concurrently

DEFAULT_RECALL = 0.96

_SAMPLED_QUERIES = 256


def approximate_top_matches(
    queries: Vectors,
    candidates: Vectors,
    scorer: Scorer,
    k: int,
    excluded: DataFrame | None = None,
    recall: float = DEFAULT_RECALL,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Approximate `top_matches` at roughly the target `recall`, with exact dot product or similarity scores.

    Each query probes only the cells closest to it in direction. The number of probes is calibrated by running an
    exact search on a sample of queries. Every candidate is indexed, and the same algorithm is used at any input size.
    """
    search = Search.of(queries, candidates, scorer, k, excluded, settings)
    matches = (
        search.no_matches() if search.is_empty else _probe_nearest_cells(search, recall)
    )
    return matches.toDF(queries.key, "place", candidates.key, "score")


def _compute_ground_truth(
    search: Search, query_sample: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate vectors for each exact top-k match of the sampled queries."""
    queries = broadcast(search.queries.frame.sparkSession.createDataFrame(query_sample))
    excluded = (
        None
        if search.excluded is None
        else search.excluded.join(queries, "id", "left_semi")
    )
    sample_search = replace(
        search,
        queries=Points(queries, len(query_sample), search.queries.dims),
        excluded=excluded,
    )
    matches = broadcast(sample_search.unpruned().join(queries, "id"))
    pairs = (
        search.candidates.frame.selectExpr("id AS partner", "vector AS match")
        .join(matches, "partner")
        .toArrow()
    )
    return to_matrix(pairs["vector"], search.queries.dims), to_matrix(
        pairs["match"], search.candidates.dims
    )


def _probe_nearest_cells(search: Search, recall: float) -> DataFrame:
    """Search each query's nearest cells, using enough probes to reach the target `recall` on a query sample."""
    n_cells = search.settings.cell_count(search.candidates.count)
    (query_vectors, match_vectors), (_, candidate_sample) = run_concurrently(
        search.queries.frame.sparkSession,
        lambda: _compute_ground_truth(
            search, search.queries.sample(_SAMPLED_QUERIES).toArrow()
        ),
        partial(search.candidates.sample_for_cells, n_cells),
    )
    # Mean-centering the candidates preserves dot product rankings and spreads them across all directions.
    origin = candidate_sample.mean(axis=0) if search.scorer is DOT_PRODUCT else 0.0
    # A query and its matches are shuffled once per group of consecutive cells, so keep similar cells adjacent.
    cells = Cones(in_nearby_order(fit_axes(candidate_sample - origin, n_cells)), origin)
    scores = query_vectors @ cells.axes.T
    cell_ranks = (
        scores
        >= np.take_along_axis(scores, cells.locate(match_vectors)[:, None], axis=1)
    ).sum(axis=1)
    n_probes = int(
        np.quantile(np.append(cell_ranks, len(cells.axes)), recall, method="higher")
    )

    def select_nearest_cells(queries: np.ndarray, _: np.ndarray) -> np.ndarray:
        scores = queries @ cells.axes.T
        return scores >= np.partition(scores, -n_probes, axis=1)[:, -n_probes, None]

    (partitioned_candidates, marks), routed_queries = run_concurrently(
        search.queries.frame.sparkSession,
        partial(search.place, search.candidates.label(cells.locate)),
        partial(
            search.queries.with_columns,
            cells=search.queries.cells(select_nearest_cells, lit(0.0)),
        ),
    )
    return search.merge(search.visit(routed_queries, partitioned_candidates, marks))
