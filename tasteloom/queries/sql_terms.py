"""DuckDB SQL fragments shared by the queries."""

from tasteloom.operators.factor_model import DEFAULT_RANK
from tasteloom.operators.features import ITEM_DIMS, USER_DIMS


def finite_vector_predicate(column: str, dims: int | str) -> str:
    """Build a predicate that checks that a list contains exactly `dims` values, all finite."""
    return f"(len({column}) = {dims} AND len(list_filter({column}, lambda x: isfinite(x))) = {dims})"


def valid_vector_predicate(column: str, dims: int | str) -> str:
    """Build a predicate that checks that a list contains exactly `dims` values, all finite and not all zero."""
    return f"({finite_vector_predicate(column, dims)} AND len(list_filter({column}, lambda x: x <> 0)) > 0)"


def similarity(left: str, right: str) -> str:
    """Build an expression for the cosine similarity of two tables' `features`, rescaled to [0, 1]."""
    return f"((list_cosine_similarity({left}.features, {right}.features) + 1) / 2)"


def utc_date(column: str) -> str:
    """Build an expression for the UTC date of a timestamp."""
    return f"CAST(make_timestamp(epoch_us({column})) AS DATE)"


def place(partition_by: str, score: str, id_column: str) -> str:
    """Build a per-partition rank expression: descending score rounded to nine decimals, then ascending id."""
    order_by = f"round({score}, 9) DESC NULLS LAST, {id_column}"
    return f"CAST(row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS INT)"


def neighbor_means(
    pairs: str, side: str, ratings: str = "latest", vectors: str | None = None
) -> str:
    """Build a subquery for each distinct pair's `estimate`: the similarity-weighted mean over its `side` neighbours."""
    other_side = "item" if side == "user" else "user"
    vectors = vectors or f"{side}_vectors"
    return f"""(
        SELECT user_id, item_id, sum(weight * rating) / sum(weight) AS estimate,
               count(*) AS n_neighbors, avg(rating) AS plain_mean
        FROM (
            SELECT p.user_id, p.item_id, r.rating, {similarity("own", "theirs")} AS weight
            FROM (SELECT DISTINCT user_id, item_id FROM {pairs}) p
            JOIN {ratings} r ON r.{other_side}_id = p.{other_side}_id AND r.{side}_id <> p.{side}_id
            JOIN {vectors} own ON own.{side}_id = p.{side}_id
            JOIN {vectors} theirs ON theirs.{side}_id = r.{side}_id AND len(theirs.features) = len(own.features))
        GROUP BY ALL HAVING avg(weight) > 1e-12)"""


def predictions_with_fallback(
    requests: str, estimates: str, ratings: str = "latest", means: str = "means"
) -> str:
    """Build a subquery that adds `prediction` and `source` to the requests, given a subquery of estimates."""
    return f"""(
        SELECT q.*, coalesce(r.rating, e.estimate, m.mean_rating, 0) AS prediction,
               CASE WHEN r.rating IS NOT NULL THEN 'observed' WHEN e.estimate IS NOT NULL THEN 'neighbors'
                    WHEN m.mean_rating IS NOT NULL THEN 'item_mean' ELSE 'default' END AS source
        FROM {requests} q
        LEFT JOIN {ratings} r USING (user_id, item_id)
        LEFT JOIN {estimates} e USING (user_id, item_id)
        LEFT JOIN {means} m USING (item_id))"""


def model_scores(pairs: str) -> str:
    """Build a subquery that adds the stored model's `score` to each pair, or null if factors are missing."""
    return f"""(
        SELECT p.*, list_dot_product(u.factors, i.factors) AS score
        FROM {pairs} p LEFT JOIN user_factors u USING (user_id) LEFT JOIN item_factors i USING (item_id))"""


def all_estimates(pairs: str) -> str:
    """Build a subquery that adds `user_cf`, `item_cf` and the stored model's `score` to pairs, without fallbacks."""
    return f"""(
        SELECT p.*, u.estimate AS user_cf, i.estimate AS item_cf
        FROM {model_scores(pairs)} p
        LEFT JOIN {neighbor_means(pairs, "user")} u USING (user_id, item_id)
        LEFT JOIN {neighbor_means(pairs, "item")} i USING (user_id, item_id))"""


def _side_ctes(side: str, dims: int) -> str:
    return f"""
    last_{side}_features AS (
        FROM {side}_features WHERE {side}_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {side}_id ORDER BY seq DESC) = 1),
    {side}_vectors AS MATERIALIZED (
        SELECT {side}_id, features FROM last_{side}_features WHERE {valid_vector_predicate("features", dims)}),
    {side}_factors AS MATERIALIZED (FROM stored_{side}_factors WHERE {finite_vector_predicate("factors", DEFAULT_RANK)})"""


VALID_RATING_PREDICATE = (
    "user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating)"
)

COMMON_CTES = f"""
    usable AS (FROM ratings WHERE {VALID_RATING_PREDICATE}),
    new_usable AS (FROM new_ratings WHERE {VALID_RATING_PREDICATE}),
    latest AS (SELECT user_id, item_id, arg_max(rating, seq) AS rating, max(seq) AS seq FROM usable GROUP BY ALL),
    new_latest AS (SELECT user_id, item_id, arg_max(rating, seq) AS rating, max(seq) AS seq
        FROM new_usable GROUP BY ALL),
    holdout AS (FROM new_latest ANTI JOIN latest USING (user_id, item_id)),
    means AS (SELECT item_id, count(*) AS n_ratings, avg(rating) AS mean_rating FROM usable GROUP BY ALL),
    {_side_ctes("user", USER_DIMS)},
    {_side_ctes("item", ITEM_DIMS)}
"""
