"""Queries on photo features: id extraction, similarity and clustering.

An id's vector comes from its latest feature row, provided that it has the expected length and is finite and
nonzero. Similarity is cosine similarity on a scale from 0 to 1.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tasteloom.operators import rating_graph, similarity, styles
from tasteloom.operators.co_ratings import find_co_rated_items
from tasteloom.operators.compression import compress_vectors
from tasteloom.operators.lookalikes import find_lookalike_groups
from tasteloom.operators.ratings import union_sides
from tasteloom.queries import sql_terms as sql
from tasteloom.queries.sql_terms import COMMON_CTES
from tasteloom.session import run_concurrently, scratch_folder
from tasteloom.sources.dataset import Dataset
from tasteloom.sources.text_formats import item_photo_names, user_photo_names
from tasteloom.sources.versioned import publish


def _photo_ids_sql(side: str, field_index: int, unprefixed_name_expr: str) -> str:
    return f"""
    WITH names AS (SELECT seq, file_name, trim(string_split(line, ',')[{field_index}], ' ' || chr(9)) AS name
        FROM {side}_feature_lines),
    stems AS (SELECT *, array_to_string(string_split({unprefixed_name_expr}, '.')[:-2], '.') AS stem FROM names),
    ids AS (SELECT *, if(regexp_full_match(stem, '[+-]?[0-9]+'), TRY_CAST(stem AS BIGINT), NULL) AS {side}_id
        FROM stems)
    SELECT seq, file_name, name, if({side}_id IS NULL, NULL, stem) AS id_text, {side}_id FROM ids
    """


def _similarity_matrix_sql(side: str) -> str:
    return f"""WITH {COMMON_CTES},
    ids AS (SELECT {side}_id AS id, v.features FROM last_{side}_features LEFT JOIN {side}_vectors v USING ({side}_id))
    SELECT a.id AS left_id, b.id AS right_id, {_DENOISED_SIMILARITY} AS similarity FROM ids a, ids b
    """


def _nearest_neighbors_sql(side: str) -> str:
    return f"""WITH {COMMON_CTES}
    SELECT {side}_id, {sql.place(f"{side}_id", "similarity", "neighbor_id")} AS place, neighbor_id, similarity
    FROM (SELECT a.{side}_id, b.{side}_id AS neighbor_id, {sql.similarity("a", "b")} AS similarity
          FROM {side}_vectors a JOIN {side}_vectors b ON a.{side}_id <> b.{side}_id)
    QUALIFY place <= 10
    """


_DENOISED_SIMILARITY = (
    f"if({sql.similarity('a', 'b')} < 1e-12, 0, {sql.similarity('a', 'b')})"
)

COUNT_USERS_SQL = (
    "SELECT count(*) AS n_rows, count(DISTINCT user_id) AS n_users FROM user_features"
)


def count_users(spark: SparkSession, folder: str) -> DataFrame:
    """Count user photos and distinct users."""
    user_features = Dataset(spark, folder).table("user_features")
    return user_features.selectExpr(
        "count(*) AS n_rows", "count(DISTINCT user_id) AS n_users"
    )


COUNT_ITEMS_SQL = (
    "SELECT count(*) AS n_rows, count(DISTINCT item_id) AS n_items FROM item_features"
)


def count_items(spark: SparkSession, folder: str) -> DataFrame:
    """Count item photos and distinct items."""
    item_features = Dataset(spark, folder).table("item_features")
    return item_features.selectExpr(
        "count(*) AS n_rows", "count(DISTINCT item_id) AS n_items"
    )


WITH_USER_ID_SQL = _photo_ids_sql("user", -1, "name")


def with_user_id(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the user id from the photo name in each raw user feature line."""
    return user_photo_names(Dataset(spark, folder).table("user_feature_lines"))


WITH_ITEM_ID_SQL = _photo_ids_sql("item", 1, "name[strpos(name, '_') + 1:]")


def with_item_id(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the item id from the photo name in each raw item feature line."""
    return item_photo_names(Dataset(spark, folder).table("item_feature_lines"))


PAIR_SIMILARITY_SQL = f"""WITH {COMMON_CTES}
SELECT pair_id, left_id, right_id, {_DENOISED_SIMILARITY} AS similarity
FROM item_pairs LEFT JOIN item_vectors a ON a.item_id = left_id LEFT JOIN item_vectors b ON b.item_id = right_id
"""


def pair_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the feature similarity of each pair in `item_pairs`."""
    dataset = Dataset(spark, folder)
    return similarity.pair_similarity(dataset.table("item_pairs"), dataset.item_vectors)


USER_SIMILARITY_SQL = _similarity_matrix_sql("user")


def user_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the full user-to-user similarity matrix."""
    dataset = Dataset(spark, folder)
    return similarity.similarity_matrix(
        dataset.table("user_features"), "user_id", dataset.user_dims
    )


ITEM_SIMILARITY_SQL = _similarity_matrix_sql("item")


def item_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the full item-to-item similarity matrix."""
    dataset = Dataset(spark, folder)
    return similarity.similarity_matrix(
        dataset.table("item_features"), "item_id", dataset.item_dims
    )


SIMILAR_USERS_TOP_K_SQL = _nearest_neighbors_sql("user")


def similar_users_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's 10 nearest neighbors."""
    return similarity.nearest_neighbors(Dataset(spark, folder).user_vectors)


SIMILAR_ITEMS_TOP_K_SQL = _nearest_neighbors_sql("item")


def similar_items_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Return each item's 10 nearest neighbors, for more-like-this recommendations."""
    return similarity.nearest_neighbors(Dataset(spark, folder).item_vectors)


def approx_similar_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's 10 approximate nearest neighbors, trading some recall for far fewer comparisons."""
    return similarity.approximate_neighbors(Dataset(spark, folder).user_vectors).drop(
        "place"
    )


def approx_similar_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return each item's 10 approximate nearest neighbors, trading some recall for far fewer comparisons."""
    return similarity.approximate_neighbors(Dataset(spark, folder).item_vectors).drop(
        "place"
    )


def approx_similarity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate pairwise similarity quantiles for users and for items, to help choose thresholds."""
    dataset = Dataset(spark, folder)
    vector_tables = dataset.user_vectors, dataset.item_vectors
    user_quantiles, item_quantiles = run_concurrently(
        spark,
        *(
            partial(similarity.similarity_quantiles, vectors)
            for vectors in vector_tables
        ),
    )
    return user_quantiles.select(lit("user").alias("side"), "*").union(
        item_quantiles.select(lit("item"), "*")
    )


ITEM_LOOKALIKE_GROUPS_SQL = f"""WITH RECURSIVE {COMMON_CTES},
links AS (SELECT a.item_id, b.item_id AS other_id
    FROM item_vectors a, item_vectors b WHERE round({sql.similarity("a", "b")}, 9) >= 0.99),
reached(item_id, member) AS (
    SELECT item_id, item_id FROM item_vectors
    UNION SELECT r.item_id, l.other_id FROM reached r JOIN links l ON l.item_id = r.member)
SELECT item_id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY item_id
"""


def item_lookalike_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group visually near-duplicate items so that recommendation lists can be deduplicated."""
    return find_lookalike_groups(Dataset(spark, folder).item_vectors)


def cluster_item_styles(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the catalog into 12 styles and return each item's distance from its centroid."""
    return styles.cluster_styles(Dataset(spark, folder).item_vectors)


CO_RATING_ITEM_SIMILARITY_SQL = f"""WITH {COMMON_CTES},
pairs AS (
    SELECT x.item_id AS left_id, y.item_id AS right_id, count(*) AS n_common,
           if(min(x.rating) < max(x.rating) AND min(y.rating) < max(y.rating), corr(x.rating, y.rating), NULL)
               AS rating_correlation
    FROM latest x JOIN latest y ON x.user_id = y.user_id AND x.item_id < y.item_id
    GROUP BY ALL HAVING count(*) >= 5)
SELECT pairs.*, {sql.similarity("a", "b")} AS feature_similarity
FROM pairs LEFT JOIN item_vectors a ON a.item_id = left_id LEFT JOIN item_vectors b ON b.item_id = right_id
"""


def co_rating_item_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute rating correlation and feature similarity for item pairs with at least five raters in common."""
    dataset = Dataset(spark, folder)
    return similarity.pair_similarity(
        find_co_rated_items(dataset.ratings), dataset.item_vectors, "feature_similarity"
    )


_PROPAGATION_STEPS = ", ".join(
    f"""items_{step} AS (
        SELECT item_id, axis, avg(x) AS x
        FROM likes JOIN (FROM own UNION ALL FROM users_{step - 1}) USING (user_id) GROUP BY ALL),
    users_{step} AS (
        SELECT user_id, axis, avg(x) AS x
        FROM likes ANTI JOIN user_vectors USING (user_id) JOIN items_{step} USING (item_id) GROUP BY ALL)"""
    for step in (1, 2, 3)
)

PROPAGATE_USER_VECTORS_SQL = f"""WITH {COMMON_CTES},
likes AS (FROM latest WHERE rating >= 4),
own AS (
    SELECT user_id, generate_subscripts(features, 1) AS axis,
        unnest(features) / sqrt(list_dot_product(features, features)) AS x
    FROM user_vectors),
users_0 AS (FROM own WHERE false),
{_PROPAGATION_STEPS}
SELECT user_id, list(x ORDER BY axis) AS features FROM users_3 GROUP BY user_id
"""


def propagate_user_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Impute vectors for users without a photo so that user-based collaborative filtering can cover them."""
    dataset = Dataset(spark, folder)
    return rating_graph.propagate_user_vectors(dataset.ratings, dataset.user_vectors)


def compress_features(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return user and item vectors reduced to the fewest dimensions retaining 95% of their squared norm."""
    dataset = Dataset(spark, folder)
    output_path = scratch_folder(spark, "short-features")
    return union_sides(
        *run_concurrently(
            spark,
            lambda: publish(
                compress_vectors(dataset.user_vectors), f"{output_path}/users"
            ),
            lambda: publish(
                compress_vectors(dataset.item_vectors), f"{output_path}/items"
            ),
        )
    )
