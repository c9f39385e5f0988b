"""Frequent itemset and association rule mining over liked items, for outfits and bundles."""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    sort_array,
    struct,
)

from tasteloom.operators.ratings import PAIR_KEYS, deduplicate_ratings
from tasteloom.primitives.joins import lookup_join
from tasteloom.session import scratch_table


def mine_association_rules(
    ratings: DataFrame, min_users: int = 20, like_threshold: float = 4.0
) -> DataFrame:
    """Return one rule per `item_id` in each itemset of two or more items liked by at least `min_users` users.

    `given_items` is the antecedent and `n_users` is the itemset's support count. `confidence` is `n_users` over the
    antecedent's support count, and `lift` is `confidence` over the item's support among users with at least one like.
    """
    likes = scratch_table(
        deduplicate_ratings(ratings)
        .filter(col("rating") >= like_threshold)
        .select(PAIR_KEYS)
    )
    like_counts = likes.groupBy("item_id").agg(count("*").alias("n_fans"))
    frequent_items = scratch_table(like_counts.filter(col("n_fans") >= min_users))
    # Items below the minimum support cannot be in a frequent itemset, so prune them from the baskets.
    rarest_first = sort_array(collect_list(struct("n_fans", "item_id")))["item_id"]
    baskets = (
        lookup_join(likes, frequent_items, "item_id", "inner")
        .groupBy("user_id")
        .agg(rarest_first.alias("rest"))
    )
    singletons = frequent_items.selectExpr(
        "array(item_id) AS items", "n_fans AS n_users"
    )
    itemsets = reduce(
        DataFrame.union, _mine_frequent_itemsets(baskets, min_users), singletons
    )

    members = itemsets.filter("size(items) > 1").withColumn("item_id", explode("items"))
    rules = members.withColumn("given_items", expr("array_remove(items, item_id)"))
    with_support = lookup_join(
        rules.join(itemsets.toDF("given_items", "n_given"), "given_items"),
        frequent_items,
        "item_id",
    )
    confidence = col("n_users") / col("n_given")
    lift = confidence * likes.agg(count_distinct("user_id")).scalar() / col("n_fans")
    return with_support.select(
        "given_items",
        "item_id",
        "n_users",
        confidence.alias("confidence"),
        lift.alias("lift"),
    )


def _mine_frequent_itemsets(baskets: DataFrame, min_users: int) -> Iterator[DataFrame]:
    """Yield frequent itemsets (sorted `items` and `n_users`) of size two, three and so on until none remain.

    Each row holds a frequent prefix and the `rest` of one basket that could extend it. Itemsets grow from their rarest
    item, so popular items have few candidate extensions. Counting uses only flat rows, regardless of basket length.
    """
    projected = scratch_table(
        baskets.selectExpr("slice(rest, 1, 0) AS items", "rest").filter(
            "size(rest) > 1"
        )
    )
    while not projected.isEmpty():
        prefixes = projected.selectExpr(
            "*", "posexplode(slice(rest, 1, size(rest) - 1)) AS (position, item)"
        ).selectExpr(
            "array_append(items, item) AS items",
            "slice(rest, position + 2, size(rest)) AS rest",
        )
        support_counts = (
            prefixes.select("items", explode("rest").alias("item"))
            .groupBy("item", "items")
            .count()
        )
        frequent = scratch_table(support_counts.filter(col("count") >= min_users))
        yield frequent.selectExpr(
            "sort_array(array_append(items, item)) AS items", "count AS n_users"
        )
        extensions = scratch_table(
            frequent.groupBy("items").agg(collect_list("item").alias("extensions"))
        )
        pruned = prefixes.join(extensions, "items").selectExpr(
            "items", "array_intersect(rest, extensions) AS rest"
        )
        projected = scratch_table(pruned.filter("size(rest) > 1"))
