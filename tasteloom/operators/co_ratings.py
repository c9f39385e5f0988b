"""Item-item rating correlation over the users who rated both items.

Most item pairs share only one or two raters, so the stripes pattern is used instead of shuffling pairs. Each rating is
shuffled by item with a *stripe*: the same user's ratings of more popular items. One task aggregates all stripes of an
item and emits only the pairs with enough common raters. The most popular items have almost no stripes of their own.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    rint,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tasteloom.functions.scalars import clamp
from tasteloom.operators.ratings import deduplicate_ratings
from tasteloom.primitives.joins import lookup_join
from tasteloom.primitives.ordering import with_position
from tasteloom.session import checkpoint, task_count

# Per-pair statistics: the merge function for partial results, and SQL adding a user's r.x and r.y to accumulator t.
_STATISTICS = {
    "n_common": (F.sum, "t + 1"),
    "sum_x": (F.sum, "t + r.x"),
    "sum_y": (F.sum, "t + r.y"),
    "sum_xx": (F.sum, "t + r.x * r.x"),
    "sum_yy": (F.sum, "t + r.y * r.y"),
    "sum_xy": (F.sum, "t + r.x * r.y"),
    "min_x": (F.min, "least(t, r.x)"),
    "min_y": (F.min, "least(t, r.y)"),
    "max_x": (F.max, "greatest(t, r.x)"),
    "max_y": (F.max, "greatest(t, r.y)"),
}


def find_co_rated_items(
    ratings: DataFrame,
    min_common: int = 5,
    stripe_items: int = 512,
    raters_per_task: int = 20_000,
) -> DataFrame:
    """Return pairs `left_id < right_id` with `n_common >= min_common` raters, and their Pearson `rating_correlation`.

    All users are included, regardless of activity. A qualifying pair must have a rater outside any set of
    `min_common - 1` users, so that many of the heaviest users are excluded from the stripes and their ratings are
    joined to the candidate pairs afterwards. This avoids quadratic cost for an account that rated the whole catalog.
    """
    latest_ratings = checkpoint(deduplicate_ratings(ratings))
    item_stats = latest_ratings.groupBy("item_id").agg(
        count("*").alias("n_raters"), rint(avg("rating")).alias("level")
    )
    items, _ = with_position(
        item_stats.filter(col("n_raters") >= min_common), ["n_raters", "item_id"]
    )
    # Centering on the item's rounded mean keeps the sums of squares small and exact.
    centered = checkpoint(
        lookup_join(latest_ratings, items, "item_id", "inner").selectExpr(
            "user_id", "position", "n_raters", "rating - level AS x"
        )
    )
    user_activity = checkpoint(
        centered.groupBy("user_id").agg(count("*").alias("n_items"))
    )
    heavy_user_ids = [
        row.user_id
        for row in user_activity.orderBy(desc("n_items"), "user_id").take(
            min_common - 1
        )
    ]
    is_heavy_user = col("user_id").isin(heavy_user_ids)
    by_heavy_user = array(
        *(
            F.max(when(col("user_id") == user_id, col("x")))
            for user_id in heavy_user_ids
        )
    )
    heavy_user_ratings = (
        centered.filter(is_heavy_user)
        .groupBy("position")
        .agg(count("*").alias("n_busy"), by_heavy_user.alias("busy"))
    )

    stripes = _build_stripes(
        lookup_join(centered.filter(~is_heavy_user), heavy_user_ratings, "position"),
        user_activity,
        stripe_items,
    )
    n_tasks = ceil(col("n_raters") / raters_per_task)
    min_raters = when(n_tasks == 1, min_common - zeroifnull("n_busy")).otherwise(1)
    pair_stats = (
        stripes.repartition(
            task_count(ratings.sparkSession),
            "position",
            pmod(xxhash64("user_id"), n_tasks),
        )
        .select("position", "x", "partners", "ys", min_raters.alias("needed"))
        .sortWithinPartitions("position")
        .mapInArrow(
            _sum_stripes,
            "position bigint, partner bigint, "
            + ", ".join(f"{name} double" for name in _STATISTICS),
        )
        .groupBy("position", "partner")
        .agg(*(merge(name).alias(name) for name, (merge, _) in _STATISTICS.items()))
    )

    variance_product = (
        "(n_common * sum_xx - sum_x * sum_x) * (n_common * sum_yy - sum_y * sum_y)"
    )
    correlation = clamp(
        expr(
            f"try_divide(n_common * sum_xy - sum_x * sum_y, sqrt({variance_product}))"
        ),
        lit(-1),
        lit(1),
    )
    return (
        _add_heavy_user_stats(
            pair_stats, items.join(heavy_user_ratings, "position", "left")
        )
        .filter(col("n_common") >= min_common)
        .select(
            least("item_id", "partner_id").alias("left_id"),
            greatest("item_id", "partner_id").alias("right_id"),
            col("n_common").cast("bigint"),
            when(expr("min_x < max_x AND min_y < max_y"), correlation).alias(
                "rating_correlation"
            ),
        )
    )


def _build_stripes(
    ratings: DataFrame, user_activity: DataFrame, stripe_items: int
) -> DataFrame:
    """Repeat each rating once per page of its user's ratings, attaching that page as `partners` and `ys`.

    The page containing the rated item is sliced to keep only the more popular items.
    """
    n_pages = ceil(col("n_items") / stripe_items).alias("n_pages")
    with_page_count = lookup_join(
        ratings,
        user_activity.filter("n_items > 1").select("user_id", n_pages),
        "user_id",
        "inner",
    )
    pages = (
        with_page_count.groupBy(
            "user_id", pmod(xxhash64("position"), "n_pages").alias("page")
        )
        .agg(sort_array(collect_list(struct("position", "x"))).alias("entries"))
        .selectExpr(
            "user_id", "page", "entries.position AS partners", "entries.x AS ys"
        )
    )
    exploded = with_page_count.withColumn(
        "page", explode(expr("sequence(0, n_pages - 1)"))
    )
    slice_args = "int(array_position(partners, position)) + 1, size(partners)"
    return lookup_join(exploded, pages, ["user_id", "page"]).withColumns(
        {name: expr(f"slice({name}, {slice_args})") for name in ("partners", "ys")}
    )


def _sum_stripes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate sorted stripes into per-pair statistics, keeping pairs with at least their item's `needed` raters.

    The first and last item of a batch may span a batch boundary, so all their pairs are kept.
    """
    for batch in batches:
        items = batch["position"].to_numpy()
        stripe_idx = batch["partners"].value_parent_indices().to_numpy()
        partners = batch["partners"].flatten().to_numpy()
        pair_codes = (
            np.searchsorted(items, items)[stripe_idx] * (partners.max(initial=0) + 1)
            + partners
        )
        entries = np.flatnonzero(partners > items[stripe_idx])
        entries = entries[np.argsort(pair_codes[entries])]
        starts = np.flatnonzero(np.diff(pair_codes[entries], prepend=-1))
        counts = np.diff(starts, append=len(entries))
        row_idx = stripe_idx[entries[starts]]
        keep_mask = (counts >= batch["needed"].to_numpy()[row_idx]) | np.isin(
            items[row_idx], [*items[:1], *items[-1:]]
        )

        entries, starts = (
            entries[np.repeat(keep_mask, counts)],
            np.cumsum(counts[keep_mask]) - counts[keep_mask],
        )
        x, y = (
            batch["x"].to_numpy()[stripe_idx[entries]],
            batch["ys"].flatten().to_numpy()[entries],
        )
        sums = (
            np.add.reduceat(values, starts)
            for values in (np.ones_like(x), x, y, x * x, y * y, x * y)
        )
        extrema = (
            ufunc.reduceat(values, starts)
            for ufunc in (np.minimum, np.maximum)
            for values in (x, y)
        )
        pairs = items[row_idx[keep_mask]], partners[entries[starts]]
        yield pa.record_batch(
            [*pairs, *sums, *extrema], ["position", "partner", *_STATISTICS]
        )


def _add_heavy_user_stats(pair_stats: DataFrame, items: DataFrame) -> DataFrame:
    """Look up both item ids of each pair, and add the heavy users' ratings (the `busy` arrays) to its statistics."""
    item_lookup = items.select("position", "item_id", col("busy").cast("array<double>"))
    with_item = lookup_join(
        pair_stats, item_lookup.toDF("position", "item_id", "x"), "position"
    )
    with_both_items = lookup_join(
        with_item, item_lookup.toDF("partner", "partner_id", "y"), "partner"
    )
    co_ratings = expr(
        "coalesce(filter(arrays_zip(x, y), r -> r.x + r.y IS NOT NULL), array())"
    )
    return with_both_items.withColumn("shared", co_ratings).withColumns(
        {
            name: expr(f"aggregate(shared, {name}, (t, r) -> {update_expr})")
            for name, (_, update_expr) in _STATISTICS.items()
        }
    )
