"""Training and incremental updates of factor models with explicit-feedback alternating least squares (ALS)."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark import StorageLevel
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    raise_error,
    row_number,
    when,
)

from tasteloom.functions.scalars import clamp
from tasteloom.functions.vectors import dot, is_finite_vector, vector_sum
from tasteloom.operators.factor_model import DEFAULT_RANK, FactorModel
from tasteloom.operators.ratings import (
    OTHER_KEY,
    PAIR_KEYS,
    get_holdout_ratings,
    filter_valid_ratings,
)
from tasteloom.primitives.blocks import Blocks
from tasteloom.primitives.joins import broadcast_if_small, lookup_join
from tasteloom.primitives.least_squares import fit_ridge_per_key
from tasteloom.primitives.ordering import with_position
from tasteloom.primitives.packs import (
    MAX_BLOCKS,
    OVERFLOW_MESSAGE,
    PackedRatings,
    pack_factors,
    unpack_factors,
)
from tasteloom.primitives.vectors import Vectors
from tasteloom.session import checkpoint, run_concurrently, scratch_table

SOLVERS = ("blocks", "sums")

_MAX_32_BIT_IDS = 2**31 - 1


@dataclass(frozen=True)
class AlsSettings:
    """ALS hyperparameters and solver options. These are never inferred from the data.

    `regularization` scales the L2 penalty: each factor vector's squared norm times its rating count.

    The `blocks` solver produces the same factors as Spark ML. Users and items are each split into `blocks` blocks,
    which should hold at most a few million ratings each. With up to eight blocks, factors are read without a shuffle;
    with more, Spark ML shuffles them. It uses 32-bit floats and holds all ratings for an id in one task. The `sums`
    solver is several times slower, but uses 64-bit partial sums, so it handles any number and magnitude of ratings.
    """

    rank: int = DEFAULT_RANK
    iterations: int = 10
    regularization: float = 0.01
    seed: int = 42
    solver: str = "blocks"
    blocks: int = 4

    def __post_init__(self) -> None:
        if self.solver not in SOLVERS:
            raise ValueError(f"The solver must be one of {', '.join(SOLVERS)}.")


@dataclass(frozen=True)
class TrainingSet:
    """Ratings materialized once for reuse across training runs."""

    ratings: DataFrame
    n_rows: int

    @classmethod
    def of(cls, ratings: DataFrame) -> TrainingSet:
        """Materialize and count all valid ratings, including duplicates."""
        rows = scratch_table(filter_valid_ratings(ratings).select(*PAIR_KEYS, "rating"))
        return cls(rows, rows.count())

    def fit(self, settings: AlsSettings = AlsSettings()) -> FactorModel:
        """Train a model."""
        return FactorModel.from_rows(self.factors(settings), settings.rank)

    def factors(self, settings: AlsSettings = AlsSettings()) -> DataFrame:
        """Train and return `side, id, n_ratings, factors`, materialized to avoid retraining after executor loss."""
        [train] = self.prepare([settings])
        return train()

    def prepare(
        self, candidates: Sequence[AlsSettings]
    ) -> list[Callable[[], DataFrame]]:
        """Build a shared ratings layout and return one callable per candidate that computes its `factors`."""
        if self.n_rows and all(map(_PackedLayout.suits, candidates)):
            packed = _PackedLayout.of(
                self.ratings,
                self.n_rows,
                max(settings.blocks for settings in candidates),
            )
            return [
                partial(packed.factors, *trial)
                for trial in zip(candidates, packed.starts(candidates))
            ]
        indexed = _IndexedLayout.of(self.ratings)
        return [partial(indexed.factors, settings) for settings in candidates]


@dataclass(frozen=True)
class _IndexedLayout:
    """Ratings layout for solvers that shuffle factors on every iteration.

    `ids` has `side`, `id`, `n_ratings` and `position`, a contiguous index that replaces the 64-bit id in Spark ML.
    """

    ratings: DataFrame
    ids: DataFrame
    n_ids: int

    @classmethod
    def of(cls, rows: DataFrame) -> _IndexedLayout:
        """Assign contiguous indices to the user and item ids in the given valid ratings."""
        stacked = rows.selectExpr(
            "stack(2, 'user', user_id, 'item', item_id) AS (side, id)"
        )
        ids, n_ids = with_position(
            stacked.groupBy("side", "id").agg(count("*").alias("n_ratings")),
            ["side", "id"],
        )
        for side in ("user", "item"):
            positions = ids.filter(col("side") == side).selectExpr(
                f"id AS {side}_id", f"position AS {side}"
            )
            rows = lookup_join(
                rows,
                broadcast_if_small(positions, n_ids, row_bytes=48),
                f"{side}_id",
                "inner",
            )
        return cls(checkpoint(rows), ids, n_ids)

    def factors(self, settings: AlsSettings) -> DataFrame:
        """Train a model and checkpoint `side, id, n_ratings, factors`."""
        if not self.n_ids:
            fitted = self._seeded(settings)
        elif settings.solver == "sums":
            initial_items = FactorModel.from_rows(
                self._seeded(settings), settings.rank
            ).items
            model = alternate(
                self.ratings,
                initial_items,
                settings.iterations,
                settings.regularization,
            )
            fitted = model.to_rows().join(self.ids, ["side", "id"])
        else:
            fitted = self._fit_in_blocks(settings).join(self.ids, "position")
        return checkpoint(
            fitted.select(
                "side", "id", "n_ratings", col("factors").cast("array<double>")
            )
        )

    def _fit_in_blocks(self, settings: AlsSettings) -> DataFrame:
        model = _build_als_estimator(settings, self.n_ids).fit(self.ratings)
        overflow_error = raise_error(OVERFLOW_MESSAGE)
        factors = when(
            is_finite_vector("features", settings.rank), col("features")
        ).otherwise(overflow_error)
        return (
            model.userFactors.union(model.itemFactors)
            .select("id", factors)
            .toDF("position", "factors")
        )

    def _seeded(self, settings: AlsSettings) -> DataFrame:
        """Initialize factors with a leading 1 to capture the rating baseline, followed by noise hashed from the id."""
        noise = f"xxhash64(id, i, {settings.seed}) / {2.0**64}"
        factors = expr(
            f"transform(sequence(1, {settings.rank}), i -> if(i = 1, 1d, {noise}))"
        )
        return self.ids.withColumn("factors", factors)


@dataclass(frozen=True)
class _PackedLayout:
    """Ratings packed into a few blocks, to compute the same factors as Spark ML without per-iteration shuffles."""

    users: PackedRatings
    items: PackedRatings

    @classmethod
    def of(cls, rows: DataFrame, n_rows: int, n_blocks: int) -> _PackedLayout:
        """Pack `n_rows` valid ratings by user and by item. The input must not be empty."""
        actions = (
            partial(PackedRatings.of, rows, key, OTHER_KEY[key], n_rows, n_blocks)
            for key in PAIR_KEYS
        )
        return cls(*run_concurrently(rows.sparkSession, *actions))

    @staticmethod
    def suits(settings: AlsSettings) -> bool:
        """Return whether this layout supports the given settings."""
        is_ridge = settings.iterations > 0 and settings.regularization > 0
        return (
            is_ridge
            and settings.solver == "blocks"
            and 0 < settings.blocks <= MAX_BLOCKS
        )

    def starts(self, candidates: Sequence[AlsSettings]) -> list[DataFrame]:
        """Return Spark ML's initial user factors for each candidate, packed. They depend on ids, not rating values."""
        # Index users after items to match `_IndexedLayout`.
        users, n_users = with_position(self.users.ids(), ["id"])
        users = users.withColumn("user", col("position") + self.items.n_ids)

        def initialize(settings: AlsSettings) -> DataFrame:
            dummy_ratings = users.selectExpr(
                "user", f"user % {settings.blocks} AS item", "0 AS rating"
            )
            factors = (
                _build_als_estimator(settings, n_users + self.items.n_ids)
                .fit(dummy_ratings)
                .userFactors
            )
            return checkpoint(
                pack_factors(
                    factors.toDF("user", "factors").join(users, "user"), settings.rank
                )
            )

        init_settings = [
            replace(settings, iterations=0, regularization=0.0)
            for settings in candidates
        ]
        distinct = list(dict.fromkeys(init_settings))
        init_factors = run_concurrently(
            users.sparkSession,
            *(partial(initialize, settings) for settings in distinct),
        )
        return [init_factors[distinct.index(settings)] for settings in init_settings]

    def factors(self, settings: AlsSettings, start: DataFrame) -> DataFrame:
        """Train a model, solving for items first, and materialize `side, id, n_ratings, factors`.

        Item factors are checkpointed. User factors can be recomputed from them, so are only cached for one iteration.
        """
        rank = settings.rank
        regularization = settings.regularization

        def solve_items(users: DataFrame) -> DataFrame:
            return checkpoint(
                self.items.solve(users, self.users.n_ids, rank, regularization)
            )

        def solve_users(items: DataFrame) -> DataFrame:
            return self.users.solve(items, self.items.n_ids, rank, regularization)

        items = solve_items(start)
        for _ in range(settings.iterations - 1):
            users = solve_users(items).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                users.write.format("noop").mode("append").save()
                items = solve_items(users)
            finally:
                users.unpersist()
        sides = {"user": solve_users(items), "item": items}
        rows = (
            unpack_factors(packs, rank).select(lit(side).alias("side"), "*")
            for side, packs in sides.items()
        )
        materialized = scratch_table(reduce(DataFrame.union, rows))
        return materialized.withColumn("factors", col("factors").cast("array<double>"))


def train_als(ratings: DataFrame, settings: AlsSettings = AlsSettings()) -> FactorModel:
    """Train a model without bias terms on all valid ratings, including duplicates."""
    return TrainingSet.of(ratings).fit(settings)


def tune_als(
    history: DataFrame, validation: DataFrame, candidates: Sequence[AlsSettings]
) -> DataFrame:
    """Train each candidate on `history` and evaluate its `rmse` on the pairs first rated in `validation`.

    Only the `n_pairs` pairs with a known user and item are scored. `is_best` marks the lowest error, with ties
    broken by fewer factors, then by stronger regularization.
    """
    spark = history.sparkSession
    trainers, holdout = run_concurrently(
        spark,
        lambda: TrainingSet.of(history).prepare(candidates),
        partial(checkpoint, get_holdout_ratings(validation, history)),
    )

    def run_trial(settings: AlsSettings, train: Callable[[], DataFrame]) -> DataFrame:
        metrics = (
            FactorModel.from_rows(train(), settings.rank)
            .score(holdout, drop_unknown=True)
            .agg(
                lit(settings.rank).alias("n_factors"),
                lit(float(settings.regularization)).alias("regularization"),
                count("*").alias("n_pairs"),
                expr("sqrt(avg(pow(rating - prediction, 2)))").alias("rmse"),
            )
        )
        return checkpoint(metrics)

    actions = (
        partial(run_trial, settings, train)
        for settings, train in zip(candidates, trainers)
    )
    trials = reduce(DataFrame.union, run_concurrently(spark, *actions))
    ranking_window = Window.orderBy(
        asc_nulls_last("rmse"), "n_factors", desc("regularization")
    )
    return trials.withColumn("is_best", row_number().over(ranking_window) == 1)


def alternate(
    ratings: DataFrame,
    items: Vectors,
    iterations: int = 5,
    regularization: float = 0.01,
) -> FactorModel:
    """Run ALS from the given item factors, solving for users first.

    An id without factors is fitted once a rating connects it to an id that has them.
    """
    if iterations < 1:
        raise ValueError("ALS needs at least one iteration.")
    rows, items, rank = (
        filter_valid_ratings(ratings).select(*PAIR_KEYS, "rating"),
        items.checkpoint(),
        items.dims,
    )

    def fit_ridge(df: DataFrame, keys: list[str]) -> DataFrame:
        return fit_ridge_per_key(
            df, keys, rank, col("n_ratings") * regularization
        ).drop("n_ratings")

    def solve_factors(blocks: Blocks, fixed: Vectors) -> Vectors:
        return Vectors(
            blocks.summarize(fixed, fit_ridge).frame, blocks.key, rank
        ).checkpoint()

    by_user, by_item = run_concurrently(
        ratings.sparkSession,
        partial(Blocks.of, rows, "user_id", items),
        partial(Blocks.of, rows, "item_id", items.keyed_by("user_id")),
    )
    with by_user.held() as by_user, by_item.held() as by_item:
        for _ in range(iterations):
            users = solve_factors(by_user, items)
            items = solve_factors(by_item, users)
    return FactorModel(users, items)


def fold_in_users(
    ratings: DataFrame, model: FactorModel, regularization: float = 0.01
) -> DataFrame:
    """Return `n_ratings` and fitted `factors` for users not in the model, holding the item factors fixed."""
    unmatched = lookup_join(
        filter_valid_ratings(ratings), model.users.frame, "user_id", "left_anti"
    )
    fit_ridge = partial(
        fit_ridge_per_key, dims=model.rank, penalty=col("n_ratings") * regularization
    )
    factors = (
        Blocks.of(unmatched.select(*PAIR_KEYS, "rating"), "user_id", model.items)
        .summarize(model.items, fit_ridge)
        .frame
    )
    return factors.withColumnRenamed("vector", "factors")


def update_factors_incrementally(
    ratings: DataFrame,
    model: FactorModel,
    inertia: float = 10.0,
    max_error: float = 5.0,
) -> FactorModel:
    """Incrementally update a model from a small batch of new ratings, returning only the updated factors.

    Rated items are updated first, then their raters. Each update minimizes the squared error on `ratings`
    plus `inertia` times the update's squared norm. New ids are initialized to the mean user or item factors.
    Residuals are clipped to +/- `max_error` so that a single mistyped rating cannot corrupt the model.
    """
    rows = filter_valid_ratings(ratings)

    def update_side(target: Vectors, fixed: Vectors) -> Vectors:
        joined = target.attach(fixed.attach(rows), "start")
        residual = col("rating") - dot("start", "vector", model.rank)
        residuals = joined.withColumn(
            "rating", clamp(residual, lit(-max_error), lit(max_error))
        )
        deltas = target.attach(
            fit_ridge_per_key(residuals, target.key, model.rank, lit(inertia)), "start"
        )
        updated = deltas.selectExpr(
            target.key, "zip_with(start, vector, (x, step) -> x + step) AS vector"
        )
        return Vectors(updated, target.key, model.rank)

    existing = model.narrowed_to(rows)
    users, items = run_concurrently(
        rows.sparkSession,
        partial(_initialize_factors, rows, existing.users, _mean_factors(model.users)),
        partial(_initialize_factors, rows, existing.items, _mean_factors(model.items)),
    )
    items = update_side(items, users).checkpoint()
    return FactorModel(update_side(users, items), items)


def _build_als_estimator(settings: AlsSettings, n_ids: int) -> ALS:
    if n_ids > _MAX_32_BIT_IDS:
        raise ValueError(
            f"Spark ML cannot number {n_ids} users and items; choose the sums solver."
        )
    return ALS(
        rank=settings.rank,
        maxIter=settings.iterations,
        regParam=settings.regularization,
        seed=settings.seed,
        numUserBlocks=settings.blocks,
        numItemBlocks=settings.blocks,
    )


def _mean_factors(factors: Vectors) -> Column:
    """Return the mean factor vector, or a unit vector if `factors` is empty."""
    totals = factors.frame.agg(
        vector_sum("vector", factors.dims).alias("total"), count("*").alias("n")
    )
    return totals.selectExpr(
        f"transform(total, x -> coalesce(try_divide(x, n), sqrt(1 / {factors.dims})))"
    ).scalar()


def _initialize_factors(ratings: DataFrame, known: Vectors, default: Column) -> Vectors:
    """Return factors for every id in `ratings`, using `default` for ids missing from `known`."""
    rated = ratings.select(known.key).distinct().join(known.frame, known.key, "left")
    return Vectors(
        rated.withColumn("vector", coalesce("vector", default)), known.key, known.dims
    ).checkpoint()
