"""Access to a directory of input tables, each a Parquet file or directory named `NAME.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tasteloom.operators.factor_model import (
    DEFAULT_RANK,
    FactorModel,
    to_factor_vectors,
)
from tasteloom.operators.factorization import AlsSettings
from tasteloom.operators.features import ITEM_DIMS, USER_DIMS, build_unit_vectors
from tasteloom.primitives.vectors import Vectors

RATING_SCHEMA = (
    "seq bigint, user_id bigint, item_id bigint, rating double, rated_at timestamp"
)
REQUEST_SCHEMA = (
    "request_id bigint, user_id bigint, item_id bigint, requested_at timestamp"
)
LINE_SCHEMA = "seq bigint, file_name string, line string"

SCHEMAS = {
    "ratings": RATING_SCHEMA,
    "new_ratings": RATING_SCHEMA,
    "user_features": "seq bigint, user_id bigint, features array<double>",
    "item_features": "seq bigint, item_id bigint, features array<double>",
    "rating_lines": LINE_SCHEMA,
    "user_feature_lines": LINE_SCHEMA,
    "item_feature_lines": LINE_SCHEMA,
    "rating_requests": REQUEST_SCHEMA,
    "item_pairs": "pair_id bigint, left_id bigint, right_id bigint",
    "stored_user_factors": "user_id bigint, factors array<double>",
    "stored_item_factors": "item_id bigint, factors array<double>",
}

# Prefix of the session config keys for the queries' vectors and model: user_dims, item_dims, rank, and the ALS
# solver and blocks.
SETTING_PREFIX = "spark.tasteloom."


@dataclass(frozen=True)
class Dataset:
    """Lazy access to the tables in `folder`. Schemas are explicit, so opening a table does not trigger a Spark job."""

    spark: SparkSession
    folder: str

    @property
    def user_dims(self) -> int:
        """The expected dimension of a user feature vector."""
        return int(self._setting("user_dims", USER_DIMS))

    @property
    def item_dims(self) -> int:
        """The expected dimension of an item feature vector."""
        return int(self._setting("item_dims", ITEM_DIMS))

    @property
    def rank(self) -> int:
        """The number of latent factors in the serving model and in newly trained models."""
        return int(self._setting("rank", DEFAULT_RANK))

    @property
    def als(self) -> AlsSettings:
        """The ALS training settings for this dataset."""
        solver = self._setting("solver", AlsSettings.solver)
        blocks = self._setting("blocks", AlsSettings.blocks)
        return AlsSettings(rank=self.rank, solver=solver, blocks=int(blocks))

    def table(self, name: str) -> DataFrame:
        """Read one of the raw tables listed in `SCHEMAS`."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    @property
    def ratings(self) -> DataFrame:
        """The rating history."""
        return self.table("ratings")

    @property
    def new_ratings(self) -> DataFrame:
        """The incremental batch of ratings that follows the history."""
        return self.table("new_ratings")

    @property
    def all_ratings(self) -> DataFrame:
        """The union of the rating history and the new batch."""
        return self.ratings.union(self.new_ratings)

    @property
    def requests(self) -> DataFrame:
        """The prediction requests: `request_id`, `user_id` and `item_id`."""
        return self.timed_requests.drop("requested_at")

    @property
    def timed_requests(self) -> DataFrame:
        """The prediction requests, including their `requested_at` timestamp."""
        return self.table("rating_requests")

    @property
    def user_vectors(self) -> Vectors:
        """The valid user photo feature vectors, normalised to unit length."""
        return build_unit_vectors(
            self.table("user_features"), "user_id", self.user_dims
        )

    @property
    def item_vectors(self) -> Vectors:
        """The valid item photo feature vectors, normalised to unit length."""
        return build_unit_vectors(
            self.table("item_features"), "item_id", self.item_dims
        )

    @property
    def item_factors(self) -> Vectors:
        """The item factors of the serving model."""
        return to_factor_vectors(
            self.table("stored_item_factors"), "item_id", self.rank
        )

    @property
    def model(self) -> FactorModel:
        """The factor model used for serving."""
        return FactorModel(
            to_factor_vectors(self.table("stored_user_factors"), "user_id", self.rank),
            self.item_factors,
        )

    def _setting(self, name: str, default: object) -> str:
        return self.spark.conf.get(SETTING_PREFIX + name, str(default))
