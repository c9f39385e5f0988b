"""Save and load factor models. User and item factors share one table, so they are updated atomically."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, expr, isnotnull, lit

from tasteloom.functions.vectors import distance, is_finite_vector
from tasteloom.operators.factor_model import FactorModel
from tasteloom.operators.ratings import union_sides
from tasteloom.sources.dataset import Dataset
from tasteloom.sources.versioned import VersionedTable

logger = logging.getLogger(__name__)


class ModelNotFoundError(RuntimeError):
    """Raised when no model can be loaded from a directory. The underlying error is in `__cause__`."""


def model_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the versioned table in a model directory. Each version is a complete model."""
    return VersionedTable(spark, folder, keys=["side", "id"], partition_by=["side"])


def model_to_rows(model: FactorModel) -> DataFrame:
    """Convert a model to model table rows, storing the rank in the `factors` column metadata."""
    return model.to_rows().withMetadata("factors", {"rank": model.rank})


def require_no_existing_model(spark: SparkSession, folder: str) -> None:
    """Raise `FileExistsError` if `folder` is already in use. Call this before a long training run to fail fast."""
    if model_table(spark, folder).is_occupied():
        raise FileExistsError(
            f"{folder} is in use; ask to overwrite it to store a new model there."
        )


def save_model(
    model: FactorModel, folder: str, overwrite: bool = False, label: str = ""
) -> None:
    """Save a model. With `overwrite`, it replaces the current model in `folder`, which remains loadable by version."""
    spark = model.users.frame.sparkSession
    if not overwrite:
        require_no_existing_model(spark, folder)
    model_table(spark, folder).replace(model_to_rows(model), label)


def load_model(
    spark: SparkSession, folder: str, version: int | None = None
) -> FactorModel:
    """Load a model written by `save_model`, falling back to the two factor tables of a `Dataset` directory.

    The factors are scanned once up front, so that a corrupt model fails on load rather than in the middle of a job.
    """
    with _wrap_load_errors(folder):
        table = model_table(spark, folder)
        dataset = Dataset(spark, folder)
        if version is None and table.is_occupied() and not table.newest():
            factor_tables = dataset.table("stored_user_factors"), dataset.table(
                "stored_item_factors"
            )
            return _build_validated_model(union_sides(*factor_tables), dataset.rank)
        factors_df = table.read(version)
        return _build_validated_model(
            factors_df, table.schema(version)["factors"].metadata["rank"]
        )


def import_legacy_model(
    spark: SparkSession,
    legacy_folder: str,
    folder: str,
    aliases: DataFrame | None = None,
    overwrite: bool = False,
) -> FactorModel:
    """Migrate a model saved by Spark's RDD-based `MatrixFactorizationModel.save` to `folder`, and load it.

    `legacy_folder` holds one line of JSON and two Parquet tables, which Spark reads directly. The format supports only
    32-bit ids; if surrogate ids replaced larger ones, `aliases` maps each `side` and `alias` to the original `id`.
    """
    with _wrap_load_errors(legacy_folder):
        [(rank,)] = (
            spark.read.schema("rank int")
            .json(f"{legacy_folder}/metadata")
            .dropna()
            .take(2)
        )
        reader = spark.read.schema("id int, features array<double>")
        users, items = (
            reader.parquet(f"{legacy_folder}/data/{name}")
            for name in ("user", "product")
        )
        factors_df = union_sides(
            users.toDF("user_id", "factors"), items.toDF("item_id", "factors")
        )
        factors_df = factors_df.withColumn("id", col("id").cast("bigint"))
        if aliases is not None:
            id_lookup = aliases.selectExpr("side", "alias AS id", "id AS true_id")
            factors_df = factors_df.join(id_lookup, ["side", "id"], "left").withColumn(
                "id", coalesce("true_id", "id")
            )
        model = _build_validated_model(factors_df, rank)
    save_model(model, folder, overwrite)
    return load_model(spark, folder)


def diff_model_versions(spark: SparkSession, folder: str, since: int) -> DataFrame:
    """Compare the latest model with version `since`, returning the latest rows with their `model_version`.

    Each id's `status` is `new`, `moved` or `unchanged`, and `drift` is the distance between its old and new factors.
    """
    table = model_table(spark, folder)
    version = table.newest().version
    joined = table.read(version).join(
        table.read(since).withColumnRenamed("factors", "before"), ["side", "id"], "left"
    )
    status = expr(
        "CASE WHEN before IS NULL THEN 'new' WHEN before = factors THEN 'unchanged' ELSE 'moved' END"
    )
    diff_cols = {
        "model_version": lit(version),
        "status": status,
        "drift": distance("factors", "before"),
    }
    return joined.withColumns(diff_cols).drop("before")


@contextmanager
def _wrap_load_errors(folder: str) -> Iterator[None]:
    try:
        yield
    except (PySparkException, Py4JJavaError, OSError, KeyError, ValueError) as exc:
        raise ModelNotFoundError(
            f"No factor model could be loaded from {folder}; store one first."
        ) from exc


def _build_validated_model(factors_df: DataFrame, rank: int) -> FactorModel:
    valid_counts = dict(
        factors_df.groupBy("side")
        .agg(count_if(isnotnull("id") & is_finite_vector("factors", rank)))
        .collect()
    )
    if len(valid_counts) == 1:
        raise ValueError(f"The model has only {next(iter(valid_counts))} factors.")
    for side in ("user", "item"):
        if not valid_counts.get(side):
            logger.warning(
                "No %s has %d finite factors, so the model can score no pair.",
                side,
                rank,
            )
    return FactorModel.from_rows(factors_df, rank)
