"""Jobs that ingest raw text files into tables.

An input folder contains `ratings`, `user_features` and `item_features`, each a text file or a folder of them.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tasteloom.operators.ratings import (
    OTHER_KEY,
    deduplicate_ratings,
    compute_item_means,
)
from tasteloom.operators.sampling import sample_ratings
from tasteloom.primitives.joins import cross_join_summaries
from tasteloom.session import checkpoint, run_concurrently
from tasteloom.sources.lines import report_files
from tasteloom.sources.text_formats import (
    INPUT_FORMATS,
    ITEM_FEATURES,
    USER_FEATURES,
    TextFormat,
    filter_malformed_lines,
    filter_valid_lines,
    read_item_catalog,
    read_user_catalog,
    write_fields,
)
from tasteloom.sources.versioned import publish


class BadLinesError(ValueError):
    """Raised when a strict load encounters lines that cannot be parsed."""


def read_good_lines(
    spark: SparkSession,
    text_format: TextFormat,
    path: str,
    output_folder: str,
    strict: bool = False,
    with_seq: bool = False,
) -> DataFrame:
    """Parse the files at `path` and return the valid lines.

    Malformed lines are written to the table `quarantine/KIND` with their file name and line number. If `strict`,
    any malformed line raises `BadLinesError` after that table is written.
    """
    parsed = text_format.read(spark, path, with_seq)
    quarantine_path = f"{output_folder}/quarantine/{text_format.kind}"
    quarantined = publish(
        filter_malformed_lines(parsed).hint("rebalance"), quarantine_path
    )
    if strict and (
        first_malformed := quarantined.orderBy("file_name", "line_no").first()
    ):
        raise BadLinesError(
            f"Line {first_malformed.line_no} of {first_malformed.file_name} is not valid {text_format.kind} input; "
            f"all {quarantined.count()} bad lines are in {quarantine_path}."
        )
    return filter_valid_lines(parsed)


def load_table(
    spark: SparkSession,
    text_format: TextFormat,
    path: str,
    output_folder: str,
    strict: bool = False,
) -> DataFrame:
    """Publish the result of `read_good_lines` as the table `KIND` in `output_folder`, and return that table."""
    valid_df = read_good_lines(spark, text_format, path, output_folder, strict)
    return publish(valid_df, f"{output_folder}/{text_format.kind}")


def read_inputs(
    spark: SparkSession, input_folder: str, output_folder: str, strict: bool = False
) -> list[DataFrame]:
    """Read the valid ratings, user features and item features, each with a `seq` column in file order."""
    read = partial(
        read_good_lines,
        spark,
        output_folder=output_folder,
        strict=strict,
        with_seq=True,
    )
    read_tasks = (
        partial(read, text_format, f"{input_folder}/{text_format.kind}")
        for text_format in INPUT_FORMATS
    )
    return run_concurrently(spark, *read_tasks)


def validate_inputs(spark: SparkSession, input_folder: str) -> DataFrame:
    """Report on every input file by `kind`. A file is `accepted` only if it was read and has no malformed lines."""
    reports = (
        report_files(
            spark, f"{input_folder}/{text_format.kind}", text_format.parse
        ).select(
            lit(text_format.kind).alias("kind"),
            "*",
            col("n_bad").eqNullSafe(0).alias("accepted"),
        )
        for text_format in INPUT_FORMATS
    )
    return reduce(DataFrame.union, reports)


def load_and_index(
    spark: SparkSession, input_folder: str, output_folder: str, strict: bool = False
) -> DataFrame:
    """Load the input files and return one row of counts and checksums computed from the output tables.

    Writes `user_features`, `item_features`, `item_means`, `ratings_by_user` and `ratings_by_item`. The last two
    contain the latest ratings sorted by each key, so that lookups can skip files using Parquet statistics.
    """
    ratings, user_features, item_features = read_inputs(
        spark, input_folder, output_folder, strict
    )
    latest_ratings = checkpoint(deduplicate_ratings(ratings))

    def sort_ratings_by(key: str) -> DataFrame:
        return latest_ratings.orderBy(key, OTHER_KEY[key])

    tables = {
        "user_features": user_features,
        "item_features": item_features,
        "ratings_by_user": sort_ratings_by("user_id"),
        "ratings_by_item": sort_ratings_by("item_id"),
        "item_means": compute_item_means(ratings),
    }
    users, items, by_user, by_item, means = run_concurrently(
        spark,
        *(
            partial(publish, df, f"{output_folder}/{name}")
            for name, df in tables.items()
        ),
    )
    return cross_join_summaries(
        users.selectExpr("count(*) AS user_rows"),
        items.selectExpr("count(*) AS item_rows"),
        means.selectExpr("zeroifnull(sum(n_ratings)) AS rating_rows"),
        by_user.selectExpr("count(DISTINCT user_id) AS rated_users"),
        means.selectExpr("count(*) AS rated_items"),
        by_item.selectExpr(
            "count(*) AS index_entries", "sum(rating) AS index_rating_sum"
        ),
        means.selectExpr("avg(mean_rating) AS mean_of_item_means"),
    )


def write_starter_ratings(
    spark: SparkSession,
    input_folder: str,
    ratings_folder: str,
    n: int = 88,
    seed: int = 42,
) -> DataFrame:
    """Sample `n` random ratings from the user and item catalogs, write them as text files and return them."""
    catalogs = run_concurrently(
        spark,
        partial(read_user_catalog, spark, f"{input_folder}/{USER_FEATURES.kind}"),
        partial(read_item_catalog, spark, f"{input_folder}/{ITEM_FEATURES.kind}"),
    )
    samples = checkpoint(sample_ratings(*catalogs, n, seed))
    write_fields(samples.select("user_key", "item_key", "rating"), ratings_folder)
    return samples
