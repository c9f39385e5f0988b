"""Command-line interface: `tasteloom COMMAND ...`, or `spark-submit tasteloom/__main__.py COMMAND ...` on a cluster."""

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from tasteloom.operators.factorization import SOLVERS, AlsSettings
from tasteloom.operators.features import ITEM_DIMS, USER_DIMS
from tasteloom.plans import loading, scoring, training
from tasteloom.queries import all_queries
from tasteloom.session import build_session, session_settings
from tasteloom.sources.dataset import SETTING_PREFIX
from tasteloom.sources.lines import HiddenFilesError
from tasteloom.sources.model_store import ModelNotFoundError, import_legacy_model
from tasteloom.sources.versioned import publish

_OPTIONS = {
    "input": {
        "required": True,
        "help": "folder with the text inputs ratings, user_features and item_features",
    },
    "requests": {
        "required": True,
        "help": "Parquet table with the user_id and item_id of each request",
    },
    "data": {"required": True, "help": "folder of Parquet input tables"},
    "model": {"required": True, "help": "model folder"},
    "output": {"required": True, "help": "folder for the results"},
    "name": {
        "required": True,
        "choices": sorted(all_queries()),
        "metavar": "QUERY",
        "help": "one of: %(choices)s",
    },
    "strict": {
        "action": "store_true",
        "help": "fail on a bad line instead of only quarantining it",
    },
    "overwrite": {
        "action": "store_true",
        "help": "supersede the model that is in the model folder",
    },
    "user-dims": {
        "type": int,
        "default": USER_DIMS,
        "help": "length of a user vector (default: %(default)s)",
    },
    "item-dims": {
        "type": int,
        "default": ITEM_DIMS,
        "help": "length of an item vector (default: %(default)s)",
    },
    "rank": {
        "type": int,
        "default": AlsSettings.rank,
        "help": "number of factors (default: %(default)s)",
    },
    "solver": {
        "choices": SOLVERS,
        "default": AlsSettings.solver,
        "help": "ALS solver (default: %(default)s)",
    },
    "blocks": {
        "type": int,
        "default": AlsSettings.blocks,
        "help": "ALS blocks per side (default: %(default)s)",
    },
    "legacy": {
        "required": True,
        "help": "folder saved by Spark's RDD-based MatrixFactorizationModel",
    },
    "aliases": {
        "help": "Parquet table of side, alias and id, for ids that had to be renumbered to 32 bits"
    },
    "draws": {
        "type": int,
        "default": 88,
        "help": "number of ratings to draw (default: %(default)s)",
    },
    "seed": {
        "type": int,
        "default": 42,
        "help": "seed of the draws (default: %(default)s)",
    },
}


def predict(spark: SparkSession, args: Namespace) -> None:
    """From text inputs, answer requests by similar users, similar items and a new factor model."""
    scoring.predict_all_methods(
        spark,
        spark.read.parquet(args.requests),
        args.input,
        args.model,
        args.output,
        overwrite_model=args.overwrite,
        strict=args.strict,
        user_dims=args.user_dims,
        item_dims=args.item_dims,
        settings=_build_als_settings(args),
    ).show()


def validate(spark: SparkSession, args: Namespace) -> None:
    """Report on every text input file, and fail if any has a bad line."""
    rejected = publish(loading.validate_inputs(spark, args.input), args.output).filter(
        "NOT accepted"
    )
    if n_rejected := rejected.count():
        rejected.show(truncate=False)
        raise loading.BadLinesError(
            f"{n_rejected} files were rejected; the full report is in {args.output}."
        )


def load(spark: SparkSession, args: Namespace) -> None:
    """Turn the text inputs into feature tables, rating indexes and item means."""
    loading.load_and_index(spark, args.input, args.output, args.strict).show(
        vertical=True
    )


def train(spark: SparkSession, args: Namespace) -> None:
    """Fit a factor model to the rating text files and store it."""
    ratings_path = f"{args.input}/ratings"
    settings = _build_als_settings(args)
    training.train_from_files(
        spark,
        ratings_path,
        args.model,
        args.output,
        args.overwrite,
        args.strict,
        settings,
    )


def convert(spark: SparkSession, args: Namespace) -> None:
    """Import a factor model that was saved in Spark's older format."""
    aliases = spark.read.parquet(args.aliases) if args.aliases else None
    import_legacy_model(spark, args.legacy, args.model, aliases, args.overwrite)


def score(spark: SparkSession, args: Namespace) -> None:
    """Answer requests with a stored factor model."""
    scoring.score_with_model(
        spark.read.parquet(args.requests), args.model, args.output
    ).show()


def sample(spark: SparkSession, args: Namespace) -> None:
    """Write random starter ratings for the users and items in the feature files."""
    loading.write_starter_ratings(
        spark, args.input, args.output, args.draws, args.seed
    ).show()


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a folder of Parquet tables and publish its result."""
    names = (
        option.replace("-", "_") for option in (*_DIMENSION_OPTIONS, *_TRAINING_OPTIONS)
    )
    with session_settings(
        spark, {SETTING_PREFIX + name: str(getattr(args, name)) for name in names}
    ):
        publish(all_queries()[args.name](spark, args.data), args.output).show()


def _build_als_settings(args: Namespace) -> AlsSettings:
    return AlsSettings(rank=args.rank, solver=args.solver, blocks=args.blocks)


_DIMENSION_OPTIONS = ["user-dims", "item-dims"]
_TRAINING_OPTIONS = ["rank", "solver", "blocks"]

_COMMANDS: dict[Callable[[SparkSession, Namespace], None], list[str]] = {
    predict: [
        "input",
        "requests",
        "model",
        "output",
        "overwrite",
        "strict",
        *_DIMENSION_OPTIONS,
        *_TRAINING_OPTIONS,
    ],
    validate: ["input", "output"],
    load: ["input", "output", "strict"],
    train: ["input", "model", "output", "overwrite", "strict", *_TRAINING_OPTIONS],
    convert: ["legacy", "aliases", "model", "overwrite"],
    score: ["requests", "model", "output"],
    sample: ["input", "output", "draws", "seed"],
    query: ["name", "data", "output", *_DIMENSION_OPTIONS, *_TRAINING_OPTIONS],
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = ArgumentParser(
        prog="tasteloom", description="Rating prediction and recommendation on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(message)s")
    logging.getLogger("tasteloom").setLevel(logging.INFO)
    try:
        args.command(SparkSession.getActiveSession() or build_session(), args)
    except (
        loading.BadLinesError,
        HiddenFilesError,
        ModelNotFoundError,
        FileExistsError,
        AnalysisException,
    ) as error:
        print(
            f"tasteloom: {error}",
            *filter(None, [error.__cause__]),
            sep="\n",
            file=sys.stderr,
        )
        return 1
    return 0
