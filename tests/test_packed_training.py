"""Tests for ALS training on a few packed blocks: shuffle size per iteration and the supported rating range."""

import numpy as np
import pytest
from pyspark.errors import PythonException
from tasteloom.operators.factorization import AlsSettings, train_als, tune_als
from tests.support import LOG_SCHEMA, frame, shuffled_bytes

N_RATINGS = 6_000


@pytest.fixture
def log(spark):
    """Return a rating log with negative and 64-bit ids, duplicate pairs and a hot item with a third of the ratings."""
    return spark.range(N_RATINGS).selectExpr(
        "id AS seq",
        "xxhash64(pmod(xxhash64(id, 1), 900)) AS user_id",
        "if(id % 3 = 0, 0, pmod(xxhash64(id, 2), 200)) AS item_id",
        "1d + pmod(hash(id), 5) AS rating",
    )


def test_extra_tuning_iterations_add_no_shuffle(spark, log):
    def measure_shuffle(iterations):
        grid = [
            AlsSettings(iterations=iterations, regularization=reg_param)
            for reg_param in (0.1, 0.3)
        ]
        return shuffled_bytes(
            spark,
            lambda: tune_als(
                log.filter("seq >= 99"), log.filter("seq < 99"), grid
            ).collect(),
        )

    assert measure_shuffle(4) < 1.05 * measure_shuffle(1)


def test_extra_training_iterations_add_no_shuffle(spark, log):
    def measure_shuffle(iterations):
        return shuffled_bytes(
            spark, lambda: train_als(log, AlsSettings(iterations=iterations))
        )

    assert measure_shuffle(4) < 1.05 * measure_shuffle(1)


def test_ratings_outside_float32_range_are_rejected(spark):
    log = frame(
        spark,
        LOG_SCHEMA,
        [(seq, seq % 5, seq % 7, 3.0 if seq else 1e300) for seq in range(20)],
    )
    with pytest.raises(PythonException, match="choose the sums solver"):
        train_als(log, AlsSettings(iterations=2))
