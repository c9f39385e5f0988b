"""Tests for the registered queries: physical plans and recovery from lost executor state."""

import re
import sys

import pytest

from tasteloom.queries import all_queries
from tests.support import assert_same_rows, submit_queries

QUERIES = all_queries()
EMPTY_INPUT_ROW_COUNTS = {"approx_distinct_raters": 1}


@pytest.fixture(scope="module")
def empty_results(spark, empty_folder):
    return submit_queries(spark, QUERIES, empty_folder)


@pytest.mark.parametrize(
    "name",
    ["predict_user_cf", "predict_item_cf", "mean_squared_error", "lookup_observed"],
)
def test_scoring_stays_in_jvm_with_column_pruning_and_filter_pushdown(
    spark, odd_folder, name, capsys
):
    QUERIES[name](spark, odd_folder).explain("formatted")
    plan = capsys.readouterr().out
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|rated_at", plan)
    assert re.search(r"PushedFilters: .*IsNotNull\(rating\)", plan)


@pytest.mark.parametrize(
    "name", ["rating_core", "item_lookalike_groups", "backtest_item_mean"]
)
def test_result_survives_loss_of_cache_and_shuffle_output(spark, odd_folder, name):
    result_df = QUERIES[name](spark, odd_folder)
    expected = result_df.collect()
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(result_df, expected)
