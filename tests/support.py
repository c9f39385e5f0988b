"""Test helpers for building small inputs, running SQL statements and comparing results."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from functools import cache
from math import isclose
from uuid import uuid4

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tasteloom.primitives.vectors import Vectors
from tasteloom.queries.sql_terms import COMMON_CTES
from tasteloom.sources.dataset import SCHEMAS

LOG_SCHEMA = "seq bigint, user_id bigint, item_id bigint, rating double"


def frame(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def vectors(
    spark: SparkSession, key: str, ids: Iterable[int], matrix: np.ndarray
) -> Vectors:
    df = frame(spark, f"{key} bigint, vector array<double>", zip(ids, matrix.tolist()))
    return Vectors(df, key, matrix.shape[1])


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


@cache
def database(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection


def select(folder: str, statement: str) -> list[tuple]:
    """Run a SQL statement in DuckDB with the common CTEs in scope and return its rows."""
    return database(folder).sql(f"WITH {COMMON_CTES} {statement}").fetchall()


def select_vectors(folder: str, relation: str) -> dict[int, np.ndarray]:
    return {id_: np.array(vector) for id_, vector in select(folder, f"FROM {relation}")}


def submit_queries(
    spark: SparkSession, queries: Mapping[str, Callable], folder: str
) -> dict[str, Future]:
    """Run queries concurrently, which is much faster on small data. Each future resolves to `(columns, rows)`."""

    def run(query: Callable) -> tuple[list[str], list]:
        result = query(spark, folder)
        return result.columns, result.collect()

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run, query) for name, query in queries.items()}


def shuffled_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of shuffle bytes written by the jobs that `action` triggers."""
    context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_write() -> int:
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    before = get_total_shuffle_write()
    action()
    return get_total_shuffle_write() - before


def rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of rows `action` reads from files. For cached tables, Spark counts batches instead of rows."""
    context = spark.sparkContext._jsc.sc()
    tag = uuid4().hex
    spark.sparkContext.addJobTag(tag)
    try:
        action()
    finally:
        spark.sparkContext.removeJobTag(tag)
    context.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        context.statusTracker().getJobIdsForTag(tag),
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def assert_matches_sql(future: Future, folder: str, statement: str) -> None:
    columns, rows = future.result()
    expected = database(folder).sql(statement)
    assert columns == expected.columns
    assert_same_rows(rows, expected.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, comparing floats to nine significant digits."""
    left, right = (
        sorted(map(tuple, _collect_rows(data)), key=_sort_key)
        for data in (actual, expected)
    )
    assert len(left) == len(right)
    assert [pair for pair in zip(left, right) if not _approx_equal(*pair)][:3] == []


def _collect_rows(data: DataFrame | Iterable[tuple]) -> Iterable[tuple]:
    return data.collect() if isinstance(data, DataFrame) else data


def _sort_key(row: tuple) -> tuple[str, list[float]]:
    exact_values = [
        value for value in row if not isinstance(value, float | list | dict)
    ]
    return str(exact_values), [value for value in row if isinstance(value, float)]


def _approx_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return isclose(left, right, rel_tol=1e-9, abs_tol=1e-10)
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_approx_equal, left, right))
    return left == right
