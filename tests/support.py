"""Helpers for comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from types import ModuleType

import duckdb
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_text_df
from threatlens.schemas import TABLE_SCHEMAS

# Makes Spark plan small tables like large ones: no broadcasts, many partitions, and skew handling.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def rows(df: DataFrame, *columns: Column | str) -> set[tuple]:
    """Collect the rows as a set of tuples, asserting that there are no duplicates."""
    collected = [_to_hashable(row) for row in df.select(*columns or ["*"]).collect()]
    assert len(set(collected)) == len(collected), "Some rows are repeated."
    return set(collected)


def evaluate_expression(
    spark: SparkSession, expression: Column, texts: Iterable[str | None]
) -> list:
    """Evaluate an expression over the ``text`` column for each of ``texts``, in input order."""
    results = (
        make_text_df(spark, texts).repartition(4).select("id", expression).collect()
    )
    return [value for _, value in sorted(results)]


def get_executed_plan(df: DataFrame) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def track_cached_partition_totals(
    monkeypatch: pytest.MonkeyPatch, module: ModuleType, value_col: Column
) -> list[int]:
    """Return a list that records the sum of ``value_col`` for each partition ``module`` caches."""
    totals, original_cached = [], module.cached

    @contextmanager
    def cached_with_tracking(df: DataFrame) -> Iterator[DataFrame]:
        with original_cached(df) as cached_df:
            partition_totals = cached_df.groupBy(F.spark_partition_id()).agg(
                F.sum(value_col)
            )
            totals.extend(total for _, total in partition_totals.collect())
            yield cached_df

    monkeypatch.setattr(module, "cached", cached_with_tracking)
    return totals


def micro_f1(predicted: pd.Series, actual: pd.Series) -> float:
    return 2 * (predicted & actual).sum() / (predicted.sum() + actual.sum())


def create_duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Create an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point error."""
    assert actual.column_names == expected.column_names, (
        actual.schema,
        expected.schema,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    columns_floats_last = sorted(
        actual.schema, key=lambda column: pa.types.is_floating(column.type)
    )
    sort_keys = [
        (column.name, "ascending")
        for column in columns_floats_last
        if not column.type.num_fields
    ]
    for got, wanted in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        assert got == wanted or all(
            map(_values_match, got.values(), wanted.values())
        ), (got, wanted)
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)


def _to_hashable(value: object) -> object:
    if isinstance(value, dict):
        return _to_hashable(sorted(value.items()))
    return (
        tuple(map(_to_hashable, value)) if isinstance(value, (list, tuple)) else value
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
