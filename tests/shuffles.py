"""Helpers for counting how many times a column is shuffled in a query or table write."""

from collections import defaultdict

import pytest
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter


def count_shuffles(df: DataFrame, column: str) -> int:
    """Count the planned shuffles that contain ``column``, including those in cached inputs."""

    def count_exchanges(node: JavaObject) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_exchanges(node.initialPlan())
        if node.getClass().getSimpleName() == "InMemoryTableScanExec":
            return count_exchanges(node.relation().cachedPlan())
        shuffles_column = node.nodeName() == "Exchange" and column in list(
            node.schema().fieldNames()
        )
        children = node.children()
        return shuffles_column + sum(
            count_exchanges(children.apply(i)) for i in range(children.size())
        )

    return count_exchanges(df._jdf.queryExecution().executedPlan())


def track_shuffles_per_write(
    monkeypatch: pytest.MonkeyPatch, column: str
) -> dict[str, list[int]]:
    """Return a dict that records ``count_shuffles`` for each subsequent write, by table name."""
    counts = defaultdict(list)
    original_save = DataFrameWriter.save

    def save_with_tracking(writer: DataFrameWriter, path: str) -> None:
        counts[path.split("/")[-2]].append(count_shuffles(writer._df, column))
        original_save(writer, path)

    monkeypatch.setattr(DataFrameWriter, "save", save_with_tracking)
    return counts
