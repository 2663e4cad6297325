"""Helpers for inspecting the physical plans of the queries a job executes."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame


@contextmanager
def watched_plans() -> Iterator[list[str]]:
    """Yield a list that captures the physical plan of each Parquet write, collect and count."""
    plans: list[str] = []

    def wrap_action(action):
        def wrapper(instance, *args, **kwargs):
            df = instance._df if isinstance(instance, DataFrameWriter) else instance
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return action(instance, *args, **kwargs)

        return wrapper

    actions = (DataFrameWriter, "parquet"), (DataFrame, "collect"), (DataFrame, "count")
    with pytest.MonkeyPatch.context() as patch:
        for cls, method_name in actions:
            patch.setattr(cls, method_name, wrap_action(getattr(cls, method_name)))
        yield plans


def collect_shuffle_stages(df: DataFrame) -> list:
    """Run the query and return its completed shuffle stages."""
    df.toArrow()
    stages = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        if node.nodeName() == "ShuffleQueryStage":
            stages.append(node)
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += [node.children().apply(n) for n in range(node.children().size())]
    return stages
