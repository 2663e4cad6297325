"""The interface that operators use to look up their input tables by name."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame


class Relations(Protocol):
    """A lookup from table or model name to DataFrame, such as a dict."""

    def __getitem__(self, name: str, /) -> DataFrame: ...
