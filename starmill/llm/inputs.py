"""Readers for corpus job inputs: source tables and the tokenizer vocabulary."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from starmill.llm.byte_pairs import read_ranks
from starmill.session import tuned
from starmill.sources.raw import get_source_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return tuned(spark).read.parquet(get_source_path(source_dir, name))


def load_production_ranks(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """Load the production BPE ranks from `tokenizer_dir`, defaulting to `$TOKENIZER_DIR`."""
    return read_ranks(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )
