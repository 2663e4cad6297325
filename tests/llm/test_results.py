"""Test corpus jobs that can be expressed in SQL against their reference queries."""

from __future__ import annotations

from pathlib import Path

import pytest

from starmill.llm import jobs, jobs_sql
from tests.comparing import assert_matches_sql


@pytest.mark.parametrize("name", ["near_duplicates", "line_dedup", "vector_duplicates"])
def test_job_matches_reference_sql(spark, source_dir, name):
    data_dir = str(Path(source_dir).with_name("sf0.01"))
    assert_matches_sql(
        getattr(jobs, name)(spark, data_dir), getattr(jobs_sql, name.upper()), data_dir
    )
