"""Tests for the command-line interface."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from starmill.cli import DATA_QUALITY_JOBS, build_parser, find_jobs, main
from starmill.plans.catalog import MODELS
from tests import samples
from tests.comparing import collect_rows


@pytest.mark.parametrize(
    ("words", "options"),
    [
        (
            "project_run --no-resume --targets a b",
            {"resume": False, "targets": ["a", "b"]},
        ),
        ("orders_as_of --day 2025-01-02", {"day": date(2025, 1, 2)}),
        ("stream_fct_orders --max-files 3", {"max_files": 3}),
        (
            'failure_history --runs {"2025-01-02T06":"x"}',
            {"runs": {datetime(2025, 1, 2, 6): "x"}},
        ),
        (
            "try_changed_models --production-dir p --proposed starmill.plans.catalog:MODELS",
            {"production_dir": "p", "proposed": MODELS},
        ),
    ],
)
def test_options_are_parsed_as_job_parameter_types(words, options):
    parsed = vars(build_parser().parse_args([*words.split(), "--source-dir", "raw"]))
    assert parsed.pop("job").__name__ == words.split()[0]
    assert parsed == {"source_dir": "raw", "output": None, "show": 50, **options}


def test_output_option_writes_result_to_parquet(spark, tmp_path):
    raw_dir = samples.write_sources(tmp_path, **samples.make_clean_tables())
    output_dir = f"{tmp_path}/out"
    query_args = [
        "--metrics",
        "revenue",
        "--dimensions",
        "customer__region",
        "--where",
        "{}",
    ]
    assert (
        main(
            [
                "metrics_by_dimensions",
                "--source-dir",
                raw_dir,
                *query_args,
                "--output",
                output_dir,
            ]
        )
        == 0
    )
    assert collect_rows(spark.read.parquet(output_dir)) == [("EUROPE", 1_200_000)]


def test_every_suite_is_registered_as_data_quality_job():
    assert {job for name, job in find_jobs().items() if name.endswith("_tests")} < set(
        DATA_QUALITY_JOBS
    )


@pytest.mark.parametrize(
    "job",
    [
        ["staging_tests"],
        ["frozen_orders_tests"],
        ["quality_gate", "--raise-on-failure"],
    ],
)
def test_data_quality_errors_return_nonzero_exit_code(
    spark, awkward_dir, empty_dir, job
):
    assert main([*job, "--source-dir", awkward_dir]) == 1
    assert main([*job, "--source-dir", empty_dir]) == 0
