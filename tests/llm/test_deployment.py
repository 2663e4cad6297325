"""Test corpus jobs via the CLI, after executor loss, and on executors without the library."""

from __future__ import annotations

import subprocess
import sys

from pyspark import cloudpickle

from starmill.cli import main
from starmill.llm import frames, jobs
from starmill.llm.main_text import main_text
from starmill.session import materialize
from tests.comparing import collect_rows


def test_job_runs_from_cli(spark, source_dir, tmp_path):
    output = str(tmp_path / "out")
    assert (
        main(["page_texts", "--source-dir", source_dir, "--output", output], [jobs])
        == 0
    )
    assert collect_rows(spark.read.parquet(output)) == collect_rows(
        jobs.page_texts(spark, source_dir)
    )


def test_task_code_runs_without_library_installed():
    script = """import pickle, sys
sys.modules["starmill"] = None
print(pickle.load(sys.stdin.buffer)("<p>a &amp; b"))"""
    pickled_task = cloudpickle.dumps(main_text)
    assert (
        subprocess.check_output([sys.executable, "-c", script], input=pickled_task)
        == b"a & b\n"
    )


def test_job_tolerates_shuffle_file_loss_between_steps(spark, source_dir, monkeypatch):
    def materialize_and_simulate_executor_loss(df):
        result_df = materialize(df)
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        return result_df

    expected = collect_rows(jobs.near_duplicates(spark, source_dir))
    monkeypatch.setattr(frames, "materialize", materialize_and_simulate_executor_loss)
    assert collect_rows(jobs.near_duplicates(spark, source_dir)) == expected
