"""Test winnowing-based line deduplication against a brute-force reference."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import lit

from starmill.llm import jobs
from starmill.llm.frames import WHITE_SPACE
from starmill.llm.repeated_lines import remove_repeated_lines
from tests.comparing import collect_rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose, sliding_windows


def reference_deduplicate_lines(rows: list[tuple], min_run: int) -> list[tuple]:
    seen, cleaned = set(), []
    for doc_id, text in sorted(rows):
        lines, removed_indices = (text or "").split("\n"), set()
        non_blank_indices = [
            i for i, line in enumerate(lines) if line.strip(WHITE_SPACE)
        ]
        for window in sliding_windows(non_blank_indices, min_run):
            run = tuple(lines[i].strip(WHITE_SPACE) for i in window)
            removed_indices.update(window if run in seen else ())
            seen.add(run)
        cleaned_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        cleaned.append((doc_id, text and cleaned_text, len(removed_indices)))
    return cleaned


@pytest.mark.parametrize("min_run", [1, 3, 5])
def test_removes_only_later_occurrences_of_line_runs(spark, min_run):
    rng = random.Random(min_run)
    lines = ["a", "b", " b\r", "B", "c", "d é", "", " "]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(25))) for _ in range(150)]
    long_text = generate_prose("long", 60_000, per_line=2)
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *texts, "x\n" * 9, long_text, f"new\n{long_text}\nend"],
            start=-3,
        )
    )
    cleaned = remove_repeated_lines(documents(spark, rows), min_run)
    assert collect_rows(cleaned) == reference_deduplicate_lines(rows, min_run)


def test_line_dedup_matches_reference_on_corpus(spark, source_dir):
    rows = corpus.read_rows(source_dir, "documents", "doc_id", "text")
    assert collect_rows(
        jobs.line_dedup(spark, source_dir)
    ) == reference_deduplicate_lines(rows, 1)


def test_removes_one_and_two_line_duplicates(spark):
    one_line = generate_prose("one", 200)
    two_lines = generate_prose("two", 60, per_line=30)
    texts = [
        one_line,
        one_line,
        two_lines,
        two_lines,
        f"own\n{one_line}\nShare",
        "other\n\nShare",
    ]
    assert collect_rows(remove_repeated_lines(documents(spark, enumerate(texts)))) == [
        (0, one_line, 0),
        (1, "", 1),
        (2, two_lines, 0),
        (3, "", 2),
        (4, "own\nShare", 1),
        (5, "other\n", 1),
    ]


def test_null_ids_sort_last_and_duplicate_rows_count_as_one_document(spark):
    rows = [(None, "a\nb\nc"), (4, "a\nb\nc\nd"), (4, "a\nb\nc\nd"), (9, "b\nc\nd\ne")]
    docs = corpus.with_clashing_columns(documents(spark, rows)).withColumn(
        "n_chars", lit(7)
    )
    cleaned = remove_repeated_lines(docs)
    assert cleaned.columns == [*docs.columns, "n_removed_lines"]
    assert collect_rows(cleaned.select("doc_id", "text", "n_chars", "cuts")) == [
        (None, "", 0, "extra"),
        *[(4, "a\nb\nc\nd", 7, "extra")] * 2,
        (9, "e", 1, "extra"),
    ]


def test_shared_run_is_kept_once_across_texts_with_same_id(spark):
    cleaned = remove_repeated_lines(
        documents(spark, [(1, "a\nb\nc\nx"), (1, "a\nb\nc\ny")])
    )
    assert collect_rows(cleaned.select("n_removed_lines")) == [(0,), (3,)]


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_lines(documents(spark, [])).isEmpty()
