"""Test quality signals against a Python reference and the vote model against ground truth."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from starmill.llm import inputs, jobs
from starmill.llm.quality_rules import (
    RULES,
    Rule,
    filter_by_rules,
    fit_votes,
    grade_by_rules,
)
from tests.comparing import sort_rows, collect_rows
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    sliding_windows,
    words_of,
)

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def reference_base_signals(doc_id: int | None, text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    counts = Counter(ngrams := sliding_windows(words, 5))
    repeated = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    )


def test_signals_match_reference_on_edge_case_long_and_boundary_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *("a " * count for count in (4, 5, 6)),
        *(f"v w x y z {generate_prose(1, count)} v w x y z" for count in (39, 40)),
        *(generate_prose(2, count) for count in (9, 10)),
        "same\n \nsame\nsame \n \nSame\n<#> 5% & $|*",
        generate_prose(3, 60_000, per_line=2) + "\n" + generate_prose(3, 500),
    ]
    rows = [*enumerate(texts), (None, texts[-2]), (1, ""), (1, generate_prose(4, 30))]
    graded = grade_by_rules(corpus.with_clashing_columns(documents(spark, rows)))
    assert collect_rows(graded.select(BASE_COLUMNS)) == sort_rows(
        reference_base_signals(*row) for row in rows
    )
    assert graded.where("kept AND base_failed OR kept IS NULL").isEmpty()


def test_corpus_signals_match_reference_and_predictions_match_labels(spark, source_dir):
    graded = jobs.rule_quality(spark, source_dir)
    rows = corpus.read_rows(source_dir, "documents", "doc_id", "text")
    assert collect_rows(graded.select(BASE_COLUMNS)) == sort_rows(
        reference_base_signals(*row) for row in rows
    )
    labels = inputs.read_table(spark, source_dir, "labels")
    labeled = graded.where("NOT base_failed").join(labels, "doc_id")
    assert labeled.selectExpr("avg(int(int(kept) = quality))").first()[0] > 0.97


def test_accuracies_are_recovered_without_labels():
    rng = random.Random(0)
    accuracies = (0.95, 0.85, 0.7, 0.6, 0.3)
    pattern_counts = Counter()
    for _ in range(30_000):
        label = 1 if rng.random() < 0.75 else -1
        votes = (
            label if rng.random() < accuracy else -label for accuracy in accuracies
        )
        pattern_counts[tuple(vote * (rng.random() < 0.7) for vote in votes)] += 1
    model = fit_votes(pattern_counts, len(accuracies))
    assert model.accuracies == pytest.approx(
        [max(0.5, value) for value in accuracies], abs=0.02
    )
    assert model.good_share == pytest.approx(0.75, abs=0.02)


def test_noisy_rule_is_outvoted_and_corrupted_documents_are_removed(spark):
    clean = [(doc_id, generate_prose(doc_id, 60 + doc_id)) for doc_id in range(40)]
    # Deliberately corrupted prose.
    corrupted = [
        (50 + n, generate_prose(n, 60).replace(" ", noise))
        for n, noise in enumerate(["### ", " | "])
    ]
    rows = [*clean, clean[0], (None, generate_prose("no id", 50))]
    docs = corpus.with_clashing_columns(
        documents(spark, [*rows, *corrupted, (60, None)])
    )
    filtered = filter_by_rules(
        docs, (*RULES, Rule("superstition", bad="n_words % 2 = 0"))
    )
    assert filtered.schema.names == docs.schema.names
    assert collect_rows(filtered.select("doc_id", "text")) == sort_rows(rows)


def test_empty_input_returns_empty_result(spark):
    assert grade_by_rules(documents(spark, [])).isEmpty()
