"""Test the k-nearest-neighbour classifier on held-out documents and against a reference vote."""

from __future__ import annotations

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from starmill.llm import inputs, jobs
from starmill.llm.neighbour_votes import fit_examples, score_by_neighbours, term_weights
from starmill.session import create_local_df
from tests.comparing import collect_rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose


def generate_corrupted_prose(seed: int, n_words: int = 60) -> str:
    """Generate low-quality prose by uppercasing it and adding exclamation marks."""
    return generate_prose(seed, n_words).upper().replace(" ", "!! ")


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id long, label int")


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (n, generate_prose(n, 60) if n % 4 else generate_corrupted_prose(n))
        for n in range(80)
    ]
    labels_df = make_labels_df(spark, [(n, int(n % 4 > 0)) for n in range(80)])
    return fit_examples(
        documents(spark, rows), labels_df, max_examples=50, dimensions=8
    )


def test_classifies_held_out_documents_accurately(spark, source_dir):
    data_dir = str(Path(source_dir).with_name("sf0.01"))
    true_labels = dict(corpus.read_rows(data_dir, "labels", "doc_id", "quality"))
    rows = collect_rows(jobs.classifier_quality(spark, data_dir))
    assert [row[:1] for row in rows] == sorted(
        corpus.read_rows(data_dir, "documents", "doc_id")
    )
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
    for label in (0, 1):
        predictions = [
            predicted
            for doc_id, held_out, _, predicted in rows
            if held_out and true_labels.get(doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_held_out_labels_do_not_affect_scores(spark, source_dir, tmp_path):
    flipped_quality = expr("IF(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    labels_df = inputs.read_table(spark, source_dir, "labels").withColumn(
        "quality", flipped_quality
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    inputs.read_table(spark, source_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    before, after = (
        [
            score
            for _, _, score, _ in collect_rows(jobs.classifier_quality(spark, data_dir))
        ]
        for data_dir in (source_dir, str(tmp_path))
    )
    assert after == pytest.approx(before, abs=1e-4)


def test_scores_match_weighted_vote_of_exact_nearest_neighbours(spark, examples):
    texts = [
        f"{generate_prose(n, 60 - n)} {generate_corrupted_prose(n, n)}"
        for n in range(1, 60, 4)
    ]
    expected = []
    for vector in term_weights(pa.array(texts)) @ examples.projection:
        similarities = examples.vectors @ vector / np.linalg.norm(vector)
        nearest = np.argsort(-similarities)[:20]
        weights = np.exp(similarities[nearest] / 0.5)
        expected.append(np.average(examples.labels[nearest], weights=weights))
    scores_df = score_by_neighbours(
        documents(spark, enumerate(texts)), examples, 20, 0.5
    )
    assert len(examples.labels) == 50
    assert [score for _, score in collect_rows(scores_df)] == pytest.approx(
        expected, abs=1e-4
    )


def test_scores_edge_case_rows_and_does_not_truncate_long_texts(spark, examples):
    long_text = f"{generate_prose(0, 500)} {generate_corrupted_prose(0, 80_000)}"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_prose(1, 50)),
        (9, long_text),
        (9, long_text),
    ]
    docs = corpus.with_clashing_columns(documents(spark, rows))
    scores = [score for _, score in collect_rows(score_by_neighbours(docs, examples))]
    assert len(scores) == len(rows) and all(0 <= score <= 1 for score in scores)
    assert scores[1:4] == [(examples.labels.sum() + 1) / 52] * 3
    assert scores[0] > 0.9 and max(scores[-2:]) < 0.1


def test_trains_only_on_valid_labelled_documents(spark):
    docs = documents(
        spark, [(1, "a b"), (1, "a b"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    )
    labels_df = make_labels_df(
        spark, [(1, 0), (1, 1), (2, 1), (3, None), (4, 7), (None, 1), (8, 1)]
    )
    assert fit_examples(docs, labels_df).labels.tolist() == [0.5]


def test_score_defaults_to_half_without_training_examples(spark):
    empty_examples = fit_examples(documents(spark, []), make_labels_df(spark, []))
    assert collect_rows(
        score_by_neighbours(documents(spark, [(1, "a")]), empty_examples)
    ) == [(1, 0.5)]
    assert score_by_neighbours(documents(spark, []), empty_examples).isEmpty()
