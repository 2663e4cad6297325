"""Tests for the corpus pipeline, per stage and end to end."""

from __future__ import annotations

import pytest

import corpus_pipeline
from starmill.llm import inputs, jobs
from starmill.llm.byte_pairs import decode
from starmill.session import create_local_df, materialize
from tests.comparing import collect_rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, replace_words, generate_prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_transforms_previous_stage_output(spark):
    multiline = generate_prose("lines", 120, per_line=20)
    single_line = generate_prose("single", 300)
    texts = {
        **{doc_id: generate_prose(doc_id, 100) for doc_id in range(30)},
        30: "too short",
        # Deliberately corrupted prose.
        31: generate_prose(31, 80).replace(" ", "$$$ "),
        32: multiline,
        33: multiline,
        34: f"{multiline}\n{generate_prose(34, 60)}",
        35: single_line,
        36: replace_words(single_line, 2, 0),
    }
    rows = [(n, text, "en", "ab"[n % 2], len(text)) for n, text in texts.items()]
    docs = create_local_df(spark, rows, SCHEMA)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = materialize(stage(spark, docs, ""))
        assert (
            result.dtypes == docs.dtypes
            and result.where("n_chars != length(text)").isEmpty()
        )
        docs = result
        stage_outputs.append(collect_rows(docs.select("doc_id", "text")))
    filtered, trimmed, deduplicated, mixed = stage_outputs
    assert texts.keys() - dict(filtered).keys() == {30, 31}
    assert set(trimmed) ^ set(filtered) == {
        (33, multiline),
        (34, texts[34]),
        (34, generate_prose(34, 60)),
    }
    assert set(trimmed) - set(deduplicated) == {(36, texts[36])}
    word_counts = [
        sum(len(text.split()) for _, text in rows) for rows in (deduplicated, mixed)
    ]
    assert set(mixed) <= set(deduplicated) and word_counts[1] == pytest.approx(
        1.5 * word_counts[0], abs=150
    )

    encoded = corpus_pipeline.encode_tokens(spark, docs, "")
    decoded = decode(encoded, inputs.load_production_ranks()).selectExpr(
        "doc_id", "string(decoded)"
    )
    assert collect_rows(decoded) == mixed


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, name, stage):
    rows = [
        (doc_id, text, None, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (None, generate_prose(1, 30_000), "en", "a", 0),
        *[(9, generate_prose(2, 50), "en", "b", 0)] * 2,
    ]
    docs = corpus.with_clashing_columns(create_local_df(spark, rows, SCHEMA))
    expected_counts = {"quality_rules": 3, "near_dedup": 8, "source_mix": 11}
    assert stage(spark, docs, "").toArrow().num_rows == expected_counts.get(
        name, len(rows)
    )
    assert stage(spark, docs.limit(0), "").isEmpty()


def test_pipeline_encodes_only_documents_passing_quality_rules(spark, source_dir):
    encoded = corpus_pipeline.run(spark, source_dir)
    valid_docs = jobs.rule_quality(spark, source_dir).where("kept")
    assert encoded.join(valid_docs, "doc_id", "left_anti").isEmpty()
    assert (
        encoded.where("n_tokens > 0").count()
        == encoded.count()
        > valid_docs.count() / 2
    )
