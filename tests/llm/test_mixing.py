"""Test histogram-based source mixing against reference budget allocation and sort-based sampling."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from starmill.llm import inputs, jobs
from starmill.llm.mixing import MixConfig, mix_report, mix_sources
from starmill.session import create_local_df
from tests.comparing import sort_rows, collect_rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, words_of

SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    """Create a skewed corpus in which one source has more documents than histogram buckets."""
    rng = random.Random(0)
    sources = ["hot"] * 20_000 + ["Z", "a", "é", "😀", "￮", None] * 90
    rows = [(n, "w " * rng.randrange(40), source) for n, source in enumerate(sources)]
    rows += [(None, text, "odd") for text in EDGE_CASE_TEXTS]
    rows += [
        (-1, "", "wordless"),
        (-2, "w " * 100_000, "long"),
        *[(-3, "twice", "a")] * 2,
    ]
    return create_local_df(spark, rows, SCHEMA).repartition(3)


def reference_budget_allocation(sizes: dict, weights: dict, config: MixConfig) -> dict:
    limits, capped = {
        name: config.max_epochs * size for name, size in sizes.items()
    }, set()
    while True:
        remaining = config.budget * sum(sizes.values()) - sum(
            limits[name] for name in capped
        )
        total_weight = sum(weights.get(name, 0) for name in sizes.keys() - capped) or 1
        shares = {
            name: remaining * weights.get(name, 0) / total_weight
            for name in sizes.keys() - capped
        }
        if not (
            over_limit := {
                name for name, share in shares.items() if share > limits[name]
            }
        ):
            return limits | shares
        capped |= over_limit


def reference_mix(docs, config: MixConfig) -> list[tuple]:
    rows = collect_rows(docs.select("*", config.draw()))
    word_counts = defaultdict(Counter)
    for _, text, source, sample_key in rows:
        word_counts[source][sample_key] += len(words_of(text))
    sizes, weights = {
        name: counts.total() for name, counts in word_counts.items()
    }, config.weights
    if not isinstance(weights, dict):
        names = sorted(sizes, key=lambda name: (name is None, name))
        weights = {
            name: weights[index % len(weights)] for index, name in enumerate(names)
        }
    targets = reference_budget_allocation(sizes, weights, config)
    copies = {}
    for source, counts in word_counts.items():
        epochs, remaining = divmod(int(targets[source] + 0.5), sizes[source] or 1)
        for sample_key, size in sorted(counts.items()):
            copies[source, sample_key] = epochs + (2 * remaining > size)
            remaining -= size
    return [
        (
            doc_id,
            size,
            sizes[source],
            targets[source],
            size * copies[source, sample_key],
        )
        for doc_id, text, source, sample_key in rows
        for size in [len(words_of(text))]
    ]


def assert_report_matches(report_df, expected: list[tuple]) -> None:
    actual = collect_rows(
        report_df.select("doc_id", "size", "source_size", "target", "taken")
    )
    assert actual == [pytest.approx(row, abs=1e-6) for row in sort_rows(expected)]


@pytest.mark.parametrize(
    "recipe",
    [
        jobs.TRAINING_MIX,
        MixConfig({"hot": 30, None: 1, "é": 0.5}, budget=0.1, seed=7),
        MixConfig((1,), budget=9, max_epochs=3),
    ],
)
def test_thresholds_match_sort_based_reference(docs, recipe):
    report_df = mix_report(corpus.with_clashing_columns(docs), recipe)
    assert_report_matches(report_df, reference_mix(docs, recipe))


def test_source_mix_job_applies_training_weights(spark, source_dir):
    docs = inputs.read_table(spark, source_dir, "documents").select(
        "doc_id", "text", "source"
    )
    assert_report_matches(
        jobs.source_mix(spark, source_dir), reference_mix(docs, jobs.TRAINING_MIX)
    )


def test_mix_matches_report_and_is_superset_of_smaller_mix(docs):
    wide_df = corpus.with_clashing_columns(docs)
    small_df, large_df = (
        mix_sources(wide_df, MixConfig((5, 2, 1), budget, 2)) for budget in (0.4, 1.5)
    )
    assert large_df.columns == wide_df.columns
    small_counts, large_counts = (
        Counter(collect_rows(df.select("doc_id"))) for df in (small_df, large_df)
    )
    report_df = (
        mix_report(docs, jobs.TRAINING_MIX)
        .where("copies > 0")
        .groupBy("doc_id")
        .sum("copies")
    )
    assert (
        small_counts
        < large_counts
        == {(doc_id,): copies for doc_id, copies in collect_rows(report_df)}
    )


def test_empty_input_returns_empty_result(spark):
    assert mix_report(create_local_df(spark, [], SCHEMA), jobs.TRAINING_MIX).isEmpty()
