"""Test cross-entropy difference scores against in-memory reference bigram models."""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from itertools import pairwise

import pytest

from starmill.llm import frames, jobs
from starmill.llm.cross_entropy import score_cross_entropy
from starmill.session import materialize
from tests.comparing import sort_rows, collect_rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose
from tests.watching import collect_shuffle_stages

PUNCTUATION = re.escape(string.punctuation)
EDGE, UNKNOWN = " edge", " unknown"


def tokenize_text(text: str | None) -> list[str]:
    return re.findall(
        rf"[{PUNCTUATION}]+|[^{PUNCTUATION} \t-\r]+", corpus.lowercase_ascii(text)
    )


class ReferenceBigramModel:
    def __init__(self, texts: list[str | None], vocabulary: set[str]):
        self.vocabulary = vocabulary | {EDGE, UNKNOWN}
        self.pairs = Counter(pair for text in texts for pair in self.bigrams(text))
        self.seen = Counter(token for _, token in self.pairs.elements())
        self.variety = Counter(previous for previous, _ in self.pairs)
        self.total = self.seen.total()

    def bigrams(self, text: str | None) -> list[tuple[str, str]]:
        tokens = [
            token if token in self.vocabulary else UNKNOWN
            for token in tokenize_text(text)
        ]
        return list(pairwise([EDGE, *tokens, EDGE])) if tokens else []

    def chance(self, previous: str, token: str) -> float:
        unigram_prob = (self.seen[token] + 1) / (self.total + len(self.vocabulary))
        if not self.seen[previous]:
            return unigram_prob
        discounted_count = max(self.pairs[previous, token] - 1, 0)
        return (discounted_count + self.variety[previous] * unigram_prob) / self.seen[
            previous
        ]

    def bits(self, text: str | None) -> float | None:
        losses = [-math.log2(self.chance(*pair)) for pair in self.bigrams(text)]
        return sum(losses) / len(losses) if losses else None


def assert_matches_reference_scores(
    scores_df, rows: list[tuple], target: list[str | None]
) -> None:
    counts = Counter(token for text in target for token in tokenize_text(text))
    vocabulary = {token for token, count in counts.items() if count > 1}
    models = ReferenceBigramModel(target, vocabulary), ReferenceBigramModel(
        [text for _, text in rows], vocabulary
    )
    for actual, (doc_id, text) in zip(
        collect_rows(scores_df), sort_rows(rows), strict=True
    ):
        entropies = [model.bits(text) for model in models]
        score = None if None in entropies else entropies[0] - entropies[1]
        assert actual == pytest.approx(
            (doc_id, len(models[0].bigrams(text)), *entropies, score)
        )


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceBigramModel(["a b a b c", "b b"], {"a", "b", "unused"})
    for previous in model.vocabulary:
        assert sum(
            model.chance(previous, token) for token in model.vocabulary
        ) == pytest.approx(1)


@pytest.mark.parametrize("max_broadcast_bigrams", [0, 30, 1_000_000])
def test_scores_match_reference_for_any_bigram_broadcast_limit(
    spark, max_broadcast_bigrams
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(n % 15, 20 * n) for n in range(20)),
        generate_prose("long", 40_000),
    ]
    rows = [*enumerate(texts), (None, "The, of...THE"), (9, texts[9])]
    target = [
        None,
        "",
        "only here only here",
        *(generate_prose(n % 4, 300) for n in range(7)),
    ]
    docs = corpus.with_clashing_columns(documents(spark, rows))
    scores_df = score_cross_entropy(
        docs,
        documents(spark, enumerate(target)),
        max_broadcast_bigrams=max_broadcast_bigrams,
    )
    assert_matches_reference_scores(scores_df, rows, target)


def test_vocabulary_includes_all_repeated_tokens_of_large_target(spark):
    target = [" ".join(f"w{n}" for n in range(60_000))] * 2
    rows = [(1, target[0]), (2, " ".join(f"w{n}" for n in range(0, 70_000, 7)))]
    scores_df = score_cross_entropy(
        documents(spark, rows), documents(spark, enumerate(target))
    )
    assert_matches_reference_scores(scores_df, rows, target)


@pytest.mark.parametrize(("tokens", "bigrams"), [(0, 1_000_000), (5, 0), (200, 2_000)])
def test_scores_match_reference_for_any_token_broadcast_limit(spark, tokens, bigrams):
    texts = [*EDGE_CASE_TEXTS, *(generate_prose(n % 15, 20 * n) for n in range(20))]
    rows = [*enumerate(texts), (None, "The, of...THE"), (9, texts[9])]
    target = [
        None,
        "",
        "only here only here",
        *(generate_prose(n % 4, 300) for n in range(7)),
    ]
    scores_df = score_cross_entropy(
        corpus.with_clashing_columns(documents(spark, rows)),
        documents(spark, enumerate(target)),
        max_broadcast_tokens=tokens,
        max_broadcast_bigrams=bigrams,
    )
    assert_matches_reference_scores(scores_df, rows, target)


def test_rare_bigrams_are_stored_compressed_and_shuffled_in_batches(spark, monkeypatch):
    session = spark.newSession()
    shuffle_row_counts = []
    files = []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def record_shuffle_rows(df):
        lookup_stages = [
            s
            for s in collect_shuffle_stages(df)
            if set(s.schema().fieldNames()) == {"row", "key"}
        ]
        shuffle_row_counts.append(
            sum(
                stage.getRuntimeStatistics().rowCount().get() for stage in lookup_stages
            )
        )

    def record_and_materialize(df):
        record_shuffle_rows(df)
        result_df = materialize(df)
        files.extend(result_df.inputFiles() if "others" in result_df.columns else [])
        return result_df

    monkeypatch.setattr(frames, "materialize", record_and_materialize)
    rows = [(n, generate_prose(n % 5, 400)) for n in range(10)]
    docs = documents(session, rows)
    codec = session.conf.get("spark.sql.parquet.compression.codec")
    scores_df = score_cross_entropy(docs, docs, max_broadcast_bigrams=0)
    record_shuffle_rows(scores_df)
    assert sum(shuffle_row_counts) == sum(row.n_tokens for row in scores_df.collect())
    assert max(shuffle_row_counts) < 0.6 * sum(shuffle_row_counts)
    assert files and all(name.endswith(".zstd.parquet") for name in files)
    assert session.conf.get("spark.sql.parquet.compression.codec") == codec
    assert_matches_reference_scores(scores_df, rows, [text for _, text in rows])


def test_corpus_is_scored_against_approved_documents(spark, source_dir):
    rows = corpus.read_rows(source_dir, "documents", "doc_id", "text")
    labels = corpus.read_rows(source_dir, "labels", "doc_id", "quality", "toxic")
    target = [text for doc_id, text in rows if (doc_id, 1, 0) in labels]
    assert_matches_reference_scores(
        jobs.target_likeness(spark, source_dir), rows, target
    )


def test_out_of_vocabulary_words_map_to_one_unknown_token(spark):
    docs = documents(spark, [(1, "a a"), (2, "a b"), (3, "a never")])
    actual = collect_rows(
        score_cross_entropy(docs, documents(spark, [(1, "a a a a a b a")]))
    )
    assert actual[0][-1] < actual[1][-1] and actual[1][1:] == actual[2][1:]


def test_handles_empty_inputs(spark):
    docs = documents(spark, [(1, "a b c")])
    empty_df = documents(spark, [])
    assert_matches_reference_scores(
        score_cross_entropy(docs, empty_df), [(1, "a b c")], []
    )
    assert score_cross_entropy(empty_df, empty_df).isEmpty()
