"""Test paragraph and passage deduplication against a brute-force reference."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from starmill.llm import jobs
from starmill.llm.repeated_passages import remove_word_spans, remove_repeated_passages
from tests.comparing import sort_rows, collect_rows
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_prose,
    sliding_windows,
    words_of,
)


def brute_force_deduplicate(rows: list[tuple]) -> list[tuple]:
    """Return each document's ID, remaining words and removed word count after deduplication."""
    removed_by_doc = {doc_id: set() for doc_id, _ in rows}
    first_doc_ids = {}
    paragraphs = []
    shingle_sets = []
    for doc_id, text in sorted(rows):
        for start, passage in enumerate(
            sliding_windows(words_of(corpus.lowercase_ascii(text)), 50)
        ):
            if first_doc_ids.setdefault(passage, doc_id) < doc_id:
                removed_by_doc[doc_id].update(range(start, start + 50))
        start = 0
        for line in (text or "").split("\n"):
            if (n_words := len(words_of(line))) >= 25:
                paragraphs.append((doc_id, range(start, start + n_words)))
                shingle_sets.append(corpus.shingle_set(line))
            start += n_words
        if 0 < start < 50:
            paragraphs.append((doc_id, range(start)))
            shingle_sets.append(corpus.shingle_set(text))
    components = corpus.find_connected_components(
        len(shingle_sets), corpus.find_similar_pairs(shingle_sets, 80)
    )
    for (doc_id, span), component in zip(paragraphs, components):
        if paragraphs[min(component)][0] < doc_id:
            removed_by_doc[doc_id].update(span)
    return sort_rows(
        (
            doc_id,
            [word for i, word in enumerate(words_of(text)) if i not in removed],
            len(removed),
        )
        for doc_id, text in rows
        for removed in [removed_by_doc[doc_id]]
    )


def collect_words(df) -> list[tuple]:
    return [
        (doc_id, words_of(text), n_removed)
        for doc_id, text, n_removed in collect_rows(df)
    ]


def embed_passage(passage: str, seed: int) -> str:
    return f"{generate_prose(('before', seed), 70 + seed)} own{seed} {passage} own{seed} {generate_prose(seed, 90)}"


def test_removes_later_duplicates_at_any_position(spark):
    paragraph = generate_prose("paragraph", 120)
    long_text = generate_prose("long", 30_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            f"{generate_prose(n, 30)}\n{replace_words(paragraph, n % 5, n)}\n\nshort line"
            for n in range(60)
        ),
        *(
            embed_passage(generate_prose("just too short", 49), seed)
            for seed in range(100, 103)
        ),
        *(
            embed_passage(generate_prose("just enough", 50), seed)
            for seed in range(103, 110)
        ),
        *(
            embed_passage(generate_prose("rewrapped", 80, per_line), 110 + per_line)
            for per_line in (7, 11, 30)
        ),
        f"{generate_prose('inside', 60)}\n{generate_prose('inside', 60)}",
        long_text,
        embed_passage(long_text[-2000:].upper(), 200),
    ]
    rows = [(n * 37 % 101, text) for n, text in enumerate(texts)]
    assert collect_words(
        remove_repeated_passages(documents(spark, rows))
    ) == brute_force_deduplicate(rows)


def test_duplicate_short_texts_become_empty(spark):
    texts = [
        "Word",
        generate_prose(1, 12),
        generate_prose(2, 37, per_line=10),
        generate_prose(3, 49, per_line=30),
    ]
    duplicates = [*texts, f"{texts[2]} more", f"other {texts[3].split(' ', 1)[1]}"]
    cleaned = remove_repeated_passages(documents(spark, enumerate(texts + duplicates)))
    assert [text for _, text, _ in collect_rows(cleaned)] == texts + [""] * len(
        duplicates
    )


def test_passage_dedup_matches_brute_force_on_corpus(spark, source_dir):
    rows = corpus.read_rows(source_dir, "documents", "doc_id", "text")
    cleaned = jobs.passage_dedup(spark, source_dir)
    assert collect_words(cleaned) == brute_force_deduplicate(rows)
    assert set(
        collect_rows(cleaned.where("n_removed_words = 0").select("doc_id", "text"))
    ) < set(rows)


@pytest.mark.parametrize(
    ("spans", "text"),
    [
        ([(0, 1)], "b\nc d\n\ne é "),
        ([(1, 1)], " a\nc d\n\ne é "),
        ([(2, 2), (3, 1)], " a b\n\ne é "),
        ([(2, 1), (5, 1)], " a b\nd\n\ne"),
        ([(0, 4), (3, 3)], ""),
    ],
)
def test_span_removal_preserves_surrounding_whitespace(spans, text):
    assert (
        remove_word_spans(pa.array([" a b\nc d\n\ne é "]), *np.array(spans).T)[
            0
        ].decode()
        == text
    )


def test_null_ids_sort_last_and_rows_with_same_id_count_as_one_document(spark):
    text = generate_prose(0, 60)
    rows = [(None, text), (4, text), (4, text), *[(9, f"own\n{text}")] * 2, (10, None)]
    docs = corpus.with_clashing_columns(documents(spark, rows)).withColumn(
        "n_chars", lit(-1)
    )
    cleaned = remove_repeated_passages(docs)
    assert cleaned.columns == [*docs.columns, "n_removed_words"]
    assert collect_rows(
        cleaned.select("doc_id", "text", "n_chars", "n_removed_words")
    ) == [
        (None, "", 0, 60),
        *[(4, text, -1, 0)] * 2,
        *[(9, "own", 3, 60)] * 2,
        (10, None, -1, 0),
    ]


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
