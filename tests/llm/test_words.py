"""Test word and shingle hashing against plain-text references."""

from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starmill.llm.arrays import bounded
from starmill.llm.words import shingle_sets, split_words
from tests.llm.corpus import EDGE_CASE_TEXTS, lowercase_ascii, shingle_set, words_of

TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_TEXTS) | st.text("aAbÄ\0 \n\t", max_size=60), max_size=6
)


@given(TEXTS)
@settings(deadline=None)
def test_hashes_match_iff_lowercased_words_match(texts):
    actual = split_words(pa.array(["sliced off", *texts], pa.string())[1:]).hashes
    expected = [words_of(lowercase_ascii(text)) for text in texts]
    assert actual.lengths.tolist() == [len(words) for words in expected]
    words = sum(expected, [])
    hashes = actual.values.tolist()
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


@given(TEXTS)
@settings(deadline=None)
def test_hashing_preserves_shingle_set_overlap(texts):
    actual = shingle_sets(split_words(pa.array(texts, pa.string())).hashes, 5)
    hashed = [set(values) for values in actual]
    plain = [shingle_set(text) for text in texts]
    assert actual.lengths.tolist() == [len(shingles) for shingles in plain]
    overlaps = [[len(a & b) for a in sets for b in sets] for sets in (hashed, plain)]
    assert overlaps[0] == overlaps[1]


def test_batches_are_split_by_size_at_row_boundaries():
    texts = ["aaaa", None, "b" * 50, "cc", "", "dddddd", "ee"]
    batches = bounded([pa.record_batch({"text": texts})], max_bytes=8)
    actual = [batch["text"].to_pylist() for batch in batches]
    assert actual == [["aaaa", None, "b" * 50], ["cc"], ["", "dddddd", "ee"]]
