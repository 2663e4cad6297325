"""Test byte-pair encoding against tiktoken and verify the encode/decode round trip."""

from __future__ import annotations

import hashlib
import struct
import sys

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from starmill.llm import inputs, jobs
from starmill.llm.byte_pairs import SPLIT_PATTERN, BpeCodec, decode, encode, round_trip
from starmill.llm.merge_trees import BpeMerger
from tests.comparing import sort_rows, collect_rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose

RANKS = inputs.load_production_ranks()


def make_reference_encoding(pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=RANKS, special_tokens={}
    )


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


UNSPLIT = make_reference_encoding("(?s).+")
MERGER = BpeMerger(RANKS)


@given(
    st.lists(
        st.text() | st.text("aeth =") | st.text("aeth =", min_size=120), max_size=8
    )
)
@settings(deadline=None, max_examples=300)
def test_merges_lowest_rank_and_leftmost_pair_first(pieces):
    merged = MERGER.merge(pa.array(pieces, pa.string()))
    assert merged.to_pylist() == [UNSPLIT.encode_ordinary(piece) for piece in pieces]


def test_unicode_letter_and_digit_classification_matches_tiktoken():
    characters = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    # An apostrophe that follows a symbol is grouped with the symbol instead of with the "s".
    texts = [f"{character}'s" for character in characters]
    encoding = make_reference_encoding()
    actual = pa.concat_arrays(
        list(BpeCodec(RANKS).encode(iter([pa.array(texts)])))
    ).to_pylist()
    assert not [
        text
        for text, ids in zip(texts, actual)
        if ids != encoding.encode_ordinary(text)
    ]


def test_edge_case_and_long_texts_match_tiktoken_and_round_trip(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "I'll say it's 12345 o'clock  \n\n  <|endoftext|>   x   y　 z é  ",
        "漢字かな交じり文 русский текст ١٢٣ " * 3,
        "\U000323b0's x\ua7ce'll 1\U00011de02",
        "a" * 20_000 + " " * 5_000 + generate_prose(1, 3_000).replace(" ", ""),
        generate_prose(2, 50_000, per_line=7),
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "One")]
    docs = corpus.with_clashing_columns(documents(spark, rows)).withColumn(
        "token_ids", lit(0)
    )
    decoded_df = decode(encode(docs, RANKS), RANKS).select(
        "doc_id", "token_ids", "decoded"
    )
    normalized_rows = [(doc_id, text or "") for doc_id, text in rows]
    encoding = make_reference_encoding()
    expected = [
        (doc_id, encoding.encode_ordinary(text), text.encode())
        for doc_id, text in normalized_rows
    ]
    assert collect_rows(decoded_df) == sort_rows(expected)
    round_trip_df = round_trip(docs, RANKS).select("doc_id", "packed_ids", "decoded")
    assert collect_rows(round_trip_df) == sort_rows(
        (doc_id, pack_token_ids(ids), text) for doc_id, ids, text in expected
    )


def test_token_digests_job_matches_reference(spark, source_dir):
    expected, encoding = [], make_reference_encoding()
    for doc_id, text in corpus.read_rows(source_dir, "documents", "doc_id", "text"):
        ids = encoding.encode_ordinary(text)
        digests = map(hashlib.sha256, (pack_token_ids(ids), text.encode()))
        expected.append((doc_id, len(ids), *(digest.hexdigest() for digest in digests)))
    assert collect_rows(jobs.token_digests(spark, source_dir)) == sort_rows(expected)


@pytest.mark.parametrize("unknown", ["-1", "50256", "NULL"])
def test_decode_raises_on_unknown_token_id(spark, unknown):
    with pytest.raises(PythonException, match="not in the table"):
        decode(spark.sql(f"SELECT array(5, {unknown}) AS token_ids"), RANKS).collect()


def test_decode_handles_null_and_empty_input(spark):
    null_df = spark.sql("SELECT CAST(NULL AS array<int>) AS token_ids")
    assert collect_rows(decode(null_df, RANKS)) == [(None, b"")]
    assert decode(encode(documents(spark, []), RANKS), RANKS).isEmpty()
