"""Corpus pipeline from raw documents to token IDs: filter, deduplicate, mix and encode.

Each stage consumes the previous stage's output. Results are checkpointed as Parquet in the shared
scratch directory, so losing an executor requires recomputing at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from starmill.llm.byte_pairs import encode
from starmill.llm.frames import WORD, stored
from starmill.llm.inputs import load_production_ranks, read_table
from starmill.llm.jobs import TRAINING_MIX
from starmill.llm.mixing import mix_sources
from starmill.llm.near_duplicates import drop_near_duplicates
from starmill.llm.quality_rules import filter_by_rules
from starmill.llm.repeated_lines import remove_repeated_lines

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return filter_by_rules(docs.select(*DOCUMENT_COLUMNS))


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line sequences, keeping the first. Drop documents this leaves without words."""
    deduped_df = remove_repeated_lines(docs.select(*DOCUMENT_COLUMNS))
    should_keep = (col("n_removed_lines") == 0) | col("text").rlike(WORD)
    return deduped_df.where(should_keep).select(*DOCUMENT_COLUMNS)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster and deduplicate identical rows."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the training mix. Copies keep their `doc_id`."""
    return mix_sources(docs.select(*DOCUMENT_COLUMNS), TRAINING_MIX)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its `token_ids` and token count. Null text has no tokens."""
    encoded_df = encode(docs.select(*DOCUMENT_COLUMNS), load_production_ranks())
    n_tokens = size("token_ids").cast("long").alias("n_tokens")
    return encoded_df.select("doc_id", "lang", "source", "token_ids", n_tokens)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", delete_repeated_lines),
    ("near_dedup", keep_one_per_group),
    ("source_mix", mix_to_weights),
    ("byte_pair_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Every stage drops input columns outside `DOCUMENT_COLUMNS` and returns an empty result for
    empty input. Each stage's operator defines how nulls, ties and duplicate rows are handled.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
