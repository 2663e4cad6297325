"""Job entry points that run each operator on a source table with its production settings.

The source directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id,
quality, toxic), `pages` (page_id, url, html) and `embeddings` (vec_id, embedding, label).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, sha2

from starmill.llm.byte_pairs import round_trip
from starmill.llm.cross_entropy import score_cross_entropy
from starmill.llm.frames import stored
from starmill.llm.inputs import load_production_ranks, read_table
from starmill.llm.main_text import extract_main_text
from starmill.llm.mixing import MixConfig, mix_report
from starmill.llm.near_duplicates import find_near_duplicates
from starmill.llm.neighbour_votes import fit_examples, score_by_neighbours
from starmill.llm.quality_rules import grade_by_rules
from starmill.llm.repeated_lines import remove_repeated_lines
from starmill.llm.repeated_passages import remove_repeated_passages
from starmill.llm.similar_vectors import find_similar_vectors
from starmill.operators.joins import broadcast_if_small

TRAINING_MIX = MixConfig(weights=(5, 2, 1), budget=1.5, max_epochs=2)

# The classifier holds out 1 in FOLDS documents and predicts label 1 at or above MIN_QUALITY_SCORE.
FOLDS = 5
MIN_QUALITY_SCORE = 0.3

# Broadcast labels up to this Parquet size; above it, the join shuffles the documents.
MAX_BROADCAST_LABEL_BYTES = 16 << 20


def rule_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each document's quality signals and whether it passes the weighted rules."""
    return grade_by_rules(read_table(spark, source_dir, "documents"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    texts = extract_main_text(read_table(spark, source_dir, "pages"))
    return texts.select("page_id", "url", "text", "n_chars")


def token_digests(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    documents = read_table(spark, source_dir, "documents")
    return round_trip(documents, load_production_ranks(tokenizer_dir)).select(
        "doc_id",
        expr("length(packed_ids) DIV 4 AS n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix."""
    return mix_report(read_table(spark, source_dir, "documents"), TRAINING_MIX)


def near_duplicates(
    spark: SparkSession, source_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Cluster near-duplicate documents and flag the one to keep in each cluster."""
    return find_near_duplicates(read_table(spark, source_dir, "documents"), threshold)


def line_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate lines and runs of lines across the corpus, keeping the first occurrence."""
    cleaned = remove_repeated_lines(read_table(spark, source_dir, "documents"))
    return cleaned.select("doc_id", "text", "n_removed_lines")


def passage_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove paragraphs and long passages that already appear in an earlier document."""
    cleaned = remove_repeated_passages(read_table(spark, source_dir, "documents"))
    return cleaned.select("doc_id", "text", "n_removed_words")


def vector_duplicates(
    spark: SparkSession, source_dir: str, threshold: float = 0.98
) -> DataFrame:
    """Return each embedding's match count, near-duplicate cluster and keep flag."""
    return find_similar_vectors(read_table(spark, source_dir, "embeddings"), threshold)


def classifier_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score document quality with a nearest-neighbour classifier.

    Labels of `held_out` documents are excluded from training so they can be used for evaluation.
    """
    documents = read_table(spark, source_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(0)
    labels = read_table(spark, source_dir, "labels").where(~held_out)
    examples = fit_examples(
        documents, labels.select("doc_id", col("quality").alias("label"))
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    scores = score_by_neighbours(documents, examples)
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def target_likeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score cross-entropy difference, with high-quality, non-toxic documents as the target."""
    documents = read_table(spark, source_dir, "documents")
    target_labels = read_table(spark, source_dir, "labels").where(
        "quality = 1 AND toxic = 0"
    )
    target_labels = broadcast_if_small(
        target_labels.select("doc_id"), MAX_BROADCAST_LABEL_BYTES
    )
    target = documents.join(target_labels, "doc_id", "left_semi").select("text")
    return score_cross_entropy(documents, stored(target))
