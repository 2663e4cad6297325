"""Score documents by cross-entropy difference.

Two bigram models of the same form share one vocabulary. One is trained on target text, the other on
the whole corpus. A document that the target model predicts better than the background model is
in-domain rather than just easy to predict. (Moore and Lewis, "Intelligent Selection of Language
Model Training Data", 2010.) With c for counts and f(v) for the number of distinct tokens after v:

    P(w)     = (c(w) + 1) / (total tokens + vocabulary size)
    P(w | v) = (max(c(v, w) - 1, 0) + f(v) * P(w)) / c(v),  or P(w) if c(v) = 0

The absolute discount of 1 means that a bigram gains nothing from its own single occurrence.

The vocabulary is a table of any size. The most frequent tokens (the head) are broadcast, and the
rest (the tail) are looked up with a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from starmill.llm.arrays import RaggedArray, bounded, lengths_to_offsets
from starmill.llm.frames import stored
from starmill.llm.words import PUNCTUATION_BYTE_CLASSES, split_words
from starmill.operators.joins import union_all
from starmill.session import create_local_df

MODELS = ("target", "background")

# Token ids: the text boundary, out-of-vocabulary tokens, and the first vocabulary entry.
EDGE, UNKNOWN, FIRST_WORD = range(3)

# Number of tokens a task buffers before emitting partial counts.
_TOKEN_BATCH_SIZE = 8_000_000

# Number of steps for the rare bigram join. Each step releases its shuffle files.
_JOIN_STEPS = 2

KeyReader = Callable[[pa.RecordBatch], RaggedArray]


class Vocabulary:
    """Encodes texts as integer bigram keys: `previous id * size + id`."""

    def __init__(self, head: np.ndarray, size: int):
        self._head, self.size = pd.Index(head), size

    def bigrams(self, batch: pa.RecordBatch) -> RaggedArray:
        """Return one bigram per token plus an end-of-text bigram, or none for a tokenless text."""
        tokens = _tokens(batch)
        ids = self._head.get_indexer(tokens.values) + FIRST_WORD
        if self.size > FIRST_WORD + len(self._head):
            not_in_head = ids == UNKNOWN
            ids[not_in_head] = _lookup_tail_ids(batch, tokens.values[not_in_head])
        has_tokens = tokens.lengths > 0
        ids = np.insert(ids, tokens.offsets[1:][has_tokens], EDGE)
        return RaggedArray(
            np.roll(ids, 1) * self.size + ids, tokens.lengths + has_tokens
        )


def _tokens(batch: pa.RecordBatch) -> RaggedArray:
    hashes = split_words(batch["text"], PUNCTUATION_BYTE_CLASSES).hashes
    return RaggedArray(hashes.values.view(np.int64), hashes.lengths)


def _lookup_tail_ids(batch: pa.RecordBatch, tokens: np.ndarray) -> np.ndarray:
    keys, first_indices = np.unique(
        RaggedArray.from_arrow(batch["tail_keys"]).values, return_index=True
    )
    ids = np.append(
        RaggedArray.from_arrow(batch["tail_ids"]).values[first_indices], UNKNOWN
    )
    return ids[pd.Index(keys).get_indexer(tokens)]


def _partial_counts(
    texts: DataFrame, reader_factory: Callable[[], KeyReader]
) -> DataFrame:
    """Extract keys with a reader from `reader_factory` and return their map-side counts as `n`."""

    def aggregate_keys(keys: list[np.ndarray]) -> list[pa.RecordBatch]:
        unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        return pa.table({"key": unique_keys, "n": counts}).to_batches(100_000)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read_keys, keys = reader_factory(), []
        for batch in bounded(batches):
            keys.append(read_keys(batch).values)
            if sum(map(len, keys)) >= _TOKEN_BATCH_SIZE:
                yield from aggregate_keys(keys)
                keys = []
        if keys:
            yield from aggregate_keys(keys)

    return texts.mapInArrow(count_partition, "key long, n long")


def _assign_token_ids(target: DataFrame) -> tuple[DataFrame, int]:
    """Return each repeated token's `key` and frequency-ranked `id`, and the total number of ids."""
    counts = (
        _partial_counts(target, lambda: _tokens)
        .groupBy("key")
        .agg(F.sum("n").alias("n"))
    )
    ranked = counts.where("n > 1").orderBy(desc("n"), "key")
    position_exprs = (
        "spark_partition_id() AS part",
        "monotonically_increasing_id() AS serial",
    )
    ranked = stored(ranked.selectExpr("key", *position_exprs))
    # `serial` is consecutive within a partition, so a per-partition shift makes ids contiguous.
    partition_stats = sorted(
        ranked.groupBy("part").agg(F.min("serial"), count("*")).collect()
    )
    *starts, size = (
        FIRST_WORD + lengths_to_offsets(np.array([n for *_, n in partition_stats]))
    ).tolist()
    if size**2 >= 2**63:
        raise OverflowError(
            f"the bigrams of {size} tokens cannot be numbered in 64 bits"
        )
    shifts = [
        (partition_id, start - min_serial)
        for (partition_id, min_serial, _), start in zip(partition_stats, starts)
    ]
    shifts = F.broadcast(
        create_local_df(target.sparkSession, shifts, "part int, shift long")
    )
    return ranked.join(shifts, "part").selectExpr("key", "serial + shift AS id"), size


def _with_tail_tokens(texts: DataFrame, head: Broadcast, tail: DataFrame) -> DataFrame:
    """Add the `tail` tokens found in each row's text as `tail_keys` and `tail_ids`."""

    def extract_non_head_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        head_index = pd.Index(head.value)
        for batch in bounded(batches):
            tokens = _tokens(batch)
            non_head_tokens = tokens.where(head_index.get_indexer(tokens.values) < 0)
            yield pa.record_batch(
                {"text_hash": batch["text_hash"], "keys": non_head_tokens.to_arrow()}
            )

    hashed_texts = texts.withColumn("text_hash", xxhash64("text"))
    non_head_keys = hashed_texts.mapInArrow(
        extract_non_head_tokens, "text_hash long, keys array<long>"
    )
    tail_matches = non_head_keys.selectExpr(
        "text_hash", "explode(array_distinct(keys)) AS key"
    )
    tail_matches = tail_matches.join(tail.hint("merge"), "key").groupBy("text_hash")
    tail_matches = stored(
        tail_matches.agg(collect_set(struct("key", "id")).alias("tail"))
    )
    joined = hashed_texts.join(tail_matches.hint("merge"), "text_hash", "left")
    return joined.selectExpr(
        *texts.columns, "tail.key AS tail_keys", "tail.id AS tail_ids"
    )


def _count_bigrams(
    corpus: DataFrame, target: DataFrame, head: Broadcast, size: int
) -> DataFrame:
    """Count the occurrences of each bigram `key` for each of the `MODELS`."""
    target_counts, corpus_counts = (
        _partial_counts(texts, lambda: Vocabulary(head.value, size).bigrams)
        for texts in (target, corpus)
    )
    counts = target_counts.selectExpr("key", "n AS target", "0L AS background")
    counts = counts.union(corpus_counts.selectExpr("key", "0L", "n"))
    counts = counts.groupBy("key").agg(*(F.sum(model).alias(model) for model in MODELS))
    return stored(counts, compact=True)


def _unigram_terms(counts: DataFrame, size: int) -> tuple[DataFrame, list[int]]:
    """Return P(w), f(v) and c(v) per model for each observed `id`, and each model's token total.

    f and c default to 1 for a v that a model has not seen. `n` is the token's count in the corpus.
    """
    sums = [F.sum(model).alias(model) for model in MODELS]
    successor_counts = [
        count_if(col(model) > 0).alias(f"after_{model}") for model in MODELS
    ]
    token_stats = stored(
        counts.groupBy(expr(f"key div {size} AS id")).agg(*sums, *successor_counts)
    )
    totals = [total or 0 for total in token_stats.agg(*sums).first()]
    term_exprs = []
    for model, total in zip(MODELS, totals):
        term_exprs += [
            f"({model} + 1) / {total + size} AS {model}_unigram",
            f"greatest(after_{model}, 1) AS {model}_variety",
            f"greatest({model}, 1) AS {model}_seen",
        ]
    return token_stats.selectExpr("id", "background AS n", *term_exprs), totals


def _head_terms(
    terms: DataFrame, totals: list[int], size: int, first_tail_id: int
) -> np.ndarray:
    """Collect P(w), f(v) and c(v) by model and token id. All are 1 (no loss) at `first_tail_id`."""
    table = terms.where(col("id") < first_tail_id).toArrow()
    terms_by_id = np.ones((3, len(MODELS), first_tail_id + 1))
    ids = table["id"].to_numpy()
    for model_idx, model in enumerate(MODELS):
        terms_by_id[0, model_idx, :first_tail_id] = 1 / (totals[model_idx] + size)
        for values, term in zip(terms_by_id, ("unigram", "variety", "seen")):
            values[model_idx, ids] = table[f"{model}_{term}"].to_numpy()
    return terms_by_id


def _compute_bigram_gains(
    counts: DataFrame, terms: DataFrame, head_terms: Broadcast, size: int
) -> DataFrame:
    """Compute each repeated bigram's log2 probability gain over its backoff estimate, per model.

    Tail tokens are also included, keyed by their negated id. A tail token's gain is the negative of
    its contribution to the backoff loss of the bigram it ends and the bigram it starts.
    """

    def compute_head_gains(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        unigram_probs, successor_counts, _ = head_terms.value
        for batch in batches:
            prev_ids, token_ids = np.divmod(batch["key"].to_numpy(), size)
            discounted_counts = np.maximum(
                np.stack([batch[model].to_numpy() for model in MODELS]) - 1, 0
            )
            bits = np.log2(
                1
                + discounted_counts
                / (successor_counts[:, prev_ids] * unigram_probs[:, token_ids])
            )
            yield pa.record_batch(
                [batch["key"], batch["background"], *bits], ["key", "n", *MODELS]
            )

    def format_per_model(template: str) -> list[str]:
        return [template.format(model) for model in MODELS]

    schema = "key long, n long, target double, background double"
    first_tail_id = head_terms.value.shape[-1] - 1
    repeated_bigrams = counts.where("background > 0 AND (background > 1 OR target > 1)")
    if first_tail_id == size:
        return stored(
            repeated_bigrams.mapInArrow(compute_head_gains, schema), compact=True
        )

    in_head = expr(f"greatest(key div {size}, key % {size}) < {first_tail_id}")
    tail_bigrams = (
        repeated_bigrams.where(~in_head)
        .selectExpr("*", f"key div {size} AS previous", f"key % {size} AS id")
        .join(
            terms.selectExpr("id AS previous", *format_per_model("{0}_variety")),
            "previous",
        )
        .join(terms.select("id", *format_per_model("{0}_unigram")), "id")
    )
    bigram_bits = format_per_model(
        "log2(1 + greatest({0} - 1, 0) / ({0}_variety * {0}_unigram))"
    )
    token_bits = format_per_model("log2({0}_unigram * {0}_variety / {0}_seen)")
    return stored(
        repeated_bigrams.where(in_head)
        .mapInArrow(compute_head_gains, schema)
        .union(tail_bigrams.selectExpr("key", "background", *bigram_bits))
        .union(
            terms.where(f"id >= {first_tail_id} AND n > 0").selectExpr(
                "-id", "n", *token_bits
            )
        ),
        compact=True,
    )


def _sum_rare_gains(partial_scores: DataFrame, rare_gains: DataFrame) -> DataFrame:
    """Join the keys in `others` to `rare_gains` and sum each model's gains per `row`."""
    lookup_keys = partial_scores.select("row", explode("others").alias("key"))
    key_step = pmod(xxhash64("key"), lit(_JOIN_STEPS))
    step_results = []
    for step in range(_JOIN_STEPS):
        step_gains = lookup_keys.where(key_step == step).join(
            rare_gains.where(key_step == step), "key"
        )
        step_gains = step_gains.groupBy("row").agg(
            *(F.sum(model).alias(model) for model in MODELS)
        )
        step_results.append(stored(step_gains))
    gain_sums = (F.sum(model).alias(f"{model}_gain") for model in MODELS)
    return union_all(step_results).groupBy("row").agg(*gain_sums)


def score_cross_entropy(
    documents: DataFrame,
    target: DataFrame,
    *,
    max_broadcast_tokens: int = 1_000_000,
    max_broadcast_bigrams: int = 4_000_000,
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `target_bits`, `background_bits` and `score` per input row.

    The bits columns are mean losses per token, counting end-of-text as a token. The score is their
    difference; lower means closer to the `text` column of `target`. Tokens are runs of punctuation
    or of other visible characters, with A-Z lowercased. The vocabulary contains every token that
    occurs at least twice in the target, and both models map the rest to a single unknown token.

    Every bigram of every document is counted. The most frequent tokens and bigrams, up to
    `max_broadcast_tokens` and `max_broadcast_bigrams`, are broadcast for map-side lookup, and the
    rest are joined. Neither limit affects the scores, but a vocabulary larger than
    `max_broadcast_tokens` costs one extra scan and two shuffles of the texts.

    Null or tokenless texts get 0 tokens and null scores; long texts are not truncated. Null ids
    pass through, and duplicate rows are each counted and get the same score. An empty target leaves
    only the unknown token. Other columns are ignored, and empty input gives an empty result.
    """
    broadcast = documents.sparkSession.sparkContext.broadcast
    texts, target = documents.select(col("doc_id").cast("long"), "text"), target.select(
        "text"
    )
    tokens, size = _assign_token_ids(target)
    first_tail_id = min(FIRST_WORD + max_broadcast_tokens, size)
    in_head = col("id") < first_tail_id
    head = broadcast(tokens.where(in_head).toArrow().sort_by("id")["key"].to_numpy())
    if first_tail_id < size:
        texts, target = (
            _with_tail_tokens(df, head, tokens.where(~in_head))
            for df in (texts, target)
        )
    counts = _count_bigrams(texts.drop("doc_id"), target, head, size)
    terms, totals = _unigram_terms(counts, size)
    head_terms = broadcast(_head_terms(terms, totals, size, first_tail_id))
    all_gains, (_, corpus_token_count) = (
        _compute_bigram_gains(counts, terms, head_terms, size),
        totals,
    )
    # At most n bigrams (or n tokens) can each exceed 1/n of the corpus, which bounds the broadcast.
    is_frequent = col("n") * float(max_broadcast_bigrams) > float(corpus_token_count)
    frequent_gains = all_gains.where(is_frequent)
    rare_gains = all_gains.where(~is_frequent)
    broadcast_gains = broadcast(
        [
            column.to_numpy()
            for column in frequent_gains.select("key", *MODELS).toArrow()
        ]
    )

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, (keys, *gains) = Vocabulary(head.value, size), broadcast_gains.value
        keys, (unigram_probs, successor_counts, context_counts) = (
            pd.Index(keys),
            head_terms.value,
        )
        token_bits = -np.log2(unigram_probs)
        context_bits = -np.log2(successor_counts / context_counts)
        for batch in bounded(batches):
            bigrams = vocabulary.bigrams(batch)
            prev_ids, token_ids = np.divmod(bigrams.values, size)
            in_tail = token_ids >= first_tail_id
            lookup_keys = RaggedArray(
                np.insert(bigrams.values, np.flatnonzero(in_tail), -token_ids[in_tail]),
                bigrams.lengths + bigrams.where(in_tail).lengths,
            )
            prev_ids = np.minimum(prev_ids, first_tail_id)
            token_ids = np.minimum(token_ids, first_tail_id)
            gain_indices = keys.get_indexer(lookup_keys.values)
            row_indices = bigrams.owners
            is_matched = gain_indices >= 0
            gain_indices = gain_indices[is_matched]
            matched_row_indices = lookup_keys.owners[is_matched]
            columns = {"doc_id": batch["doc_id"], "n_tokens": bigrams.lengths}
            for model_idx, model in enumerate(MODELS):
                backoff_bits = (
                    context_bits[model_idx][prev_ids] + token_bits[model_idx][token_ids]
                )
                row_gains = np.bincount(
                    matched_row_indices, gains[model_idx][gain_indices], len(batch)
                )
                columns[model] = (
                    np.bincount(row_indices, backoff_bits, len(batch)) - row_gains
                ).astype(np.float64)
            yield pa.record_batch(
                columns | {"others": lookup_keys.where(~is_matched).to_arrow()}
            )

    schema = "doc_id long, n_tokens long, target double, background double, others array<long>"
    partial_scores = texts.mapInArrow(score_partition, schema)
    partial_scores = stored(
        partial_scores.withColumn("row", monotonically_increasing_id()), compact=True
    )
    rare_gains_by_row = _sum_rare_gains(partial_scores, rare_gains)
    losses = [
        expr(
            f"try_divide({model} - coalesce({model}_gain, 0), n_tokens) AS {model}_bits"
        )
        for model in MODELS
    ]
    scored = partial_scores.join(rare_gains_by_row, "row", "left").select(
        "doc_id", "n_tokens", *losses
    )
    return scored.withColumn("score", col("target_bits") - col("background_bits"))
