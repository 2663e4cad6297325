"""Quality filtering by weak supervision, using only DataFrame functions.

Requiring every rule to pass would drop a good document whenever a single rule is wrong. Instead,
each rule votes good or bad, or abstains. Expectation-maximisation estimates the rules' accuracies
from their agreement, without labels, and each document is classified by its posterior probability
of being good. (Ratner et al., "Data Programming", 2016.)
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    exp,
    expr,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from starmill.llm.frames import WORD, let, pack_row, stored, unpack_row

WINDOW_WORDS = 5

# The most common function words in English, German, French and Spanish.
FUNCTION_WORDS = """
    the of and to a in is that it for
    der die und den von zu das mit
    de la le et les des en un
    el que y los del por
""".split()

# A document that meets this condition is rejected regardless of the rule votes.
BASE_FAILURE = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"


@dataclass(frozen=True)
class Rule:
    """A labelling function with two SQL predicates on the signals. Abstains if neither holds."""

    name: str
    bad: str = "false"
    good: str = "false"

    def vote(self) -> Column:
        """Return -1 for bad, 1 for good or 0 to abstain."""
        return when(expr(self.bad), -1).when(expr(self.good), 1).otherwise(0)


RULES = (
    Rule("short", bad="n_words < 25"),
    Rule("word_length", bad="word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    Rule("symbols", bad="n_symbols > 0.1 * n_words"),
    Rule("exclamations", bad="n_exclamations > 0.2 * n_words"),
    Rule("capitals", bad="n_capitals > 0.5 * n_letters"),
    Rule("repeated_lines", bad="n_dup_lines > 0.3 * n_lines"),
    Rule("repeated_phrases", bad="n_repeat_words > 0.15 * n_words"),
    Rule("echoes", bad="n_echoes > 0.3 * n_words"),
    Rule("few_distinct_words", bad="n_distinct_words < 2 * sqrt(n_words)"),
    Rule(
        "letters",
        bad="n_letters <= 0.75 * word_chars",
        good="n_letters >= 0.92 * word_chars",
    ),
    Rule(
        "plain_words",
        bad="n_odd_words + n_echoes >= 0.3 * n_words",
        good="n_odd_words + n_echoes <= 0.1 * n_words",
    ),
    Rule(
        "grammar",
        bad="n_words >= 50 AND n_function_words < 2",
        good="n_function_words >= 4",
    ),
)

# Prior on each rule's accuracy, as pseudo-counts: 8 correct votes out of 10.
PRIOR_RIGHT, PRIOR_VOTES = 8, 10


@dataclass(frozen=True)
class VoteModel:
    """A label model holding the class prior for good documents and each rule's accuracy."""

    good_share: float
    accuracies: tuple[float, ...]

    def log_odds(self, votes: Sequence[int] | Sequence[Column]) -> float | Column:
        """Return the log odds that a document is good, given its votes as numbers or columns."""
        evidence = (
            _logit(accuracy) * vote for accuracy, vote in zip(self.accuracies, votes)
        )
        return _logit(self.good_share) + sum(evidence)


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))


def fit_votes(
    pattern_counts: Mapping[tuple[int, ...], int], n_rules: int, max_iter: int = 200
) -> VoteModel:
    """Fit the label model by expectation-maximisation on document counts per vote pattern.

    Accuracies are floored at 0.5, so a poor rule gets zero weight but is never inverted.
    """
    model = VoteModel(0.5, (PRIOR_RIGHT / PRIOR_VOTES,) * n_rules)
    for _ in range(max_iter):
        n_good, n_correct, n_votes = (
            0.0,
            [PRIOR_RIGHT] * n_rules,
            [PRIOR_VOTES] * n_rules,
        )
        for votes, count in pattern_counts.items():
            p_good = (1 + math.tanh(model.log_odds(votes) / 2)) / 2
            n_good += count * p_good
            for rule_index, vote in enumerate(votes):
                if vote:
                    n_votes[rule_index] += count
                    n_correct[rule_index] += count * (
                        p_good if vote > 0 else 1 - p_good
                    )
        accuracies = tuple(
            max(0.5, correct / total) for correct, total in zip(n_correct, n_votes)
        )
        delta = math.dist(accuracies, model.accuracies)
        model = VoteModel((n_good + 1) / (sum(pattern_counts.values()) + 2), accuracies)
        if delta < 1e-7:
            break
    return model


def fit_rules(signals: DataFrame, rules: Sequence[Rule] = RULES) -> VoteModel:
    """Estimate the rules' accuracies on all rows. At most 3 ** len(rules) counts are collected."""
    counts = signals.groupBy(array(*(rule.vote() for rule in rules))).count()
    pattern_counts = sorted((tuple(votes), count) for votes, count in counts.collect())
    return fit_votes(dict(pattern_counts), len(rules))


def _count_repeated_words(hashes: Column) -> Column:
    """Count the words covered by n-grams of `WINDOW_WORDS` words that occur more than once."""
    starts = sequence(lit(0), size(hashes) - WINDOW_WORDS)

    def hash_ngram(start: Column) -> Column:
        return xxhash64(F.slice(hashes, start + 1, WINDOW_WORDS))

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_ngram = get(sorted_ngrams, index - 1)
            next_ngram = get(sorted_ngrams, index + 1)
            return (prev_ngram.hash == ngram.hash) | (next_ngram.hash == ngram.hash)

        dup_starts = F.filter(sorted_ngrams, is_duplicate).start
        spans = transform(
            dup_starts, lambda start: sequence(start, start + WINDOW_WORDS - 1)
        )
        return size(array_distinct(flatten(spans)))

    def count_repeats(ngram_hashes: Column) -> Column:
        # Skip the sort in the common case where no n-gram is repeated.
        has_duplicates = size(array_distinct(ngram_hashes)) < size(ngram_hashes)
        ngrams = arrays_zip(ngram_hashes, starts).cast(
            "array<struct<hash:long, start:int>>"
        )
        return when(
            has_duplicates, let(sort_array(ngrams), count_covered_words)
        ).otherwise(0)

    has_multiple_ngrams = size(hashes) > WINDOW_WORDS
    return when(
        has_multiple_ngrams, let(transform(starts, hash_ngram), count_repeats)
    ).otherwise(0)


def text_signals(text: Column) -> Column:
    """Return a struct of the quality signals used by the rules. Null text is treated as empty."""
    text = coalesce(text, lit(""))
    function_word_hashes = array(*(xxhash64(lit(word)) for word in FUNCTION_WORDS))

    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def compute_signals(tokenized: Column) -> Column:
        words, lines = tokenized.words, tokenized.lines
        word_chars = length(concat_ws("", words))

        def build_struct(hashes: Column) -> Column:
            counts = {
                "n_words": size(words),
                "word_chars": word_chars,
                "n_symbols": count_matches("[#*$%&|<>]"),
                "n_dup_lines": size(lines) - size(array_distinct(lines)),
                "n_repeat_words": _count_repeated_words(hashes),
                "n_lines": size(lines),
                "n_letters": word_chars - count_matches(r"[^\p{L}\p{M}\s]"),
                "n_capitals": count_matches(r"\p{Lu}"),
                "n_exclamations": count_matches("!"),
                "n_distinct_words": size(array_distinct(hashes)),
                # Words that do not end in a lowercase letter, a digit or common punctuation.
                "n_odd_words": count_matches(
                    r"""[^\p{Ll}\p{Lo}\p{M}\d\s.,;:?"')](?!\S)"""
                ),
                "n_echoes": size(
                    F.filter(hashes, lambda h, i: h == get(hashes, i - 1))
                ),
                "n_function_words": size(array_intersect(hashes, function_word_hashes)),
            }
            return struct(
                *(count.cast("long").alias(name) for name, count in counts.items())
            )

        return let(transform(words, lambda word: xxhash64(word)), build_struct)

    words = regexp_extract_all(text, lit(WORD), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return let(struct(words.alias("words"), lines.alias("lines")), compute_signals)


def _apply_rules(
    rows: DataFrame, rules: Sequence[Rule], min_probability: float
) -> DataFrame:
    """Return each `row` with its flattened `signals` and classification, computing signals once."""
    signals = stored(rows.select("row", "signals.*"))
    log_odds = fit_rules(signals, rules).log_odds([rule.vote() for rule in rules])
    base_failed = expr(BASE_FAILURE)
    p_good = 1 / (1 + exp(-lit(log_odds)))
    is_accepted = ~base_failed & (p_good >= min_probability)
    return signals.withColumns(
        {"base_failed": base_failed, "kept": is_accepted, "p_good": p_good}
    )


def grade_by_rules(
    documents: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return `doc_id`, the quality signals, `base_failed`, `kept` and `p_good` per input row.

    A document is kept if it passes the base check and `p_good` is at least `min_probability`. Null
    or empty text has zero counts and fails the base check; long text is not truncated. Null ids
    pass through. Duplicate rows each contribute to the fit and get the same result. Other columns
    are ignored, and empty input gives an empty result.
    """
    signals = text_signals(col("text")).alias("signals")
    rows = documents.select(struct("doc_id").alias("row"), signals)
    return (
        _apply_rules(rows, rules, min_probability).select("row.doc_id", "*").drop("row")
    )


def filter_by_rules(
    documents: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows that `grade_by_rules` keeps, with all their columns. No text is shuffled."""
    rows = pack_row(documents, text_signals(col("text")).alias("signals"))
    return unpack_row(_apply_rules(rows, rules, min_probability).where("kept"))
