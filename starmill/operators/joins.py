"""Join utilities that handle data skew and reduce shuffle volume."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    expr,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from starmill.sources.filesystem import files_exceed

# Maximum number of integer keys to broadcast (a hash table of about 100 MB).
MAX_BROADCAST_KEYS = 4_000_000

# Maximum Parquet size, in bytes, of a lookup table to broadcast.
MAX_LOOKUP_BYTES = 2 << 20

# Maximum number of 64-bit words in a broadcast Bloom filter (a hash table of about 50 MB).
MAX_FILTER_WORDS = 1 << 20


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def broadcast_if_small(
    lookup_df: DataFrame, max_bytes: int = MAX_LOOKUP_BYTES
) -> DataFrame:
    """Add a broadcast hint to a file-backed DataFrame whose files total at most `max_bytes`.

    A shuffle join on a low-cardinality lookup key would use only a few tasks. Any other
    DataFrame is returned unchanged, for Spark to shuffle.
    """
    is_small = lookup_df.inputFiles() and not files_exceed(lookup_df, max_bytes)
    return broadcast(lookup_df) if is_small else lookup_df


def aggregate_for_skew_join(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute `groupBy(keys).agg(aggregates)` for a subsequent join to a skewed DataFrame.

    Adaptive query execution (AQE) splits a skewed partition only if both sides of the join come
    directly from a shuffle. After a plain `groupBy`, Spark would reuse the aggregate's shuffle for
    the join, which disables that optimization. Grouping by a struct forces a new shuffle.
    """
    agg_df = df.groupBy(struct(*keys).alias("_keys")).agg(*aggregates)
    return agg_df.select("_keys.*", *agg_df.columns[1:])


def count_copies(df: DataFrame, *columns: str) -> DataFrame:
    """Return each distinct combination of `columns` with its row count in `copies`.

    Weighting a sum by `copies` gives the same result as letting duplicates fan out in a join. It
    avoids building the row pairs, whose number is quadratic when a key is hot on both sides.
    """
    return aggregate_for_skew_join(df, columns, expr("count(*) AS copies"))


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str, max_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Drop rows of a large table that cannot match `keys_df`, before a join shuffles them.

    A key range filter is pushed down to the scan. If there are at most `max_keys` keys, a
    broadcast semi join also keeps only exact matches. Otherwise, unmatched rows within the range
    are left for the downstream join to drop.
    """
    key_count, min_key, max_key = keys_df.agg(
        count(key), F.min(key), F.max(key)
    ).first()
    in_range_df = df.where(col(key).between(min_key, max_key))
    if key_count > max_keys:
        return in_range_df
    return in_range_df.join(broadcast(keys_df.select(key)), key, "left_semi")


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, *keys: str, max_words: int = MAX_FILTER_WORDS
) -> DataFrame:
    """Keep all rows of `df` whose `keys` are in `keys_df`, plus all rows of false-positive keys.

    The keys are broadcast as a Bloom filter of bounded size, so `df` is not shuffled. Key types
    must match on both sides. The false-positive rate grows with the number of keys, so an exact
    check must follow.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright(key_hash, 12), lit(max_words))
    positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6)
    )
    first_bit, second_bit = (
        call_function("shiftleft", expr("1L"), pos) for pos in positions
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        mask.bitwiseAND(col("_bits")) == mask
    )
    return df.join(broadcast(bloom_df), might_contain, "left_semi")
