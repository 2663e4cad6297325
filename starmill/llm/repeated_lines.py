"""Corpus-wide deduplication of runs of consecutive lines, using winnowing.

The minimum line hash in each sliding window is selected as a fingerprint. Identical windows select
the same fingerprint, so no duplicate run is missed even though only a subset of the lines is
indexed. (Schleimer, Wilkerson and Aiken, "Winnowing", 2003.) Fingerprint matches are extended in
both directions, and each run is compared only with its first occurrence rather than pairwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_min,
    array_position,
    array_remove,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    greatest,
    inline_outer,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from starmill.llm.frames import (
    KEY,
    WHITE_SPACE,
    document_key,
    join_by_key,
    let,
    pack_row,
    unpack_row_with_text,
    stored,
)
from starmill.operators.joins import aggregate_for_skew_join


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(WHITE_SPACE))


def _winnow(hashes: Column, window_size: int) -> Column:
    """Select the leftmost minimum hash of each window as a fingerprint, once per position.

    Each fingerprint includes the surrounding line hashes as `context`, starting at line `first`.
    """

    def find_min_index(start: Column) -> Column:
        window = F.slice(hashes, start + 1, window_size)
        return (start + array_position(window, array_min(window)) - 1).cast("int")

    def build_fingerprint(index: Column) -> Column:
        start = greatest(index - window_size + 1, lit(0))
        context = F.slice(hashes, start + 1, index + window_size - start).alias(
            "context"
        )
        return struct(hashes[index].alias("fingerprint"), start.alias("first"), context)

    min_indices = array_distinct(
        transform(sequence(lit(0), size(hashes) - window_size), find_min_index)
    )
    return when(size(hashes) >= window_size, transform(min_indices, build_fingerprint))


def _fingerprints(documents: DataFrame, window_size: int) -> DataFrame:
    lines = array_remove(transform(split("text", "\n"), _trim_line), "")
    hashes = transform(lines, lambda line: xxhash64(line))
    fingerprints = let(hashes, lambda hashes: _winnow(hashes, window_size)).alias(
        "chosen"
    )
    # inline_outer stops Spark from winnowing each text again just to check for an empty result.
    rows = documents.select(*document_key(), fingerprints).select(
        *KEY, inline_outer("chosen")
    )
    return stored(rows.where(col("fingerprint").isNotNull()))


def _find_duplicate_lines(documents: DataFrame, min_run: int) -> DataFrame:
    """Return each document's lines in duplicate runs as `cuts`, indexed among non-blank lines."""
    fingerprints = _fingerprints(documents, min_run)
    counts = aggregate_for_skew_join(
        fingerprints, ["fingerprint"], count("*").alias("holders")
    )
    matches = fingerprints.join(counts.where("holders > 1"), "fingerprint")

    # Expand each match into every window of `min_run` lines that contains it. Longer runs are
    # covered by the union of these overlapping windows.
    offset = explode(sequence(lit(0), size("context") - min_run)).alias("shift")
    runs = matches.select("*", offset).select(
        F.slice("context", col("shift") + 1, min_run).alias("run"),
        struct(*KEY, (col("first") + col("shift")).alias("start")).alias("at"),
    )
    first_occurrences = aggregate_for_skew_join(
        runs, ["run"], F.min("at").alias("earliest")
    )
    duplicates = (
        runs.join(first_occurrences, "run").where("at > earliest").select("at.*")
    )
    lines = duplicates.withColumn(
        "line", explode(sequence("start", col("start") + min_run - 1))
    )
    return lines.groupBy(*KEY).agg(collect_set("line").alias("cuts"))


def _remove_lines(lines: Column, duplicate_indices: Column) -> Column:
    indices = sequence(lit(0), size(lines) - 1)
    non_blank = F.filter(indices, lambda i: _trim_line(lines[i]) != "")
    drop_indices = let(
        non_blank,
        lambda non_blank: transform(duplicate_indices, lambda i: non_blank[i]),
    )
    return concat_ws(
        "\n", transform(array_except(indices, drop_indices), lambda i: lines[i])
    )


def remove_repeated_lines(documents: DataFrame, min_run: int = 1) -> DataFrame:
    """Remove duplicate runs of lines from each row's `text` and add `n_removed_lines`.

    A line is removed if it belongs to a run of at least `min_run` lines that also starts earlier,
    either in a document with a smaller `doc_id` or in the same document. Comparison ignores leading
    and trailing whitespace. Blank lines are preserved and neither count towards nor break a run.

    A line can be anything from a whole document to one word of boilerplate, so by default every
    later occurrence is removed and a fully duplicated document is left with no words. Increase
    `min_run` to preserve shorter runs and texts.

    Null or empty text is unchanged, and long text is searched in full. Null ids sort last;
    different texts with the same id are ordered by text hash. Rows with the same id and text are
    treated as one document and get the same result. Other columns pass through, except that
    `n_chars` is updated to match the text and an existing `n_removed_lines` is overwritten. Empty
    input gives an empty result.
    """
    if min_run < 1:
        raise ValueError("min_run must be at least 1")
    duplicates = stored(_find_duplicate_lines(documents, min_run))
    rows = join_by_key(pack_row(documents, *document_key()), duplicates, "left")
    text = col("row.text")
    duplicate_indices = col("cuts")
    deduped_text = let(
        split(text, "\n"), lambda lines: _remove_lines(lines, duplicate_indices)
    )
    rows = rows.withColumn(
        "text", when(duplicate_indices.isNull(), text).otherwise(deduped_text)
    )
    n_removed = coalesce(array_size(duplicate_indices), lit(0)).cast("long")
    return unpack_row_with_text(rows, col("text"), n_removed_lines=n_removed)
