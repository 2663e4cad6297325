"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_count,
    struct,
    transform,
    when,
    xxhash64,
)

from starmill.session import materialize, tuned

WHITE_SPACE = " \t\n\v\f\r"
WORD = r"[^\x20\x09-\x0D]+"

# Composite key that identifies and orders documents, even when ids are null or duplicated.
KEY = ["place", "text_hash"]
LAST_PLACE = 2**63 - 1

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
PARQUET_CODEC = "spark.sql.parquet.compression.codec"


def stored(rows: DataFrame, *, compact: bool = False) -> DataFrame:
    """Materialize `rows` in the shared scratch directory with shuffle file cleanup enabled.

    This bounds a job's local disk usage by its largest step rather than the sum of its steps, and
    losing an executor recomputes at most one step. If `compact` is set, write with Zstandard,
    which, unlike the default codec, also compresses high-cardinality numeric columns.
    """
    conf = tuned(rows.sparkSession).conf
    overrides = {SHUFFLE_CLEANUP: "true"} | ({PARQUET_CODEC: "zstd"} if compact else {})
    original_values = {name: conf.get(name) for name in overrides}
    for name, value in overrides.items():
        conf.set(name, value)
    try:
        return materialize(rows)
    finally:
        for name, value in original_values.items():
            conf.set(name, value)


def document_key() -> list[Column]:
    """Build the `KEY` columns from `doc_id` and `text`. Null ids sort last."""
    return [
        coalesce(col("doc_id").cast("long"), lit(LAST_PLACE)).alias("place"),
        xxhash64("text").alias("text_hash"),
    ]


def join_by_key(
    documents: DataFrame, results: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join documents to per-document results on `KEY` using a sort-merge join.

    The hint prevents Spark from broadcasting the results, which grow with the corpus and take many
    times more space in memory than on disk.
    """
    return documents.join(results.hint("merge"), KEY, how)


def pack_row(documents: DataFrame, *columns: Column) -> DataFrame:
    """Select `columns` plus the input row, nested in a `row` struct to avoid name collisions."""
    return documents.select(struct("*").alias("row"), *columns)


def unpack_row(rows: DataFrame, **outputs: Column) -> DataFrame:
    """Flatten the `row` struct and add `outputs`, replacing any columns with the same name."""
    columns = {
        name.lower(): col("row")[name].alias(name) for name in _row_field_names(rows)
    }
    columns |= {name.lower(): column.alias(name) for name, column in outputs.items()}
    return rows.select(*columns.values())


def unpack_row_with_text(rows: DataFrame, text: Column, **outputs: Column) -> DataFrame:
    """Like `unpack_row`, but replace `text` and update `n_chars`, if present, for changed rows."""
    if "n_chars" in _row_field_names(rows):
        n_chars_type = rows.schema["row"].dataType["n_chars"].dataType
        length = when(text != col("row.text"), F.length(text).cast(n_chars_type))
        outputs["n_chars"] = coalesce(length, col("row.n_chars"))
    return unpack_row(rows, text=text, **outputs)


def _row_field_names(rows: DataFrame) -> list[str]:
    return rows.schema["row"].dataType.names


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    Spark would otherwise re-evaluate an expression inside a lambda for every array element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def count_words(text: Column) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD)), lit(0)).cast("long")
