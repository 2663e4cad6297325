"""Small synthetic test corpora and reference implementations of shared operator logic."""

from __future__ import annotations

import random
import re
from collections.abc import Hashable, Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starmill.session import create_local_df
from starmill.sources.raw import get_source_path

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zü".split()

# Tokenizer edge cases: no words, unusual whitespace and non-ASCII letters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "One",
    "\n\nÄ ä no-break line \x1c\x00 😀\r\n",
    "x" * 300 + " y",
]

# Column names that the operators use internally, plus some that need quoting.
CLASHING_NAMES = """
    row place text_hash node size draw cuts cut name target copies Kept score signals n_words repeat
    first component content key a.b c`d""".split()


def generate_prose(seed: Hashable, n_words: int, per_line: int = 1 << 30) -> str:
    """Generate sentences of synthetic words and stop words, deterministically for a given seed."""
    rng, parts = random.Random(str(seed)), []
    for position in range(1, n_words + 1):
        synthetic_word = "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        word = (
            synthetic_word
            if position % 4
            else "the of and to in".split()[position // 4 % 5]
        )
        parts += [word, "." * (position % 9 == 0), " " if position % per_line else "\n"]
    return "".join(parts).rstrip()


def replace_words(text: str, n_edits: int, seed: Hashable) -> str:
    """Return `text` with `n_edits` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame of (doc_id, text) rows spread over several partitions."""
    return create_local_df(spark, rows, "doc_id long, text string").repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CLASHING_NAMES))


def read_rows(source_dir: str, table: str, *columns: str) -> list[tuple]:
    values = pq.read_table(
        get_source_path(source_dir, table), columns=list(columns)
    ).to_pydict()
    return list(zip(*values.values()))


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def sliding_windows(items: Sequence, width: int) -> list[tuple]:
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def shingle_set(text: str | None) -> frozenset:
    words = words_of(lowercase_ascii(text))
    return frozenset(sliding_windows(words, min(5, len(words))) if words else ())


def find_similar_pairs(
    sets: Sequence[frozenset], threshold_pct: int
) -> list[tuple[int, int]]:
    """Return index pairs of non-empty sets with Jaccard similarity of at least `threshold_pct`."""
    return [
        (i, j)
        for i, left in enumerate(sets)
        for j, right in enumerate(sets[:i])
        if (overlap := len(left & right))
        and 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap)
    ]


def find_connected_components(
    n_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[frozenset[int]]:
    """Return the connected component of each node, indexed by node."""
    components = [frozenset([node]) for node in range(n_nodes)]
    for src, dst in edges:
        if dst not in components[src]:
            for node in (merged := components[src] | components[dst]):
                components[node] = merged
    return components


def smallest(ids: Iterable[int | None]) -> int | None:
    return min((value for value in ids if value is not None), default=None)
