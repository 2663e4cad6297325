"""A probability model with a smoothed rate for each combination of a few categorical features.

Training is one aggregation, scoring is one join, and the model is a human-readable table.
Unlike an additive model, it makes no assumptions about feature interactions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit

from starmill.operators.joins import broadcast_if_small
from starmill.session import materialize
from starmill.sources.tables import Table

# Smoothing strength: pseudo-observations at the base rate added to each feature combination.
PRIOR_ROWS = 10


def train_rates(
    model: Table,
    df: DataFrame,
    features: Sequence[str],
    label: str,
    prior_rows: float = PRIOR_ROWS,
) -> None:
    """Store the smoothed positive rate of the boolean `label` for each combination of `features`.

    Rare combinations shrink toward the base rate, so no probability is 0 or 1. Unless both
    classes are present there is nothing to learn, and every probability is 0.5.
    """
    counts = (count("*").alias("rows"), count_if(label).alias("positives"))
    counts_df = materialize(df.groupBy(*features).agg(*counts))
    row_count, positive_count = counts_df.agg(F.sum("rows"), F.sum("positives")).first()
    if row_count and 0 < positive_count < row_count:
        base_rate = positive_count / row_count
        probability = (col("positives") + prior_rows * base_rate) / (
            col("rows") + prior_rows
        )
    else:
        base_rate, probability = 0.5, lit(0.5)
    rates_df = counts_df.withColumn("probability", probability)
    model.replace(rates_df, features=list(features), overall=base_rate)


def score(model: Table, df: DataFrame) -> DataFrame:
    """Add a `probability` column. Null is a category; unseen combinations get the base rate."""
    features = model.marks["features"]
    rates_df = model.read().selectExpr(
        *(f"{name} AS _{name}" for name in features), "probability"
    )
    join_condition = reduce(and_, (expr(f"{name} <=> _{name}") for name in features))
    probability = coalesce("probability", lit(model.marks["overall"])).alias(
        "probability"
    )
    scored_df = df.join(broadcast_if_small(rates_df), join_condition, "left")
    return scored_df.select(*df.columns, probability)
