"""Tests for customer tier clustering, return risk scoring and revenue anomaly detection."""

from __future__ import annotations

import math
from datetime import date, timedelta
from pathlib import Path
from statistics import fmean

import pytest

from starmill.jobs import learning
from starmill.operators.clustering import fit_clusters
from starmill.operators.trend import fit_weekday_trends
from starmill.session import create_local_df
from tests.comparing import collect_rows, run_sql

LIFETIME_VALUES_SQL = """
SELECT o_custkey, sum(o_totalprice) AS total FROM src_orders
WHERE o_custkey IS NOT NULL GROUP BY ALL HAVING total > 0"""


def reference_k_means(points: list[float], centroids: list[float], max_steps: int):
    """Return each point's zero-based cluster label and the final centroids."""
    labels = None
    for _ in range(max_steps):
        previous_labels, indices = labels, range(len(centroids))
        labels = [min((abs(x - centroids[i]), i) for i in indices)[1] for x in points]
        members = [
            [x for x, label in zip(points, labels, strict=True) if label == i]
            for i in indices
        ]
        centroids = [fmean(members[i]) if members[i] else centroids[i] for i in indices]
        if labels == previous_labels:
            break
    return labels, centroids


@pytest.mark.parametrize(
    ("tables", "steps"),
    [("source_dir", 20), ("source_dir", 2), ("awkward_dir", 20), ("empty_dir", 20)],
)
def test_clusters_match_reference_k_means(request, spark, tables, steps):
    folder = request.getfixturevalue(tables)
    values = collect_rows(run_sql(LIFETIME_VALUES_SQL, folder))
    initial = [math.log(value) for value in (100_000, 600_000, 1_500_000, 3_000_000)]
    labels, centroids = reference_k_means(
        [math.log(value) for _, value in values], initial, steps
    )

    actual = collect_rows(
        learning.customer_tier_clusters(spark, folder, max_steps=steps)
    )
    assert [row[:2] for row in actual] == values
    assert [row[2] - 1 for row in actual] == labels
    assert [row[3] for row in actual] == pytest.approx(
        [math.exp(centroids[i]) for i in labels]
    )


def test_equidistant_point_is_assigned_to_lower_centroid(spark):
    clusters = fit_clusters(spark.sql("SELECT 1D AS x"), "x", [0, 2])
    assert clusters.centres == (1, 2)


def test_return_risk_model_beats_base_rate_on_holdout(spark, source_dir, warehouse):
    folder = str(Path(source_dir).with_name("sf0.1"))
    scored_df = learning.return_risk_model(spark, folder, warehouse.path)
    base_rate = warehouse.table("return_risk_model").marks["overall"]
    loss_exprs = [
        f"avg(-ln(IF(returned, {p}, 1 - {p})))"
        for p in ("return_probability", base_rate)
    ]
    model_loss, baseline_loss = scored_df.selectExpr(*loss_exprs).first()
    assert model_loss < baseline_loss


def test_stored_model_scores_without_retraining(spark, awkward_dir, warehouse):
    scored_df = learning.return_risk_model(spark, awkward_dir, warehouse.path)
    rescored_df = learning.return_risk_model(
        spark, awkward_dir, warehouse.path, retrain=False
    )
    assert collect_rows(rescored_df) == collect_rows(scored_df)
    assert all(0 < row[-1] < 1 for row in collect_rows(rescored_df))
    assert warehouse.table("return_risk_model").version == 1


def test_weekday_trends_flag_only_the_outlier(spark):
    days = [date(2024, 1, 1) + timedelta(days=n) for n in range(210)]
    amounts = [
        (100 + 50 * (n % 7)) * 1.01**n * (3 if n == 100 else 1) for n in range(210)
    ]
    daily_df = create_local_df(
        spark, zip(days, amounts, strict=True), "day date, amount double"
    )
    outliers = (
        fit_weekday_trends(daily_df, "day", "amount").where("unusual").select("day")
    )
    assert collect_rows(outliers) == [(days[100],)]
