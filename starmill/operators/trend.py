"""Anomaly detection for a daily metric, based on its historical trend."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    dayofweek,
    expr,
    greatest,
    lit,
    log,
    regr_slope,
    sqrt,
    unix_date,
)

MIN_DAYS_PER_WEEKDAY = 3

# A residual this small is floating-point noise on a perfect fit.
NOISE_TOLERANCE = 1e-6


def fit_weekday_trends(
    df: DataFrame, date_col: str, amount: str, sigmas: float = 3.0
) -> DataFrame:
    """Fit a log-linear trend to each weekday's positive amounts and flag outliers.

    Regresses log(`amount`) on the date. Adds `expected`, lower and upper limits at `sigmas` times
    the log-scale RMSE, and the `unusual` flag. Weekdays with too few observations are dropped.
    `df` has one row per day, so window partition sizes are bounded by the date range.
    """
    window = Window.partitionBy("_weekday")
    x, y = unix_date(date_col), log(amount)
    fit = avg(y).over(window) + regr_slope(y, x).over(window) * (
        x - avg(x).over(window)
    )
    fit_df = (
        df.where(col(amount) > 0)
        .withColumn("_weekday", dayofweek(date_col))
        .withColumns({"_fit": fit, "_days": count("*").over(window)})
        .where(col("_days") >= MIN_DAYS_PER_WEEKDAY)
    )
    residual = y - col("_fit")
    margin_df = fit_df.withColumn(
        "_margin", sigmas * sqrt(avg(residual**2).over(window))
    )
    return margin_df.select(
        *df.columns,
        expr("exp(_fit) AS expected"),
        expr("exp(_fit - _margin) AS lower_limit"),
        expr("exp(_fit + _margin) AS upper_limit"),
        (F.abs(residual) > greatest("_margin", lit(NOISE_TOLERANCE))).alias("unusual"),
    )
