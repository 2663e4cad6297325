"""Features and labels for predicting whether a received order line will be returned."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Line status is excluded to avoid target leakage.
FEATURES = ("ship_mode", "discount_percentage", "arrived_late")
LABEL = "returned"


def build_labelled_lines(lines: DataFrame) -> DataFrame:
    """Build features and labels for received lines that were either returned or accepted."""
    lines_with_outcome = lines.where(
        "receipt_date IS NOT NULL AND return_flag IN ('returned', 'accepted')"
    )
    return lines_with_outcome.selectExpr(
        "order_key",
        "line_number",
        "receipt_date",
        "ship_mode",
        "discount_percentage",
        "receipt_date > commit_date AS arrived_late",
        f"return_flag = 'returned' AS {LABEL}",
    )
