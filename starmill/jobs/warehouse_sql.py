"""The warehouse run reports in DuckDB SQL."""

from starmill.jobs.quality_sql import MART_CHECKS, MODELS, STAGING_CHECKS


def _model_stats_sql(materialization: str, net_amount_expr: str, *models: str) -> str:
    return "\nUNION ALL ".join(
        f"""SELECT '{name}' AS model, '{materialization}' AS materialization, count(*) AS row_count,
                   CAST({net_amount_expr} AS DECIMAL(38,3)) AS net_amount FROM {name}"""
        for name in models
    )


PROJECT_RUN = f"""
WITH {MODELS}
{_model_stats_sql("table", "sum(net_item_sales_amount)", "fct_order_items", "fct_orders")}
UNION ALL {_model_stats_sql("view", "sum(net_item_sales_amount)", "order_items", "order_items_since")}
UNION ALL {_model_stats_sql("table", "NULL", "dim_customers", "dim_suppliers", "dim_parts")}
UNION ALL {_model_stats_sql("table", "NULL", "time_spine", "customer_tier")}
UNION ALL {_model_stats_sql("view", "NULL", "part_suppliers", "revenue_by_market_segment", "agg_suppliers")}
UNION ALL {_model_stats_sql("view", "NULL", "gross_revenue", "monthly_gross_revenue")}
UNION ALL {_model_stats_sql("view", "NULL", "monthly_revenue_growth")}"""

# Maps each model in a gated build to its direct dependencies.
MODEL_DEPENDENCIES = {
    "stg_customers": [],
    "stg_orders": [],
    "stg_line_items": [],
    "stg_parts": [],
    "stg_suppliers": [],
    "stg_part_suppliers": [],
    "stg_nations": [],
    "stg_regions": [],
    "order_items": ["stg_orders", "stg_line_items"],
    "part_suppliers": ["stg_parts", "stg_part_suppliers", "stg_suppliers"],
    "dim_customers": ["stg_customers", "stg_nations", "stg_regions"],
    "dim_suppliers": ["stg_suppliers", "stg_nations", "stg_regions"],
    "dim_parts": ["stg_parts"],
    "customer_tier": ["stg_customers", "stg_orders"],
    "fct_orders": ["stg_orders", "order_items"],
    "fct_order_items": ["order_items", "part_suppliers"],
    "monthly_gross_revenue": ["fct_order_items"],
    "agg_suppliers": ["dim_suppliers"],
}

ROW_COUNTS_AND_DEPENDENCIES = "\nUNION ALL ".join(
    f"SELECT '{name}', count(*), CAST({parents} AS VARCHAR[]) FROM {name}"
    for name, parents in MODEL_DEPENDENCIES.items()
)

# The only cross-model check is on `fct_orders`, which has no downstream models in this build.
PROJECT_BUILD_GATED = f"""
WITH RECURSIVE {MODELS},
outcomes AS ({STAGING_CHECKS} UNION ALL {MART_CHECKS}),
sizes (model, row_count, parents) AS ({ROW_COUNTS_AND_DEPENDENCIES}),
edges AS (SELECT model, unnest(parents) AS parent FROM sizes),
skipped AS (
    SELECT model FROM edges WHERE parent IN (SELECT model FROM outcomes WHERE status = 'error')
    UNION SELECT edges.model FROM edges JOIN skipped ON skipped.model = edges.parent),
worst AS (
    SELECT model, arg_max(status, list_position(['pass', 'warn', 'error'], status)) AS status
    FROM outcomes
    WHERE check_name <> 'relationships' OR 'dim_customers' NOT IN (SELECT model FROM skipped)
    GROUP BY model)
SELECT model, coalesce(status, 'pass') AS status, row_count
FROM sizes ANTI JOIN skipped USING (model) LEFT JOIN worst USING (model)
UNION ALL SELECT model, 'skipped', NULL FROM skipped"""
