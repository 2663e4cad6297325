"""Order metric definitions shared across reports."""

from __future__ import annotations

from starmill.operators.metrics import Entity, Measure, MetricLayer, MetricQuery, Ratio


def _identity_mapping(*names: str) -> dict[str, str]:
    return {name: name for name in names}


ORDERS = Entity(
    name="order",
    model="fct_orders",
    key="order_key",
    dimensions={
        "date": "order_date",
        "order_year": "year(order_date)",
        **_identity_mapping(
            "status_code", "priority_code", "clerk_name", "ship_priority"
        ),
    },
)

CUSTOMERS = Entity(
    name="customer",
    model="dim_customers",
    key="customer_key",
    dimensions=_identity_mapping(
        "name", "address", "nation", "region", "phone_number", "market_segment"
    ),
)

MEASURES = {
    "order_count": Measure("sum", "order_count", zero_if_empty=True),
    "count_order": Measure("count", "order_key"),
    "return_count": Measure("sum", "return_count", zero_if_empty=True),
    "gross_item_sales_amount": Measure("sum", "gross_item_sales_amount"),
    "item_discount_amount": Measure("sum", "item_discount_amount"),
    "item_tax_amount": Measure("sum", "item_tax_amount"),
    "net_item_sales_amount": Measure("sum", "net_item_sales_amount"),
    "unique_customers": Measure("count_distinct", "customer_key"),
}

ORDER_METRICS = MetricLayer(
    facts=ORDERS,
    time_column="order_date",
    linked=(CUSTOMERS,),
    measures=MEASURES,
    metrics={
        **_identity_mapping("order_count", "count_order", "return_count"),
        **_identity_mapping(
            "gross_item_sales_amount", "item_discount_amount", "item_tax_amount"
        ),
        "revenue": "net_item_sales_amount",
        "unique_customers": "unique_customers",
        "avg_order_value": Ratio("revenue", "count_order"),
    },
    saved_queries={
        "revenue_by_market_segment": MetricQuery(
            metrics=("revenue", "avg_order_value"),
            dimensions=("customer__market_segment",),
            where={"order__status_code": "F"},
        ),
    },
)
