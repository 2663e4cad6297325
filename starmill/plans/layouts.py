"""Schemas of the CSV files that the warehouse ingests, with fields in file order."""

from __future__ import annotations

from starmill.sources.delimited import DATE, TEXT, Layout, decimal, integer

PRICE = decimal(12, 6)

# One-minute trading bars, delivered by the venues.
TRADES: Layout = {
    "isin": TEXT,
    "market_segment": TEXT,
    "underlying_symbol": TEXT,
    "underlying_isin": TEXT,
    "currency": TEXT,
    "security_type": TEXT,
    "maturity_date": TEXT,
    "strike_price": PRICE,
    "put_or_call": TEXT,
    "mleg": TEXT,
    "contract_generation_number": TEXT,
    "security_id": TEXT,
    "trade_date": DATE,
    "trade_time": TEXT,
    "start_price": PRICE,
    "max_price": PRICE,
    "min_price": PRICE,
    "end_price": PRICE,
    "number_of_contracts": integer(9),
    "number_of_trades": integer(9),
}

# Manually maintained seed files.
SEED_ORDERS: Layout = {
    "order_key": integer(18),
    "customer_key": integer(18),
    "status_code": TEXT,
    "total_price": integer(18),
    "order_date": DATE,
}
SEED_RATES: Layout = {"effective_date": DATE, "rate": decimal(7, 6)}
