"""Test jobs on small, synthetic boundary cases against hand-calculated results."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal as D

import pytest
from pyspark.errors import PySparkException

from starmill.jobs import (
    audits,
    daily_orders,
    files,
    marts,
    quality,
    reports,
    web_orders,
)
from tests import samples
from tests.comparing import collect_rows
from tests.samples import TICK, bar_line, make_file_lines

CLEAN_TABLES = samples.make_clean_tables()
JANUARY = date(2025, 1, 1)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the clean tables, with optional table overrides."""

    def run_job(job, **overrides) -> list[tuple]:
        return collect_rows(
            job(spark, samples.write_sources(tmp_path, **CLEAN_TABLES | overrides))
        )

    return run_job


def order(key: int, **columns) -> dict:
    return {**CLEAN_TABLES["src_orders"][0], "o_orderkey": key, **columns}


def line(key: int, price: str | None, **columns) -> dict:
    amount = price and D(price)
    return {
        **CLEAN_TABLES["src_lineitem"][0],
        "l_orderkey": key,
        "l_extendedprice": amount,
        **columns,
    }


def make_offer(part_key: int, cost: str | None = "3") -> dict:
    return {"ps_partkey": part_key, "ps_suppkey": 1, "ps_supplycost": cost and D(cost)}


def test_fact_reconciliation(run):
    # 0.05 less 1% is 0.049, as -0.0005 rounds away from zero; 10% tax on that rounds to 0.005.
    lines = [
        line(1, "0.05", l_discount=D("0.01"), l_tax=D("0.10")),
        line(1, "10", l_partkey=2),
    ]
    lines += [line(2, None, l_partkey=None), line(9, "1")]
    orders = [order(1), order(2, o_orderdate=None)]
    part_suppliers = [make_offer(1), make_offer(1), make_offer(2)]
    tables = {
        "src_orders": orders,
        "src_lineitem": lines,
        "src_partsupp": part_suppliers,
    }
    actual = run(audits.fact_reconciliation, **tables)
    assert actual == [
        (None, 1, 1, 0, None, None),
        (JANUARY, 2, 1, 1, D("10.054"), D("0.108")),
    ]


def test_order_total_reconciliation(run):
    totals = {1: D("10.02"), 2: D("9.97"), 3: None, 4: None}
    orders = [order(key, o_totalprice=total) for key, total in totals.items()]
    lines = [line(key, "5") for key in (1, 1, 2, 2, 3)]
    assert run(
        audits.order_total_reconciliation, src_orders=orders, src_lineitem=lines
    ) == [
        (2, D("9.97"), 2, 10, D("-0.03"), "mismatch"),
        (3, None, 1, 5, None, "missing_amount"),
        (4, None, 0, None, None, "no_lines"),
    ]


def test_order_column_diff(run):
    live_orders = [
        order(key, o_clerk=clerk)
        for key, clerk in enumerate([None, "a", None, "", "x", "y"])
    ]
    static_orders = [
        order(key, o_clerk=clerk) for key, clerk in enumerate([None, "a ", "", None])
    ]
    static_orders = [*static_orders, order(9)] * 2
    actual = run(
        audits.order_column_diff,
        src_orders=live_orders,
        src_orders_static=static_orders,
    )
    assert ("o_clerk", 1, 1, 1, 1, 2, 1) in actual
    assert {row[1:] for row in actual if row[0] != "o_clerk"} == {(4, 0, 0, 0, 2, 1)}


def test_compare_customer_tiers(run):
    def make_orders(**totals: str) -> list[dict]:
        totals_by_customer = {int(name[1:]): D(total) for name, total in totals.items()}
        return [
            order(key, o_custkey=key, o_totalprice=total)
            for key, total in totals_by_customer.items()
        ]

    assert run(
        audits.compare_customer_tiers,
        src_customer=[{"c_custkey": key} for key in (1, 2, 2, 3, 4)],
        src_orders_static=make_orders(c1="200000", c3="1999999", c4="5", c9="1"),
        src_orders=make_orders(c1="200000.01", c2="1000000", c4="5"),
    ) == [
        (1, "modified", 200_000, D("200000.01"), "tier1", "tier4"),
        (2, "added", None, 2_000_000, None, None),
        (3, "removed", 1_999_999, None, "tier3", None),
    ]


def test_supplier_margin(run):
    lines = [line(1, "10", l_discount=D("0.20")), line(1, None), line(9, "10")]
    part_suppliers = [make_offer(1, "3"), make_offer(1, "1"), make_offer(1, None)]
    actual = run(
        reports.supplier_margin, src_lineitem=lines, src_partsupp=part_suppliers
    )
    assert actual == [(1, "NORTHLAND", "EUROPE", 2, 16, 8, 8, 0.5)]


def test_segment_returns_monthly(run):
    orders = [
        order(1),
        order(2, o_orderdate=date(2025, 1, 31)),
        order(3, o_orderdate=None),
    ]
    lines = [line(1, "10", l_returnflag=flag) for flag in ("R", "r", None)]
    lines += [line(2, None), line(3, "7")]
    customers = CLEAN_TABLES["src_customer"] * 2
    tables = {"src_orders": orders, "src_lineitem": lines, "src_customer": customers}
    assert run(reports.segment_returns_monthly, **tables) == [
        ("retail ", JANUARY, 4, 60, 15, 0.25)
    ]


def test_trades_daily_bars(run):
    file_a_fields = [
        {14: "09:00", 15: "3", 18: "4"},
        {14: "07:00", 15: "", 16: "99"},
        {15: "2", 17: "-1"},
    ]
    file_b_fields = [
        {14: "09:00", 18: "5", 19: ""},
        {14: "09:00", 18: ""},
        {14: "", 16: "500"},
    ]
    lines = make_file_lines("a.csv", ["header", *map(bar_line, file_a_fields)])
    lines += make_file_lines("b.csv", ["header", *map(bar_line, file_b_fields)])
    actual = run(files.trades_daily_bars, trade_lines=lines)
    assert actual == [("7", date(2025, 2, 3), 2, 99, -1, 5, 12, 10)]


def test_daily_orders_late_loss(run):
    deadline = datetime(2025, 1, 23, 6)
    orders = [
        order(1),
        order(2, loaded_at=deadline + TICK),
        order(3, o_ordertime=deadline),
    ]
    orders += [order(4, o_ordertime=datetime(2025, 1, 11) - TICK)]
    lines = [
        line(1, "1", loaded_at=deadline),
        *[line(1, "2", loaded_at=deadline + TICK)] * 2,
    ]
    lines += [line(key, "10") for key in (2, 3, 4)]
    actual = run(
        daily_orders.daily_orders_late_loss, src_orders=orders, src_lineitem=lines
    )
    assert actual == [
        (date(2025, 1, 20), 4, 3, 2, 14),
        (date(2025, 1, 23), 1, 0, 0, None),
    ]


CHANGE_RECORDS = [
    {"change_id": change_id, "load_no": load_no, "order_id": key, "status": status}
    | {"modified_at": day and date(2025, 1, day)}
    for change_id, (load_no, key, day, status) in enumerate(
        [
            (1, None, 9, "no key"),
            (2, 1, 5, "placed"),
            (2, 2, 4, "placed"),
            (3, 1, 5, "on the cut-off"),
            (3, 3, 2, "late"),
            (3, 2, 6, "outdone"),
            (3, 2, 6, None),
            (3, 4, None, "no date"),
        ]
    )
]


def test_orders_incremental_run_log(run):
    assert run(web_orders.orders_incremental_run_log, order_feed=CHANGE_RECORDS) == [
        (1, None, 1, 1, 0, 0, 0, 0),
        (2, None, 2, 0, 2, 2, 0, 2),
        (3, date(2025, 1, 5), 5, 1, 2, 0, 1, 2),
    ]


def test_orders_incremental_drift(run):
    assert run(web_orders.orders_incremental_drift, order_feed=CHANGE_RECORDS) == [
        (1, "stale", date(2025, 1, 5), "placed", date(2025, 1, 5), "on the cut-off"),
        (3, "missing", None, None, date(2025, 1, 2), "late"),
    ]


def test_seed_rates_load(run):
    lines = [
        "2025-01-01,1",
        "2025-01-01,4.50",
        "2025-01-01,-0.495",
        ",",
        "2025-02-30,1",
        ",1e3",
    ]
    actual = run(
        files.seed_rates_load,
        upload_lines=make_file_lines("r.csv", lines, dataset="rates"),
    )
    assert actual == [
        (None, None, None),
        (JANUARY, D("-0.50"), 0),
        (JANUARY, D("4.50"), 5),
    ]


def test_failure_changes(run):
    later_load = {"loaded_at": datetime(2025, 1, 31, 6) + TICK}
    actual = run(
        quality.failure_changes,
        src_lineitem=[*CLEAN_TABLES["src_lineitem"] * 2, line(1, "1", **later_load)],
        src_orders=[order(1, o_custkey=2), order(2, o_custkey=3, **later_load)],
        src_customer=[{"c_custkey": 2, **later_load}],
    )
    assert [(change, row_json) for change, _, _, row_json in actual] == [
        ("changed", '{"l_orderkey":1,"l_linenumber":1,"n_records":3}'),
        ("gone", '{"o_orderkey":1,"o_custkey":2}'),
        ("new", '{"o_orderkey":2,"o_custkey":3}'),
    ]


def test_time_spine_end_date_uses_los_angeles_timezone(run):
    days = run(
        marts.time_spine,
        src_orders=[order(1, loaded_at=datetime(2025, 1, 1, 8) - TICK)],
    )
    assert len(set(days)) == 3651
    assert days[0] == (date(2015, 1, 3), date(2015, 1, 1))
    assert days[-1] == (date(2024, 12, 31), date(2024, 10, 1))


def test_all_days_ends_before_leap_day_anniversary(run):
    days = run(
        marts.all_days, src_orders=[order(1, loaded_at=datetime(2024, 2, 29, 23))]
    )
    assert (*days[0], *days[-1], len(set(days))) == (
        date(1992, 1, 1),
        date(2025, 2, 27),
        12_112,
    )


@pytest.mark.parametrize("ansi", [True, False])
def test_decimal_overflow_fails_job(spark, tmp_path, ansi):
    overflow_line = line(1, "9999999999.99", l_discount=D("-99.99"), l_tax=D("99.99"))
    source_dir = samples.write_sources(
        tmp_path, **CLEAN_TABLES | {"src_lineitem": [overflow_line]}
    )
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    with pytest.raises(PySparkException, match="does not fit|OUT_OF_RANGE"):
        marts.order_items(session, source_dir).collect()
