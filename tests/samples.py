"""Small raw tables for tests. All rows and corrupted lines are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starmill.sources.raw import SCHEMAS, get_source_path

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(4,2)": pa.decimal128(4, 2),
}

LONG_AGO = datetime(2023, 1, 1)
TICK = timedelta(microseconds=1)

SAMPLE_BAR_FIELDS = "ZZ01,FABC,ABC,ZZU1,EUR,FUT,20250321,,,,,7,2025-02-03,08:00,10.5,11,10,10.75,3,2".split(
    ","
)


def append_source_file(
    source_dir: Path | str, table_name: str, rows: Iterable[dict]
) -> None:
    """Append a Parquet file to a raw table. Omitted columns default to null, except `loaded_at`."""
    ddl_tokens = SCHEMAS[table_name].split()
    types = [ARROW_TYPES[token.rstrip(",")] for token in ddl_tokens[1::2]]
    schema = pa.schema(zip(ddl_tokens[::2], types, strict=True))
    table_dir = Path(get_source_path(str(source_dir), table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    records = pa.Table.from_pylist(
        [{"loaded_at": LONG_AGO, **row} for row in rows], schema
    )
    pq.write_table(records, table_dir / f"{len(list(table_dir.iterdir()))}.parquet")


def write_sources(source_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all raw tables, leaving unspecified ones empty, and return the source directory."""
    for name in SCHEMAS:
        append_source_file(source_dir, name, tables.get(name, []))
    return str(source_dir)


def bar_line(changes: dict[int, str] | None = None) -> str:
    """Return a valid trade bar CSV line with optional field overrides by 1-based position."""
    return ",".join(
        (changes or {}).get(pos, field)
        for pos, field in enumerate(SAMPLE_BAR_FIELDS, start=1)
    )


def make_file_lines(file_name: str, lines: Sequence[str], **columns) -> list[dict]:
    numbered = enumerate(lines, start=1)
    return [
        {"file_name": file_name, "line_no": n, "line": line, **columns}
        for n, line in numbered
    ]


def make_clean_tables() -> dict[str, list[dict]]:
    """Build raw tables for one customer with two orders and no data quality errors."""
    order = {
        "o_custkey": 1,
        "o_orderstatus": "F",
        "o_totalprice": Decimal(600_000),
        "o_orderdate": date(2025, 1, 20),
        "o_ordertime": datetime(2025, 1, 20, 12),
    }
    line_item = {
        "l_partkey": 1,
        "l_suppkey": 1,
        "l_linenumber": 1,
        "l_quantity": Decimal(2),
        "l_extendedprice": Decimal(600_000),
        "l_discount": Decimal(0),
        "l_tax": Decimal(0),
        "l_returnflag": "A",
    }
    return {
        "src_region": [{"r_regionkey": 1, "r_name": "EUROPE"}],
        "src_nation": [{"n_nationkey": 1, "n_name": "NORTHLAND", "n_regionkey": 1}],
        "src_customer": [{"c_custkey": 1, "c_nationkey": 1, "c_mktsegment": "retail "}],
        "src_supplier": [{"s_suppkey": 1, "s_nationkey": 1, "s_acctbal": Decimal(5)}],
        "src_part": [{"p_partkey": 1}],
        "src_partsupp": [
            {"ps_partkey": 1, "ps_suppkey": 1, "ps_supplycost": Decimal(3)}
        ],
        "src_orders": [{**order, "o_orderkey": key} for key in (1, 2)],
        "src_lineitem": [{**line_item, "l_orderkey": key} for key in (1, 2)],
    }


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate all raw tables from small pools of edge-case values to cover their combinations."""
    rng = _RowGenerator(seed)
    return {
        **_make_master_data(rng),
        **_make_orders_and_lines(rng),
        "order_feed": make_edge_case_feed(seed),
        "trade_lines": _make_trade_lines(rng),
        "upload_lines": _make_upload_lines(),
    }


def make_edge_case_feed(seed: int) -> list[dict]:
    """Generate order changes in loads that overlap in time, with ties, duplicates, gaps and nulls."""
    rng, changes = _RowGenerator(seed), []
    for load_no in (1, 2, 4, 5):
        days = [
            date(2024, 12, 12) + timedelta(days=load_no * 14 + week * 7)
            for week in range(4)
        ]
        changes += rng.rows(
            30,
            load_no=[load_no],
            order_id=[None, -3, 2**40, *range(8 * load_no), *[1] * 8],
            modified_at=[None, *days],
            customer_id=[None, 1, 2],
            status=[None, "placed", "Placed ", "shipped"],
            order_date=[None, date(2025, 1, 1)],
            platform=[None, "", "kiosk"],
            amount_cents=[
                None,
                0,
                49,
                50,
                -250,
                10**16 - 1,
                10**16,
                10**18 - 50,
                -(2**63),
            ],
        )
    rng.shuffle(changes)
    numbered = _add_sequential_keys("change_id", changes)
    return [*numbered, *numbered[:9], {"change_id": -1, "load_no": 6}]


class _RowGenerator(random.Random):
    def rows(self, count: int, **values: Sequence) -> list[dict]:
        return [
            {name: self.choice(pool) for name, pool in values.items()}
            for _ in range(count)
        ]


def _add_sequential_keys(key_column: str, rows: list[dict]) -> list[dict]:
    return [{key_column: i, **row} for i, row in enumerate(rows)]


def _nullable_decimals(*literals: str) -> list[Decimal | None]:
    return [None, *map(Decimal, literals)]


def _boundary_timestamps(*timestamps: datetime) -> list[datetime]:
    return [
        timestamp + offset * TICK for timestamp in timestamps for offset in (-1, 0, 1)
    ]


TEXTS = [None, "", " ", "null", "a", "A", "a ", 'ö"\n', "ö"]
ARRIVAL_TIMES = [
    *[LONG_AGO] * 12,
    *_boundary_timestamps(
        datetime(2024, 9, 25), datetime(2025, 1, 31, 6), datetime(2025, 3, 1, 6)
    ),
    *_boundary_timestamps(*(datetime(2025, 2, day, 6) for day in (22, 25, 28))),
]


def _make_master_data(rng: _RowGenerator) -> dict[str, list[dict]]:
    nation_keys = [None, 99, *range(7), 0, 1, 2]
    balances = _nullable_decimals("0", "-0.01", "9999999999.99")
    customers = rng.rows(
        30,
        c_custkey=range(20),
        c_name=TEXTS[:4],
        c_nationkey=nation_keys,
        c_acctbal=balances,
        c_mktsegment=[None, "RETAIL", "retail"],
        loaded_at=ARRIVAL_TIMES,
    )
    part_suppliers = rng.rows(
        40,
        ps_partkey=range(5),
        ps_suppkey=range(7),
        ps_supplycost=_nullable_decimals("0", "0.01", "19.99"),
    )
    regions = [{"r_name": name} for name in ("EUROPE", "Europe", None)]
    nations = [("A", 0), ("A", 0), (None, 1), ("B", 2), ("C", 1), ("D", 9), ("E", None)]
    return {
        "src_region": _add_sequential_keys("r_regionkey", regions),
        "src_nation": _add_sequential_keys(
            "n_nationkey", [{"n_name": n, "n_regionkey": r} for n, r in nations]
        ),
        "src_customer": customers + customers[:4],
        "src_supplier": _add_sequential_keys(
            "s_suppkey", rng.rows(6, s_nationkey=nation_keys, s_acctbal=balances)
        ),
        "src_part": _add_sequential_keys(
            "p_partkey", [{"p_size": size} for size in (None, 0, -3, 2**31 - 1)]
        ),
        "src_partsupp": part_suppliers + part_suppliers[:3],
    }


def _make_orders_and_lines(rng: _RowGenerator) -> dict[str, list[dict]]:
    boundary_dates = [
        date(1998, 12, 31),
        date(1999, 1, 1),
        date(2015, 3, 2),
        date(2015, 3, 3),
    ]
    saturdays = [date(2024, 9, 21) + timedelta(weeks=n) for n in (0, 1, 2, 3, 23)]
    midnights = [datetime(2024, 9, day) for day in (1, 20, 23, 25)] + [
        datetime(2025, 1, 11)
    ]
    midnights += [datetime(2025, 2, 22), datetime(2025, 2, 25), datetime(2025, 3, 1)]
    order_values = {
        "o_custkey": [None, *range(24), *[3] * 8],
        "o_orderstatus": [None, "F", "F", "F", "f", "F "],
        "o_totalprice": _nullable_decimals(
            "0", "-5", "200000", "999999.50", "1000000", "9999999999.99"
        ),
        "o_orderdate": [None, *boundary_dates, *saturdays, date(2025, 2, 28)],
        "o_ordertime": [
            None,
            *_boundary_timestamps(*midnights, datetime(2025, 2, 22, 6)),
        ],
        "o_orderpriority": TEXTS[:3],
        "o_shippriority": [None, 0, 0, 1],
        "o_comment": TEXTS,
        "loaded_at": ARRIVAL_TIMES,
    }
    orders = _add_sequential_keys("o_orderkey", rng.rows(90, **order_values))
    static_orders = (
        orders[5:70]
        + orders[5:9]
        + _add_sequential_keys("o_orderkey", rng.rows(95, **order_values))[70:]
    )
    days = [None, date(2024, 11, 29), date(2024, 11, 30), date(2024, 12, 1)]
    line_items = rng.rows(
        400,
        l_orderkey=[None, -1, *range(3, 95), *[7] * 30],
        l_linenumber=[None, -1, *range(1, 6)],
        l_partkey=[None, *range(5)],
        l_suppkey=[None, *range(7)],
        l_quantity=_nullable_decimals("0", "0.07", "3", "16"),
        l_extendedprice=_nullable_decimals(
            "0", "0.01", "0.05", "-0.05", "104.35", "2e6", "9999999999.99"
        ),
        l_discount=_nullable_decimals("0", "0.01", "0.05", "1", "1.50", "-0.33"),
        l_tax=_nullable_decimals("0", "0.10", "0.19", "-0.50"),
        l_returnflag=[None, "R", "R", "A", "A", "N", "r", "R ", ""],
        l_linestatus=[None, "P", "F", "O", "o", ""],
        l_commitdate=days,
        l_receiptdate=days,
        l_shipmode=[
            None,
            "",
            "AIR",
            "air",
            "AIR ",
            "EXPRESS AIR",
            "ORDER YEAR",
            "null",
            "a`'.b",
        ],
        loaded_at=ARRIVAL_TIMES,
    )
    return {
        "src_orders": orders,
        "src_orders_static": static_orders,
        "src_lineitem": line_items + line_items[:20],
    }


def _make_trade_lines(rng: _RowGenerator) -> list[dict]:
    numbers = [
        "",
        "-0",
        "007",
        "1.123456",
        "1.1234567",
        "9" * 9,
        "9" * 12,
        "9" * 13,
        "1e3",
        " 7",
    ]
    numbers += ["+1", "1.", ".5", "٣", "7\n"]
    dates = [
        "",
        "2024-02-29",
        "2025-02-29",
        "2025-2-3",
        "2025-02-03 ",
        "1582-10-10",
        "0001-01-01",
    ]
    values = {
        2: ["", '"x', "ö "],
        12: ["", "07"],
        13: dates,
        14: ["", "07:59", "😀", "￿"],
    }
    values |= dict.fromkeys([8, 15, 16, 17, 18, 19, 20], numbers)
    rows = make_file_lines("only header.csv", ["header"], landed_at=LONG_AGO)
    for file_no, landed_at in enumerate(
        _boundary_timestamps(datetime(2025, 2, 10), datetime(2025, 2, 24))
    ):
        position_pairs = (rng.sample(list(values), 2) for _ in range(50))
        bars = [
            bar_line({pos: rng.choice(values[pos]) for pos in pair})
            for pair in position_pairs
        ]
        lines = [bar_line(), "", "," * 19, bar_line() + ",", *bars, bars[0]]
        rows += make_file_lines(f"día={file_no}/%.csv", lines, landed_at=landed_at)
    return rows


def _make_upload_lines() -> list[dict]:
    orders = [
        "key,customer,status,price,day",
        "1,2, é ,-3,2024-05-01",
        ",,,,",
        "",
        "1,2,x,3",
    ]
    orders += [
        f"{'9' * 18},1,x,1,",
        f"{'9' * 19},1,x,1,",
        "1,2,x,3.0,",
        "1,2,x,3,2024-02-30",
    ]
    rates = [
        "day,rate",
        "2024-01-01,4.50",
        "2024-01-01,-0.495",
        ",9999999.999999",
        "x,1",
        ",1.",
    ]
    return [
        *make_file_lines("b.csv", orders, dataset="orders"),
        *make_file_lines("a.csv", orders[:2], dataset="orders"),
        *make_file_lines("rates.csv", rates, dataset="rates"),
        *make_file_lines(
            "other.csv", ["n,,n,d", "1,,1.5,2024-01-01", "2,,3,"], dataset="Orders"
        ),
        *make_file_lines("headless.csv", ["a", "1"], dataset="headless")[1:],
    ]
