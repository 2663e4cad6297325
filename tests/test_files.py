"""Tests for CSV line validation, directory reads and external table refreshes."""

from __future__ import annotations

import gzip
import os
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr, lit

from starmill.jobs import files, files_sql, streams
from starmill.plans.external import ExternalTable
from starmill.plans.layouts import TRADES
from starmill.session import create_local_df
from starmill.sources.delimited import (
    DATE,
    infer_layout,
    find_rejected_lines,
    parse_valid_lines,
)
from starmill.sources.files import LINE_SCHEMA, LineTable, TextFolder, with_line_numbers
from starmill.sources.raw import read_source
from tests import samples
from tests.comparing import assert_matches_sql, sort_rows, collect_rows, run_sql
from tests.samples import bar_line
from tests.stopping import fail_before_commit
from tests.watching import watched_plans

# Malformed lines, mapped to their expected rejection reason and first invalid field.
BAD_LINES = {
    "": ("field_count", None),
    bar_line() + ",": ("field_count", None),
    bar_line({8: "1e3", 19: "x"}): ("bad_decimal", 8),
    bar_line({13: "2025-02-29"}): ("bad_date", 13),
    bar_line({13: "2025-2-3"}): ("bad_date", 13),
    bar_line({15: "1.1234567"}): ("bad_decimal", 15),
    bar_line({19: " 7"}): ("bad_integer", 19),
    bar_line({20: "7\n"}): ("bad_integer", 20),
    bar_line({20: "٣"}): ("bad_integer", 20),
}


def make_lines_df(spark, *lines: str):
    return create_local_df(
        spark, [("f", *line) for line in enumerate(lines, start=1)], LINE_SCHEMA
    )


def write_landing_file(folder: Path, name: str, lines: list[str], day: int = 1) -> None:
    (folder / name).parent.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    mtime = datetime(2025, 2, day, tzinfo=UTC).timestamp()
    os.utime(folder / name, (mtime, mtime))


def test_every_line_after_header_is_parsed_or_rejected(spark):
    lines = make_lines_df(
        spark, bar_line(), *BAD_LINES, "," * 19, bar_line({2: ' "x', 19: "-007"})
    )
    rejects = find_rejected_lines(lines, TRADES).collect()
    assert {row.line: (row.reason, row.bad_field) for row in rejects} == BAD_LINES
    valid_df = parse_valid_lines(lines, TRADES).select(
        "market_segment", "number_of_contracts"
    )
    assert collect_rows(valid_df) == [(None, None), (' "x', -7)]


def test_date_pattern_matches_exactly_the_valid_dates(spark):
    candidates = spark.range(10_000 * 14 * 33).selectExpr(
        "int(id DIV (14 * 33)) AS y", "int(id DIV 33 % 14) AS m", "int(id % 33) AS d"
    )
    accepted_df = candidates.where(DATE.fits(expr("printf('%04d-%02d-%02d', y, m, d)")))
    days = accepted_df.selectExpr("make_date(y, m, d) AS day")
    stats = days.selectExpr("min(day)", "max(day)", "count(*)").first()
    assert tuple(stats) == (date.min, date.max, date.max.toordinal())


def test_schema_inference_uses_all_values_without_data_loss(spark, tmp_path):
    lines = [
        "id,unit price,day,code,unused",
        "1,2,2024-05-01,3,",
        "-2,2.50,,2024-02-30,",
        "short",
    ]
    uploads = samples.make_file_lines("a.csv", lines, dataset="orders")
    df = files.seed_inferred_load(
        spark, samples.write_sources(tmp_path, upload_lines=uploads)
    )
    assert df.columns == [*lines[0].split(","), "file_name"]
    assert collect_rows(df.drop("file_name")) == [
        (-2, Decimal("2.5"), None, "2024-02-30", None),
        (1, Decimal(2), date(2024, 5, 1), "3", None),
    ]


@pytest.mark.parametrize("tables", ["source_dir", "awkward_dir"])
def test_inferred_load_round_trips_values(request, spark, tables):
    folder = request.getfixturevalue(tables)
    df = files.seed_inferred_load(spark, folder).drop("file_name")
    body = run_sql(
        "SELECT line FROM upload_lines WHERE dataset = 'orders' AND line_no > 1", folder
    )
    parsers = {
        "bigint": int,
        "decimal": Decimal,
        "date": date.fromisoformat,
        "string": str,
    }
    col_parsers = [parsers[dtype.partition("(")[0]] for _, dtype in df.dtypes]
    expected = [
        tuple(
            parse(raw) if raw else None
            for parse, raw in zip(col_parsers, fields, strict=True)
        )
        for (line,) in collect_rows(body)
        if len(fields := line.split(",")) == len(col_parsers)
    ]
    assert collect_rows(df) == sort_rows(expected)


def test_inferred_decimals_preserve_precision(spark, tmp_path):
    tiny = "0.0000000000000000004"
    long = "-12.1234567890123456789012"
    too_long = "0." + "3" * 40
    write_landing_file(tmp_path, "a.csv", ["a,b", f"{tiny},{too_long}", f"{long},1"])
    df = files.seed_inferred_load(spark, "", files_dir=str(tmp_path)).drop("file_name")
    assert df.dtypes == [("a", "decimal(24,22)"), ("b", "string")]
    assert collect_rows(df) == [(Decimal(long), "1"), (Decimal(tiny), too_long)]


def test_later_files_are_aligned_by_header_or_quarantined(spark, tmp_path, warehouse):
    input_dir = tmp_path / "in"
    write_landing_file(input_dir, "a.csv", ["id,x,x", "1,a,b", "2,short"])
    write_landing_file(input_dir, "b.csv", ["x,x,id", "c,d,3", "e,4"])
    write_landing_file(input_dir, "c.csv", ["id,x,y", "5,f,g"])
    df = files.seed_inferred_load(spark, "", warehouse.path, str(input_dir))
    assert collect_rows(df) == [(1, "a", "b", "a.csv"), (3, "c", "d", "b.csv")]
    rejects = warehouse.table("upload_orders_quarantine").read()
    assert collect_rows(rejects.select("file_name", "line_no", "line", "reason")) == [
        ("a.csv", 3, "2,short", "field_count"),
        ("b.csv", 3, "e,4", "field_count"),
        ("c.csv", 2, "5,f,g", "bad_header"),
    ]


def test_every_file_in_location_is_loaded_or_reported_as_skipped(
    spark, tmp_path, warehouse
):
    input_dir = tmp_path / "in ü%20+"
    names = [
        "a.csv",
        "_b.csv",
        ".c",
        "_d/e.csv",
        "f/_é [1]+%.csv",
        "day=1/g.csv",
        "day=2/g.csv",
    ]
    for count, name in enumerate(names):
        write_landing_file(input_dir, name, [bar_line(), *[bar_line()] * count, "cut"])
    write_landing_file(input_dir, "_SUCCESS", [])
    write_landing_file(input_dir, "h.csv._COPYING_", ["header"])
    (input_dir / "_i.csv.gz").write_bytes(
        gzip.compress(f"header\n{bar_line()}".encode())
    )
    load_report = files.external_location_load(spark, str(input_dir), warehouse.path)
    expected = [
        (name, count, 1, 3 * count, count + 2) for count, name in enumerate(names)
    ]
    assert collect_rows(load_report) == sorted(
        [*expected, ("_i.csv.gz", 1, 0, 3, None)]
    )
    skipped = collect_rows(warehouse.table("trades_skipped").read())
    assert skipped == [("_SUCCESS", "empty"), ("h.csv._COPYING_", "still being copied")]


def test_folder_load_scans_twice_and_shuffles_text_once(spark, tmp_path):
    write_landing_file(tmp_path, "a.csv", ["header", bar_line(), "cut"])
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    with watched_plans() as plans:
        files.external_trades_load(session, "", files_dir=str(tmp_path))
    count_plan, load_plan = (plan for plan in plans if "FileScan text" in plan)
    assert "partial_count" in count_plan and "Join" not in count_plan
    assert (
        load_plan.count("FileScan text")
        == load_plan.count("Exchange hashpartitioning")
        == 1
    )


def test_blank_and_duplicate_header_names_are_made_unique(spark):
    layout = infer_layout(
        make_lines_df(spark, "a,A,,file_name", "1,2,3,4"), "file_name"
    )
    assert list(layout) == ["a", "A_2", "_3", "file_name_4"]


def test_upload_without_header_loads_no_rows(spark, awkward_dir, empty_dir):
    assert files.seed_inferred_load(spark, awkward_dir, dataset="headless").isEmpty()
    assert files.seed_inferred_load(spark, empty_dir).isEmpty()


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    contents = {
        "big.csv": [f"line {n}" * (n % 3) for n in range(900)],
        "a b+[1]%.csv": ["x", ""],
    }
    contents["sub/_big.csv"] = contents["big.csv"]
    for name, lines in contents.items():
        write_landing_file(tmp_path, name, lines)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    folder = TextFolder(session, str(tmp_path))
    expected = sorted(
        (name, *line)
        for name, lines in contents.items()
        for line in enumerate(lines, start=1)
    )
    assert collect_rows(with_line_numbers(folder.scan())) == expected
    assert (
        collect_rows(with_line_numbers(folder.scan(["a b+[1]%.csv"]))) == expected[:2]
    )


def test_folder_load_matches_line_table_load(spark, source_dir, tmp_path, warehouse):
    sql = "SELECT file_name, list(line ORDER BY line_no) FROM trade_lines GROUP BY ALL"
    source_files = collect_rows(run_sql(sql, source_dir))
    for name, lines in source_files:
        write_landing_file(tmp_path / "in", name, lines)
    df = files.external_trades_load(
        spark, source_dir, warehouse.path, str(tmp_path / "in")
    )
    assert_matches_sql(df, files_sql.EXTERNAL_TRADES_LOAD, source_dir)

    table = ExternalTable(warehouse, "trades", TRADES)
    name = source_files[0][0]
    assert_matches_sql(
        table.quarantine.read(), files_sql.EXTERNAL_TRADES_REJECTS, source_dir
    )
    assert collect_rows(table.read(name)) == collect_rows(
        df.where(col("source_file_name") == name)
    )


def test_refresh_ingests_each_file_once(spark, tmp_path, warehouse):
    def refresh(day: int) -> list[tuple]:
        times = [datetime(2025, 2, day)]
        manifest = files.external_trades_refresh(
            spark, "", warehouse.path, str(input_dir), times
        )
        return [
            (name, load_ts.day, *counts)
            for name, load_ts, *counts in collect_rows(manifest)
        ]

    input_dir = tmp_path / "in"
    write_landing_file(input_dir, "early.csv", ["header", bar_line(), "cut"], day=2)
    write_landing_file(input_dir, "late.csv", ["header"], day=5)
    assert refresh(1) == []
    assert refresh(2) == [("early.csv", 2, 1, 1, 3)]
    write_landing_file(
        input_dir, "early.csv", ["header", bar_line(), bar_line()], day=3
    )
    assert refresh(9) == [("early.csv", 2, 1, 1, 3), ("late.csv", 9, 0, 0, 0)]
    assert warehouse.table("trades_refreshed").read().count() == 1


def test_interrupted_refresh_does_not_lose_or_duplicate_rows(
    spark, awkward_dir, warehouse
):
    def refresh() -> ExternalTable:
        table = ExternalTable(warehouse, "trades", TRADES)
        table.refresh(source, datetime(2026, 1, 1), lit(0), files_per_commit=4)
        return table

    source = LineTable(read_source(spark, awkward_dir, "trade_lines"))
    with fail_before_commit("trades_files", 2):
        refresh()
    table = refresh()
    assert_matches_sql(table.read(), files_sql.EXTERNAL_TRADES_LOAD, awkward_dir)
    assert_matches_sql(
        table.quarantine.read(), files_sql.EXTERNAL_TRADES_REJECTS, awkward_dir
    )


def test_stream_ingests_files_from_folder(spark, tmp_path, warehouse):
    input_dir = tmp_path / "in"
    for day in (1, 2):
        write_landing_file(
            input_dir, f"day={day}/a.csv", [bar_line(), bar_line(), "cut"], day
        )
        volumes = streams.stream_trade_files(
            spark, "", warehouse.path, files_dir=str(input_dir)
        )
        assert collect_rows(volumes) == [
            (date(2025, 2, 3), "FABC", day, 3 * day, 2 * day)
        ]
    rejects = (
        warehouse.table("trades_live_quarantine").read().select("file_name", "line_no")
    )
    assert collect_rows(rejects) == [("day=1/a.csv", 3), ("day=2/a.csv", 3)]


def test_stream_ingests_new_files_regardless_of_modification_time(
    spark, tmp_path, warehouse
):
    input_dir = tmp_path / "in"
    for day in (28, 1):
        write_landing_file(input_dir, f"{day}.csv", ["header", bar_line()], day)
        volumes = streams.stream_trade_files(
            spark, "", warehouse.path, files_dir=str(input_dir)
        )
    assert volumes.first().bar_count == 2
