"""Tests for loading bars from CSV directory trees. The malformed files are synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import (
    ARROW_BATCH_ROWS,
    FILE_SPLIT_BYTES,
    at,
    records,
    count_scanned_rows,
    create_stocks_df,
    table,
    collect_sorted_tuples,
)
from tickloom.jobs import csv_loads
from tickloom.operators import keyed
from tickloom.operators.bars import monthly_averages
from tickloom.operators.ingest import parse_bar_lines
from tickloom.sources.bar_files import BarFileTree

HEADER = "ticker,date,open,high,low,close,volume"


@pytest.fixture
def tree(spark, tmp_path):
    def write_files(files: dict[str, str]) -> BarFileTree:
        root = tmp_path / "bar files"
        for relative_path, text in files.items():
            (root / relative_path).parent.mkdir(parents=True, exist_ok=True)
            (root / relative_path).write_bytes(text.encode())
        return BarFileTree(spark, str(root))

    return write_files


def test_scan_returns_valid_bars_and_quarantines_malformed_lines(spark, tree, tmp_path):
    bar = "2024-01-02,1,2,3,4,5"
    files = {
        "daily/Food & Drink/abc_old.csv": f"{HEADER}\n,{bar}\n\n{HEADER}\nxyz,{bar},6\nxyz,{bar}",
        "daily/Cafés+/Q.csv": f'\r\n"q",{bar}\r\n q,2024-01-03,NaN,, 3,1e2,4021.0\r\n',
        "daily/Cafés+/headless.csv": f"H,{bar}",
        "daily/Cafés+/empty.csv": "",
        "daily/Cafés+/notes.txt": f"{HEADER}\nN,{bar}",
        "daily/Cafés+/deeper/D.csv": f"{HEADER}\nD,{bar}",
        "daily/all/COPY.csv": f"{HEADER}\nCOPY,{bar}",
        "weekly/Power/W.csv": f"{HEADER}\nW,{bar}",
        "minute/Power/M.csv": f"{HEADER}\nM,{bar}\nM,2025-11-28 09:15:00,1,2,3,4,5.5\n",
    }
    quarantine = str(tmp_path / "unreadable")
    csv_loads.scan_bars(tree(files), quarantine)
    bars_df = csv_loads.scan_bars(tree({}), quarantine)
    assert collect_sorted_tuples(
        bars_df, "stock_symbol", "sector", "bar_time", "low_price", "volume"
    ) == [
        (" Q", "Cafés+", None, None, 4021.0),
        ('"Q"', "Cafés+", None, 3.0, 5.0),
        ("ABC", "Food & Drink", None, 3.0, 5.0),
        ("M", "Power", at(0), 3.0, 5.5),
        ("XYZ", "Food & Drink", None, 3.0, 5.0),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(quarantine), "line_no", "reject_reason"
    ) == [
        (2, "time"),
        (3, "field_count"),
        (4, "time"),
        (5, "field_count"),
    ]


def test_missing_directory_returns_no_lines(spark, tmp_path):
    assert BarFileTree(spark, str(tmp_path / "nothing")).lines().isEmpty()


def test_restore_handles_special_characters_and_prevents_path_traversal(
    spark, tmp_path
):
    paths = [
        "daily/_x/.a:b%41*.csv",
        "daily/../up.csv",
        "../../out.csv",
        "/daily/S/abs.csv",
    ]
    text = f"{HEADER}\nA,2024-01-02,1,1,1,1,1"
    files = [
        {"file_path": path, "modified_at": at(5), "file_text": text} for path in paths
    ]
    root = tmp_path / "deep" / "root"
    lines_df = BarFileTree.restore(table(spark, "bar_files", files), str(root)).lines()
    assert collect_sorted_tuples(lines_df, "file_path", "modified_at") == [
        (paths[1], at(5)),
        (paths[0], at(5)),
    ]
    assert all(root in path.parents for path in tmp_path.rglob("*.csv"))


def test_restore_handles_long_non_ascii_path(spark, tmp_path):
    path = f"daily/{'é' * 100}/A 1+.csv"
    text = f"{HEADER}\nA,2024-01-02,1,1,1,1,1"
    archive_df = table(spark, "bar_files", [{"file_path": path, "file_text": text}])
    assert collect_sorted_tuples(
        BarFileTree.restore(archive_df, str(tmp_path)).lines(), "file_path"
    ) == [(path,)]


def test_reading_lines_avoids_shuffle_and_prunes_duplicate_directory(tree, configure):
    text = "\n".join([HEADER, *["A,2024-01-02,1,1,1,1,1"] * 9])
    configure(ARROW_BATCH_ROWS, 4)
    lines_df = tree(
        {f"daily/{sector}/A.csv": text for sector in ("all", "Power", "Tools")}
    ).lines()
    assert collect_sorted_tuples(lines_df, "line_no") == sorted(
        [(line_no,) for line_no in range(2, 11)] * 2
    )
    assert count_scanned_rows(lines_df) == 20
    assert "Exchange" not in lines_df._jdf.queryExecution().executedPlan().toString()


def test_deduplication_keeps_last_valid_line_across_file_splits(
    spark, tree, tmp_path, configure
):
    lines = [
        f"AAA,2025-11-28 09:15:00,1,1,1,2.675,{volume}.9" for volume in range(3000)
    ]
    lines += ["AAA,2025-11-28 09:15:00,1,1,1,,1", "BBB,2025-11-28 09:15:00,1,1,1,1,1"]
    file_tree = tree({"minute/Power/AAA.csv": "\r\n".join([HEADER, *lines])})
    paths = str(tmp_path / "table"), str(tmp_path / "rejected")
    configure(FILE_SPLIT_BYTES, 20_000)
    assert file_tree.lines().select("block").distinct().count() > 3
    assert file_tree.lines().count() == len(lines)
    for _ in range(2):
        loaded_df = csv_loads.load_minute_files(
            file_tree, create_stocks_df(spark, "AAA"), *paths
        )
        assert collect_sorted_tuples(loaded_df, "close_price", "volumes") == [
            (Decimal("2.68"), 2999)
        ]
    assert collect_sorted_tuples(spark.read.parquet(paths[1]), "reject_reason") == [
        ("price",),
        ("unlisted",),
    ]


def test_symbol_width_truncates_symbols(spark, tree):
    lines_df = tree(
        {"minute/S/AAAQ.csv": f"{HEADER}\n,2025-11-28 09:15:00,1,1,1,1,1"}
    ).lines()
    parsed_df = parse_bar_lines(
        lines_df, create_stocks_df(spark, "AAA"), symbol_width=3
    )
    assert collect_sorted_tuples(parsed_df, "stock_symbol", "reject_reason") == [
        ("AAA", None)
    ]


DECEMBER_CSV = (
    f"{HEADER}\nAAA,2024-12-30,10,12,9,11,100\nAAA,2024-12-31,11,14,10,13,210\n"
)


def test_monthly_averages_use_calendar_days_and_overwrite_output(spark, tree, tmp_path):
    paths = str(tmp_path / "monthly"), str(tmp_path / "unreadable")
    csv_loads.write_monthly_averages(
        tree({"daily/Power/AAA.csv": DECEMBER_CSV * 2}), *paths
    )
    monthly_df = csv_loads.write_monthly_averages(
        tree({"daily/Power/AAA.csv": DECEMBER_CSV}), *paths
    )
    columns = (
        "month_start",
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        "volume",
    )
    assert collect_sorted_tuples(monthly_df, *columns) == [
        (date(2024, 12, 1), 0.68, 0.84, 0.61, 0.77, 10.0)
    ]

    written_df = spark.read.csv(paths[0], header=True, inferSchema=True)
    assert records(written_df.select(*monthly_df.columns)) == records(monthly_df)
    assert [
        "/sector=Power/ticker=AAA/" in path for path in written_df.inputFiles()
    ] == [True]


def test_monthly_averages_with_observed_divisor_and_edge_case_values(tree):
    text = DECEMBER_CSV + "BBB,2024-02-01,x,1e30,-0.145,1,1\n"
    valid_df, _ = keyed.split_rejects(tree({"daily/Power/AAA.csv": text}).lines())
    monthly_df = monthly_averages(valid_df, divisor="observed")
    assert collect_sorted_tuples(
        monthly_df, "stock_symbol", "open_price", "high_price", "low_price"
    ) == [
        ("AAA", 10.5, 13.0, 9.5),
        ("BBB", 0.0, 1e30, -0.14),
    ]
