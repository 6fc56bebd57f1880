"""Jobs that load and aggregate directory trees of CSV bar files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numbers import parse_double
from tickloom.jobs.minute_bars import MINUTE_KEYS, minute_price_table
from tickloom.jobs.quarantine import set_aside
from tickloom.operators import keyed
from tickloom.operators.bars import monthly_averages
from tickloom.operators.ingest import parse_bar_lines
from tickloom.schemas import SYMBOL
from tickloom.sources.bar_files import (
    DAILY,
    MINUTE,
    VALUE_COLUMNS,
    BarFileTree,
    export_csv,
)
from tickloom.workspace import checkpoint

_LINE_ORDER_COLUMNS = ("modified_at", "file_path", "block", "line_no")


def _quarantine_invalid_lines(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Quarantine rejected lines and return the valid ones, reading the files only once."""
    rejected_line = F.when(F.isnotnull("reject_reason"), F.col("line"))
    accepted, rejected = keyed.split_rejects(
        checkpoint(lines.withColumn("line", rejected_line))
    )
    set_aside(
        rejected.select(*_LINE_ORDER_COLUMNS, "line", "reject_reason"),
        quarantine_path,
        _LINE_ORDER_COLUMNS,
    )
    return accepted.drop("line")


def scan_bars(tree: BarFileTree, quarantine_path: str) -> DataFrame:
    """Read all bars in the tree into typed columns. Values that are not finite numbers become null."""
    return _quarantine_invalid_lines(tree.lines(), quarantine_path).select(
        "file_path",
        "grain",
        "sector",
        SYMBOL,
        "bar_date",
        "bar_time",
        *(parse_double(F.col(name)).alias(name) for name in VALUE_COLUMNS),
    )


def load_minute_files(
    tree: BarFileTree, stocks: DataFrame, table_path: str, quarantine_path: str
) -> DataFrame:
    """Upsert the tree's minute bars and return the table's contents.

    Bars are deduplicated by keeping the last line, ordered by file modification time, path and
    position in the file. All files are loaded in one write, so an interrupted run loads nothing.
    """
    table = minute_price_table(tree.spark, table_path)
    bars = _quarantine_invalid_lines(
        parse_bar_lines(tree.lines([MINUTE]), stocks), quarantine_path
    )
    table.upsert(keyed.latest(bars, MINUTE_KEYS, *_LINE_ORDER_COLUMNS))
    return table.read()


def write_monthly_averages(
    tree: BarFileTree, output_path: str, quarantine_path: str
) -> DataFrame:
    """Overwrite the monthly CSV files under ``output_path`` with averages of the tree's daily bars.

    Returns the rows that were written.
    """
    monthly_df = checkpoint(
        monthly_averages(
            _quarantine_invalid_lines(tree.lines([DAILY]), quarantine_path)
        )
    )
    export_csv(
        monthly_df.withColumn("ticker", F.col(SYMBOL)), output_path, time="month_start"
    )
    return monthly_df
