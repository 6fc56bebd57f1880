"""Read and write directory trees of CSV bar files, laid out as ``GRAIN/SECTOR/NAME.csv``."""

import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.clock import MARKET_ZONE, parse_date, parse_local_timestamp
from tickloom.functions.rules import first_failed_check
from tickloom.operators import keyed
from tickloom.schemas import PRICE_COLUMNS, SYMBOL, TEXT_PRICES
from tickloom.sources.folders import Folder

DAILY, MINUTE = "daily", "minute"

# This directory contains duplicates of the files in the sector directories.
COPIES_FOLDER = "all"

# Fields are parsed by position, so it does not matter whether a header says "date" or "datetime".
LINE_SCHEMA = f"ticker STRING, time STRING, {TEXT_PRICES}, volume STRING"
VALUE_COLUMNS = (*PRICE_COLUMNS, "volume")
_FIELD_COUNT = 2 + len(VALUE_COLUMNS)
_RAW_SCHEMA = (
    "file_path STRING, modified_at TIMESTAMP, block BIGINT, line STRING, line_no INT"
)
_CSV_OPTIONS = {
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Characters that would hide a file from Spark, allow path traversal, or act as a glob or escape.
_UNSAFE_CHARS = re.compile(r"\A[._]|[\x00-\x1f%:*?\[\]{}\\]")


@dataclass(frozen=True)
class BarFileTree:
    """A directory tree of CSV bar files under ``root``.

    A tree created by ``restore`` has a ``manifest`` of the original ``file_path`` and
    ``modified_at`` values, because object stores cannot backdate files and unsafe characters in
    names are percent-encoded.
    """

    spark: SparkSession
    root: str
    manifest: DataFrame | None = None

    @classmethod
    def restore(cls, archive: DataFrame, root: str) -> "BarFileTree":
        """Restore files in parallel from ``file_path``, ``modified_at`` and ``file_text`` rows."""
        spark = archive.sparkSession
        files = keyed.spread(archive.select("file_path", "file_text"), "file_path")
        files.foreachPartition(partial(_write_files, Folder(spark, root).uri))
        return cls(spark, root, archive.select("file_path", "modified_at"))

    def lines(
        self, grains: Sequence[str] = (DAILY, MINUTE), zone: str = MARKET_ZONE
    ) -> DataFrame:
        """Parse each file's lines into columns, skipping the header line.

        ``block`` and ``line_no`` define line order within a file. Prices and volume remain strings
        so that each job can round the exact source values. ``reject_reason`` flags malformed lines.
        The symbol is the line's ticker, falling back to the file name up to the first underscore.
        """
        path_parts = F.split("file_path", "/")
        has_all_fields = F.size(F.split("line", ",")) == _FIELD_COUNT
        parsed = F.from_csv(
            F.when(has_all_fields, F.col("line")), LINE_SCHEMA, {"quote": ""}
        )
        parsed_lines = self._raw_lines(grains).select(
            "*",
            path_parts[0].alias("grain"),
            path_parts[1].alias("sector"),
            F.inline(F.array(parsed)),
        )
        file_symbol = F.substring_index(
            F.regexp_replace(path_parts[2], r"\.csv\z", ""), "_", 1
        )
        is_daily = F.col("grain") == DAILY
        time = F.col("time")
        bars = parsed_lines.withColumns(
            {
                SYMBOL: F.upper(F.coalesce("ticker", file_symbol)),
                "bar_date": parse_date(
                    F.when(is_daily, time).otherwise(F.substring(time, 1, 10))
                ),
                "bar_time": F.when(~is_daily, parse_local_timestamp(time, zone)),
            }
        )
        reject_reason = first_failed_check(
            field_count=has_all_fields,
            time=F.isnotnull("bar_date") & (is_daily | F.isnotnull("bar_time")),
        )
        return bars.withColumn("reject_reason", reject_reason).drop("ticker", "time")

    def _raw_lines(self, grains: Sequence[str]) -> DataFrame:
        """Read raw lines, numbered per file block so that large files can be split across tasks."""
        root = Folder(self.spark, self.root)
        grain_dirs = [root.child(name) for name in root.names() if name in grains]
        if not grain_dirs:
            return self.spark.createDataFrame([], _RAW_SCHEMA)
        raw_lines = self.spark.read.text(
            grain_dirs, lineSep="\n", recursiveFileLookup=True, pathGlobFilter="*.csv"
        )
        path = self._relative_path(root, F.col("_metadata.file_path"))
        lines = (
            # A filter on the path alone is pushed down to file listing.
            raw_lines.filter(
                path.rlike(rf"\A[^/]+/(?!{COPIES_FOLDER}/)[^/]+/[^/]+\.csv\z")
            )
            .select(
                path.alias("file_path"),
                F.col("_metadata.file_modification_time").alias("modified_at"),
                F.col("_metadata.file_block_start").alias("block"),
                F.regexp_replace("value", r"\r\z", "").alias("line"),
            )
            .mapInArrow(_add_line_numbers, _RAW_SCHEMA)
            .filter("block > 0 OR line_no > 1")
        )
        if self.manifest is None:
            return lines
        return lines.drop("modified_at").join(self.manifest, "file_path")

    def _relative_path(self, root: Folder, uri: Column) -> Column:
        absolute_path = _unquote(F.regexp_replace(uri, r"\A[^/]*(//[^/]*)?", ""))
        relative_path = F.substr(
            absolute_path, F.lit(len(unquote(urlparse(root.uri).path)) + 2)
        )
        return relative_path if self.manifest is None else _unquote(relative_path)


def export_csv(bars: DataFrame, path: str, time: str) -> None:
    """Write bars as CSV files with headers, partitioned by ``sector`` and ``ticker``.

    CSV readers then see only these bars under ``path``. Once the new export is complete, any
    previous export is moved to a hidden ``_replaced-*`` directory rather than deleted.
    """
    root = Folder(bars.sparkSession, path)
    run_id = uuid.uuid4().hex
    partition_cols = ["sector", "ticker"]
    # Write cost is driven by file count rather than data size.
    sorted_bars = keyed.spread(bars, *partition_cols).sortWithinPartitions(
        *partition_cols, time
    )
    sorted_bars.write.partitionBy(partition_cols).csv(
        root.child(f"_pending-{run_id}"), **_CSV_OPTIONS
    )

    def list_sector_partitions(folder: Folder) -> list[str]:
        return [name for name in folder.names() if name.startswith("sector=")]

    for name in list_sector_partitions(root):
        root.create(f"_replaced-{run_id}")
        root.rename(name, f"_replaced-{run_id}/{name}")
    for name in list_sector_partitions(
        Folder(bars.sparkSession, root.child(f"_pending-{run_id}"))
    ):
        root.rename(f"_pending-{run_id}/{name}", name)


def _add_line_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add a 1-based ``line_no`` within each file block.

    The CSV reader cannot be used to skip headers because it ignores blank header lines.
    """
    last_block, last_line_no = None, 0
    for batch in batches:
        paths = batch["file_path"]
        blocks = batch["block"]
        row_indices = np.arange(len(batch))
        is_block_start = pc.or_(
            pc.not_equal(paths[1:], paths[:-1]), pc.not_equal(blocks[1:], blocks[:-1])
        )
        start_indices = np.maximum.accumulate(
            row_indices * np.append(True, is_block_start)
        )
        line_offset = last_line_no if (paths[0], blocks[0]) == last_block else 0
        line_numbers = (
            row_indices - start_indices + 1 + line_offset * (start_indices == 0)
        )
        last_block = (paths[-1], blocks[-1])
        last_line_no = line_numbers[-1]
        yield batch.append_column("line_no", pa.array(line_numbers, pa.int32()))


def _unquote(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _escape_path_segment(name: str) -> str:
    return _UNSAFE_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", name)


def _write_files(root_uri: str, files: Iterable[Row]) -> None:
    # Arrow uses the "s3" scheme where Hadoop uses "s3a".
    file_system, root = pyarrow.fs.FileSystem.from_uri(
        re.sub(r"\As3a:", "s3:", root_uri)
    )
    for file_path, file_text in files:
        path_parts = file_path.split("/")
        if "" in path_parts:
            continue
        target_path = posixpath.join(root, *map(_escape_path_segment, path_parts))
        file_system.create_dir(posixpath.dirname(target_path))
        with file_system.open_output_stream(target_path, compression=None) as stream:
            stream.write(file_text.encode())
