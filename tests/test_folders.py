"""Tests for the order in which a file stream source reads staged files."""

from tickloom.sources.folders import Folder


def test_modification_times_follow_part_number_beyond_five_digits(spark, tmp_path):
    part_numbers = [0, 9, 10_000, 10_001, 99_999, 100_000, 100_001, 1_000_000]
    files = [
        tmp_path / f"part-{number:05d}-job-c000.snappy.parquet"
        for number in part_numbers
    ]
    for file in [tmp_path / "_SUCCESS", *reversed(files)]:
        file.touch()
    Folder(spark, str(tmp_path)).date_by_name()
    mtimes = [file.stat().st_mtime_ns for file in files]
    assert mtimes == sorted(set(mtimes))
