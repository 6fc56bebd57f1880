"""Test table and topic storage: atomic writes, idempotent replays and upserts."""

from dataclasses import dataclass, field
from unittest import mock

import pytest
from pyspark.errors import PySparkException

from tests.support import (
    at,
    records,
    count_scanned_rows,
    create_stocks_df,
    collect_sorted_tuples,
)
from tickloom.jobs.minute_bars import minute_store
from tickloom.operators.keyed import LISTED_VALUE_BYTES, LISTED_VALUES
from tickloom.schemas import PRICE_COLUMNS
from tickloom.sources.store import KeyedTable, Table
from tickloom.sources.tables import read_jdbc_table
from tickloom.sources.topics import (
    MESSAGE_SCHEMA,
    Topic,
    encode_messages,
    from_kafka_records,
    to_kafka_records,
)

SCHEMA = "day INT, note STRING"


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), SCHEMA)


def content(table: Table) -> list[tuple]:
    return collect_sorted_tuples(table.read(), "day", "note")


def test_missing_table_reads_as_empty_with_schema(spark, tmp_path):
    table = Table(spark, str(tmp_path / "new"), SCHEMA)
    assert not table.exists()
    assert table.read().dtypes == [("day", "int"), ("note", "string")]
    assert content(table) == []


def test_upsert_overwrites_and_append_new_preserves_existing_rows(
    spark, tmp_path, rows
):
    initial_df = rows((1, "old"), (2, "old"))
    incoming_df = rows((2, None), (3, "new"))
    keyed_table = KeyedTable(spark, str(tmp_path / "keyed"), SCHEMA, ["day"])
    append_table = Table(spark, str(tmp_path / "log"), SCHEMA)
    for batch_df in (initial_df, incoming_df, rows(), incoming_df):
        keyed_table.upsert(batch_df)
        append_table.append_new(batch_df, ["day"])
    assert content(keyed_table) == [(1, "old"), (2, None), (3, "new")]
    assert content(append_table) == [(1, "old"), (2, "old"), (3, "new")]


def test_labelled_write_is_idempotent(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), SCHEMA)
    table.append(rows((1, "first")), "batch-0")
    replayed = table.append(rows((1, "again")), "batch-0")
    assert (
        collect_sorted_tuples(replayed.read(), "day", "note")
        == content(table)
        == [(1, "first")]
    )
    with pytest.raises(ValueError, match="label"):
        table.append(rows(), "../elsewhere")


def test_failed_write_is_not_visible_to_readers(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), SCHEMA)
    table.append(rows((1, "kept")))
    failing_df = spark.range(8, numPartitions=8).selectExpr(
        "id AS day", "IF(id = 7, raise_error('lost'), 'half') AS note"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert content(table) == [(1, "kept")]
    assert spark.read.parquet(str(tmp_path)).count() == 1


def test_upsert_is_not_committed_when_dependency_fails(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["day"])
    with pytest.raises(ZeroDivisionError):
        table.upsert(rows((1, "early")), after=[lambda: 1 / 0])
    assert not table.exists()


def test_compaction_merges_commits_and_drops_deleted_keys(spark, tmp_path, rows):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["day"], keep="note != 'gone'", max_commits=2
    )
    table.upsert(rows((1, "a"), (2, "a")), "one")
    snapshot_df = table.read()
    table.upsert(rows((1, "gone")), "two")
    table.upsert(rows((2, "b")), "three")
    table.upsert(rows((1, "a"), (2, "a")), "one")
    assert content(table) == [(2, "b")]
    assert [name.rpartition("-")[2] for name in table.superseded_folders()] == [
        "one",
        "two",
    ]
    assert all("-replace-" in name for name in table.read().inputFiles())
    assert collect_sorted_tuples(snapshot_df, "day", "note") == [(1, "a"), (2, "a")]


@pytest.mark.parametrize("by_day", [True, False])
def test_daily_upsert_scans_only_affected_day(spark, tmp_path, by_day):
    def make_minute_bars(first_day: int, num_days: int, seq: int):
        return spark.range(
            100 * first_day, 100 * (first_day + num_days), 1, num_days
        ).selectExpr(
            "'AAA' AS stock_symbol",
            "timestamp_seconds(id DIV 100 * 86400 + id % 100 * 60) AS bar_time",
            *(f"1 AS {name}" for name in ("sector", "volumes", *PRICE_COLUMNS)),
            f"{seq} AS seq",
        )

    store = minute_store(spark, str(tmp_path))
    if not by_day:
        store = KeyedTable(spark, str(tmp_path), store.schema, store.keys)
    store.upsert(make_minute_bars(0, 40, seq=1))
    store.upsert(make_minute_bars(39, 1, seq=2))
    assert count_scanned_rows(store.lookup(make_minute_bars(39, 1, seq=3))) == 200

    files_before = set(store.read().inputFiles())
    for seq in (3, 4):
        store.upsert(make_minute_bars(42 - seq, 2, seq))
        store.compact()
    assert len(files_before & set(store.read().inputFiles())) >= 38 * by_day
    assert collect_sorted_tuples(
        store.read().groupBy("seq").count(), "seq", "count"
    ) == [
        (1, 3800),
        (3, 100),
        (4, 200),
    ]
    assert len(store.superseded_folders()) == (3 if by_day else 5)


def test_lookup_skips_data_between_requested_keys(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["note", "day"], sort_by=["note"])
    table.upsert(spark.range(100_000).selectExpr("id AS day", "'MMM' AS note"))
    table.upsert(rows((1, "AAA"), (2, "ZZZ")))

    def measure_lookup_scan(*missing_keys: str | None) -> int:
        matched_df = table.lookup(
            rows(*((0, note) for note in ("AAA", "ZZZ", *missing_keys))), by=["note"]
        )
        assert collect_sorted_tuples(matched_df, "day", "note") == [
            (1, "AAA"),
            (2, "ZZZ"),
        ]
        return count_scanned_rows(matched_df)

    assert measure_lookup_scan(None) == measure_lookup_scan(*map(str, range(50))) == 2
    assert (
        measure_lookup_scan(*map(str, range(LISTED_VALUES)))
        == measure_lookup_scan("é" * LISTED_VALUE_BYTES)
        == 100_002
    )
    assert table.lookup(rows(), by=["note"]).isEmpty()
    table.compact()
    assert measure_lookup_scan() < table.read().count() == 100_002


def test_period_stays_empty_after_all_keys_are_deleted(spark, tmp_path, rows):
    table_options = {
        "keep": "note != 'gone'",
        "period": "date_from_unix_date(nullif(day, 3))",
    }
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["day"], max_commits=1, **table_options
    )
    table.upsert(rows((1, "a"), (2, "a"), (3, "a")))
    table.upsert(rows((1, "gone"), (3, "b")))
    table.upsert(rows())
    assert content(table) == [(2, "a"), (3, "b")]


def test_arbitrary_string_partition_values_round_trip(spark, tmp_path, rows):
    values = list(enumerate(["", None, "Cafés & Co/2", "007", " x "]))
    table = Table(spark, str(tmp_path), SCHEMA, partition_by=["note"])
    table.append(rows(*values[:3]))
    table.append(rows())
    table.append(rows(*values[3:]))
    assert content(table) == values


@dataclass
class RecordingBroker:
    sent: list = field(default_factory=list)

    def send(self, messages_df) -> None:
        self.sent += [message["message_id"] for message in records(messages_df)]


def test_topic_mirrors_each_message_once(spark, tmp_path):
    def make_messages(*ids):
        return spark.createDataFrame(
            [(message_id, "AAA", "{}") for message_id in ids], MESSAGE_SCHEMA
        )

    broker = RecordingBroker()
    topic = Topic(spark, str(tmp_path), mirror=broker)
    topic.publish(make_messages("a"), "batch-0")
    topic.publish(make_messages("a"), "batch-0")
    topic.publish_new(make_messages("a", "b"))
    assert broker.sent == ["a", "b"]
    assert collect_sorted_tuples(topic.read(), "message_id") == [("a",), ("b",)]


def test_kafka_records_preserve_key_payload_and_order(spark):
    fills_df = spark.createDataFrame(
        [("AAA", 10, 1, "c"), ("AAA", 9, 2, "b"), ("AAA", 9, 1, "a")],
        "stock_symbol STRING, seq BIGINT, fill_no INT, id STRING",
    )
    outgoing = records(
        to_kafka_records(encode_messages(fills_df, fills_df["id"], "id"))
    )
    header = {"key": "message_id", "value": b"a"}
    assert outgoing[0] == {"key": "AAA", "value": '{"id":"a"}', "headers": [header]}
    assert [record["headers"][0]["value"] for record in outgoing] == [b"a", b"b", b"c"]

    incoming_df = spark.createDataFrame(
        [(0, 6, at(0), b"c"), (2, 5, at(0), b"b"), (0, 5, at(0), b"a")],
        "partition INT, offset BIGINT, timestamp TIMESTAMP, value BINARY",
    )
    assert [
        payload
        for _, payload in collect_sorted_tuples(
            from_kafka_records(incoming_df), "seq", "payload"
        )
    ] == [*"abc"]


def test_jdbc_read_is_partitioned_by_column_bounds(spark):
    stocks_df = create_stocks_df(spark, "AAA")
    mock_spark = mock.Mock()
    source_df = stocks_df.selectExpr(
        "0 AS extra", "* EXCEPT (stock_id)", "int(stock_id) AS STOCK_ID"
    )
    mock_spark.read.load.side_effect = [
        spark.createDataFrame([(3, 90)], "lo INT, hi INT"),
        source_df,
    ]
    result_df = read_jdbc_table(
        mock_spark, "stocks", {"url": "jdbc:made-up"}, "stock_id", splits=4
    )
    assert result_df.dtypes == stocks_df.dtypes
    mock_spark.read.load.assert_called_with(
        format="jdbc",
        url="jdbc:made-up",
        dbtable="stocks",
        partitionColumn="stock_id",
        lowerBound="3",
        upperBound="90",
        numPartitions="4",
    )
