"""File-backed message topics that store every published message, optionally mirrored to Kafka."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions import json
from tickloom.operators.series import Series
from tickloom.schemas import SYMBOL
from tickloom.settings import STREAM_BATCH_BYTES
from tickloom.sources.folders import Folder
from tickloom.sources.store import APPEND, Commit, Table

MESSAGE_SCHEMA = "message_id STRING, message_key STRING, payload STRING"
_ORDER_COLUMNS = ("seq", "fill_no", "event_no")

# A Kafka message's ``seq`` packs the partition into the low bits and the offset into the rest.
_PARTITION_BITS = 16

# A sequenced topic's ``seq`` starts above that of any archived log. The low bits hold the
# message's position within its commit.
_FIRST_INTERNAL_SEQ = 1 << 62
_POSITION_BITS = 34


def encode_messages(
    df: DataFrame, message_id: Column, *fields: Column | str
) -> DataFrame:
    """Encode ``fields`` (default: all columns) as one JSON message per row, keyed by symbol.

    ``position`` defines the order in which a broker must receive each key's messages.
    """
    position = F.array(
        F.lit(0), *(name for name in _ORDER_COLUMNS if name in df.columns)
    )
    return df.select(
        message_id.cast("string").alias("message_id"),
        F.col(SYMBOL).alias("message_key"),
        json.encode(*(fields or df.columns)).alias("payload"),
        position.alias("position"),
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to ``seq``, ``received_at`` and ``payload`` for streaming jobs.

    ``seq`` is unique within the topic and increases per partition, and therefore per message key.
    """
    return records.select(
        (F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")).alias("seq"),
        F.col("timestamp").alias("received_at"),
        F.col("value").cast("string").alias("payload"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, with the ID in a header so consumers can deduplicate.

    Kafka only guarantees per-key ordering for a single producer, so messages are partitioned by key.
    """
    sorted_messages = messages.repartition("message_key").sortWithinPartitions(
        "position"
    )
    return sorted_messages.selectExpr(
        "message_key AS key",
        "payload AS value",
        "array(struct('message_id' AS key, CAST(message_id AS BINARY) AS value)) AS headers",
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read_stream(
        self,
        spark: SparkSession,
        starting_offsets: str = "earliest",
        batch_size: int = 1_000_000,
    ) -> DataFrame:
        """Stream the topic from the ``earliest`` or ``latest`` offsets in bounded micro-batches."""
        reader = spark.readStream.format("kafka").options(
            subscribe=self.name,
            startingOffsets=starting_offsets,
            maxOffsetsPerTrigger=batch_size,
            **self._connection,
        )
        return from_kafka_records(reader.load())

    def send(self, messages: DataFrame) -> None:
        """Send messages directly from the executors with at-least-once delivery."""
        writer = to_kafka_records(messages).write.format("kafka")
        writer.options(topic=self.name, **self._connection).save()

    @property
    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


class Topic(Table):
    """A table of published messages. With a ``mirror``, they are sent to Kafka before storage."""

    def __init__(
        self, spark: SparkSession, path: str, mirror: KafkaTopic | None = None
    ):
        super().__init__(spark, path, MESSAGE_SCHEMA)
        self.mirror = mirror

    def publish(self, messages: DataFrame, label: str = "") -> None:
        """Publish a batch of messages, skipping it if its label is already committed."""
        if self.mirror and not (label and self.has(label)):
            self.mirror.send(messages)
        self.append(messages, label)

    def publish_new(self, messages: DataFrame) -> None:
        """Publish only the messages whose ID has not been published before."""
        self.publish(self.unseen(messages, ["message_id"]))

    def read_fields(self, schema: str) -> DataFrame:
        """Read the parsed payload of every message."""
        return parse_message_fields(self.read(), schema)

    def read_current(self, schema: str) -> DataFrame:
        """Read the parsed payload of the latest message for each ID."""
        return parse_message_fields(self.read_latest(["message_id"]), schema)


class SequencedTopic(Topic):
    """A topic that services can consume in place of a Kafka topic.

    Like a broker, it assigns each message an increasing ``seq`` and a ``received_at`` timestamp.
    """

    def __init__(
        self, spark: SparkSession, path: str, mirror: KafkaTopic | None = None
    ):
        super().__init__(spark, path, mirror)
        self.schema.add("seq", "long").add("received_at", "timestamp")

    def read_messages(self) -> DataFrame:
        """Stream ``seq``, ``received_at`` and ``payload`` in bounded micro-batches."""
        stream = self.read_stream(maxBytesPerTrigger=STREAM_BATCH_BYTES.get(self.spark))
        return stream.select("seq", "received_at", "payload")

    def _conform(self, df: DataFrame, commit: Commit) -> DataFrame:
        if commit.mode == APPEND:
            numbered_df = (
                Series.of(df, [], ["position", "message_id"]).numbered("place").rows
            )
            seq = F.col("place") + (
                _FIRST_INTERNAL_SEQ + (commit.number << _POSITION_BITS)
            )
            df = numbered_df.withColumns(
                {"seq": seq, "received_at": F.current_timestamp()}
            )
        return super()._conform(df, commit)

    def _save(self, df: DataFrame, path: str) -> None:
        super()._save(df.repartitionByRange("seq"), path)
        Folder(self.spark, path).date_by_name()


def parse_message_fields(messages: DataFrame, schema: str) -> DataFrame:
    """Parse trusted payloads published by this library into columns."""
    return messages.select(F.inline(F.array(json.decode_trusted("payload", schema))))
