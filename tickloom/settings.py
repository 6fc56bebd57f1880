"""Size limits read from the Spark session config. They tune task size and never affect results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer session setting with its default."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)

# A series is split into segments once it exceeds the average shuffle partition size, clamped to
# these bounds.
MIN_SEGMENT_ROWS = Setting("spark.tickloom.series.minSegmentRows", 25_000)
MAX_SEGMENT_ROWS = Setting("spark.tickloom.series.maxSegmentRows", 2_000_000)

# Number of commands per symbol that a single task matches in one iteration.
COMMANDS_PER_ITERATION = Setting("spark.tickloom.matching.commandsPerTurn", 500_000)

# Order books with up to this many orders are sent to the matching task in full. For larger books,
# the task receives only the orders its commands can affect, at most this many per side at a time.
FULL_BOOK_MAX_ORDERS = Setting("spark.tickloom.matching.wholeBookOrders", 100_000)

# Rows per staged file when replaying a log. Each micro-batch reads one file per task.
REPLAY_FILE_ROWS = Setting("spark.tickloom.replay.fileRows", 250_000)

# Number of bytes a streaming service reads from a file source per micro-batch.
STREAM_BATCH_BYTES = Setting("spark.tickloom.stream.batchBytes", 1 << 30)

# Number of graph edges a single task contracts at a time.
EDGES_PER_TASK = Setting("spark.tickloom.graph.edgesPerTask", 500_000)
