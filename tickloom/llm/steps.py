"""DataFrame helpers shared by multiple operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.session import preferring
from tickloom.settings import Setting
from tickloom.workspace import checkpoint

# Maximum number of 64-bit fingerprints to broadcast. Larger sets are shuffled.
BROADCAST_ROWS = Setting("spark.tickloom.llm.broadcastRows", 4_000_000)

# Minimum byte budget per batch for steps that shuffle in batches to limit disk usage.
STAGE_BATCH_BYTES = Setting("spark.tickloom.llm.waveBytes", 1 << 26)

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Intermediate tables are written once, read by many small tasks, and have high-cardinality columns.
TABLE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.enable.dictionary": False,
    "parquet.block.size": 1 << 24,
    # Keep pages small so that filters on narrow columns benefit from page skipping.
    "parquet.page.row.count.limit": 2000,
}

MAX_ID = 2**63 - 1

# Composite key added by ``with_row_key``. Rows share a key only if their id and text both match.
ROW_KEY_COLUMNS = ["row_id", "fingerprint"]


def settle(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage and clean up the upstream shuffle files."""
    with preferring(rows.sparkSession, SHUFFLE_CLEANUP, "true"):
        # Spark reads this setting when a DataFrame is created.
        rows = rows.select("*")
    return checkpoint(rows)


def stored(rows: DataFrame, path: str) -> DataFrame:
    """Materialise ``rows`` like ``settle``, but as a new compressed table for text-heavy data."""
    with preferring(rows.sparkSession, SHUFFLE_CLEANUP, "true"):
        rows.select("*").write.options(**TABLE_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def text_digest() -> Column:
    """Return the SHA-256 digest of ``text``, used in place of the text for exact matching."""
    return F.unhex(F.sha2(text_or_empty(), 256)).alias("digest")


def row_key_columns() -> list[Column]:
    """Return non-null expressions for ``ROW_KEY_COLUMNS``. A null ``doc_id`` sorts last."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_ID)).alias("row_id"),
        F.xxhash64(text_or_empty()).alias("fingerprint"),
    ]


def with_row_key(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id``, non-null ``text`` and ``ROW_KEY_COLUMNS``, avoiding name collisions."""
    return docs.select(
        F.col("doc_id").cast("long"), text_or_empty(), *row_key_columns()
    )


def numbered(rows: DataFrame) -> DataFrame:
    """Add a unique ``node`` id to each row and checkpoint the result."""
    return settle(rows.withColumn("node", F.monotonically_increasing_id()))


def join_texts(doc_keys: DataFrame, docs: DataFrame) -> DataFrame:
    """Join ``text`` onto ``doc_keys``, which must be checkpointed and unique on ``ROW_KEY_COLUMNS``.

    If ``doc_keys`` is small enough, a broadcast semi join filters the documents before the shuffle.
    """
    texts = with_row_key(docs).drop("doc_id")
    if doc_keys.count() <= BROADCAST_ROWS.get(docs.sparkSession):
        texts = texts.join(
            F.broadcast(doc_keys.select("fingerprint")), "fingerprint", "left_semi"
        )
    return texts.dropDuplicates(ROW_KEY_COLUMNS).join(doc_keys, ROW_KEY_COLUMNS)


def total(rows: DataFrame, column: Column | str) -> int:
    """Return the sum of ``column``, or 0 if there are no rows."""
    return rows.agg(F.sum(column)).first()[0] or 0


def with_split_count(
    rows: DataFrame, key: str, weight: Column, max_weight: int
) -> DataFrame:
    """Add ``pieces``, the split count per key: its total ``weight`` / ``max_weight``, rounded up."""
    split_counts = rows.groupBy(key).agg(
        F.ceil(F.sum(weight) / max_weight).alias("pieces")
    )
    # Checkpoint first: Spark only splits a skewed join if it shuffles both sides for that join.
    skewed_keys = settle(split_counts.filter("pieces > 1"))
    return rows.join(skewed_keys, key, "left").fillna(1, ["pieces"])
