"""SparkSession creation and default configuration for tickloom jobs."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tickloom.settings import SHUFFLE_PARTITIONS

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split partitions skewed by a heavily traded symbol, even if the next stage needs a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows compress well but are costly to process, so even small shuffles benefit from parallelism.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Recording a Python call site for every column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Long-running streams checkpoint intermediate rows in every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Reference counts of the threads using each temporary setting, keyed by session and config key.
_preferences = Counter()
_preferences_lock = threading.Lock()


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Local sessions default to one shuffle partition per core.

    These settings do not affect job results.
    """
    builder = SparkSession.builder.appName("tickloom").config(
        map={**DEFAULTS, **(conf or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    sc = spark.sparkContext
    if sc.master.startswith("local") and not spark.conf.get(
        SHUFFLE_PARTITIONS.key, None
    ):
        spark.conf.set(SHUFFLE_PARTITIONS.key, sc.defaultParallelism)
    return spark


@contextmanager
def preferring(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily set a config that Spark only supports per session, unless the user has set it."""
    session_key = spark._jsparkSession.sessionUUID(), key
    with _preferences_lock:
        should_apply = session_key in _preferences or spark.conf.get(key, None) is None
        if should_apply:
            _preferences[session_key] += 1
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _preferences_lock:
            if should_apply and _preferences[session_key] > 1:
                _preferences[session_key] -= 1
            elif should_apply:
                del _preferences[session_key]
                spark.conf.unset(key)
